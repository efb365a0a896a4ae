"""Readers for the service's tables, its dataset text store and line formats."""
