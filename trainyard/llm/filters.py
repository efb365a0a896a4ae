"""A table of marks that tells which hashes a large set may hold.

Its size is fixed, so every task can have it however large the set is; a fuller table only
lets more through, and what passes is always joined exactly afterwards.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_BITS = 22


def hash_marks(df: DataFrame, column: str) -> np.ndarray:
    """Marks for the values (64-bit hashes, type long) of a column."""
    slot = F.shiftrightunsigned(column, 64 - TABLE_BITS)
    rows = (df.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("k"))
            .agg(F.bit_or(F.expr("shiftleft(1L, int(slot & 63))")).alias("bits")).toPandas())
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.int64)  # one row for each entry at most
    table[rows["k"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64)
    return np.unpackbits(table.view(np.uint8), bitorder="little")


def marks_of(hashes: np.ndarray) -> np.ndarray:
    """The same marks for hashes (uint64) at hand."""
    marks = np.zeros(1 << TABLE_BITS, dtype=np.uint8)
    marks[(hashes >> np.uint64(64 - TABLE_BITS)).astype(np.int64)] = 1
    return marks


def may_hold(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    return marks[(hashes.view(np.uint64) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)].astype(bool)
