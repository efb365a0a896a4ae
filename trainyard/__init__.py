"""trainyard: a Spark-native model-training service on DataFrames.

Users upload text datasets, train models on them, score datasets with the
models and browse the history of those runs.  This package does all of that
work as Spark jobs in the caller's session:

* ``sources``   read the dataset text store, the run tables and the
                line formats (dense and sparse LIBSVM, pairs, ratings).
* ``functions`` column expressions shared by every job (number syntax,
                whitespace normalisation, status labels, paths).
* ``operators`` DataFrame-to-DataFrame building blocks: parsing, profiling,
                run-history updates and the model fitters.
* ``plans``     one function per job, taking ``(spark, tables_root)`` and
                returning the job's DataFrame.
* ``streaming`` the Structured Streaming forms of the ingest, scoring and
                outcome jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
