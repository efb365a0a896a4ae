"""One function per job: ``job(spark, tables_root) -> DataFrame``.

``tables_root`` is the folder that holds the service's tables as
``<name>.parquet``.  Jobs that persist results write them below the session's
shared work folder (``spark.checkpoint.dir``) and return what they wrote.
"""
