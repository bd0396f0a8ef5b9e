"""End-to-end jobs. Each takes ``(spark, data_dir)``, reads the news tables
stored as ``<data_dir>/<table>.parquet`` and returns the job's DataFrame.
Jobs that write files put them in a fresh folder under the session's
``spark.checkpoint.dir``."""
