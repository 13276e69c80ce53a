"""End-to-end jobs. Each query function takes ``(spark, tables_dir)``, where ``tables_dir``
holds one ``<name>.parquet`` per input table, and returns the job's result DataFrame.
Jobs that publish or upsert write under the session's shared checkpoint folder."""
