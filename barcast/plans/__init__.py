"""The jobs. Each is a function of ``(spark, tables_dir, ...)`` that reads
the input tables from ``tables_dir`` (``<name>.parquet``) and returns a
DataFrame; jobs that write (documents, models, topics, merged tables) take
the output location as a parameter and default to a new folder under the
shared ``spark.checkpoint.dir``."""
