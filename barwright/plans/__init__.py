"""Jobs: operators composed over the tables of a table folder.

Each public job taking ``(spark, tables_dir)`` reads the tables it needs from
``tables_dir`` (one ``<name>.parquet`` dataset per table), runs on Spark and
returns a DataFrame. Jobs that persist tables, files or models write below
the shared folder named by ``spark.checkpoint.dir`` (see
``barwright.session.job_dir``). SQL constants beside a job state the same
result in portable SQL over views named after the tables; the test suite runs
them in DuckDB and compares.
"""
