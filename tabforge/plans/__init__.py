"""Named jobs over the project tables.

Every public job function takes ``(spark, folder)``, where ``folder`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame. Where the result
can be stated in SQL, the module keeps that statement beside the job as a
``*_SQL`` constant over views named after the tables; the tests run it in
DuckDB and compare.
"""
