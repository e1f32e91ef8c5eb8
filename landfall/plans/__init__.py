"""Named queries: each takes ``(spark, data_dir)``, reads the tables in that folder and returns a DataFrame.

A query only wires inputs to a report or job. Queries that write data also take an output ``folder``, which
defaults to a new one under ``spark.checkpoint.dir``. Streams and the ingest, refine, extract, erasure and
publishing jobs resume when rerun with the same folder; all other jobs require a new one.

Where a result can be expressed in SQL, a ``*_SQL`` constant next to the query holds the DuckDB equivalent, and
the tests compare the two.
"""
