"""Jobs and reports, organized by subject area.

Each entry point takes ``(spark, folder)``, runs on the tables in that folder and returns its result. Jobs that write
data also accept an ``output`` path, which defaults to a new directory under ``spark.checkpoint.dir``.
Each subject area's ``sql`` directory contains independent DuckDB reference queries used by the tests.
"""
