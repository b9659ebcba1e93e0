"""Structured Streaming versions of the jobs, which process files as they arrive in the table directories.

Each ``start_*_stream`` function starts a query that stores its checkpoint and tables under ``output``; restarting with
the same path resumes from the checkpoint. With an ``interval`` it runs until stopped, otherwise until all available
data is processed. Each ``stream_*`` function processes the available data and returns the stored result.

Rows may be duplicated or arrive arbitrarily late and must still be counted exactly once, so no watermark can safely
evict state. Instead of a state store that grows by one entry per row, the queries keep their state in compact Parquet
tables and merge each micro-batch using the batch operators, which also handle skewed keys.
"""
