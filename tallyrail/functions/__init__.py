"""Row-level helper functions.

Most take and return Spark SQL expression strings. Strings compose like Column objects, but need a single JVM
call instead of one per operator, which keeps large expressions cheap to build.
"""
