"""Named queries: each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries run the library's jobs and reports on a directory of forum tables, treated as read-only.
Queries that write use their own copies in a new shared directory and read the result back from it.
"""
