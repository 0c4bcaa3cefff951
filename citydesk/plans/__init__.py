"""Named queries. Each takes a SparkSession and the input table directory, and returns a DataFrame.

Queries that write data use a new directory under the session's checkpoint directory; run the jobs in
``citydesk.jobs`` to persist outputs. The ``*_sql`` modules reimplement queries in DuckDB SQL as an independent check.
"""
