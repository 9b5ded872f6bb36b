"""Row-level logic as Spark SQL expressions.

Each function takes a column name or SQL expression and returns a SQL expression. The same definition therefore works
with ``selectExpr`` and ``F.expr`` in batch and streaming jobs and with ``CREATE FUNCTION`` for SQL users, and runs
entirely in the JVM.
"""
