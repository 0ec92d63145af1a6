"""Builders for scalar Spark SQL expressions.

Each function takes and returns SQL expression strings for use in ``selectExpr``, ``where``, ``expr`` or
``spark.sql``. This requires one JVM call per expression instead of one per operator, and no rows are
processed in Python. Escape column names with ``sql.quote_identifier`` and values with ``sql.literal``.
"""
