"""Scalar rules implemented as Spark SQL expression strings.

Each function takes column names or other expressions and returns an expression for use in ``selectExpr``,
``where``, ``pyspark.sql.functions.expr`` or a run-sheet formula. They use built-in functions only, and none
raises on dirty input under ANSI mode. A SQL string is sent to the JVM in one call, whereas a tree of ``Column``
objects would need several calls per node.
"""
