"""Builders for row-level Spark SQL expressions.

Every function takes and returns SQL strings, so expressions can be nested, declared as constants without a
SparkSession, and sent to the JVM hundreds at a time in one ``selectExpr``. Wrap an expression in
``pyspark.sql.functions.expr`` to get a Column.
"""
