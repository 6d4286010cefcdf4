"""Scalar functions implemented as Spark SQL expression builders.

Each takes a SQL string, usually a column name, and returns a SQL string for `selectExpr`, `where` or
`pyspark.sql.functions.expr`. Jobs apply them to dozens of columns at once, and a string needs one
JVM call per column, whereas a `Column` tree needs several per node. All of them compile to built-in
expressions, never raise on malformed data and are independent of the session time zone.
"""
