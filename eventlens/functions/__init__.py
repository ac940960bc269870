"""Scalar and aggregate expressions that use only Spark built-in functions.

Helpers take and return Spark SQL strings for `selectExpr`, `where` and `expr`. A string reaches the JVM in one call,
whereas a `Column` tree needs about twenty calls per operator, which added a second or more to every job.
"""
