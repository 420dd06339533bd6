"""Builders for scalar Spark SQL expressions.

Each function takes Spark SQL expressions as strings and returns one for use in ``selectExpr``, ``where``,
``functions.expr`` or a SQL statement. They compile to built-in expressions, so rows never leave the JVM,
and a long expression is sent to Spark in one call instead of one call per operator.
"""
