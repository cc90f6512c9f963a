"""Scalar SQL expression builders.

Each function takes and returns Spark SQL expression strings, for use in ``selectExpr``, ``where`` and ``F.expr``. All of
them compile to built-in expressions, and a wide projection needs one JVM call instead of hundreds.
"""
