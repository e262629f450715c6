"""Scalar and aggregate expressions composed from Spark's built-in functions.

Each helper takes and returns SQL strings. Strings compose easily, and a whole projection reaches the
JVM in one call, whereas the equivalent tree of Column objects would need several calls per node.
"""
