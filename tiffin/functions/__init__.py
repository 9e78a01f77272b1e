"""Scalar expressions, built as Spark SQL strings so that a wide projection takes a single call."""
