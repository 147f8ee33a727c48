"""Scalar column expressions built from Spark's own functions."""
