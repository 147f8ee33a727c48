"""Joins with reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame


def lookup_join(facts: DataFrame, dim: DataFrame, on, how: str = "left") -> DataFrame:
    """Join a reference table; Spark broadcasts it where its measured size allows."""
    return facts.join(dim, on, how)
