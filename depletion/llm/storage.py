"""Intermediate tables in the shared folder, which outlive any executor."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from depletion.session import fresh_dir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table as Parquet under the shared checkpoint folder and read it back.

    The lineage ends there, and Spark knows the size of what it reads, so it
    chooses between a broadcast and a shuffled join by itself.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def arrow_rows(spark: SparkSession, rows: int) -> Iterator[None]:
    """Send at most so many rows at once to Python workers in the jobs that run inside."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
