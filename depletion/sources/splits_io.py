"""Writing and reading the training and hold-out tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession


def write_splits(train: DataFrame, holdout: DataFrame, out_dir: str, order: list[Column] | None = None) -> None:
    """Write both splits as Parquet under ``out_dir``, replacing earlier output.

    With ``order`` each table is written in that total order.
    """
    for name, df in (("training", train), ("holdout", holdout)):
        if order:
            df = df.orderBy(*order)
        df.write.mode("overwrite").parquet(f"{out_dir.rstrip('/')}/{name}")


def read_splits(spark: SparkSession, out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the (training, holdout) tables written by ``write_splits``."""
    base = out_dir.rstrip("/")
    return spark.read.parquet(f"{base}/training"), spark.read.parquet(f"{base}/holdout")
