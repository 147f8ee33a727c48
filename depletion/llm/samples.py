"""Bounded samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.storage import stored


def labelled_sample(labelled: DataFrame, label_col: str, id_col: str, rows_per_label: int, seed: int = 42) -> DataFrame:
    """About ``rows_per_label`` rows of each label, chosen by a hash of the id; all if there are fewer.

    No label is gathered anywhere: each row decides by its own hash and its label's count.
    """
    counts = stored(labelled.groupBy(F.col(label_col).alias("_label")).agg(F.count(F.lit(1)).alias("_rows")), "sample")
    place = F.pmod(F.xxhash64(id_col, F.lit(seed)), F.lit(1 << 30)) / (1 << 30)
    return labelled.join(counts, F.col(label_col) == F.col("_label")).where(
        place * F.col("_rows") < rows_per_label).drop("_label", "_rows")
