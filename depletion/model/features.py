"""Feature selection and feature arrays for the day-count model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import ModelConfig

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def feature_columns(schema: T.StructType, cfg: ModelConfig = ModelConfig()) -> tuple[list[str], list[str]]:
    """Numeric features in table order, then the categorical ones.

    Integer and floating columns are features except the excluded names and
    any name starting with a categorical column's name (such as
    ``itemsku_bucket``); timestamps, strings and booleans never are.
    """
    numeric = []
    for f in schema.fields:
        if f.name in cfg.exclude or any(f.name.startswith(c) for c in cfg.categorical):
            continue
        if isinstance(f.dataType, _NUMERIC):
            numeric.append(f.name)
    return numeric, list(cfg.categorical)


def encoded_name(col: str) -> str:
    return f"{col}__code"


def feature_array(numeric: list[str], categorical: list[str]) -> Column:
    """All features of a row as doubles, in order; categorical columns by their codes, missing values as NULL or NaN."""
    cols = [F.col(c) for c in numeric] + [F.col(encoded_name(c)) for c in categorical]
    return F.array(*[c.cast(T.DoubleType()) for c in cols])
