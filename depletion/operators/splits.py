"""Time split of the enriched panel and the SKU-set joins around it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.config import DEFAULT, PanelConfig
from depletion.operators.features import as_date


def training_mask(cfg: PanelConfig = DEFAULT, exclude_always_zero: bool | None = None):
    """Labelled rows on or before the cut-off, optionally without always-zero SKUs.

    Expects the ``_always_zero`` helper column of ``enrich_panel``.
    """
    excl = cfg.exclude_always_zero if exclude_always_zero is None else exclude_always_zero
    cond = (F.col(cfg.date_col) <= F.lit(as_date(cfg.cutoff))) & F.col(cfg.label_col).isNotNull()
    if excl:
        cond = cond & ~F.col("_always_zero")
    return cond


def holdout_mask(cfg: PanelConfig = DEFAULT):
    """Every row after the cut-off, labelled or not; a NULL day is in neither."""
    return F.col(cfg.date_col) > F.lit(as_date(cfg.cutoff))


def time_split(enriched: DataFrame, cfg: PanelConfig = DEFAULT, exclude_always_zero: bool | None = None):
    """Return (training, holdout) from an enriched panel with ``_always_zero``."""
    train = enriched.filter(training_mask(cfg, exclude_always_zero))
    hold = enriched.filter(holdout_mask(cfg))
    return train, hold


def exclude_skus(df: DataFrame, skus: DataFrame, keys=("itemsku",)) -> DataFrame:
    """Anti-join: drop rows whose key is in a SKU set."""
    return df.join(skus.select(*keys).distinct(), list(keys), "left_anti")


def labelled_rows(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    return df.filter(F.col(cfg.label_col).isNotNull())


def zero_stock_rows(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    return df.filter(F.col(cfg.boh_col) == F.lit(0.0))


def distinct_skus(df: DataFrame, keys=("itemsku",)) -> DataFrame:
    return df.select(*keys).distinct()


def observed_oos_skus(train: DataFrame, holdout: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Every training SKU plus every SKU with a zero balance in the hold-out.

    This is the override set that the historical scoring code used; the
    flags tell which side each SKU came from.
    """
    k = cfg.sku_col
    a = train.select(k, F.lit(True).alias("in_training"), F.lit(False).alias("zero_in_holdout"))
    b = zero_stock_rows(holdout, cfg).select(k, F.lit(False).alias("in_training"), F.lit(True).alias("zero_in_holdout"))
    return (
        a.unionByName(b)
        .filter(F.col(k).isNotNull())
        .groupBy(k)
        .agg(F.bool_or("in_training").alias("in_training"), F.bool_or("zero_in_holdout").alias("zero_in_holdout"))
    )
