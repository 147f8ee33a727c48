"""Stock-out labels: first zero day per series and days left until it.

Two shapes are offered. The aggregate functions (``first_stockout_date``,
``always_zero_skus``) return one row per series. ``label_panel`` adds the same
facts to every panel row with whole-series window aggregates, so that after
the panel is hash-partitioned by the series key the label, the always-zero
flag and the rolling features are computed in one stage with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import DEFAULT, PanelConfig
from depletion.functions.columns import is_zero


def _keys(cfg: PanelConfig, keys: tuple[str, ...] | None) -> list[str]:
    return list(keys or cfg.keys)


def series_window(keys: list[str], date_col: str) -> Window:
    """Whole-series frame ordered by day.

    Ordered like the rolling windows, so that Spark evaluates whole-series
    aggregates and rolling frames after a single sort of each partition.
    """
    return Window.partitionBy(*keys).orderBy(F.col(date_col).asc()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def _keys_present(keys: list[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def first_stockout_date(panel: DataFrame, cfg: PanelConfig = DEFAULT, keys=None) -> DataFrame:
    """Earliest day whose balance is exactly 0, per series; NULL if none."""
    ks = _keys(cfg, keys)
    zero_day = F.when(is_zero(cfg.boh_col), F.col(cfg.date_col))
    return panel.filter(_keys_present(ks)).groupBy(*ks).agg(F.min(zero_day).alias(cfg.oos_col))


def always_zero_skus(panel: DataFrame, cfg: PanelConfig = DEFAULT, keys=None) -> DataFrame:
    """Series whose every row has balance exactly 0; one NULL disqualifies."""
    ks = _keys(cfg, keys)
    return (
        panel.filter(_keys_present(ks))
        .groupBy(*ks)
        .agg(F.bool_and(is_zero(cfg.boh_col)).alias("_all_zero"))
        .filter("_all_zero")
        .select(*ks)
    )


def days_until(date_col: str, oos_col: str) -> Column:
    """Days from a row's day to the stock-out day; NULL after it or if none."""
    d = F.datediff(F.col(oos_col), F.col(date_col))
    return F.when(d >= 0, d).cast(T.IntegerType())


def attach_stockout_date(panel: DataFrame, cfg: PanelConfig = DEFAULT, keys=None) -> DataFrame:
    """Add each series' first stock-out day to all its rows, row count unchanged.

    A window ``min`` over the whole series replaces aggregate-and-join; rows
    with a NULL key get NULL.
    """
    ks = _keys(cfg, keys)
    w = series_window(ks, cfg.date_col)
    zero_day = F.when(is_zero(cfg.boh_col), F.col(cfg.date_col))
    oos = F.when(_keys_present(ks), F.min(zero_day).over(w))
    return panel.withColumn(cfg.oos_col, oos)


def next_stockout_date(cfg: PanelConfig = DEFAULT, keys=None) -> Column:
    """The series' first zero-balance day on or after each row's own day; NULL if there is none."""
    ahead = Window.partitionBy(*_keys(cfg, keys)).orderBy(F.col(cfg.date_col).asc()).rangeBetween(
        Window.currentRow, Window.unboundedFollowing)
    return F.min(F.when(is_zero(cfg.boh_col), F.col(cfg.date_col))).over(ahead)


def add_days_to_oos(df: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Label rows on or before the stock-out day with the days left."""
    return df.withColumn(cfg.label_col, days_until(cfg.date_col, cfg.oos_col))


def always_zero_flag(cfg: PanelConfig = DEFAULT, keys=None) -> Column:
    """Whole-series window flag: every balance of the series is exactly 0."""
    ks = _keys(cfg, keys)
    w = series_window(ks, cfg.date_col)
    return F.when(_keys_present(ks), F.bool_and(is_zero(cfg.boh_col)).over(w)).otherwise(F.lit(False))


def label_panel(panel: DataFrame, cfg: PanelConfig = DEFAULT, keys=None) -> DataFrame:
    """Panel with ``oos_date`` and ``days_to_oos`` on every row."""
    return add_days_to_oos(attach_stockout_date(panel, cfg, keys), cfg)
