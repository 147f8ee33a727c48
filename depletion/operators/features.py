"""Calendar and rolling-balance features.

Rolling frames count *rows*, not days: a frame is the current row and up to
``w - 1`` preceding rows of the same series by day, whatever gaps lie
between them. All rolling columns share one window specification, so Spark
sorts each partition once for all of them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import DEFAULT, PanelConfig
from depletion.functions.columns import iso_weekday
from depletion.operators.labels import always_zero_flag, label_panel

def flag_holidays(df: DataFrame, holidays=None, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Add ``is_holiday``: 1 on a listed date, else 0 (never NULL)."""
    days = list(holidays if holidays is not None else cfg.holidays)
    if not days:
        return df.withColumn(cfg.holiday_col, F.lit(0))
    hit = F.col(cfg.date_col).isin(*[F.lit(d) for d in days])
    return df.withColumn(cfg.holiday_col, F.when(hit, F.lit(1)).otherwise(F.lit(0)))


def flag_holidays_from_calendar(df: DataFrame, calendar: DataFrame, cfg: PanelConfig = DEFAULT,
                                date_col: str = "holiday_date") -> DataFrame:
    """Holiday flag from a calendar table.

    Dates are joined once each, however often the calendar lists them.
    """
    dates = calendar.select(F.col(date_col)).where(F.col(date_col).isNotNull()).distinct()
    marks = dates.select(F.col(date_col).alias("_hday"), F.lit(1).alias("_hit"))
    joined = df.join(marks, F.col(cfg.date_col) == F.col("_hday"), "left")
    return joined.withColumn(cfg.holiday_col, F.coalesce(F.col("_hit"), F.lit(0))).drop("_hday", "_hit")


def add_day_of_week(df: DataFrame, cfg: PanelConfig = DEFAULT, source_col: str = "DayofWeek") -> DataFrame:
    """Keep the source's day of week, deriving 1 = Monday .. 7 = Sunday when NULL.

    ``source_agrees`` compares a present source value with the derived one.
    """
    derived = iso_weekday(cfg.date_col)
    if source_col not in df.columns:
        return df.withColumn(source_col, derived).withColumn("source_agrees", F.lit(None).cast(T.BooleanType()))
    src = F.col(source_col)
    return df.withColumn("source_agrees", src == derived).withColumn(source_col, F.coalesce(src, derived))


def rolling_features(df: DataFrame, cfg: PanelConfig = DEFAULT, keys=None) -> DataFrame:
    """Trailing mean and sample std of the balance over the last w rows.

    The mean skips NULL balances and is NULL when the frame has none; the
    standard deviation is 0 when the frame has fewer than two values.
    """
    ks = list(keys or cfg.keys)
    base = Window.partitionBy(*ks).orderBy(F.col(cfg.date_col).asc())
    boh = F.col(cfg.boh_col)
    present = F.lit(True)
    for k in ks:
        present = present & F.col(k).isNotNull()
    for w in cfg.windows:
        frame = base.rowsBetween(1 - w, Window.currentRow)
        df = df.withColumn(f"boh_mean_{w}", F.when(present, F.avg(boh).over(frame)))
        df = df.withColumn(
            f"boh_std_{w}", F.when(present, F.coalesce(F.stddev_samp(boh).over(frame), F.lit(0.0)))
        )
    return df


def enrich_panel(panel: DataFrame, cfg: PanelConfig = DEFAULT, holidays=None, keys=None,
                 with_flags: bool = True) -> DataFrame:
    """The clean panel with every derived column of the preprocessing job.

    Appends ``is_holiday``, ``oos_date``, ``days_to_oos`` and the rolling
    columns in that order. With ``with_flags`` it also adds the helper column
    ``_always_zero`` (whole-series flag) used by the split. All window
    functions share the series partitioning, so the plan has a single
    exchange on the series key.
    """
    ks = list(keys or cfg.keys)
    out = flag_holidays(panel, holidays, cfg)
    out = label_panel(out, cfg, tuple(ks))
    out = rolling_features(out, cfg, tuple(ks))
    if with_flags:
        out = out.withColumn("_always_zero", always_zero_flag(cfg, tuple(ks)))
    return out


def as_date(d) -> dt.date:
    return d if isinstance(d, dt.date) else dt.date.fromisoformat(str(d))
