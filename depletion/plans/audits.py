"""Data-quality audits of the raw extract and the clean panel."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.functions.columns import is_zero
from depletion.plans.panel import BOH, BOH_STORE, CLEAN_PANEL_CTE, VALID_ROWS_CTE, clean_panel, raw_extract, valid_rows


def _sku_order():
    return Window.partitionBy("itemsku").orderBy("daydate")


def zero_stock_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximal runs of consecutive rows at zero balance per SKU.

    A running count of non-zero rows numbers the spells, so one window
    specification (SKU by day) serves both the spell id and the next row.
    """
    panel = clean_panel(spark, data_dir, columns=BOH)
    zero = is_zero("DailyBOH")
    marked = panel.select(
        "itemsku", "daydate", zero.alias("_z"),
        F.sum(F.when(zero, 0).otherwise(1)).over(_sku_order().rowsBetween(Window.unboundedPreceding, 0)).alias("_spell"),
        F.lead("DailyBOH").over(_sku_order()).alias("_next_boh"),
        F.lead("daydate").over(_sku_order()).alias("_next_day"),
    )
    restock = F.coalesce(F.col("_next_day").isNotNull() & (F.col("_next_boh") > 0), F.lit(False))
    return (
        marked.filter("_z")
        .groupBy("itemsku", "_spell")
        .agg(
            F.min("daydate").alias("spell_start"),
            F.max("daydate").alias("spell_end"),
            F.count(F.lit(1)).alias("rows"),
            F.max_by(restock, F.col("daydate")).alias("ended_by_restock"),
        )
        .drop("_spell")
    )


ZERO_STOCK_SPELLS_SQL = f"""WITH {CLEAN_PANEL_CTE},
m AS (SELECT itemsku, daydate, coalesce(DailyBOH = 0, false) AS z,
             sum(CASE WHEN coalesce(DailyBOH = 0, false) THEN 0 ELSE 1 END)
               OVER (PARTITION BY itemsku ORDER BY daydate ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS spell,
             lead(DailyBOH) OVER (PARTITION BY itemsku ORDER BY daydate) AS next_boh,
             lead(daydate) OVER (PARTITION BY itemsku ORDER BY daydate) AS next_day FROM clean)
SELECT itemsku, min(daydate) AS spell_start, max(daydate) AS spell_end, count(*) AS rows,
       arg_max_null(coalesce(next_day IS NOT NULL AND next_boh > 0, false), daydate) AS ended_by_restock
FROM m WHERE z GROUP BY itemsku, spell"""


def missing_day_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar gaps between consecutive rows of each SKU."""
    panel = clean_panel(spark, data_dir, columns=())
    prev = F.lag("daydate").over(_sku_order())
    out = panel.select("itemsku", prev.alias("gap_after"), F.col("daydate").alias("gap_before"))
    diff = F.datediff("gap_before", "gap_after")
    return out.filter(diff > 1).select(
        "itemsku", "gap_after", "gap_before", (diff - 1).cast(T.IntegerType()).alias("missing_days")
    )


MISSING_DAY_GAPS_SQL = f"""WITH {CLEAN_PANEL_CTE},
g AS (SELECT itemsku, lag(daydate) OVER (PARTITION BY itemsku ORDER BY daydate) AS gap_after, daydate AS gap_before
      FROM clean)
SELECT itemsku, gap_after, gap_before, CAST(date_diff('day', gap_after, gap_before) - 1 AS INTEGER) AS missing_days
FROM g WHERE date_diff('day', gap_after, gap_before) > 1"""


def duplicate_sku_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU-days delivered more than once: copies, versions, distinct balances, kept balance."""
    # Equal copies collapse before the two distinct counts.
    distinct = valid_rows(spark, data_dir).groupBy("itemsku", "daydate", "extracted_at", "DailyBOH").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    return (
        distinct.groupBy("itemsku", "daydate")
        .agg(
            F.sum("_rows").alias("copies"),
            F.count_distinct("extracted_at").alias("versions"),
            (F.count_distinct("DailyBOH") + F.max(F.col("DailyBOH").isNull().cast("int"))).alias("boh_values"),
            F.max(F.struct("extracted_at", "DailyBOH")).alias("_kept"),
        )
        .filter(F.col("copies") > 1)
        .select("itemsku", "daydate", "copies", "versions", "boh_values", F.col("_kept.DailyBOH").alias("kept_boh"))
    )


DUPLICATE_SKU_DAYS_SQL = f"""WITH {CLEAN_PANEL_CTE},
d AS (SELECT itemsku, daydate, count(*) AS copies, count(DISTINCT extracted_at) AS versions,
             count(DISTINCT DailyBOH) + max(CASE WHEN DailyBOH IS NULL THEN 1 ELSE 0 END) AS boh_values
      FROM valid GROUP BY itemsku, daydate HAVING count(*) > 1)
SELECT d.*, c.DailyBOH AS kept_boh FROM d JOIN clean c USING (itemsku, daydate)"""


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows extracted more than a day after their business day, per extract day and delay."""
    valid = valid_rows(spark, data_dir)
    extract_date = F.to_date("extracted_at")
    delay = F.datediff(extract_date, F.col("daydate")).cast(T.IntegerType())
    return (
        valid.select(extract_date.alias("extract_date"), delay.alias("delay_days"), "itemsku")
        .filter(F.col("delay_days") > 1)
        .groupBy("extract_date", "delay_days")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("itemsku").alias("skus"))
    )


LATE_ARRIVALS_SQL = f"""WITH {VALID_ROWS_CTE}
SELECT CAST(extracted_at AS DATE) AS extract_date,
       CAST(date_diff('day', daydate, CAST(extracted_at AS DATE)) AS INTEGER) AS delay_days,
       count(*) AS rows, count(DISTINCT itemsku) AS skus
FROM valid WHERE date_diff('day', daydate, CAST(extracted_at AS DATE)) > 1 GROUP BY 1, 2"""


def quality_profile(raw: DataFrame) -> DataFrame:
    """NULL, NaN and negative counts of every column in one scan."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    entries = []
    for i, f in enumerate(raw.schema.fields):
        c = F.col(f.name)
        floating = isinstance(f.dataType, (T.DoubleType, T.FloatType))
        numeric = isinstance(f.dataType, T.NumericType)
        aggs.append(F.count(F.when(c.isNull(), 1)).alias(f"_n{i}"))
        aggs.append((F.count(F.when(F.isnan(c), 1)) if floating else F.lit(0).cast("bigint")).alias(f"_x{i}"))
        neg = F.count(F.when(c < 0, 1)) if numeric else F.lit(0).cast("bigint")
        aggs.append(neg.alias(f"_g{i}"))
        entries.append(F.struct(
            F.lit(f.name).alias("column"), F.col(f"_n{i}").alias("nulls"), F.col(f"_x{i}").alias("nans"),
            F.col(f"_g{i}").alias("negatives"), F.col("_rows").alias("rows"),
        ))
    return raw.agg(*aggs).select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def panel_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column NULL, NaN and negative counts of the raw extract."""
    return quality_profile(raw_extract(spark, data_dir))


def _quality_sql() -> str:
    from depletion.sources.extract import EXTRACT_SCHEMA

    parts = []
    for f in EXTRACT_SCHEMA.fields:
        floating = isinstance(f.dataType, T.DoubleType)
        numeric = isinstance(f.dataType, T.NumericType)
        nans = f"count(*) FILTER (WHERE isnan({f.name}))" if floating else "0"
        neg = f"count(*) FILTER (WHERE {f.name} < 0)" if numeric else "0"
        parts.append(
            f"SELECT '{f.name}' AS \"column\", count(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans, CAST({neg} AS BIGINT) AS negatives, count(*) AS rows FROM inventory_daily"
        )
    return "\nUNION ALL ".join(parts)


PANEL_QUALITY_PROFILE_SQL = _quality_sql()


def negative_balance_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows with a negative balance, with the SKU's next balance."""
    panel = clean_panel(spark, data_dir, columns=BOH_STORE)
    out = panel.select("itemsku", "daydate", "storeid", "DailyBOH", F.lead("DailyBOH").over(_sku_order()).alias("next_boh"))
    return out.filter(F.col("DailyBOH") < 0)


NEGATIVE_BALANCE_ROWS_SQL = f"""WITH {CLEAN_PANEL_CTE},
n AS (SELECT itemsku, daydate, storeid, DailyBOH,
             lead(DailyBOH) OVER (PARTITION BY itemsku ORDER BY daydate) AS next_boh FROM clean)
SELECT * FROM n WHERE DailyBOH < 0"""


def source_flag_disagreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose source positive-balance flag disagrees with the balance."""
    panel = clean_panel(spark, data_dir, columns=("DailyBOH", "PositiveBOHFlag"))
    boh = F.col("DailyBOH")
    expected = F.when(boh > 0, F.lit(1)).when(boh <= 0, F.lit(0)).cast(T.IntegerType())
    out = panel.select("itemsku", "daydate", "DailyBOH", "PositiveBOHFlag", expected.alias("expected_flag"))
    return out.filter(F.col("expected_flag").isNotNull() & ~F.col("PositiveBOHFlag").eqNullSafe(F.col("expected_flag")))


SOURCE_FLAG_DISAGREEMENT_SQL = f"""WITH {CLEAN_PANEL_CTE},
e AS (SELECT itemsku, daydate, DailyBOH, PositiveBOHFlag,
             CAST(CASE WHEN DailyBOH > 0 THEN 1 WHEN DailyBOH <= 0 THEN 0 END AS INTEGER) AS expected_flag FROM clean)
SELECT * FROM e WHERE expected_flag IS NOT NULL AND PositiveBOHFlag IS DISTINCT FROM expected_flag"""


def snapshot_as_of(panel: DataFrame, as_of: dt.date) -> DataFrame:
    """Latest row of every SKU on or before ``as_of``, with its staleness."""
    early = panel.filter(F.col("daydate") <= F.lit(as_of))
    last = early.groupBy("itemsku").agg(
        F.max("daydate").alias("last_day"), F.max_by("DailyBOH", "daydate").alias("DailyBOH")
    )
    return last.withColumn("stale_days", F.datediff(F.lit(as_of), F.col("last_day")).cast(T.IntegerType()))


def daily_panel_snapshot(spark: SparkSession, data_dir: str, as_of: dt.date = dt.date(2024, 11, 30)) -> DataFrame:
    """Latest known row of every SKU as of a day (default the month's last day)."""
    return snapshot_as_of(clean_panel(spark, data_dir, columns=BOH), as_of)


DAILY_PANEL_SNAPSHOT_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT itemsku, max(daydate) AS last_day, arg_max_null(DailyBOH, daydate) AS DailyBOH,
       CAST(date_diff('day', max(daydate), DATE '2024-11-30') AS INTEGER) AS stale_days
FROM clean WHERE daydate <= DATE '2024-11-30' GROUP BY itemsku"""


def approx_distinct_skus_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate of distinct SKUs per store (1% relative error)."""
    panel = clean_panel(spark, data_dir, columns=("storeid",))
    return panel.groupBy("storeid").agg(F.approx_count_distinct("itemsku", 0.01).alias("approx_skus"))
