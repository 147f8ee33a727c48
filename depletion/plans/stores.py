"""Store, region, category and holiday views joined with the master tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.functions.columns import is_zero, normalise_text, region_key, strip_blanks
from depletion.operators.joins import lookup_join
from depletion.plans.panel import BOH, BOH_STORE, CLEAN_PANEL_CTE, SKU_PROFILE_CTE, clean_panel, sku_profiles
from depletion.sources.extract import read_table


def current_master(master: DataFrame) -> DataFrame:
    """Current version of each SKU record, description normalised, versions counted."""
    rest = [c for c in master.columns if c not in ("itemsku", "updated_at")]
    latest = F.max(F.struct(F.col("updated_at"), *[F.col(c) for c in rest]))
    agg = master.filter(F.col("itemsku").isNotNull()).groupBy("itemsku").agg(
        latest.alias("_v"), F.count(F.lit(1)).alias("versions")
    )
    return agg.select(
        "itemsku",
        F.col("_v.mproductid").alias("mproductid"),
        F.col("_v.storeid").alias("storeid"),
        F.col("_v.category").alias("category"),
        normalise_text(F.col("_v.item_desc")).alias("desc_clean"),
        F.col("_v.updated_at").alias("updated_at"),
        "versions",
    )


def current_sku_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version of each SKU reference record with clean description text."""
    return current_master(read_table(spark, data_dir, "sku_master"))


CURRENT_MASTER_CTE = """cm AS (SELECT itemsku, arg_max_null(mproductid, updated_at) AS mproductid,
       arg_max_null(storeid, updated_at) AS storeid, arg_max_null(category, updated_at) AS category,
       regexp_replace(regexp_replace(arg_max_null(item_desc, updated_at), '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g')
         AS desc_clean,
       max(updated_at) AS updated_at, count(*) AS versions
FROM sku_master GROUP BY itemsku)"""

CURRENT_SKU_MASTER_SQL = f"WITH {CURRENT_MASTER_CTE} SELECT * FROM cm"


def orphan_sku_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel SKUs with no record in the SKU reference table."""
    panel = clean_panel(spark, data_dir, columns=("storeid",))
    per_sku = panel.groupBy("itemsku").agg(
        F.count(F.lit(1)).alias("rows"), F.max_by("storeid", "daydate").alias("storeid")
    )
    known = read_table(spark, data_dir, "sku_master").select("itemsku").where(F.col("itemsku").isNotNull())
    return per_sku.join(known.distinct(), "itemsku", "left_anti")


ORPHAN_SKU_ROWS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT itemsku, count(*) AS rows, arg_max_null(storeid, daydate) AS storeid FROM clean
WHERE itemsku NOT IN (SELECT itemsku FROM sku_master WHERE itemsku IS NOT NULL) GROUP BY itemsku"""


def store_day_counts(panel: DataFrame) -> DataFrame:
    """SKUs, zero-balance SKUs and unknown-balance SKUs per store and day.

    A plain grouped count with map-side partial aggregation, so a store
    holding a large share of all rows is pre-aggregated in every task.
    The clean panel has one row per SKU-day, so counting rows counts SKUs.
    """
    return panel.groupBy("storeid", "daydate").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count(F.when(is_zero("DailyBOH"), 1)).alias("zero_skus"),
        F.count(F.when(F.col("DailyBOH").isNull(), 1)).alias("unknown_skus"),
    )


def store_daily_oos_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each store's SKUs at zero balance per day, with its format."""
    counts = store_day_counts(clean_panel(spark, data_dir, columns=BOH_STORE))
    stores = read_table(spark, data_dir, "store_master").select("storeid", "store_format")
    out = lookup_join(counts, stores, "storeid", "left")
    return out.select(
        "storeid", "daydate", "store_format", "skus", "zero_skus", "unknown_skus",
        (F.col("zero_skus") / F.col("skus")).alias("oos_rate"),
    )


STORE_DAILY_OOS_RATE_SQL = f"""WITH {CLEAN_PANEL_CTE},
c AS (SELECT storeid, daydate, count(DISTINCT itemsku) AS skus,
             count(DISTINCT itemsku) FILTER (WHERE DailyBOH = 0) AS zero_skus,
             count(DISTINCT itemsku) FILTER (WHERE DailyBOH IS NULL) AS unknown_skus FROM clean GROUP BY 1, 2)
SELECT c.storeid, c.daydate, s.store_format, c.skus, c.zero_skus, c.unknown_skus,
       c.zero_skus / c.skus AS oos_rate
FROM c LEFT JOIN store_master s USING (storeid)"""


def region_stockout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month summary of SKU stock-out classes by store region and format."""
    prof = sku_profiles(clean_panel(spark, data_dir, columns=BOH_STORE))
    stores = read_table(spark, data_dir, "store_master").select("storeid", "region", "store_format")
    joined = lookup_join(prof, stores, "storeid", "left")
    def prof_is(*names):
        return F.count(F.when(F.col("profile").isin(*names), 1))

    return (
        joined.withColumn("region_key", region_key("region"))
        .groupBy("region_key", "store_format")
        .agg(
            F.count_distinct("storeid").alias("stores"),
            F.count(F.lit(1)).alias("skus"),
            prof_is("always_zero").alias("always_zero"),
            prof_is("never_out").alias("never_out"),
            prof_is("ran_out", "restocked").alias("ran_out"),
            (F.sum("zero_days") / F.sum("days")).alias("zero_day_share"),
        )
    )


REGION_STOCKOUT_SUMMARY_SQL = f"""WITH {SKU_PROFILE_CTE}
SELECT coalesce(upper(regexp_replace(s.region, '^\\s+|\\s+$', '', 'g')), 'UNKNOWN') AS region_key, s.store_format,
       count(DISTINCT p.storeid) AS stores, count(*) AS skus,
       count(*) FILTER (WHERE profile = 'always_zero') AS always_zero,
       count(*) FILTER (WHERE profile = 'never_out') AS never_out,
       count(*) FILTER (WHERE profile IN ('ran_out', 'restocked')) AS ran_out,
       sum(zero_days) / sum(days) AS zero_day_share
FROM prof p LEFT JOIN store_master s USING (storeid) GROUP BY 1, 2"""


def category_stockout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock-out counts and mean days to first stock-out per product category."""
    prof = sku_profiles(clean_panel(spark, data_dir, columns=BOH_STORE))
    cats = current_master(read_table(spark, data_dir, "sku_master")).select("itemsku", "category")
    joined = prof.join(cats, "itemsku", "left").withColumn("category", F.coalesce("category", F.lit("Unknown")))
    days_to_first = F.datediff("oos_date", "first_day")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("skus"),
        F.count(F.when(F.col("profile") == "always_zero", 1)).alias("always_zero"),
        F.count(F.when(F.col("profile").isin("ran_out", "restocked"), 1)).alias("ran_out"),
        F.avg(days_to_first.cast(T.DoubleType())).alias("mean_days_to_first_oos"),
    )


CATEGORY_STOCKOUT_SUMMARY_SQL = f"""WITH {SKU_PROFILE_CTE}, {CURRENT_MASTER_CTE}
SELECT coalesce(cm.category, 'Unknown') AS category, count(*) AS skus,
       count(*) FILTER (WHERE profile = 'always_zero') AS always_zero,
       count(*) FILTER (WHERE profile IN ('ran_out', 'restocked')) AS ran_out,
       avg(date_diff('day', first_day, oos_date)) AS mean_days_to_first_oos
FROM prof p LEFT JOIN cm USING (itemsku) GROUP BY 1"""


def holiday_oos_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zero-balance rate on calendar holidays versus other days."""
    from depletion.operators.features import flag_holidays_from_calendar

    panel = clean_panel(spark, data_dir, columns=BOH)
    cal = read_table(spark, data_dir, "holiday_calendar")
    flagged = flag_holidays_from_calendar(panel, cal)
    return flagged.groupBy("is_holiday").agg(
        F.count("DailyBOH").alias("rows"),
        F.count(F.when(is_zero("DailyBOH"), 1)).alias("zero_rows"),
    ).withColumn("oos_rate", F.try_divide("zero_rows", "rows"))


HOLIDAY_OOS_RATE_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT CAST(CASE WHEN daydate IN (SELECT holiday_date FROM holiday_calendar) THEN 1 ELSE 0 END AS INTEGER)
         AS is_holiday,
       count(DailyBOH) AS rows, count(*) FILTER (WHERE DailyBOH = 0) AS zero_rows,
       count(*) FILTER (WHERE DailyBOH = 0) / nullif(count(DailyBOH), 0) AS oos_rate
FROM clean GROUP BY 1"""


def master_store_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """(SKU, panel store) pairs whose current master record names another store."""
    pairs = clean_panel(spark, data_dir, columns=("storeid",)).groupBy("itemsku", "storeid").agg(F.count(F.lit(1)).alias("rows"))
    cm = current_master(read_table(spark, data_dir, "sku_master")).select(
        "itemsku", F.col("storeid").alias("master_storeid")
    )
    joined = pairs.join(cm, "itemsku")
    return joined.filter(~F.col("storeid").eqNullSafe(F.col("master_storeid"))).select(
        "itemsku", "storeid", "master_storeid", "rows"
    )


MASTER_STORE_MISMATCH_SQL = f"""WITH {CLEAN_PANEL_CTE}, {CURRENT_MASTER_CTE},
p AS (SELECT itemsku, storeid, count(*) AS rows FROM clean GROUP BY 1, 2)
SELECT p.itemsku, p.storeid, cm.storeid AS master_storeid, p.rows
FROM p JOIN cm USING (itemsku) WHERE p.storeid IS DISTINCT FROM cm.storeid"""


def top_stores_by_oos_days(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n stores with the most SKU-days at zero balance."""
    counts = store_day_counts(clean_panel(spark, data_dir, columns=BOH_STORE))
    per_store = counts.groupBy("storeid").agg(
        F.sum("zero_skus").alias("zero_sku_days"), F.sum("skus").alias("sku_days")
    )
    top = per_store.orderBy(F.col("zero_sku_days").desc(), F.col("storeid").asc()).limit(n)
    names = read_table(spark, data_dir, "store_master").select("storeid", strip_blanks("store_name").alias("store_name"))
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("zero_sku_days").desc(), F.col("storeid").asc()))
    )
    out = ranked.join(names, "storeid", "left")
    return out.select(
        F.col("rank").cast(T.IntegerType()).alias("rank"), "storeid", "store_name", "zero_sku_days", "sku_days"
    )


TOP_STORES_BY_OOS_DAYS_SQL = f"""WITH {CLEAN_PANEL_CTE},
s AS (SELECT storeid, count(*) FILTER (WHERE DailyBOH = 0) AS zero_sku_days, count(*) AS sku_days
      FROM clean GROUP BY storeid),
r AS (SELECT *, row_number() OVER (ORDER BY zero_sku_days DESC, storeid ASC) AS rank FROM s)
SELECT CAST(rank AS INTEGER) AS rank, r.storeid, regexp_replace(m.store_name, '^\\s+|\\s+$', '', 'g') AS store_name,
       zero_sku_days, sku_days
FROM r LEFT JOIN store_master m USING (storeid) WHERE rank <= 10"""
