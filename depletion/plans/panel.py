"""Queries over the clean panel: validation, labels and rolling features.

Each function takes a Spark session and a folder of Parquet tables and
returns a DataFrame. The ``*_SQL`` constants state the same results in DuckDB
SQL over views named after the tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import DEFAULT, PanelConfig
from depletion.functions.columns import is_zero
from depletion.operators import cleaning, features, labels, splits
from depletion.sources.extract import EXTRACT_SCHEMA, read_table

# ---------------------------------------------------------------------------
# Shared inputs


def raw_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "inventory_daily")


def needed_columns(columns, cfg: PanelConfig = DEFAULT) -> list[str] | None:
    """Source columns to read so that de-duplication keeps the same values.

    The current version is the maximum of (extracted_at, then the other
    columns in source order). The maximum over a prefix of those fields is
    the prefix of the maximum, so reading the keys, ``extracted_at`` and the
    source columns up to the last one needed gives the same values for the
    needed columns while the Parquet scan skips the rest.
    """
    if columns is None:
        return None
    keys = {cfg.sku_col, cfg.date_col, cfg.extracted_col}
    order = [f.name for f in EXTRACT_SCHEMA if f.name not in keys]
    last = max([order.index(c) for c in columns if c in order], default=-1)
    keep = set(keys) | set(order[: last + 1])
    return [f.name for f in EXTRACT_SCHEMA if f.name in keep]


def valid_rows(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, columns=None) -> DataFrame:
    raw = raw_extract(spark, data_dir)
    cols = needed_columns(columns, cfg)
    if cols is not None:
        raw = raw.select(*cols)
    return cleaning.load_inventory_panel(raw, cfg)


def clean_panel(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, columns=None) -> DataFrame:
    """The clean panel; with ``columns``, only what those columns need is read."""
    return cleaning.dedupe_sku_days(valid_rows(spark, data_dir, cfg, columns), cfg)


BOH = ("DailyBOH",)
BOH_STORE = ("DailyBOH", "storeid")


def enriched_panel(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, columns=None) -> DataFrame:
    return features.enrich_panel(clean_panel(spark, data_dir, cfg, columns), cfg)


# DuckDB spelling of validation and de-duplication, shared by every oracle.
_DOUBLE_COLS = [f.name for f in EXTRACT_SCHEMA if isinstance(f.dataType, T.DoubleType)]
_DAY_TEXT = "regexp_replace(daydate, '^\\s+|\\s+$', '', 'g')"
_DAY = (
    f"CASE WHEN regexp_matches({_DAY_TEXT}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
    f"THEN CAST(try_strptime({_DAY_TEXT}, '%Y-%m-%d') AS DATE) END"
)
_VALID_SELECT = ", ".join(
    f"{_DAY} AS daydate" if f.name == "daydate"
    else (f"CASE WHEN isnan({f.name}) THEN NULL ELSE {f.name} END AS {f.name}" if f.name in _DOUBLE_COLS else f.name)
    for f in EXTRACT_SCHEMA
)
VALID_ROWS_CTE = (
    f"valid AS (SELECT {_VALID_SELECT} FROM inventory_daily "
    f"WHERE itemsku IS NOT NULL AND ({_DAY}) IS NOT NULL)"
)
# Latest extraction first; rows tied on it are ordered by the remaining
# columns, NULL lowest, which is the order the Spark job keeps.
_TIE_ORDER = ", ".join(
    f"{f.name} DESC NULLS LAST" for f in EXTRACT_SCHEMA if f.name not in ("itemsku", "daydate", "extracted_at")
)
CLEAN_PANEL_CTE = (
    VALID_ROWS_CTE
    + ", clean AS (SELECT * FROM valid QUALIFY row_number() OVER "
    f"(PARTITION BY itemsku, daydate ORDER BY extracted_at DESC, {_TIE_ORDER}) = 1)"
)
LABELLED_CTE = (
    CLEAN_PANEL_CTE
    + ", fz AS (SELECT itemsku, min(CASE WHEN DailyBOH = 0 THEN daydate END) AS oos_date FROM clean GROUP BY itemsku)"
    ", lab AS (SELECT c.*, fz.oos_date, CASE WHEN date_diff('day', c.daydate, fz.oos_date) >= 0 "
    "THEN CAST(date_diff('day', c.daydate, fz.oos_date) AS INTEGER) END AS days_to_oos "
    "FROM clean c JOIN fz USING (itemsku))"
    ", az AS (SELECT itemsku FROM clean GROUP BY itemsku HAVING bool_and(coalesce(DailyBOH = 0, false)))"
)

# ---------------------------------------------------------------------------
# Validation and de-duplication


def load_inventory_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid extract rows, repeats kept, day typed and NaN turned into NULL."""
    return valid_rows(spark, data_dir)


LOAD_INVENTORY_PANEL_SQL = f"WITH {VALID_ROWS_CTE} SELECT * FROM valid"


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract rows rejected by validation, with the reason."""
    return cleaning.quarantined_rows(raw_extract(spark, data_dir))


QUARANTINED_ROWS_SQL = f"""
SELECT itemsku, daydate AS daydate_text, extracted_at,
       CASE WHEN itemsku IS NULL THEN 'missing_sku' ELSE 'bad_date' END AS reason
FROM inventory_daily WHERE itemsku IS NULL OR ({_DAY}) IS NULL
"""


def dedupe_sku_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel: the latest extracted version of every SKU-day."""
    return clean_panel(spark, data_dir)


DEDUPE_SKU_DAYS_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT * FROM clean"

# ---------------------------------------------------------------------------
# Calendar features


def flag_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flag of every clean-panel row (default holidays Nov 28-30)."""
    out = features.flag_holidays(clean_panel(spark, data_dir, columns=()))
    return out.select("itemsku", "daydate", "is_holiday")


FLAG_HOLIDAYS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT itemsku, daydate,
       CASE WHEN daydate IN (DATE '2024-11-28', DATE '2024-11-29', DATE '2024-11-30') THEN 1 ELSE 0 END AS is_holiday
FROM clean"""


def add_day_of_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day of week 1 = Monday .. 7 = Sunday, the source's value when present."""
    out = features.add_day_of_week(clean_panel(spark, data_dir, columns=("DayofWeek",)))
    return out.select("itemsku", "daydate", "DayofWeek", "source_agrees")


ADD_DAY_OF_WEEK_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT itemsku, daydate, CAST(coalesce(DayofWeek, isodow(daydate)) AS INTEGER) AS DayofWeek,
       DayofWeek = isodow(daydate) AS source_agrees
FROM clean"""

# ---------------------------------------------------------------------------
# Stock-out labels


def first_stockout_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day with a balance of exactly 0, per SKU."""
    return labels.first_stockout_date(clean_panel(spark, data_dir, columns=BOH))


FIRST_STOCKOUT_DATE_SQL = f"WITH {LABELLED_CTE} SELECT itemsku, oos_date FROM fz"


def attach_stockout_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each SKU's first stock-out day on every one of its rows."""
    out = labels.attach_stockout_date(clean_panel(spark, data_dir, columns=BOH))
    return out.select("itemsku", "daydate", "DailyBOH", "oos_date")


ATTACH_STOCKOUT_DATE_SQL = f"WITH {LABELLED_CTE} SELECT itemsku, daydate, DailyBOH, oos_date FROM lab"


def days_to_oos_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days left until the SKU's first stock-out; NULL after it or if none."""
    out = labels.label_panel(clean_panel(spark, data_dir, columns=BOH))
    return out.select("itemsku", "daydate", "oos_date", "days_to_oos")


DAYS_TO_OOS_LABEL_SQL = f"WITH {LABELLED_CTE} SELECT itemsku, daydate, oos_date, days_to_oos FROM lab"


def store_level_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels with (store, SKU) as the series key."""
    out = labels.label_panel(clean_panel(spark, data_dir, columns=BOH_STORE), keys=("storeid", "itemsku"))
    return out.select("storeid", "itemsku", "daydate", "oos_date", "days_to_oos")


STORE_LEVEL_LABELS_SQL = f"""WITH {CLEAN_PANEL_CTE},
s AS (SELECT storeid, itemsku, daydate,
             min(CASE WHEN DailyBOH = 0 THEN daydate END) OVER (PARTITION BY storeid, itemsku) AS oos_date
      FROM clean)
SELECT storeid, itemsku, daydate, oos_date,
       CASE WHEN date_diff('day', daydate, oos_date) >= 0 THEN CAST(date_diff('day', daydate, oos_date) AS INTEGER) END
         AS days_to_oos
FROM s"""


def always_zero_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs whose balance was exactly zero on every recorded day."""
    return labels.always_zero_skus(clean_panel(spark, data_dir, columns=BOH))


ALWAYS_ZERO_SKUS_SQL = f"WITH {LABELLED_CTE} SELECT itemsku FROM az"


def count_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct SKUs in the clean panel.

    De-duplication keeps every SKU-day, so the valid rows have the same SKUs;
    counting them directly saves the de-duplication exchange.
    """
    return valid_rows(spark, data_dir, columns=()).agg(F.count_distinct("itemsku").alias("skus"))


COUNT_SKUS_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT count(DISTINCT itemsku) AS skus FROM clean"


def zero_stock_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows whose balance is exactly 0."""
    return splits.zero_stock_rows(clean_panel(spark, data_dir, columns=BOH_STORE)).select("itemsku", "daydate", "storeid")


ZERO_STOCK_ROWS_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT itemsku, daydate, storeid FROM clean WHERE DailyBOH = 0"


def labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean rows that carry a days-to-stock-out label."""
    out = splits.labelled_rows(labels.label_panel(clean_panel(spark, data_dir, columns=BOH)))
    return out.select("itemsku", "daydate", "days_to_oos")


LABELLED_ROWS_SQL = f"WITH {LABELLED_CTE} SELECT itemsku, daydate, days_to_oos FROM lab WHERE days_to_oos IS NOT NULL"


def sort_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean panel in total order by SKU then day (a range-partitioned sort)."""
    return clean_panel(spark, data_dir).orderBy(F.col("itemsku").asc_nulls_last(), F.col("daydate").asc_nulls_last())


SORT_PANEL_SQL = f"WITH {CLEAN_PANEL_CTE} SELECT * FROM clean ORDER BY itemsku, daydate"

# ---------------------------------------------------------------------------
# Rolling features and the enriched panel


_ROLL_SQL = """stddev_samp(DailyBOH) OVER (PARTITION BY itemsku ORDER BY daydate ROWS BETWEEN {p} PRECEDING AND CURRENT ROW)"""
_MEAN_SQL = """avg(DailyBOH) OVER (PARTITION BY itemsku ORDER BY daydate ROWS BETWEEN {p} PRECEDING AND CURRENT ROW)"""


def rolling_boh_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing mean of the balance over each SKU's last 3 and 7 rows."""
    out = features.rolling_features(clean_panel(spark, data_dir, columns=BOH))
    return out.select("itemsku", "daydate", "boh_mean_3", "boh_mean_7")


ROLLING_BOH_MEAN_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT itemsku, daydate, {_MEAN_SQL.format(p=2)} AS boh_mean_3, {_MEAN_SQL.format(p=6)} AS boh_mean_7 FROM clean"""


def rolling_boh_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing sample std of the balance over each SKU's last 3 and 7 rows."""
    out = features.rolling_features(clean_panel(spark, data_dir, columns=BOH))
    return out.select("itemsku", "daydate", "boh_std_3", "boh_std_7")


ROLLING_BOH_STD_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT itemsku, daydate, coalesce({_ROLL_SQL.format(p=2)}, 0) AS boh_std_3,
       coalesce({_ROLL_SQL.format(p=6)}, 0) AS boh_std_7 FROM clean"""


def stockout_labels_with_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days to first stock-out and recent balance trend per SKU and day.

    Labels and rolling features share one partitioning by SKU, so the plan
    shuffles the clean panel once for all of them.
    """
    panel = clean_panel(spark, data_dir, columns=BOH)
    out = features.rolling_features(labels.label_panel(panel))
    return out.select(
        "itemsku", "daydate", "DailyBOH", "oos_date", "days_to_oos",
        "boh_mean_3", "boh_std_3", "boh_mean_7", "boh_std_7",
    )


_TREND_SELECT = f"""itemsku, daydate, DailyBOH, oos_date, days_to_oos,
       {_MEAN_SQL.format(p=2)} AS boh_mean_3, coalesce({_ROLL_SQL.format(p=2)}, 0) AS boh_std_3,
       {_MEAN_SQL.format(p=6)} AS boh_mean_7, coalesce({_ROLL_SQL.format(p=6)}, 0) AS boh_std_7"""

STOCKOUT_LABELS_WITH_TREND_SQL = f"WITH {LABELLED_CTE} SELECT {_TREND_SELECT} FROM lab"


def feature_panel(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The enriched panel before splitting, with split membership flags."""
    enriched = features.enrich_panel(clean_panel(spark, data_dir, cfg, columns=BOH), cfg)
    return enriched.select(
        "itemsku", "daydate", "DailyBOH", "is_holiday", "oos_date", "days_to_oos",
        "boh_mean_3", "boh_std_3", "boh_mean_7", "boh_std_7",
        splits.training_mask(cfg).alias("in_training"),
        splits.holdout_mask(cfg).alias("in_holdout"),
    )


FEATURE_PANEL_SQL = f"""WITH {LABELLED_CTE}
SELECT itemsku, daydate, DailyBOH,
       CASE WHEN daydate IN (DATE '2024-11-28', DATE '2024-11-29', DATE '2024-11-30') THEN 1 ELSE 0 END AS is_holiday,
       oos_date, days_to_oos,
       {_MEAN_SQL.format(p=2)} AS boh_mean_3, coalesce({_ROLL_SQL.format(p=2)}, 0) AS boh_std_3,
       {_MEAN_SQL.format(p=6)} AS boh_mean_7, coalesce({_ROLL_SQL.format(p=6)}, 0) AS boh_std_7,
       daydate <= DATE '2024-11-25' AND days_to_oos IS NOT NULL AND itemsku NOT IN (SELECT itemsku FROM az)
         AS in_training,
       daydate > DATE '2024-11-25' AS in_holdout
FROM lab"""

# ---------------------------------------------------------------------------
# SKU classes


def never_stockout_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs that never reach a zero balance, with row count and lowest balance."""
    panel = clean_panel(spark, data_dir, columns=BOH)
    return (
        panel.groupBy("itemsku")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.min("DailyBOH").alias("min_boh"),
            F.bool_or(is_zero("DailyBOH")).alias("_any_zero"),
        )
        .filter(~F.col("_any_zero"))
        .drop("_any_zero")
    )


NEVER_STOCKOUT_SKUS_SQL = f"""WITH {CLEAN_PANEL_CTE}
SELECT itemsku, count(*) AS rows, min(DailyBOH) AS min_boh FROM clean GROUP BY itemsku
HAVING NOT bool_or(coalesce(DailyBOH = 0, false))"""


def restock_facts(panel: DataFrame) -> DataFrame:
    """Per-row facts about the first restock after the first stock-out."""
    w = Window.partitionBy("itemsku")
    out = labels.attach_stockout_date(panel)
    after = F.col("daydate") > F.col("oos_date")
    restock_day = F.when(after & (F.col("DailyBOH") > 0), F.col("daydate"))
    return out.withColumn("_restock", F.min(restock_day).over(w)).withColumn("_after", after)


def restocked_after_stockout(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs restocked after their first stock-out, and whether they ran out again."""
    facts = restock_facts(clean_panel(spark, data_dir, columns=BOH))
    return (
        facts.filter(F.col("_restock").isNotNull())
        .groupBy("itemsku")
        .agg(
            F.first("oos_date").alias("oos_date"),
            F.first("_restock").alias("restock_date"),
            F.bool_or((F.col("daydate") > F.col("_restock")) & is_zero("DailyBOH")).alias("zero_again"),
            F.count(F.when(F.col("_after"), F.lit(1))).alias("unlabelled_rows"),
        )
    )


RESTOCKED_AFTER_STOCKOUT_SQL = f"""WITH {LABELLED_CTE},
r AS (SELECT itemsku, min(daydate) AS restock_date FROM lab WHERE daydate > oos_date AND DailyBOH > 0 GROUP BY itemsku)
SELECT l.itemsku, any_value(l.oos_date) AS oos_date, any_value(r.restock_date) AS restock_date,
       bool_or(l.daydate > r.restock_date AND coalesce(l.DailyBOH = 0, false)) AS zero_again,
       count(*) FILTER (WHERE l.daydate > l.oos_date) AS unlabelled_rows
FROM lab l JOIN r USING (itemsku) GROUP BY l.itemsku"""


def sku_profiles(panel: DataFrame) -> DataFrame:
    """One row per SKU summarising its month and its stock-out class."""
    facts = restock_facts(panel)
    latest = F.max_by(F.col("storeid"), F.col("daydate"))
    prof = facts.groupBy("itemsku").agg(
        latest.alias("storeid"),
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(is_zero("DailyBOH"), F.lit(1))).alias("zero_days"),
        F.count(F.when(F.col("DailyBOH").isNull(), F.lit(1))).alias("missing_boh_days"),
        F.min("daydate").alias("first_day"),
        F.max("daydate").alias("last_day"),
        F.first("oos_date").alias("oos_date"),
        F.bool_and(is_zero("DailyBOH")).alias("_always_zero"),
        F.max(F.col("_restock").isNotNull()).alias("_restocked"),
    )
    profile = (
        F.when(F.col("_always_zero"), F.lit("always_zero"))
        .when(F.col("oos_date").isNull(), F.lit("never_out"))
        .when(F.col("_restocked"), F.lit("restocked"))
        .otherwise(F.lit("ran_out"))
    )
    return prof.withColumn("profile", profile).drop("_always_zero", "_restocked")


def sku_stockout_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-SKU month profile: days, zero days, first stock-out and class."""
    return sku_profiles(clean_panel(spark, data_dir, columns=BOH_STORE))


SKU_PROFILE_CTE = (
    LABELLED_CTE
    + """, r AS (SELECT itemsku, min(daydate) AS restock_date FROM lab
                 WHERE daydate > oos_date AND DailyBOH > 0 GROUP BY itemsku),
prof AS (SELECT itemsku, arg_max_null(storeid, daydate) AS storeid, count(*) AS days,
       count(*) FILTER (WHERE DailyBOH = 0) AS zero_days,
       count(*) FILTER (WHERE DailyBOH IS NULL) AS missing_boh_days,
       min(daydate) AS first_day, max(daydate) AS last_day, any_value(oos_date) AS oos_date,
       CASE WHEN bool_and(coalesce(DailyBOH = 0, false)) THEN 'always_zero'
            WHEN any_value(oos_date) IS NULL THEN 'never_out'
            WHEN itemsku IN (SELECT itemsku FROM r) THEN 'restocked'
            ELSE 'ran_out' END AS profile
FROM lab GROUP BY itemsku)"""
)

SKU_STOCKOUT_PROFILE_SQL = f"WITH {SKU_PROFILE_CTE} SELECT * FROM prof"
