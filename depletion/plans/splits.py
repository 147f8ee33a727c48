"""Queries about the time split, SKU sets, folds and the feature list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import DEFAULT, PanelConfig
from depletion.model.features import feature_columns as feature_list
from depletion.operators import folds, labels, splits
from depletion.operators.features import as_date
from depletion.operators.ranking import global_row_index
from depletion.plans.panel import BOH, LABELLED_CTE, clean_panel, enriched_panel, raw_extract


def split_tables(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT, exclude_always_zero=None,
                 columns=None):
    """(training, holdout) tables as the preprocessing job writes them.

    With ``columns`` only the source columns those need are read.
    """
    enriched = enriched_panel(spark, data_dir, cfg, columns)
    train, hold = splits.time_split(enriched, cfg, exclude_always_zero)
    cols = [c for c in enriched.columns if c != "_always_zero"]
    return train.select(*cols), hold.select(*cols)


TRAIN_CTE = (
    LABELLED_CTE
    + ", train AS (SELECT * FROM lab WHERE daydate <= DATE '2024-11-25' AND days_to_oos IS NOT NULL"
    " AND itemsku NOT IN (SELECT itemsku FROM az))"
    ", hold AS (SELECT * FROM lab WHERE daydate > DATE '2024-11-25')"
)


def time_split_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled rows on or before the cut-off, without always-zero SKUs."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    return train.select("itemsku", "daydate", "days_to_oos")


TIME_SPLIT_TRAINING_SQL = f"WITH {TRAIN_CTE} SELECT itemsku, daydate, days_to_oos FROM train"


def time_split_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every clean row after the cut-off, labelled or not."""
    _, hold = split_tables(spark, data_dir, columns=BOH)
    return hold.select("itemsku", "daydate", "DailyBOH", "days_to_oos")


TIME_SPLIT_HOLDOUT_SQL = f"WITH {TRAIN_CTE} SELECT itemsku, daydate, DailyBOH, days_to_oos FROM hold"


def training_rows_as_written(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Training rows with the always-zero exclusion switched off, flagged.

    The historical code compared text keys with numeric keys, so its
    exclusion matched nothing; this keeps those rows and marks them.
    """
    enriched = enriched_panel(spark, data_dir, cfg, BOH)
    out = enriched.filter(splits.training_mask(cfg, exclude_always_zero=False))
    return out.select("itemsku", "daydate", "days_to_oos", F.col("_always_zero").alias("always_zero"))


TRAINING_ROWS_AS_WRITTEN_SQL = f"""WITH {TRAIN_CTE}
SELECT itemsku, daydate, days_to_oos, itemsku IN (SELECT itemsku FROM az) AS always_zero
FROM lab WHERE daydate <= DATE '2024-11-25' AND days_to_oos IS NOT NULL"""


def observed_oos_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training SKUs plus SKUs with a zero balance in the hold-out."""
    train, hold = split_tables(spark, data_dir, columns=BOH)
    return splits.observed_oos_skus(train, hold)


OBSERVED_OOS_SKUS_SQL = f"""WITH {TRAIN_CTE},
u AS (SELECT itemsku, true AS t, false AS h FROM train
      UNION ALL SELECT itemsku, false, true FROM hold WHERE DailyBOH = 0)
SELECT itemsku, bool_or(t) AS in_training, bool_or(h) AS zero_in_holdout FROM u GROUP BY itemsku"""


def stockout_after_cutoff_rows(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Training rows whose label looks past the cut-off."""
    train, _ = split_tables(spark, data_dir, cfg, columns=BOH)
    return train.filter(F.col("oos_date") > F.lit(as_date(cfg.cutoff))).select(
        "itemsku", "daydate", "oos_date", "days_to_oos"
    )


STOCKOUT_AFTER_CUTOFF_ROWS_SQL = f"""WITH {TRAIN_CTE}
SELECT itemsku, daydate, oos_date, days_to_oos FROM train WHERE oos_date > DATE '2024-11-25'"""


def leak_free_labels(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Labels and always-zero status from the training window only."""
    early = clean_panel(spark, data_dir, cfg, columns=BOH).filter(F.col("daydate") <= F.lit(as_date(cfg.cutoff)))
    lab = labels.label_panel(early, cfg).withColumn("_az", labels.always_zero_flag(cfg))
    return lab.filter(F.col("days_to_oos").isNotNull() & ~F.col("_az")).select(
        "itemsku", "daydate", "oos_date", "days_to_oos"
    )


LEAK_FREE_LABELS_SQL = """WITH {cte},
e AS (SELECT * FROM clean WHERE daydate <= DATE '2024-11-25'),
ez AS (SELECT itemsku, min(CASE WHEN DailyBOH = 0 THEN daydate END) AS oos_date,
              bool_and(coalesce(DailyBOH = 0, false)) AS az FROM e GROUP BY itemsku),
l AS (SELECT e.itemsku, e.daydate, ez.oos_date, ez.az,
             CASE WHEN date_diff('day', e.daydate, ez.oos_date) >= 0
                  THEN CAST(date_diff('day', e.daydate, ez.oos_date) AS INTEGER) END AS days_to_oos
      FROM e JOIN ez USING (itemsku))
SELECT itemsku, daydate, oos_date, days_to_oos FROM l WHERE days_to_oos IS NOT NULL AND NOT az""".format(
    cte=LABELLED_CTE
)


def training_period_of(train: DataFrame) -> DataFrame:
    """First and last training day and the text 'YYYY-MM-DD to YYYY-MM-DD'."""
    agg = train.agg(F.min("daydate").alias("period_start"), F.max("daydate").alias("period_end"))
    text = F.concat(
        F.date_format("period_start", "yyyy-MM-dd"), F.lit(" to "), F.date_format("period_end", "yyyy-MM-dd")
    )
    return agg.withColumn("training_period", text)


def training_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date range the training rows actually cover."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    return training_period_of(train)


TRAINING_PERIOD_SQL = f"""WITH {TRAIN_CTE}
SELECT min(daydate) AS period_start, max(daydate) AS period_end,
       strftime(min(daydate), '%Y-%m-%d') || ' to ' || strftime(max(daydate), '%Y-%m-%d') AS training_period
FROM train"""


def distinct_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct SKUs of the training table."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    return splits.distinct_skus(train)


DISTINCT_SKUS_SQL = f"WITH {TRAIN_CTE} SELECT DISTINCT itemsku FROM train"


def group_folds_balanced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five SKU-grouped folds with balanced row counts, deterministic."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    return folds.balanced_folds(train.select("itemsku"), 5)


GROUP_FOLDS_BALANCED_SQL = f"""WITH {TRAIN_CTE},
c AS (SELECT itemsku, count(*) AS rows FROM train GROUP BY itemsku),
r AS (SELECT itemsku, rows, (row_number() OVER (ORDER BY rows DESC, itemsku ASC) - 1) % 10 AS m FROM c)
SELECT itemsku, rows, CAST(CASE WHEN m < 5 THEN m ELSE 9 - m END AS INTEGER) AS fold FROM r"""


def group_kfold_greedy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest-first greedy SKU folds with their processing order."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    return folds.greedy_folds(train.select("itemsku"), 5)


def hash_group_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKU folds from a hash of the key, for catalogues too large to rank."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    return folds.hash_folds(train.select("itemsku"), 5)


def category_index(train: DataFrame, key: str = "itemsku") -> DataFrame:
    """0-based rank of each distinct SKU by its decimal text."""
    skus = train.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_txt", F.col(key).cast("string"))
    ranked = global_row_index(skus, [F.col("_txt").asc()], "sku_index")
    return ranked.select(key, F.col("sku_index").cast(T.IntegerType()).alias("sku_index"))


def sku_category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary code of each training SKU, in text order of the key."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    return category_index(train)


SKU_CATEGORY_INDEX_SQL = f"""WITH {TRAIN_CTE}
SELECT itemsku, CAST(row_number() OVER (ORDER BY CAST(itemsku AS VARCHAR)) - 1 AS INTEGER) AS sku_index
FROM (SELECT DISTINCT itemsku FROM train)"""


def feature_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's features from the training table schema, in order."""
    train, _ = split_tables(spark, data_dir)
    numeric, categorical = feature_list(train.schema)
    rows = [(i, f, "numeric") for i, f in enumerate(numeric)]
    rows += [(len(numeric) + i, f, "categorical") for i, f in enumerate(categorical)]
    schema = "position int, feature string, kind string"
    return spark.createDataFrame(rows, schema)


def panel_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw input, clean panel and both splits."""
    raw = raw_extract(spark, data_dir)
    panel = clean_panel(spark, data_dir)
    train, hold = split_tables(spark, data_dir)
    parts = []
    for stage, df in (("raw", raw), ("clean", panel), ("training", train), ("holdout", hold)):
        parts.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(stage).alias("stage"), "rows", F.lit(len(df.columns)).cast(T.IntegerType()).alias("columns")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PANEL_SHAPE_SQL = f"""WITH {TRAIN_CTE}
SELECT 'raw' AS stage, count(*) AS rows, 27 AS columns FROM inventory_daily
UNION ALL SELECT 'clean', count(*), 27 FROM clean
UNION ALL SELECT 'training', count(*), 34 FROM train
UNION ALL SELECT 'holdout', count(*), 34 FROM hold"""
