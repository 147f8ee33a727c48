"""Monthly jobs: splits, registry and a new model for every month of extracts.

Each month is prepared alone: labels, rolling features and always-zero SKUs see no other month.
One table holds all months, a partition each, so a rerun of one month replaces that partition only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depletion.config import DEFAULT, ModelConfig, PanelConfig
from depletion.functions.columns import nan_to_null
from depletion.model.regressor import fit_models
from depletion.operators import cleaning, features, labels, metrics
from depletion.session import fresh_dir
from depletion.sources.continuous import ContinuousPanel
from depletion.sources.extract import read_table

_SERIES = ("itemsku", "month")


def months_panel(spark: SparkSession, data_dir: str, columns: tuple[str, ...] | None = None) -> DataFrame:
    """The clean panel of the monthly extracts: the latest version of every SKU-day, NaN as NULL.

    With ``columns`` only these are read beside the keys and the extraction time.
    """
    raw = read_table(spark, data_dir, "inventory_months").where("itemsku IS NOT NULL AND daydate IS NOT NULL")
    if columns is not None:
        raw = raw.select("itemsku", "daydate", *columns, "extracted_at")
    doubles = {c: nan_to_null(c) for c, kind in raw.dtypes if kind == "double"}
    return cleaning.dedupe_sku_days(raw.withColumns(doubles))


MONTHS_PANEL_CTE = """months AS (SELECT * REPLACE (CASE WHEN NOT isnan(DailyBOH) THEN DailyBOH END AS DailyBOH)
FROM inventory_months QUALIFY row_number() OVER (PARTITION BY itemsku, daydate ORDER BY extracted_at DESC) = 1)"""


def build_continuous_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the monthly extracts, in the order of their delivery, into one panel with next-stock-out labels."""
    raw = read_table(spark, data_dir, "inventory_months")
    panel = ContinuousPanel(spark, fresh_dir(spark, "continuous-panel"))
    delivered = F.trunc("extracted_at", "month")
    for month in [r[0] for r in raw.select(delivered.alias("m")).distinct().orderBy("m").collect()]:
        panel.add(raw.where(delivered.eqNullSafe(F.lit(month))))
    return panel.read()


BUILD_CONTINUOUS_PANEL_SQL = f"""WITH {MONTHS_PANEL_CTE},
n AS (SELECT *, min(CASE WHEN DailyBOH = 0 THEN daydate END) OVER
             (PARTITION BY itemsku ORDER BY daydate ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS next_oos FROM months)
SELECT itemsku, daydate, DailyBOH, next_oos AS next_oos_date,
       CAST(date_diff('day', daydate, next_oos) AS INTEGER) AS days_to_next_oos,
       avg(DailyBOH) OVER w3 AS boh_mean_3, coalesce(stddev_samp(DailyBOH) OVER w3, 0) AS boh_std_3,
       avg(DailyBOH) OVER w7 AS boh_mean_7, coalesce(stddev_samp(DailyBOH) OVER w7, 0) AS boh_std_7
FROM n WINDOW w3 AS (PARTITION BY itemsku ORDER BY daydate ROWS BETWEEN 2 PRECEDING AND CURRENT ROW),
              w7 AS (PARTITION BY itemsku ORDER BY daydate ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""


def preprocess_months(panel: DataFrame, calendar: DataFrame, out_root: str, cfg: PanelConfig = DEFAULT,
                      holdout_days: int = 5) -> DataFrame:
    """Write the splits and the always-zero registry of every month in ``panel``; one summary row per month.

    The last ``holdout_days`` days of a month are its hold-out. In the table ``splits`` every row is
    marked as training, holdout or neither (NULL); ``registry`` has the month's always-zero SKUs, and one row with a
    count of 0 and no SKU if there are none. Both are partitioned by month.
    """
    spark, keys = panel.sparkSession, _SERIES
    rows = panel.withColumn("month", F.trunc(cfg.date_col, "month"))
    rows = features.flag_holidays_from_calendar(rows, calendar, cfg)
    rows = features.rolling_features(labels.label_panel(rows, cfg, keys), cfg, keys)
    rows = rows.withColumn("always_zero", labels.always_zero_flag(cfg, keys))
    cut_off = F.date_sub(F.last_day("month"), holdout_days)
    chosen = F.col(cfg.label_col).isNotNull() & ~F.col("always_zero")
    rows = rows.withColumn("split", F.when(F.col(cfg.date_col) > cut_off, "holdout").when(chosen, "training"))
    path = fresh_dir(spark, "months")
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)

    def publish(df: DataFrame, name: str) -> None:
        df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(f"{out_root}/{name}")

    # Rows of a month go to several files, by SKU.
    publish(rows.repartition("month", F.pmod(F.xxhash64("itemsku"), F.lit(32))).sortWithinPartitions("month", "itemsku", "daydate"), "splits")
    empty = rows.where("always_zero").select("month", "itemsku").distinct()
    counts = rows.groupBy("month").agg(F.count_distinct(F.when(F.col("always_zero"), F.col("itemsku"))).alias("sku_count"))
    publish(counts.join(empty, "month", "left").select("month", "sku_count", F.col("itemsku").cast("string").alias("itemsku")), "registry")
    return rows.groupBy("month").agg(
        F.first(cut_off).alias("cut_off"),
        F.count(F.lit(1)).alias("panel_rows"),
        F.count_distinct("itemsku").alias("skus"),
        F.count_distinct(F.when(F.col("always_zero"), F.col("itemsku"))).alias("always_zero_skus"),
        F.sum(cfg.holiday_col).cast("long").alias("holiday_rows"),
        F.count_if(F.col("split") == "training").alias("training_rows"),
        F.count_if(F.col("split") == "holdout").alias("holdout_rows"),
    )


def preprocess_monthly_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare every month of the monthly extracts; one summary row per month."""
    return preprocess_months(months_panel(spark, data_dir), read_table(spark, data_dir, "holiday_calendar"),
                             fresh_dir(spark, "monthly-splits"))


PREPROCESS_MONTHLY_SPLITS_SQL = f"""WITH {MONTHS_PANEL_CTE},
m AS (SELECT *, CAST(date_trunc('month', daydate) AS DATE) AS month FROM months),
s AS (SELECT month, itemsku, min(daydate) FILTER (WHERE DailyBOH = 0) AS oos, bool_and(coalesce(DailyBOH = 0, false)) AS az
      FROM m GROUP BY month, itemsku),
r AS (SELECT m.*, oos, az, CAST(last_day(month) - 5 AS DATE) AS cut_off,
             daydate IN (SELECT holiday_date FROM holiday_calendar) AS holiday FROM m JOIN s USING (month, itemsku))
SELECT month, any_value(cut_off) AS cut_off, count(*) AS panel_rows, count(DISTINCT itemsku) AS skus,
       count(DISTINCT itemsku) FILTER (WHERE az) AS always_zero_skus, count(*) FILTER (WHERE holiday) AS holiday_rows,
       count(*) FILTER (WHERE daydate <= cut_off AND daydate <= oos AND NOT az) AS training_rows,
       count(*) FILTER (WHERE daydate > cut_off) AS holdout_rows
FROM r GROUP BY month"""


def retrain(spark: SparkSession, splits_path: str, out_root: str, cfg: ModelConfig = ModelConfig(),
            label: str = "days_to_oos") -> DataFrame:
    """Fit a model on each month's training rows and measure it on the month that follows.

    All months grow together in one fit. Months without training rows or without a
    following month have no model. Every model is saved as ``models/YYYYMM``, and each
    month's run record is appended to ``runs``.
    """
    rows = spark.read.parquet(splits_path)
    number = F.date_format("month", "yyyyMM").cast("int")
    before = F.date_format(F.add_months("month", -1), "yyyyMM").cast("int")
    followed = rows.select(before.alias("model")).distinct()
    features_of = rows.drop("month", "split", "always_zero")
    train = rows.where("split = 'training'").select(*features_of.columns, number.alias("model"))
    models = fit_models(train.join(F.broadcast(followed), "model", "left_semi"), cfg, label)
    schema = "train_month date, eval_month date, training_rows bigint, eval_rows bigint, mae double, baseline_mae double"
    if not models.trees:
        return spark.createDataFrame([], schema)
    for month in models.trees:
        models[month].save(f"{out_root}/models/{month}")
    later = rows.select(*features_of.columns, before.alias("model")).where(
        F.col("model").isin(list(models.trees)) & F.col(label).isNotNull())
    scored = models.transform(later, F.col("model")).withColumn("base", models.mean_label(F.col("model")))
    errors = scored.groupBy("model").agg(
        F.count(F.lit(1)).alias("eval_rows"), F.avg(metrics.abs_error(label, "pred")).alias("mae"),
        F.avg(metrics.abs_error(label, "base")).alias("baseline_mae"))
    month = F.to_date(F.concat(F.col("model").cast("string"), F.lit("01")), "yyyyMMdd")
    sizes = train.where(F.col("model").isin(list(models.trees))).groupBy("model").agg(F.count(F.lit(1)).alias("training_rows"))
    record = sizes.join(errors, "model", "left").select(
        month.alias("train_month"), F.add_months(month, 1).alias("eval_month"), "training_rows",
        F.coalesce("eval_rows", F.lit(0)).alias("eval_rows"), "mae", "baseline_mae")
    path = fresh_dir(spark, "retraining")
    record.write.parquet(path)
    record = spark.read.schema(schema).parquet(path)
    settings = F.create_map(*[F.lit(v) for pair in cfg.hyperparams().items() for v in pair])
    record.withColumns({"generated_on": F.current_timestamp(), "hyperparams": settings}).write.mode("append").json(f"{out_root}/runs")
    return record


def retrain_monthly(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Prepare all months, fit a model on each and measure it on the next; one row per fitted month."""
    out = fresh_dir(spark, "monthly-models")
    preprocess_months(months_panel(spark, data_dir), read_table(spark, data_dir, "holiday_calendar"), out)
    return retrain(spark, f"{out}/splits", out, cfg)
