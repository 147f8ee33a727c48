"""Scoring rules and error metrics checked with a fixed stand-in prediction.

A fitted model has no closed-form answer, so these queries apply the scoring
and metric steps to ``pred = DailyBOH / 32 - 0.5``, a model-free prediction
that is exact in binary and produces negatives and exact .5 ties. The same
operators run unchanged on real model output in the training and scoring
jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.operators import folds, labels, metrics, scoring
from depletion.plans.panel import BOH, clean_panel
from depletion.plans.splits import TRAIN_CTE, split_tables


def _holdout_with_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    _, hold = split_tables(spark, data_dir, columns=BOH)
    return hold.withColumn("pred", scoring.standin_prediction())


_STANDIN = "(DailyBOH / 32.0 - 0.5)"
EVAL_CTE = TRAIN_CTE + f", ev AS (SELECT *, {_STANDIN} AS pred, abs(days_to_oos - {_STANDIN}) AS ae FROM hold " \
    "WHERE days_to_oos IS NOT NULL AND DailyBOH IS NOT NULL)"


def whole_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in prediction on hold-out rows turned into whole days."""
    out = scoring.add_whole_days(_holdout_with_standin(spark, data_dir))
    return out.select("itemsku", "daydate", "pred", "pred_days")


WHOLE_DAYS_SQL = f"""WITH {TRAIN_CTE}
SELECT itemsku, daydate, {_STANDIN} AS pred,
       CAST(round_even(CASE WHEN {_STANDIN} < 0 THEN 0.0 ELSE {_STANDIN} END, 0) AS INTEGER) AS pred_days
FROM hold"""


def _overridden(spark: SparkSession, data_dir: str) -> DataFrame:
    days = scoring.add_whole_days(_holdout_with_standin(spark, data_dir))
    az = labels.always_zero_skus(clean_panel(spark, data_dir, columns=BOH))
    return scoring.override_skus(days, az)


def override_permanent_oos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-day predictions with always-zero SKUs forced to 0 and marked."""
    return _overridden(spark, data_dir).select("itemsku", "daydate", "overridden", "pred_days_to_oos")


_OVERRIDE_CTE = f"""{TRAIN_CTE},
wd AS (SELECT itemsku, daydate,
              CAST(round_even(CASE WHEN {_STANDIN} < 0 THEN 0.0 ELSE {_STANDIN} END, 0) AS INTEGER) AS pred_days
       FROM hold),
ov AS (SELECT itemsku, daydate, itemsku IN (SELECT itemsku FROM az) AS overridden,
              CASE WHEN itemsku IN (SELECT itemsku FROM az) THEN 0 ELSE pred_days END AS pred_days_to_oos FROM wd)"""

OVERRIDE_PERMANENT_OOS_SQL = f"WITH {_OVERRIDE_CTE} SELECT * FROM ov"


def stockout_risk_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out day plus predicted whole days: the day stock is expected to run out."""
    out = scoring.add_risk_date(_overridden(spark, data_dir))
    return out.select("itemsku", "daydate", "pred_days_to_oos", "oos_risk_date")


STOCKOUT_RISK_DATES_SQL = f"""WITH {_OVERRIDE_CTE}
SELECT itemsku, daydate, pred_days_to_oos, CAST(daydate + pred_days_to_oos AS DATE) AS oos_risk_date FROM ov"""


def holdout_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-weighted MAE of the raw stand-in on labelled hold-out rows."""
    return metrics.mean_abs_error(_holdout_with_standin(spark, data_dir))


HOLDOUT_MAE_SQL = f"WITH {EVAL_CTE} SELECT count(*) AS rows, avg(ae) AS mae FROM ev"


def holdout_median_ae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median absolute error of the raw stand-in on labelled hold-out rows."""
    return metrics.median_abs_error(_holdout_with_standin(spark, data_dir))


HOLDOUT_MEDIAN_AE_SQL = f"WITH {EVAL_CTE} SELECT count(*) AS rows, quantile_cont(ae, 0.5) AS medae FROM ev"


def per_sku_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stand-in MAE per SKU over its labelled hold-out rows."""
    return metrics.per_sku_mae(_holdout_with_standin(spark, data_dir))


PER_SKU_MAE_SQL = f"WITH {EVAL_CTE} SELECT itemsku, count(*) AS rows, avg(ae) AS item_mae FROM ev GROUP BY itemsku"


def sku_error_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, std, min, p50/p75/p90 and max of per-SKU errors."""
    return metrics.error_distribution(metrics.per_sku_mae(_holdout_with_standin(spark, data_dir)))


SKU_ERROR_DISTRIBUTION_SQL = f"""WITH {EVAL_CTE},
p AS (SELECT itemsku, avg(ae) AS m FROM ev GROUP BY itemsku)
SELECT count(m) AS count, avg(m) AS mean, stddev_samp(m) AS std, min(m) AS min,
       quantile_cont(m, 0.5) AS p50, quantile_cont(m, 0.75) AS p75, quantile_cont(m, 0.9) AS p90, max(m) AS max
FROM p"""


def cv_fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population std of per-fold stand-in MAE over balanced folds."""
    train, _ = split_tables(spark, data_dir, columns=BOH)
    assigned = folds.balanced_folds(train.select("itemsku"), 5).select("itemsku", "fold")
    scored = train.join(assigned, "itemsku").withColumn("pred", scoring.standin_prediction())
    ev = metrics.evaluated_rows(scored)
    per_fold = ev.groupBy("fold").agg(F.avg("_ae").alias("mae"))
    return metrics.fold_summary(per_fold)


CV_FOLD_SUMMARY_SQL = f"""WITH {TRAIN_CTE},
c AS (SELECT itemsku, count(*) AS rows FROM train GROUP BY itemsku),
r AS (SELECT itemsku, (row_number() OVER (ORDER BY rows DESC, itemsku ASC) - 1) % 10 AS m FROM c),
f AS (SELECT itemsku, CASE WHEN m < 5 THEN m ELSE 9 - m END AS fold FROM r),
pf AS (SELECT fold, avg(abs(days_to_oos - {_STANDIN})) AS mae FROM train JOIN f USING (itemsku)
       WHERE DailyBOH IS NOT NULL GROUP BY fold)
SELECT CAST(count(mae) AS INTEGER) AS folds, avg(mae) AS cv_mae_mean, stddev_pop(mae) AS cv_mae_std FROM pf"""


def holdout_evaluation(hold: DataFrame) -> DataFrame:
    """One row always: hold-out size, labelled rows, evaluated SKUs, MAE and median."""
    ev = metrics.evaluated_rows(hold)
    sizes = hold.agg(
        F.count(F.lit(1)).alias("holdout_rows"),
        F.count(F.col("days_to_oos")).alias("labelled_rows"),
    )
    from depletion.operators.ranking import exact_quantiles

    q = exact_quantiles(
        ev, "_ae", {"holdout_medae": 0.5},
        {"skus": F.count_distinct("itemsku"), "holdout_mae": F.avg("_ae")},
    )
    # Both sides are single-row aggregates; join them on a constant key.
    return sizes.withColumn("_k", F.lit(1)).join(q.withColumn("_k", F.lit(1)), "_k").select(
        "holdout_rows", "labelled_rows", "skus", "holdout_mae", "holdout_medae"
    )


def holdout_evaluation_standin(spark: SparkSession, data_dir: str) -> DataFrame:
    """The hold-out evaluation step as one row, tolerating no labelled rows."""
    return holdout_evaluation(_holdout_with_standin(spark, data_dir))


HOLDOUT_EVALUATION_STANDIN_SQL = f"""WITH {EVAL_CTE}
SELECT (SELECT count(*) FROM hold) AS holdout_rows, (SELECT count(days_to_oos) FROM hold) AS labelled_rows,
       count(DISTINCT itemsku) AS skus, avg(ae) AS holdout_mae, quantile_cont(ae, 0.5) AS holdout_medae FROM ev"""


def constant_baseline_mae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out MAE of predicting the training label mean or median.

    The training label is a whole day count, so the exact median's buffer
    holds at most one entry per distinct day count.
    """
    train, hold = split_tables(spark, data_dir, columns=BOH)
    y = F.col("days_to_oos").cast(T.DoubleType())
    consts = train.agg(F.avg(y).alias("mean_value"), F.median(y).alias("median_value")).withColumn("_k", F.lit(1))
    lab = hold.filter(F.col("days_to_oos").isNotNull()).select(y.alias("_y"), F.lit(1).alias("_k"))
    # ``consts`` is one row, so the equi-join on the constant key is a lookup.
    errs = lab.join(F.broadcast(consts), "_k").agg(
        F.avg(F.abs(F.col("_y") - F.col("mean_value"))).alias("mean_mae"),
        F.avg(F.abs(F.col("_y") - F.col("median_value"))).alias("median_mae"),
    ).withColumn("_k", F.lit(1))
    both = consts.join(errs, "_k")
    return both.select(
        F.explode(F.array(
            F.struct(F.lit("train_mean").alias("baseline"), F.col("mean_value").alias("value"),
                     F.col("mean_mae").alias("mae")),
            F.struct(F.lit("train_median").alias("baseline"), F.col("median_value").alias("value"),
                     F.col("median_mae").alias("mae")),
        )).alias("b")
    ).select("b.*")


CONSTANT_BASELINE_MAE_SQL = f"""WITH {TRAIN_CTE},
k AS (SELECT 'train_mean' AS baseline, avg(days_to_oos) AS value FROM train
      UNION ALL SELECT 'train_median', quantile_cont(days_to_oos, 0.5) FROM train),
l AS (SELECT days_to_oos FROM hold WHERE days_to_oos IS NOT NULL)
SELECT baseline, value, (SELECT avg(abs(days_to_oos - value)) FROM l) AS mae FROM k"""


def approx_holdout_median_ae(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median absolute error with a bounded-memory quantile sketch."""
    ev = metrics.evaluated_rows(_holdout_with_standin(spark, data_dir))
    return ev.agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("_ae", 0.5, 10000).alias("approx_medae"),
    )


def approx_sku_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50/p75/p90 of per-SKU hold-out error, per store."""
    per_sku = metrics.per_sku_mae(_holdout_with_standin(spark, data_dir))
    stores = clean_panel(spark, data_dir, columns=("storeid",)).groupBy("itemsku").agg(F.max_by("storeid", "daydate").alias("storeid"))
    joined = per_sku.join(stores, "itemsku")
    q = F.percentile_approx("item_mae", [0.5, 0.75, 0.9], 10000)
    return joined.groupBy("storeid").agg(F.count(F.lit(1)).alias("skus"), q.alias("_q")).select(
        "storeid", "skus", F.col("_q")[0].alias("q50"), F.col("_q")[1].alias("q75"), F.col("_q")[2].alias("q90")
    )
