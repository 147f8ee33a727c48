"""The training job and the model queries built on it.

``run_training`` fits the models of a cross-validation by SKU and the final one on
all training rows together, evaluates the hold-out, saves the model, writes the per-SKU hold-out
error table and appends a run record. The query functions below reuse one
fitted model per data folder and process, since fitting is the expensive
step.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import ModelConfig
from depletion.model.regressor import StockoutModel, fit_model, fit_models, importance
from depletion.operators import folds as fold_rules
from depletion.operators import metrics
from depletion.operators.ranking import exact_quantiles
from depletion.plans.preprocess import prepared
from depletion.plans.splits import training_period_of
from depletion.session import fresh_dir, work_dir


def fit_folds(train: DataFrame, assigned: DataFrame, cfg: ModelConfig, label: str = "days_to_oos",
              final: bool = False) -> tuple[DataFrame, StockoutModel | None]:
    """Fit one model per fold on the rows of all other folds, and with ``final`` one on all rows, in one run.

    Returns every labelled row with its ``fold``, ``pred`` from the model that has not seen its
    fold, and ``base``, the mean label of the other folds. SKU and fold go together, so a row's SKU is
    unknown to that model and scores as missing.
    """
    spark = train.sparkSession
    path = fresh_dir(spark, "folds")
    train.where(F.col(label).isNotNull()).join(assigned.select("itemsku", "fold"), "itemsku").write.parquet(path)
    data = spark.read.parquet(path)
    folds = sorted(r[0] for r in data.select("fold").distinct().collect())
    numbers = folds + ([-1] if final else [])
    if not folds:
        return data.withColumns({"pred": F.lit(None).cast("double"), "base": F.lit(None).cast("double")}), None
    of_others = F.explode(F.filter(F.array(*[F.lit(n) for n in numbers]), lambda m: m != F.col("fold")))
    models = fit_models(data.withColumn("model", of_others).drop("fold"), cfg, label)
    scored = models.transform(data, F.col("fold")).withColumn("base", models.mean_label(F.col("fold")))
    return scored, models[-1] if final else None


def fold_errors(scored: DataFrame, label: str = "days_to_oos") -> DataFrame:
    """Rows, SKUs and errors of every fold; ``baseline_mae`` is that of predicting the other folds' mean label."""
    return scored.groupBy("fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("itemsku").alias("skus"),
        F.avg(metrics.abs_error(label, "pred")).alias("mae"),
        F.avg(metrics.abs_error(label, "base")).alias("baseline_mae"),
    )


def cross_validate(train: DataFrame, assigned: DataFrame, cfg: ModelConfig, label: str = "days_to_oos") -> DataFrame:
    """Fit on k-1 folds, score the held-out fold, k times; one row per fold."""
    return fold_errors(fit_folds(train, assigned, cfg, label)[0], label)


def evaluate_holdout(scored: DataFrame, label: str = "days_to_oos", pred: str = "pred") -> DataFrame:
    """Per-SKU rows plus one overall row (itemsku NULL): rows, MAE, exact median."""
    ev = metrics.evaluated_rows(scored, label, pred)
    per_sku = ev.groupBy("itemsku").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("_ae").alias("mae"),
        # A SKU has at most one evaluated row per day, so this buffer is small.
        F.median("_ae").alias("medae"),
    )
    overall = exact_quantiles(ev, "_ae", {"medae": 0.5}, {"mae": F.avg("_ae")}).select(
        F.lit(None).cast(T.LongType()).alias("itemsku"), F.col("n").alias("rows"), "mae", "medae"
    )
    return per_sku.unionByName(overall)


def run_training(spark: SparkSession, train_path: str, holdout_path: str, out_root: str,
                 cfg: ModelConfig = ModelConfig(), run_time: dt.datetime | None = None) -> DataFrame:
    """Run the whole training job and return its run record (one row)."""
    train = spark.read.parquet(train_path)
    hold = spark.read.parquet(holdout_path)
    assigned = fold_rules.balanced_folds(train.select("itemsku"), cfg.folds)
    checked, model = fit_folds(train, assigned, cfg, final=True)
    if model is None:
        raise ValueError("no labelled rows to fit a model on")
    fold_errors(checked).write.mode("overwrite").parquet(f"{out_root}/cv_folds")
    model.save(f"{out_root}/model")
    scored = model.transform(hold)
    evaluation = evaluate_holdout(scored)
    evaluation.write.mode("overwrite").parquet(f"{out_root}/holdout_errors")
    evaluation = spark.read.parquet(f"{out_root}/holdout_errors")
    overall = evaluation.filter(F.col("itemsku").isNull()).select("mae", "medae")
    cv_sum = metrics.fold_summary(spark.read.parquet(f"{out_root}/cv_folds"))
    period = training_period_of(train).select("training_period")
    rows = train.agg(F.count(F.lit(1)).alias("training_rows"))
    hp = cfg.hyperparams()
    generated = F.lit(run_time) if run_time else F.current_timestamp()
    def one(df: DataFrame) -> DataFrame:
        # Every part is a one-row aggregate; a constant key lines them up.
        return df.withColumn("_k", F.lit(1))

    record = (
        one(cv_sum).join(one(overall), "_k").join(one(period), "_k").join(one(rows), "_k")
        .select(
            generated.cast(T.TimestampType()).alias("generated_on"),
            F.create_map(*[x for k, v in hp.items() for x in (F.lit(k), F.lit(v))]).alias("hyperparams"),
            F.array(*[F.lit(c) for c in model.categorical]).alias("categorical_features"),
            F.array(*[F.lit(c) for c in model.numeric]).alias("numeric_features"),
            "cv_mae_mean", "cv_mae_std",
            F.col("mae").alias("holdout_mae"), F.col("medae").alias("holdout_medae"),
            "training_rows", "training_period",
        )
    )
    record.write.mode("append").json(f"{out_root}/runs")
    return record


# Folders of the models fitted in this process.
_MODELS: set[str] = set()


def fitted(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> tuple[StockoutModel, str]:
    """A model of the folder's training table, fitted once per process, settings and state of the extract."""
    out = prepared(spark, data_dir)
    path = work_dir(spark, "model", out.training, repr(cfg))
    if path not in _MODELS:
        fit_model(spark.read.parquet(out.training), cfg).save(path)
        _MODELS.add(path)
    return StockoutModel.load(spark, path), path


def train_stockout_model(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Run the training job over the folder's preprocessing outputs, with a final fit of its own."""
    out = prepared(spark, data_dir)
    return run_training(spark, out.training, out.holdout, work_dir(spark, "training", data_dir), cfg)


def fit_stockout_regressor(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Fitted values of the model on its own training rows."""
    model, _ = fitted(spark, data_dir, cfg)
    train = spark.read.parquet(prepared(spark, data_dir).training)
    return model.transform(train).select("itemsku", "daydate", "days_to_oos", "pred")


def cross_validate_model(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Five-fold SKU-grouped cross-validation with a mean-label baseline."""
    train = spark.read.parquet(prepared(spark, data_dir).training)
    assigned = fold_rules.balanced_folds(train.select("itemsku"), 5)
    return cross_validate(train, assigned, cfg)


def fold_quality_by_store(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Cross-validated error and bias of every store, from one out-of-fold prediction per training row.

    Folds are grouped by SKU, so a store's effect shows as a bias that the fold averages hide.
    """
    train = spark.read.parquet(prepared(spark, data_dir).training)
    scored, _ = fit_folds(train, fold_rules.balanced_folds(train.select("itemsku"), 5), cfg)
    return scored.groupBy("storeid").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("itemsku").alias("skus"),
        F.count_distinct("fold").cast("int").alias("folds"),
        F.avg(metrics.abs_error("days_to_oos", "pred")).alias("mae"),
        F.avg(F.col("pred") - F.col("days_to_oos")).alias("bias"),
        F.avg(metrics.abs_error("days_to_oos", "base")).alias("baseline_mae"),
    )


def fit_native_sku_splits(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Fitted values of a model that splits on sets of SKUs, and those of the same rows with an unknown SKU.

    Each split orders the SKUs that reach it by their mean residual and sends one end to each side.
    """
    model, _ = fitted(spark, data_dir, replace(cfg, native_sku=True))
    train = spark.read.parquet(prepared(spark, data_dir).training)
    seen = model.transform(train).withColumnRenamed("itemsku", "_sku").withColumn("itemsku", F.lit(None).cast("long"))
    both = model.transform(seen, "pred_unseen")
    return both.select(F.col("_sku").alias("itemsku"), "daydate", "days_to_oos", "pred", "pred_unseen")


def predict_raw_days(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Raw model predictions for every hold-out row."""
    model, _ = fitted(spark, data_dir, cfg)
    hold = spark.read.parquet(prepared(spark, data_dir).holdout)
    return model.transform(hold).select("itemsku", "daydate", "pred")


def evaluate_holdout_model(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Hold-out MAE and median error of the model, per SKU and overall."""
    model, path = fitted(spark, data_dir, cfg)
    hold = spark.read.parquet(prepared(spark, data_dir).holdout)
    evaluation = evaluate_holdout(model.transform(hold))
    out = f"{path}_holdout_errors"
    evaluation.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def feature_importance(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Total split gain and split count per feature of the fitted model."""
    model, path = fitted(spark, data_dir, cfg)
    return importance(model, path)


def top_features_of(imp: DataFrame, n: int = 20) -> DataFrame:
    """The n features with the largest gain, ties by name, ranked from 1."""
    from pyspark.sql import Window

    top = imp.orderBy(F.col("gain").desc(), F.col("feature").asc()).limit(n)
    # At most n rows remain, so the ranking window is small.
    w = Window.orderBy(F.col("gain").desc(), F.col("feature").asc())
    return top.select(F.row_number().over(w).cast(T.IntegerType()).alias("rank"), "feature", "gain", "split")


def top_features(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """The 20 features with the largest total gain."""
    return top_features_of(feature_importance(spark, data_dir, cfg), 20)


def model_round_trip(spark: SparkSession, data_dir: str, cfg: ModelConfig = ModelConfig()) -> DataFrame:
    """Save a fitted model, load it in a new session, and compare hold-out scores."""
    model, _ = fitted(spark, data_dir, cfg)
    path = fresh_dir(spark, "round-trip")
    model.save(path)
    other = spark.newSession()
    loaded = StockoutModel.load(other, path)
    hold_path = prepared(spark, data_dir).holdout
    before = model.transform(spark.read.parquet(hold_path)).select("itemsku", "daydate", F.col("pred").alias("pred_before"))
    after = loaded.transform(other.read.parquet(hold_path)).select("itemsku", "daydate", F.col("pred").alias("pred_after"))
    # Bring the loaded session's scores back through storage into this session.
    after_path = f"{path}_scores"
    after.write.mode("overwrite").parquet(after_path)
    joined = before.join(spark.read.parquet(after_path), ["itemsku", "daydate"], "full")
    return joined.select(
        "itemsku", "daydate", "pred_before", "pred_after",
        F.col("pred_before").eqNullSafe(F.col("pred_after")).alias("same"),
    )
