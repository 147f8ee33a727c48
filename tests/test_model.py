"""Model invariants: grouped folds, unseen SKUs, missing features, persistence, importance."""

import os

import pytest
from pyspark.sql import functions as F

from depletion.config import ModelConfig
from depletion.model.features import feature_columns
from depletion.model.regressor import StockoutModel, fit_model, importance
from depletion.plans.preprocess import run_preprocess
from depletion.plans.training import evaluate_holdout, run_training, top_features_of
from depletion.sources.extract import read_table

CFG = ModelConfig(trees=8)


@pytest.fixture(scope="module")
def prepared(spark, data_root, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("prep"))
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "inventory_daily")
    summary = run_preprocess(spark, raw, root).first()
    train = spark.read.parquet(f"{root}/training")
    hold = spark.read.parquet(f"{root}/holdout")
    return root, summary, train, hold


@pytest.fixture(scope="module")
def model(prepared):
    _, _, train, _ = prepared
    return fit_model(train, CFG)


def test_preprocess_summary_is_consistent(prepared, spark, data_root):
    root, s, train, hold = prepared
    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "inventory_daily")
    assert s["input_rows"] == raw.count()
    assert s["quarantined_rows"] == spark.read.parquet(f"{root}/quarantine").count()
    assert 0 < s["panel_rows"] <= s["input_rows"] - s["quarantined_rows"]
    assert s["training_rows"] + s["holdout_rows"] <= s["panel_rows"]
    assert s["training_rows"] == train.count() and s["holdout_rows"] == hold.count()
    assert len(train.columns) == 34 and train.columns[-7:] == [
        "is_holiday", "oos_date", "days_to_oos", "boh_mean_3", "boh_std_3", "boh_mean_7", "boh_std_7",
    ]


def test_feature_list(prepared):
    _, _, train, _ = prepared
    numeric, categorical = feature_columns(train.schema)
    assert len(numeric) == 29 and numeric[0] == "DailyBOH" and numeric[-1] == "boh_std_7"
    assert categorical == ["itemsku"] and "extracted_at" not in numeric


def test_unseen_skus_and_missing_features_score(spark, model, prepared):
    _, _, train, _ = prepared
    row = train.limit(1)
    odd = row.withColumn("itemsku", F.lit(1).cast("bigint"))
    for c in ("DailyBOH", "boh_mean_3", "MDQ"):
        odd = odd.withColumn(c, F.lit(None).cast("double"))
    scored = model.transform(odd).collect()
    assert len(scored) == 1 and scored[0]["pred"] is not None


def test_model_beats_mean_and_round_trips(spark, model, prepared, scratch_dir):
    _, _, train, hold = prepared
    fitted = model.transform(train)
    mean = train.agg(F.avg("days_to_oos")).first()[0]
    err = fitted.agg(
        F.avg(F.abs(F.col("days_to_oos") - F.col("pred"))).alias("m"),
        F.avg(F.abs(F.col("days_to_oos") - F.lit(mean))).alias("b"),
    ).first()
    assert err["m"] < err["b"]
    path = os.path.join(scratch_dir, "model")
    model.save(path)
    loaded = StockoutModel.load(spark.newSession(), path)
    a = model.transform(hold).select("itemsku", "daydate", F.col("pred").alias("a"))
    b = loaded.transform(hold).select("itemsku", "daydate", F.col("pred").alias("b"))
    joined = a.join(b, ["itemsku", "daydate"])
    assert joined.count() == hold.count()
    assert joined.filter(~F.col("a").eqNullSafe(F.col("b"))).count() == 0


def test_importance_laws(spark, model, scratch_dir):
    path = os.path.join(scratch_dir, "imp-model")
    model.save(path)
    imp = importance(model, path).collect()
    assert len(imp) == 30
    assert all(r.gain >= 0 for r in imp)
    assert all((r.split == 0) == (r.gain == 0) for r in imp)
    assert sum(r.split for r in imp) == (model.trees.trees["feature"] >= 0).sum() > 0
    top = top_features_of(importance(model, path), 5).collect()
    assert [r["rank"] for r in top] == [1, 2, 3, 4, 5]
    assert [r.gain for r in top] == sorted((r.gain for r in top), reverse=True)


def test_evaluation_laws(model, prepared):
    _, _, _, hold = prepared
    ev = evaluate_holdout(model.transform(hold)).collect()
    overall = [r for r in ev if r.itemsku is None][0]
    skus = [r for r in ev if r.itemsku is not None]
    assert overall.rows == sum(r.rows for r in skus)
    weighted = sum(r.rows * r.mae for r in skus) / overall.rows
    assert overall.mae == pytest.approx(weighted)


def test_training_job_run_record(spark, prepared, scratch_dir):
    root, _, train, _ = prepared
    rec = run_training(spark, f"{root}/training", f"{root}/holdout", scratch_dir, ModelConfig(trees=5)).first()
    assert rec["categorical_features"] == ["itemsku"] and len(rec["numeric_features"]) == 29
    assert rec["training_rows"] == train.count()
    assert rec["training_period"] == "2024-11-01 to 2024-11-25"
    assert rec["hyperparams"]["n_estimators"] == "5"
    assert spark.read.json(f"{scratch_dir}/runs").count() == 1
