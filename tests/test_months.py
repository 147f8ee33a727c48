"""Monthly splits and models, and models that split on sets of SKUs."""

import os

import pytest
from pyspark.sql import functions as F

from depletion.config import ModelConfig
from depletion.plans import months, training
from depletion.sources.extract import read_table

FEW = ModelConfig(trees=30)


@pytest.fixture(scope="module")
def monthly(spark, data_root, tmp_path_factory):
    data = os.path.join(data_root, "sf0.01")
    panel = months.months_panel(spark, data)
    out = str(tmp_path_factory.mktemp("months"))
    months.preprocess_months(panel, read_table(spark, data, "holiday_calendar"), out)
    return panel, read_table(spark, data, "holiday_calendar"), out


def content(spark, path):
    """A checksum of every month of the written splits."""
    df = spark.read.parquet(f"{path}/splits")
    cells = F.sum(F.xxhash64(*sorted(c for c in df.columns if c != "month")).cast("decimal(20,0)"))
    return {r[0]: r[1] for r in df.groupBy("month").agg(cells).collect()}


def test_rerun_replaces_one_month_only(spark, monthly):
    panel, calendar, out = monthly
    before = content(spark, out)
    january = panel.where("trunc(daydate, 'month') = '2025-01-01'")
    again = months.preprocess_months(january, calendar, out).collect()
    assert len(again) == 1 and content(spark, out) == before
    # Without its labelled rows the month keeps no old training rows; the other months stay.
    months.preprocess_months(january.where("DailyBOH > 0"), calendar, out)
    after = content(spark, out)
    changed = [m for m in before if after[m] != before[m]]
    assert [str(m) for m in changed] == ["2025-01-01"]
    left = spark.read.parquet(f"{out}/splits").where("month = '2025-01-01' AND split = 'training'")
    assert left.isEmpty()
    registry = spark.read.parquet(f"{out}/registry").where("month = '2025-01-01'").collect()
    assert [(r.sku_count, r.itemsku) for r in registry] == [(0, None)]
    months.preprocess_months(january, calendar, out)


def test_each_month_is_fitted_alone_and_measured_on_the_next(spark, monthly, scratch_dir):
    _, _, out = monthly
    rows = months.retrain(spark, f"{out}/splits", scratch_dir, FEW).collect()
    assert sorted(str(r.train_month) for r in rows) == ["2024-12-01", "2025-01-01", "2025-02-01"]
    assert sum(r.mae * r.eval_rows for r in rows) < sum(r.baseline_mae * r.eval_rows for r in rows)
    assert sorted(os.listdir(f"{scratch_dir}/models")) == ["202412", "202501", "202502"]
    assert spark.read.json(f"{scratch_dir}/runs").count() == 3

    # A saved model repeats the evaluation, and other months have no part in its fit.
    december = next(r for r in rows if str(r.train_month) == "2024-12-01")
    model = training.StockoutModel.load(spark, f"{scratch_dir}/models/202412")
    later = spark.read.parquet(f"{out}/splits").where("month = '2025-01-01' AND days_to_oos IS NOT NULL")
    error = F.avg(F.abs(F.col("days_to_oos") - F.col("pred")))
    assert model.transform(later).agg(error).first()[0] == pytest.approx(december.mae)
    own = spark.read.parquet(f"{out}/splits").where("month = '2024-12-01' AND split = 'training'")
    alone = training.fit_model(own.drop("month", "split", "always_zero"), FEW)
    assert alone.transform(later).agg(error).first()[0] == pytest.approx(december.mae)


def test_store_errors_add_up_to_the_folds(spark, data_root):
    data = os.path.join(data_root, "sf0.001")
    stores = training.fold_quality_by_store(spark, data, FEW).collect()
    folds = training.cross_validate_model(spark, data, FEW).collect()
    for name in ("mae", "baseline_mae"):
        by_store, by_fold = (sum(r.rows * r[name] for r in rows) for rows in (stores, folds))
        assert by_store == pytest.approx(by_fold)
    assert sum(r.rows for r in stores) == sum(r.rows for r in folds)
    assert all(abs(r.bias) <= r.mae + 1e-9 for r in stores)


def test_sets_of_skus_help_known_skus(spark, data_root):
    data = os.path.join(data_root, "sf0.01")
    rows = training.fit_native_sku_splits(spark, data, ModelConfig(trees=60)).collect()
    mean = sum(r.days_to_oos for r in rows) / len(rows)
    seen, unseen, constant = (sum(abs(r.days_to_oos - v(r)) for r in rows) / len(rows)
                              for v in (lambda r: r.pred, lambda r: r.pred_unseen, lambda r: mean))
    assert seen < unseen and seen < constant
