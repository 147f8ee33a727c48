"""Hand-computed cases for the labelling, rolling, split and scoring rules.

Seven small SKUs over 2024-11-23..28 (cut-off 11-25) cover a restock, an
always-zero SKU, a SKU that never runs out, a stock-out in the hold-out, a
missing balance, negative balances and missing days.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from depletion.config import PanelConfig
from depletion.operators import features, labels, splits

D = [dt.date(2024, 11, 23) + dt.timedelta(days=i) for i in range(6)]
CASES = {
    1: [6, 3, 0, 8, 0, 5],
    2: [0, 0, 0, 0, 0, 0],
    3: [9, 9, 9, 9, 9, 9],
    4: [10, 8, 6, 4, 2, 0],
    5: [None, 0, 0, 0, 0, 0],
    6: [2, -1, -3, 1, 1, 1],
    7: [8, "-", "-", 4, "-", 0],
}
EXPECTED_LABELS = {
    1: [2, 1, 0, None, None, None],
    2: [0, None, None, None, None, None],
    3: [None] * 6,
    4: [5, 4, 3, 2, 1, 0],
    5: [1, 0, None, None, None, None],
    6: [None] * 6,
    7: [5, "-", "-", 2, "-", 0],
}


@pytest.fixture(scope="module")
def panel(spark):
    rows = []
    for sku, values in CASES.items():
        for d, v in zip(D, values):
            if v == "-":
                continue
            rows.append((sku, d, None if v is None else float(v)))
    return spark.createDataFrame(rows, "itemsku bigint, daydate date, DailyBOH double")


def _by_key(df, col):
    return {(r.itemsku, r.daydate): r[col] for r in df.collect()}


def test_labels(panel):
    got = _by_key(labels.label_panel(panel), "days_to_oos")
    for sku, exp in EXPECTED_LABELS.items():
        for d, e in zip(D, exp):
            if e == "-":
                assert (sku, d) not in got
            else:
                assert got[(sku, d)] == e, (sku, d)


def test_first_stockout_and_always_zero(panel):
    first = {r.itemsku: r.oos_date for r in labels.first_stockout_date(panel).collect()}
    assert first == {1: D[2], 2: D[0], 3: None, 4: D[5], 5: D[1], 6: None, 7: D[5]}
    assert [r.itemsku for r in labels.always_zero_skus(panel).collect()] == [2]


def test_rolling_sku_1_and_edges(panel):
    out = features.rolling_features(panel)
    mean = _by_key(out, "boh_mean_3")
    std = _by_key(out, "boh_std_3")
    exp_mean = [6, 4.5, 3, 3.6667, 2.6667, 4.3333]
    exp_std = [0, 2.1213, 3, 4.0415, 4.6188, 4.0415]
    for d, m, s in zip(D, exp_mean, exp_std):
        assert mean[(1, d)] == pytest.approx(m, abs=1e-4)
        assert std[(1, d)] == pytest.approx(s, abs=1e-4)
    assert mean[(5, D[0])] is None and std[(5, D[0])] == 0.0
    # Row-count frames: SKU 7's last frame is its last three rows, not three days.
    assert mean[(7, D[5])] == pytest.approx(4.0)


def test_splits(panel):
    enriched = features.enrich_panel(panel)
    train, hold = splits.time_split(enriched)
    assert train.count() == 9
    train_all, _ = splits.time_split(enriched, exclude_always_zero=False)
    assert train_all.count() == 10
    assert hold.count() == 20
    assert hold.filter(F.col("days_to_oos").isNotNull()).count() == 5
    observed = {r.itemsku for r in splits.observed_oos_skus(train_all, hold).collect()}
    assert observed == {1, 2, 4, 5, 7}


def test_empty_holdout_gives_null_metrics(spark, panel):
    from depletion.plans.evaluation import holdout_evaluation

    only3 = features.enrich_panel(panel.filter("itemsku = 3"))
    _, hold = splits.time_split(only3)
    row = holdout_evaluation(hold.withColumn("pred", F.lit(1.0))).collect()
    assert len(row) == 1
    assert row[0]["holdout_mae"] is None and row[0]["holdout_medae"] is None
    assert row[0]["labelled_rows"] == 0


def test_store_level_key(panel):
    two_stores = panel.withColumn("storeid", F.when(F.col("daydate") > D[2], 2).otherwise(1))
    out = labels.label_panel(two_stores, keys=("storeid", "itemsku"))
    got = {(r.itemsku, r.daydate): r.days_to_oos for r in out.collect()}
    # SKU 4 runs out on the last day within store 2 only.
    assert got[(4, D[0])] is None and got[(4, D[3])] == 2


def test_nan_is_not_zero_and_null_key_gets_no_label(spark):
    rows = [(1, D[0], float("nan")), (1, D[1], 0.0), (None, D[0], 0.0)]
    df = spark.createDataFrame(rows, "itemsku bigint, daydate date, DailyBOH double")
    got = {(r.itemsku, r.daydate): r.days_to_oos for r in labels.label_panel(df).collect()}
    assert got[(1, D[0])] == 1 and got[(None, D[0])] is None
    assert PanelConfig().cutoff == dt.date(2024, 11, 25)
    assert not math.isnan(1.0)
