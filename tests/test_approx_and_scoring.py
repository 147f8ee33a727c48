"""Approximate queries against exact brute force, and the scoring laws."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from depletion.plans import audits, evaluation
from depletion.plans.panel import clean_panel


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data(request, data_root):
    return os.path.join(data_root, request.param)


def test_approx_distinct_skus_within_six_percent(spark, data):
    approx = {r.storeid: r.approx_skus for r in audits.approx_distinct_skus_per_store(spark, data).collect()}
    exact = {
        r.storeid: r.n
        for r in clean_panel(spark, data).groupBy("storeid").agg(F.count_distinct("itemsku").alias("n")).collect()
    }
    assert approx.keys() == exact.keys()
    for store, n in exact.items():
        assert abs(approx[store] - n) <= 0.06 * n, (store, approx[store], n)


def _rank_ok(values, got, p):
    """``got`` is a value of ``values`` whose ascending rank is within 1% of p*n.

    One extra position allows for the 0- versus 1-based reading of the rank.
    """
    vals = sorted(values)
    n = len(vals)
    tol = max(1, math.ceil(0.01 * n))
    ranks = [i for i, v in enumerate(vals) if v == got]
    return bool(ranks) and min(abs(i - p * n) for i in ranks) <= tol + 1


def test_approx_holdout_median(spark, data):
    row = evaluation.approx_holdout_median_ae(spark, data).first()
    hold = evaluation._holdout_with_standin(spark, data)
    errs = [
        abs(r.days_to_oos - r.pred)
        for r in hold.filter("days_to_oos IS NOT NULL AND pred IS NOT NULL").collect()
    ]
    assert row["rows"] == len(errs)
    if errs:
        assert _rank_ok(errs, row["approx_medae"], 0.5)


def test_approx_sku_error_quantiles(spark, data):
    got = {r.storeid: r for r in evaluation.approx_sku_error_quantiles(spark, data).collect()}
    per_sku = {r.itemsku: r.item_mae for r in evaluation.per_sku_mae(spark, data).collect()}
    stores = {
        r.itemsku: r.storeid
        for r in clean_panel(spark, data, columns=("storeid",)).groupBy("itemsku")
        .agg(F.max_by("storeid", "daydate").alias("storeid")).collect()
    }
    by_store = {}
    for sku, mae in per_sku.items():
        by_store.setdefault(stores[sku], []).append(mae)
    assert got.keys() == by_store.keys()
    for store, vals in by_store.items():
        row = got[store]
        assert row.skus == len(vals)
        for p, q in ((0.5, row.q50), (0.75, row.q75), (0.9, row.q90)):
            assert _rank_ok(vals, q, p), (store, p, q)
