"""Distributed ranking, exact quantiles and fold rules against brute force."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from depletion.operators.ranking import exact_quantiles, global_row_index


def _greedy(sizes, k=5):
    items = sorted(sizes.items(), key=lambda kv: (-kv[1], -kv[0]))
    totals = [0] * k
    out = {}
    for order, (key, size) in enumerate(items):
        f = min(range(k), key=lambda j: (totals[j], j))
        totals[f] += size
        out[key] = (f, order)
    return out


def test_global_row_index_is_a_dense_total_order(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7919 % 5003).alias("v"), F.col("id"))
    ranked = global_row_index(df, [F.col("v").asc(), F.col("id").asc()], "i", partitions=7)
    rows = sorted(ranked.collect(), key=lambda r: r.i)
    assert [r.i for r in rows] == list(range(5000))
    assert [(r.v, r.id) for r in rows] == sorted((r.v, r.id) for r in rows)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.floats(min_value=-1e6, max_value=1e6, allow_nan=False), min_size=0, max_size=60))
def test_exact_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values] + [(None,), (float("nan"),)], "x double")
    row = exact_quantiles(df, "x", {"p50": 0.5, "p90": 0.9}).first()
    assert row["n"] == len(values)
    if not values:
        assert row["p50"] is None and row["p90"] is None
    else:
        assert row["p50"] == pytest.approx(np.quantile(values, 0.5), rel=1e-9, abs=1e-9)
        assert row["p90"] == pytest.approx(np.quantile(values, 0.9), rel=1e-9, abs=1e-9)


def test_row_index_does_not_depend_on_exchange_reuse(spark):
    from pyspark.sql import functions as F

    from depletion.operators.ranking import global_row_index

    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(1_000_000).select(F.xxhash64("id").alias("v"), F.col("id").alias("kept"))
        out = global_row_index(rows, [F.col("v")], "i").select("v", "i")
        assert out.agg(F.min("i"), F.max("i"), F.count_distinct("i")).first() == (0, 999_999, 1_000_000)
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
