"""Survival of stock, availability subtotals and the order of forecasts on small tables."""

import datetime as dt

from pyspark.sql import functions as F

from depletion.plans.availability import stock_episodes, subtotals, survival
from depletion.plans.forecasts import concordance

DAY = dt.date(2025, 1, 1)


def test_survival_counts_unfinished_episodes(spark):
    balances = {1: [5, 0, 0, 3, 3, 0], 2: [None, 2, -1, 4], 3: [0, 0], 4: [1, float("nan"), 0]}
    rows = [(sku, DAY + dt.timedelta(days=k), None if b is None else float(b)) for sku, bs in balances.items() for k, b in enumerate(bs)]
    episodes = stock_episodes(spark.createDataFrame(rows, "itemsku long, daydate date, DailyBOH double"))
    found = {(r.itemsku, r.start.day, r.days, r.ran_out) for r in episodes.collect()}
    assert found == {(1, 1, 1, True), (1, 4, 2, True), (2, 1, 3, False), (4, 1, 2, True)}
    table = survival(episodes.withColumn("kind", F.lit("all")), "kind").orderBy("days").collect()
    assert [(r.days, r.at_risk, r.stockouts, round(r.in_stock_share, 9)) for r in table] == [(1, 4, 1, 0.75), (2, 3, 2, 0.25)]


def test_subtotals_count_each_sku_once(spark):
    counts = spark.createDataFrame([("a", "x", 1, 3, 1), ("a", "y", 1, 2, 0), ("b", "x", 2, 5, 0)],
                                   "month string, kind string, itemsku long, sku_days long, zero_days long")
    found = {(r.month, r.kind): (r.sku_days, r.zero_days, r.skus, r.skus_out) for r in subtotals(counts, ["month", "kind"]).collect()}
    assert found[None, None] == (10, 1, 2, 1) and found["a", None] == (5, 1, 1, 1) and found[None, "x"] == (8, 1, 2, 1)
    assert len(found) == 8
    assert subtotals(counts.limit(0), ["month", "kind"]).isEmpty()


def test_order_of_forecasts(spark):
    # (store, prediction, days until the stock-out, days seen), all for one day
    rows = [(1, 2, 1, 9), (1, 5, 4, 9), (1, 5, None, 4), (1, 0, None, 3), (1, 5, 4, 9), (1, 9, None, None), (2, 1, None, 5)]
    table = spark.createDataFrame([(s, DAY, p, r, d) for s, p, r, d in rows],
                                  "storeid long, daydate date, pred_days_to_oos int, realised_days int, seen_days int")

    def result(df):
        return {r.storeid: tuple(r)[1:] for r in concordance(df, "storeid").collect()}

    pairs = in_order = tied = 0
    for s, p, r, _ in rows:
        for s2, p2, r2, d2 in rows:
            if s == s2 and r is not None and (r2 > r if r2 is not None else d2 is not None and d2 >= r):
                pairs, in_order, tied = pairs + 1, in_order + (p < p2), tied + (p == p2)
    found = result(table)
    assert found == {1: (6, pairs, in_order, tied, (in_order + tied / 2) / pairs), 2: (1, 0, 0, 0, None)}
    # Only the order of the predictions matters.
    assert result(table.withColumn("pred_days_to_oos", F.expr("pred_days_to_oos * 1000 - 700"))) == found
    assert result(table.withColumn("pred_days_to_oos", F.lit(7)))[1][-1] == 0.5
