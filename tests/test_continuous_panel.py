"""The continuous panel: any order of additions gives one table, and few parts are written. The rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from depletion.sources.continuous import ContinuousPanel

SCHEMA = "itemsku bigint, daydate date, DailyBOH double, extracted_at timestamp_ntz"
START = dt.date(2025, 1, 1)


def row(sku, day, boh, delay=1):
    date = START + dt.timedelta(days=day)
    return (sku, date, boh, dt.datetime.combine(date, dt.time(5)) + dt.timedelta(days=delay))


def content(panel):
    return sorted(((r.itemsku, r.daydate, r.DailyBOH, r.next_oos_date, r.days_to_next_oos, round(r.boh_mean_7 or 0, 9),
                    round(r.boh_std_3, 9)) for r in panel.read().collect()), key=str)


def test_any_order_of_additions_gives_the_same_panel(spark, scratch_dir):
    rng = random.Random(4)
    rows = [row(sku, day, rng.choice([0.0, 0.0, 3.0, 8.0, None, -1.0, float("nan")]))
            for sku in range(8) for day in range(80) if rng.random() < 0.9]
    rows += [row(s, (d - START).days, rng.choice([0.0, 5.0]), 20) for s, d, *_ in rng.sample(rows, 40)]
    parts = [[], [], [], []]
    for r in rows:
        parts[rng.randrange(4)].append(r)
    whole = ContinuousPanel(spark, f"{scratch_dir}/whole", sku_groups=2)
    whole.add(spark.createDataFrame(rows, SCHEMA))
    pieces = ContinuousPanel(spark, f"{scratch_dir}/pieces", sku_groups=2)
    for part in parts:
        pieces.add(spark.createDataFrame(part, SCHEMA))
    want = content(whole)
    assert len(want) == len({r[:2] for r in rows}) and content(pieces) == want
    assert pieces.add(spark.createDataFrame(parts[0], SCHEMA)) == 0 and content(pieces) == want


def test_only_open_months_are_written_again(spark, scratch_dir):
    # SKU 1 runs out at the end of every month; SKU 2 is never empty before April.
    january_to_march = [row(1, d, 0.0 if (START + dt.timedelta(days=d + 1)).day == 1 else 4.0) for d in range(90)]
    panel = ContinuousPanel(spark, f"{scratch_dir}/panel", sku_groups=1)
    assert panel.add(spark.createDataFrame(january_to_march, SCHEMA)) == 3
    # April closes no label of SKU 1: its months stay as they are.
    assert panel.add(spark.createDataFrame([row(1, 90, 2.0), row(1, 91, 0.0)], SCHEMA)) == 1
    assert panel.add(spark.createDataFrame([row(2, d, 6.0) for d in range(90)], SCHEMA)) == 3
    # It does close those of SKU 2, back to January.
    assert panel.add(spark.createDataFrame([row(2, 95, 0.0)], SCHEMA)) == 4
    days = panel.read().where("itemsku = 2").agg(F.min("days_to_next_oos"), F.max("days_to_next_oos")).first()
    assert tuple(days) == (0, 95)


def test_nothing_added(spark, scratch_dir):
    panel = ContinuousPanel(spark, f"{scratch_dir}/none")
    assert panel.read().collect() == []
    panel.add(spark.createDataFrame([], SCHEMA))
    assert panel.read().collect() == []


def test_an_addition_moves_the_known_rows_once_for_their_labels(spark, scratch_dir):
    panel = ContinuousPanel(spark, f"{scratch_dir}/moved")
    panel.add(spark.createDataFrame([row(1, d, 4.0) for d in range(5)], SCHEMA))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        updates = panel._updates(panel._rows(), spark.createDataFrame([row(1, 5, 0.0)], SCHEMA))
        plan = updates._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    # One exchange of the known and new rows, and one of the new rows' days.
    assert plan.count("Exchange hashpartitioning") == 2
