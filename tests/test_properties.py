"""Property tests on generated panels: order and partitioning change nothing,
fused window labels equal aggregate-and-join labels, and labels count down."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from depletion.operators import features, labels

START = dt.date(2024, 11, 1)

cells = st.one_of(st.none(), st.just(0.0), st.floats(-3, 12, allow_nan=False), st.just(float("nan")))
panels = st.lists(
    st.tuples(st.integers(1, 6), st.integers(0, 12), cells), min_size=1, max_size=60, unique_by=lambda t: (t[0], t[1])
)


def _frame(spark, rows, parts):
    data = [(k, START + dt.timedelta(days=d), v) for k, d, v in rows]
    df = spark.createDataFrame(data, "itemsku bigint, daydate date, DailyBOH double")
    # NaN is turned into NULL on load; do the same here.
    df = df.withColumn("DailyBOH", F.nanvl("DailyBOH", F.lit(None).cast("double")))
    return df.repartition(parts)


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@settings(max_examples=12, deadline=None)
@given(panels, st.integers(1, 5))
def test_fused_labels_equal_joined_labels_in_any_order(spark, rows, parts):
    df = _frame(spark, rows, parts)
    fused = features.rolling_features(labels.label_panel(df))
    joined = df.join(labels.first_stockout_date(df), "itemsku", "left")
    joined = joined.withColumn("days_to_oos", labels.days_until("daydate", "oos_date"))
    cols = ["itemsku", "daydate", "oos_date", "days_to_oos"]
    assert _rows(fused, cols) == _rows(joined, cols)
    shuffled = _frame(spark, list(reversed(rows)), parts + 2)
    again = features.rolling_features(labels.label_panel(shuffled))
    cols = cols + ["boh_mean_3", "boh_std_3", "boh_mean_7", "boh_std_7"]
    a, b = _rows(fused, cols), _rows(again, cols)
    assert len(a) == len(b)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            assert (u is None and v is None) or (isinstance(u, float) and abs(u - v) < 1e-9) or u == v


@settings(max_examples=12, deadline=None)
@given(panels)
def test_labels_count_down_to_the_first_zero(spark, rows):
    out = labels.label_panel(_frame(spark, rows, 3)).collect()
    for r in out:
        if r.days_to_oos is not None:
            assert r.days_to_oos == (r.oos_date - r.daydate).days >= 0
        if r.oos_date is not None and r.daydate == r.oos_date:
            assert r.days_to_oos == 0
        if r.oos_date is None or r.daydate > r.oos_date:
            assert r.days_to_oos is None
