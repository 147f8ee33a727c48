"""Query results worked out by hand on a panel of four SKUs. All rows are made up for the test."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from depletion.plans import audits, insights, panel, stores
from depletion.sources.extract import HOLIDAY_SCHEMA, SCHEMAS

# SKU: store, then the balance of each day of the month.
BALANCES = {
    1: (1, {1: 5.0, 2: 0.0, 3: 0.0, 5: 4.0, 6: 0.0}),
    2: (2, {1: 0.0, 2: 0.0}),
    3: (1, {1: 3.0, 2: -1.0, 4: None}),
    4: (9, {1: 2.0, 2: 0.0}),
}
# Source flags that do not follow from the balance.
FLAGS = {(1, 5): 0, (3, 2): None}


def day(d):
    return dt.date(2024, 11, d)


def at(d):
    return dt.datetime(2024, 11, d, 6)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("tables"))

    def write(name, rows, columns):
        schema = SCHEMAS[name]
        table = spark.createDataFrame(rows, ", ".join(f"{c} {schema[c].dataType.simpleString()}" for c in columns))
        full = [F.col(f.name) if f.name in columns else F.lit(None).cast(f.dataType).alias(f.name) for f in schema]
        table.select(*full).write.parquet(os.path.join(root, f"{name}.parquet"))

    rows = [
        (sku, str(day(d)), boh, store, FLAGS.get((sku, d), None if boh is None else int(boh > 0)), at(d + 1))
        for sku, (store, days) in BALANCES.items() for d, boh in days.items()
    ]
    # The first day of SKU 1 came as 7 first and was corrected to 5 three days later.
    rows[0] = (*rows[0][:5], at(4))
    rows.append((1, str(day(1)), 7.0, 1, 1, at(2)))
    write("inventory_daily", rows, ["itemsku", "daydate", "DailyBOH", "storeid", "PositiveBOHFlag", "extracted_at"])
    write("store_master", [(1, " North Mall ", "north ", "urban"), (2, "Station", "NORTH", "urban")],
          ["storeid", "store_name", "region", "store_format"])
    write("sku_master", [(1, 1, "milk", "Milk", at(1)), (1, 1, "  Sour   cream ", "Cream", at(2)), (2, 1, None, None, at(1)),
                         (3, 1, "Whipped", "Cream", at(1))], ["itemsku", "storeid", "item_desc", "category", "updated_at"])
    write("holiday_calendar", [(day(4), "Harvest day", "all")], [f.name for f in HOLIDAY_SCHEMA])
    return root


EXPECTED = [
    (audits.zero_stock_spells, [(1, day(2), day(3), 2, True), (1, day(6), day(6), 1, False),
                                (2, day(1), day(2), 2, False), (4, day(2), day(2), 1, False)]),
    (audits.missing_day_gaps, [(1, day(3), day(5), 1), (3, day(2), day(4), 1)]),
    (audits.duplicate_sku_days, [(1, day(1), 2, 2, 2, 5.0)]),
    (audits.late_arrivals, [(day(4), 3, 1, 1)]),
    (audits.negative_balance_rows, [(3, day(2), 1, -1.0, None)]),
    (audits.source_flag_disagreement, [(1, day(5), 4.0, 0, 1), (3, day(2), -1.0, None, 0)]),
    (audits.daily_panel_snapshot, [(1, day(6), 0.0, 24), (2, day(2), 0.0, 28), (3, day(4), None, 26), (4, day(2), 0.0, 28)]),
    (panel.restocked_after_stockout, [(1, day(2), day(5), True, 3)]),
    (panel.sku_stockout_profile, [(1, 1, 5, 3, 0, day(1), day(6), day(2), "restocked"),
                                  (2, 2, 2, 2, 0, day(1), day(2), day(1), "always_zero"),
                                  (3, 1, 3, 0, 1, day(1), day(4), None, "never_out"),
                                  (4, 9, 2, 1, 0, day(1), day(2), day(2), "ran_out")]),
    (stores.store_daily_oos_rate, [(1, day(1), "urban", 2, 0, 0, 0.0), (1, day(2), "urban", 2, 1, 0, 0.5),
                                   (1, day(3), "urban", 1, 1, 0, 1.0), (1, day(4), "urban", 1, 0, 1, 0.0),
                                   (1, day(5), "urban", 1, 0, 0, 0.0), (1, day(6), "urban", 1, 1, 0, 1.0),
                                   (2, day(1), "urban", 1, 1, 0, 1.0), (2, day(2), "urban", 1, 1, 0, 1.0),
                                   (9, day(1), None, 1, 0, 0, 0.0), (9, day(2), None, 1, 1, 0, 1.0)]),
    (stores.region_stockout_summary, [("NORTH", "urban", 2, 3, 1, 1, 1, 0.5), ("UNKNOWN", None, 1, 1, 0, 0, 1, 0.5)]),
    (stores.category_stockout_summary, [("Cream", 2, 0, 1, 1.0), ("Unknown", 2, 1, 1, 0.5)]),
    (stores.current_sku_master, [(1, None, 1, "Cream", "Sour cream", at(2), 2), (2, None, 1, None, None, at(1), 1),
                                 (3, None, 1, "Cream", "Whipped", at(1), 1)]),
    (stores.orphan_sku_rows, [(4, 2, 9)]),
    (stores.master_store_mismatch, [(2, 2, 1, 2)]),
    (stores.top_stores_by_oos_days, [(1, 1, "North Mall", 3, 8), (2, 2, "Station", 2, 2), (3, 9, None, 1, 2)]),
    (stores.holiday_oos_rate, [(0, 11, 6, 6 / 11), (1, 0, 0, None)]),
]


@pytest.mark.parametrize("query, expected", EXPECTED, ids=[q.__name__ for q, _ in EXPECTED])
def test_rows(spark, data, query, expected):
    assert sorted(map(tuple, query(spark, data).collect()), key=repr) == sorted(expected, key=repr)


def test_quality_profile(spark, data):
    rows = {r["column"]: tuple(r)[1:] for r in audits.panel_quality_profile(spark, data).collect()}
    assert len(rows) == 27 and rows["DailyBOH"] == (1, 0, 1, 13) and rows["MDQ"] == (13, 0, 0, 13)


def test_restock_lead_time(spark, data):
    rows = [r.asDict() for r in insights.restock_lead_time(spark, data).collect()]
    assert [r["itemsku"] for r in rows] == [1] and {3, 2} <= set(rows[0].values())
