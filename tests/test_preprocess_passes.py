"""How often the preprocessing and ingest jobs move or read the whole extract."""

import datetime as dt

from depletion.plans import ingest
from depletion.plans.preprocess import enriched_panel
from depletion.sources.extract import EXTRACT_SCHEMA, table_path


def extract(spark):
    row = dict.fromkeys(EXTRACT_SCHEMA.names) | {"itemsku": 5, "daydate": "2024-11-02", "DailyBOH": 0.0,
                                                 "extracted_at": dt.datetime(2024, 11, 3, 5)}
    return spark.createDataFrame([tuple(row.values())], EXTRACT_SCHEMA)


def test_the_panel_is_exchanged_and_sorted_once(spark):
    panel = enriched_panel(extract(spark))
    plan = panel._jdf.queryExecution().simpleString()
    assert plan.count("Exchange hashpartitioning") == 1 and plan.count("- Sort [") == 1
    assert panel.first().days_to_oos == 0


def test_ingest_lists_the_deliveries_once(spark, monkeypatch, scratch_dir):
    extract(spark).write.parquet(table_path(scratch_dir, "inventory_daily"))
    calls, listed = [], ingest.deliveries
    monkeypatch.setattr(ingest, "deliveries", lambda *a: calls.append(a) or listed(*a))
    assert ingest.ingest_inventory_extract(spark, scratch_dir).count() == 1
    assert len(calls) == 1
