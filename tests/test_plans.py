"""Plan shape: pruned scans, one exchange before the window stage, no Python in batch plans."""

import os
import re

import pytest

from depletion.plans import audits, panel, stores


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _read_schema(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: struct<([^>]*)>", plan)


@pytest.fixture(scope="module")
def data(data_root):
    return os.path.join(data_root, "sf0.01")


def test_label_query_reads_only_what_it_needs(spark, data):
    df = panel.days_to_oos_label(spark, data)
    plan = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = _read_schema(plan)
    assert schemas, plan
    for s in schemas:
        cols = {c.split(":")[0] for c in s.split(",")}
        assert cols == {"itemsku", "daydate", "DailyBOH", "extracted_at"}, s


def test_count_skus_reads_keys_only(spark, data):
    plan = panel.count_skus(spark, data)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    for s in _read_schema(plan):
        assert {c.split(":")[0] for c in s.split(",")} <= {"itemsku", "daydate", "extracted_at"}, s


def test_feature_stage_has_one_sort_and_two_exchanges(spark, data):
    df = panel.stockout_labels_with_trend(spark, data)
    plan = _plan(df)
    # One exchange for de-duplication (after map-side partial aggregation)
    # and one on the SKU for every window function.
    assert plan.count("Exchange hashpartitioning") == 2, plan
    assert "Exchange hashpartitioning(itemsku" in plan, plan
    # Two sorts feed the sort-based de-duplication (map and reduce side);
    # all window functions share the third.
    assert plan.count("Sort [") == 3, plan
    assert "Python" not in plan


@pytest.mark.parametrize("query", [audits.zero_stock_spells, stores.store_daily_oos_rate, panel.sku_stockout_profile])
def test_no_python_in_batch_plans(spark, data, query):
    plan = _plan(query(spark, data))
    assert "Python" not in plan
