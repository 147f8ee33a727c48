"""Ingest and streaming jobs survive reruns and restarts and end at the batch answer."""

import datetime as dt
import os

from pyspark.sql import functions as F

from depletion.operators import cleaning
from depletion.plans.ingest import batch_rows, deliveries, ingest_inventory_extract, run_ingest
from depletion.plans.panel import DEDUPE_SKU_DAYS_SQL, FIRST_STOCKOUT_DATE_SQL, QUARANTINED_ROWS_SQL
from depletion.sources.extract import read_table
from oracle import compare


def test_ingest_stop_restart_and_remerge(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "odd")
    raw = read_table(spark, data, "inventory_daily")
    root = os.path.join(scratch_dir, "ledger")
    first = run_ingest(spark, raw, root, stop_after=7)
    assert len(first.committed()) == 7
    ledger = run_ingest(spark, raw, root)
    days = deliveries(raw)
    assert ledger.committed() == list(days)
    # Merging an already merged batch again changes nothing.
    batch, day = list(days.items())[len(days) // 2]
    ledger.merge(batch, batch_rows(raw, day))
    assert not compare(ledger.current(), DEDUPE_SKU_DAYS_SQL, data)
    ledger.compact()
    assert not compare(ledger.current(), DEDUPE_SKU_DAYS_SQL, data)
    # Re-merging did not duplicate rejected rows either.
    assert not compare(ledger.quarantine(), QUARANTINED_ROWS_SQL, data)


def test_second_file_of_a_day_and_older_day_after_compaction(spark, data_root, scratch_dir):
    data = os.path.join(data_root, "sf0.001")
    raw = read_table(spark, data, "inventory_daily")
    root = os.path.join(scratch_dir, "ledger")
    days = [d for d in deliveries(raw).values() if d is not None]
    late, early = batch_rows(raw, days[9]), batch_rows(raw, days[4])
    run_ingest(spark, late.filter(F.col("itemsku") % 2 == 0), root)
    run_ingest(spark, late, root).compact()
    ledger = run_ingest(spark, early, root)
    both = load_and_dedupe(late.unionByName(early))
    assert ledger.current().exceptAll(both).isEmpty() and both.exceptAll(ledger.current()).isEmpty()
    batches = len(ledger.committed())
    assert len(run_ingest(spark, early, root).committed()) == batches


def load_and_dedupe(raw):
    return cleaning.dedupe_sku_days(cleaning.load_inventory_panel(raw)).select(*raw.columns)


def test_replaced_table_gets_its_own_ledger(spark, data_root, scratch_dir):
    raw = read_table(spark, os.path.join(data_root, "sf0.001"), "inventory_daily")
    path = f"{scratch_dir}/inventory_daily.parquet"
    raw.write.parquet(path)
    assert not compare(ingest_inventory_extract(spark, scratch_dir), DEDUPE_SKU_DAYS_SQL, os.path.join(data_root, "sf0.001"))
    half = raw.where("itemsku % 2 = 0 OR itemsku IS NULL")
    half.write.mode("overwrite").parquet(path)
    want = cleaning.clean_panel(half)
    got = ingest_inventory_extract(spark, scratch_dir)
    assert got.count() == want.count() > 0 and got.exceptAll(want).isEmpty()
