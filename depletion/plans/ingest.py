"""Nightly ingest: merge each extract batch into the maintained panel table.

A batch is what one delivery holds of an extract day (calendar date of
``extracted_at``); batches are merged in order. Batches already committed are skipped, so a stopped job resumes
after its last committed batch, and merging a batch again changes nothing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depletion.config import DEFAULT, PanelConfig
from depletion.session import input_version, work_dir
from depletion.sources.extract import read_table, table_path
from depletion.sources.ledger import PanelLedger

# Day number of rows without an extraction time, merged first.
UNDATED = 0
_CONTENT = 10**10


def deliveries(raw: DataFrame, cfg: PanelConfig = DEFAULT) -> dict[int, dt.date | None]:
    """The extract day of each delivery by batch id, in order; one small row per day.

    The id holds the day and a checksum of its rows, so a second file for a day is a
    batch of its own, while the same rows in any order are the same batch.
    """
    content = F.sum(F.xxhash64(*raw.columns).cast("decimal(20,0)"))
    rows = raw.groupBy(F.to_date(cfg.extracted_col).alias("d")).agg(content.alias("c")).collect()
    ids = {(int(d.strftime("%Y%m%d")) if d else UNDATED) * _CONTENT + int(c) % _CONTENT: d for d, c in rows}
    return dict(sorted(ids.items()))


def batch_rows(raw: DataFrame, day: dt.date | None, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Rows of one extract day, as a range filter that reaches the Parquet scan."""
    ts = F.col(cfg.extracted_col)
    if day is None:
        return raw.filter(ts.isNull())
    start = dt.datetime.combine(day, dt.time())
    return raw.filter((ts >= F.lit(start).cast("timestamp_ntz")) & (ts < F.lit(start + dt.timedelta(days=1)).cast("timestamp_ntz")))


def run_ingest(spark: SparkSession, raw: DataFrame, root: str, cfg: PanelConfig = DEFAULT,
               stop_after: int | None = None, compact_every: int = 25,
               found: dict[int, dt.date | None] | None = None) -> PanelLedger:
    """Merge every uncommitted extract batch in order; ``stop_after`` limits the batches merged.

    After every ``compact_every`` batches the current table is written as a snapshot, so
    that a read merges few batches however long the ledger runs. ``found`` are the deliveries
    of ``raw`` where they are known already.
    """
    ledger = PanelLedger(spark, root, cfg)
    done = set(ledger.committed())
    merged = 0
    for bid, day in (deliveries(raw, cfg) if found is None else found).items():
        if bid in done:
            continue
        if stop_after is not None and merged >= stop_after:
            break
        ledger.merge(bid, batch_rows(raw, day, cfg))
        merged += 1
        if merged % compact_every == 0:
            ledger.compact()
    return ledger


def ingest_inventory_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the extract batch by batch into the maintained panel and return it.

    The ledger lives on between calls. Where the table no longer holds batches that were merged from it, it is
    another table, which gets a ledger of its own.
    """
    raw = read_table(spark, data_dir, "inventory_daily")
    root = work_dir(spark, "panel-ledger", data_dir)
    found = deliveries(raw)
    if set(PanelLedger(spark, root).committed()) - set(found):
        root = work_dir(spark, "panel-ledger", data_dir, input_version(spark, table_path(data_dir, "inventory_daily")))
    return run_ingest(spark, raw, root, found=found).current()


def _ingest_sql() -> str:
    from depletion.plans.panel import CLEAN_PANEL_CTE

    return f"WITH {CLEAN_PANEL_CTE} SELECT * FROM clean"


INGEST_INVENTORY_EXTRACT_SQL = _ingest_sql()
