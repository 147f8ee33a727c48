"""The preprocessing job: raw extract to training and hold-out tables.

Steps: read the extract with its declared schema, quarantine invalid rows
with a reason, keep the current version of every SKU-day, add the holiday
flag, stock-out date, days-to-stock-out label and rolling balance features,
publish the registry of always-zero SKUs, and write both splits. Every
output is written in overwrite mode, so a rerun replaces its own outputs.

Plan shape: the scan feeds one exchange on ``itemsku`` and one sort for both
de-duplication and all window features, then one Parquet table that both
split writes and the registry read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import DEFAULT, ModelConfig, PanelConfig
from depletion.model.features import feature_columns
from depletion.operators import cleaning, features, splits
from depletion.session import fresh_dir, input_version, work_dir
from depletion.sources.extract import read_table, table_path
from depletion.sources.headed_csv import read_headed_csv, with_found_types
from depletion.sources.splits_io import write_splits


@dataclass(frozen=True)
class PreprocessOutputs:
    root: str

    @property
    def training(self) -> str:
        return f"{self.root}/training"

    @property
    def holdout(self) -> str:
        return f"{self.root}/holdout"

    @property
    def registry(self) -> str:
        return f"{self.root}/oos_registry"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    @property
    def summary(self) -> str:
        return f"{self.root}/summary"


def registry_rows(always_zero: DataFrame, run_date: dt.date | None = None, key: str = "itemsku") -> DataFrame:
    """Registry rows: SKU as decimal text, the set size on every row, run date.

    The size is a one-row aggregate joined back on a constant key, so the
    set is never gathered into one task.
    """
    generated = F.lit(run_date) if run_date else F.current_date()
    skus = always_zero.select(key).where(F.col(key).isNotNull()).distinct()
    size = skus.agg(F.count(F.lit(1)).alias("sku_count")).withColumn("_k", F.lit(1))
    out = skus.withColumn("_k", F.lit(1)).join(F.broadcast(size), "_k")
    return out.select(
        generated.cast(T.DateType()).alias("generated_on"),
        "sku_count",
        F.col(key).cast(T.StringType()).alias("itemsku"),
    )


def write_registry(rows: DataFrame, path: str) -> None:
    """Publish the registry as JSON lines; a rerun replaces it."""
    rows.write.mode("overwrite").json(path)


REGISTRY_SCHEMA = "generated_on date, sku_count bigint, itemsku string"


def read_registry(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(REGISTRY_SCHEMA).json(path)


def registry_skus(registry: DataFrame) -> DataFrame:
    """The registry's SKUs as numeric keys, ready to join with the panel."""
    return registry.select(F.col("itemsku").cast(T.LongType()).alias("itemsku")).where(F.col("itemsku").isNotNull())


def enriched_panel(raw: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """The clean panel with all derived columns.

    Once the rows lie together by SKU, one exchange and one sort serve both the choice of
    current versions and all window features.
    """
    valid = cleaning.load_inventory_panel(raw, cfg).repartition(cfg.sku_col)
    return features.enrich_panel(cleaning.dedupe_sku_days(valid, cfg), cfg)


def run_preprocess(spark: SparkSession, raw: DataFrame, out_root: str, cfg: PanelConfig = DEFAULT,
                   run_date: dt.date | None = None) -> DataFrame:
    """Run the whole preprocessing job and return its one-row summary."""
    out = PreprocessOutputs(out_root)
    cleaning.quarantined_rows(raw, cfg).write.mode("overwrite").parquet(out.quarantine)
    # One pass of window features, written once in the shared folder: the
    # splits, the registry and the counts each read only their columns.
    path = fresh_dir(spark, "panel")
    enriched_panel(raw, cfg).write.parquet(path)
    enriched = spark.read.parquet(path)
    cols = [c for c in enriched.columns if c != "_always_zero"]
    always_zero = enriched.filter("_always_zero").select(cfg.sku_col).distinct()
    write_registry(registry_rows(always_zero, run_date, cfg.sku_col), out.registry)
    train, hold = splits.time_split(enriched, cfg)
    order = [F.col(cfg.sku_col).asc_nulls_last(), F.col(cfg.date_col).asc_nulls_last()]
    write_splits(train.select(*cols), hold.select(*cols), out.root, order)
    # Counts come from the written outputs and the panel, not a new pass
    # over the raw rows with validation.
    pan = enriched.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(cfg.sku_col).alias("skus")).first()
    summary = {
        "input_rows": raw.count(),
        "quarantined_rows": spark.read.parquet(out.quarantine).count(),
        "panel_rows": pan["n"],
        "skus": pan["skus"],
        "always_zero_skus": read_registry(spark, out.registry).count(),
        "training_rows": spark.read.parquet(out.training).count(),
        "holdout_rows": spark.read.parquet(out.holdout).count(),
    }
    schema = ", ".join(f"{k} bigint" for k in summary)
    result = spark.createDataFrame([tuple(int(v) for v in summary.values())], schema)
    result.write.mode("overwrite").parquet(out.summary)
    return spark.read.parquet(out.summary)


def preprocess_csv(spark: SparkSession, path: str, out_root: str, cfg: PanelConfig = DEFAULT,
                   model: ModelConfig = ModelConfig()) -> DataFrame:
    """Preprocess headed CSV files with any further columns; one row per feature of the training table.

    Only the SKU, the day and the balance are known by name. Every other numeric column becomes a
    feature; text columns stay in the written tables. Without an extraction time, repeated SKU-days
    resolve by their values.
    """
    raw = with_found_types(read_headed_csv(spark, path))
    if cfg.extracted_col not in raw.columns:
        raw = raw.withColumn(cfg.extracted_col, F.lit(None).cast("timestamp_ntz"))
    run_preprocess(spark, raw, out_root, cfg)
    train = spark.read.parquet(PreprocessOutputs(out_root).training)
    numeric, categorical = feature_columns(train.schema, model)
    known = [F.struct(F.lit(c).alias("feature"), F.lit("categorical" if c in categorical else "numeric").alias("kind"),
                      F.count(c).alias("filled"), (F.lit(None) if c in categorical else F.avg(c)).cast("double").alias("mean"))
             for c in numeric + categorical]
    return train.agg(F.array(*known).alias("f")).select(F.inline("f"))


# Output folders of the preprocessing runs completed in this process.
_DONE: set[str] = set()


def output_root(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> str:
    """Output folder for these settings and this state of the extract."""
    return work_dir(spark, "preprocess", repr(cfg), input_version(spark, table_path(data_dir, "inventory_daily")))


def prepared(spark: SparkSession, data_dir: str, cfg: PanelConfig = DEFAULT) -> PreprocessOutputs:
    """Preprocessing outputs for a data folder, running the job once per process and state of the extract."""
    root = output_root(spark, data_dir, cfg)
    if root not in _DONE:
        run_preprocess(spark, read_table(spark, data_dir, "inventory_daily"), root, cfg)
        _DONE.add(root)
    return PreprocessOutputs(root)


def preprocess_stockout_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preprocessing job over a data folder; one summary row."""
    root = output_root(spark, data_dir)
    summary = run_preprocess(spark, read_table(spark, data_dir, "inventory_daily"), root, DEFAULT)
    _DONE.add(root)
    return summary


def publish_oos_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published registry of always-zero SKUs, read back from where it was written."""
    return read_registry(spark, prepared(spark, data_dir).registry)


def _summary_sql() -> str:
    from depletion.plans.panel import _DAY
    from depletion.plans.splits import TRAIN_CTE

    return f"""WITH {TRAIN_CTE}
SELECT (SELECT count(*) FROM inventory_daily) AS input_rows,
       (SELECT count(*) FROM inventory_daily WHERE itemsku IS NULL OR ({_DAY}) IS NULL) AS quarantined_rows,
       (SELECT count(*) FROM clean) AS panel_rows,
       (SELECT count(DISTINCT itemsku) FROM clean) AS skus,
       (SELECT count(*) FROM az) AS always_zero_skus,
       (SELECT count(*) FROM train) AS training_rows,
       (SELECT count(*) FROM hold) AS holdout_rows"""


PREPROCESS_STOCKOUT_SPLITS_SQL = _summary_sql()


def _registry_sql() -> str:
    from depletion.plans.panel import LABELLED_CTE

    return f"""WITH {LABELLED_CTE}
SELECT current_date AS generated_on, count(*) OVER () AS sku_count, CAST(itemsku AS VARCHAR) AS itemsku FROM az"""


PUBLISH_OOS_REGISTRY_SQL = _registry_sql()
