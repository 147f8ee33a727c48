"""Validation and de-duplication of the raw extract.

``validate_extract`` splits the raw rows into valid and quarantined rows so
that nothing is silently lost; ``dedupe_sku_days`` keeps the current version
of each SKU-day, which is the *clean panel* every later job reads.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import DEFAULT, PanelConfig
from depletion.functions.columns import nan_to_null, parse_business_day
from depletion.sources.extract import UNREADABLE

_REASON = "_reject_reason"


def with_reject_reason(raw: DataFrame, cfg: PanelConfig = DEFAULT, name: str = _REASON) -> DataFrame:
    """Add the validation verdict: NULL for a valid row, else its reason."""
    unreadable = F.col(UNREADABLE).isNotNull() if UNREADABLE in raw.columns else F.lit(False)
    reason = (
        F.when(unreadable, F.lit("unreadable_value"))
        .when(F.col(cfg.sku_col).isNull(), F.lit("missing_sku"))
        .when(parse_business_day(cfg.date_col).isNull(), F.lit("bad_date"))
        .otherwise(F.lit(None).cast(T.StringType()))
    )
    return raw.withColumn(name, reason)


def load_inventory_panel(raw: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Valid raw rows, repeats included, with the day typed and NaN as NULL.

    A row is valid when it has a SKU, its day is a real ``YYYY-MM-DD`` date and
    no value of it was unreadable in a text extract.
    Columns keep their source order.
    """
    out = []
    for f in raw.schema.fields:
        if f.name == UNREADABLE:
            continue
        if f.name == cfg.date_col:
            out.append(parse_business_day(f.name).alias(f.name))
        elif isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            out.append(nan_to_null(f.name).alias(f.name))
        else:
            out.append(F.col(f.name))
    valid = F.col(cfg.sku_col).isNotNull() & parse_business_day(cfg.date_col).isNotNull()
    if UNREADABLE in raw.columns:
        valid = valid & F.col(UNREADABLE).isNull()
    return raw.filter(valid).select(*out)


def quarantined_rows(raw: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Rows that fail validation, with the raw day text and a reason.

    ``reason`` is ``unreadable_value`` where a text extract holds something that
    is no value of its column's type, else ``missing_sku`` when the SKU is NULL,
    else ``bad_date``.
    Valid and quarantined rows together are exactly the input.
    """
    return (
        with_reject_reason(raw, cfg)
        .filter(F.col(_REASON).isNotNull())
        .select(
            F.col(cfg.sku_col),
            F.col(cfg.date_col).cast(T.StringType()).alias("daydate_text"),
            F.col(cfg.extracted_col),
            F.col(_REASON).alias("reason"),
        )
    )


def current_version(columns: list[str], cfg: PanelConfig = DEFAULT):
    """Aggregate picking the row with the latest extraction time, as a struct.

    The extraction time leads the struct, so ``max`` orders by it first and
    breaks ties on the remaining columns, which keeps the choice stable.
    """
    keys = [cfg.sku_col, cfg.date_col]
    rest = [c for c in columns if c not in keys and c != cfg.extracted_col]
    return F.max(F.struct(F.col(cfg.extracted_col), *[F.col(c) for c in rest]))


def dedupe_sku_days(valid: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """One row per (SKU, day): the version with the latest extraction time.

    Implemented as a hash-partitioned aggregate of ``max(struct(...))`` with
    the extraction time first, so copies collapse map-side before the shuffle
    (a day delivered thousands of times never lands whole in one task) and
    ties on the extraction time resolve deterministically on the other
    columns. The kept row is returned whole, in source order.
    """
    keys = [cfg.sku_col, cfg.date_col]
    agg = valid.groupBy(*keys).agg(current_version(valid.columns, cfg).alias("_v"))
    return agg.select(*[F.col(c) if c in keys else F.col(f"_v.{c}").alias(c) for c in valid.columns])


def clean_panel(raw: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Raw extract to clean panel: validate, type, then keep current versions."""
    return dedupe_sku_days(load_inventory_panel(raw, cfg), cfg)
