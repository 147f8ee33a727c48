"""Publish the inventory tables with pseudonyms in place of their keys."""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from depletion.functions.pseudonyms import pseudonym
from depletion.session import fresh_dir
from depletion.sources.extract import read_table, table_path

_KEYS = ("itemsku", "mproductid", "storeid")
# Columns with names, brands and descriptions, which would tell what a pseudonym stands for.
_NAMING = ("item_desc", "brand", "store_name")
# Without a secret of the caller's, all releases of one process share this one and no later run can repeat them.
_OWN_SECRET = secrets.token_bytes(32)


def with_pseudonyms(df: DataFrame, secret: bytes) -> DataFrame:
    """The table with every SKU, product and store key replaced and without naming columns."""
    keys = {k: pseudonym(k, k, secret) for k in _KEYS if k in df.columns}
    return df.drop(*_NAMING).withColumns(keys)


def release(spark: SparkSession, data_dir: str, out_dir: str, secret: bytes) -> None:
    """Write the extract and both master tables as a data folder that every job here can read.

    Equal keys get equal pseudonyms in all tables and in all releases with the same secret. Rows are dealt to
    files and ordered in them by pseudonym, since the original order could tell the keys.
    """
    order = {"inventory_daily": ("extracted_at", "itemsku"), "sku_master": ("itemsku",), "store_master": ("storeid",)}
    for name, columns in order.items():
        released = with_pseudonyms(read_table(spark, data_dir, name), secret)
        # Dealt by hash: bounds of ranges would take a pass of their own, which computes all pseudonyms once more.
        released.repartition(*columns).sortWithinPartitions(*columns).write.mode("overwrite").parquet(table_path(out_dir, name))


def anonymize_extract(spark: SparkSession, data_dir: str, secret: bytes = _OWN_SECRET) -> DataFrame:
    """Release the tables and return the keys, days and balances of the released extract."""
    out = fresh_dir(spark, "release")
    release(spark, data_dir, out, secret)
    return read_table(spark, out, "inventory_daily").select(*_KEYS, "daydate", "DailyBOH")
