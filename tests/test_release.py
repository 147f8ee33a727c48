"""Released tables: pseudonyms, and the jobs' results on them."""

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from depletion.functions.pseudonyms import pseudonym
from depletion.plans.preprocess import run_preprocess
from depletion.plans.release import anonymize_extract, release
from depletion.sources.extract import read_table, table_path


def test_pseudonyms_are_one_to_one(spark):
    keys = spark.range(20_000).unionByName(spark.createDataFrame([((1 << 62) - 1,), (None,)], "id long"))

    def named(kind, secret):
        return {r.id: r.p for r in keys.select("id", pseudonym("id", kind, secret).alias("p")).collect()}

    found = named("sku", b"one")
    assert found.pop(None) is None
    assert len(set(found.values())) == len(found) == 20_001 and min(found.values()) > 0
    assert named("sku", b"one") | found == named("sku", b"one")
    for other in (named("sku", b"two"), named("store", b"one")):
        assert sum(other[k] == v for k, v in found.items()) == 0
    # Half the bits differ between neighbours, so order and distance of keys do not show.
    assert 25 < sum((found[k] ^ found[k + 1]).bit_count() for k in range(19_999)) / 19_999 < 37
    for outside in (-1, 1 << 62):
        with pytest.raises(PySparkException):
            spark.range(1).select(F.lit(outside).alias("k")).select(pseudonym("k", "sku", b"one")).collect()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_released_tables_serve_the_jobs(spark, data_root, scratch_dir, scale):
    data, out = os.path.join(data_root, scale), f"{scratch_dir}/released"
    release(spark, data, out, b"made up for this test")
    before, after = (run_preprocess(spark, read_table(spark, d, "inventory_daily"), f"{scratch_dir}/{n}").first()
                     for n, d in enumerate((data, out)))
    assert before == after
    master = spark.read.parquet(table_path(out, "sku_master"))
    assert not {"item_desc", "brand"} & set(master.columns)
    assert "store_name" not in spark.read.parquet(table_path(out, "store_master")).columns

    def matched(d):
        sku, store = read_table(spark, d, "sku_master").select("itemsku", "storeid"), read_table(spark, d, "store_master")
        return read_table(spark, d, "inventory_daily").join(sku, ["itemsku", "storeid"]).join(store, "storeid").count()

    assert matched(data) == matched(out) > 0
    rows = anonymize_extract(spark, data)
    original = read_table(spark, data, "inventory_daily")
    for key in ("itemsku", "mproductid", "storeid"):
        sizes = [sorted(r[0] for r in df.where(F.col(key).isNotNull()).groupBy(key).count().select("count").collect())
                 for df in (rows, original)]
        assert sizes[0] == sizes[1]
    assert rows.count() == original.count()


def test_pseudonyms_are_computed_once(spark, data_root, scratch_dir):
    context = spark.sparkContext
    context.setJobGroup(scratch_dir, "release")
    try:
        release(spark, os.path.join(data_root, "sf0.001"), f"{scratch_dir}/once", b"made up for this test")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    # For each of the three tables one job that computes and deals the rows, and one that writes them.
    assert len(context.statusTracker().getJobIdsForGroup(scratch_dir)) == 6
