"""Sources and sinks: CSV extract with missing-value tokens, registry round trip."""

import os

import pytest

from pyspark.sql import functions as F

from depletion.model.features import feature_columns
from depletion.operators import cleaning
from depletion.plans.preprocess import read_registry, registry_rows, registry_skus, write_registry
from depletion.sources.extract import EXTRACT_SCHEMA, read_extract


def test_csv_extract_reads_missing_tokens_as_null(spark, scratch_dir):
    header = ",".join(f.name for f in EXTRACT_SCHEMA)
    filler = ",".join(["1"] * (len(EXTRACT_SCHEMA) - 4))
    lines = [
        header,
        f"10000000001,2024-11-01,NA,{filler},2024-11-02 06:00:00",
        f"10000000001, 2024-11-02,0,{filler},2024-11-03 06:00:00",
        f",2024-11-03,5.5,{filler},2024-11-04 06:00:00",
        f"10000000002,11/04/2024,null,{filler},2024-11-05 06:00:00",
    ]
    path = os.path.join(scratch_dir, "extract.csv")
    with open(path, "w") as fh:
        fh.write("\n".join(lines) + "\n")
    df = read_extract(spark, path, fmt="csv")
    assert [f.dataType for f in df.drop("unreadable").schema] == [f.dataType for f in EXTRACT_SCHEMA]
    rows = df.collect()
    assert rows[0]["DailyBOH"] is None and rows[1]["DailyBOH"] == 0.0
    assert rows[2]["itemsku"] is None and rows[3]["DailyBOH"] is None
    assert rows[1]["daydate"] == " 2024-11-02"


def test_registry_round_trip(spark, scratch_dir):
    import datetime as dt

    skus = spark.createDataFrame([(10000000001,), (10000000001,), (987654321,), (None,)], "itemsku bigint")
    path = os.path.join(scratch_dir, "registry")
    write_registry(registry_rows(skus, dt.date(2024, 12, 1)), path)
    back = read_registry(spark, path).orderBy("itemsku").collect()
    assert [(r.itemsku, r.sku_count, r.generated_on) for r in back] == [
        ("10000000001", 2, dt.date(2024, 12, 1)),
        ("987654321", 2, dt.date(2024, 12, 1)),
    ]
    keys = sorted(r.itemsku for r in registry_skus(read_registry(spark, path)).collect())
    assert keys == [987654321, 10000000001]


def test_empty_registry_has_no_rows(spark, scratch_dir):
    empty = spark.createDataFrame([], "itemsku bigint")
    path = os.path.join(scratch_dir, "empty-registry")
    write_registry(registry_rows(empty), path)
    assert read_registry(spark, path).filter(F.col("itemsku").isNotNull()).count() == 0


def test_csv_and_parquet_extracts_give_the_same_preprocessing(spark, data_root, scratch_dir):
    from depletion.plans.preprocess import run_preprocess
    from depletion.sources.extract import read_table

    raw = read_table(spark, os.path.join(data_root, "sf0.01"), "inventory_daily")
    csv_path = os.path.join(scratch_dir, "extract_csv")
    # Missing values are written as the text token NA, as spreadsheet exports do.
    raw.write.option("header", True).option("nullValue", "NA").csv(csv_path)
    from_csv = run_preprocess(spark, read_extract(spark, csv_path, fmt="csv"), os.path.join(scratch_dir, "a")).first()
    from_parquet = run_preprocess(spark, raw, os.path.join(scratch_dir, "b")).first()
    assert from_csv.asDict() == from_parquet.asDict()


def test_unreadable_values_are_quarantined_and_declared_columns_kept(spark, scratch_dir):
    path = os.path.join(scratch_dir, "extra.csv")
    # Rows made up for the test, one with a thousands separator and one with a broken SKU.
    with open(path, "w") as f:
        f.write('itemsku,daydate,DailyBOH,promo\n1,2024-11-01,5,0.5\n2,2024-11-01,"1,234",1\nx3,2024-11-01,5,1\n4,2024-11-01,NA,\n')
    raw = read_extract(spark, path, fmt="csv", extra="promo double")
    assert sorted((r.itemsku, r.DailyBOH, r.promo) for r in cleaning.clean_panel(raw).collect()) == [(1, 5.0, 0.5), (4, None, None)]
    assert [r.reason for r in cleaning.quarantined_rows(raw).collect()] == ["unreadable_value"] * 2
    assert "promo" in feature_columns(cleaning.clean_panel(raw).schema)[0]


def test_csv_columns_are_found_by_header(spark, scratch_dir):
    path = os.path.join(scratch_dir, "reordered.csv")
    with open(path, "w") as f:
        f.write("daydate,note,DAILYBOH,itemsku\n2024-11-02,x,3.5,12345678901.0\n")
    row = read_extract(spark, path, fmt="csv").first()
    assert (row.itemsku, row.daydate, row.DailyBOH, row.extracted_at) == (12345678901, "2024-11-02", 3.5, None)
    with open(path, "w") as f:
        f.write("daydate,itemsku\n2024-11-02,1\n")
    with pytest.raises(ValueError, match="DailyBOH"):
        read_extract(spark, path, fmt="csv")
