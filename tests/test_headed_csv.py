"""CSV extracts with different headers and undeclared columns. The rows are made up for the tests."""

import os

import pytest

from depletion.plans.preprocess import preprocess_csv
from depletion.sources.headed_csv import load_csv, read_headed_csv, with_found_types

SCHEMA = "itemsku bigint, daydate date, DailyBOH double, note string"


def write(folder, **files):
    os.makedirs(folder, exist_ok=True)
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as f:
            f.write(text)
    return folder


def test_each_file_is_read_by_its_own_header(spark, scratch_dir):
    path = write(f"{scratch_dir}/csv", a='itemsku,daydate,DailyBOH,note\n1,2024-11-01,5,"a, ""b"""\n,2024-11-01,5,x\n',
                 b="note,DailyBOH,extra,daydate,itemsku\nNA,\"1,234.5\",9,2024-11-02,12345678901.0\nnull,NaN,9,2024-11-31,3\n",
                 c="itemsku,daydate,DailyBOH\n", d="DailyBOH,itemsku,daydate\n7,4,2024-11-04\n")
    rows = {(r.itemsku, str(r.daydate), r.DailyBOH, r.note, r.reason) for r in load_csv(spark, path, SCHEMA).collect()}
    assert rows == {
        (1, "2024-11-01", 5.0, 'a, "b"', None), (None, "2024-11-01", 5.0, "x", "missing_sku"),
        (12345678901, "2024-11-02", None, None, "bad_number"), (3, "None", None, None, "bad_date"),
        (4, "2024-11-04", 7.0, None, None)}
    types = dict(with_found_types(read_headed_csv(spark, path)).dtypes)
    assert types == {"itemsku": "bigint", "daydate": "string", "DailyBOH": "string", "note": "string", "extra": "double"}


def test_a_file_without_the_balance_is_named(spark, scratch_dir):
    path = write(f"{scratch_dir}/csv", good="itemsku,daydate,DailyBOH\n1,2024-11-01,5\n", bad="itemsku,daydate\n1,2024-11-01\n")
    with pytest.raises(ValueError, match="bad.csv has no column DailyBOH"):
        read_headed_csv(spark, path)


def test_undeclared_numbers_become_features(spark, scratch_dir):
    lines = [f"{sku},2024-11-{d:02d},{max(0, 20 - d - sku)},{d / 4},P{d},{sku if d % 2 else ''}" for sku in (1, 2, 3) for d in range(1, 29)]
    path = write(f"{scratch_dir}/csv", all="itemsku,daydate,DailyBOH,Promo price,promo_code,shelf\n" + "\n".join(lines) + "\n")
    out = f"{scratch_dir}/out"
    rows = {r.feature: (r.kind, r.filled, r.mean) for r in preprocess_csv(spark, path, out).collect()}
    days = [d for sku in (1, 2, 3) for d in range(1, 21 - sku)]
    assert rows["Promo price"] == ("numeric", len(days), pytest.approx(sum(d / 4 for d in days) / len(days)))
    assert rows["shelf"][:2] == ("numeric", sum(d % 2 for d in days)) and rows["itemsku"] == ("categorical", len(days), None)
    assert "promo_code" not in rows and "daydate" not in rows
    assert "promo_code" in spark.read.parquet(f"{out}/training").columns


def test_values_are_parsed_once_and_a_late_text_keeps_its_column_as_text(spark, scratch_dir):
    lines = [f"{i},2024-11-01,{i % 9},{i},{'x' if i == 1400 else i},{'' if i < 1200 else 'late'}" for i in range(1500)]
    path = write(f"{scratch_dir}/csv", all="itemsku,daydate,DailyBOH,size,mixed,note\n" + "\n".join(lines) + "\n")
    found = with_found_types(read_headed_csv(spark, path))
    assert [t for _, t in found.dtypes] == ["bigint", "string", "double", "double", "string", "string"]
    assert found.inputFiles() and all(f.endswith(".parquet") for f in found.inputFiles())
    assert found.where("mixed = 'x' AND size = 1400 AND note = 'late'").count() == 1 and found.count() == 1500
    assert with_found_types(read_headed_csv(spark, path).where("size = 'none'")).count() == 0
