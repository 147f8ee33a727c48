"""Readers for the nightly inventory extract and its reference tables.

The extract is read with a declared schema so that a large input never pays
for a type-inference pass and a malformed file fails loudly instead of
silently changing a column's type.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Columns of the raw daily extract in delivery order. ``daydate`` arrives as
# text and is typed by validation; ``extracted_at`` is a wall-clock time with
# no zone.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("itemsku", T.LongType()),
        T.StructField("daydate", T.StringType()),
        T.StructField("DailyBOH", T.DoubleType()),
        T.StructField("mproductid", T.LongType()),
        T.StructField("storeid", T.LongType()),
        T.StructField("Aisle", T.IntegerType()),
        T.StructField("Section", T.IntegerType()),
        T.StructField("PositionNumber", T.IntegerType()),
        T.StructField("DayofWeek", T.IntegerType()),
        T.StructField("salesQuantity", T.DoubleType()),
        T.StructField("avg_sales_50to8", T.DoubleType()),
        T.StructField("avg_sales_last7", T.DoubleType()),
        T.StructField("DmdForecastQuantity", T.DoubleType()),
        T.StructField("LDEFForecastQuantity", T.DoubleType()),
        T.StructField("CurrentBOH", T.DoubleType()),
        T.StructField("PositiveBOHFlag", T.IntegerType()),
        T.StructField("MDQ", T.DoubleType()),
        T.StructField("BOHgtMDQFlag", T.IntegerType()),
        T.StructField("OOSCount", T.IntegerType()),
        T.StructField("IMSQuantity", T.DoubleType()),
        T.StructField("IMSPickQuantity", T.DoubleType()),
        T.StructField("IMSBackroomQuantity", T.DoubleType()),
        T.StructField("IMSBOH", T.DoubleType()),
        T.StructField("IMSBackroomBOH", T.DoubleType()),
        T.StructField("ShippedQuantity", T.DoubleType()),
        T.StructField("daysSinceLastSale", T.DoubleType()),
        T.StructField("extracted_at", T.TimestampNTZType()),
    ]
)

SKU_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("itemsku", T.LongType()),
        T.StructField("mproductid", T.LongType()),
        T.StructField("storeid", T.LongType()),
        T.StructField("item_desc", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("brand", T.StringType()),
        T.StructField("pack_size", T.DoubleType()),
        T.StructField("uom", T.StringType()),
        T.StructField("is_active", T.BooleanType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("updated_at", T.TimestampNTZType()),
    ]
)

STORE_MASTER_SCHEMA = T.StructType(
    [
        T.StructField("storeid", T.LongType()),
        T.StructField("store_name", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("store_format", T.StringType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("closed_on", T.DateType()),
        T.StructField("timezone", T.StringType()),
    ]
)

HOLIDAY_SCHEMA = T.StructType(
    [
        T.StructField("holiday_date", T.DateType()),
        T.StructField("holiday_name", T.StringType()),
        T.StructField("scope", T.StringType()),
    ]
)

SCHEMAS = {
    "inventory_daily": EXTRACT_SCHEMA,
    "sku_master": SKU_MASTER_SCHEMA,
    "store_master": STORE_MASTER_SCHEMA,
    "holiday_calendar": HOLIDAY_SCHEMA,
}

# Column of CSV extracts that names the fields whose text could not be typed.
UNREADABLE = "unreadable"

# Text tokens that a CSV export uses for a missing value.
CSV_NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "null", "NULL", "None", "#N/A")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a data folder with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def read_extract(spark: SparkSession, path: str, fmt: str = "parquet", extra: str | None = None) -> DataFrame:
    """Read raw extract files (Parquet or headed CSV) with the declared schema.

    ``extra`` declares further columns of the files as DDL, such as
    ``"promo_price double"``; they stay with the rows, and numeric ones become
    model features. Undeclared columns are left out.

    CSV columns are found by their header, in any order and letter case. Absent
    ones are NULL, except for the SKU, the day and the balance, which must be
    there. Missing-value tokens such as ``NA`` become NULL. ``unreadable`` names
    the columns whose text is no value of their type (NULL if there are none);
    validation quarantines such rows. The files of one call share a header.
    """
    fields = [*EXTRACT_SCHEMA.fields, *(T.StructType.fromDDL(extra).fields if extra else [])]
    if fmt == "parquet":
        return spark.read.schema(T.StructType(fields)).parquet(path)
    if fmt != "csv":
        raise ValueError(f"unsupported extract format {fmt!r}")
    raw = spark.read.option("header", True).option("mode", "PERMISSIVE").csv(path)
    header = {c.strip().lower(): c for c in raw.columns}
    missing = [c for c in ("itemsku", "daydate", "DailyBOH") if c.lower() not in header]
    if missing:
        raise ValueError(f"the extract has no column {', '.join(missing)}")
    cols, unreadable = [], []
    for f in fields:
        name = header.get(f.name.lower())
        c = F.lit(None).cast("string") if name is None else F.col(f"`{name}`")
        if f.name == "daydate":
            cols.append(c.alias(f.name))
            continue
        cleaned = F.when(F.trim(c).isin(*CSV_NULL_TOKENS), None).otherwise(F.trim(c))
        typed = cleaned
        if isinstance(f.dataType, (T.IntegerType, T.LongType)):
            typed = cleaned.try_cast("decimal(38,6)")  # keys may be written as 12345678901.0
        typed = typed.try_cast(f.dataType)
        cols.append(typed.alias(f.name))
        if name is not None:
            unreadable.append(F.when(cleaned.isNotNull() & typed.isNull(), F.lit(f.name)))
    names = F.concat_ws(",", *unreadable)
    return raw.select(*cols, F.when(names != "", names).alias(UNREADABLE))
