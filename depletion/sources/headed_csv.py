"""CSV extracts read by column name: each file by its own header, with declared or discovered types."""

from __future__ import annotations

import csv
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.functions.columns import parse_business_day
from depletion.session import fresh_dir
from depletion.sources.extract import CSV_NULL_TOKENS

REQUIRED = ("itemsku", "daydate", "DailyBOH")


def _headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files below ``path`` by the column names in their first line."""
    lines = spark.read.text(path).select("value", F.col("_metadata.file_path").alias("file"),
                                         F.col("_metadata.file_block_start").alias("start"))
    first = lines.where("start = 0").withColumn("_place", F.monotonically_increasing_id()).groupBy("file").agg(
        F.min_by("value", "_place").alias("header"))
    found: dict[tuple[str, ...], list[str]] = {}
    for r in first.orderBy("file").collect():
        names = tuple(n.strip() for n in next(csv.reader([r.header.lstrip("\ufeff")]), []))
        found.setdefault(names, []).append(r.file)
    return found


def read_headed_csv(spark: SparkSession, path: str, required: tuple[str, ...] = REQUIRED) -> DataFrame:
    """All columns of all files as text, whatever their order in each file; missing-value tokens are NULL.

    Files with the same header are read together, so there are as many reads as different headers. A
    column that a file lacks is NULL in its rows. A ``ValueError`` names the file that lacks a required one. Quotes
    inside a quoted field are doubled.
    """
    tables = []
    for names, files in _headers(spark, path).items():
        missing = [c for c in required if c not in names]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
        rows = spark.read.schema(schema).option("header", True).option("enforceSchema", True).option("escape", '"').csv(files)
        tables.append(rows)
    if not tables:
        return spark.createDataFrame([], T.StructType([T.StructField(n, T.StringType()) for n in required]))
    out = tables[0]
    for other in tables[1:]:
        out = out.unionByName(other, allowMissingColumns=True)
    return _each(out, out.columns, lambda t: F.when(~F.trim(t).isin(*CSV_NULL_TOKENS), t))


def _each(df: DataFrame, names: list[str], change: Callable[[Column], Column]) -> DataFrame:
    """Apply one expression to every column of ``names``, all of them texts.

    They pass through one array: spelled out for each of many columns, the expression makes
    a generated method that is too long for the JVM to compile.
    """
    rows = df.withColumn("_each", F.transform(F.array(*[F.col(f"`{c}`") for c in names]), change))
    place = {c: i for i, c in enumerate(names)}
    return rows.select(*[(F.col("_each")[place[c]] if c in place else F.col(f"`{c}`")).alias(c) for c in df.columns])


def _number(text: Column, kind: T.DataType) -> Column:
    """A text as a number, NULL if it is none; keys may be written as 12345678901.0."""
    if isinstance(kind, (T.IntegerType, T.LongType)):
        text = text.try_cast("decimal(38,6)")
    return text.try_cast(kind)


def load_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The columns of ``schema`` (DDL), one row per data line, and why a row cannot be used.

    ``reason`` is missing_sku, bad_date or bad_number, in this order, or NULL. What cannot be read is NULL in
    its column; the other fields keep their values. ``daydate`` is declared as a date.
    """
    fields = T.StructType.fromDDL(schema).fields
    text = read_headed_csv(spark, path)
    for f in fields:
        if f.name not in text.columns:
            text = text.withColumn(f.name, F.lit(None).cast("string"))
    values, bad = [], F.lit(False)
    for f in fields:
        raw = F.col(f"`{f.name}`")
        if isinstance(f.dataType, T.DateType):
            values.append(parse_business_day(raw).alias(f.name))
        elif isinstance(f.dataType, T.NumericType):
            number = _number(F.trim(raw), f.dataType)
            values.append(number.alias(f.name))
            bad = bad | (raw.isNotNull() & number.isNull())
        else:
            values.append(raw.cast(f.dataType).alias(f.name))
    rows = text.select(*values, bad.alias("_bad"))
    reason = F.when(F.col("itemsku").isNull(), "missing_sku").when(F.col("daydate").isNull(), "bad_date").when(F.col("_bad"), "bad_number")
    return rows.withColumn("reason", reason).drop("_bad")


def write_loaded(rows: DataFrame, out_root: str) -> None:
    """Write usable rows to ``valid`` and those with a reason to ``quarantine``."""
    rows.where("reason IS NULL").drop("reason").write.mode("overwrite").parquet(f"{out_root}/valid")
    rows.where("reason IS NOT NULL").write.mode("overwrite").parquet(f"{out_root}/quarantine")


def with_found_types(text: DataFrame, keep: tuple[str, ...] = ("daydate",)) -> DataFrame:
    """Turn every column whose values all read as numbers into one of numbers; the others stay text.

    ``itemsku`` becomes an integer key. The first rows show most text columns; then all rows are written with
    their types. Where a value further down is no number after all, they are written again with that column as text.
    """
    def filled(names: list[str]) -> list[Column]:
        return [F.count(F.col(f"`{c}`")).alias(str(i)) for i, c in enumerate(names)]

    def numbers(df: DataFrame, names: list[str]) -> DataFrame:
        return _each(df, names, lambda t: F.trim(t).try_cast("double"))

    names = [c for c in text.columns if c not in (*keep, "itemsku")]
    head = text.limit(1000).cache()
    known = zip(names, head.agg(F.lit(0), *filled(names)).first()[1:], numbers(head, names).agg(F.lit(0), *filled(names)).first()[1:])
    numeric, empty = [c for c, n, left in known if n == left], head.isEmpty()
    head.unpersist()
    keyed = text.withColumn("itemsku", _number(F.trim("itemsku"), T.LongType()))
    while numeric and not empty:
        before, after = Observation(), Observation()
        typed = numbers(keyed.observe(before, *filled(numeric)), numeric).observe(after, *filled(numeric))
        path = fresh_dir(text.sparkSession, "typed-extract")
        typed.write.parquet(path)
        wrong = {c for i, c in enumerate(numeric) if before.get[str(i)] != after.get[str(i)]}
        if not wrong:
            return text.sparkSession.read.schema(typed.schema).parquet(path)
        numeric = [c for c in numeric if c not in wrong]
    return numbers(keyed, numeric)
