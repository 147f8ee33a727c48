"""Distributed global row numbers and exact quantiles.

Spark's ``row_number()`` over an un-partitioned window moves every row into a
single task. ``global_row_index`` instead range-partitions the rows by the
requested total order, numbers them inside each partition, and adds the row
count of all earlier partitions. Only one small row per partition is
aggregated; the rows themselves never leave their partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.session import checkpoint_root

_LOCAL_BITS = 33


def _in_ranges(df: DataFrame, order: list[Column], partitions: int | None = None) -> DataFrame:
    """Sort rows into range partitions and write them once, with their partition and place in it."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    ids = ordered.withColumn("_mid", F.monotonically_increasing_id())
    checkpoint_root(spark)
    return ids.select(
        *df.columns,
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1)).alias("_local"),
    ).checkpoint()


def _with_offsets(placed: DataFrame, size: Column) -> DataFrame:
    """Add the size of all earlier partitions (``_offset``) and of all partitions (``_total``)."""
    sizes = placed.groupBy("_part").agg(size.alias("_size"))
    # At most one row per partition: a bounded table, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everywhere).alias("_total"),
    )
    return placed.join(F.broadcast(offsets), "_part")


def global_row_index(df: DataFrame, order: list[Column], name: str = "row_index",
                     partitions: int | None = None) -> DataFrame:
    """Add a 0-based position of each row in the total order ``order``.

    ``order`` must be a total order (include a unique column last) for the
    result to be deterministic. The rows are written once with their partition
    and place in it, so that the partition sizes and the numbered rows always
    come from the same ranges.
    """
    out = _with_offsets(_in_ranges(df, order, partitions), F.count(F.lit(1)))
    return out.select(*df.columns, (F.col("_offset") + F.col("_local")).cast(T.LongType()).alias(name))


def exact_quantiles(df: DataFrame, value: str, probs: dict[str, float],
                    extra: dict[str, Column] | None = None) -> DataFrame:
    """Exact quantiles with linear interpolation, as one row.

    For ``n`` values (NULL and NaN skipped) sorted ascending, quantile ``p`` sits at position
    ``p * (n - 1)`` and interpolates between its two neighbours. Equal values
    are counted first and only distinct values are ranked, so a value that
    fills much of the table is one row. The result also carries ``n`` and any
    ``extra`` aggregates over the input. Empty input gives NULL quantiles.
    """
    extra = extra or {}
    # NaN counts as missing, like NULL.
    v = F.nanvl(F.col(value).cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))
    counts = df.select(v.alias("_v")).where(F.col("_v").isNotNull()).groupBy("_v").agg(F.count(F.lit(1)).alias("_rows"))
    ranked = _with_offsets(_in_ranges(counts, [F.col("_v").asc()]), F.sum("_rows"))
    inside = Window.partitionBy("_part").orderBy("_local")
    ranked = ranked.withColumn("_end", F.col("_offset") + F.sum("_rows").over(inside))

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("_end") > position, F.col("_v")))

    picks = []
    for alias, p in probs.items():
        position = F.lit(float(p)) * (F.col("_total") - 1)
        picks += [value_at(F.floor(position)).alias(f"_lo_{alias}"), value_at(F.ceil(position)).alias(f"_hi_{alias}")]
    neighbours = ranked.agg(*picks).withColumn("_k", F.lit(1))
    stats = df.agg(F.count(v).alias("n"), *[e.alias(k) for k, e in extra.items()]).withColumn("_k", F.lit(1))
    out = []
    for alias, p in probs.items():
        position = F.lit(float(p)) * (F.col("n") - 1)
        low, high = F.col(f"_lo_{alias}"), F.col(f"_hi_{alias}")
        out.append((low + (position - F.floor(position)) * (high - low)).alias(alias))
    # Both sides are one-row aggregates; a constant key lines them up.
    return stats.join(neighbours, "_k").select("n", *extra, *out)


def running_totals(df: DataFrame, groups: list[str], value: str, sums: list[str]) -> DataFrame:
    """Replace each column of ``sums`` by its running total in order of ``value`` within its group.

    A group is cut into ranges of values, however large it is: totals run inside a range, and
    those of the group's earlier ranges are added. ``value`` is unique within a group.
    """
    placed = _in_ranges(df, [*[F.col(g).asc() for g in groups], F.col(value).asc()])
    # One row per range, and one more for each group that begins inside a range.
    parts = placed.groupBy("_part", *groups).agg(*[F.sum(s).alias(f"_{s}") for s in sums])
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = parts.select("_part", *groups, *[F.coalesce(F.sum(f"_{s}").over(before), F.lit(0)).alias(f"_{s}") for s in sums])
    inside = Window.partitionBy("_part", *groups).orderBy("_local")
    running = placed.withColumns({s: F.sum(s).over(inside) for s in sums}).join(offsets, ["_part", *groups])
    return running.select(*[(F.col(c) + F.col(f"_{c}")).alias(c) if c in sums else c for c in df.columns])
