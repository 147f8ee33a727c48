"""Mix corpus sources to target weights by systematic sampling.

Every document of a source has the same expected number of copies, the source's
target over its size. The running sum of these expectations, shifted by one random
offset per source, crosses an integer boundary once for each copy that is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from depletion.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str) -> Column:
    """Runs of characters other than ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], total_share: float, cap: float) -> DataFrame:
    """Add each source's target to rows of (source, source_size).

    Sources in code-point order, null last, take the weights in turn. They share
    ``total_share`` of all sizes by weight; a target stops at ``cap`` times its source's
    size, and the others share the excess. Sources fill up in the order of cap over
    weight, so the common level follows from running sums over the list of sources.
    """
    nth = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth % len(weights) + 1).cast("int"))
    everything = Window.partitionBy()
    filling = Window.orderBy(F.col("_cap") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    listed = sizes.withColumns({"_weight": weight, "_cap": cap * F.col("source_size")})
    shared = listed.withColumn("_total", total_share * F.sum("source_size").over(everything)).withColumn(
        "_level", (F.col("_total") - F.coalesce(F.sum("_cap").over(filling), F.lit(0.0)))
        / (F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(filling), F.lit(0.0))))
    full = F.col("_level") * F.col("_weight") >= F.col("_cap")
    # Past the first source that does not fill up, the running level only falls.
    level = F.max(F.when(~full, F.col("_level"))).over(everything)
    return shared.withColumn("target", F.when(full, F.col("_cap")).otherwise(level * F.col("_weight"))).drop(
        "_weight", "_cap", "_total", "_level")


def with_copies(docs: DataFrame, size_col: str = "size", source_col: str = "source", id_col: str = "doc_id",
                weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5, cap: float = 2.0,
                seed: int = 42, draws: int = 16) -> DataFrame:
    """Add source_size, target and copies (how often the mix takes the row) to every row.

    The running sum goes through each source by size class, so large and small
    documents are taken in proportion. A class of n documents is split into about
    sqrt(n) groups by hash: no task orders more than one group, and only group
    totals meet across groups. The same rows give the same copies in every run. A
    source of size 0 has target 0. New columns replace existing ones of the same name.
    """
    size_class = F.floor(4 * F.log2(F.col(size_col) + 1)).cast("int")
    docs = docs.drop("source_size", "target", "copies").withColumn("_class", size_class)
    slim = stored(docs.select(F.col(source_col).alias("source"), "_class", F.col(id_col).alias("_id"),
                              F.col(size_col).cast("long").alias("_size")), "mixing")
    classes = slim.groupBy("source", "_class").agg(F.count(F.lit(1)).alias("_n"), F.sum("_size").alias("_size"))
    classes = classes.withColumn("_groups", F.ceil(F.sqrt("_n")))
    sizes = classes.groupBy("source").agg(F.sum("_size").alias("source_size"))
    targets = source_targets(sizes, weights, total_share, cap)
    # One row per source and size class.
    classes = stored(_join(classes.select("source", "_class", "_groups"), targets, ["source"]), "mixing")

    group = F.pmod(F.xxhash64("_id", "_size"), F.col("_groups"))
    counts = _join(slim, classes, ["source", "_class"]).groupBy("source", "_class", group.alias("_group")).count()
    earlier = Window.partitionBy("source").orderBy("_class", "_group").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.withColumn("_before", F.coalesce(F.sum("count").over(earlier), F.lit(0))).drop("count")
    groups = stored(_join(before, classes, ["source", "_class"]), "mixing").drop("_groups")

    def placed(rows: DataFrame) -> DataFrame:
        """Rows of (_source, _class, _id, _size) with their place in the source's running sum."""
        rows = _join(rows, classes.select("source", "_class", "_groups"), ["source", "_class"], "_source")
        rows = _join(rows.withColumn("_group", group).drop("_groups"), groups, ["source", "_class", "_group"], "_source")
        inside = Window.partitionBy("_source", "_class", "_group").orderBy("_size", "_id")
        return rows.withColumn("_place", F.col("_before") + F.row_number().over(inside))

    def copies(offset: Column) -> Column:
        rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
        return (F.floor(rate * F.col("_place") + offset) - F.floor(rate * (F.col("_place") - 1) + offset)).cast("long")

    # A few large documents can carry a small source off its target, so of several random
    # offsets each source uses the one that comes nearest.
    offsets = [F.pmod(F.xxhash64("_source", F.lit(seed + k)), F.lit(1 << 20)) / (1 << 20) for k in range(draws)]
    taken = placed(slim.withColumnRenamed("source", "_source")).groupBy("_source", "target").agg(
        *[F.sum(copies(u) * F.col("_size")).alias(f"_{k}") for k, u in enumerate(offsets)])
    nearest = F.array_min(F.array(*[F.struct(F.abs(F.col(f"_{k}") - F.col("target")), u.alias("u"))
                                    for k, u in enumerate(offsets)]))
    chosen = taken.select(F.col("_source").alias("source"), nearest["u"].alias("_offset"))
    groups = stored(_join(groups, chosen, ["source"]), "mixing")

    keyed = docs.withColumns({"_source": F.col(source_col), "_id": F.col(id_col), "_size": F.col(size_col).cast("long")})
    return placed(keyed).withColumn("copies", copies(F.col("_offset"))).drop(
        "_source", "_id", "_size", "_class", "_group", "_before", "_place", "_offset")


def mix(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", **options) -> DataFrame:
    """The mixed corpus: each row as often as it is taken, with its own columns, whatever their names."""
    sized = docs.select(F.struct("*").alias("_doc"), id_col, source_col, word_count("text").alias("_words"))
    taken = with_copies(sized, size_col="_words", id_col=id_col, source_col=source_col, **options).where(F.col("copies") > 0)
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("_doc.*")


def _join(left: DataFrame, right: DataFrame, on: list[str], source: str = "source") -> DataFrame:
    """Inner join that also matches null sources; the right side's keys go."""
    right = right.withColumnsRenamed({c: f"_r_{c}" for c in on})
    match = left[source].eqNullSafe(right["_r_source"])
    for c in on[1:]:
        match = match & (left[c] == right[f"_r_{c}"])
    return left.join(right, match).drop(*[f"_r_{c}" for c in on])
