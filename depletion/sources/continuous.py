"""A panel that grows by one extract after the other, with labels and features that run on across them.

Every SKU-day knows the SKU's next stock-out and its rolling balance features, over the SKU's whole
series. New rows can only change what comes after the last stock-out before them: the labels that were still open
there, and the windows that reach over them. Only these rows are computed again, and only their
months and SKU groups are written.

A part of the table is one month of one group of SKUs. Each addition writes the parts it changes as a new generation and
then one file that lists the current generation of every part. Readers follow the newest list, so they
see an addition whole or not at all, and a stopped addition can simply be run again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depletion.config import DEFAULT, PanelConfig
from depletion.functions.columns import nan_to_null
from depletion.operators import cleaning
from depletion.operators.features import rolling_features
from depletion.operators.labels import next_stockout_date
from depletion.session import fresh_dir

_BASE = ["itemsku", "daydate", "DailyBOH", "extracted_at"]
_PART = ["month", "sku_group"]


class ContinuousPanel:
    def __init__(self, spark: SparkSession, root: str, cfg: PanelConfig = DEFAULT, sku_groups: int = 16):
        self.spark, self.root, self.cfg, self.sku_groups = spark, root.rstrip("/"), cfg, sku_groups
        self.derived = ["next_oos_date", "days_to_next_oos", *cfg.rolling_cols]

    def _lists(self) -> DataFrame | None:
        try:
            return self.spark.read.parquet(f"{self.root}/lists")
        except AnalysisException as exc:  # nothing added yet
            if exc.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                return None
            raise

    def _current(self) -> DataFrame | None:
        """The newest list: one row per part, with the generation that holds it."""
        lists = self._lists()
        if lists is None:
            return None
        return lists.where(F.col("version") == lists.agg(F.max("version")).first()[0]).drop("version")

    def read(self) -> DataFrame:
        """The panel: one row per SKU-day, with its next stock-out and rolling features."""
        return self._rows().select("itemsku", "daydate", "DailyBOH", *self.derived)

    def _rows(self) -> DataFrame:
        current = self._current()
        if current is None:
            types = "itemsku bigint, daydate date, DailyBOH double, extracted_at timestamp_ntz, next_oos_date date, days_to_next_oos int"
            rolling = "".join(f", {c} double" for c in self.cfg.rolling_cols)
            return self.spark.createDataFrame([], f"{types}{rolling}, generation bigint, month date, sku_group int")
        # One row per month and SKU group: a small table, by which Spark skips all replaced parts.
        return self.spark.read.parquet(f"{self.root}/parts").join(F.broadcast(current), ["generation", *_PART], "left_semi")

    def add(self, extract: DataFrame) -> int:
        """Merge an extract and return how many parts were written.

        Of several versions of a SKU-day the latest extracted one counts, in whatever order they are added. Rows
        without a SKU or day are left out.
        """
        rows = extract.select(*_BASE).where("itemsku IS NOT NULL AND daydate IS NOT NULL")
        rows = cleaning.dedupe_sku_days(rows.withColumn("DailyBOH", nan_to_null("DailyBOH")), self.cfg)
        old = self._rows()
        known = old.select("itemsku", "daydate", F.col("extracted_at").alias("_known"))
        news = rows.join(known, ["itemsku", "daydate"], "left").where("_known IS NULL OR extracted_at > _known").drop("_known")
        changes = self._written(self._updates(old, self._written(news)))
        if changes.isEmpty():
            return 0
        touched = changes.select(*_PART).distinct()
        kept = old.select(*changes.columns).join(F.broadcast(touched), _PART, "left_semi")
        lists = self._lists()
        version = 1 if lists is None else lists.agg(F.max("version")).first()[0] + 1
        # Every month of a SKU group is one file, in order of SKU and day. Brought together for it, changed rows replace the kept ones.
        keys = [*_PART, "itemsku", "daydate"]
        rest = [c for c in changes.columns if c not in keys]
        both = kept.withColumn("_new", F.lit(False)).unionByName(changes.withColumn("_new", F.lit(True))).repartition(*_PART)
        newest = both.groupBy(*keys).agg(F.max(F.struct("_new", *rest)).alias("_v"))
        parts = newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in rest], F.lit(version).cast("long").alias("generation"))
        (parts.sortWithinPartitions(*keys).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("generation", *_PART).parquet(f"{self.root}/parts"))
        listed = touched.withColumn("generation", F.lit(version).cast("long"))
        current = self._current()
        if current is not None:
            listed = listed.unionByName(current.join(F.broadcast(touched), _PART, "left_anti"))
        listed = self._written(listed)
        listed.coalesce(1).withColumn("version", F.lit(version).cast("long")).write.mode("append").parquet(f"{self.root}/lists")
        return touched.count()

    def _written(self, df: DataFrame) -> DataFrame:
        path = fresh_dir(self.spark, "continuous")
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _updates(self, old: DataFrame, news: DataFrame) -> DataFrame:
        """New rows, and old ones whose label or features they change, with their part of the table."""
        # A SKU has one new row per day at most. With their days beside it, one exchange by SKU serves replacement and windows.
        since = news.groupBy("itemsku").agg(F.min("daydate").alias("_since"), F.collect_list("daydate").alias("_days"))
        before = old.select(*_BASE, *[F.col(c).alias(f"_{c}") for c in self.derived])
        both = before.withColumn("_new", F.lit(False)).unionByName(
            news.withColumn("_new", F.lit(True)), allowMissingColumns=True).join(since, "itemsku")
        both = both.where(F.col("_new") | ~F.array_contains("_days", F.col("daydate"))).drop("_days")
        # Up to the last stock-out before the first change all labels are closed. The rows before that
        # serve the rolling windows only.
        both = both.withColumn("_open", F.coalesce(F.col("_next_oos_date") >= F.col("_since"), F.lit(True)))
        reach = Window.partitionBy("itemsku").orderBy("daydate").rowsBetween(0, max(self.cfg.windows) - 1)
        both = both.withColumn("_needed", F.bool_or("_open").over(reach)).where("_needed")
        both = both.withColumn("next_oos_date", next_stockout_date(self.cfg))
        both = rolling_features(both, self.cfg).withColumn("days_to_next_oos", F.datediff("next_oos_date", "daydate"))
        same = F.lit(True)
        for c in self.derived:
            same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
        return both.where(F.col("_new") | (F.col("_open") & ~same)).select(
            *_BASE, *self.derived, F.trunc("daydate", "month").alias("month"),
            F.pmod(F.xxhash64("itemsku"), F.lit(self.sku_groups)).cast("int").alias("sku_group"))
