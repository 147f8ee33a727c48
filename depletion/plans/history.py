"""What a written forecast could know: stock features without later rows or corrections."""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depletion.config import DEFAULT, PanelConfig
from depletion.functions.columns import nan_to_null
from depletion.plans.months import MONTHS_PANEL_CTE
from depletion.sources.extract import read_table


def _same(a: float, b: float) -> bool:
    return a == b or (a != a and b != b)


def known_features(forecasts: DataFrame, extract: DataFrame, cfg: PanelConfig = DEFAULT) -> DataFrame:
    """Balance and rolling features of each SKU and day in ``forecasts`` as they stood at its latest ``written_at``.

    ``extract`` holds every delivered version of a SKU-day. A forecast knows the versions extracted by then, for days up
    to its own. ``revised`` says whether the balance of the latest known day was corrected afterwards.

    Forecasts and versions lie together in the order in which they became known, so one pass over a SKU's
    rows with the days seen so far answers all its forecasts, and no forecast is paired with versions it does not need.
    """
    versions = extract.where("itemsku IS NOT NULL AND daydate IS NOT NULL AND extracted_at IS NOT NULL").select(
        "itemsku", "daydate", F.col("extracted_at").alias("_at"), nan_to_null("DailyBOH").alias("_boh")).repartition("itemsku")
    whole_day = Window.partitionBy("itemsku", "daydate").orderBy("_at", "_boh").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    versions = versions.withColumn("_final", F.last("_boh").over(whole_day))
    wanted = forecasts.groupBy("itemsku", "daydate").agg(F.max("written_at").alias("_at")).withColumn("_asks", F.lit(True))
    # Versions come before the forecasts written at the same moment.
    both = versions.withColumn("_asks", F.lit(False)).unionByName(wanted, allowMissingColumns=True).repartition(
        "itemsku").sortWithinPartitions("itemsku", "_at", "_asks", "daydate", "_boh")
    reach = max(cfg.windows)

    def replay(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sku, days, balances = None, [], {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table.set_column(1, "daydate", table["daydate"].cast(pa.int32()))
            at, known, recent, revised = [], [], [], []
            columns = [table[c].to_pylist() for c in ("itemsku", "daydate", "_boh", "_final", "_asks")]
            for k, (item, day, boh, final, asks) in enumerate(zip(*columns)):
                if item != sku:
                    sku, days, balances = item, [], {}
                if not asks:
                    if day not in balances:
                        insort(days, day)
                    balances[day] = tuple(np.nan if v is None else v for v in (boh, final))
                    continue
                end = bisect_right(days, day) if day is not None else 0
                last = days[max(0, end - reach):end]
                at.append(k)
                known.append(last[-1] if last else None)
                recent.append([np.nan] * (reach - len(last)) + [balances[d][0] for d in last])
                revised.append(bool(last) and not _same(*balances[last[-1]]))
            if not at:
                continue
            values = np.array(recent, float)
            unknown = np.array([d is None for d in known])
            out = [batch.column(0).take(pa.array(at)), batch.column(1).take(pa.array(at)), pa.array(known, pa.int32()).cast(pa.date32()),
                   pa.array(values[:, -1], mask=np.isnan(values[:, -1]))]
            for w in cfg.windows:
                part = values[:, -w:]
                n = (~np.isnan(part)).sum(axis=1)
                mean = np.nansum(part, axis=1) / np.maximum(n, 1)
                std = np.sqrt(np.nansum((part - mean[:, None]) ** 2, axis=1) / np.maximum(n - 1, 1))
                out += [pa.array(mean, mask=n == 0), pa.array(np.where(n > 1, std, 0.0), mask=unknown)]
            yield pa.RecordBatch.from_arrays([*out, pa.array(revised, pa.bool_())], names)

    names = ["itemsku", "daydate", "known_day", "DailyBOH", *cfg.rolling_cols, "revised"]
    rolling = "".join(f", {c} double" for c in cfg.rolling_cols)
    return both.select("itemsku", "daydate", "_boh", "_final", "_asks").mapInArrow(
        replay, f"itemsku bigint, daydate date, known_day date, DailyBOH double{rolling}, revised boolean")


def point_in_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stock features each written forecast could know, for training and audits free of look-ahead."""
    return known_features(read_table(spark, data_dir, "forecast_log"), read_table(spark, data_dir, "inventory_months"))


POINT_IN_TIME_FEATURES_SQL = f"""WITH {MONTHS_PANEL_CTE},
f AS (SELECT itemsku, daydate, max(written_at) AS written_at FROM forecast_log GROUP BY itemsku, daydate),
v AS (SELECT f.itemsku, f.daydate, m.daydate AS day, CASE WHEN NOT isnan(m.DailyBOH) THEN m.DailyBOH END AS boh
      FROM f JOIN inventory_months m ON m.itemsku = f.itemsku AND m.daydate <= f.daydate AND m.extracted_at <= f.written_at
      QUALIFY row_number() OVER (PARTITION BY f.itemsku, f.daydate, m.daydate ORDER BY m.extracted_at DESC) = 1),
n AS (SELECT *, row_number() OVER (PARTITION BY itemsku, daydate ORDER BY day DESC) AS n FROM v),
k AS (SELECT itemsku, daydate, max(day) AS known_day, max(boh) FILTER (WHERE n = 1) AS DailyBOH,
             avg(boh) FILTER (WHERE n <= 3) AS boh_mean_3, coalesce(stddev_samp(boh) FILTER (WHERE n <= 3), 0) AS boh_std_3,
             avg(boh) FILTER (WHERE n <= 7) AS boh_mean_7, coalesce(stddev_samp(boh) FILTER (WHERE n <= 7), 0) AS boh_std_7
      FROM n GROUP BY itemsku, daydate)
SELECT f.itemsku, f.daydate, known_day, k.DailyBOH, boh_mean_3, boh_std_3, boh_mean_7, boh_std_7,
       known_day IS NOT NULL AND m.DailyBOH IS DISTINCT FROM k.DailyBOH AS revised
FROM f LEFT JOIN k ON k.itemsku = f.itemsku AND k.daydate = f.daydate
       LEFT JOIN months m ON m.itemsku = f.itemsku AND m.daydate = known_day"""
