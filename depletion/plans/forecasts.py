"""What became of written forecasts, what they ask for next, and whether the data still looks as in training."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.functions.columns import is_zero
from depletion.operators.ranking import running_totals
from depletion.plans.months import MONTHS_PANEL_CTE, months_panel
from depletion.plans.stores import CURRENT_MASTER_CTE, current_sku_master
from depletion.sources.extract import read_table


def counted_forecasts(log: DataFrame) -> DataFrame:
    """The latest written forecast of every SKU and day."""
    latest = F.max(F.struct("written_at", "pred_days_to_oos", "storeid")).alias("_v")
    return log.groupBy("itemsku", "daydate").agg(latest).select("itemsku", "daydate", "_v.storeid", "_v.pred_days_to_oos")


def with_next_stockout(forecasts: DataFrame, panel: DataFrame) -> DataFrame:
    """Add ``next_oos_date``, the SKU's first zero-balance day on or after the forecast's day.

    Forecasts and zero days are put in one order per SKU and read from the end, so no
    forecast is paired with more than the one day it needs.
    """
    zero = panel.where(is_zero("DailyBOH")).select("itemsku", "daydate", F.col("daydate").alias("_zero"))
    ahead = Window.partitionBy("itemsku").orderBy("daydate").rangeBetween(Window.currentRow, Window.unboundedFollowing)
    both = forecasts.withColumn("_forecast", F.lit(True)).unionByName(zero, allowMissingColumns=True)
    return both.withColumn("next_oos_date", F.min("_zero").over(ahead)).where("_forecast").drop("_forecast", "_zero")


def _outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    panel = months_panel(spark, data_dir, ("DailyBOH",))
    found = with_next_stockout(counted_forecasts(read_table(spark, data_dir, "forecast_log")), panel)
    realised = F.datediff("next_oos_date", "daydate")
    return found.withColumn("realised_days", realised).withColumn("_error", F.abs(F.col("pred_days_to_oos") - realised))


def forecast_accuracy_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute error of written forecasts by the number of days they looked ahead."""
    return _outcomes(spark, data_dir).groupBy(F.col("pred_days_to_oos").alias("horizon")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("realised_days").alias("realised"), F.avg("_error").alias("mae"))


_OUTCOMES_CTE = f"""{MONTHS_PANEL_CTE},
f AS (SELECT * FROM forecast_log QUALIFY row_number() OVER (PARTITION BY itemsku, daydate ORDER BY written_at DESC) = 1),
o AS (SELECT f.*, (SELECT min(m.daydate) FROM months m WHERE m.itemsku = f.itemsku AND m.daydate >= f.daydate AND m.DailyBOH = 0)
      AS next_oos FROM f)"""

FORECAST_ACCURACY_BY_HORIZON_SQL = f"""WITH {_OUTCOMES_CTE}
SELECT pred_days_to_oos AS horizon, count(*) AS forecasts, count(next_oos) AS realised,
       avg(abs(pred_days_to_oos - date_diff('day', daydate, next_oos))) AS mae
FROM o GROUP BY pred_days_to_oos"""


def monitor_forecasts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error and false alarms of written forecasts by week.

    A forecast is due once the panel reaches its risk date. It is a false alarm if the SKU did not run out by then. Later
    extracts may revise a week's figures.
    """
    last = months_panel(spark, data_dir, ()).agg(F.max("daydate").alias("_last")).withColumn("_k", F.lit(1))
    rows = _outcomes(spark, data_dir).withColumn("_k", F.lit(1)).join(F.broadcast(last), "_k")
    risk = F.date_add("daydate", F.col("pred_days_to_oos"))
    due = F.coalesce(risk <= F.col("_last"), F.lit(False))
    in_time = F.coalesce(F.col("next_oos_date") <= risk, F.lit(False))
    return rows.groupBy(F.trunc("daydate", "week").alias("week_start")).agg(
        F.count(F.lit(1)).alias("forecasts"), F.count("realised_days").alias("realised"), F.avg("_error").alias("mae"),
        F.count_if(due).alias("due"), F.count_if(due & ~in_time).alias("false_alarms"))


MONITOR_FORECASTS_WEEKLY_SQL = f"""WITH {_OUTCOMES_CTE},
r AS (SELECT *, daydate + pred_days_to_oos AS risk, (SELECT max(daydate) FROM months) AS last_day FROM o)
SELECT CAST(date_trunc('week', daydate) AS DATE) AS week_start, count(*) AS forecasts, count(next_oos) AS realised,
       avg(abs(pred_days_to_oos - date_diff('day', daydate, next_oos))) AS mae,
       count(*) FILTER (WHERE risk <= last_day) AS due,
       count(*) FILTER (WHERE risk <= last_day AND NOT coalesce(next_oos <= risk, false)) AS false_alarms
FROM r GROUP BY 1"""


def concordance(forecasts: DataFrame, group: str) -> DataFrame:
    """How often of two forecasts for one day the SKU that ran out first was forecast to do so.

    Needs ``daydate``, ``pred_days_to_oos``, ``realised_days`` (NULL if the SKU did not run out) and ``seen_days``, the
    days until its last known row. Two forecasts are compared if one SKU ran out while the other still lasted.

    No pairs are built. Equal forecasts are counted first. A larger prediction differs from a smaller one first in
    one bit, which it has and the other lacks; so for each bit, among equal higher bits, the forecasts with
    the bit that lasted longer are a running total over those without it.
    """
    # Twice the days, and one more for SKUs that lasted at least until then.
    lasted = F.coalesce(2 * F.col("realised_days"), 2 * F.col("seen_days") + 1)
    cells = forecasts.where(lasted.isNotNull()).groupBy(
        group, "daydate", (F.col("pred_days_to_oos").cast("long") + (1 << 31)).alias("_p"), lasted.alias("_lasted")).agg(
        F.count(F.lit(1)).alias("_n"))
    p, none = F.col("_p"), F.lit(0).cast("long")
    ended = F.when(F.col("_lasted") % 2 == 0, F.col("_n")).otherwise(none)

    def view(kind: str, bit: int, shared, first, longer):
        return F.struct(F.lit(kind).alias("_kind"), F.lit(bit).alias("_bit"), shared.alias("_shared"),
                        first.alias("_first"), longer.alias("_longer"))

    views = [view("pairs", 0, none, ended, F.col("_n")), view("tied", 0, p, ended, F.col("_n"))]
    for bit in range(32):
        has = F.shiftright(p, bit) % 2 == 1
        views.append(view("in_order", bit, F.shiftright(p, bit + 1), F.when(has, none).otherwise(ended),
                          F.when(has, F.col("_n")).otherwise(none)))
    keys = [group, "daydate", "_kind", "_bit", "_shared"]
    rows = cells.select(group, "daydate", "_lasted", F.explode(F.array(*views)).alias("_v")).select(
        group, "daydate", "_lasted", "_v.*").where("_first > 0 OR _longer > 0")
    sums = rows.groupBy(*keys, "_lasted").agg(F.sum("_first").alias("_first"), F.sum("_longer").alias("_longer"))
    after = Window.partitionBy(*keys).orderBy(F.desc("_lasted")).rowsBetween(Window.unboundedPreceding, -1)
    found = sums.withColumn("_pairs", F.col("_first") * F.coalesce(F.sum("_longer").over(after), none))
    names = ("pairs", "in_order", "tied")
    totals = found.groupBy(group).agg(*[F.sum(F.when(F.col("_kind") == k, F.col("_pairs"))).alias(k) for k in names])
    counted = forecasts.groupBy(group).agg(F.count(F.lit(1)).alias("forecasts")).join(totals, group, "left")
    return counted.select(group, "forecasts", *[F.coalesce(k, none).alias(k) for k in names]).withColumn(
        "concordance", F.try_divide(F.col("in_order") + F.col("tied") / 2, F.col("pairs")))


def forecast_ranking_by_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether written forecasts put each store's SKUs in the order in which they ran out."""
    last = read_table(spark, data_dir, "inventory_months").groupBy("itemsku").agg(F.max("daydate").alias("_last"))
    rows = _outcomes(spark, data_dir).join(last, "itemsku", "left").withColumn("seen_days", F.datediff("_last", "daydate"))
    return concordance(rows, "storeid")


FORECAST_RANKING_BY_STORE_SQL = f"""WITH {_OUTCOMES_CTE},
l AS (SELECT o.*, (SELECT max(m.daydate) FROM months m WHERE m.itemsku = o.itemsku) AS last_day FROM o),
p AS (SELECT a.storeid, count(*) AS pairs, count(*) FILTER (WHERE a.pred_days_to_oos < b.pred_days_to_oos) AS in_order,
             count(*) FILTER (WHERE a.pred_days_to_oos = b.pred_days_to_oos) AS tied
      FROM l a JOIN l b ON a.storeid = b.storeid AND a.daydate = b.daydate AND a.itemsku <> b.itemsku
           AND (b.next_oos > a.next_oos OR (b.next_oos IS NULL AND b.last_day >= a.next_oos)) GROUP BY a.storeid),
c AS (SELECT storeid, count(*) AS forecasts FROM l GROUP BY storeid)
SELECT storeid, forecasts, coalesce(pairs, 0) AS pairs, coalesce(in_order, 0) AS in_order, coalesce(tied, 0) AS tied,
       (in_order + tied / 2) / pairs AS concordance FROM c LEFT JOIN p USING (storeid)"""


def replenishment_priorities(spark: SparkSession, data_dir: str) -> DataFrame:
    """SKUs of each store by how soon the newest forecasts expect them to run out; equal dates share a priority.

    SKUs are counted by store and date first, and only those counts are ranked, so a
    large store is no larger task than others.
    """
    log = read_table(spark, data_dir, "forecast_log")
    newest = log.agg(F.max("daydate").alias("daydate"))
    rows = counted_forecasts(log.join(F.broadcast(newest), "daydate")).withColumn(
        "oos_risk_date", F.date_add("daydate", F.col("pred_days_to_oos")))
    earlier = Window.partitionBy("storeid").orderBy("oos_risk_date").rowsBetween(Window.unboundedPreceding, -1)
    ranks = rows.groupBy("storeid", "oos_risk_date").agg(F.count(F.lit(1)).alias("_n")).select(
        "storeid", "oos_risk_date", (F.coalesce(F.sum("_n").over(earlier), F.lit(0)) + 1).alias("priority"))
    master = current_sku_master(spark, data_dir).select("itemsku", "category", "desc_clean")
    return rows.join(ranks, ["storeid", "oos_risk_date"]).join(master, "itemsku", "left").select(
        "storeid", "priority", "itemsku", "category", "desc_clean", "oos_risk_date")


REPLENISHMENT_PRIORITIES_SQL = f"""WITH {CURRENT_MASTER_CTE},
f AS (SELECT * FROM forecast_log WHERE daydate = (SELECT max(daydate) FROM forecast_log)
      QUALIFY row_number() OVER (PARTITION BY itemsku ORDER BY written_at DESC) = 1),
r AS (SELECT itemsku, storeid, daydate + pred_days_to_oos AS oos_risk_date FROM f)
SELECT r.storeid, rank() OVER (PARTITION BY r.storeid ORDER BY oos_risk_date) AS priority, r.itemsku, cm.category, cm.desc_clean,
       oos_risk_date FROM r LEFT JOIN cm USING (itemsku)"""


def drift(panel: DataFrame, features: list[str], limit: float = 0.1) -> DataFrame:
    """How far each feature's distribution has moved since the latest earlier month in ``panel``.

    ``shift`` is the largest difference between the shares of known values up to any
    value. Equal values are counted first; all features and months then share one ordered
    pass over the distinct values, cut into ranges.
    """
    values = panel.select(F.trunc("daydate", "month").alias("month"), *[F.col(f).cast("double").alias(f) for f in features])
    values = values.unpivot(["month"], features, "feature", "value")
    values = values.withColumn("value", F.nanvl("value", F.lit(None).cast("double")))
    counts = values.groupBy("month", "feature", "value").agg(F.count("value").alias("n"))
    # One row per month: a small table.
    months = panel.select(F.trunc("daydate", "month").alias("of")).distinct()
    months = months.select("of", F.lag("of").over(Window.orderBy("of")).alias("before")).where("before IS NOT NULL")
    roles = months.select("of", F.explode(F.array(
        F.struct(F.col("of").alias("month"), F.lit(1).alias("now")),
        F.struct(F.col("before").alias("month"), F.lit(0).alias("now")))).alias("_r")).select("of", "_r.*")
    pairs = counts.join(F.broadcast(roles), "month").groupBy("of", "feature", "value").agg(
        F.sum(F.col("n") * F.col("now")).alias("now"), F.sum(F.col("n") * (1 - F.col("now"))).alias("then"))
    totals = pairs.groupBy("of", "feature").agg(F.sum("now").alias("filled"), F.sum("then").alias("_then"))
    running = running_totals(pairs.where("value IS NOT NULL"), ["of", "feature"], "value", ["now", "then"])
    gaps = running.join(totals, ["of", "feature"]).where("filled > 0 AND _then > 0").groupBy("of", "feature").agg(
        F.max(F.abs(F.col("now") / F.col("filled") - F.col("then") / F.col("_then"))).alias("shift"))
    return totals.join(gaps, ["of", "feature"], "left").select(
        F.col("of").alias("month"), "feature", "filled", "shift", F.coalesce(F.col("shift") > limit, F.lit(False)).alias("drifted"))


def feature_drift_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of every numeric column of the monthly extracts since the month before; above 10% it asks for early retraining."""
    panel = months_panel(spark, data_dir)
    numeric = [f.name for f in panel.schema if isinstance(f.dataType, T.NumericType) and f.name != "itemsku"]
    return drift(panel, numeric)


_DRIFT_FEATURES = ("DailyBOH", "mproductid", "storeid", "DayofWeek", "salesQuantity", "avg_sales_last7", "DmdForecastQuantity",
                   "MDQ", "ShippedQuantity", "daysSinceLastSale")

FEATURE_DRIFT_BY_MONTH_SQL = f"""WITH {MONTHS_PANEL_CTE},
v AS ({" UNION ALL ".join(
    f"SELECT CAST(date_trunc('month', daydate) AS DATE) AS month, '{c}' AS feature, "
    f"CASE WHEN NOT isnan(CAST({c} AS DOUBLE)) THEN CAST({c} AS DOUBLE) END AS value FROM months" for c in _DRIFT_FEATURES)}),
p AS (SELECT month, lag(month) OVER (ORDER BY month) AS before FROM (SELECT DISTINCT month FROM v)),
n AS (SELECT month, feature, count(value) AS filled FROM v GROUP BY month, feature),
b AS (SELECT p.month, feature, value, v.month = p.month AS now FROM p JOIN v ON v.month IN (p.month, p.before)
      WHERE before IS NOT NULL AND value IS NOT NULL),
r AS (SELECT month, feature, count(*) FILTER (WHERE now) OVER w AS now, count(*) FILTER (WHERE NOT now) OVER w AS before FROM b
      WINDOW w AS (PARTITION BY month, feature ORDER BY value RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)),
t AS (SELECT p.month, n.feature, n.filled, q.filled AS earlier FROM p JOIN n USING (month)
      JOIN n q ON q.month = p.before AND q.feature = n.feature),
s AS (SELECT t.month, t.feature, any_value(filled) AS filled,
             max(CASE WHEN filled > 0 AND earlier > 0 THEN abs(now / filled - r.before / earlier) END) AS shift
      FROM t LEFT JOIN r USING (month, feature) GROUP BY t.month, t.feature)
SELECT *, coalesce(shift > 0.1, false) AS drifted FROM s"""
