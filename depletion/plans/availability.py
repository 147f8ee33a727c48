"""How available stock is, and how long it lasts, over all monthly extracts."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from depletion.functions.columns import is_zero
from depletion.operators.joins import lookup_join
from depletion.plans.months import MONTHS_PANEL_CTE, months_panel
from depletion.plans.stores import CURRENT_MASTER_CTE, current_master, region_key
from depletion.sources.extract import read_table


def _with_category(spark: SparkSession, data_dir: str, rows: DataFrame) -> DataFrame:
    """Add each SKU's current category; ``Unknown`` without one."""
    known = current_master(read_table(spark, data_dir, "sku_master")).select("itemsku", "category")
    return rows.join(known, "itemsku", "left").withColumn("category", F.coalesce("category", F.lit("Unknown")))


def subtotals(counts: DataFrame, by: list[str]) -> DataFrame:
    """Availability for every subset of the columns ``by``; NULL stands for all values of a column.

    ``counts`` has sku_days and zero_days by ``itemsku`` and the columns ``by``. Each subset is
    first summed per SKU, so that distinct SKUs are plain counts and no total gathers them in one task.
    """
    subsets = [[*c, "itemsku"] for n in range(len(by) + 1) for c in combinations(by, n)]
    per_sku = counts.groupingSets(subsets, *by, "itemsku").agg(
        F.sum("sku_days").alias("sku_days"), F.sum("zero_days").alias("zero_days"))
    return per_sku.groupBy(*by).agg(
        F.sum("sku_days").alias("sku_days"), F.sum("zero_days").alias("zero_days"),
        (1 - F.sum("zero_days") / F.sum("sku_days")).alias("availability"),
        F.count(F.lit(1)).alias("skus"), F.count_if(F.col("zero_days") > 0).alias("skus_out"))


def shelf_availability_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of SKU-days in stock by month, region and category, with every subtotal."""
    counts = months_panel(spark, data_dir, ("DailyBOH", "storeid")).groupBy(
        F.trunc("daydate", "month").alias("month"), "storeid", "itemsku").agg(
        F.count(F.lit(1)).alias("sku_days"), F.count_if(is_zero("DailyBOH")).alias("zero_days"))
    stores = read_table(spark, data_dir, "store_master").select("storeid", "region")
    placed = lookup_join(counts, stores, "storeid", "left").withColumn("region_key", region_key("region"))
    out = subtotals(_with_category(spark, data_dir, placed), ["month", "region_key", "category"])
    return out.select("month", "region_key", "category", "sku_days", "zero_days", "availability", "skus", "skus_out")


SHELF_AVAILABILITY_DASHBOARD_SQL = f"""WITH {MONTHS_PANEL_CTE}, {CURRENT_MASTER_CTE},
r AS (SELECT CAST(date_trunc('month', m.daydate) AS DATE) AS month,
             coalesce(upper(regexp_replace(s.region, '^\\s+|\\s+$', '', 'g')), 'UNKNOWN') AS region_key,
             coalesce(cm.category, 'Unknown') AS category, m.itemsku, coalesce(m.DailyBOH = 0, false) AS zero
      FROM months m LEFT JOIN store_master s USING (storeid) LEFT JOIN cm ON cm.itemsku = m.itemsku)
SELECT month, region_key, category, count(*) AS sku_days, count(*) FILTER (WHERE zero) AS zero_days,
       1 - count(*) FILTER (WHERE zero) / count(*) AS availability, count(DISTINCT itemsku) AS skus,
       count(DISTINCT itemsku) FILTER (WHERE zero) AS skus_out
FROM r GROUP BY CUBE (month, region_key, category) HAVING count(*) > 0"""


def stock_episodes(panel: DataFrame) -> DataFrame:
    """Stretches of days in stock per SKU: ``days`` until the stock-out, or until the last known day if there is none.

    An episode starts on a SKU's first day and after each zero-balance day, if the balance is not zero then.
    """
    order = Window.partitionBy("itemsku").orderBy("daydate")
    ahead = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    zero = is_zero("DailyBOH")
    rows = panel.select(
        "itemsku", "daydate", zero.alias("_zero"), F.lag(zero, 1, True).over(order).alias("_after_zero"),
        F.min(F.when(zero, F.col("daydate"))).over(ahead).alias("_out"), F.max("daydate").over(ahead).alias("_last"))
    return rows.where("_after_zero AND NOT _zero").select(
        "itemsku", F.col("daydate").alias("start"), F.datediff(F.coalesce("_out", "_last"), "daydate").alias("days"),
        F.col("_out").isNotNull().alias("ran_out"))


def survival(episodes: DataFrame, group: str) -> DataFrame:
    """Kaplan-Meier estimate per group: the share of episodes that outlast each observed number of days.

    Unfinished episodes count as at risk for as long as they were seen. Episodes are counted by
    length first, so the running figures cover a few rows per group.
    """
    counts = episodes.groupBy(group, "days").agg(F.count(F.lit(1)).alias("_n"), F.count_if("ran_out").alias("stockouts"))
    order = Window.partitionBy(group).orderBy("days")
    at_risk = F.sum("_n").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    known = counts.withColumn("at_risk", at_risk).where("stockouts > 0")
    share = F.product(1 - F.col("stockouts") / F.col("at_risk")).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return known.select(group, "days", "at_risk", "stockouts", share.alias("in_stock_share"))


def stock_survival_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long stock lasts by category, counting also the SKUs that never run out."""
    episodes = stock_episodes(months_panel(spark, data_dir, ("DailyBOH",)))
    return survival(_with_category(spark, data_dir, episodes), "category")


STOCK_SURVIVAL_BY_CATEGORY_SQL = f"""WITH {MONTHS_PANEL_CTE}, {CURRENT_MASTER_CTE},
z AS (SELECT itemsku, daydate, coalesce(DailyBOH = 0, false) AS zero FROM months),
s AS (SELECT *, lag(zero, 1, true) OVER (PARTITION BY itemsku ORDER BY daydate) AS after_zero FROM z),
e AS (SELECT coalesce(cm.category, 'Unknown') AS category, s.daydate,
             (SELECT min(daydate) FROM z WHERE z.itemsku = s.itemsku AND z.daydate > s.daydate AND z.zero) AS out,
             (SELECT max(daydate) FROM z WHERE z.itemsku = s.itemsku) AS last
      FROM s LEFT JOIN cm ON cm.itemsku = s.itemsku WHERE after_zero AND NOT s.zero),
d AS (SELECT category, CAST(date_diff('day', daydate, coalesce(out, last)) AS INTEGER) AS days, out IS NOT NULL AS ran_out FROM e),
r AS (SELECT category, days, count(*) AS stockouts,
             (SELECT count(*) FROM d o WHERE o.category = d.category AND o.days >= d.days) AS at_risk
      FROM d WHERE ran_out GROUP BY category, days)
SELECT category, days, at_risk, stockouts,
       product(1 - stockouts / at_risk) OVER (PARTITION BY category ORDER BY days) AS in_stock_share FROM r"""
