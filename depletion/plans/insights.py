"""Further inventory views: a days-of-cover baseline and restock lead times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.operators.ranking import exact_quantiles
from depletion.plans.panel import BOH_STORE, LABELLED_CTE, clean_panel, restock_facts
from depletion.plans.splits import TRAIN_CTE, split_tables


def days_of_cover(boh: str = "DailyBOH", sales: str = "avg_sales_last7"):
    """Balance divided by the mean daily sales of the last week; NULL without sales."""
    return F.when(F.col(sales) > 0, F.col(boh) / F.col(sales))


def days_of_cover_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold-out error of the classic days-of-cover estimate of days to stock-out.

    A model-free forecast to report beside the model: on labelled hold-out
    rows, predict balance / last-week mean sales. ``covered_rows`` counts the
    rows where that is defined (positive recent sales and a known balance).
    """
    _, hold = split_tables(spark, data_dir, columns=("DailyBOH", "avg_sales_last7"))
    lab = hold.filter(F.col("days_to_oos").isNotNull()).withColumn("_cover", days_of_cover())
    err = F.abs(F.col("days_to_oos").cast(T.DoubleType()) - F.col("_cover"))
    ev = lab.withColumn("_ae", err)
    q = exact_quantiles(
        ev, "_ae", {"cover_medae": 0.5}, {"rows": F.count(F.lit(1)), "cover_mae": F.avg("_ae")}
    )
    return q.select("rows", F.col("n").alias("covered_rows"), "cover_mae", "cover_medae")


DAYS_OF_COVER_BASELINE_SQL = f"""WITH {TRAIN_CTE},
e AS (SELECT abs(days_to_oos - CASE WHEN avg_sales_last7 > 0 THEN DailyBOH / avg_sales_last7 END) AS ae
      FROM hold WHERE days_to_oos IS NOT NULL)
SELECT count(*) AS rows, count(ae) AS covered_rows, avg(ae) AS cover_mae, quantile_cont(ae, 0.5) AS cover_medae
FROM e"""


def restock_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days from each SKU's first stock-out to its first restock, with zero days between.

    Only SKUs restocked after running out appear; ``zero_days`` counts the
    recorded days at zero balance from the stock-out up to the restock.
    """
    facts = restock_facts(clean_panel(spark, data_dir, columns=BOH_STORE))
    restocked = facts.filter(F.col("_restock").isNotNull())
    between = (F.col("daydate") >= F.col("oos_date")) & (F.col("daydate") < F.col("_restock"))
    return restocked.groupBy("itemsku").agg(
        F.max_by("storeid", "daydate").alias("storeid"),
        F.first("oos_date").alias("oos_date"),
        F.first("_restock").alias("restock_date"),
        F.first(F.datediff("_restock", "oos_date")).cast(T.IntegerType()).alias("lead_days"),
        F.count(F.when(between & (F.col("DailyBOH") == 0), 1)).alias("zero_days"),
    )


RESTOCK_LEAD_TIME_SQL = f"""WITH {LABELLED_CTE},
r AS (SELECT itemsku, min(daydate) AS restock_date FROM lab WHERE daydate > oos_date AND DailyBOH > 0 GROUP BY itemsku)
SELECT l.itemsku, arg_max_null(l.storeid, l.daydate) AS storeid, any_value(l.oos_date) AS oos_date,
       any_value(r.restock_date) AS restock_date,
       CAST(date_diff('day', any_value(l.oos_date), any_value(r.restock_date)) AS INTEGER) AS lead_days,
       count(*) FILTER (WHERE l.daydate >= l.oos_date AND l.daydate < r.restock_date AND l.DailyBOH = 0) AS zero_days
FROM lab l JOIN r USING (itemsku) GROUP BY l.itemsku"""
