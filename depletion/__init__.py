"""Stock-out analytics on Spark.

From a daily extract of stock on hand per SKU, the package validates and
de-duplicates the panel, labels each row with the days left until the SKU
first runs out, builds calendar and rolling-balance features, splits the data
by time and by SKU, cross-validates and fits a boosted-tree regressor with
Spark, reports its errors and scores batches into forecast dates.
"""

__version__ = "0.1.0"
