"""The days-to-stock-out regressor: SKU coding plus gradient-boosted trees.

``StockoutModel`` bundles what scoring needs: the feature list, a table with
one row per training SKU and the fitted trees. That table grows with
the catalogue, so it is kept as a DataFrame and joined to the rows being
scored, never collected into the driver. With ``native_sku`` it says for every
split on the SKU which way each SKU goes; otherwise it holds the SKU's code.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from depletion.config import ModelConfig
from depletion.model.boosting import Ensemble, fit_ensembles, new_tree, predictions
from depletion.model.features import encoded_name, feature_array, feature_columns
from depletion.operators.joins import lookup_join
from depletion.operators.ranking import global_row_index
from depletion.session import fresh_dir


def fit_sku_codes(train: DataFrame, key: str = "itemsku") -> DataFrame:
    """Dictionary code of each training SKU: its rank by decimal text, from 0."""
    skus = train.select(key).where(F.col(key).isNotNull()).distinct().withColumn("_txt", F.col(key).cast("string"))
    ranked = global_row_index(skus, [F.col("_txt").asc()], "_code")
    return ranked.select(key, F.col("_code").cast(T.IntegerType()).alias(encoded_name(key)))


def apply_sku_codes(df: DataFrame, codes: DataFrame, key: str = "itemsku") -> DataFrame:
    """Add the SKU code; an unseen or NULL SKU gets NULL and scores as missing."""
    return lookup_join(df.drop(*[c for c in codes.columns if c != key]), codes, key, "left")


@dataclass
class StockoutModel:
    numeric: list[str]
    categorical: list[str]
    # One row per training SKU: its code, or its side of every split on the SKU.
    codes: DataFrame
    trees: Ensemble
    cfg: ModelConfig

    @property
    def features(self) -> list[str]:
        return self.numeric + self.categorical

    def transform(self, df: DataFrame, out: str = "pred") -> DataFrame:
        """Add the raw prediction (may be negative) to every input row."""
        own = ModelSet(self.numeric, self.categorical, self.codes.withColumn("_model", F.lit(0)), {0: self.trees}, self.cfg)
        return own.transform(df, F.lit(0), out)

    def save(self, path: str) -> None:
        """Persist trees, SKU table and feature metadata under ``path``."""
        spark = self.codes.sparkSession
        nodes = self.trees.trees
        tree, node = np.indices(nodes.shape)
        table = pa.table({"tree": tree.ravel(), "node": node.ravel(), **{n: nodes[n].ravel() for n in nodes.dtype.names}})
        spark.createDataFrame(table).coalesce(1).write.mode("overwrite").parquet(f"{path}/trees")
        self.codes.write.mode("overwrite").parquet(f"{path}/codes")
        meta = {
            "numeric": self.numeric,
            "categorical": self.categorical,
            "settings": asdict(self.cfg),
            "base": self.trees.base,
            "cuts": [c.tolist() for c in self.trees.cuts],
        }
        spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(
            f"{path}/meta"
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "StockoutModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        settings = {k: tuple(v) if isinstance(v, list) else v for k, v in meta["settings"].items()}
        cfg = ModelConfig(**settings)
        table = spark.read.parquet(f"{path}/trees").toArrow().sort_by([("tree", "ascending"), ("node", "ascending")])
        nodes = np.zeros((len(table) // len(new_tree(cfg.max_depth)), len(new_tree(cfg.max_depth))), new_tree(0).dtype)
        for name in nodes.dtype.names:
            nodes[name] = table[name].to_numpy().reshape(nodes.shape)
        trees = Ensemble(meta["base"], [np.array(c, float) for c in meta["cuts"]], nodes)
        return cls(meta["numeric"], meta["categorical"], spark.read.parquet(f"{path}/codes"), trees, cfg)


@dataclass
class ModelSet:
    """Models that were fitted together. ``codes`` has their SKU tables, told apart by the column ``_model``."""

    numeric: list[str]
    categorical: list[str]
    codes: DataFrame
    trees: dict[int, Ensemble]
    cfg: ModelConfig

    def __getitem__(self, model: int) -> StockoutModel:
        codes = self.codes.where(F.col("_model") == model).drop("_model")
        return StockoutModel(self.numeric, self.categorical, codes, self.trees[model], self.cfg)

    def transform(self, df: DataFrame, model: Column, out: str = "pred") -> DataFrame:
        """Add each row's raw prediction by the model it names; NULL where there is no such model."""
        native, encoded = self.cfg.native_sku, [encoded_name(c) for c in self.categorical]
        rows = df.drop("sides", *encoded).withColumn("_model", model)
        if self.categorical:
            rows = lookup_join(rows, self.codes, ["_model", *self.categorical], "left")
        x = feature_array(self.numeric, [] if native else self.categorical)
        pred = predictions(df, self.trees, F.col("_model"), x, F.col("sides") if native else None)
        return rows.withColumn(out, pred).select(*[c for c in df.columns if c != out], out)

    def mean_label(self, model: Column) -> Column:
        """The mean label of the rows that a model was fitted on."""
        return F.element_at(F.create_map(*[F.lit(v) for m, t in self.trees.items() for v in (m, t.base)]), model)


def fit_models(train: DataFrame, cfg: ModelConfig = ModelConfig(), label: str = "days_to_oos",
               model_col: str = "model") -> ModelSet:
    """One model for every value of ``model_col``, each fitted on its own labelled rows, all in one run.

    A SKU's code is its rank among the SKUs of all models; trees only compare codes, so
    the SKUs of other models change no prediction.
    """
    numeric, categorical = feature_columns(train.drop(model_col).schema, cfg)
    rows = train.filter(F.col(label).isNotNull())
    native = cfg.native_sku and bool(categorical)
    sku = categorical[0] if categorical else None
    codes = None
    if sku and not native:
        ranks = fit_sku_codes(rows, sku)
        path = fresh_dir(train.sparkSession, "sku-codes")
        lookup_join(rows.select(F.col(model_col).alias("_model"), sku).distinct(), ranks, sku, "inner").write.parquet(path)
        codes = train.sparkSession.read.parquet(path)
        rows = apply_sku_codes(rows, ranks, sku)
    ensembles, sides = fit_ensembles(rows.select(
        F.col(model_col).cast("int").alias("model"), feature_array(numeric, [] if native else categorical).alias("x"),
        F.col(label).alias("label"), (F.col(sku) if native else F.lit(None)).cast("long").alias("category")), cfg)
    if codes is None:
        codes = sides.select(F.col("model").alias("_model"), *([F.col("category").alias(sku), "sides"] if native else []))
    return ModelSet(numeric, categorical, codes, ensembles, cfg)


def fit_model(train: DataFrame, cfg: ModelConfig = ModelConfig(), label: str = "days_to_oos") -> StockoutModel:
    """One model of all labelled rows; a ``ValueError`` if there are none."""
    models = fit_models(train.withColumn("model", F.lit(0)), cfg, label)
    if not models.trees:
        raise ValueError("no labelled rows to fit a model on")
    return models[0]


def importance(model: StockoutModel, path: str) -> DataFrame:
    """Total split gain and split count per feature, from the nodes of the saved trees."""
    spark = model.codes.sparkSession
    per_feature = spark.read.parquet(f"{path}/trees").where("feature >= 0").groupBy("feature").agg(
        F.sum("gain").alias("_gain"), F.count(F.lit(1)).alias("_split")).withColumnRenamed("feature", "_idx")
    names = spark.createDataFrame(list(enumerate(model.features)), "_idx int, feature string")
    joined = names.join(F.broadcast(per_feature), "_idx", "left")
    return joined.select(
        "feature",
        F.coalesce(F.col("_gain"), F.lit(0.0)).cast(T.DoubleType()).alias("gain"),
        F.coalesce(F.col("_split"), F.lit(0)).cast(T.LongType()).alias("split"),
    )
