"""Boosted trees: several blocks against one, and splits on a category."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from depletion.config import ModelConfig
from depletion.model import boosting
from depletion.model.boosting import Ensemble, fit_ensembles, new_tree

SCHEMA = "model int, x array<double>, label double, category long"


def rows(seed, n, models=2, category=False):
    rng = np.random.default_rng(seed)
    out = []
    for i in range(n):
        x = [float(v) for v in rng.normal(size=4).round(2)]
        own = int(rng.integers(0, 60))
        label = 3 * (x[0] > 0.5) + x[1] ** 2 + (5 * (own * 7919 % 13 > 6) if category else 0)
        x[2] = None if i % 7 == 0 else float("nan") if i % 7 == 1 else x[2]
        out.append((i % models, x, float(label), own if category else None))
    return out


def splits(ensemble):
    t = ensemble.trees
    return t["feature"].tolist(), t["bin"].tolist()


@pytest.mark.parametrize("category", [False, True])
def test_blocks_grow_the_trees_of_one_block(spark, category):
    df = spark.createDataFrame(rows(1, 1200, category=category), SCHEMA)
    cfg = ModelConfig(trees=5, max_depth=3)
    whole, sides = fit_ensembles(df, cfg)
    parts, part_sides = fit_ensembles(df, cfg, block_rows=150, stored_every=2)
    for m in (0, 1):
        assert splits(whole[m]) == splits(parts[m])
        assert np.allclose(whole[m].trees["value"], parts[m].trees["value"])
    assert sorted(map(tuple, sides.collect())) == sorted(map(tuple, part_sides.collect()))
    assert (sides.count() > 0) == category


def test_models_learn_from_their_own_rows_only(spark):
    df = spark.createDataFrame(rows(2, 900, models=1), SCHEMA)
    other = df.withColumn("model", F.lit(7)).withColumn("label", -10 * F.col("label"))
    cfg = ModelConfig(trees=20, max_depth=3)
    alone, both = fit_ensembles(df, cfg)[0], fit_ensembles(df.unionByName(other), cfg)[0]
    assert set(both) == {0, 7} and splits(alone[0]) == splits(both[0])


def test_category_sets_are_found_and_unknown_categories_score(spark):
    data = rows(3, 3000, models=1, category=True)
    ensembles, sides = fit_ensembles(spark.createDataFrame(data, SCHEMA), ModelConfig(trees=150))
    known = {r.category: bytes(r.sides) for r in sides.collect()}
    x = np.array([[np.nan if v is None else v for v in r[1]] for r in data])
    y = np.array([r[2] for r in data])
    seen = ensembles[0].predict(x, [known[r[3]] for r in data])
    unseen = ensembles[0].predict(x, [None] * len(data))
    # The label depends on a set of categories that no order of their numbers separates.
    assert np.abs(seen - y).mean() < 0.3 < 1.5 < np.abs(unseen - y).mean()


def test_no_rows(spark):
    ensembles, sides = fit_ensembles(spark.createDataFrame([], SCHEMA), ModelConfig(trees=2))
    assert ensembles == {} and sides.collect() == []


def test_half_of_the_histograms_gives_the_same_trees(spark, monkeypatch):
    df, cfg = spark.createDataFrame(rows(4, 1500), SCHEMA), ModelConfig(trees=4, max_depth=4)
    whole, _ = fit_ensembles(df, cfg)
    monkeypatch.setattr(boosting, "_MANY_ROWS", 200)
    halves, _ = fit_ensembles(df, cfg, block_rows=300)
    x = np.array(np.random.default_rng(5).integers(0, 200, (4, 30_000)), np.uint8)
    label = np.where(x[1] > 90, 3.0, 0.0) + x[2] / 40
    alone = boosting._grow_alone(boosting.Block(x, label, np.zeros(len(label)), None), cfg)
    monkeypatch.undo()
    direct = boosting._grow_alone(boosting.Block(x, label, np.zeros(len(label)), None), cfg)
    assert all(splits(whole[m]) == splits(halves[m]) for m in (0, 1))
    assert (alone["feature"] == direct["feature"]).all() and np.allclose(alone["value"], direct["value"])


def test_a_model_of_several_blocks_needs_no_job_per_level(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_grow_together", None)
    x = F.array(*[(F.hash("id", F.lit(k)) % 100).cast("double") for k in range(3)])
    df = spark.range(140_000).select(F.lit(0).alias("model"), x.alias("x"), F.abs(x[0]).alias("label"),
                                     F.lit(None).cast("long").alias("category"))
    model = fit_ensembles(df, ModelConfig(trees=3))[0][0]
    assert model.trees["rows"][:, 0].tolist() == [140_000] * 3


def test_half_of_the_histograms_serves_splits_on_a_category_too(monkeypatch):
    rng = np.random.default_rng(6)
    x, category = rng.integers(0, 200, (4, 30_000)).astype(np.uint8), rng.integers(0, 300, 30_000)
    label = 4.0 * (category * 7919 % 13 > 6) + 3.0 * (x[1] > 90) + x[2] / 40
    cfg, built = ModelConfig(trees=4, max_depth=4), []
    direct = boosting._grow_alone(boosting.Block(x, label, np.zeros(len(label)), category), cfg)
    histograms = boosting.Block.histograms

    def counted(block, level, chosen, nodes):
        if len(chosen) > 1:
            built.append((level, len(nodes)))
        return histograms(block, level, chosen, nodes)

    monkeypatch.setattr(boosting, "_MANY_ROWS", 200)
    monkeypatch.setattr(boosting.Block, "histograms", counted)
    halves = boosting._grow_alone(boosting.Block(x, label, np.zeros(len(label)), category), cfg)
    assert len(built) == 16 and all(nodes <= max(1, 1 << level >> 1) for level, nodes in built)
    assert (halves["feature"] == direct["feature"]).all() and np.allclose(halves["value"], direct["value"])
    assert (halves["feature"] == 4).any()


def test_features_of_a_large_model_share_histograms_and_row_order_changes_nothing():
    rng = np.random.default_rng(8)
    x = np.stack([rng.integers(0, n, 20_000) for n in (250, 3, 40, 12, 200, 2)]).astype(np.uint8)
    label = np.where(x[0] > 90, 3.0, 0.0) + x[2] / 7 + x[3] * x[1] / 3
    cfg, mean, order = ModelConfig(trees=6, max_depth=4), np.full(len(label), label.mean()), rng.permutation(len(label))
    small = boosting._grow_alone(boosting.Block(x, label, mean, None), cfg)
    large = boosting._grow_alone(boosting.LargeBlock(x, label, mean, None), cfg)
    again = boosting._grow_alone(boosting.LargeBlock(x[:, order], label[order], mean, None), cfg)
    assert (large["feature"] == small["feature"]).all() and (large["rows"] == small["rows"]).all()
    assert np.allclose(large["value"], small["value"], atol=1e-6) and (large == again).all()
    assert len(boosting.LargeBlock(x, label, mean, None)._keys(np.arange(6))) == 2


def test_a_model_of_over_a_million_rows_needs_no_job_per_level(spark, monkeypatch):
    monkeypatch.setattr(boosting, "_grow_together", None)
    x = F.array((F.col("id") % 90).cast("double"), (F.col("id") % 7).cast("double"))
    df = spark.range(1_050_000).select(F.lit(0).alias("model"), x.alias("x"), x[0].alias("label"), F.lit(None).cast("long").alias("category"))
    model = fit_ensembles(df, ModelConfig(trees=2))[0][0]
    assert model.trees["rows"][:, 0].tolist() == [1_050_000] * 2


@pytest.mark.parametrize("depth", [0, 1, 5, 9])
def test_rows_take_the_way_of_every_split(depth):
    rng = np.random.default_rng(depth)
    trees = np.stack([new_tree(depth) for _ in range(4)])
    for tree in trees:
        tree["value"], inner = rng.normal(size=len(tree)), len(tree) // 2
        for node in range(inner):
            if (node == 0 or tree["feature"][(node - 1) // 2] >= 0) and rng.random() < 0.8:
                tree["feature"][node], tree["bin"][node] = rng.integers(0, 3), rng.integers(0, 8)
    model = Ensemble(2.0, [np.arange(8.0)] * 3, trees)
    x = rng.uniform(-1, 9, (50, 3))
    x[0, 1] = np.nan
    for row, bins, found in zip(x, model.bins(x).T, model.predict(x)):
        expected = 2.0
        for tree in trees:
            node = 0
            while tree["feature"][node] >= 0:
                node = 2 * node + 1 + (bins[tree["feature"][node]] > tree["bin"][node])
            expected += tree["value"][node]
        assert found == expected, row
