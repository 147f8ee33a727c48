"""Gradient-boosted regression trees, many models in one fit.

Features are binned once per model and packed into blocks of bounded size, one table row each.
Trees grow level by level from histograms of the residuals. A model of up to two million rows grows to the end in one
task, beside the other models. The blocks of larger ones stay in the executors' memory; each level takes one small job for all
models together, which returns histograms whose size does not depend on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depletion.config import ModelConfig
from depletion.session import checkpoint_root, fresh_dir

_BLOCK = "model int, part long, bins binary, label binary, category binary, names binary"
# From so many rows on, histograms are added up in slices that fit the processor's cache, and of two
# sister nodes only the smaller one's is built: the other is what remains of their parent's.
_MANY_ROWS = 1 << 17
_SLICE = 1 << 15
# Cells of the joint histograms of several features; their sums stay in the processor's cache.
_CELLS = 1 << 14
# Bounds between which the mean residuals of categories are told apart: finer towards 0.
_MEANS = np.concatenate([-np.geomspace(100, 1e-3, 127), [0.0], np.geomspace(1e-3, 100, 127)])
# Rows added to every category's mean, so that rare categories stay near 0.
_SMOOTHING = 10
_NODE = np.dtype([("feature", "<i4"), ("bin", "<i4"), ("value", "<f8"), ("gain", "<f8"), ("rows", "<f8"), ("right", "<i4")])


def new_tree(depth: int) -> np.ndarray:
    """Nodes of a tree in heap order; a node without a feature is a leaf."""
    tree = np.zeros((2 << depth) - 1, _NODE)
    tree["feature"] = -1
    return tree


@dataclass
class Ensemble:
    """The trees of one model. ``cuts`` are the bin limits of each numeric feature, ``base`` is the mean label."""

    base: float
    cuts: list[np.ndarray]
    trees: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Bin numbers by feature and row; a missing value lies below all others."""
        x = np.where(np.isnan(x), -np.inf, x)
        return np.stack([np.searchsorted(c, x[:, k]) for k, c in enumerate(self.cuts)]).astype(np.uint8)

    def ways(self, sides: list[bytes | None] | None, rows: int) -> np.ndarray | None:
        """For each row, one bit per inner node: where its category goes. None without splits on a category."""
        if not (self.trees["feature"] == len(self.cuts)).any():
            return None
        usual = np.packbits(self.trees["right"][:, :self.trees.shape[1] // 2].ravel() > 0).tobytes()
        return np.frombuffer(b"".join(s or usual for s in (sides or [None] * rows)), np.uint8).reshape(rows, -1)

    def predict(self, x: np.ndarray, sides: list[bytes | None] | None = None) -> np.ndarray:
        """Raw predictions for rows of feature values; ``sides`` are those of each row's category."""
        if not len(x):
            return np.zeros(0)
        bins, out, inner = self.bins(x), np.full(len(x), self.base), self.trees.shape[1] // 2
        right, kind = self.ways(sides, len(x)), np.uint8 if inner < 256 else np.uint32
        for t, tree in enumerate(self.trees):
            # Which way every row would go at each node it might reach; a leaf passes its value on to the left.
            feature, value = tree["feature"][:inner], tree["value"].copy()
            up = bins[np.clip(feature, 0, len(bins) - 1)] > np.where(feature < 0, 255, tree["bin"][:inner])[:, None].astype(np.uint8)
            for node in np.flatnonzero(feature == len(bins)) if right is not None else ():
                bit = t * inner + node
                up[node] = right[:, bit >> 3] >> (7 - (bit & 7)) & 1
            for node in np.flatnonzero(feature < 0):
                value[2 * node + 1] = value[node]
            # From the lowest level up: how far right in its level's leaves a row ends that comes by each node.
            leaf = up[inner // 2:].astype(kind)
            for level in range(inner.bit_length() - 2, -1, -1):
                left, other = leaf[::2], leaf[1::2] + kind(1 << (inner.bit_length() - 1 - level))
                leaf = left ^ ((left ^ other) & -up[(1 << level) - 1:(2 << level) - 1].astype(kind))
            out += value[inner:].take(leaf[0]) if inner else value[0]
        return out


class Block:
    """Rows of one model with their residuals. ``category`` numbers the block's own categories."""

    def __init__(self, bins: np.ndarray, label: np.ndarray, fitted: np.ndarray, category: np.ndarray | None):
        self.bins, self.label, self.fitted, self.category = bins, label, fitted, category
        self.categories = int(category.max()) + 1 if category is not None and len(category) else 0
        self.features = len(bins) + (category is not None)
        self.sides: list[np.ndarray] = []
        self.restart()

    def __reduce__(self) -> tuple:
        return type(self), (self.bins, self.label, self.fitted, self.category)

    def restart(self) -> None:
        """Put every row at the root of the next tree."""
        self.node, self.residual = np.zeros(len(self.label), np.int64), self.label - self.fitted
        self._binned = None

    def _category_bins(self) -> tuple[np.ndarray, np.ndarray]:
        """Bin of each row's category by its mean residual in the row's node; nodes and categories with those bins."""
        if self._binned is None:
            key = self.node * self.categories + self.category
            size = (int(self.node.max(initial=0)) + 1) * self.categories
            total, n = np.bincount(key, self.residual, size), np.bincount(key, minlength=size)
            bins, known = np.full(size, -1), np.flatnonzero(n)
            bins[known] = np.searchsorted(_MEANS, total[known] / (n[known] + _SMOOTHING))
            self._binned = bins.take(key), bins.reshape(-1, max(1, self.categories))
        return self._binned

    def histograms(self, level: int, chosen: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Rows and sums of residuals by (one of the level's nodes, chosen feature, bin)."""
        slot = np.full(2 << level, -1)
        slot[nodes + (1 << level) - 1] = np.arange(len(nodes))
        place = slot.take(self.node)
        rows = np.flatnonzero(place >= 0)
        everywhere, many = len(rows) == len(self.node), len(self.node) > _MANY_ROWS
        place, weights = 256 * place.take(rows), self.residual.take(rows)
        out = np.zeros((2, len(nodes), len(chosen), 256))
        features = [self.bins[f] if f < len(self.bins) else self._category_bins()[0] for f in chosen]
        step, size = _SLICE if many else max(1, len(rows)), 256 * len(nodes)
        for start in range(0, len(rows), step):
            part = slice(start, start + step)
            own, weight = part if everywhere else rows[part], weights[part]
            # In slices one pass adds up both: each row counts as a power of 2 that no sum of residuals reaches.
            one = 2.0 ** math.frexp(2 * np.abs(weight).sum())[1]
            weight = weight + one if many else weight
            # One feature at a time, so that keys and sums stay in the processor's cache.
            for k, bins in enumerate(features):
                keys = place[part] + bins[own]
                total = np.bincount(keys, weight, size)
                count = np.rint(total / one) if many else np.bincount(keys, minlength=size)
                out[0, :, k] += count.reshape(-1, 256)
                out[1, :, k] += (total - one * count if many else total).reshape(-1, 256)
        return out

    def descend(self, tree: np.ndarray, sides: np.ndarray) -> None:
        """Move every row one level down, and note on which side of each category split every category goes."""
        feature = tree["feature"].take(self.node)
        split, by_category = feature >= 0, feature == len(self.bins)
        if not split.any():
            return
        rows = np.arange(len(feature))
        # Leaves and splits on the category read the first feature, whose bins they do not use.
        numeric = np.where(tree["feature"] < len(self.bins), np.maximum(tree["feature"], 0), 0).astype(np.int64)
        bins = self.bins.reshape(-1).take((numeric * len(rows)).take(self.node) + rows)
        if by_category.any():
            own, known = self._category_bins()
            bins = np.where(by_category, own, bins)
            for node in np.flatnonzero(np.bincount(self.node[by_category])):
                sides[:, node] = np.where(known[node] >= 0, known[node] > tree["bin"][node], tree["right"][node])
        self.node = np.where(split, 2 * self.node + 1 + (bins > tree["bin"].take(self.node)), self.node)
        self._binned = None

    def follow(self, tree: np.ndarray, levels: int) -> np.ndarray:
        sides = np.tile(tree["right"][:len(tree) // 2] > 0, (self.categories, 1))
        for _ in range(levels):
            self.descend(tree, sides)
        return sides

    def finish(self, tree: np.ndarray, sides: np.ndarray) -> None:
        """Add a complete tree to the fitted values."""
        self.fitted = self.fitted + tree["value"][self.node]
        if self.category is not None:
            self.sides.append(np.packbits(sides, axis=1))
        self.restart()


class LargeBlock(Block):
    """Many rows without a category. The rows of every node are listed, and one histogram serves several features.

    Each row counts as its residual, a whole number of small steps, plus a power of 2 that no sum of residuals reaches. One sum
    thus holds both and is exact, so neither the order of the rows nor the features that share a histogram change a tree.
    """

    def restart(self) -> None:
        rest = self.label - self.fitted
        self.one = 2.0 ** (52 - len(rest).bit_length())
        self.step = 2.0 ** (math.frexp(np.abs(rest).sum())[1] + 2) / self.one
        self.weight = np.rint(rest / self.step) + self.one
        self.members: dict[int, np.ndarray | None] = {0: None}  # None: all rows
        self._shared: list[tuple] | None = None

    def _keys(self, chosen: np.ndarray) -> list[tuple[list[int], list[int], np.ndarray]]:
        """Groups of chosen features (positions), their numbers of bins, and each row's cell in the joint histogram."""
        if self._shared is None:
            widths = self.bins[chosen].max(axis=1, initial=0).astype(int) + 1
            groups: list[list[int]] = []
            for k in np.argsort(-widths, kind="stable").tolist():
                fitting = (g for g in groups if widths[g].prod() * widths[k] <= _CELLS)
                group = next(fitting, None)
                if group is None:
                    groups.append([k])
                else:
                    group.append(k)
            self._shared = []
            for group in groups:
                key = self.bins[chosen[group[0]]].astype(np.uint16)
                for k in group[1:]:
                    key = key * np.uint16(widths[k]) + self.bins[chosen[k]]
                self._shared.append((group, widths[group].tolist(), key))
        return self._shared

    def histograms(self, level: int, chosen: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(nodes), len(chosen), 256))
        for i, node in enumerate(nodes + (1 << level) - 1):
            if node not in self.members:
                continue
            rows = self.members[node]
            weight = self.weight if rows is None else self.weight.take(rows)
            for group, widths, key in self._keys(chosen):
                joint = np.bincount(key if rows is None else key.take(rows), weight, math.prod(widths))
                for k, width in zip(group[:0:-1], widths[:0:-1]):
                    joint = joint.reshape(-1, width)
                    sums[i, k, :width] = joint.sum(axis=0)
                    joint = joint @ np.ones(width)
                sums[i, group[0], :widths[0]] = joint
        count = np.rint(sums / self.one)
        return np.stack([count, (sums - self.one * count) * self.step])

    def descend(self, tree: np.ndarray, sides: np.ndarray) -> None:
        for node, rows in list(self.members.items()):
            if tree["feature"][node] >= 0:
                del self.members[node]
                bins = self.bins[tree["feature"][node]]
                up = (bins if rows is None else bins.take(rows)) > tree["bin"][node]
                for child, own in ((2 * node + 1, ~up), (2 * node + 2, up)):
                    self.members[child] = np.flatnonzero(own) if rows is None else rows.compress(own)

    def finish(self, tree: np.ndarray, sides: np.ndarray) -> None:
        value = np.empty(len(self.label))
        for node, rows in self.members.items():
            value[slice(None) if rows is None else rows] = tree["value"][node]
        self.fitted = self.fitted + value
        self.restart()


def best_splits(sums: np.ndarray, smallest: int) -> list[tuple]:
    """For each node (feature position, bin, gain, rows and residuals on the left, and in all), or None."""
    n, total = sums
    left_n, left = n.cumsum(axis=2), total.cumsum(axis=2)
    all_n, all_sum = left_n[:, :1, -1:], left[:, :1, -1:]
    right_n = all_n - left_n
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = left**2 / left_n + (all_sum - left) ** 2 / right_n - all_sum**2 / all_n
    gain[~((left_n >= smallest) & (right_n >= smallest))] = -1
    flat = gain.reshape(len(gain), -1)
    out = []
    for node, at in enumerate(flat.argmax(axis=1)):
        f, b = divmod(int(at), 256)
        out.append((f, b, float(flat[node, at]), float(left_n[node, f, b]), float(left[node, f, b]),
                    float(all_n[node, 0, 0]), float(all_sum[node, 0, 0])))
    return out


def split_nodes(tree: np.ndarray, level: int, found: list[tuple], chosen: np.ndarray, rate: float) -> bool:
    """Write the splits of a level into the tree; false if there are none."""
    grown = False
    for node, (f, b, gain, left_n, left, n, total) in enumerate(found, (1 << level) - 1):
        if not node:
            tree[0]["rows"], tree[0]["value"] = n, rate * total / max(n, 1)
        if gain > 1e-9:
            grown = True
            tree[node]["feature"], tree[node]["bin"], tree[node]["gain"] = chosen[f], b, gain
            tree[node]["right"] = 2 * left_n < n  # categories that are not here follow the majority
            for child, rows, part in ((2 * node + 1, left_n, left), (2 * node + 2, n - left_n, total - left)):
                tree[child]["rows"], tree[child]["value"] = rows, rate * part / rows
    return grown


def _chosen(cfg: ModelConfig, tree: int, features: int) -> np.ndarray:
    """The features that a tree may split on."""
    size = max(1, round(float(cfg.feature_fraction) * features))
    return np.sort(np.random.default_rng([cfg.seed, tree]).permutation(features)[:size])


class Growth:
    """The next tree of a model of ``rows`` rows, level by level. ``derive`` allows to build half of the histograms only."""

    def __init__(self, cfg: ModelConfig, number: int, features: int, derive: bool):
        self.cfg, self.derive = cfg, derive
        self.tree, self.chosen = new_tree(cfg.max_depth), _chosen(cfg, number, features)
        self.level, self.nodes, self.sums, self.open = 0, np.zeros(1, np.int64), None, cfg.max_depth > 0

    def add(self, sums: np.ndarray, by_category: np.ndarray | None = None) -> None:
        """Split the nodes of the level, given the histograms of ``nodes``, and name those that the next level needs.

        A category's bins differ from node to node, so no sister's follow from the parent's: ``by_category`` has those of all nodes.
        """
        if self.derive and self.level:
            whole = np.zeros((2, 1 << self.level, *sums.shape[2:]))
            rest = self.sums[:, self.nodes >> 1] - sums
            rest[1][rest[0] == 0] = 0  # what rounding leaves where no rows are
            whole[:, self.nodes], whole[:, self.nodes ^ 1] = sums, rest
            sums = whole
            if by_category is not None:
                sums[:, :, -1:] = by_category
        found = best_splits(sums, self.cfg.min_instances_per_node)
        grown = split_nodes(self.tree, self.level, found, self.chosen, self.cfg.learning_rate)
        self.sums, self.level = sums, self.level + 1
        self.open = grown and self.level < self.cfg.max_depth
        self.nodes = np.arange(1 << self.level)
        if self.derive:
            first = (1 << self.level) - 1
            rows = self.tree["rows"][first:2 * first + 1].reshape(-1, 2)
            self.nodes = (2 * np.arange(len(rows)) + rows.argmin(axis=1))[rows.any(axis=1)]


def _grow_alone(block: Block, cfg: ModelConfig) -> np.ndarray:
    trees = []
    for t in range(cfg.trees):
        growth = Growth(cfg, t, block.features, len(block.label) > _MANY_ROWS)
        category = growth.chosen[growth.chosen == len(block.bins)]
        tree = growth.tree
        sides = np.zeros((block.categories, len(tree) // 2), bool)
        while growth.open:
            first = (1 << growth.level) - 1
            sums = block.histograms(growth.level, growth.chosen, growth.nodes)
            derived = growth.derive and growth.level and len(category)
            growth.add(sums, block.histograms(growth.level, category, np.arange(1 << growth.level)) if derived else None)
            sides[:, first:2 * first + 1] = tree["right"][first:2 * first + 1] > 0
            block.descend(tree, sides)
        block.finish(tree, sides)
        trees.append(tree)
    return np.stack(trees) if trees else np.zeros((0, (2 << cfg.max_depth) - 1), _NODE)


def _unpacked(rows: list[dict], features: int, base: float) -> tuple[Block, np.ndarray | None]:
    """The blocks of one model as a single one, and the names of its categories."""
    rows = sorted(rows, key=lambda r: r["part"])
    label = np.concatenate([np.frombuffer(r["label"]) for r in rows])
    bins = np.concatenate([np.frombuffer(r["bins"], np.uint8).reshape(features, -1) for r in rows], axis=1)
    category = names = None
    if rows[0]["category"] is not None:
        known = [np.frombuffer(r["names"], np.int64) for r in rows]
        before = np.cumsum([0] + [len(n) for n in known])
        names = np.concatenate(known)
        category = np.concatenate([np.frombuffer(r["category"], np.int64) + b for r, b in zip(rows, before)])
    kind = LargeBlock if category is None and len(label) > _MANY_ROWS else Block
    return kind(bins, label, np.full(len(label), base), category), names


def _by_category(model: int, block: Block, names: np.ndarray | None, inner: int) -> Iterator[pa.RecordBatch]:
    """For every category one bit per inner node of each tree: the side it takes there."""
    for start in range(0, len(names) if names is not None and block.sides else 0, 1000):
        own = names[start:start + 1000]
        packed = np.stack([s[start:start + 1000] for s in block.sides], axis=1)
        sides = np.packbits(np.unpackbits(packed, axis=2, count=inner).reshape(len(own), -1), axis=1)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.full(len(own), model, np.int32)), pa.nulls(len(own), pa.binary()), pa.array(own),
            pa.array([s.tobytes() for s in sides], pa.binary())], ["model", "trees", "category", "sides"])


def _written(df: DataFrame, label: str) -> DataFrame:
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _bin_limits(rows: DataFrame, features: int, max_bins: int) -> dict[int, tuple[int, float, list[np.ndarray]]]:
    """{model: (rows, mean label, bin limits of each feature)} from quantiles of the model's own rows."""
    bins = min(max_bins, 255)
    shares = F.array(*[F.lit(k / bins) for k in range(1, bins)])
    found = rows.groupBy("model").agg(
        F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean"),
        *[F.percentile_approx(F.when(~F.isnan(F.col("x")[k]), F.col("x")[k]), shares, 20_000).alias(f"c{k}") for k in range(features)])
    return {r.model: (r.n, r.mean, [np.unique(np.array(r[f"c{k}"] or [], float)) for k in range(features)])
            for r in found.collect()}


def fit_ensembles(rows: DataFrame, cfg: ModelConfig, block_rows: int = 1 << 21,
                  stored_every: int = 50) -> tuple[dict[int, Ensemble], DataFrame]:
    """Fit one ensemble per value of ``model``, all in the same passes.

    Models of up to ``block_rows`` rows grow in one task each. For larger ones the fitted values
    are stored after every ``stored_every`` trees, so that a lost executor costs no more than these.

    ``rows`` has the columns model (int), x (array of feature values, NULL or NaN if missing), label (double, not NULL) and
    category (long; a column of NULLs for models without one). Rows of one category lie in one block, so a category has few rows, such
    as one per day. Also returns a table (model, category, sides) from which ``Ensemble.predict``
    learns where splits on the category send it; unknown categories take the way of most rows.
    """
    spark = rows.sparkSession
    rows = _written(rows.select("model", "x", F.col("label").cast("double").alias("label"), "category"), "boosting")
    first = rows.first()
    if first is None:
        return {}, spark.createDataFrame([], "model int, category long, sides binary")
    features, native = len(first.x), first.category is not None
    limits = _bin_limits(rows, features, cfg.max_bins)
    empty = {m: Ensemble(mean, cuts, np.zeros((0, (2 << cfg.max_depth) - 1), _NODE)) for m, (_, mean, cuts) in limits.items()}
    parts = F.create_map(*[F.lit(v) for m, (n, *_) in limits.items() for v in (m, math.ceil(n / min(block_rows, _MANY_ROWS)))])
    spread = F.coalesce("category", F.xxhash64("x", "label"))
    blocks = rows.withColumn("part", F.pmod(F.xxhash64(spread), F.element_at(parts, F.col("model")).cast("long")))

    def pack(table: pa.Table) -> pa.Table:
        model = table["model"][0].as_py()
        x = table["x"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(len(table), features)
        label, category = table["label"].to_numpy(), table["category"].to_numpy() if native else None
        # One order whatever the shuffle's, so that sums round alike.
        order = np.lexsort([label, *x.T] + ([category] if native else []))
        names, number = np.unique(category[order], return_inverse=True) if native else (None, None)
        row = {"model": model, "part": table["part"][0].as_py(), "bins": empty[model].bins(x[order]).tobytes(),
               "label": label[order].tobytes(), "category": number.astype(np.int64).tobytes() if native else None,
               "names": names.tobytes() if native else None}
        return pa.Table.from_pylist([row], table_schema)

    table_schema = pa.schema([("model", pa.int32()), ("part", pa.int64())] + [(n, pa.binary()) for n in (
        "bins", "label", "category", "names")])
    blocks = _written(blocks.groupBy("model", "part").applyInArrow(pack, _BLOCK), "boosting")

    single = sorted(m for m, (n, *_) in limits.items() if n <= block_rows)
    large = sorted(m for m in limits if m not in single)
    inner = (1 << cfg.max_depth) - 1

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own: dict[int, list[dict]] = {}
        for row in (r for batch in batches for r in batch.to_pylist()):
            own.setdefault(row["model"], []).append(row)
        for model in sorted(own):
            block, names = _unpacked(own.pop(model), features, empty[model].base)
            trees = _grow_alone(block, cfg).tobytes()
            yield pa.RecordBatch.from_arrays([
                pa.array([model], pa.int32()), pa.array([trees], pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.binary())],
                ["model", "trees", "category", "sides"])
            yield from _by_category(model, block, names, inner)

    known = "model int, trees binary, category long, sides binary"
    grown: dict[int, np.ndarray] = {}
    tables = []
    if single:
        place = F.array_position(F.array(*[F.lit(m) for m in single]), F.col("model")).cast("int")
        tables.append(_written(blocks.where(F.col("model").isin(single)).repartitionById(len(single), place).mapInArrow(grow, known), "boosting"))
        grown = {r.model: np.frombuffer(bytes(r.trees), _NODE).reshape(-1, 2 * inner + 1)
                 for r in tables[0].where("trees IS NOT NULL").select("model", "trees").collect()}
    if large:
        rest = blocks.where(F.col("model").isin(large))
        more = _grow_together(rest, {m: (limits[m][0], empty[m].base) for m in large}, features, native, cfg, stored_every)
        grown |= more

        def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for row in (r for batch in batches for r in batch.to_pylist()):
                block, names = _unpacked([row], features, empty[row["model"]].base)
                for tree in more[row["model"]]:
                    block.finish(tree, block.follow(tree, cfg.max_depth))
                yield from _by_category(row["model"], block, names, inner)

        if native:
            tables.append(_written(rest.mapInArrow(sides, known), "boosting"))
    ensembles = {m: Ensemble(e.base, e.cuts, grown[m]) for m, e in empty.items()}
    if not tables:
        return ensembles, spark.createDataFrame([], "model int, category long, sides binary")
    return ensembles, reduce(DataFrame.unionByName, tables).where("category IS NOT NULL").select("model", "category", "sides")


def _grow_together(blocks: DataFrame, models: dict[int, tuple[int, float]], features: int, native: bool, cfg: ModelConfig,
                   stored_every: int) -> dict[int, np.ndarray]:
    """Grow models that are too large for one task: one small job over all of them per level.

    ``models`` has the rows and the mean label of each.
    """
    spark = blocks.sparkSession
    checkpoint_root(spark)
    # Neighbouring blocks lie together, so that a task serves few models.
    listed = sorted(tuple(r) for r in blocks.select("model", "part").collect())
    tasks = min(len(listed), spark.sparkContext.defaultParallelism)
    place = {b: i * tasks // len(listed) for i, b in enumerate(listed)}
    places = spark.createDataFrame([(*b, p) for b, p in place.items()], "model int, part long, place int")

    def load(rows: Iterator) -> Iterator[tuple[int, Block]]:
        own: dict[int, list[dict]] = {}
        for row in rows:
            own.setdefault(row.model, []).append(row.asDict())
        for m in sorted(own):
            yield m, _unpacked(own.pop(m), features, models[m][1])[0]

    state = blocks.join(F.broadcast(places), ["model", "part"]).repartitionById(tasks, "place").rdd.mapPartitions(load)
    state = state.persist(StorageLevel.MEMORY_AND_DISK)
    before, done = None, {m: [] for m in models}
    for t in range(cfg.trees):
        growing = {m: Growth(cfg, t, features + native, not native and n > _MANY_ROWS) for m, (n, _) in models.items()}
        while wanted := {m: (g.tree, g.level, g.nodes) for m, g in growing.items() if g.open}:
            sums: dict[int, np.ndarray] = {}
            for m, found in state.mapPartitions(_level_sums(wanted, growing[min(growing)].chosen)).collect():
                sums[m] = sums[m] + found if m in sums else found
            if before is not None:
                before.unpersist()
            for m, found in sums.items():
                growing[m].add(found)
        trees = {m: g.tree for m, g in growing.items()}
        for m, tree in trees.items():
            done[m].append(tree)
        before, state = state, state.map(_with_tree(trees, cfg.max_depth)).persist(StorageLevel.MEMORY_AND_DISK)
        if (t + 1) % stored_every == 0:
            state.checkpoint()
    for kept in filter(None, (before, state)):
        kept.unpersist()
    return {m: np.stack(trees) for m, trees in done.items()}


def _level_sums(wanted: dict[int, tuple], chosen: np.ndarray) -> Callable:
    def sums(blocks: Iterator[tuple[int, Block]]) -> Iterator[tuple[int, np.ndarray]]:
        for m, block in blocks:
            if m in wanted:
                tree, level, nodes = wanted[m]
                block.follow(tree, level)
                yield m, block.histograms(level, chosen, nodes)
    return sums


def _with_tree(trees: dict[int, np.ndarray], depth: int) -> Callable:
    def add(item: tuple[int, Block]) -> tuple[int, Block]:
        m, block = item
        block.finish(trees[m], block.follow(trees[m], depth))
        block.sides.clear()
        return m, block
    return add


def predictions(df: DataFrame, ensembles: dict[int, Ensemble], model: Column, x: Column, sides: Column | None = None) -> Column:
    """Raw prediction of each row by the ensemble that ``model`` names; NULL if there is none."""
    shared = df.sparkSession.sparkContext.broadcast(ensembles)

    @F.arrow_udf("double")
    def predict(models: pa.Array, values: pa.Array, ways: pa.Array) -> pa.Array:
        out, number = np.full(len(models), np.nan), models.to_numpy(zero_copy_only=False)
        rows = values.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(values), -1) if len(values) else None
        for m, ensemble in shared.value.items():
            own = np.flatnonzero(number == m)
            if len(own):
                out[own] = ensemble.predict(rows[own], ways.take(pa.array(own)).to_pylist())
        return pa.array(out, mask=np.isnan(out))

    return predict(model.cast("int"), x, sides if sides is not None else F.lit(None).cast("binary"))
