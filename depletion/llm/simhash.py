"""Near duplicates by SimHash, searched through a Gray-order hierarchical index.

Fingerprints in Gray order stand next to others that differ in few bits. The index
puts runs of neighbours under a node that holds the bits all of them share; upper
nodes take over what their children have in common. A search adds up the differences
on the way down and leaves a node, with all below it, once they exceed the limit.
"""

from __future__ import annotations

from functools import reduce
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.components import connected_components
from depletion.llm.storage import stored
from depletion.llm.textbytes import ragged

_CHUNK = 1 << 16
_FREE_BITS = 10
_LINKS = "array<struct<a:long,b:long>>"


def simhash(text: str | None, shingle: int = 3, seed: int = 42) -> int:
    """Signed 64-bit fingerprint of all word shingles of a text, repeats included.

    Words stand between ASCII white space, A-Z in lower case. A shorter text is one
    shingle; a text without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined, digest = b" ".join(words), xxhash.xxh64_digest
    starts = [0, *accumulate(len(w) + 1 for w in words)]
    n = max(1, len(words) - shingle + 1)
    ends = starts[min(shingle, len(words)):]
    bits = np.zeros(64, np.int64)
    for k in range(0, n, _CHUNK):
        spans = zip(starts[k:min(k + _CHUNK, n)], ends[k:k + _CHUNK])
        hashes = b"".join([digest(joined[a:b - 1], seed) for a, b in spans])
        bits += np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.uint32)
    return int(np.packbits(2 * bits > n).view(">i8")[0])


def gray_rank(x: np.ndarray) -> np.ndarray:
    """Place of each 64-bit value in the order in which neighbours differ in one bit."""
    for k in (1, 2, 4, 8, 16, 32):
        x = x ^ (x >> np.uint64(k))
    return x


class GrayIndex:
    """Hierarchical index over several groups of fingerprints at once, one root for each group."""

    def __init__(self, group: np.ndarray, value: np.ndarray, fan: int = 16):
        self.order = np.lexsort((gray_rank(value), group))
        group, pattern = group[self.order], value[self.order]
        shared = np.full(len(pattern), ~np.uint64(0))
        self.value = pattern
        self.levels = [(pattern, shared, None)]
        while True:
            first = np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
            if len(first) == len(group):
                break
            place = np.arange(len(group)) - np.repeat(first, np.diff(np.append(first, len(group))))
            node = np.flatnonzero(place % fan == 0)
            same = np.bitwise_and.reduceat(shared, node) & ~(
                np.bitwise_and.reduceat(pattern, node) ^ np.bitwise_or.reduceat(pattern, node))
            size = np.diff(np.append(node, len(group)))
            # A child keeps only the bits that its parent does not hold.
            self.levels[-1] = (pattern, shared & ~np.repeat(same, size), self.levels[-1][2])
            pattern, shared, group = pattern[node] & same, same, group[node]
            self.levels.append((pattern, shared, (node, size)))
        self.root = group

    def links(self, groups: np.ndarray, limit: int, chunk: int = 1024) -> np.ndarray:
        """For each value, the first value in its group that it reaches over steps of at most ``limit`` bits."""
        parent = np.arange(len(self.value))
        root_of = np.searchsorted(self.root, groups[self.order])
        for k in range(0, len(self.value), chunk):
            query = np.arange(k, min(k + chunk, len(self.value)))
            node, differ = root_of[query], np.zeros(len(query), np.int64)
            for level in range(len(self.levels) - 1, -1, -1):
                pattern, own, _ = self.levels[level]
                differ = differ + np.bitwise_count((self.value[query] ^ pattern[node]) & own[node])
                near = differ <= limit
                query, node, differ = query[near], node[near], differ[near]
                if level:
                    first, size = self.levels[level][2]
                    size = size[node]
                    query, differ, node = np.repeat(query, size), np.repeat(differ, size), ragged(first[node], size)
            _unite(parent, query, node)
        out = np.empty(len(parent), np.int64)
        out[self.order] = self.order[parent]
        return out


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the sets of a and b; every entry of ``parent`` then names the first of its set."""
    while True:
        low, high = np.minimum(parent[a], parent[b]), np.maximum(parent[a], parent[b])
        apart = low != high
        if not apart.any():
            return
        np.minimum.at(parent, high[apart], low[apart])
        while (parent != parent[parent]).any():
            parent[:] = parent[parent]


def group_links(groups: pa.Array, max_bits: int) -> pa.Array:
    """A spanning set of links for each list of (node, fingerprint)."""
    size = np.diff(groups.offsets.to_numpy())
    rows = groups.flatten()
    value = rows.field("fingerprint").to_numpy(zero_copy_only=False).view(np.uint64)
    node = rows.field("node").to_numpy(zero_copy_only=False)
    group = np.repeat(np.arange(len(groups)), size)
    first = GrayIndex(group, value).links(group, max_bits)
    linked = first != np.arange(len(first))
    ends = np.append(0, np.cumsum(np.bincount(group[linked], minlength=len(groups))))
    links = pa.StructArray.from_arrays([pa.array(node[linked]), pa.array(node[first[linked]])], ["a", "b"])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), links)


def near_links(nodes: DataFrame, max_bits: int = 2, blocks: int = 4, group_limit: int = 1024) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` of each other.

    ``nodes`` has one row (node, fingerprint) per distinct fingerprint. Two of them that
    differ in at most ``max_bits`` bits agree in at least blocks - max_bits blocks of
    bits, so they meet in a group keyed by those. Each group is searched through its index and
    gives a spanning set of links, not all pairs. A group beyond ``group_limit`` is first split
    in the same way by the bits that its key leaves free, as often as it takes.
    """
    @F.arrow_udf(_LINKS)
    def search(groups: pa.Array) -> pa.Array:
        return group_links(groups, max_bits)

    masks, rows, found = [0], nodes.select("node", "fingerprint", F.lit(0).alias("k")), []
    while True:
        finer = [_finer_masks(m, blocks, blocks - max_bits) for m in masks]
        masks, ways = [m for group in finer for m in group], len(finer[0])
        keyed = rows.withColumn("k", F.explode(F.array(*[F.col("k") * ways + i for i in range(ways)]))).withColumn(
            "v", F.col("fingerprint").bitwiseAND(F.get(F.array(*[F.lit(_signed(m)) for m in masks]), F.col("k"))))
        groups, crowded = keyed, None
        # So few free bits cannot tell more values apart than one search takes.
        if max(64 - m.bit_count() for m in masks) > _FREE_BITS:
            large = stored(keyed.groupBy("k", "v").count().where(F.col("count") > group_limit).select("k", "v"), "simhash")
            if not large.isEmpty():
                groups = keyed.join(large, ["k", "v"], "left_anti")
                crowded = keyed.join(large, ["k", "v"], "left_semi").select("node", "fingerprint", "k")
        groups = groups.groupBy("k", "v").agg(
            F.collect_list(F.struct("node", "fingerprint")).alias("group")).where(F.size("group") > 1)
        found.append(groups.select(F.explode(search("group")).alias("l")).select("l.a", "l.b"))
        if crowded is None:
            return reduce(DataFrame.unionByName, found)
        rows = stored(crowded, "simhash")


def _finer_masks(mask: int, blocks: int, agree: int) -> list[int]:
    """The mask with each choice of ``agree`` out of ``blocks`` blocks of its free bits added."""
    free = [1 << k for k in range(64) if not mask >> k & 1]
    ends = [len(free) * k // blocks for k in range(blocks + 1)]
    parts = [sum(free[a:b]) for a, b in zip(ends, ends[1:])]
    return [mask | sum(c) for c in combinations(parts, agree)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row; a component is named by its smallest id.

    Fingerprints link at ``max_bits`` or fewer differing bits, and links carry on. Equal
    fingerprints are one node, so copies cost no pairs. Null texts count as empty, and all
    texts without words are linked. Repeated rows all stay; ids must not be null.
    """
    @F.arrow_udf("long")
    def fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in texts], pa.int64())

    marked = stored(docs.select(F.col(id_col), fingerprints(text_col).alias("fingerprint")), "simhash")
    nodes = stored(marked.groupBy("fingerprint").agg(F.min(id_col).alias("node")), "simhash")
    components = connected_components(near_links(nodes, max_bits))
    named = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id"))
    return marked.join(named, "fingerprint").select(
        id_col, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
