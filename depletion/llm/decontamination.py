"""Find and remove benchmark passages in training documents.

A window is a run of consecutive normalised words of a benchmark item. The
fingerprints of all windows are broadcast; each document's windows are looked up
there, and the words of every hit are compared before it counts. Words are runs
of ASCII letters and digits and of all characters beyond ASCII, in lower case.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from depletion.llm.storage import stored
from depletion.llm.textbytes import ragged, text_buffer, word_blocks
from depletion.llm.words import Words

_RESULT = "struct<n_words:long,hits:array<int>,items:array<string>>"


class WindowIndex:
    """All windows of some benchmark items, sorted by fingerprint."""

    def __init__(self, texts: pa.Array, names: list[str | None], length: int):
        data, offsets = text_buffer(texts)
        self.names, self.length = np.array(names, object), length
        found, parts, base = [], [np.zeros(0, np.uint8)], 0
        for block, bounds, owner in word_blocks(data, offsets, whole=True):
            w = Words(block, bounds)
            count = np.bincount(w.owner, minlength=len(owner))
            for n, first, value in w.windows(length):
                # An item with fewer words than a window is one window.
                use = (n == length) | (count[w.owner[first]] == n)
                first, value = first[use], value[use]
                found.append(np.stack([value.view(np.int64), np.full(len(first), n), w.starts[first] + base,
                                       w.ends[first + n - 1] + base, owner[w.owner[first]]]))
            parts.append(w.text)
            base += len(w.text)
        self.text = np.concatenate(parts)
        table = np.concatenate([np.zeros((5, 0), np.int64), *found], axis=1)
        value = table[0].view(np.uint64)
        order = np.argsort(value, kind="stable")
        self.value = value[order]
        self.size, self.start, self.end, self.item = table[1:, order]
        self.sizes = set(self.size.tolist())
        bits = max(16, int(np.ceil(np.log2(len(order) + 1))) + 4)
        self.mask = np.uint64((1 << bits) - 1)
        self.seen = np.zeros(1 << bits, bool)
        self.seen[self.value & self.mask] = True

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(first word, number of words, window) of every occurrence, its words compared."""
        out = [np.zeros((3, 0), np.int64)]
        for n, first, value in words.windows(self.length):
            if n not in self.sizes:
                continue
            maybe = self.seen[value & self.mask]
            first, value = first[maybe], value[maybe]
            left, right = np.searchsorted(self.value, value), np.searchsorted(self.value, value, "right")
            window, first = ragged(left, right - left), np.repeat(first, right - left)
            start, size = words.starts[first], words.ends[first + n - 1] - words.starts[first]
            same = (self.size[window] == n) & (self.end[window] - self.start[window] == size)
            window, first, start, size = window[same], first[same], start[same], size[same]
            if len(window):
                equal = self.text[ragged(self.start[window], size)] == words.text[ragged(start, size)]
                same = np.logical_and.reduceat(equal, np.cumsum(size) - size)
                out.append(np.stack([first[same], np.full(same.sum(), n), window[same]]))
        return tuple(np.concatenate(out, axis=1))

    def scan(self, texts: pa.Array, hits: pa.Array, items: pa.Array) -> pa.Array:
        """Word count, hit word ranges and item names of each text, joined to earlier ones."""
        data, offsets = text_buffer(texts)
        result = [(0, h or [], i or []) for h, i in zip(hits.to_pylist(), items.to_pylist())]
        for block, bounds, owner in word_blocks(data, offsets, whole=True):
            words = Words(block, bounds)
            count = np.bincount(words.owner, minlength=len(owner))
            first_word = np.cumsum(count) - count
            first, size, window = self.matches(words)
            text = words.owner[first] if len(first) else first
            for k, n in enumerate(count.tolist()):
                result[owner[k]] = (n, *result[owner[k]][1:])
            for k in np.unique(text).tolist():
                mine = text == k if len(owner) > 1 else slice(None)
                _, old_hits, old_items = result[owner[k]]
                edges = np.zeros(count[k] + 1, np.int64)
                for a, b in zip(old_hits[::2], old_hits[1::2]):
                    edges[a] += 1
                    edges[b] -= 1
                np.add.at(edges, first[mine] - first_word[k], 1)
                np.add.at(edges, first[mine] - first_word[k] + size[mine], -1)
                hit = np.concatenate(([0], (np.cumsum(edges[:-1]) > 0).view(np.int8), [0]))
                named = {x for x in self.names[self.item[window[mine]]] if x is not None}
                result[owner[k]] = (int(count[k]), np.flatnonzero(np.diff(hit)).tolist(), sorted(named | set(old_items)))
        n, h, i = zip(*result) if result else ((), (), ())
        return pa.StructArray.from_arrays(
            [pa.array(n, pa.int64()), pa.array(h, pa.list_(pa.int32())), pa.array(i, pa.list_(pa.string()))],
            ["n_words", "hits", "items"])


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                        item_text_col: str = "text", length: int = 13, block_bytes: int = 8 << 20) -> DataFrame:
    """Add n_words, n_hit, hits, items and contaminated to every document.

    ``hits`` lists the first and the last-but-one-after word numbers of each run of
    words that lie in an occurrence of a window; ``items`` names the items, sorted
    as text. A document is contaminated when at least one word in twenty is hit.
    At most about ``block_bytes`` of benchmark text are broadcast at once; a larger
    benchmark is searched block by block, each block in its own pass over the documents.
    Null and empty texts have no words; items without an id still hit. New
    columns replace existing ones of the same name.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).cast("string").alias("name"), F.col(item_text_col).alias("body"))
    total = items.agg(F.sum(F.octet_length("body"))).first()[0] or 0
    blocks = 1 + total // block_bytes
    found = docs.withColumn("_found", F.lit(None).cast(_RESULT))
    for k in range(blocks):
        part = items.where(F.pmod(F.xxhash64("name", "body"), F.lit(blocks)) == k).toArrow()
        index = WindowIndex(part["body"], part["name"].to_pylist(), length)
        shared = spark.sparkContext.broadcast(index)
        found = found.withColumn("_found", _scan(shared)(F.col(text_col), F.col("_found.hits"), F.col("_found.items")))
        if k + 1 < blocks:
            found = stored(found, "decontamination")
            shared.unpersist()
    n_hit = F.aggregate(F.transform("_found.hits", _signed), F.lit(0).cast("long"), _plus)
    return found.withColumns({
        "n_words": F.col("_found.n_words"), "n_hit": n_hit,
        "hits": F.col("_found.hits"), "items": F.col("_found.items"),
    }).withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).drop("_found")


def _scan(shared: Broadcast):
    @F.arrow_udf(_RESULT)
    def scan(texts: pa.Array, hits: pa.Array, names: pa.Array) -> pa.Array:
        return shared.value.scan(texts, hits, names)

    return scan


def _signed(value: Column, index: Column) -> Column:
    """Ends count up and starts count down, so that the sum is the number of words."""
    return F.when(index % 2 == 1, value).otherwise(-value).cast("long")


def _plus(total: Column, value: Column) -> Column:
    return total + value


def remove_hits(found: DataFrame, text_col: str = "text") -> DataFrame:
    """Cut every run of hit words out of the texts, with what stands between the words."""
    @F.arrow_udf("string")
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        out = texts.to_pylist()
        for k, runs in enumerate(hits.to_pylist()):
            if runs:
                raw = np.frombuffer(out[k].encode(), np.uint8)
                words = Words(raw, np.array([0, len(raw)]))
                keep = np.ones(len(raw), bool)
                for a, b in zip(runs[::2], runs[1::2]):
                    keep[words.raw_starts[a]:words.raw_ends[b - 1]] = False
                out[k] = raw[keep].tobytes().decode()
        return pa.array(out, pa.string())

    return found.withColumn(text_col, cut(F.col(text_col), F.col("hits")))
