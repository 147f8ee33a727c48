"""Remove long passages that stand more than once in the corpus.

A passage is any string of ``length`` bytes. Each of them holds one anchor, the short
string with the smallest hash in it, so equal passages have equal anchors at equal places.
Text around anchors that occur once cannot repeat and is left out. The rest is grouped by
anchor, and each batch of groups is indexed as suffixes: shards get their own Burrows-Wheeler
transform, and the transforms are merged by refining their interleaving step by step. Positions that are not
separated after k steps share k symbols, which gives common prefixes and repeated
intervals without sorting all suffixes again. A symbol is a block of bytes placed relative to
the anchor; the bytes of the passages in repeated intervals are then compared by fingerprint.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.storage import stored
from depletion.llm.textbytes import prefix_hash, ragged, range_hash, text_buffer, word_blocks

ANCHOR = 48
BLOCK = 16
_BYTES = 1 << 19  # of text at a time
_PLACE = np.uint64((1 << 31) - 1)
_SEGMENTS = "array<struct<anchor:long,start:int,size:int,offset:int>>"
_PIECES = "_key binary, start int, anchor long, offset int, piece binary"
_SPANS = "_key binary, start int, stop int"


def anchored_segments(texts: pa.Array, length: int) -> pa.Array:
    """Cut each text into overlapping segments, each the union of neighbouring passages with one anchor.

    ``offset`` is the anchor's place in the segment, or -1 where equal anchors follow each other.
    """
    data, offsets = text_buffer(texts)
    out, owners, reach = [np.zeros((4, 0), np.int64)], [np.zeros(0, np.int64)], length - ANCHOR + 1
    for block, bounds, owner in word_blocks(data, offsets, _BYTES, whole=True):
        windows = len(block) - length + 1
        if windows < 1:
            continue
        first = np.arange(len(block) - ANCHOR + 1)
        value = range_hash(prefix_hash(block), first, first + ANCHOR)
        # With its place in the low bits, the least value also tells the leftmost anchor.
        marked = np.full(-(-len(first) // reach) * reach, ~np.uint64(0))
        marked[:len(first)] = (value & ~_PLACE) | first.view(np.uint64)
        # The least of any run of ``reach`` places, from running minima of two neighbouring rows.
        rows = marked.reshape(-1, reach)
        least = np.minimum(np.minimum.accumulate(rows, axis=1).ravel()[reach - 1:reach - 1 + windows],
                           np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()[:windows])
        anchor = (least & _PLACE).view(np.int64)
        text = np.searchsorted(bounds, first[:windows], "right") - 1
        inside = first[:windows] + length <= bounds[text + 1]
        new = inside.copy()
        new[1:] &= (value[anchor[1:]] != value[anchor[:-1]]) | ~inside[:-1]
        last = inside.copy()
        last[:-1] &= new[1:] | ~inside[1:]
        start, stop = np.flatnonzero(new), np.flatnonzero(last)
        only = anchor[start] == anchor[stop]
        out.append(np.stack([value[anchor[start]].view(np.int64), start - bounds[text[start]], stop - start + length,
                             np.where(only, anchor[start] - start, -1)]))
        owners.append(owner[text[start]])
    table, owner = np.concatenate(out, axis=1), np.concatenate(owners)
    ends = np.append(0, np.cumsum(np.bincount(owner, minlength=len(texts))))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
        [pa.array(table[0]), *[pa.array(x, pa.int32()) for x in table[1:]]], ["anchor", "start", "size", "offset"]))


def shard_transform(text: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffixes of one shard in order of their first ``depth`` symbols, and the symbol before each."""
    rank, k = np.unique(text, return_inverse=True)[1], 1
    while k < depth:
        rank = np.unique(rank * len(text) + np.roll(rank, -k), return_inverse=True)[1]
        k *= 2
    order = np.argsort(rank, kind="stable")
    return order, text[order - 1]


def merge_transforms(before: list[np.ndarray], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge shard transforms: (place of each merged row in the joined shards, symbols shared with the row above).

    The interleaving says from which shard each row comes. One step puts every row's preceding
    symbol in front and orders the rows by it, which sorts them one symbol deeper.
    """
    shard = np.repeat(np.arange(len(before)), [len(b) for b in before]).astype(np.uint16)
    symbols = np.concatenate(before)
    interval, shared = np.zeros(len(symbols), np.int64), np.full(len(symbols), depth)
    shared[:1] = 0
    row = np.arange(len(symbols))
    for step in range(depth):
        front = symbols[row]
        order = np.argsort(front, kind="stable")
        front, shard, inside = front[order], shard[order], interval[order]
        new = np.flatnonzero((front[1:] != front[:-1]) | (inside[1:] != inside[:-1])) + 1
        shared[new[shared[new] == depth]] = step
        interval = np.zeros(len(symbols), np.int64)
        interval[new] = 1
        interval = np.cumsum(interval)
        row[np.argsort(shard, kind="stable")] = np.arange(len(symbols))
    return row, shared


def repeated_suffixes(text: np.ndarray, depth: int, shard_size: int = 1 << 16) -> np.ndarray:
    """For each place, whether its next ``depth`` symbols also stand elsewhere; 0 ends a string."""
    ends = np.flatnonzero(text == 0) + 1
    cuts = np.unique(np.append(ends[np.searchsorted(ends, np.arange(shard_size, len(text), shard_size))], [0, len(text)]))
    shards = [shard_transform(text[a:b], depth) for a, b in zip(cuts[:-1], cuts[1:])]
    row, shared = merge_transforms([b for _, b in shards], depth)
    suffix = np.concatenate([order + a for (order, _), a in zip(shards, cuts)])[row]
    twin = shared == depth
    out = np.zeros(len(text), bool)
    out[suffix] = twin | np.append(twin[1:], False)
    return out


def repeated_passages(pieces: list[bytes], anchors: np.ndarray, offsets: np.ndarray, length: int) -> list[np.ndarray]:
    """For each piece, the starts of its passages that stand in another piece as well."""
    size = np.array([len(p) for p in pieces])
    data = np.frombuffer(b"".join(pieces), np.uint8)
    base = np.cumsum(size) - size
    sums = prefix_hash(data)
    # Equal pieces are searched once.
    whole = range_hash(sums, base, base + size) ^ anchors.view(np.uint64)
    _, first, twin, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    # Anchors that recur within a segment, as in "=====", give blocks no fixed place: all is compared.
    periodic = np.isin(anchors[first], anchors[offsets < 0])
    shift = offsets[first] % BLOCK
    blocks = (size[first] - shift) // BLOCK
    at = np.repeat(base[first] + shift, blocks) + BLOCK * ragged(np.zeros(len(first), np.int64), blocks)
    symbol = np.unique(range_hash(sums, at, at + BLOCK), return_inverse=True)[1] + 1
    ends = np.cumsum(blocks)
    same = repeated_suffixes(np.insert(symbol, ends, 0), (length - BLOCK + 1) // BLOCK)
    same = np.delete(same, ends + np.arange(len(ends)))
    # A passage is worth comparing if the first whole block in it starts a repeated interval.
    count = size[first] - length + 1
    place = ragged(np.zeros(len(first), np.int64), count)
    owner = np.repeat(np.arange(len(first)), count)
    block = (ends - blocks)[owner] + -(-(place - shift[owner]) // BLOCK)
    alike = same[np.minimum(block, len(same) - 1)] | periodic[owner]
    start = (base[first][owner] + place)[alike]
    _, back, often = np.unique(range_hash(sums, start, start + length), return_inverse=True, return_counts=True)
    hit = copies[owner] > 1
    hit[alike] |= often[back] > 1
    found = np.split(place[hit], np.cumsum(np.bincount(owner[hit], minlength=len(first)))[:-1])
    return [found[k] for k in twin]


def _search(batches: Iterator[pa.RecordBatch], length: int, batch_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Repeated passages of rows sorted by anchor, a few whole groups at a time."""
    held: list[pa.RecordBatch] = []

    def search(rows: pa.Table) -> pa.RecordBatch:
        found = repeated_passages(rows["piece"].to_pylist(), rows["anchor"].to_numpy(), rows["offset"].to_numpy(), length)
        keys, starts, out = rows["_key"].to_pylist(), rows["start"].to_pylist(), []
        for key, start, place in zip(keys, starts, found):
            if len(place):
                cut = np.flatnonzero(np.diff(place) > 1)
                out += [(key, start + a, start + b + length)
                        for a, b in zip(np.append(place[0], place[cut + 1]).tolist(), np.append(place[cut], place[-1]).tolist())]
        columns = list(zip(*out)) or [(), (), ()]
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.int32()))],
                               ["_key", "start", "stop"])

    for batch in batches:
        step = max(1, batch.num_rows * batch_bytes // max(1, batch.nbytes))
        for k in range(0, batch.num_rows, step):
            held.append(batch.slice(k, step))
            rows = pa.Table.from_batches(held)
            anchor = rows["anchor"].to_numpy()
            whole = int(np.searchsorted(anchor, anchor[-1]))
            if whole and rows.nbytes >= batch_bytes:
                yield search(rows.slice(0, whole))
                held = rows.slice(whole).to_batches()
    if held:
        yield search(pa.Table.from_batches(held))


def repeated_spans(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """Add ``spans``: the byte ranges [start, stop) of every text that repeated passages cover.

    A passage repeats if the same bytes start anywhere else, in the same text or another;
    overlapping ranges are joined. Null, empty and shorter texts have none. All copies
    of a passage are named, so repeated rows are covered whole.
    """
    @F.arrow_udf(_SEGMENTS)
    def segments(texts: pa.Array) -> pa.Array:
        return anchored_segments(texts, length)

    key = F.unhex(F.md5(F.col(text_col).cast("binary")))
    # One row per different text from here on; copies of a text are counted.
    long = docs.where(F.octet_length(text_col) >= length).select(key.alias("_key"), F.col(text_col).alias("_text"))
    cut = stored(long.select("_key", F.explode(segments("_text")).alias("s")).select("_key", "s.*"), "repeats")
    copies = long.select("_key").groupBy("_key").count().where(F.col("count") > 1).select("_key")
    # A segment in which the anchor recurs may repeat within itself.
    shared = cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("least")).where(
        (F.col("n") > 1) | (F.col("least") < 0)).select("anchor")
    wanted = cut.join(shared, "anchor", "left_semi").distinct().groupBy("_key").agg(
        F.collect_list(F.struct("start", "size", "anchor", "offset")).alias("_s"))
    texts = long.join(wanted, "_key").dropDuplicates(["_key"])
    pieces = texts.withColumn("s", F.explode("_s")).select(
        "_key", "s.start", "s.anchor", "s.offset",
        F.substring(F.col("_text").cast("binary"), F.col("s.start") + 1, F.col("s.size")).alias("piece"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _search(batches, length)

    found = pieces.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(search, _SPANS)
    whole = long.join(copies, "_key", "left_semi").select("_key", F.lit(0).alias("start"), F.octet_length("_text").alias("stop"))
    spans = found.unionByName(whole.distinct()).groupBy("_key").agg(
        F.array_sort(F.collect_list(F.struct("start", "stop"))).alias("spans"))
    return docs.withColumn("_key", key).join(stored(spans, "repeats"), "_key", "left").drop("_key")


def without_repeats(docs: DataFrame, length: int = 400, text_col: str = "text") -> DataFrame:
    """Add n_bytes, n_removed, n_spans, kept (the remaining bytes) and kept_sha256.

    New columns replace existing ones of the same name.
    """
    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept:binary,kept_sha256:string>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        data, offsets = text_buffer(texts)
        rows = []
        for k, ranges in enumerate(spans.to_pylist()):
            raw = data[offsets[k]:offsets[k + 1]]
            edge = np.zeros(len(raw) + 1, np.int32)
            for r in ranges or ():
                edge[r["start"]] += 1
                edge[r["stop"]] -= 1
            gone = np.cumsum(edge)[:-1] > 0
            kept = raw[~gone].tobytes()
            runs = np.count_nonzero(gone[1:] & ~gone[:-1]) + int(gone[:1].sum())
            rows.append({"n_removed": int(gone.sum()), "n_spans": runs, "kept": kept,
                         "kept_sha256": hashlib.sha256(kept).hexdigest()})
        return pa.array(rows, pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()),
                                         ("kept", pa.binary()), ("kept_sha256", pa.string())]))

    docs = docs.drop("n_removed", "n_spans", "kept", "kept_sha256", "spans")
    found = repeated_spans(docs, length, text_col).withColumn("_cut", cut(F.col(text_col), F.col("spans")))
    return found.withColumn("n_bytes", F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long")).select(
        "*", "_cut.*").drop("_cut", "spans")
