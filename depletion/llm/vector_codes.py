"""Compression of vectors to short codes: each part of a vector becomes the number of its nearest codebook entry.

Entries are found by slices. The coordinates of a codebook are sorted in each dimension,
and every place in that order carries the mask of the entries before it. In each dimension the entries within
a radius are the difference of two masks. An initial radius, doubled where it holds no entry, gives a first guess;
the distance to it is the radius for the search proper, and only entries left in the intersection of all
dimensions are compared exactly. All arithmetic is on integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.storage import stored

# Larger components are taken as this, so that squared distances fit 64 bits.
_LARGEST = 1 << 26


class Codebook:
    """Up to 64 entries for one part of the vectors, given as rows of integers."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, 0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.before = np.concatenate([np.zeros((1, entries.shape[1]), np.uint64), np.bitwise_or.accumulate(bits, 0)])
        apart = np.abs(entries[:, None] - entries).max(axis=2, initial=0)
        apart[np.diag_indices(len(entries))] = apart.max(initial=0)
        self.radius = int(np.median(apart.min(axis=1))) // 2 + 1

    def within(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row the mask of the entries that differ by at most its radius in every dimension."""
        found = np.full(len(x), (1 << len(self.entries)) - 1, np.uint64)
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius, "left")
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, "right")
            found &= self.before[high, d] ^ self.before[low, d]
        return found

    def candidates(self, x: np.ndarray) -> np.ndarray:
        """For each row the mask of the entries that may be nearest."""
        radius = np.full(len(x), self.radius)
        found = self.within(x, radius)
        while len(none := np.flatnonzero(found == 0)):
            radius[none] *= 2
            found[none] = self.within(x[none], radius[none])
        # The distance to any entry found is a radius that the nearest one cannot exceed.
        guess = np.bitwise_count((found & -found) - np.uint64(1))
        return self.within(x, np.sqrt(((x - self.entries[guess]) ** 2).sum(axis=1)).astype(np.int64) + 1)

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number and squared distance of each row's nearest entry, ties to the lower number."""
        found = self.candidates(x)
        best, code = np.full(len(x), np.iinfo(np.int64).max), np.zeros(len(x), np.int64)
        for e, entry in enumerate(self.entries):
            rows = np.flatnonzero(found >> np.uint64(e) & np.uint64(1))
            distance = ((x[rows] - entry) ** 2).sum(axis=1)
            closer = distance < best[rows]
            best[rows[closer]], code[rows[closer]] = distance[closer], e
        return code, best


def _integers(vectors: pa.Array, scale: int) -> np.ndarray:
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return np.floor(flat * scale).clip(-_LARGEST, _LARGEST).astype(np.int64).reshape(len(vectors), -1)


def _parts(x: np.ndarray, books: list[Codebook]) -> list[np.ndarray]:
    return np.split(x, np.cumsum([b.entries.shape[1] for b in books])[:-1], axis=1)


def usable_vectors(df: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Rows whose vector is complete and finite and as long as that of the smallest id."""
    whole = df.where(F.col(vector_col).isNotNull() & F.forall(
        vector_col, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")) & ~F.isnan(x)))
    kept = stored(whole, "vectors")
    first = kept.orderBy(id_col, vector_col).select(F.size(vector_col)).first()
    return kept.where(F.size(vector_col) == first[0]) if first else kept


def fit_codebooks(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                  id_col: str = "vec_id", vector_col: str = "embedding") -> list[Codebook]:
    """Codebooks for equal consecutive parts of the vectors, which ``usable_vectors`` has returned.

    They start with the parts of the smallest ids (ties in order of the vectors). In each round every entry becomes the
    mean, rounded down, of the parts nearest to it. Only sums of each entry leave
    the tasks. Without vectors there are no codebooks; the length must be a multiple of ``parts``.
    """
    first = vectors.orderBy(id_col, vector_col).select(vector_col).limit(entries).toArrow()[vector_col].combine_chunks()
    if not len(first):
        return []
    start = _integers(first, scale)
    if start.shape[1] % parts:
        raise ValueError(f"vectors of {start.shape[1]} components have no {parts} equal parts")
    books = [Codebook(e) for e in np.split(start, parts, axis=1)]
    for _ in range(rounds):
        sums = _sums(vectors.select(vector_col), books, scale)
        for part, book in enumerate(books):
            means = book.entries.copy()
            for entry, (n, total) in sums.get(part, {}).items():
                means[entry] = np.array(total) // n
            books[part] = Codebook(means)
    return books


def _sums(vectors: DataFrame, books: list[Codebook], scale: int) -> dict[int, dict[int, tuple[int, list[int]]]]:
    """{part: {entry: (number of parts nearest to it, their sum)}}."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = [np.zeros(len(b.entries), np.int64) for b in books]
        total = [np.zeros_like(b.entries) for b in books]
        for batch in batches:
            for k, (x, book) in enumerate(zip(_parts(_integers(batch.column(0), scale), books), books)):
                code = book.nearest(x)[0]
                number[k] += np.bincount(code, minlength=len(book.entries))
                for e in np.unique(code):
                    total[k][e] += x[code == e].sum(axis=0)
        rows = [(k, e, d, int(number[k][e]), int(v)) for k in range(len(books))
                for e in np.flatnonzero(number[k]).tolist() for d, v in enumerate(total[k][e])]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            zip(*rows) if rows else [[]] * 5, [pa.int32()] * 3 + [pa.int64()] * 2)], ["part", "entry", "place", "n", "total"])

    found: dict = {}
    partial = vectors.mapInArrow(add, "part int, entry int, place int, n long, total long")
    # As many rows as the codebooks have numbers.
    for r in partial.groupBy("part", "entry", "place").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy(
            "part", "entry", "place").collect():
        found.setdefault(r.part, {}).setdefault(r.entry, (r.n, []))[1].append(r.total)
    return found


def with_codes(vectors: DataFrame, books: list[Codebook], scale: int = 4096, vector_col: str = "embedding") -> DataFrame:
    """Add ``code``, two hex digits per part, and ``error``, the squared distance to the entries it names.

    New columns replace existing ones of the same name.
    """
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    @F.arrow_udf("struct<code:string,error:long>")
    def encode(column: pa.Array) -> pa.Array:
        known = shared.value
        found = [b.nearest(x) for x, b in zip(_parts(_integers(column, scale), known), known)] if len(column) else []
        codes = np.stack([c for c, _ in found], axis=1).astype(np.uint8) if found else np.zeros((0, 0), np.uint8)
        return pa.StructArray.from_arrays([
            pa.array([row.tobytes().hex() for row in codes], pa.string()),
            pa.array(sum((e for _, e in found), np.zeros(len(column), np.int64)), pa.int64())], ["code", "error"])

    coded = vectors.drop("code", "error").withColumn("_coded", encode(vector_col))
    return coded.select("*", "_coded.code", "_coded.error").drop("_coded")
