"""Token ids as Parquet list columns that allow selective reads.

Documents are range-partitioned by id, so the files follow the id order. Ids are
dictionary-encoded where that is smaller and delta-encoded otherwise; small row
groups and pages with their indexes let a reader fetch the tokens of a few
documents, or the lengths of all of them, without reading the rest.
"""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Iterator
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depletion.llm.pretokens import split_block
from depletion.llm.storage import arrow_rows
from depletion.llm.textbytes import NumberTable, prefix_hash, ragged, range_hash, text_buffer, word_blocks

_BLOCK = 1 << 19  # bytes of text worked on at once
_LOCAL_BITS = 33  # of monotonically_increasing_id: the row's place within its partition
_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "PARQUET_2_0",
    "parquet.enable.dictionary": "true",
}


class WordEncoder:
    """Encodes texts with the tokenizers library, each distinct pre-token once.

    A text of a script that ``split_block`` leaves out goes to the library whole.
    The ids of at most ``cache_words`` pre-tokens are remembered.
    """

    def __init__(self, tokenizer_json: str, cache_words: int = 400_000):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.cache_words = cache_words
        self.forget()

    def forget(self) -> None:
        self.known = NumberTable(2 * self.cache_words + 1)
        self.ids, self.ends = array("i"), array("q", [0])

    def _learn(self, texts: list[str]) -> range:
        """Append the ids of some texts to the store; their numbers in it."""
        first = len(self.ends) - 1
        ids = [e.ids for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        self.ends.extend(accumulate(map(len, ids), initial=self.ends.pop()))
        self.ids.extend(chain.from_iterable(ids))
        return range(first, len(self.ends) - 1)

    def _stored(self, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of stored texts, one after the other, and how many each has."""
        stops = np.frombuffer(self.ends, np.int64)
        size = stops[number + 1] - stops[number]
        ids = np.frombuffer(self.ids, np.int32) if len(self.ids) else np.zeros(0, np.int32)
        return ids[ragged(stops[number], size)], size

    def encode(self, texts: pa.Array, end_id: int | None = None) -> pa.Array:
        """The ids of each text, followed by ``end_id`` if given."""
        data, offsets = text_buffer(texts)
        parts, owners = [], []
        for block, bounds, owner in word_blocks(data, offsets, _BLOCK):
            if 10 * self.known.size > 9 * self.cache_words or len(self.ids) > 8 * self.cache_words:
                self.forget()
            low, starts, ends, hard = split_block(block, bounds)
            keys, where, back = np.unique(range_hash(prefix_hash(low), starts, ends),
                                          return_index=True, return_inverse=True)
            number = self.known.find(keys)
            new = np.flatnonzero(number < 0)
            text = low.tobytes()
            kept = len(self.ends)
            number[new] = self._learn([text[a:b].decode() for a, b in zip(starts[where[new]].tolist(), ends[where[new]].tolist())])
            if self.known.size + len(new) <= self.cache_words:
                self.known.add(keys[new], number[new])
                kept = len(self.ends)
            number = number[back]
            if len(hard):
                whole = self._learn([block[bounds[k]:bounds[k + 1]].tobytes().decode() for k in hard])
                order = np.argsort(np.append(starts, bounds[hard]), kind="stable")
                starts, number = np.append(starts, bounds[hard])[order], np.append(number, whole)[order]
            piece = np.searchsorted(bounds, starts, "right") - 1
            ids, size = self._stored(number)
            parts.append(ids)
            owners.append((owner, np.bincount(piece, size, len(owner)).astype(np.int64)))
            # Whole texts, and words for which there is no room, do not stay in the store.
            del self.ends[kept:]
            del self.ids[self.ends[-1]:]
        count = np.zeros(len(texts), np.int64)
        for owner, n in owners:
            np.add.at(count, owner, n)
        ids = np.concatenate([np.zeros(0, np.int32), *parts])
        if end_id is not None:
            ids = np.insert(ids, np.cumsum(count), end_id)
            count += 1
        return pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(count)), pa.int32()),
                                        pa.array(ids.astype(np.int32, copy=False)))


_encoders: dict[int, WordEncoder] = {}


def _encoder(tokenizer_json: str) -> WordEncoder:
    """One encoder per tokenizer and Python worker, kept between tasks."""
    # Each task has one core; threads of the library would only take memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    key = hash(tokenizer_json)
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = WordEncoder(tokenizer_json)
    return _encoders[key]


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, id_col: str = "doc_id",
                      text_col: str = "text", end_id: int = 1, row_group_bytes: int = 16 << 20,
                      page_rows: int = 1000) -> None:
    """Encode whole texts and write one row per document in ascending id order.

    Columns: the id, ``position`` (ascending through all files), ``n_tokens`` and
    ``tokens``. A null or empty text has the end id alone. Repeated rows and ids
    all stay, next to each other; a null id comes first. No table gives no rows.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("array<int>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(shared.value)
        for texts in batches:
            yield encoder.encode(texts, end_id)

    ordered = docs.select(F.col(id_col), F.col(text_col).alias("_text")).repartitionByRange(id_col).sortWithinPartitions(
        id_col, F.xxhash64("_text"))
    rows = ordered.select(id_col, F.monotonically_increasing_id().alias("position"), encode("_text").alias("tokens"))
    out = rows.select(id_col, "position", F.size("tokens").cast("long").alias("n_tokens"), "tokens")
    with arrow_rows(docs.sparkSession, 1000):
        out.write.options(**_OPTIONS, **{"parquet.block.size": row_group_bytes,
                                         "parquet.page.row.count.limit": page_rows}).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The written rows; selecting single columns reads only their pages."""
    return spark.read.parquet(path)


def token_index(tokens: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Where each document's ids start in the whole sequence, their number and CRC-32.

    The checksum covers the ids as little-endian unsigned 32-bit integers. Prefix
    sums run within each written file range; only one total per range meets the others.
    """
    @F.arrow_udf("long")
    def checksum(lists: pa.Array) -> pa.Array:
        ids = np.frombuffer(lists.values.buffers()[1], "<i4")[lists.values.offset:]
        ends = lists.offsets.to_numpy()
        return pa.array([zlib.crc32(ids[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.int64())

    part = F.shiftright("position", _LOCAL_BITS)
    rows = tokens.select(id_col, "position", "n_tokens", checksum("tokens").alias("ids_crc32"), part.alias("_part"))
    totals = tokens.groupBy(part.alias("_part")).agg(F.sum("n_tokens").alias("_total"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range of files.
    offsets = totals.select("_part", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"))
    inside = Window.partitionBy("_part").orderBy("position").rowsBetween(Window.unboundedPreceding, -1)
    placed = rows.withColumn("_inside", F.coalesce(F.sum("n_tokens").over(inside), F.lit(0)))
    return placed.join(offsets, "_part").select(
        id_col, (F.col("_offset") + F.col("_inside")).alias("start"), "n_tokens", "ids_crc32")
