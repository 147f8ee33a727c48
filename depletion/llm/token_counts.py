"""Exact token counts of whole texts for a byte-pair tokenizer.

Each block of texts is split into pre-tokens, and its distinct pre-tokens are
held as one ragged array of symbols. A step finds the lowest-ranked adjacent
pair of every sequence and merges all of them at once; a sequence without a
known pair is finished, and its surviving symbols are its tokens. The counts
then go back to every place where the pre-token stands.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.pretokens import split_block, split_text
from depletion.llm.textbytes import prefix_hash, ragged, range_hash, text_buffer, word_blocks

_NONE = np.iinfo(np.int32).max


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    spare = iter(range(256, 512))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


class MergeTable:
    """Symbols and ranked merges of a byte-level byte-pair vocabulary with word ends."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        model, vocab = spec["model"], spec["model"]["vocab"]
        end = model["end_of_word_suffix"]
        if model["type"] != "BPE" or not end:
            raise ValueError("the tokenizer must be a byte-pair model that marks word ends")
        self.first = np.array([[vocab[c], vocab[c + end]] for c in _byte_symbols()], np.int32)
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        keys = np.array([(vocab[a] << 32) | vocab[b] for a, b in pairs], np.int64)
        # An open-addressing table: a pair's slot is the first free one from its hash on.
        self.keys, self.ranks = np.full(1 << 19, -1, np.int64), np.full(1 << 19, _NONE, np.int32)
        rest, slot = np.arange(len(keys)), self._slot(keys)
        while len(rest):
            free = self.keys[slot] == -1
            self.keys[slot[free]] = keys[rest[free]]
            placed = self.keys[slot] == keys[rest]
            self.ranks[slot[placed]] = rest[placed]
            rest, slot = rest[~placed], (slot[~placed] + 1) % len(self.keys)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int32)
        self.special = re.compile("|".join(re.escape(t["content"]) for t in spec["added_tokens"]) or r"(?!)")

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return ((keys * 0x2545F4914F6CDD1D) >> 40) & (len(self.keys) - 1)

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair; the largest integer where the pair never merges."""
        key = (left.astype(np.int64) << 32) | right
        slot = self._slot(key)
        seen, out = self.keys[slot], self.ranks[slot]
        # Follow the few pairs whose slot another pair took.
        late = np.flatnonzero(seen != key)
        while len(late):
            found = self.keys[slot[late]] == key[late]
            free = self.keys[slot[late]] == -1
            out[late[found | free]] = self.ranks[slot[late[found | free]]]
            late = late[~(found | free)]
            slot[late] = (slot[late] + 1) % len(self.keys)
        return out

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Tokens of each non-empty byte range, merging all ranges in step."""
        length = ends - starts
        symbols = self.first[data[ragged(starts, length)], 0]
        last = np.cumsum(length) - 1
        symbols[last] = self.first[data[ends - 1], 1]
        out = np.ones(len(starts), np.int64)
        owner = np.arange(len(starts))
        while len(owner):
            first = np.cumsum(length) - length
            pair = np.full(len(symbols), _NONE, np.int32)
            inside = np.ones(len(symbols), bool)
            inside[first + length - 1] = False
            at = np.flatnonzero(inside)
            pair[at] = self.rank(symbols[at], symbols[at + 1])
            lowest = np.minimum.reduceat(pair, first)
            done = lowest == _NONE
            out[owner[done]] = length[done]
            hit = np.flatnonzero((pair == np.repeat(lowest, length)) & (pair != _NONE))
            # In a run of overlapping pairs such as "aaa" the leftmost goes first.
            index = np.arange(len(hit))
            fresh = np.ones(len(hit), bool)
            fresh[1:] = np.diff(hit) != 1
            hit = hit[(index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0]
            symbols[hit] = self.merged[pair[hit]]
            stay = np.repeat(~done, length)
            stay[hit + 1] = False
            gone = np.add.reduceat(~stay, first, dtype=np.int64)
            symbols, length, owner = symbols[stay], (length - gone)[~done], owner[~done]
        return out

    def count_texts(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(texts)
        counts = np.zeros(len(texts), np.int64)
        for block, bounds, owner in word_blocks(data, offsets):
            low, starts, ends, hard = split_block(block, bounds)
            if len(starts):
                _, where, back = np.unique(range_hash(prefix_hash(low), starts, ends),
                                           return_index=True, return_inverse=True)
                tokens = self.count(low, starts[where], ends[where])[back]
                np.add.at(counts, owner, np.bincount(np.searchsorted(bounds, starts, "right") - 1, tokens,
                                                     len(owner)).astype(np.int64))
            for k in hard:
                counts[owner[k]] += self.count_text(block[bounds[k]:bounds[k + 1]].tobytes().decode())
        return counts

    def count_text(self, text: str) -> int:
        """The same for one text of any script; special tokens count one each."""
        words = [w.encode() for part in self.special.split(text) for w in split_text(part)]
        total = len(self.special.findall(text))
        if words:
            ends = np.cumsum([len(w) for w in words])
            total += int(self.count(np.frombuffer(b"".join(words), np.uint8), np.append(0, ends[:-1]), ends).sum())
        return total


@lru_cache(maxsize=2)
def _table(tokenizer_json: str) -> MergeTable:
    return MergeTable(tokenizer_json)


def with_token_counts(docs: DataFrame, tokenizer_path: str, text_col: str = "text",
                      limit: int = 2048) -> DataFrame:
    """Add n_bytes, n_tokens and over_limit (more than ``limit`` tokens) to every row.

    ``tokenizer_path`` names a tokenizers JSON file on the driver; its content is
    sent to the executors. A null or empty text has 0 bytes and 0 tokens. All
    other columns stay; one that has the name of a new column is replaced.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())

    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        table = _table(shared.value)
        for texts in batches:
            yield pa.array(table.count_texts(texts))

    return docs.withColumns({
        "n_bytes": F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long"),
        "n_tokens": count(F.col(text_col)),
    }).withColumn("over_limit", F.col("n_tokens") > limit)
