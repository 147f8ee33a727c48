"""Spelling variants of the words in a corpus.

Two words are near if one inserted, deleted or replaced character turns one into the
other. The shorter word is cut into two disjoint chunks, of which one edit leaves at least one
intact; the other word offers its positional grams of the same lengths. Lengths that differ by one
shift the second chunk by one place, so the join is by chunk text and place. What it finds is verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.storage import arrow_rows, stored
from depletion.llm.textbytes import prefix_hash, ragged, range_hash, text_buffer, word_blocks

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_LATIN = 0xC3  # first of the two UTF-8 bytes of every character from À to ÿ
_KEY = ["length", "head", "tail", "kept"]


def letter_runs(block: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The block with A-Z in lower case, and first byte and end of each run of letters (A-Z, a-z, À-ÿ)."""
    inside = np.zeros(len(block) + 2, bool)
    inside[1:-1] = _LETTER[block] | (block == _LATIN)
    inside[2:-1] |= block[:-1] == _LATIN
    edge = np.zeros(len(block) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:-1] & (~inside[:-2] | edge[:-1]))
    ends = np.flatnonzero(inside[1:-1] & (~inside[2:] | edge[1:])) + 1
    return np.where((block >= 65) & (block <= 90), block + 32, block).astype(np.uint8), starts, ends


def character_count(block: np.ndarray) -> np.ndarray:
    """How many characters start before each byte of the block, and before its end."""
    return np.append(0, np.cumsum((block & 0xC0) != 0x80))


def _counted(texts: pa.Array, shortest: int) -> Iterator[pa.RecordBatch]:
    for block, bounds, _ in word_blocks(*text_buffer(texts)):
        text, starts, ends = letter_runs(block, bounds)
        place = character_count(text)
        long = place[ends] - place[starts] >= shortest
        starts, ends = starts[long], ends[long]
        _, first, n = np.unique(range_hash(prefix_hash(text), starts, ends), return_index=True, return_counts=True)
        size = ends[first] - starts[first]
        words = pa.Array.from_buffers(pa.large_string(), len(first), [
            None, pa.py_buffer(np.append(0, np.cumsum(size)).astype(np.int64)),
            pa.py_buffer(text[ragged(starts[first], size)])])
        yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(n, pa.int64())], ["word", "n"])


def count_words(docs: DataFrame, text_col: str = "text", shortest: int = 5, rarest: int = 3) -> DataFrame:
    """(word, n) for words of at least ``shortest`` characters that occur at least ``rarest`` times.

    Words are runs of the letters A-Z, a-z and À-ÿ, with A-Z in lower case. Null texts have none.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _counted(batch.column(0), shortest)

    counts = docs.select(text_col).mapInArrow(count, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= rarest)


def _keyed(rows: DataFrame) -> DataFrame:
    """Add the text of a word's first ``head`` and last ``tail`` characters."""
    return rows.withColumn("kept", F.expr("concat(left(word, head), right(word, tail))"))


def _halved(rows: DataFrame) -> DataFrame:
    """Cut what lies between head and tail into two chunks and keep one of them per row."""
    middle = "length - head - tail"
    return _keyed(rows.select("word", "n", "chunked", "length", F.explode(F.expr(
        f"array(struct(head + ({middle}) div 2 as head, tail as tail),"
        f" struct(head as head, length - head - ({middle}) div 2 as tail))")).alias("_c"))
        .select("word", "n", "chunked", "length", F.col("_c.head").cast("int").alias("head"),
                F.col("_c.tail").cast("int").alias("tail")))


def near_words(words: DataFrame, crowded: int = 100) -> DataFrame:
    """Every pair of words one edit apart, once, as (a, a_n, b, b_n).

    ``words`` has distinct words and their counts n. Where a chunk brings together more than
    ``crowded`` candidate pairs, the rest of these words is cut into two chunks again, until it is
    a single character; so a common beginning or ending makes no task large, and no pair is lost.
    """
    # The chunked word is the shorter one of a pair, or either if both are equally long.
    size = F.length("word")
    rows = words.select("word", "n", F.explode(F.array(
        F.struct(F.lit(True).alias("chunked"), size.alias("length")),
        F.struct(F.lit(False).alias("chunked"), size.alias("length")),
        F.struct(F.lit(False).alias("chunked"), (size - 1).alias("length")))).alias("_r"))
    rows = rows.select("word", "n", "_r.*", F.lit(0).alias("head"), F.lit(0).alias("tail"))
    found = None
    while True:
        rows = stored(_halved(rows), "spelling")
        pairs = F.count_if("chunked") * F.count_if(~F.col("chunked"))
        full = stored(rows.where(F.col("length") - F.col("head") - F.col("tail") > 1)
                      .groupBy(_KEY).agg(pairs.alias("_pairs")).where(F.col("_pairs") > crowded).select(_KEY), "spelling")
        last = full.isEmpty()
        ready = rows if last else rows.join(full, _KEY, "left_anti")
        some = (ready.where("chunked").select(*_KEY, F.col("word").alias("a"), F.col("n").alias("a_n"))
                .join(ready.where("not chunked").select(*_KEY, F.col("word").alias("b"), F.col("n").alias("b_n")), _KEY)
                .where((F.length("a") < F.length("b")) | (F.col("a") < F.col("b")))
                .where(F.levenshtein("a", "b", 1) == 1).select("a", "a_n", "b", "b_n"))
        found = some if found is None else found.unionByName(some)
        if last:
            return found.distinct()
        rows = rows.join(full, _KEY, "left_semi")


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for every word with a form: each round doubles the steps taken towards the root."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "spelling")
    while True:
        onward = roots.select(F.col("word").alias("_w"), F.col("root").alias("_r"))
        moved = stored(roots.join(onward, F.col("root") == F.col("_w"), "left")
                       .select("word", F.coalesce("_r", "root").alias("root"), F.col("_r").isNotNull().alias("_moved")),
                       "spelling")
        roots = moved.drop("_moved")
        if moved.where("_moved").isEmpty():
            return roots


def spelling_forms(words: DataFrame, times: float = 2) -> DataFrame:
    """For every word of a table (word, n): the common word it may be a misspelling of.

    ``form`` is the most frequent near word (ties: the first in code-point order) if it is at least
    ``times`` as frequent as the word, else null; ``form_n`` is its count, ``n_near`` the
    number of near words. ``root`` follows the forms to the last one, and is the word itself without a form.
    An empty table gives no rows. Further columns are left out.
    """
    with arrow_rows(words.sparkSession, 1000):
        words = stored(words.select("word", F.col("n").cast("long")), "spelling")
    pairs = stored(near_words(words), "spelling")
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("b_n").alias("a_n"),
                                          F.col("a").alias("b"), F.col("a_n").alias("b_n")))
    best = both.groupBy(F.col("a").alias("word"), F.col("a_n").alias("_n")).agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("b_n")).alias("less"), "b")).alias("_best"))
    chosen = -F.col("_best.less") >= times * F.col("_n")
    near = stored(best.select("word", "n_near", F.when(chosen, F.col("_best.b")).alias("form"),
                              F.when(chosen, -F.col("_best.less")).alias("form_n")), "spelling")
    return (words.join(near, "word", "left").join(_roots(near.where("form is not null")), "word", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n",
                    F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
