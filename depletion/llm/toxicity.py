"""Toxicity by compression distance.

One zstandard dictionary is trained on text that marks toxic documents, another on
ordinary text. Each window of a document, a word with the spaces around it, is
compressed with both. It is toxic where the toxic dictionary saves more bytes than a limit
calibrated for its length; the number of toxic windows gives the document's score.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.samples import labelled_sample
from depletion.llm.storage import stored
from depletion.llm.textbytes import NumberTable, text_buffer, word_blocks
from depletion.llm.words import Words

# Both dictionaries end with this run, and every window carries it, so that zstandard
# compresses short windows too instead of storing them.
_TAIL = bytes(range(128, 168))
_LONGEST = 64
_CACHE_WORDS = 250_000
_BLOCK = 1 << 18  # bytes of text worked on at once


def _word_list(texts: list[str | None]) -> list[list[bytes]]:
    out: list[list[bytes]] = [[] for _ in texts]
    data, offsets = text_buffer(pa.array(texts, pa.string()))
    for block, bounds, owner in word_blocks(data, offsets, whole=True):
        w = Words(block, bounds)
        text, piece = w.text.tobytes(), owner[w.owner].tolist()
        for k, a, b in zip(piece, w.starts.tolist(), w.ends.tolist()):
            out[k].append(text[a:b])
    return out


def _contexts(docs: list[list[bytes]]) -> Counter:
    """After how many different words each word stands: copies of a passage count once."""
    return Counter(word for _, word in {pair for words in docs for pair in zip([b"", *words], words)})


def _dictionary(words: list[tuple[bytes, int]], size: int) -> bytes:
    """Dictionary content for words with their weights; few words are taken as they are."""
    samples = [b" " + w + b" " for w, n in words for _ in range(min(n, 50))]
    plain = b"".join(b" " + w + b" " for w, _ in reversed(words))
    if len(plain) <= size:
        return plain
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:  # too little text to train on
        return plain[-size:]


@dataclass
class CompressionModel:
    """Two dictionaries, the saving that marks a toxic window by its length, and the score by number of such windows."""

    toxic: bytes
    ordinary: bytes
    limits: np.ndarray
    scores: np.ndarray
    _known: NumberTable | None = None
    _pair: tuple | None = None

    @classmethod
    def fit(cls, texts: list[str | None], labels: list[int], size: int = 4096) -> CompressionModel:
        labels = np.array(labels, int)
        docs = _word_list(texts)
        seen = [_contexts([d for d, y in zip(docs, labels) if y == k]) for k in (0, 1)]
        total = [max(1, (labels == k).sum()) for k in (0, 1)]
        # Text that marks toxic documents: in at least one in a hundred of them, and ten times as frequent.
        marks = [(w, n) for w, n in seen[1].most_common() if n >= max(3, 0.01 * total[1]) and len(w) > 2
                 and n / total[1] > 10 * (seen[0][w] + 0.5) / total[0]]
        marked = {w for w, _ in marks}
        common = [(w, n) for w, n in seen[0].most_common(20_000) if w not in marked]
        model = cls(_dictionary(marks, size), _dictionary(common, size), np.zeros(0), np.zeros(1))
        # A window of n bytes is toxic from the smallest saving on at which such windows are
        # so many times as frequent in toxic documents as in ordinary ones; the factor is the one
        # with which "any toxic window" errs least on the labelled documents.
        words = list(seen[0] | seen[1])
        size, saved = np.minimum([len(w) for w in words], _LONGEST).astype(int), np.clip(model.savings(words), 0, _LONGEST)
        frequency = []
        for k in (0, 1):
            table = np.zeros((_LONGEST + 1, _LONGEST + 1))
            np.add.at(table, (size, saved), [seen[k][w] for w in words])
            frequency.append((table[:, ::-1].cumsum(axis=1)[:, ::-1] + 0.5 * (1 - k)) / total[k])
        number = {w: i for i, w in enumerate(words)}
        inside = [np.array([number[w] for w in set(d)], int) for d in docs]
        fewest, hits = np.inf, np.zeros(len(docs), int)
        for factor in 2.0 ** np.arange(1, 12):
            toxic = frequency[1] > factor * frequency[0]
            toxic[:, 0] = False
            limits = np.where(toxic.any(axis=1), toxic.argmax(axis=1), _LONGEST + 1)
            marked_words = saved >= limits[size]
            found = np.array([marked_words[i].sum() for i in inside], int)
            errors = ((found > 0) != (labels == 1)).sum()
            if errors < fewest:
                fewest, hits, model.limits = errors, found, limits
        rate = labels.mean() if len(labels) else 0.0
        top = np.minimum(hits, 3)
        model.scores = np.array([(labels[top == k].sum() + rate) / ((top == k).sum() + 1) for k in range(4)])
        model.scores = np.maximum.accumulate(model.scores)
        model._known, model._pair = None, None
        return model

    def savings(self, words: list[bytes]) -> np.ndarray:
        """Bytes by which the toxic dictionary compresses each window better than the ordinary one."""
        if self._pair is None:
            params = zstandard.ZstdCompressionParameters.from_level(
                1, window_log=13, hash_log=11, chain_log=11, search_log=6, min_match=4,
                strategy=zstandard.STRATEGY_GREEDY, write_content_size=0, write_checksum=0, write_dict_id=0)
            self._pair = tuple(_compressor(content + _TAIL, params) for content in (self.ordinary, self.toxic))
        if not words:
            return np.zeros(0, np.int64)
        windows = [b" " + w + b" " + _TAIL for w in words]
        length = np.array([len(w) for w in windows], np.uint64)
        segments = np.stack([np.cumsum(length) - length, length], axis=1).astype(np.uint64)
        batch = zstandard.BufferWithSegments(b"".join(windows), segments.tobytes())
        sizes = [np.fromiter(map(len, c.multi_compress_to_buffer(batch)), np.int64, len(words)) for c in self._pair]
        return sizes[0] - sizes[1]

    def toxic_words(self, words: list[bytes]) -> np.ndarray:
        return self.savings(words) >= self.limits[np.minimum([len(w) for w in words], _LONGEST).astype(int)]

    def score(self, texts: pa.Array) -> np.ndarray:
        data, offsets = text_buffer(texts)
        found = [np.zeros((2, 0), np.uint64)]
        for block, bounds, owner in word_blocks(data, offsets, _BLOCK):
            w = Words(block, bounds)
            values, where, back = np.unique(w.values, return_index=True, return_inverse=True)
            if self._known is None or self._known.size + len(values) > _CACHE_WORDS:
                self._known = NumberTable(2 * _CACHE_WORDS + 1)
            known = self._known.find(values)
            new = np.flatnonzero(known < 0)
            text = w.text.tobytes()
            known[new] = self.toxic_words([text[w.starts[i]:w.ends[i]] for i in where[new]])
            if len(values) <= _CACHE_WORDS:
                self._known.add(values[new], known[new])
            toxic = known[back] > 0
            found.append(np.unique(np.stack([owner[w.owner[toxic]].view(np.uint64), w.values[toxic]]), axis=1))
        # Each distinct word of a text counts once, in however many pieces it stands.
        pairs = np.unique(np.concatenate(found, axis=1), axis=1)[0].view(np.int64)
        hits = np.bincount(pairs, minlength=len(texts))
        return self.scores[np.minimum(hits, len(self.scores) - 1)]


def _compressor(content: bytes, params: zstandard.ZstdCompressionParameters) -> zstandard.ZstdCompressor:
    known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    known.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=known, compression_params=params)


def fit_toxicity(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 label_col: str = "toxic", rows_per_label: int = 2000) -> CompressionModel:
    """Fit on the whole texts of about ``rows_per_label`` documents of each label.

    Null labels are left out. Without toxic or without any labelled documents every text
    gets the share of toxic ones as its score.
    """
    known = labels.where(F.col(label_col).isNotNull()).select(id_col, F.col(label_col).cast("int").alias("_y"))
    chosen = stored(labelled_sample(known, "_y", id_col, rows_per_label), "toxicity")
    rows = docs.select(id_col, F.col(text_col).alias("_t")).join(chosen, id_col).toArrow().sort_by(id_col)
    return CompressionModel.fit(rows["_t"].to_pylist(), rows["_y"].to_pylist())


def with_toxicity(docs: DataFrame, model: CompressionModel, text_col: str = "text") -> DataFrame:
    """Add score (0 to 1) and predicted (1 from a score of 0.5 on) to every row.

    Null and empty texts have no toxic window. New columns replace existing ones of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(shared.value.score(texts))

    return docs.withColumn("score", score(text_col)).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
