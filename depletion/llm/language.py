"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a normalised TF-IDF vector of its byte trigrams, hashed into a fixed
number of places. Each language has several centroids, clustered from a bounded sample
of labelled texts; the nearest by cosine wins. A text further from its centroid than
nearly all fitted texts are is marked as rejected.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depletion.llm.samples import labelled_sample
from depletion.llm.textbytes import text_buffer, word_blocks

PLACES = 4096
_PREDICTION = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
_LOWER = np.arange(256, dtype=np.int64)
_LOWER[65:91] += 32


def ngram_counts(texts: pa.Array, n: int = 3) -> np.ndarray:
    """Hashed counts of all byte n-grams of each whole text."""
    data, offsets = text_buffer(texts)
    out = np.zeros((len(texts), PLACES), np.float32)
    for block, bounds, owner in word_blocks(data, offsets, whole=True):
        low = _LOWER[block]
        code = np.zeros(max(0, len(low) - n + 1), np.int64)
        for k in range(n):
            code = (code << 8) | low[k:k + len(code)]
        place = ((code * 0x9E3779B1) >> 16) % PLACES
        piece = np.repeat(np.arange(len(owner)), np.diff(bounds))
        inside = piece[:len(code)] == piece[len(low) - len(code):]
        counts = np.bincount(piece[:len(code)][inside] * PLACES + place[inside], minlength=len(owner) * PLACES)
        out[owner] = counts.reshape(-1, PLACES)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


@dataclass
class Centroids:
    """A fitted model: document weights, centroids with their language and rejection limit."""

    idf: np.ndarray
    centers: np.ndarray
    langs: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(cls, counts: np.ndarray, langs: np.ndarray, clusters: int = 4, seed: int = 42) -> Centroids:
        idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
        x = _unit(np.log1p(counts) * idf)
        centers, names, limits = [], [], []
        for lang in sorted(set(langs)):
            mine = x[langs == lang]
            center = mine[np.random.default_rng(seed).permutation(len(mine))[:clusters]]
            for _ in range(10):
                near = (mine @ center.T).argmax(axis=1)
                center = _unit(np.stack([mine[near == k].mean(axis=0) if (near == k).any() else center[k]
                                         for k in range(len(center))]))
            best = (mine @ center.T).max(axis=1)
            centers.append(center)
            names += [lang] * len(center)
            limits += [np.quantile(best, 0.01)] * len(center)
        return cls(idf.astype(np.float32), np.concatenate(centers).astype(np.float32),
                   np.array(names, object), np.array(limits))

    def predict(self, texts: pa.Array, rows: int = 1000) -> pa.Array:
        """Language, score and rejection of each text; counts are held for ``rows`` texts at once."""
        if len(texts) > rows:
            return pa.concat_arrays([self.predict(texts[k:k + rows], rows) for k in range(0, len(texts), rows)])
        if not len(self.langs):
            return pa.array([{"lang": "und", "score": 0.0, "rejected": True}] * len(texts), _PREDICTION)
        close = np.clip(_unit(np.log1p(ngram_counts(texts)) * self.idf) @ self.centers.T, 0, 1)
        best = close.argmax(axis=1)
        score = close[np.arange(len(close)), best].astype(np.float64)
        return pa.StructArray.from_arrays(
            [pa.array(self.langs[best], pa.string()), pa.array(score), pa.array(score < self.limits[best])],
            ["lang", "score", "rejected"])


def fit_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
                  rows_per_language: int = 500) -> Centroids:
    """Fit centroids on about ``rows_per_language`` rows of each language of the labelled table.

    Without any labelled text the model knows no language and calls every text ``und``.
    """
    @F.arrow_udf("array<float>")
    def vector(texts: pa.Array) -> pa.Array:
        counts = ngram_counts(texts)
        ends = np.arange(len(counts) + 1, dtype=np.int32) * PLACES
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(counts.ravel()))

    usable = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).rlike(r"\p{L}"))
    sample = labelled_sample(usable, lang_col, id_col, rows_per_language)
    rows = sample.select(F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), vector(text_col).alias("counts")).toArrow()
    if not len(rows):
        return Centroids(np.ones(PLACES, np.float32), np.zeros((0, PLACES), np.float32), np.zeros(0, object), np.zeros(0))
    rows = rows.sort_by("id").combine_chunks()
    counts = np.concatenate([c.flatten().to_numpy() for c in rows["counts"].chunks]).reshape(-1, PLACES)
    return Centroids.fit(counts, np.array(rows["lang"].to_pylist(), object))


def with_language(docs: DataFrame, model: Centroids, text_col: str = "text") -> DataFrame:
    """Add lang_pred, score (cosine, 0 to 1) and rejected to every row.

    A text that is null or has no letter gets ``und``, score 0 and is rejected. New
    columns replace existing ones of the same name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,rejected:boolean>")
    def predict(texts: pa.Array) -> pa.Array:
        return shared.value.predict(texts)

    worded = F.coalesce(F.col(text_col).rlike(r"\p{L}"), F.lit(False))
    return docs.withColumn("_p", predict(text_col)).withColumn("_w", worded).withColumns({
        "lang_pred": F.when(F.col("_w"), F.col("_p.lang")).otherwise("und"),
        "score": F.when(F.col("_w"), F.col("_p.score")).otherwise(0.0),
        "rejected": F.when(F.col("_w"), F.col("_p.rejected")).otherwise(True),
    }).drop("_p", "_w")
