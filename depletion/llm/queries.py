"""Corpus preparation queries over a folder of Parquet tables.

Each function takes (spark, data folder), applies one operator of this package to whole
tables with its production settings and returns one row per document, vector or conversation.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depletion.llm import chat
from depletion.llm.archives import capture_histories, write_archives
from depletion.llm.decontamination import find_benchmark_text
from depletion.llm.language import fit_languages, with_language
from depletion.llm.mixing import with_copies, word_count
from depletion.llm.repeats import without_repeats
from depletion.llm.simhash import near_duplicates
from depletion.llm.spelling import count_words, spelling_forms
from depletion.llm.storage import stored
from depletion.llm.token_counts import with_token_counts
from depletion.llm.token_files import read_token_files, token_index, write_token_files
from depletion.llm.toxicity import fit_toxicity, with_toxicity
from depletion.llm.vector_codes import fit_codebooks, usable_vectors, with_codes
from depletion.llm.vector_search import top_k
from depletion.session import fresh_dir


def tokenizer_path() -> str:
    """The word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def _share(parts: int):
    """A fixed part number of each document, from the checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 2,048 tokens."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    return with_token_counts(docs, tokenizer_path()).drop("text")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words the mix takes from each document, beside its source's size and target."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = with_copies(stored(docs, "mixing"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 best inner products for every twentieth vector against all others."""
    return top_k(_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a quarter of the documents is held out from fitting."""
    docs = _table(spark, sf_dir, "documents").withColumn("held_out", _share(4) == 2)
    model = fit_languages(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model).drop("text")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Toxicity score of every document; a fifth of the labels is held out from fitting."""
    docs = _table(spark, sf_dir, "documents")
    model = fit_toxicity(docs, _table(spark, sf_dir, "labels").where(_share(5) != 0))
    return with_toxicity(docs.select("doc_id", (_share(5) == 0).alias("held_out"), "text"), model).drop("text")


def token_file_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files and read each one's place, length and checksum back."""
    path = fresh_dir(spark, "tokens")
    write_token_files(_table(spark, sf_dir, "documents"), path, tokenizer_path())
    return token_index(read_token_files(spark, path))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items whose passages stand in each document, and whether they contaminate it."""
    docs = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, _table(spark, sf_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations for training and read the turns and the trained text back from the result."""
    return chat.read_back(chat.format_conversations(turns))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near duplicates it belongs to."""
    return near_duplicates(_table(spark, sf_dir, "documents"))


def repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document once passages of 400 bytes that stand elsewhere too are removed."""
    cleaned = without_repeats(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def word_spellings(docs: DataFrame) -> DataFrame:
    """Every word that occurs three times, with the more frequent word it may be a misspelling of."""
    return spelling_forms(count_words(docs))


def page_archives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages as web archives and read each capture's record back, in order of the capture histories."""
    path = fresh_dir(spark, "archives")
    write_archives(_table(spark, sf_dir, "pages"), path)
    return capture_histories(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each vector as a code of eight codebook entries, with its error and that of all vectors of its label."""
    vectors = usable_vectors(_table(spark, sf_dir, "embeddings").select("vec_id", "embedding", "label"))
    books = fit_codebooks(vectors)
    digest = hashlib.sha256(",".join(str(v) for b in books for v in b.entries.ravel().tolist()).encode()).hexdigest()
    coded = stored(with_codes(vectors, books).select("vec_id", "label", "code", "error"), "codes")
    sums = coded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
