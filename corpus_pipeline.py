"""Turn raw documents into a training corpus in five stages.

Each stage takes (spark, documents, data folder) and returns the documents it keeps; the
last writes them as token files and returns their index. ``run`` applies all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from depletion.llm.decontamination import find_benchmark_text
from depletion.llm.mixing import mix
from depletion.llm.queries import tokenizer_path
from depletion.llm.simhash import near_duplicates
from depletion.llm.storage import stored
from depletion.llm.token_files import read_token_files, token_index, write_token_files
from depletion.llm.toxicity import fit_toxicity, with_toxicity
from depletion.session import fresh_dir


def _rows(docs: DataFrame) -> DataFrame:
    """Texts beside their whole documents, so that new columns replace none of the documents' own."""
    return docs.select(F.struct("*").alias("_doc"), "text")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier does not hold for toxic."""
    model = fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return with_toxicity(_rows(docs), model).where(F.col("predicted") == 0).select("_doc.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates."""
    groups = near_duplicates(docs)
    copies = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of which benchmark passages make up less than a twentieth."""
    found = find_benchmark_text(_rows(docs), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.where(~F.col("contaminated")).select("_doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents as often as the mix of sources takes them."""
    return mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token files of the mixed corpus, and the place of each document in them."""
    path = fresh_dir(spark, "corpus-tokens")
    write_token_files(docs, path, tokenizer_path())
    return token_index(read_token_files(spark, path))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mixing", mix_sources),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each result written before the next stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), "corpus")
    return STAGES[-1][1](spark, docs, sf_dir)
