"""Each stage of the corpus pipeline on small tables. All texts are made up for the tests."""

import random

import pytest

import corpus_pipeline as pipeline
from depletion.llm.language import fit_languages, with_language
from depletion.llm.repeats import without_repeats

WORDS = [a + b for a in "bdfglmnprst" for b in ("a", "en", "ir", "os", "um")]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, contaminated string, target string"


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng = random.Random(6)
    folder = str(tmp_path_factory.mktemp("corpus"))
    item = sentence(rng, 30)
    texts = [sentence(rng, 80) + (" vilewretch" if i % 4 == 0 else "") for i in range(200)]
    texts += [texts[1], item, None, "", sentence(rng, 20_000)]
    rows = [(i, t, "en", "web" if i % 2 else None, len(t or ""), "own", "mine", "kept") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 0, int(i < 200 and i % 4 == 0)) for i in range(205)],
                          "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([("a", item), ("b", None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder, {r[0]: r for r in rows}


def test_stages_decide_and_keep_the_documents_columns(spark, tables):
    folder, rows = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    dropped = {
        "toxicity": {i for i in range(200) if i % 4 == 0},
        "near duplicates": {200, 203},  # the copy of text 1, and the second of two texts without words
        "benchmark decontamination": {201},
    }
    for name, stage in pipeline.STAGES[:-1]:
        out = stage(spark, docs, folder)
        assert out.columns == docs.columns
        found = out.collect()
        assert all(tuple(r) == rows[r.doc_id] for r in found)
        if name in dropped:
            assert set(rows) - {r.doc_id for r in found} == dropped[name]


def test_stages_take_an_empty_table(spark, tables):
    folder, _ = tables
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, folder).collect() == []


def test_language_without_anything_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, None, "en")], "doc_id long, text string, lang string")
    rows = with_language(docs, fit_languages(docs)).collect()
    assert {(r.lang_pred, r.score) for r in rows} == {("und", 0.0)}
    assert with_language(docs.limit(0), fit_languages(docs.limit(0))).collect() == []


def test_removed_passages_replace_columns_of_the_same_name(spark):
    docs = spark.createDataFrame([(1, "x" * 900, "own", 7)], "doc_id long, text string, kept string, n_removed int")
    row = without_repeats(docs).select("n_removed", "kept").first()
    assert (row.n_removed, bytes(row.kept)) == (900, b"")
