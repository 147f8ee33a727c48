"""Corpus operators against brute force, round trips and odd rows. All texts are made up for the tests."""

import collections
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from depletion.llm import chat, queries
from depletion.llm.decontamination import WindowIndex, find_benchmark_text, remove_hits
from depletion.llm.language import Centroids, fit_languages, ngram_counts, with_language
from depletion.llm.mixing import mix, with_copies
from depletion.llm.repeats import anchored_segments, without_repeats
from depletion.llm.simhash import near_duplicates, near_links, simhash
from depletion.llm.components import connected_components
from depletion.llm.token_counts import with_token_counts
from depletion.llm.token_files import WordEncoder, read_token_files, token_index, write_token_files
from depletion.llm.textbytes import BLOCK_BYTES
from depletion.llm.toxicity import CompressionModel, fit_toxicity, with_toxicity
from depletion.llm.vector_search import top_k

SCHEMA = "doc_id long, text string, source string, n_tokens string, score string"
WORDS = [a + b for a in "bdfglmnprst" for b in ("a", "en", "ir", "os", "um")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    base = sentence(rng, 300)
    return [None, "", "  \n\t", "One", "it's 'TIS <|endoftext|> 42 <|", "Ünïcode ΟΔΟΣ 日本 é́", "=" * 3000, base, base,
            base[:900] + " x " + base[900:], sentence(rng, 40) + base[200:700], sentence(rng, 60_000), "a" * 5000]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "web" if i % 3 else None, "kept?", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_token_encoder_remembers_words_only():
    with open(queries.tokenizer_path(), encoding="utf-8") as f:
        encoder = WordEncoder(f.read(), cache_words=2000)
    rng = random.Random(8)
    cyrillic = ["".join(rng.choice("абвгдежзик ") for _ in range(3000)) for _ in range(60)]
    plain = [sentence(rng, 500) + " " + "".join(rng.choice("abcdefgh ") for _ in range(4000)) for _ in range(60)]
    for texts in (cyrillic, plain, cyrillic[::-1] + plain):
        want = [e.ids for e in encoder.tokenizer.encode_batch(texts, add_special_tokens=False)]
        assert encoder.encode(pa.array(texts)).to_pylist() == want
        # Whole texts leave nothing behind, and words no more than there is room for.
        assert len(encoder.ends) <= 2001 and len(encoder.ids) == encoder.ends[-1] <= 40_000


def test_token_counts_and_files_match_the_library(spark, docs, texts, scratch_dir):
    ids = [e.ids for e in Tokenizer.from_file(queries.tokenizer_path()).encode_batch(
        [t or "" for t in texts], add_special_tokens=False)]
    got = {r.doc_id: r for r in with_token_counts(docs, queries.tokenizer_path()).collect()}
    assert [got[i].n_tokens for i in range(len(ids))] == [len(x) for x in ids]
    assert got[11].over_limit and got[0].n_bytes == 0

    path = os.path.join(scratch_dir, "tokens")
    write_token_files(docs.unionByName(docs.where("doc_id = 3")), path, queries.tokenizer_path())
    rows = sorted(token_index(read_token_files(spark, path)).collect(), key=lambda r: r.start)
    start = 0
    for row, i in zip(rows, [0, 1, 2, 3, *range(3, len(ids))], strict=True):
        want = np.array([*ids[i], 1], "<u4")
        assert tuple(row) == (i, start, len(want), zlib.crc32(want.tobytes()))
        start += len(want)


def test_repeated_passages(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = collections.Counter(t[k:k + 400] for t in raw for k in range(len(t) - 399))
    for row in without_repeats(docs).collect():
        text = raw[row.doc_id]
        gone = np.zeros(len(text), bool)
        for k in range(len(text) - 399):
            if seen[text[k:k + 400]] > 1:
                gone[k:k + 400] = True
        kept = np.frombuffer(text, np.uint8)[~gone].tobytes()
        assert (row.n_bytes, row.n_removed, row.kept_sha256) == (len(text), gone.sum(), hashlib.sha256(kept).hexdigest())


def test_repeated_passages_far_into_a_long_first_text(spark):
    rng = random.Random(4)
    long, passage = "".join(rng.choices("abcdefgh ", k=1_300_000)), "".join(rng.choices("abcdefgh ", k=600))
    # One copy lies across the end of the first half MiB, one far behind it.
    cut = (1 << 19) - 300
    long = long[:cut] + passage + long[cut:1_200_000] + passage + long[1_200_000:]
    other = "x" + passage + "y"
    alone, later = (anchored_segments(pa.array(t), 400).to_pylist()[-1] for t in ([long], [other, long]))
    assert alone == later
    docs = spark.createDataFrame([(0, long), (1, other)], "doc_id long, text string").coalesce(1)
    rows = {r.doc_id: r for r in without_repeats(docs).collect()}
    assert (rows[0].n_removed, rows[0].n_spans, rows[1].kept) == (1200, 2, b"xy")
    assert rows[0].kept == long.replace(passage, "").encode()


def test_toxic_words_of_a_long_text_count_once():
    rng = random.Random(6)
    plain = [sentence(rng, 40) for _ in range(40)]
    # "zzkrawk" and "qqvexxo" are made-up words that stand for toxic ones.
    model = CompressionModel.fit(plain + [f"{t} zzkrawk qqvexxo" for t in plain], [0] * 40 + [1] * 40)
    model.scores = np.array([0.0, 0.25, 0.5, 1.0])
    filler = (plain[0] + " ") * (BLOCK_BYTES // len(plain[0]))
    long = f"zzkrawk {filler} zzkrawk {filler} zzkrawk"
    assert model.score(pa.array(["zzkrawk", long])).tolist() == model.score(pa.array([long, "zzkrawk"])).tolist() == [0.25, 0.25]


def test_near_duplicates_and_crowded_groups(spark, docs, texts):
    values = {i: simhash(t) & (2**64 - 1) for i, t in enumerate(texts)}
    rows = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: int(r.fingerprint, 16) for i, r in rows.items()} == values
    assert rows[2].component_id == rows[1].component_id == 0 and rows[8].component_id == 7

    rng = np.random.default_rng(5)
    points = {int(v) for v in np.bitwise_xor.accumulate(np.uint64(1) << rng.integers(0, 62, 300, dtype=np.uint64))}
    nodes = spark.createDataFrame(list(enumerate(points)), "node long, fingerprint long")
    groups = [{r.node: r.component for r in connected_components(near_links(nodes, group_limit=n)).collect()} for n in (1, 1024)]
    assert groups[0] == groups[1] and set(groups[0].values()) == {0}


@pytest.mark.parametrize("max_bits", [1, 2])
def test_crowded_groups_link_like_all_pairs(spark, max_bits):
    rng = np.random.default_rng(7)
    center = rng.integers(0, 1 << 62, 12)
    flips = np.bitwise_or.reduce(np.int64(1) << rng.integers(0, 62, (600, 3)), axis=1)
    points = np.unique(np.append(center, center[rng.integers(0, 12, 600)] ^ flips))
    nodes = spark.createDataFrame(list(enumerate(points.tolist())), "node long, fingerprint long")
    near = np.bitwise_count(points[:, None] ^ points) <= max_bits
    want = np.arange(len(points))
    while (want != (least := np.where(near, want, len(want)).min(axis=1))).any():
        want = least
    links = near_links(nodes, max_bits, group_limit=8)
    got = {r.node: r.component for r in connected_components(links).collect()}
    assert [got.get(k, k) for k in range(len(points))] == want.tolist()


def test_benchmark_text_in_blocks(spark, docs):
    rng = random.Random(9)
    items = [(f"i{k}", sentence(rng, n)) for k, n in enumerate((30, 30, 5))] + [(None, None), ("empty", "")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    added = spark.createDataFrame([(100, "Before, " + items[0][1].upper().replace(" ", " - ") + " after " + items[2][1], None, None, None)], SCHEMA)
    results = [find_benchmark_text(docs.unionByName(added), bench, block_bytes=n) for n in (8 << 20, 60)]
    for found in results:
        rows = {r.doc_id: r for r in found.collect()}
        assert (rows[100].n_hit, rows[100].items, rows[100].contaminated) == (35, ["i0", "i2"], True)
        assert rows[0].n_words == 0 and not any(r.contaminated for i, r in rows.items() if i != 100)
    assert remove_hits(results[0]).where("doc_id = 100").first().text == "Before,  after "


def test_benchmark_text_in_a_long_first_text():
    rng = random.Random(12)
    item, short = sentence(rng, 30), sentence(rng, 13)
    filler = (sentence(rng, 5000) + " ").split(" ")[:-1]
    words = filler * (BLOCK_BYTES // len(" ".join(filler)) + 1)
    size = np.cumsum([len(w) + 1 for w in words])
    # One item lies across the end of the first block, others stand early and at the end.
    across = int(np.searchsorted(size, BLOCK_BYTES - 300))
    words = [*words[:50], *short.split(), *words[50:across], *item.split(), *words[across:], *filler[:2000], *short.split()]
    text = " ".join(words)
    assert len(text) > BLOCK_BYTES
    hit = np.zeros(len(words) + 1, int)
    for passage in (item.split(), short.split()):
        for k in range(len(words) - 12):
            if any(words[k:k + 13] == passage[j:j + 13] for j in range(len(passage) - 12)):
                hit[k:k + 13] = 1
    runs = np.flatnonzero(np.diff(np.append(0, hit))).tolist()
    index = WindowIndex(pa.array([item, short]), ["item", "short"], 13)
    for texts in ([text, "one"], ["one", text]):
        none = pa.array([None] * 2, pa.list_(pa.string()))
        row = index.scan(pa.array(texts), none, none).to_pylist()[texts.index(text)]
        assert row == {"n_words": len(words), "hits": runs, "items": ["item", "short"]}
    # A long item that comes first is searched for as a whole, too.
    around = " ".join(words[across - 20:across + 60])
    assert len(WindowIndex(pa.array([text]), ["long"], 13).value) == len(words) - 12
    assert WindowIndex(pa.array([text]), ["long"], 13).scan(pa.array([around]), none[:1], none[:1])[0].as_py()["hits"] == [0, 80]


def test_mix_reaches_targets(spark):
    rng = random.Random(1)
    rows = [(i, sentence(rng, rng.randint(1, 60)), rng.choice(["a", "a", "a", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame([*rows, (3000, None, "empty")], "doc_id long, text string, source string")
    sized = docs.withColumn("size", F.coalesce(F.size(F.split("text", " ")), F.lit(0)))
    plan = with_copies(sized.withColumn("size", F.when(F.col("text").isNull(), 0).otherwise(F.col("size"))))
    sums = plan.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("taken"), F.first("target").alias("target"),
                                      F.max("copies").alias("most")).collect()
    assert all(abs(r.taken - r.target) <= 0.02 * r.target and r.most <= 2 for r in sums)
    assert mix(docs).columns == docs.columns and mix(docs).exceptAll(mix(docs)).isEmpty()


def test_vector_search_against_all_scores(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(0, 0.2, (300, 16)).round(3)
    vectors[100:160] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(400, None), (420, [float("nan")] * 16), (440, [None] * 16)]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0, block=128)
    x = np.floor(64 * vectors).astype(int)
    want = [(q, r + 1, int(i), int(x[q] @ x[i])) for q in range(0, 300, 20)
            for r, i in enumerate([i for i in np.lexsort((np.arange(300), -(x @ x[q]))) if i != q][:20])]
    assert sorted(map(tuple, found.collect())) == want


def test_chat_round_trip(spark):
    turns = [(1, 1, "assistant", "<|end|><\\|text|> ok"), (1, 0, "user", None), (1, 1, "assistant", "é<|"), (2, None, None, "x")]
    rows = chat.format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    one = next(r for r in rows if r.conv_id == 1)
    assert chat.parse(one.formatted) == [("user", ""), ("assistant", "<|end|><\\|text|> ok"), ("assistant", "é<|")]
    raw = one.formatted.encode()
    assert [chat.unescape(raw[a:b].decode()) for a, b in zip(one.loss_starts, one.loss_ends)] == ["<|end|><\\|text|> ok", "é<|"]


def test_classifiers_on_held_out_rows(spark, docs, data_root):
    data = os.path.join(data_root, "sf0.01")
    langs = queries.document_languages(spark, data).join(spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang"), "doc_id")
    assert langs.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    toxic = queries.document_toxicity(spark, data).join(spark.read.parquet(f"{data}/labels.parquet"), "doc_id")
    assert toxic.where("held_out").agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.9
    model = fit_languages(docs.withColumn("lang", F.lit("xx")))
    assert {r.doc_id: r.lang_pred for r in with_language(docs, model).collect()}[0] == "und"


def test_language_of_a_long_first_text():
    rng = random.Random(8)
    # Two made-up languages with letters of their own.
    one, two = ([" ".join("".join(rng.choices(a, k=5)) for _ in range(60)) for _ in range(20)] for a in ("abcdef", "uvwxyz"))
    model = Centroids.fit(ngram_counts(pa.array(one + two)), np.array(["one"] * 20 + ["two"] * 20, object))
    long = (one[0] + " ") * (BLOCK_BYTES // len(one[0]) + 1) + two[0]
    first, later = model.predict(pa.array([long, "x"])).to_pylist()[0], model.predict(pa.array(["x", long])).to_pylist()[1]
    assert first == later and first["lang"] == "one"
    counts = ngram_counts(pa.array([long]))
    assert counts.sum() == len(long) - 2


def test_empty_tables(spark, docs, scratch_dir):
    none = docs.limit(0)
    write_token_files(none, os.path.join(scratch_dir, "none"), queries.tokenizer_path())
    model = fit_toxicity(none, none.select("doc_id", F.lit(1).alias("toxic")))
    for out in (with_token_counts(none, queries.tokenizer_path()), without_repeats(none), near_duplicates(none), mix(none),
                with_toxicity(none, model), find_benchmark_text(none, none.select(F.col("doc_id").alias("item_id"), "text"))):
        assert out.count() == 0
    assert with_toxicity(docs, model).where("predicted = 1").count() == 0
