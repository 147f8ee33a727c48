"""Spelling variants against all pairs of words. All words and texts are made up for the tests."""

import collections
import random
import re

from pyspark.sql import functions as F

from depletion.llm.spelling import count_words, near_words, spelling_forms

LETTERS = "abcdé"


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    k = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[k + (len(a) == len(b)):] == b[k + 1:]


def expected(counts):
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), form[w] and counts[form[w]]))
    return rows


def vocabulary(seed, size):
    rng = random.Random(seed)
    words = {"".join(rng.choice(LETTERS) for _ in range(rng.randint(5, 8))) for _ in range(size)}
    words |= {"common" + "".join(rng.choice(LETTERS) for _ in range(3)) for _ in range(size)}
    return {w: rng.choice([3, 4, 6, 9, 20, 50, 400]) for w in words}


def test_forms_match_all_pairs(spark):
    counts = vocabulary(1, 250)
    rows = spelling_forms(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(rows) == len(counts)
    assert {tuple(r) for r in rows} == expected(counts)


def test_crowded_chunks_lose_no_pair(spark):
    counts = vocabulary(2, 150)
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    want = {frozenset((a, b)) for a in counts for b in counts if one_edit(a, b)}
    got = [frozenset((r.a, r.b)) for r in near_words(words, crowded=20).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_words_are_counted_over_whole_texts(spark):
    rng = random.Random(5)
    parts = ["Straße", "naïve", "CAFÉS", "cafés", "it's", "x×y÷zab", "日本語kanji", "don", "-", "42hello42", "ŁódźŁódź", "l" * 300]
    texts = [None, "", " ", *(" ".join(rng.choice(parts) for _ in range(rng.choice([3, 40, 3000]))) for _ in range(20)),
             "hello " * 500_000]
    want = collections.Counter()
    for t in texts:
        for run in re.findall("[A-Za-zÀ-ÿ]+", t or ""):
            want["".join(c.lower() if c < "\x80" else c for c in run)] += 1
    want = {w: n for w, n in want.items() if len(w) >= 5 and n >= 3}
    docs = spark.createDataFrame([(t, "clash", 1) for t in texts], "text string, word string, n int")
    assert dict(map(tuple, count_words(docs).collect())) == want


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "text string")
    assert count_words(docs).collect() == []
    assert spelling_forms(count_words(docs)).collect() == []
    one = spark.range(1).select(F.lit("single").alias("word"), F.lit(3).alias("n"))
    assert [tuple(r) for r in spelling_forms(one).collect()] == [("single", None, "single", 3, 0, None)]
