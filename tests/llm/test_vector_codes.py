"""Vector codes against a plain computation over all codebook entries. The vectors are made up for the tests."""

import math
import random

import numpy as np

from depletion.llm.vector_codes import Codebook, fit_codebooks, usable_vectors, with_codes


def nearest(part, book):
    return min((sum((a - b) ** 2 for a, b in zip(part, entry)), i) for i, entry in enumerate(book))


def expected(vectors, parts, entries, rounds):
    """Codes and errors of (id, vector) rows, in plain Python."""
    kept = sorted((i, [math.floor(4096 * x) for x in v]) for i, v in vectors)
    width = len(kept[0][1]) // parts
    cut = {i: [v[k * width:(k + 1) * width] for k in range(parts)] for i, v in kept}
    books = [[cut[i][k] for i, _ in kept[:entries]] for k in range(parts)]
    for _ in range(rounds):
        for k in range(parts):
            groups = {}
            for rows in cut.values():
                groups.setdefault(nearest(rows[k], books[k])[1], []).append(rows[k])
            books[k] = [[sum(c) // len(groups[e]) for c in zip(*groups[e])] if e in groups else entry
                        for e, entry in enumerate(books[k])]
    found = {i: [nearest(rows[k], books[k]) for k in range(parts)] for i, rows in cut.items()}
    return books, {i: ("".join(f"{e:02x}" for _, e in f), sum(d for d, _ in f)) for i, f in found.items()}


def test_codes_match_a_plain_computation(spark):
    rng = random.Random(1)
    rows = [(i, [rng.gauss(i % 5, 0.2) for _ in range(12)]) for i in range(300)] + [(900, [0.0] * 12), (901, [0.0] * 12)]
    odd = [(-1, None), (-2, [None] + [1.0] * 11), (-3, [float("nan")] * 12), (-4, [float("inf")] * 12)]
    rng.shuffle(rows)
    df = spark.createDataFrame([(i, v, "clash", 7) for i, v in rows + odd + [(950, [1.0] * 4)]],
                               "vec_id long, embedding array<double>, code string, error int").repartition(5)
    vectors = usable_vectors(df)
    books = fit_codebooks(vectors, parts=4, entries=16, rounds=3)
    want_books, want = expected(rows, 4, 16, 3)
    assert [b.entries.tolist() for b in books] == want_books
    assert {r.vec_id: (r.code, r.error) for r in with_codes(vectors, books).collect()} == want


def test_slices_leave_few_candidates_and_always_the_nearest():
    rng = np.random.default_rng(2)
    centres = rng.integers(-4000, 4000, (64, 8))
    x = centres[rng.integers(0, 64, 5000)] + rng.integers(-200, 200, (5000, 8))
    book = Codebook(centres)
    distance = ((x[:, None] - centres) ** 2).sum(axis=2)
    code, error = book.nearest(x)
    assert (code == distance.argmin(axis=1)).all() and (error == distance.min(axis=1)).all()
    assert np.bitwise_count(book.candidates(x)).mean() < 32


def test_few_or_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    none = usable_vectors(spark.createDataFrame([(1, None)], schema))
    assert fit_codebooks(none) == [] and with_codes(none, []).collect() == []
    two = usable_vectors(spark.createDataFrame([(1, [1e30] * 8), (1, [0.5] * 8), (2, [0.5] * 8)], schema))
    rows = with_codes(two, fit_codebooks(two)).collect()
    assert sorted(r.error for r in rows) == [0, 0, 0]
