"""The bounds of the vector search leave few pairs to score. The vectors are made up for the test."""

import numpy as np

from depletion.llm.vector_search import search_block, survivors


def test_clustered_vectors_leave_few_pairs():
    rng = np.random.default_rng(3)
    x = (rng.normal(size=(20, 64))[rng.integers(0, 20, 3000)] * 40 + rng.normal(size=(3000, 64)) * 5).astype(np.int64)
    q, ids = x[:100], np.arange(3000)
    alive, _ = survivors(q.astype(float), x.astype(float), ids[:100, None] != ids, 20)
    assert alive.mean() < 0.2
    score = q @ x.T
    score[np.arange(100), np.arange(100)] = -10**9
    want = [sorted(zip(-s, ids))[:20] for s in score]
    rows, columns, scores = search_block(ids[:100], q, ids, x, 20)
    assert [(-s, c) for s, c in zip(scores, columns)] == [pair for best in want for pair in best]
    assert (np.bincount(rows) == 20).all()
