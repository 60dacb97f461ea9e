"""Hard negatives against a sort over all vectors, and packed products against plain ones."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from starboard.llm import hard_negatives


def expected(rows, every=10):
    """All rows of the result, from the definition."""
    held = {k: (label, [int(np.floor(256 * x)) for x in v]) for k, label, v, *_ in rows}
    out = set()
    for a in held:
        if a % every:
            continue
        score = {k: sum(x * y for x, y in zip(held[a][1], v)) for k, (_, v) in held.items() if k != a}
        order = sorted(score, key=lambda k: (-score[k], k))
        for positive in [k for k in order if held[k][0] == held[a][0]][:5]:
            ps = score[positive]
            fit = [k for k in order if held[k][0] != held[a][0] and 50 * ps <= 100 * score[k] <= 95 * ps]
            out.update((a, positive, r + 1, k, ps, score[k]) for r, k in enumerate(fit[:3]))
    return out


def test_mined_rows_equal_a_full_sort(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS", 7)
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 50)
    draw = np.random.default_rng(1)
    rows = [(k, int(draw.integers(0, 3)), [float(x) for x in draw.normal(size=6).round(1)], 1) for k in range(300)]
    rows += [(k, k % 2, [0.5, 0.5, -0.25, 0.0, 0.0, 0.0], 1) for k in range(300, 420)]  # many ties
    rows += [(500, 1, [1.0, 0.5], 1), (510, 0, [0.0] * 6, 1)]
    nan, inf = float("nan"), float("inf")
    odd = [(600, None, [1.0] * 6, 1), (610, 1, None, 1), (620, 1, [1.0, None], 1), (630, 1, [nan] * 6, 1), (640, 1, [-inf] * 6, 1)]
    vectors = spark.createDataFrame(rows + odd + rows[:30], "vec_id long, label int, embedding array<double>, score int")
    got = [tuple(r) for r in hard_negatives.mine_hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(rows)
    assert hard_negatives.mine_hard_negatives(vectors.limit(0), F.lit(True)).count() == 0


def test_packed_products_are_exact_at_every_size():
    draw = np.random.default_rng(2)
    for largest in (0, 1, 200, 10**6, 2**30, 2**40):
        a, b = (draw.integers(-largest, largest + 1, (n, 9)) for n in (4, 23))
        want = [[max(1 - 2**63, min(2**63 - 1, sum(int(x) * int(y) for x, y in zip(p, q)))) for q in b] for p in a]
        assert hard_negatives.packed_scores(a, b).tolist() == want
