"""Hard negatives against a comparison of all rows."""

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from kerbside.llm import hard_negatives as hn


def plain_negatives(rows, positives, negatives, scale=256):
    """All (anchor, positive, rank, negative, positive score, negative score); anchors are ids divisible by 10."""
    usable = [(i, l, [int(np.floor(float(x) * scale)) for x in v]) for i, v, l in rows
              if None not in (i, l, v) and all(x is not None and np.isfinite(x) for x in v)]
    found = []
    for n, (anchor, label, v) in enumerate(usable):
        if anchor % 10:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), i, l) for m, (i, l, w) in enumerate(usable) if m != n and len(w) == len(v))
        for s, positive, _ in [r for r in scored if r[2] == label][:positives]:
            far = [(i, -t) for t, i, l in scored if l != label and 30 * -s <= 100 * -t <= 90 * -s][:negatives]
            found += [(anchor, positive, rank, i, -s, t) for rank, (i, t) in enumerate(far, 1)]
    return sorted(found)


def check(spark, rows):
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, label int, rank int").repartition(4)
    got = hn.mine_hard_negatives(table, F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    expected = plain_negatives(rows, 3, 4)
    assert sorted(map(tuple, got.collect())) == expected
    return expected


def test_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hn, "BUCKET", 64)
    random = np.random.default_rng(2)
    rows = [(i, (random.normal(size=4) * random.choice([0.1, 1, 3])).tolist(), int(random.integers(4))) for i in range(500)]
    rows += [(500 + i, [0.5, 0.5, -0.5, 0.5], i % 2) for i in range(150)]  # many copies, so ties
    rows += [(None, [1.0] * 4, 1), (660, None, 1), (670, [1.0] * 4, None), (680, [1.0, None, 1.0, 1.0], 1), (690, [float("nan")] * 4, 2),
             (700, [0.0] * 4, 1), (710, [1.0, 1.0], 1), (711, [1.0, 0.9], 1), (712, [0.5, 0.4], 2), (720, [], 1)]
    assert len(check(spark, rows)) > 300


def test_empty_table(spark):
    assert check(spark, []) == []
    assert check(spark, [(10, [1.0], 1)]) == []


def test_ranges_leave_few_rows_to_score():
    """Sparse vectors: the ranges of the largest coordinates exclude most of a bucket, and nothing that counts."""
    random = np.random.default_rng(4)
    vectors = np.zeros((2000, 40), np.int64)
    vectors[np.arange(2000), random.integers(0, 40, 2000)] = 256
    vectors += random.integers(-20, 20, vectors.shape)
    orders = np.argsort(vectors, axis=0, kind="stable").T
    lengths = np.linalg.norm(vectors, axis=1)
    queries = pd.DataFrame({"query": range(5), "row": range(5), "label": 0, "low": 50000.0, "high": np.inf, "vector": [v.astype("<i4").tobytes() for v in vectors[:5]]})
    found = hn.Search(queries, 10, True).scores(np.arange(5), vectors, orders, lengths.min(), lengths.max())
    exact = vectors[:5] @ vectors.T
    assert np.isneginf(found).mean() > 0.8
    assert (found[exact >= 50000] == exact[exact >= 50000]).all() and (exact >= 50000).sum() > 100
