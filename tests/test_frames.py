"""Frame numbering, pre-processing, detection plumbing, suppression, quarantine."""

import numpy as np

from kerbside import schemas
from kerbside.operators.detections import suppress_overlaps


def frame_rows(spark, rows):
    return spark.createDataFrame(rows, schemas.FRAMES)


def test_suppression_keeps_first_and_third(spark):
    rows = [(1, "s", 1, i, 2, score, x, 0, 10, 10) for i, (score, x) in enumerate([(0.9, 0), (0.8, 3), (0.7, 6)])]
    kept = suppress_overlaps(spark.createDataFrame(rows, schemas.DETECTIONS)).collect()
    assert sorted(r["det_idx"] for r in kept) == [0, 2]


def test_suppression_against_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = []
    for f in range(30):
        for i in range(8):
            rows.append((1, "s", f, i, int(rng.integers(2, 4)), float(round(rng.uniform(0.5, 1.0), 2)),
                         int(rng.integers(0, 60)), int(rng.integers(0, 60)), int(rng.integers(4, 30)),
                         int(rng.integers(4, 30))))
    got = sorted((r["frame_no"], r["det_idx"]) for r in
                 suppress_overlaps(spark.createDataFrame(rows, schemas.DETECTIONS)).collect())

    def iou(a, b):
        iw = max(0, min(a[6] + a[8], b[6] + b[8]) - max(a[6], b[6]))
        ih = max(0, min(a[7] + a[9], b[7] + b[9]) - max(a[7], b[7]))
        inter = iw * ih
        return inter / (a[8] * a[9] + b[8] * b[9] - inter)

    expected = []
    groups = {}
    for r in rows:
        groups.setdefault((r[2], r[4]), []).append(r)
    for boxes in groups.values():
        kept = []
        for b in sorted(boxes, key=lambda r: (-r[5], r[3])):
            if all(iou(k, b) <= 0.4 for k in kept):
                kept.append(b)
        expected += [(k[2], k[3]) for k in kept]
    assert got == sorted(expected)
