"""Small hand-built inputs for the tracking tests.

Boxes are 2 x 2 pixels, so a box at (x, y) has its centre at (x + 1, y + 1).
"""

from __future__ import annotations

import datetime as dt

from kerbside import schemas

START = dt.datetime(2024, 3, 1, 8, 0, 0)


def seg_name(inner: int, count: int = 3, base: str = "cam") -> str:
    return f"{base}-1-of-1-{inner}-of-{count}.mp4"


def detections(spark, rows):
    """rows: (recording_id, segment_name, frame_no, det_idx, class_id, cx, cy[, score])."""
    out = []
    for r in rows:
        rec, seg, fno, idx, cid, cx, cy = r[:7]
        score = r[7] if len(r) > 7 else 0.9
        out.append((rec, seg, fno, idx, cid, float(score), cx - 1, cy - 1, 2, 2))
    return spark.createDataFrame(out, schemas.DETECTIONS)


def segments(spark, rows):
    """rows: (segment_name, recording_id, n_frames)."""
    return spark.createDataFrame(
        [(name, rec, n, 1000, START) for name, rec, n in rows], schemas.SEGMENTS)


def videos(spark, recs):
    return spark.createDataFrame(
        [(rec, "cam.mp4", 1000.0, START, 1000, START) for rec in recs], schemas.VIDEOS)


def track(rec, seg, first_frame, ys, x=300, cid=2, idx=0):
    """Detections of one object in consecutive frames starting at first_frame."""
    return [(rec, seg, first_frame + i, idx, cid, x, y) for i, y in enumerate(ys)]
