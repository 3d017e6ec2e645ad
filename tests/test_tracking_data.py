"""The distributed tracker against the sequential model on whole tables."""

import os

import pandas as pd
import pytest

import sequential_model as sm
from conftest import data_dir
from kerbside.operators import measure as ms
from kerbside.plans.pipeline import TrackingPipeline

KEY = ["recording_id", "birth_frame", "birth_idx"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def case(request, spark):
    base = data_dir(request.param)
    if not os.path.exists(base):
        pytest.skip(f"no {base}")
    det = pd.read_parquet(f"{base}/detections.parquet")
    seg = pd.read_parquet(f"{base}/segments.parquet")
    vid = pd.read_parquet(f"{base}/videos.parquet")
    pts, segs = sm.points(det, seg)
    model = sm.track(pts, segs)
    return TrackingPipeline.from_dir(spark, base), model, sm.summaries(model, vid)


def test_summaries_match_model(case):
    pipeline, _, expected = case
    cols = ["n_points", "n_zone", "vehicle_type", "direction", "speed", "timestamp", "drop_reason",
            "closed", "n_segments"]
    got = pipeline.tracks.select(*KEY, *cols).toPandas()
    m = got.merge(expected, on=KEY, how="outer", suffixes=("_s", "_m"), indicator=True)
    assert (m["_merge"] == "both").all()
    for c in cols:
        a, b = m[c + "_s"], m[c + "_m"]
        assert ((a == b) | (a.isna() & b.isna())).all(), c


def test_assembled_points_match_model(case):
    pipeline, model, _ = case
    rows = []
    for rec, (bf, bi, pts), _closed in model:
        for n, q in enumerate(pts, start=1):
            rows.append((rec, bf, bi, n, q["frame"], q["det_idx"], q["cx"], q["cy"]))
    expected = sorted(rows)
    got = sorted(tuple(r) for r in pipeline.assembled().select(
        *KEY, "point_no", "frame", "det_idx", "cx", "cy").collect())
    assert got == expected


def test_ends_and_open_tracks(case):
    pipeline, model, _ = case
    exp_open = sorted((rec, bf, bi) for rec, (bf, bi, _), closed in model if not closed)
    got_open = sorted(tuple(r) for r in ms.open_tracks(pipeline.tracks).select(*KEY).collect())
    assert got_open == exp_open
    ends = {(r["recording_id"], r["frame"], r["det_idx"]): r["closed"] for r in pipeline.track_ends().collect()}
    for rec, (bf, bi, pts), closed in model:
        last = pts[-1]
        assert ends[(rec, last["frame"], last["det_idx"])] == closed


def test_drop_reasons_sum_to_births(case):
    pipeline, _, expected = case
    got = ms.passage_drop_reasons(pipeline.tracks).groupBy("recording_id").sum("tracks").collect()
    births = expected.groupby("recording_id").size().to_dict()
    assert {r[0]: r[1] for r in got} == births


def test_links_match_brute_force(spark, case):
    pipeline, _, _ = case
    pts = pipeline.points.select("recording_id", "frame", "det_idx", "cx", "cy").toPandas()
    nxt = pts.assign(frame=pts["frame"] - 1)
    pairs = pts.merge(nxt, on=["recording_id", "frame"], suffixes=("", "_n"))
    pairs["d2"] = (pairs["cx_n"] - pairs["cx"]) ** 2 + (pairs["cy_n"] - pairs["cy"]) ** 2
    pairs = pairs[pairs["d2"] < 2500].sort_values(["d2", "det_idx_n"])
    best = pairs.groupby(["recording_id", "frame", "det_idx"], as_index=False).first()
    expected = sorted(zip(best["recording_id"], best["frame"], best["det_idx"], best["det_idx_n"], best["d2"]))
    got = sorted(tuple(r) for r in pipeline.links.collect())
    assert got == expected


def test_passage_ids_unique_and_ordered(case):
    pipeline, _, _ = case
    ids = ms.passage_ids(pipeline.passages, pipeline.tracks).toPandas().sort_values(KEY)
    assert ids["id"].is_unique
    assert ids.groupby("recording_id")["id"].apply(lambda s: s.is_monotonic_increasing).all()


def test_sloped_zone_matches_model(spark, case):
    from dataclasses import replace

    from kerbside.config import DEFAULT_CONFIG
    pipeline, model, _ = case
    cfg = replace(DEFAULT_CONFIG, zone_shape="sloped")
    sloped = TrackingPipeline(pipeline.detections, pipeline.segments, pipeline.videos, cfg)
    got = sorted(tuple(r) for r in ms.zone_points(sloped.tracks, cfg).collect())
    expected = []
    for rec, (bf, bi, pts), closed in model:
        inside = [q for q in pts if 145 * q["cy"] >= 3 * q["cx"] + 60165 and 5183 * q["cy"] <= 71 * q["cx"] + 2792615]
        if closed and len(pts) > 3 and len(inside) >= 2:
            expected.append((rec, bf, bi, len(inside), inside[0]["cx"], inside[0]["cy"],
                             inside[-1]["cx"], inside[-1]["cy"]))
    assert got == sorted(expected)


def test_heading_matches_model(case):
    import numpy as np
    pipeline, model, _ = case
    got = {(r[0], r[1], r[2]): r[3] for r in ms.track_heading(pipeline.tracks).collect()}
    for rec, (bf, bi, pts), closed in model:
        if closed:
            h, t = pts[0], pts[-1]
            assert got[(rec, bf, bi)] == float(np.arctan2(h["cy"] - t["cy"], h["cx"] - t["cx"]))
