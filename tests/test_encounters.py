"""Close tracks against a walk over every frame and pair."""

from collections import defaultdict

import pytest

import builders as b
from conftest import data_dir
from kerbside.operators.encounters import close_encounters
from kerbside.plans.pipeline import TrackingPipeline


def walked(points):
    """Every pair's longest run of at least five close frames, by comparing all tracks of a frame."""
    frames = defaultdict(list)
    for r in points:
        frames[r.recording_id, r.frame].append(r)
    close = defaultdict(dict)
    for (recording, frame), here in frames.items():
        for p in here:
            for q in here:
                d = (p.cx - q.cx) ** 2 + (p.cy - q.cy) ** 2
                if (p.birth_frame, p.birth_idx) < (q.birth_frame, q.birth_idx) and p.det_idx != q.det_idx and d < 2500:
                    close[recording, p.birth_frame, p.birth_idx, q.birth_frame, q.birth_idx][frame] = d
    for pair, distances in close.items():
        runs = []
        for frame in sorted(distances):
            if frame - 1 not in distances:
                runs.append([])
            runs[-1].append(frame)
        longest = max(runs, key=len)
        if len(longest) >= 5:
            yield (*pair, longest[0], len(longest), min(distances[f] for f in longest))


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_encounters_equal_a_walk(spark, name):
    points = TrackingPipeline.from_dir(spark, data_dir(name)).assembled()
    want = sorted(walked(points.collect()))
    assert sorted(map(tuple, close_encounters(points).collect())) == want and want


def test_runs_cross_segments_and_end_where_tracks_merge(spark):
    """Two cars side by side over a segment's end, and a third that only passes, made up for the test."""
    one, two = b.seg_name(1), b.seg_name(2)
    rows = b.track(1, one, 2997, range(300, 340, 10), x=300) + b.track(1, one, 2997, range(300, 340, 10), x=340, idx=1)
    rows += b.track(1, two, 1, range(340, 370, 10), x=300) + b.track(1, two, 1, range(340, 370, 10), x=345, idx=1)
    rows += b.track(1, one, 2997, range(300, 340, 10), x=600, idx=2)
    p = TrackingPipeline(b.detections(spark, rows), b.segments(spark, [(one, 1, 3000), (two, 1, 3000)]), b.videos(spark, [1]))
    assert list(map(tuple, close_encounters(p.assembled()).collect())) == [(1, 2997, 0, 2997, 1, 2997, 7, 1600)]


def test_points_of_a_stretch_meet_without_a_join(spark):
    points = spark.createDataFrame([], "recording_id long, birth_frame long, birth_idx int, frame long, det_idx int, cx int, cy int")
    assert "Join" not in close_encounters(points)._jdf.queryExecution().executedPlan().toString()
