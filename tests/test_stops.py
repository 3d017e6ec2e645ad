"""Standing vehicles against a walk from every point."""

import datetime as dt
from dataclasses import replace

import pytest

import builders as b
from conftest import data_dir
from kerbside.config import DEFAULT_CONFIG
from kerbside.operators import stops
from kerbside.plans.pipeline import TrackingPipeline


def walked(p):
    """The longest stand of each vehicle, by following the next points one at a time."""
    at = {(r.recording_id, r.frame, r.det_idx): (r.cx, r.cy) for r in p.points.collect()}
    after = {(r.recording_id, r.frame, r.det_idx): (r.recording_id, r.frame + 1, r.next_det_idx) for r in p.links.collect()}
    births = {}
    tracks = p.tracks.collect()
    for t in tracks:
        births.setdefault((t.recording_id, t.birth_frame), []).append(t)
    for t in tracks:
        for frame in range(t.tail_frame + 2, t.tail_frame + 7):
            near = [((n.head_cx - t.tail_cx) ** 2 + (n.head_cy - t.tail_cy) ** 2, n.birth_idx) for n in births.get((t.recording_id, frame), ())]
            near = [n for n in near if n[0] < 2500]
            if near:
                after[t.recording_id, t.tail_frame, t.tail_idx] = (t.recording_id, frame, min(near)[1])
                break
    final = {}
    for point in sorted(at, key=lambda q: -q[1]):
        final[point] = final[after[point]] if point in after else point
    best = {}
    for point, (cx, cy) in at.items():
        xs, ys, end = [cx, cx], [cy, cy], point
        while end in after:
            x, y = at[after[end]]
            xs, ys = [min(xs[0], x), max(xs[1], x)], [min(ys[0], y), max(ys[1], y)]
            if xs[1] - xs[0] > 20 or ys[1] - ys[0] > 20:
                break
            end = after[end]
        if end[1] - point[1] >= 250:
            best[final[point]] = min(best.get(final[point], (0,)), (point[1] - end[1], point[1], point[2], cx, cy, end[1]))
    starts = {v.recording_id: v.recording_start for v in p.videos.collect()}
    for (recording, _, _), (_, frame, idx, cx, cy, end) in best.items():
        start = starts.get(recording)
        yield recording, frame, idx, end, (end - frame) / 25, cx, cy, start and start + dt.timedelta(seconds=frame // 25)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_stands_equal_a_walk(spark, name):
    p = TrackingPipeline.from_dir(spark, data_dir(name))
    assert found(p) == sorted(walked(p))


def found(p):
    return sorted(map(tuple, stops.stopped_vehicles(p.boxes, p.stitched.paths, p.tracks, p.videos, p.cfg).collect()))


def test_stands_cross_segments_and_missed_frames(spark):
    """Cars made up for the test: one stands over a segment's end and is missed twice, one creeps, one stands a frame too short."""
    one, two = b.seg_name(1), b.seg_name(2)
    rows = [(1, one, f, 0, 2, 300 + f % 3, 400) for f in range(2800, 3001) if f not in (2900, 2901)]
    rows += [(1, two, f, 0, 2, 300, 420) for f in range(1, 101)] + [(1, two, 101 + i, 0, 2, 300, 441 + 20 * i) for i in range(5)]
    rows += [(1, one, 1 + f, 1, 7, 800, 100 + f // 10) for f in range(600)]
    rows += [(1, one, 1000 + f, 2, 2, 600, 100) for f in range(250)]
    p = TrackingPipeline(b.detections(spark, rows), b.segments(spark, [(one, 1, 3000), (two, 1, 3000)]), b.videos(spark, [1]))
    at = lambda frame: b.START + dt.timedelta(seconds=frame // 25)
    assert found(p) == sorted(walked(p)) == [(1, 2800, 0, 3100, 12.0, 301, 400, at(2800))]


def test_stands_through_whole_segments(spark):
    """Cars made up for the test: one shifts a little in each of five short segments, another leaves its place in the fourth."""
    cfg = replace(DEFAULT_CONFIG, outer_segment_s=50, inner_segment_s=12)
    parts = [(b.seg_name(i + 1, 5), frames) for i, frames in enumerate([300, 300, 300, 300, 50])]
    rows = [(1, name, f, 0, 2, 300 + 5 * i + f // 150, 400 + f % 2) for i, (name, frames) in enumerate(parts) for f in range(1, frames + 1) if f % 70]
    rows += [(1, name, f, 1, 7, 700, 200 + (f // 5 if i == 3 else 0)) for i, (name, _) in enumerate(parts[:4]) for f in range(1 if i else 250, 301)]
    p = TrackingPipeline(b.detections(spark, rows), b.segments(spark, [(name, 1, frames) for name, frames in parts]), b.videos(spark, [1]), cfg)
    stands = found(p)
    assert stands == sorted(walked(p)) and [s[3] - s[1] > 600 for s in stands] == [True, True]


def test_only_few_points_are_kept_of_a_stretch(spark):
    """Joins between stretches see a few rows for each vehicle, not one for each point."""
    rows = [(1, b.seg_name(1), f, 0, 2, 300 + f % 3, 400) for f in range(1, 3001)]
    p = TrackingPipeline(b.detections(spark, rows), b.segments(spark, [(b.seg_name(1), 1, 3000)]), b.videos(spark, [1]))
    assert stops.stands_by_stretch(p.boxes).count() < 50


def test_no_points_no_stands(spark):
    p = TrackingPipeline(b.detections(spark, []), b.segments(spark, [(b.seg_name(1), 1, 3000)]), b.videos(spark, [1]))
    assert found(p) == []
