"""Vehicles counted once, against a walk from end to end."""

import datetime as dt
import os
import random
from collections import Counter

import pytest

from conftest import data_dir
from kerbside.operators.vehicles import BLOCK_FRAMES, by_block, distinct_vehicles, running_counts, vehicles_in_view
from kerbside.plans.pipeline import TrackingPipeline


def grouped(tracks):
    """Each track with the last point of its vehicle, by that point."""
    births = {}
    for t in tracks:
        births.setdefault((t.recording_id, t.birth_frame), []).append(t)

    def following(t):
        for frame in range(t.tail_frame + 2, t.tail_frame + 7):
            near = [((b.head_cx - t.tail_cx) ** 2 + (b.head_cy - t.tail_cy) ** 2, b.birth_idx, b) for b in births.get((t.recording_id, frame), ())]
            near = [n for n in near if n[0] < 2500]
            if near:
                return min(near, key=lambda n: n[:2])[2]
        return None

    vehicles = {}
    for t in tracks:
        last = t
        while (after := following(last)) is not None:
            last = after
        vehicles.setdefault((t.recording_id, last.tail_frame, last.tail_idx), []).append((t, last.tail_cy))
    return vehicles


def walked(tracks):
    for (recording, _, _), members in grouped(tracks).items():
        passages = sum(t.closed and t.drop_reason is None for t, _ in members)
        first, last_cy = min(members, key=lambda m: (m[0].birth_frame, m[0].birth_idx))
        if passages:
            yield (recording, first.birth_frame, first.birth_idx, "inbound" if first.head_cy < last_cy else "outbound", len(members), passages)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_vehicles_equal_a_walk(spark, name):
    if not os.path.exists(data_dir(name)):
        pytest.skip(name)
    tracks = TrackingPipeline.from_dir(spark, data_dir(name)).tracks
    want = sorted(walked(tracks.collect()))
    assert sorted(map(tuple, distinct_vehicles(tracks).collect())) == want and want


def tracks_at_borders(spark):
    """Tracks made up for the test: many end and go on around the borders of blocks, merge, or last for blocks."""
    draw = random.Random(3)
    births = [(r, f, i) for r in (1, 2) for f in sorted({draw.choice([1, *(k * BLOCK_FRAMES - 10 for k in (1, 2, 3))]) + draw.randrange(25) for _ in range(60)}) for i in range(2)]
    tracks = []
    for r, f, i in births:
        tail = f + draw.choice([0, 2, 5, BLOCK_FRAMES - 5, 2 * BLOCK_FRAMES])
        tracks.append((r, f, i, draw.randrange(60), draw.randrange(60), tail, draw.randrange(2), tail % 50, tail % 40, draw.randrange(1, 9), draw.random() < 0.8,
                       draw.choice([None, "too_short"])))
    return spark.createDataFrame(tracks, "recording_id long, birth_frame long, birth_idx int, head_cx int, head_cy int, tail_frame long, tail_idx int, "
                                           "tail_cx int, tail_cy int, n_points int, closed boolean, drop_reason string")


def test_vehicles_across_blocks_equal_a_walk(spark):
    made = tracks_at_borders(spark)
    want = sorted(walked(made.collect()))
    assert sorted(map(tuple, distinct_vehicles(made).collect())) == want and max(w[4] for w in want) > 5
    # a track moves once, but for those born within a few frames of a border or lasting into another block
    inside = made.where(f"birth_frame % {BLOCK_FRAMES} > 6 and floor(birth_frame / {BLOCK_FRAMES}) = floor(tail_frame / {BLOCK_FRAMES})")
    assert by_block(inside).count() == inside.count() > 0


def peaks(spans):
    """Most spans over one frame, the first such frame and their number, by recording, counted frame by frame."""
    counts = {}
    for recording, first, last in spans:
        counts.setdefault(recording, Counter()).update(range(first, last + 1))
    return {r: (most, min(f for f in c if c[f] == most), sum(n == most for n in c.values())) for r, c in counts.items() for most in [max(c.values())]}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_vehicles_in_view_equal_a_count_by_frame(spark, name):
    p = TrackingPipeline.from_dir(spark, data_dir(name))
    starts = {v.recording_id: v.recording_start for v in p.videos.collect()}
    spans = [(r, min(t.birth_frame for t, _ in members), last) for (r, last, _), members in grouped(p.tracks.collect()).items()
             if max(t.n_points for t, _ in members) > 3]
    want = sorted((r, n, first, frames, starts[r] + dt.timedelta(seconds=first // 25) if starts.get(r) else None) for r, (n, first, frames) in peaks(spans).items())
    assert sorted(map(tuple, vehicles_in_view(p.tracks, p.videos).collect())) == want and want


def test_vehicles_in_view_across_blocks(spark):
    made = tracks_at_borders(spark)
    spans = [(r, min(t.birth_frame for t, _ in members), last) for (r, last, _), members in grouped(made.collect()).items() if max(t.n_points for t, _ in members) > 3]
    videos = spark.createDataFrame([], "recording_id long, recording_start timestamp_ntz")
    want = sorted((r, n, first, frames, None) for r, (n, first, frames) in peaks(spans).items())
    assert sorted(map(tuple, vehicles_in_view(made, videos).collect())) == want and len(want) == 2


def test_counts_run_on_across_blocks(spark):
    """Spans made up for the test: over several blocks of frames, side by side, and one that covers whole blocks."""
    draw = random.Random(1)
    spans = [(r, a, a + draw.choice([0, 5, 4000, 9000])) for r in (1, 2) for a in (draw.randrange(1, 12000) for _ in range(40))] + [(3, 1, 2999), (3, 3000, 3001)]
    rows = running_counts(spark.createDataFrame(spans, "recording_id long, first long, last long")).collect()
    for recording, (most, first, frames) in peaks(spans).items():
        mine = [r for r in rows if r.recording_id == recording]
        assert max(r.vehicles for r in mine) == most
        assert min(r.frame for r in mine if r.vehicles == most) == first
        assert sum(r.frames for r in mine if r.vehicles == most) == frames
