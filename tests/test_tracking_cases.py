"""Hand-worked tracking cases: one rule per test on a few detections."""

import datetime as dt

import pytest

from builders import START, detections, seg_name, segments, track, videos
from kerbside.operators import measure, tracking
from kerbside.plans.pipeline import TrackingPipeline

S1 = seg_name(1)


def run(spark, det_rows, seg_rows=None, recs=(1,)):
    seg_rows = seg_rows or [(S1, 1, 3000)]
    return TrackingPipeline(detections(spark, det_rows), segments(spark, seg_rows), videos(spark, list(recs)))


def summaries(p):
    rows = p.tracks.orderBy("birth_frame", "birth_idx").collect()
    return [r.asDict() for r in rows]


def test_inbound_speed(spark):
    [t] = summaries(run(spark, track(1, S1, 1, [430, 440, 450, 460])))
    assert (t["direction"], t["speed"], t["closed"], t["drop_reason"]) == ("inbound", 60.7, True, None)


def test_outbound_speed(spark):
    [t] = summaries(run(spark, track(1, S1, 1, [460, 450, 440, 430])))
    assert (t["direction"], t["speed"]) == ("outbound", 121.5)


def test_rounding_half_even_on_binary_double(spark):
    [t] = summaries(run(spark, track(1, S1, 1, [525, 517, 508, 500])))
    assert (t["direction"], t["speed"]) == ("outbound", 101.2)


def test_stationary_is_outbound_zero(spark):
    [t] = summaries(run(spark, track(1, S1, 1, [500] * 4)))
    assert (t["direction"], t["speed"]) == ("outbound", 0.0)


def test_three_points_too_short(spark):
    [t] = summaries(run(spark, track(1, S1, 1, [430, 440, 450])))
    assert t["drop_reason"] == "too_short"
    assert run(spark, track(1, S1, 1, [430, 440, 450])).passages.count() == 0


@pytest.mark.parametrize("ys", [[400, 410, 420, 430], [540, 550, 560, 570]])
def test_zone_edges_inclusive(spark, ys):
    [t] = summaries(run(spark, track(1, S1, 1, ys)))
    assert (t["n_zone"], t["direction"], t["speed"]) == (2, "inbound", 40.5)


def test_one_zone_point_no_passage(spark):
    [t] = summaries(run(spark, track(1, S1, 1, [399, 409, 419, 429])))
    assert (t["n_zone"], t["drop_reason"]) == (1, "outside_zone")


def test_vehicle_type_from_first_detection(spark):
    rows = [(1, S1, 1 + i, 0, cid, 300, y) for i, (cid, y) in enumerate(zip([7, 2, 2, 2], [430, 440, 450, 460]))]
    [t] = summaries(run(spark, rows))
    assert t["vehicle_type"] == "truck"


def test_distance_exactly_radius_does_not_link(spark):
    p = run(spark, [(1, S1, 1, 0, 2, 100, 100), (1, S1, 2, 0, 2, 130, 140)])
    assert p.links.count() == 0
    p = run(spark, [(1, S1, 1, 0, 2, 100, 100), (1, S1, 2, 0, 2, 129, 140)])
    assert p.links.count() == 1


def test_tie_goes_to_lower_index(spark):
    p = run(spark, [(1, S1, 1, 0, 2, 100, 100), (1, S1, 2, 0, 2, 110, 100), (1, S1, 2, 1, 2, 90, 100)])
    [link] = p.links.collect()
    assert link["next_det_idx"] == 0
    births = sorted((r["head_frame"], r["head_idx"]) for r in p.births.collect())
    assert births == [(1, 0), (2, 1)]


def test_missed_frame_splits_track(spark):
    rows = [(1, S1, f, 0, 2, 300, 430) for f in (1, 2, 4, 5)]
    ts = summaries(run(spark, rows))
    assert [t["n_points"] for t in ts] == [2, 2]
    assert all(t["closed"] for t in ts)


def test_merge_gives_two_tracks(spark):
    rows = [(1, S1, 1, 0, 2, 290, 430), (1, S1, 1, 1, 2, 310, 430)] + track(1, S1, 2, [440, 450, 460])
    p = run(spark, rows)
    ts = summaries(p)
    assert [(t["n_points"], t["speed"]) for t in ts] == [(4, 64.0), (4, 64.0)]
    pts = p.assembled().orderBy("birth_idx", "point_no").collect()
    assert len(pts) == 8
    assert [r["point_no"] for r in pts] == [1, 2, 3, 4] * 2


def test_track_stitched_across_segments(spark):
    s1, s2 = seg_name(1), seg_name(2)
    rows = track(1, s1, 2999, [430, 440]) + track(1, s2, 1, [450, 460])
    p = run(spark, rows, [(s1, 1, 3000), (s2, 1, 3000)])
    [t] = summaries(p)
    assert (t["n_points"], t["n_segments"], t["closed"]) == (4, 2, True)
    pts = p.assembled().orderBy("point_no").collect()
    assert [r["frame"] for r in pts] == [2999, 3000, 3001, 3002]


def test_no_link_across_missing_segment(spark):
    s1, s3 = seg_name(1), seg_name(3)
    rows = track(1, s1, 2999, [430, 440]) + track(1, s3, 1, [450, 460])
    ts = summaries(run(spark, rows, [(s1, 1, 3000), (s3, 1, 3000)]))
    assert [(t["n_points"], t["closed"]) for t in ts] == [(2, False), (2, True)]


def test_track_open_at_end_of_input(spark):
    p = run(spark, track(1, S1, 2997, [430, 440, 450, 460]))
    [t] = summaries(p)
    assert t["closed"] is False
    assert p.passages.count() == 0


@pytest.mark.parametrize("frame,seconds", [(24, 0), (25, 1)])
def test_entry_time(spark, frame, seconds):
    s2 = seg_name(2)
    [t] = summaries(run(spark, track(1, s2, frame, [430, 440, 450, 460]), [(s2, 1, 3000)]))
    assert t["timestamp"] == START + dt.timedelta(seconds=120 + seconds)


def test_low_score_box_is_dropped(spark):
    rows = track(1, S1, 1, [430, 440]) + [(1, S1, 3, 0, 2, 300, 450, 0.4)] + track(1, S1, 4, [460])
    ts = summaries(run(spark, rows))
    assert [t["n_points"] for t in ts] == [2, 1]


def test_no_videos_row_gives_null_time(spark):
    [t] = summaries(run(spark, track(1, S1, 1, [430, 440, 450, 460]), recs=(2,)))
    assert t["timestamp"] is None


def test_track_ids_count_every_birth(spark):
    s1, s2 = seg_name(1), seg_name(2)
    rows = (track(1, s1, 1, [430, 440]) + track(1, s1, 10, [430], idx=0)
            + track(1, s2, 5, [430, 440, 450, 460]))
    p = run(spark, rows, [(s1, 1, 3000), (s2, 1, 3000)])
    from kerbside.operators.measure import track_ids
    ids = sorted((r["birth_frame"], r["track_id"]) for r in track_ids(p.births).collect())
    assert ids == [(1, 0), (10, 1), (3005, 2)]


def test_per_segment_mode_cuts_at_boundaries(spark):
    s1, s2 = seg_name(1), seg_name(2)
    rows = track(1, s1, 2995, [430, 440, 450, 460, 470, 480]) + track(1, s2, 1, [490, 500, 510, 520, 530])
    p = run(spark, rows, [(s1, 1, 3000), (s2, 1, 3000)])
    from kerbside.operators.measure import per_segment_passages
    got = per_segment_passages(p.fragments, p.videos).collect()
    assert [r["segment_name"] for r in got] == [s2]
    assert p.passages.count() == 1


def test_expanding_tracks_adds_one_scan_per_round(spark):
    key = "recording_id long, head_frame long, head_idx int"
    table = lambda more: spark.createDataFrame([], f"{key}, {more}")
    points = table("local_no int, segment_name string, frame long, det_idx int, cx double, cy double")
    jump = table("jump_frame long, jump_idx int")
    leaves = []
    for rounds in (1, 3, 5):
        stitched = tracking.Stitched(table("n_points int, n_segments int"), [jump] * rounds)
        tracks = tracking.expand_tracks(table("class_id int"), stitched, points)
        leaves.append(tracks._jdf.queryExecution().analyzed().collectLeaves().size())
    assert leaves[1] - leaves[0] == leaves[2] - leaves[1] == 2


def test_boxes_move_to_their_stretch_once(spark):
    p = run(spark, track(1, S1, 1, [430, 440, 450, 460]))
    plan = tracking.segment_fragments(p.boxes)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning(recording_id") == 1


def test_files_with_the_same_frames_are_tracked_together(spark):
    """Two files of one place in the recording, made up for the test, each with every other frame of a car."""
    other = seg_name(1, base="copy")
    rows = [(1, (S1, other)[i % 2], 1 + i, 0, 2, 300, 430 + 10 * i) for i in range(6)]
    [t] = summaries(run(spark, rows, [(S1, 1, 3000), (other, 1, 3000)]))
    assert (t["n_points"], t["n_zone"], t["closed"]) == (6, 6, True)


def test_boxes_stay_in_place_to_meet_their_segments(spark, capsys):
    """A catalogue of segments is sent to the boxes even if tables of its size are not broadcast on their own."""
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        run(spark, track(1, S1, 1, [430, 440])).boxes.explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_paths_stay_in_place_to_meet_their_start_time(spark, capsys, monkeypatch):
    p = run(spark, track(1, S1, 5, range(400, 500, 9)))
    fragments = p.fragments
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = measure.per_segment_passages(fragments, p.videos)
        capsys.readouterr()
        found.explain()
        assert "Exchange hashpartitioning" not in capsys.readouterr().out
        few = found.collect()
        monkeypatch.setattr(measure, "SENT_RECORDINGS", 0)
        assert len(few) == 1 and few == measure.per_segment_passages(fragments, p.videos).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
