"""Upload rules, cut plans and the segment catalogue."""

import datetime as dt
import os

import duckdb
import pytest

from conftest import data_dir
from kerbside import schemas
from kerbside.operators import segments as sg
from kerbside.sources.tables import read_segments, read_videos

T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def videos(spark, rows):
    return spark.createDataFrame([(i, name, dur, T0, 1, T0) for i, (name, dur) in enumerate(rows)],
                                 schemas.VIDEOS)


def test_segment_counts_by_duration(spark):
    durations = [0.9, 119.9, 120.9, 121.0, 240.9, 500.0]
    v = videos(spark, [(f"v{i}.mp4", d) for i, d in enumerate(durations)])
    counts = {r[0]: r[1] for r in sg.plan_segments(v).groupBy("recording_id").count().collect()}
    assert [counts.get(i, 0) for i in range(len(durations))] == [0, 1, 1, 2, 2, 5]


def test_full_piece_gives_four_and_a_fifth(spark):
    plan = sg.plan_nested_segments(videos(spark, [("road.mp4", 500.0)])).orderBy("inner_no").collect()
    assert [r["length_s"] for r in plan] == [120, 120, 120, 120, 20]
    assert plan[1]["segment_name"] == "road-1-of-1-2-of-5.mp4"


def test_names_round_trip(spark):
    # 1190 s: pieces of 500, 500 and 190 s, cut into 5, 5 and 2 segments.
    plan = sg.plan_nested_segments(videos(spark, [("a-b 1.mp4", 1190.95)]))
    back = (sg.segment_positions(plan.select("segment_name"))
            .withColumnRenamed("outer_no", "o2").withColumnRenamed("inner_no", "i2")
            .drop("outer_count", "inner_count"))
    joined = plan.join(back, "segment_name").collect()
    assert len(joined) == 12
    assert all(r["has_position"] and (r["outer_no"], r["inner_no"]) == (r["o2"], r["i2"]) for r in joined)


def test_upload_and_folder_rules(spark):
    v = videos(spark, [(None, 10.0), ("a.MP4", 10.0), ("a.mp4 ", 10.0), ("a.avi", 10.0), ("a.mp4", 10.0)])
    got = [(r["status"], r["folder_ok"]) for r in sg.admit_videos(v).orderBy("recording_id").collect()]
    assert got == [("missing_file", False), ("not_mp4", True), ("not_mp4", False), ("not_mp4", True),
                   ("accepted", True)]


@pytest.mark.parametrize("name,clock", [("t-2-of-5-2-of-5.mp4", "00:10:20"), ("t-4-of-5-1-of-5.mp4", "00:25:00"),
                                        ("t-7-of-7-1-of-5.mp4", "00:50:00")])
def test_segment_start_times(spark, name, clock):
    segs = spark.createDataFrame([(name, 0, 3000, 1, T0)], schemas.SEGMENTS)
    [r] = sg.segment_start_times(segs, videos(spark, [("t.mp4", 10.0)])).collect()
    assert r["segment_start"].strftime("%H:%M:%S") == clock


def test_single_pair_has_no_position(spark):
    segs = spark.createDataFrame([("t-1-of-3.mp4", 0, 3000, 1, T0)], schemas.SEGMENTS)
    [r] = sg.segment_positions(segs).collect()
    assert (r["has_position"], r["outer_no"]) == (False, None)


def test_upsert_tie_rules(spark):
    later = T0 + dt.timedelta(hours=1)
    segs = spark.createDataFrame([
        ("a", 1, 100, 10, T0), ("a", 1, 200, 10, later),       # later arrival wins
        ("b", 1, 100, 10, T0), ("b", 1, 200, 20, T0),          # same time: larger file wins
        ("c", 1, None, 10, T0), ("c", 1, 300, 10, T0),         # then a readable one
        ("d", 1, 5, 10, later), ("d", 1, 9, 10, T0),           # an older late arrival loses
    ], schemas.SEGMENTS)
    got = {r["segment_name"]: r["n_frames"] for r in sg.upsert_segments(segs).collect()}
    assert got == {"a": 200, "b": 200, "c": 300, "d": 5}


PAIRS = [
    (lambda s, b: sg.admit_videos(read_videos(s, b)), sg.ADMIT_VIDEOS_SQL),
    (lambda s, b: sg.plan_segments(read_videos(s, b)), sg.PLAN_SEGMENTS_SQL),
    (lambda s, b: sg.plan_nested_segments(read_videos(s, b)), sg.PLAN_NESTED_SEGMENTS_SQL),
    (lambda s, b: sg.segment_positions(read_segments(s, b)), sg.SEGMENT_POSITIONS_SQL),
    (lambda s, b: sg.upsert_segments(read_segments(s, b)), sg.UPSERT_SEGMENTS_SQL),
    (lambda s, b: sg.scan_video_files(sg.upsert_segments(read_segments(s, b))), sg.SCAN_VIDEO_FILES_SQL),
]


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
@pytest.mark.parametrize("index", range(len(PAIRS)))
def test_matches_sql(spark, name, index):
    base = data_dir(name)
    if not os.path.exists(base):
        pytest.skip(base)
    con = duckdb.connect()
    for t in ("videos", "segments"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    op, sql = PAIRS[index]
    got = sorted(map(tuple, op(spark, base).collect()), key=repr)
    assert got == sorted(con.execute(sql).fetchall(), key=repr)
