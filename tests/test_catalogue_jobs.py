"""Upload job and coverage report against direct pandas computations."""

import math
import os
import tempfile

import pandas as pd
import pytest

from conftest import data_dir
from kerbside.operators import segments as sg
from kerbside.plans import segment_queries as SQ
from kerbside.sources.tables import read_segments, read_videos
from kerbside.streaming import uploads as up


def nested_plan(videos: pd.DataFrame) -> pd.DataFrame:
    rows = []
    for v in videos.itertuples():
        name = v.file_name
        if name is None or not name.endswith(".mp4") or pd.isna(v.duration_s) or math.floor(v.duration_s) < 1:
            continue
        d = math.floor(v.duration_s)
        base = name.rsplit(".", 1)[0]
        outer = math.ceil(d / 500)
        for o in range(1, outer + 1):
            plen = min(500, d - 500 * (o - 1))
            inner = math.ceil(plen / 120)
            for i in range(1, inner + 1):
                rows.append((v.recording_id, f"{base}-{o}-of-{outer}-{i}-of-{inner}.mp4", v.uploaded_at))
    return pd.DataFrame(rows, columns=["recording_id", "segment_name", "uploaded_at"])


@pytest.fixture(params=["sf0.01", "odd"])
def base(request):
    b = data_dir(request.param)
    if not os.path.exists(b):
        pytest.skip(b)
    return b


def test_catalogue_keeps_latest_upload_per_name(spark, base):
    videos = pd.read_parquet(f"{base}/videos.parquet")
    plan = nested_plan(videos).sort_values(["segment_name", "uploaded_at", "recording_id"])
    expected = sorted(plan.groupby("segment_name").tail(1)[["segment_name", "recording_id"]]
                      .itertuples(index=False, name=None))
    rejects = tempfile.mkdtemp() + "/rejects"
    got = SQ.ingest_video_uploads(spark, base, catalogue=tempfile.mkdtemp() + "/cat", rejects=rejects)
    assert sorted(got.select("segment_name", "recording_id").collect()) == [tuple(r) for r in expected]
    rejected = {r["recording_id"] for r in spark.read.parquet(rejects).collect()}
    admitted = set(plan["recording_id"])
    assert rejected == set(videos["recording_id"]) - admitted


def test_upload_stream_equals_the_job_over_all_uploads(spark, base):
    """Latest uploads first, some delivered twice, with a restart in between."""
    videos = read_videos(spark, base)
    rows = sorted(videos.collect(), key=lambda r: r["uploaded_at"], reverse=True)
    folder, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    places = out + "/catalogue", out + "/rejects", out + "/checkpoint"
    half = len(rows) // 2
    for part, chunk in enumerate((rows[:half + 3], rows[half:])):
        spark.createDataFrame(chunk, videos.schema).coalesce(1).write.parquet(f"{folder}/part={part}")
        stream = spark.readStream.schema(videos.schema).option("recursiveFileLookup", "true").parquet(folder)
        up.stream_uploads(stream, *places)
    rejects = tempfile.mkdtemp() + "/rejects"
    want = SQ.ingest_video_uploads(spark, base, rejects=rejects)
    assert sorted(map(tuple, up.read_catalogue(spark, places[0]).collect())) == sorted(map(tuple, want.collect()))
    ids = lambda path: [r["recording_id"] for r in spark.read.parquet(path).collect()]
    assert sorted(ids(places[1])) == sorted(set(ids(rejects)))


def test_coverage_counts(spark, base):
    videos = pd.read_parquet(f"{base}/videos.parquet")
    segments = pd.read_parquet(f"{base}/segments.parquet")
    plan = nested_plan(videos)
    cur = (segments.assign(_r=segments["n_frames"].notna())
           .sort_values(["segment_name", "uploaded_at", "size_bytes", "_r", "n_frames", "recording_id"],
                        na_position="first").groupby("segment_name").tail(1))
    frames = dict(zip(cur["segment_name"], cur["n_frames"]))
    expected = []
    for rec, names in plan.groupby("recording_id")["segment_name"]:
        names = set(names)
        stored = sum(1 for n in names if n in frames and not pd.isna(frames[n]))
        unreadable = sum(1 for n in names if n in frames and pd.isna(frames[n]))
        missing = sum(1 for n in names if n not in frames)
        extra = sum(1 for n in cur.loc[cur["recording_id"] == rec, "segment_name"] if n not in names)
        expected.append((rec, len(names), stored, unreadable, missing, extra))
    got = sorted(tuple(r) for r in sg.recording_coverage(
        sg.plan_nested_segments(read_videos(spark, base)), sg.upsert_segments(read_segments(spark, base))).collect())
    assert got == sorted(expected)
