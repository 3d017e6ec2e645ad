"""Jobs that write stores: reruns add nothing, merges equal a full run."""

import tempfile

from pyspark.sql import functions as F

import builders as b
from conftest import data_dir
from kerbside.operators import measure as ms
from kerbside.plans import jobs as J
from kerbside.plans import report_queries as RQ
from kerbside.plans.pipeline import TrackingPipeline
from kerbside.sources.tables import read_detections, read_segments, read_videos


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_processing_job_rerun_adds_nothing(spark):
    base = data_dir("sf0.001")
    store = tempfile.mkdtemp() + "/passages"
    alerts = tempfile.mkdtemp() + "/alerts"
    first = rows(J.process_segments_to_passages(spark, base, store=store, alerts=alerts))
    n_alerts = spark.read.parquet(alerts).count()
    second = J.process_segments_to_passages(spark, base, store=store, alerts=alerts)
    assert rows(second) == first
    assert spark.read.parquet(alerts).count() == n_alerts
    stored = spark.read.parquet(store)
    assert stored.select("id").distinct().count() == stored.count() == len(first)
    assert first == rows(TrackingPipeline.from_dir(spark, base).passages)


def test_processing_reruns_keep_ids_and_restore_alerts(spark):
    """Recordings without a videos row have no time; one arrives later, as does another recording."""
    base = data_dir("sf0.001")
    detections, segments, videos = read_detections(spark, base), read_segments(spark, base), read_videos(spark, base)
    some = [r[0] for r in TrackingPipeline(detections, segments, videos).passages.select("recording_id").distinct().collect()]
    part = detections.filter(F.col("recording_id") != some[0])
    store, rejects = tempfile.mkdtemp() + "/store", tempfile.mkdtemp() + "/rejects"
    run = lambda d, v, alerts: J.process_passages(d, segments, v, store, rejects, alerts)
    first = run(part, videos.filter("false"), tempfile.mkdtemp() + "/alerts").count()
    ids = {tuple(r) for r in spark.read.parquet(store).select(*ms.TRACK_KEY, "id").collect()}
    assert run(part, videos.filter("false"), tempfile.mkdtemp() + "/alerts").count() == first
    lost = tempfile.mkdtemp() + "/alerts"  # as after a crash between passages and alerts
    whole = run(detections, videos, lost)
    stored = spark.read.parquet(store).select(*ms.TRACK_KEY, "id")
    assert stored.select("id").distinct().count() == stored.count() == whole.count()
    assert ids <= {tuple(r) for r in stored.collect()}
    assert spark.read.parquet(lost).count() == whole.filter("speed >= 130").count()


def test_write_passages_rerun(spark):
    base = data_dir("sf0.001")
    store = tempfile.mkdtemp() + "/store"
    a = RQ.write_passages(spark, base, store=store).count()
    b = RQ.write_passages(spark, base, store=store).count()
    assert a == b


def test_merge_equals_full_run(spark):
    base = data_dir("odd")
    detections, segments, videos = (read_detections(spark, base), read_segments(spark, base),
                                     read_videos(spark, base))
    cut = segments.agg(F.percentile_approx("uploaded_at", 0.5)).first()[0]
    store, state = tempfile.mkdtemp() + "/store", tempfile.mkdtemp() + "/state"
    J.merge_reuploaded_segments(detections, segments.filter(F.col("uploaded_at") < cut), videos, store, state)
    before = spark.read.parquet(store).select("recording_id", "id").collect()
    merged = J.merge_reuploaded_segments(detections, segments, videos, store, state)
    full = TrackingPipeline(detections, segments, videos).passages
    assert rows(merged.select(*ms.PASSAGE_COLS)) == rows(full)
    ids = merged.select("id")
    assert ids.distinct().count() == merged.count()
    # untouched recordings keep their ids
    touched = {r[0] for r in segments.filter(F.col("uploaded_at") >= cut).select("recording_id").collect()}
    kept_before = {tuple(r) for r in before if r[0] not in touched}
    kept_after = {tuple(r) for r in merged.select("recording_id", "id").collect() if r[0] not in touched}
    assert kept_before == kept_after


def test_speed_report_log_written_in_order(spark):
    base = data_dir("sf0.001")
    out = tempfile.mkdtemp() + "/log"
    lines = [r[0] for r in RQ.report_average_speed_log(spark, base, out=out).collect()]
    written = [r[0] for r in spark.read.text(out).collect()]
    assert written == lines


def test_detections_stay_in_place_to_be_checked(spark, capsys):
    """Also where Spark sends no table by itself."""
    one, two, three = (b.seg_name(i) for i in (1, 2, 3))
    found = b.detections(spark, b.track(1, one, 1, [5]) + b.track(1, two, 1, [5]) + b.track(1, three, 1, [5]))
    current = b.segments(spark, [(one, 1, 3000), (two, 1, None)])
    usual = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        rejected = J.unplaceable_detections(found, current)
        capsys.readouterr()
        rejected.explain()
        assert "SortMergeJoin" not in capsys.readouterr().out
        assert {(r.segment_name, r.reason) for r in rejected.collect()} == {(two, "unreadable"), (three, "missing_segment")}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", usual)
