"""Upload and segment-catalogue jobs over ``videos`` and ``segments``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.operators import segments as sg
from kerbside.session import fresh_location
from kerbside.sources import stores
from kerbside.sources.tables import read_detections, read_frames, read_segments, read_videos


def admit_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.admit_videos(read_videos(spark, base_dir))


def plan_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.plan_segments(read_videos(spark, base_dir))


def plan_nested_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.plan_nested_segments(read_videos(spark, base_dir))


def ingest_video_uploads(spark: SparkSession, base_dir: str, catalogue: str | None = None,
                         rejects: str | None = None, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Upload job: validate, quarantine rejected uploads with a reason, plan
    the two-level cut and upsert the segment catalogue by name (a later
    upload of the same file replaces the earlier rows)."""
    videos = read_videos(spark, base_dir)
    rejects = rejects or fresh_location(spark, "rejected_uploads")
    sg.rejected_uploads(videos).write.mode("append").parquet(rejects)
    plan = sg.plan_nested_segments(videos, cfg, keep=("uploaded_at",))
    catalogue = catalogue or fresh_location(spark, "segment_catalogue")
    stores.upsert_by_key(plan, catalogue, "segment_name", ["uploaded_at", "recording_id"])
    return stores.read_keyed(spark, catalogue).select(*plan.drop("uploaded_at").columns)


def upsert_segments(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Keep the segment store's current state, one row per file name."""
    segments = read_segments(spark, base_dir)
    store = store or fresh_location(spark, "segment_store")
    order = ["uploaded_at", "size_bytes", "_readable", "n_frames", "recording_id"]
    rows = segments.withColumn("_readable", F.col("n_frames").isNotNull())
    stores.upsert_by_key(rows, store, "segment_name", order)
    return stores.read_keyed(spark, store).select(*segments.columns)


def segment_positions(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.segment_positions(read_segments(spark, base_dir))


def segment_start_times(spark: SparkSession, base_dir: str) -> DataFrame:
    current = sg.upsert_segments(read_segments(spark, base_dir))
    return sg.segment_start_times(current, read_videos(spark, base_dir))


def scan_video_files(spark: SparkSession, base_dir: str) -> DataFrame:
    return sg.scan_video_files(sg.upsert_segments(read_segments(spark, base_dir)))


def recording_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    plan = sg.plan_nested_segments(read_videos(spark, base_dir))
    current = sg.upsert_segments(read_segments(spark, base_dir))
    return sg.recording_coverage(plan, current)


def quarantine_inputs(spark: SparkSession, base_dir: str, out: str | None = None) -> DataFrame:
    """Rejected segments and frames with a reason, written to a rejects table."""
    from kerbside.operators.frames import quarantine
    current = sg.upsert_segments(read_segments(spark, base_dir))
    rejects = quarantine(current, read_detections(spark, base_dir), read_frames(spark, base_dir))
    out = out or fresh_location(spark, "rejects")
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)
