"""Tracking and measurement queries over ``detections``, ``segments`` and
``videos``.  Each builds a ``TrackingPipeline`` over the tables below
``base_dir`` and returns one view of it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.operators import assignment, encounters, smoothing, stops
from kerbside.operators import detections as det
from kerbside.operators import measure as ms
from kerbside.operators import vehicles as vh
from kerbside.plans.pipeline import TrackingPipeline
from kerbside.operators.segments import readable_segments
from kerbside.session import fresh_location, materialize
from kerbside.sources.stores import write_lines
from kerbside.sources.tables import read_detections


def _pipeline(spark: SparkSession, base_dir: str, cfg: TrafficConfig = DEFAULT_CONFIG) -> TrackingPipeline:
    return TrackingPipeline.from_dir(spark, base_dir, cfg)


def confident_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    return det.confident_detections(read_detections(spark, base_dir))


def suppress_overlaps(spark: SparkSession, base_dir: str) -> DataFrame:
    return det.suppress_overlaps(read_detections(spark, base_dir))


def box_centres(spark: SparkSession, base_dir: str) -> DataFrame:
    return det.box_centres(_pipeline(spark, base_dir).points)


def link_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir).links


def track_births(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.track_births(_pipeline(spark, base_dir).births)


def track_ends(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir).track_ends()


def assemble_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return _pipeline(spark, base_dir).assembled().drop("segment_name")


def stitch_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.stitched_tracks(_pipeline(spark, base_dir).tracks)


def track_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.track_ids(_pipeline(spark, base_dir).births)


def open_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.open_tracks(_pipeline(spark, base_dir).tracks)


def vehicle_types(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.vehicle_types(_pipeline(spark, base_dir).births)


def long_tracks(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.long_tracks(_pipeline(spark, base_dir).tracks)


def zone_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.zone_points(_pipeline(spark, base_dir).tracks)


def sloped_zone_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Zone points counted between the two slanted lines instead of the band."""
    cfg = replace(DEFAULT_CONFIG, zone_shape="sloped")
    return ms.zone_points(_pipeline(spark, base_dir, cfg).tracks, cfg)


def track_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.track_direction(_pipeline(spark, base_dir).tracks)


def track_speed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.track_speed(_pipeline(spark, base_dir).tracks)


def track_heading(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.track_heading(_pipeline(spark, base_dir).tracks)


def track_entry_time(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.track_entry_time(_pipeline(spark, base_dir).tracks)


def track_summaries(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.track_summaries(_pipeline(spark, base_dir).tracks)


def passage_drop_reasons(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.passage_drop_reasons(_pipeline(spark, base_dir).tracks)


def passage_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return ms.passage_ids(p.passages, p.tracks)


def speed_alerts(spark: SparkSession, base_dir: str, log: str | None = None) -> DataFrame:
    """Speed alerts of all passages, also written to a text log, a line each."""
    p = _pipeline(spark, base_dir)
    alerts = materialize(ms.speed_alerts(p.passages, ms.track_ids(p.births), p.cfg), "alerts")
    write_lines(alerts.select(F.col("message").alias("line")), log or fresh_location(spark, "speed_alerts.log"))
    return alerts


def track_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return ms.track_quality(p.tracks, readable_segments(p.current_segments, p.cfg))


def recording_traffic_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.recording_traffic_summary(_pipeline(spark, base_dir).passages)


def flush_open_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    return ms.flush_open_passages(_pipeline(spark, base_dir).tracks)


def per_segment_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    p = _pipeline(spark, base_dir)
    return ms.per_segment_passages(p.fragments, p.videos, p.cfg)


def distinct_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles with a passage, each counted once however many tracks it left."""
    return vh.distinct_vehicles(_pipeline(spark, base_dir).tracks)


def vehicles_in_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """The most crowded moment of every recording."""
    p = _pipeline(spark, base_dir)
    return vh.vehicles_in_view(p.tracks, p.videos)


def one_to_one_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links between adjacent frames that never let two tracks merge."""
    return assignment.one_to_one_links(_pipeline(spark, base_dir).points)


def close_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of tracks that stay within the link radius of each other for several frames."""
    return encounters.close_encounters(_pipeline(spark, base_dir).assembled())


def smoothed_speeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Position and speed along every long closed track without the jitter of the boxes."""
    p = _pipeline(spark, base_dir)
    return smoothing.speeds_from_boxes(p.boxes, p.stitched, p.tracks, p.cfg)


def stopped_vehicles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles that stand still for ten seconds or more, with the place and time of their longest stand."""
    p = _pipeline(spark, base_dir)
    return stops.stopped_vehicles(p.boxes, p.stitched.paths, p.tracks, p.videos, p.cfg)
