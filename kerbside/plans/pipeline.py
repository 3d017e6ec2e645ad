"""The processing pipeline from stored detections to tracks.

``TrackingPipeline`` wires the operators once and materialises the two
tables everything else reads: the per-segment fragment summaries (the only
Python step) and the stitched path summaries.  Both are checkpointed to the
session's checkpoint folder, so a lost executor recomputes from there
rather than from the scan, and later queries do not re-run the Python step.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.operators import detections as det
from kerbside.operators import measure as ms
from kerbside.operators import segments as sg
from kerbside.operators import tracking as tr
from kerbside.session import materialize
from kerbside.sources import tables


class TrackingPipeline:
    """Detections, segments and videos in; points, links, tracks out.

    Build it from tables under a folder with ``from_dir`` or from any three
    DataFrames (a stream's micro-batch, a filtered subset of recordings).
    """

    def __init__(self, detections: DataFrame, segments: DataFrame, videos: DataFrame,
                 cfg: TrafficConfig = DEFAULT_CONFIG):
        self.cfg = cfg
        self.detections = detections
        self.segments = segments
        self.videos = videos

    @classmethod
    def from_dir(cls, spark: SparkSession, base_dir: str, cfg: TrafficConfig = DEFAULT_CONFIG):
        return cls(tables.read_detections(spark, base_dir), tables.read_segments(spark, base_dir),
                   tables.read_videos(spark, base_dir), cfg)

    @property
    def spark(self) -> SparkSession:
        return self.detections.sparkSession

    @cached_property
    def current_segments(self) -> DataFrame:
        return sg.current_positioned_segments(self.segments, self.cfg)

    @cached_property
    def readable(self) -> DataFrame:
        return sg.readable_segments(self.current_segments, self.cfg)

    @cached_property
    def points(self) -> DataFrame:
        """Track points, materialised once: linking reads them as sources and as targets."""
        return materialize(det.track_points(self.detections, self.current_segments, self.cfg), "points")

    @cached_property
    def links(self) -> DataFrame:
        return tr.link_points(self.points, self.cfg)

    @cached_property
    def boxes(self) -> DataFrame:
        """Track points straight from the scan, copies included.  The tracker
        drops copies where the points of a stretch meet, so they move only once."""
        return det.placed_points(self.detections, self.current_segments, self.cfg)

    @cached_property
    def fragments(self) -> DataFrame:
        return tr.with_boundary_links(materialize(tr.segment_fragments(self.boxes, self.cfg), "fragments"), self.cfg)

    @cached_property
    def fragment_points(self) -> DataFrame:
        return tr.segment_fragment_points(self.boxes, self.cfg)

    @cached_property
    def stitched(self) -> tr.Stitched:
        return tr.stitch_fragments(self.fragments)

    @cached_property
    def births(self) -> DataFrame:
        return tr.births_of(self.fragments)

    @cached_property
    def tracks(self) -> DataFrame:
        t = ms.all_tracks(self.births, self.stitched.paths, self.readable, self.videos, self.cfg)
        return materialize(t, "tracks")

    @cached_property
    def passages(self) -> DataFrame:
        return ms.passages(self.tracks)

    def assembled(self) -> DataFrame:
        """Every track's points in order."""
        return tr.expand_tracks(self.births, self.stitched, self.fragment_points)

    def track_ends(self) -> DataFrame:
        """Points without a successor, with whether each closes its track."""
        ends = self.points.join(self.links.select(tr.REC, "frame", "det_idx"),
                                [tr.REC, "frame", "det_idx"], "left_anti")
        return (tr.end_closed(ends, self.readable, "frame", "seg_last_frame")
                .select(tr.REC, "frame", "det_idx", "closed"))
