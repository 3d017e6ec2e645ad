"""Detector output clean-up: confidence filter, overlap suppression and the
conversion of boxes into track points."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.operators.segments import readable_segments

DETECTION_KEY = ["recording_id", "segment_name", "frame_no", "det_idx"]
#: Segments that are sent to every task, so that the boxes need not move to meet them.
SENT_SEGMENTS = 500_000
DETECTION_COLS = DETECTION_KEY[:3] + ["det_idx", "class_id", "score", "x", "y", "w", "h"]


def sent_if_short(segments: DataFrame) -> DataFrame:
    """Up to ``SENT_SEGMENTS`` rows, one for each segment or recording, marked to be broadcast; a longer table as it is."""
    return F.broadcast(segments) if segments.count() <= SENT_SEGMENTS else segments


def confident_detections(detections: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Boxes scoring at least the threshold, exact repeats counted once.

    Rows equal on the detection key are copies of one box (a segment that was
    processed twice), so de-duplicating on the key drops them; the filter runs
    first and reaches the Parquet scan.
    """
    return (_confident(detections, cfg).dropDuplicates(DETECTION_KEY)
            .select(*DETECTION_COLS))


def _confident(detections: DataFrame, cfg: TrafficConfig) -> DataFrame:
    return detections.filter(F.col("score") >= F.lit(cfg.min_score))


def suppress_overlaps(detections: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Greedy non-maximum suppression per frame and class.

    Boxes are visited by score (descending), then ``det_idx``; a box is kept
    unless its IoU with an already kept box exceeds the threshold.  One frame's
    boxes of one class form the group, a set bounded by what a detector emits
    for one picture, and the greedy pass is a native ``aggregate`` over the
    sorted array, so no Python runs.  IoU is compared in integers:
    ``inter / union > t``  <=>  ``inter * den > num * union`` with ``t = num/den``.
    """
    num, den = _ratio(cfg.nms_iou)
    box = F.struct(F.negative("score").alias("neg_score"), "det_idx", "class_id", "score", "x", "y", "w", "h")
    groups = (confident_detections(detections, cfg)
              .groupBy("recording_id", "segment_name", "frame_no", "class_id")
              .agg(F.array_sort(F.collect_list(box)).alias("boxes")))

    def iou_over(k, b):
        iw = F.greatest(F.lit(0).cast("long"),
                        F.least(k.x + k.w, b.x + b.w).cast("long") - F.greatest(k.x, b.x).cast("long"))
        ih = F.greatest(F.lit(0).cast("long"),
                        F.least(k.y + k.h, b.y + b.h).cast("long") - F.greatest(k.y, b.y).cast("long"))
        inter = iw * ih
        union = k.w.cast("long") * k.h + b.w.cast("long") * b.h - inter
        return inter * F.lit(den) > F.lit(num) * union

    empty = F.filter("boxes", lambda b: F.lit(False))
    kept = F.aggregate(
        "boxes", empty,
        lambda acc, b: F.when(F.exists(acc, lambda k: iou_over(k, b)), acc)
        .otherwise(F.concat(acc, F.array(b))))
    return (groups.select("recording_id", "segment_name", "frame_no", F.explode(kept).alias("b"))
            .select("recording_id", "segment_name", "frame_no", "b.det_idx", "b.class_id", "b.score",
                    "b.x", "b.y", "b.w", "b.h"))


def _ratio(t: float) -> tuple:
    from fractions import Fraction
    f = Fraction(str(t))
    return f.numerator, f.denominator


def track_points(detections: DataFrame, current_segments: DataFrame,
                 cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Confident boxes of current, positioned, readable segments as points, each once."""
    return placed_points(confident_detections(detections, cfg), current_segments, cfg)


def placed_points(detections: DataFrame, current_segments: DataFrame,
                  cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Confident boxes of current, positioned, readable segments as points, copies included.

    ``frame`` numbers frames through the whole recording
    (``fps * start_s + frame_no``), so consecutive segments continue each
    other; ``cx``/``cy`` are box centres truncated toward zero.  The segment's
    first and last frame ride along for the tracker.  Segments are one row per
    file: up to ``SENT_SEGMENTS`` are broadcast, more are joined as Spark plans it.
    """
    segs = sent_if_short(readable_segments(current_segments, cfg))
    conf = _confident(detections, cfg)
    half_x = (F.col("x").cast("double") + F.col("w").cast("double") / 2.0)
    half_y = (F.col("y").cast("double") + F.col("h").cast("double") / 2.0)
    return (conf.join(segs, "segment_name")
            .select("recording_id", "segment_name", "frame_no",
                    (F.lit(cfg.fps) * F.col("start_s") + F.col("frame_no")).alias("frame"),
                    "det_idx", "class_id",
                    half_x.cast("int").alias("cx"), half_y.cast("int").alias("cy"),
                    F.col("first_frame").alias("seg_first_frame"),
                    F.col("last_frame").alias("seg_last_frame")))


def box_centres(points: DataFrame) -> DataFrame:
    return points.select("recording_id", "segment_name", "frame_no", "frame", "det_idx",
                         "class_id", "cx", "cy")
