"""Measuring tracks: type, direction, zone speed, first-seen time, passages.

Every measure is an expression over a track's path summary (head, tail,
counts, first and last zone point), so measuring is a projection of the
stitched table plus one join with the recordings' start times.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import speed as spd
from kerbside.functions import timeparts as tp
from kerbside.operators.tracking import REC, block_offsets, end_closed, rank_from, rank_in_recording
from kerbside.session import ship_package

TRACK_KEY = [REC, "birth_frame", "birth_idx"]
#: Neighbouring recording ids whose passage counts one task adds up.
RECORDINGS_PER_BLOCK = 4096
#: Recordings whose start is sent to every task.
SENT_RECORDINGS = 500_000
PASSAGE_COLS = TRACK_KEY + ["vehicle_type", "direction", "speed", "timestamp"]
SUMMARY_COLS = TRACK_KEY + ["n_points", "n_zone", "vehicle_type", "direction", "speed", "timestamp",
                            "drop_reason"]

SUMMARY_SCHEMA = T.StructType([
    T.StructField(REC, T.LongType()), T.StructField("birth_frame", T.LongType()),
    T.StructField("birth_idx", T.IntegerType()), T.StructField("n_points", T.IntegerType()),
    T.StructField("n_zone", T.IntegerType()), T.StructField("vehicle_type", T.StringType()),
    T.StructField("direction", T.StringType()), T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()), T.StructField("drop_reason", T.StringType()),
])

ALERT_SCHEMA = T.StructType([
    T.StructField(REC, T.LongType()), T.StructField("birth_frame", T.LongType()),
    T.StructField("birth_idx", T.IntegerType()), T.StructField("vehicle_id", T.LongType()),
    T.StructField("vehicle_type", T.StringType()), T.StructField("speed", T.DoubleType()),
    T.StructField("message", T.StringType()),
])


def segment_recording_starts(paths: DataFrame, videos: DataFrame) -> DataFrame:
    """The start of the recording for every recording, or for every segment in which paths begin.

    Up to ``SENT_RECORDINGS`` are sent to the paths, which then need not move.  Of
    more, paths look it up by segment, so those of a long recording spread over many tasks.
    """
    if videos.count() <= SENT_RECORDINGS:
        return F.broadcast(videos.select(REC, "recording_start"))
    return paths.select(REC, "segment_name").distinct().join(videos.select(REC, "recording_start"), REC, "left")


def measure(paths: DataFrame, starts: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Measures of each path summary, keyed by its head as the birth.

    ``timestamp`` is the recording start plus the head segment's offset plus
    whole seconds of the head's frame number in that segment (frame 24 adds
    nothing, frame 25 one second); null when the recording has no videos row.
    ``drop_reason`` says why a track yields no passage.
    """
    offset_s = (F.col("head_frame") - F.col("head_frame_no")) / F.lit(cfg.fps)
    seconds = offset_s.cast("long") + (F.col("head_frame_no") / F.lit(cfg.fps)).cast("long")
    t = (paths.join(starts, [c for c in starts.columns if c != "recording_start"], "left")
         .withColumn("timestamp", tp.ntz_plus_seconds(F.col("recording_start"), seconds))
         .withColumnRenamed("head_frame", "birth_frame").withColumnRenamed("head_idx", "birth_idx")
         .withColumn("vehicle_type", spd.vehicle_type(F.col("class_id"), cfg))
         .withColumn("direction", spd.direction(F.col("head_cy"), F.col("tail_cy"))))
    t = t.withColumn("speed", spd.zone_speed(F.col("fz_cx"), F.col("fz_cy"), F.col("lz_cx"), F.col("lz_cy"),
                                             F.col("n_zone"), F.col("direction"), cfg))
    reason = (F.when(F.col("n_points") <= cfg.min_track_points, F.lit("too_short"))
              .when(F.col("n_zone") < cfg.min_zone_points, F.lit("outside_zone")))
    return t.withColumn("drop_reason", reason).drop("recording_start")


def all_tracks(births: DataFrame, paths: DataFrame, readable: DataFrame, videos: DataFrame,
               cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every track, open or closed, measured, with ``closed`` for its end.

    Paths that nothing can lead to are births, and tracks that end before their segment
    does are closed; only the others are looked up."""
    key = [REC, "head_frame", "head_idx"]
    begins_at_edge = F.col("joins_before")
    full = (paths.where(~begins_at_edge)
            .unionByName(paths.where(begins_at_edge).join(births.where(begins_at_edge).select(*key), key, "left_semi").select(*paths.columns))
            .drop("joins_before"))
    ends_inside = F.col("tail_frame") < F.col("tail_seg_last_frame")
    ended = (full.where(ends_inside).withColumn("closed", F.lit(True))
             .unionByName(end_closed(full.where(~ends_inside), readable, "tail_frame", "tail_seg_last_frame")))
    return measure(ended, segment_recording_starts(paths, videos), cfg)


def track_summaries(tracks: DataFrame) -> DataFrame:
    """Closed tracks with their measures and drop reason."""
    return tracks.filter("closed").select(*SUMMARY_COLS)


def passages(tracks: DataFrame) -> DataFrame:
    """Closed tracks that pass every rule: one row per measured vehicle."""
    return tracks.filter(F.col("closed") & F.col("drop_reason").isNull()).select(*PASSAGE_COLS)


def flush_open_passages(tracks: DataFrame) -> DataFrame:
    """Passages measured from every track, open ones flagged ``is_open``."""
    return (tracks.filter(F.col("drop_reason").isNull())
            .select(*PASSAGE_COLS, (~F.col("closed")).alias("is_open")))


def open_tracks(tracks: DataFrame) -> DataFrame:
    return (tracks.filter(~F.col("closed"))
            .select(*TRACK_KEY, "n_points", F.col("tail_frame").alias("last_frame"),
                    F.col("tail_segment").alias("last_segment")))


def stitched_tracks(tracks: DataFrame) -> DataFrame:
    """Tracks whose points lie in more than one segment."""
    return (tracks.filter(F.col("n_segments") > 1)
            .select(*TRACK_KEY, F.col("segment_name").alias("first_segment"),
                    F.col("tail_segment").alias("last_segment"), "n_segments", "n_points"))


def passage_drop_reasons(tracks: DataFrame) -> DataFrame:
    outcome = (F.when(~F.col("closed"), F.lit("open"))
               .otherwise(F.coalesce(F.col("drop_reason"), F.lit("passage"))))
    return (tracks.groupBy(REC, outcome.alias("outcome"))
            .agg(F.count(F.lit(1)).alias("tracks")))


def long_tracks(tracks: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    return (tracks.filter(F.col("closed") & (F.col("n_points") > cfg.min_track_points))
            .select(*TRACK_KEY, "n_points"))


def zone_points(tracks: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Long closed tracks with enough zone points: count, first and last."""
    return (tracks.filter(F.col("closed") & (F.col("n_points") > cfg.min_track_points)
                          & (F.col("n_zone") >= cfg.min_zone_points))
            .select(*TRACK_KEY, "n_zone", F.col("fz_cx").alias("first_cx"), F.col("fz_cy").alias("first_cy"),
                    F.col("lz_cx").alias("last_cx"), F.col("lz_cy").alias("last_cy")))


def track_direction(tracks: DataFrame) -> DataFrame:
    return tracks.filter("closed").select(*TRACK_KEY, "direction")


def track_speed(tracks: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    return (tracks.filter(F.col("closed") & (F.col("n_points") > cfg.min_track_points)
                          & (F.col("n_zone") >= cfg.min_zone_points))
            .select(*TRACK_KEY, "speed"))


def _arctan2(dy, dx):
    import numpy as np
    import pandas as pd
    return pd.Series(np.arctan2(dy.to_numpy(np.float64), dx.to_numpy(np.float64)))


def track_heading(tracks: DataFrame) -> DataFrame:
    """Angle of the overall displacement, pointing from last point to first.

    Computed with the C library's ``atan2`` (through NumPy, on Arrow batches)
    rather than the JVM's, which can differ in the last bit.
    """
    ship_package(tracks.sparkSession)
    arctan2 = F.pandas_udf(_arctan2, T.DoubleType())
    dy = (F.col("head_cy") - F.col("tail_cy")).cast("double")
    dx = (F.col("head_cx") - F.col("tail_cx")).cast("double")
    return tracks.filter("closed").select(*TRACK_KEY, arctan2(dy, dx).alias("heading"))


def track_entry_time(tracks: DataFrame) -> DataFrame:
    return tracks.filter("closed").select(*TRACK_KEY, "timestamp")


def track_births(births: DataFrame) -> DataFrame:
    return births.select(REC, F.col("head_frame").alias("birth_frame"), F.col("head_idx").alias("birth_idx"),
                         "class_id", F.col("head_cx").alias("cx"), F.col("head_cy").alias("cy"))


def vehicle_types(births: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    return births.select(REC, F.col("head_frame").alias("birth_frame"), F.col("head_idx").alias("birth_idx"),
                         spd.vehicle_type(F.col("class_id"), cfg).alias("vehicle_type"))


def track_ids(births: DataFrame) -> DataFrame:
    """Births numbered 0, 1, 2 ... per recording in (frame, index) order.

    Numbered within each segment and offset by the births of earlier
    segments, so no task holds a whole recording.
    """
    b = births.select(REC, F.col("head_frame").alias("birth_frame"), F.col("head_idx").alias("birth_idx"),
                      "seg_first_frame")
    return (rank_in_recording(b, "seg_first_frame", ["birth_frame", "birth_idx"], "track_id")
            .select(*TRACK_KEY, "track_id"))


def passage_ids(measured: DataFrame, tracks: DataFrame, base: int = 1) -> DataFrame:
    """Stable 64-bit ids: recordings in id order, then birth order within one.

    Passages are numbered within each segment, from an offset that counts all
    earlier segments and recordings.  The offsets of whole recordings are running
    sums within blocks of neighbouring recording ids plus a running sum over blocks.
    """
    p = measured.select(*TRACK_KEY).join(tracks.select(*TRACK_KEY, F.col("seg_first_frame")), TRACK_KEY)
    segments = block_offsets(p, "seg_first_frame")
    per_rec = (segments.groupBy(REC).agg(F.sum("_n").alias("_n"))
               .withColumn("_block", F.floor(F.col(REC) / RECORDINGS_PER_BLOCK)))
    per_block = per_rec.groupBy("_block").agg(F.sum("_n").alias("_n"))
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    block_off = per_block.select("_block", before(Window.orderBy("_block")).alias("_boff"))
    rec_off = (per_rec.withColumn("_in_block", before(Window.partitionBy("_block").orderBy(REC)))
               .join(block_off, "_block").select(REC, (F.col("_boff") + F.col("_in_block")).alias("_roff")))
    offsets = segments.join(rec_off, REC).withColumn("_off", F.lit(base) + F.col("_roff") + F.col("_off"))
    return rank_from(p, offsets, "seg_first_frame", ["birth_frame", "birth_idx"], "id").select(*TRACK_KEY, "id")


def speed_alerts(passage_rows: DataFrame, ids: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Alerts for passages at or above the alert speed, named by track id."""
    fast = passage_rows.filter(F.col("speed") >= F.lit(cfg.alert_speed))
    return (fast.join(ids, TRACK_KEY)
            .select(*TRACK_KEY, F.col("track_id").alias("vehicle_id"), "vehicle_type", "speed",
                    spd.alert_message(F.col("track_id"), F.col("vehicle_type"), F.col("speed")).alias("message")))


def track_quality(tracks: DataFrame, readable: DataFrame) -> DataFrame:
    """Per recording with a usable segment, how many closed tracks were dropped and why.

    High shares point to a badly placed camera; they are null where no track closed.
    """
    counts = tracks.filter("closed").groupBy(REC).agg(
        F.count(F.lit(1)).alias("closed_tracks"), F.count_if(F.col("drop_reason") == "too_short").alias("too_short"),
        F.count_if(F.col("drop_reason") == "outside_zone").alias("outside_zone"))
    found = readable.select(F.col("seg_recording_id").alias(REC)).distinct().join(counts, REC, "left").fillna(0, ["closed_tracks", "too_short", "outside_zone"])
    share = lambda n: F.when(F.col("closed_tracks") > 0, n / F.col("closed_tracks"))
    return found.select("*", share(F.col("too_short")).alias("too_short_share"), share(F.col("outside_zone")).alias("outside_zone_share"),
                        share(F.col("too_short") + F.col("outside_zone")).alias("dropped_share"))


def recording_traffic_summary(passage_rows: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    d = F.col("direction")
    return (passage_rows.groupBy(REC)
            .agg(F.count(F.lit(1)).alias("passages"),
                 F.count_if(d == "inbound").cast("long").alias("inbound"),
                 F.count_if(d == "outbound").cast("long").alias("outbound"),
                 (F.sum(F.round(F.col("speed") * 10).cast("long")).cast("double")
                  / (F.lit(10.0) * F.count("speed"))).alias("mean_speed"),
                 F.count_if(spd.exceeds_limit(F.col("vehicle_type"), F.col("speed"), cfg)).cast("long")
                 .alias("speeding"),
                 F.count_if(spd.is_alert(F.col("speed"), cfg)).cast("long").alias("alerts"),
                 F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def per_segment_passages(fragments: DataFrame, videos: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Passages when every segment is tracked alone.

    Each fragment is a whole track; one whose last point is in its segment's
    last frame is still open there and yields nothing.
    """
    paths = (fragments.filter(F.col("tail_frame") < F.col("seg_last_frame"))
             .withColumn("tail_segment", F.col("segment_name")))
    m = measure(paths, segment_recording_starts(fragments, videos), cfg).filter(F.col("drop_reason").isNull())
    return m.select(REC, "segment_name", "birth_frame", "birth_idx", "vehicle_type", "direction", "speed",
                    "timestamp")
