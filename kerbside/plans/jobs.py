"""The processing jobs: detections to a stored passage table.

``process_segments_to_passages`` is the batch form of the pipeline: it
quarantines detections it cannot place, tracks across consecutive segments,
appends passages with ids to a date-partitioned store (a rerun adds
nothing), and logs speed alerts.  ``merge_reuploaded_segments`` is its
incremental form for late or repeated segment arrivals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import speed as spd
from kerbside.operators import detections as det
from kerbside.operators import measure as ms
from kerbside.operators import reports as R
from kerbside.operators import segments as sg
from kerbside.plans.pipeline import TrackingPipeline
from kerbside.session import checkpoint_dir, fresh_location
from kerbside.sources import stores
from kerbside.sources.tables import read_detections, read_segments, read_videos

STORE_KEY = ms.TRACK_KEY


def unplaceable_detections(detections: DataFrame, current_segments: DataFrame) -> DataFrame:
    """Detection rows whose segment is not current, has no position in its
    name, or could not be read, with the reason."""
    placed = sg.with_positions(current_segments).select(
        "segment_name", F.lit(True).alias("_current"), "has_position", "n_frames")
    reason = (F.when(F.col("_current").isNull(), F.lit("missing_segment"))
              .when(~F.col("has_position"), F.lit("no_position"))
              .when(F.col("n_frames").isNull(), F.lit("unreadable")))
    return (detections.join(det.sent_if_short(placed), "segment_name", "left")
            .withColumn("reason", reason).filter(F.col("reason").isNotNull())
            .drop("_current", "has_position", "n_frames"))


def store_passages(pipeline: TrackingPipeline, store: str) -> None:
    """Append the passages ``store`` does not hold yet, with ids above its largest."""
    new = stores.new_rows(pipeline.passages, store, STORE_KEY)
    ids = ms.passage_ids(new, pipeline.tracks, base=stores.largest_id(pipeline.passages.sparkSession, store) + 1)
    stores.append_new_rows(new.join(ids, STORE_KEY), store, STORE_KEY)


def process_passages(detections: DataFrame, segments: DataFrame, videos: DataFrame, store: str, rejects: str,
                     alerts: str, state: str | None = None, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Track the detections and store passages, speed alerts and rejected detections.

    Alerts are kept by passage and derived from all passages of the run, so a
    run after a crash adds those that are missing and no other.  With ``state``
    the latest arrival is recorded, from which the incremental merge goes on.
    """
    spark = detections.sparkSession
    pipeline = TrackingPipeline(detections, segments, videos, cfg)
    unplaceable_detections(pipeline.detections, pipeline.current_segments) \
        .write.mode("overwrite").parquet(rejects)
    store_passages(pipeline, store)
    raised = ms.speed_alerts(pipeline.passages, ms.track_ids(pipeline.births), cfg)
    stores.append_new_rows(raised, alerts, STORE_KEY, date_from=None)
    if state is not None:
        write_high_water_mark(spark, state, segments.agg(F.max("uploaded_at")).first()[0])
    return read_store(spark, store).select(*ms.PASSAGE_COLS)


def read_store(spark: SparkSession, store: str) -> DataFrame:
    return stores.read_partitions(spark, store, "recording_id")


def process_segments_to_passages(spark: SparkSession, base_dir: str, store: str | None = None,
                                 rejects: str | None = None, alerts: str | None = None,
                                 cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Processing job: stored detections to one stored row per vehicle."""
    return process_passages(read_detections(spark, base_dir), read_segments(spark, base_dir), read_videos(spark, base_dir),
                            store or fresh_location(spark, "passages"), rejects or fresh_location(spark, "rejected_detections"),
                            alerts or fresh_location(spark, "speed_alerts"), cfg=cfg)


def detections_to_speed_report(spark: SparkSession, base_dir: str, store: str | None = None,
                               log: str | None = None, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """End to end: detections to passages (stored) to the average-speed log."""
    pipeline = TrackingPipeline.from_dir(spark, base_dir, cfg)
    store = store or fresh_location(spark, "passages")
    store_passages(pipeline, store)
    stored = read_store(spark, store).filter(F.col("timestamp").isNotNull())
    lines = R.average_speed_lines(stored, cfg)
    log = log or fresh_location(spark, "average_speed_per_stream.log")
    stores.write_lines(lines, log, single_file=True)
    return lines


# --------------------------------------------------------------------------
# Incremental merge
# --------------------------------------------------------------------------

def read_high_water_mark(spark: SparkSession, state: str):
    if not stores.store_exists(spark, state):
        return None
    row = spark.read.parquet(state).agg(F.max("high_water_mark")).first()
    return row[0] if row else None


def write_high_water_mark(spark: SparkSession, state: str, mark) -> None:
    spark.createDataFrame([(mark,)], "high_water_mark timestamp_ntz").write.mode("append").parquet(state)


def merge_reuploaded_segments(detections: DataFrame, segments: DataFrame, videos: DataFrame,
                              store: str, state: str, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Recompute the recordings that received segment arrivals since the last
    run and merge their passages into the store by natural key.

    Untouched recordings keep their rows and ids.  A touched recording's rows
    are replaced by the recomputed ones, which get fresh ids above the
    store's largest.  Only the date partitions holding a touched recording's
    old or new rows are rewritten.  The run's high-water mark (the latest
    ``uploaded_at`` seen) is recorded at the end, so a crash before it makes
    the next run redo the same recordings, which the merge tolerates.
    """
    spark = detections.sparkSession
    mark = read_high_water_mark(spark, state)
    arrivals = segments if mark is None else segments.filter(F.col("uploaded_at") > F.lit(mark))
    touched = arrivals.select("recording_id").distinct()
    checkpoint_dir(spark)
    touched = touched.checkpoint(eager=True)
    new_mark = segments.agg(F.max("uploaded_at")).first()[0]

    sub = TrackingPipeline(detections.join(det.sent_if_short(touched), "recording_id", "left_semi"), segments,
                           videos.join(touched, "recording_id", "left_semi"), cfg)
    fresh = sub.passages
    ids = ms.passage_ids(fresh, sub.tracks, base=stores.largest_id(spark, store) + 1)
    fresh = fresh.join(ids, STORE_KEY).withColumn("date", F.to_date("timestamp"))
    if not stores.store_exists(spark, store):
        stores.overwrite(fresh, store, partition_col="date")
    else:
        existing = read_store(spark, store)
        old_dates = existing.join(touched, "recording_id", "left_semi").select("date")
        dates = old_dates.unionByName(fresh.select("date")).distinct().checkpoint(eager=True)
        same_date = existing["date"].eqNullSafe(dates["date"])
        kept = existing.join(dates, same_date, "left_semi").join(touched, "recording_id", "left_anti")
        merged = kept.unionByName(fresh.select(*existing.columns))
        stores.replace_partitions(merged, store, "date", dates)
    if new_mark is not None:
        write_high_water_mark(spark, state, new_mark)
    return read_store(spark, store)


def merge_reuploaded_segments_at(spark: SparkSession, base_dir: str, store: str, state: str,
                                 cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Run the incremental merge over the tables below ``base_dir``."""
    return merge_reuploaded_segments(read_detections(spark, base_dir), read_segments(spark, base_dir),
                                     read_videos(spark, base_dir), store, state, cfg)
