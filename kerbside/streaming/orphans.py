"""Live check of the processing job: detections without a segment row, and segments without detections.

Both tables arrive as streams in any order.  For every segment name the stream keeps
what it knows so far and reports what is missing now; when the counterpart
arrives, a later report for the same name replaces the earlier one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from kerbside.functions import timeparts as tp
from kerbside.session import ship_package
from kerbside.sources import stores

#: The segment's row that counts, as numbers in order of precedence; whether it had detections; the different ones while it has no row.
STATE = "current array<long>, detected boolean, found binary, version long"
REPORT = "segment_name string, version long, missing string, recordings array<long>, detections array<long>"


def _arrivals(detections: DataFrame, segments: DataFrame) -> DataFrame:
    """Both inputs as one stream; only segment rows have ``arrival``, by which the latest, largest and readable one counts."""
    arrival = F.array(tp.ntz_to_micros(F.col("uploaded_at")), F.col("size_bytes"), F.col("n_frames").isNotNull().cast("long"),
                      F.coalesce("n_frames", F.lit(-1)).cast("long"), F.col("recording_id"))
    nothing = F.lit(None)
    return (detections.select("segment_name", "recording_id", "frame_no", "det_idx", nothing.cast("array<long>").alias("arrival"))
            .unionByName(segments.select("segment_name", "recording_id", nothing.cast("int").alias("frame_no"), nothing.cast("int").alias("det_idx"), arrival.alias("arrival"))))


def _report(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """What is missing for one segment name after its new rows."""
    current, detected, found, version = state.get if state.exists else ([], False, b"", 0)
    current, found = list(current), np.frombuffer(found, np.int64).reshape(-1, 3)
    for rows in batches:
        is_segment = rows["arrival"].notna()
        current = max([current, *map(list, rows["arrival"][is_segment])])
        new = rows.loc[~is_segment, ["recording_id", "frame_no", "det_idx"]].to_numpy(np.int64)
        detected = detected or len(new) > 0
        # a segment keeps a row for good, so its detections need not be told apart any more
        found = found[:0] if current else np.unique(np.concatenate([found, new]), axis=0)
    state.update(([int(n) for n in current], bool(detected), found.tobytes(), version + 1))
    if not current:
        recordings, counts = np.unique(found[:, 0], return_counts=True)
        missing = "segment", recordings.tolist(), counts.tolist()
    elif current[2] and not detected:
        missing = "detections", [int(current[4])], [0]
    else:
        missing = None, [], []
    yield pd.DataFrame([(key[0], version + 1, *missing)], columns=["segment_name", "version", "missing", "recordings", "detections"])


def stream_orphans(detections: DataFrame, segments: DataFrame, store: str, checkpoint: str, available_now: bool = True):
    """Keep a store of what is missing from two streams; returns the streaming query.

    The store is upserted by segment name, so a batch run again after a crash changes nothing.
    """
    ship_package(detections.sparkSession)
    reports = _arrivals(detections, segments).groupBy("segment_name").applyInPandasWithState(
        _report, REPORT, STATE, "update", GroupStateTimeout.NoTimeout)
    writer = (reports.writeStream.outputMode("update")
              .foreachBatch(lambda rows, _batch: stores.upsert_by_key(rows, store, "segment_name", ["version"]))
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_orphans(spark: SparkSession, store: str) -> DataFrame:
    """What is missing now: ``missing`` is ``segment`` or ``detections``."""
    reports = stores.read_keyed(spark, store).where("missing is not null")
    return (reports.select("segment_name", "missing", F.explode(F.arrays_zip("recordings", "detections")).alias("r"))
            .select(F.col("r.recordings").alias("recording_id"), "segment_name", "missing", F.col("r.detections").alias("detections")))
