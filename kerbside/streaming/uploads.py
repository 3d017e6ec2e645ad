"""The upload job as a stream: validate, plan and catalogue uploads as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.operators import segments as sg
from kerbside.sources import stores

CATALOGUE_ORDER = ["uploaded_at", "recording_id"]
CATALOGUE_COLS = ["recording_id", "segment_name", "outer_no", "outer_count", "inner_no", "inner_count", "start_s",
                  "length_s", "segment_start"]


def ingest_batch(videos: DataFrame, catalogue: str, rejects: str, cfg: TrafficConfig = DEFAULT_CONFIG) -> None:
    """Set rejected uploads aside, each once, and upsert the planned segments of the others by name.

    A batch that is replayed, or that brings known or older uploads, changes nothing.
    """
    rejected = sg.rejected_uploads(videos).dropDuplicates(["recording_id"])
    stores.append_new_rows(rejected, rejects, ["recording_id"], date_from=None)
    stores.upsert_by_key(sg.plan_nested_segments(videos, cfg, keep=("uploaded_at",)), catalogue, "segment_name", CATALOGUE_ORDER)


def stream_uploads(videos: DataFrame, catalogue: str, rejects: str, checkpoint: str, cfg: TrafficConfig = DEFAULT_CONFIG,
                   available_now: bool = True):
    """Keep the segment catalogue current from a stream of uploads; returns the streaming query."""
    writer = (videos.writeStream.foreachBatch(lambda batch, _epoch: ingest_batch(batch, catalogue, rejects, cfg))
              .option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


def read_catalogue(spark: SparkSession, catalogue: str) -> DataFrame:
    return stores.read_keyed(spark, catalogue).select(*CATALOGUE_COLS)
