"""Reports kept current while passages arrive, without reading stored passages again.

The store holds sums per direction and time of day, from which counts, speeders and mean
speeds follow.  They add up, so a batch is summed alone and merged into them, however
late its rows are.  The store has two places that take turns: a batch reads the
sums left by the one before it and writes to the other place.  A batch that is run
again after a crash thus starts from the same sums and is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import speed as spd
from kerbside.functions import timeparts as tp
from kerbside.sources import stores

TIME_OF_DAY = ["direction", "hour_of_day", "five_min_bucket"]
SUMS = ["total_count", "speeding_count", "speeds", "tenths"]


def time_of_day_sums(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Rows, speeders, speeds and their sum in tenths per direction and window of the day, dates merged."""
    at = F.col("timestamp")
    return (passages.groupBy("direction", F.hour(at).alias("hour_of_day"), tp.five_min_bucket(at, cfg.bucket_minutes).cast("long").alias("five_min_bucket"))
            .agg(F.count(F.lit(1)).alias("total_count"), F.sum(spd.speed_limit_flag(F.col("vehicle_type"), F.col("speed"), cfg).cast("long")).alias("speeding_count"),
                 F.count("speed").alias("speeds"), F.coalesce(F.sum(tp.tenths(F.col("speed"))), F.lit(0)).alias("tenths")))


def _place(store: str, batch: int) -> str:
    return f"{store.rstrip('/')}/place-{batch % 2}"


def merge_batch(passages: DataFrame, store: str, batch: int, cfg: TrafficConfig = DEFAULT_CONFIG) -> None:
    """Add the passages of batch number ``batch`` to the sums; numbers rise by one from 0."""
    spark = passages.sparkSession
    sums = time_of_day_sums(passages, cfg)
    if batch and stores.store_exists(spark, _place(store, batch - 1)):
        before = spark.read.parquet(_place(store, batch - 1))
        if not before.where(F.col("batch") != batch - 1).isEmpty():
            raise ValueError(f"the store does not end with batch {batch - 1}")
        sums = before.select(*sums.columns).unionByName(sums).groupBy(*TIME_OF_DAY).agg(*[F.sum(c).alias(c) for c in SUMS])
    # at most one row per direction and window of the day, so one file, which appears whole or not at all
    sums.withColumn("batch", F.lit(batch)).coalesce(1).write.mode("overwrite").parquet(_place(store, batch))


def read_report(spark: SparkSession, store: str) -> DataFrame:
    """The report as of the last batch."""
    places = [spark.read.parquet(p) for p in (_place(store, 0), _place(store, 1)) if stores.store_exists(spark, p)]
    latest = max(places, key=lambda sums: sums.agg(F.coalesce(F.max("batch"), F.lit(-1))).first()[0])
    return latest.select(*TIME_OF_DAY, "total_count", "speeding_count",
                         F.when(F.col("speeds") > 0, F.col("tenths") / (10.0 * F.col("speeds"))).alias("average_speed"))


def maintain_reports(passages: DataFrame, store: str, checkpoint: str, cfg: TrafficConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Keep the report current from a stream of passages; returns the streaming query.

    A passage that is delivered again, in whatever batch, is known by its id and left
    out.  The ids are streaming state, so use a state store on disk where they are many.
    """
    writer = (passages.dropDuplicates(["id"]).writeStream
              .foreachBatch(lambda rows, batch: merge_batch(rows, store, batch, cfg)).option("checkpointLocation", checkpoint))
    query = (writer.trigger(availableNow=True) if available_now else writer).start()
    if available_now:
        query.awaitTermination()
    return query


MAINTAINED_REPORT_SQL = """
SELECT direction, CAST(hour(timestamp) AS INTEGER) AS hour_of_day, minute(timestamp) // 5 AS five_min_bucket, count(*) AS total_count,
       count(*) FILTER (vehicle_type = 'car' AND speed > 90 OR vehicle_type = 'truck' AND speed > 80) AS speeding_count,
       CAST(sum(CAST(round(speed * 10) AS BIGINT)) AS DOUBLE) / (10.0 * count(speed)) AS average_speed
FROM passage_log GROUP BY ALL
"""
