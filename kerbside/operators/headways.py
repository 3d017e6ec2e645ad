"""Time between one vehicle and the next in the same direction.

A direction can hold half of all passages, so no task sorts one whole.  Rows are
cut into ranges by direction and time, each range is scanned in order, and the
first row of a range takes the last time of the range before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import timeparts as tp
from kerbside.session import materialize, ship_package


def _gaps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Time since the row before within one sorted range; null where a direction begins in it."""
    part, last = TaskContext.get().partitionId(), None
    for batch in batches:
        if not len(batch):
            continue
        rows = batch if last is None else pd.concat([last, batch], ignore_index=True)
        name = rows["direction"].fillna("")
        same = (name == name.shift()) & (rows["direction"].isna() == rows["direction"].isna().shift())
        rows = rows.assign(gap=(rows["micros"] - rows["micros"].shift()).where(same).astype("Int64"), part=part)
        last = batch.tail(1)
        yield rows.tail(len(batch))


def vehicle_headways(passages: DataFrame) -> DataFrame:
    """Every passage with ``headway_s``, the seconds since the one before it in its direction.

    Rows follow each other by timestamp, then id; a null direction is one of its
    own.  The first row of a direction has no headway.
    """
    ship_package(passages.sparkSession)
    order = ["direction", "micros", "id"]
    timed = passages.select("id", "direction", tp.ntz_to_micros(F.col("timestamp")).alias("micros"))
    scanned = materialize(timed.repartitionByRange(*order).sortWithinPartitions(*order)
                          .mapInPandas(_gaps, "id long, direction string, micros long, gap long, part int"), "headways")
    # one row per range and direction: the time handed on to the next range
    ranges = scanned.groupBy("direction", "part").agg(F.max("micros").alias("last"))
    before = F.lag("last").over(Window.partitionBy("direction").orderBy("part"))
    handed = ranges.select(F.col("direction").alias("to_direction"), F.col("part").alias("to_part"), before.alias("before")).where("before is not null")
    begins = F.col("gap").isNull() & (F.col("part") == F.col("to_part")) & F.col("direction").eqNullSafe(F.col("to_direction"))
    return (scanned.join(handed, begins, "left")
            .select("id", "direction", tp.ntz_from_micros(F.col("micros")).alias("timestamp"),
                    (F.coalesce("gap", F.col("micros") - F.col("before")) / 1_000_000).alias("headway_s")))


VEHICLE_HEADWAYS_SQL = """
SELECT id, direction, timestamp, CAST(epoch_us(timestamp) - epoch_us(lag(timestamp) OVER same) AS DOUBLE) / 1000000 AS headway_s
FROM passage_log WINDOW same AS (PARTITION BY direction ORDER BY timestamp, id)
"""
