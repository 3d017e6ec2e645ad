"""Busy and slow stretches of time in the stored passage table.

Passages are first reduced to one row per direction and 5-minute window, with
partial counts on the map side.  Everything after that works on those windows,
whose number grows with the days covered and not with the traffic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import timeparts as tp

#: A mean speed below this share of the usual one, as a fraction, makes a window slow.
SLOW_SHARE = (4, 5)


def _windows(passages: DataFrame, cfg: TrafficConfig) -> DataFrame:
    """Rows, speeds and their sum in tenths per direction and ``slot``, the window's number since 1970."""
    micros, width = tp.ntz_to_micros(F.col("timestamp")), _width(cfg)
    slot = ((micros - F.pmod(micros, width)) / width).cast("long")
    return (passages.groupBy("direction", slot.alias("slot"))
            .agg(F.count(F.lit(1)).alias("vehicles"), F.count("speed").alias("speeds"),
                 F.coalesce(F.sum(tp.tenths(F.col("speed"))), F.lit(0)).alias("tenths")))


def _width(cfg: TrafficConfig) -> Column:
    return F.lit(cfg.bucket_minutes * 60_000_000).cast("long")


def _slots_per_hour(cfg: TrafficConfig) -> int:
    return 60 // cfg.bucket_minutes


def busiest_hour_per_date(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each date and direction the 60 minutes with the most vehicles.

    The hour may start at any window of the date up to 23:00; the earliest of
    equally busy ones is taken.  ``day_count`` counts the whole date.
    """
    hour = _slots_per_hour(cfg)
    day, last = 24 * hour, 23 * hour
    slot = F.pmod("slot", F.lit(day))
    newest = F.least(slot, F.lit(last))
    spans = (_windows(passages, cfg)
             .select("direction", (F.col("slot") - slot).alias("midnight"), "vehicles", newest.alias("newest"),
                     F.explode(F.sequence(F.greatest(slot - hour + 1, F.lit(0)), newest)).alias("start"))
             # a window lies in several spans, but counts for the day in one of them only
             .groupBy("direction", "midnight", "start")
             .agg(F.sum("vehicles").alias("vehicles"),
                  F.sum(F.when(F.col("start") == F.col("newest"), F.col("vehicles")).otherwise(0)).alias("own")))
    best = F.max(F.struct("vehicles", (-F.col("start")).alias("before"))).alias("best")
    start = tp.ntz_from_micros((F.col("midnight") - F.col("best.before")) * _width(cfg))
    return (spans.groupBy("direction", "midnight").agg(best, F.sum("own").alias("day_count"))
            .select(F.to_date(start).alias("date"), "direction", start.alias("hour_start"),
                    F.col("best.vehicles").alias("vehicle_count"), "day_count"))


def slow_traffic_periods(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Runs of adjacent windows in which a direction moves much slower than usual at that time of day.

    Means are compared as whole numbers, so exactly the limit is not slow.
    """
    windows = _windows(passages, cfg).withColumn("time_of_day", F.pmod("slot", F.lit(24 * _slots_per_hour(cfg))))
    usual = Window.partitionBy("direction", "time_of_day")
    whole = lambda c: c.cast("decimal(18,0)")
    part, of = SLOW_SHARE
    slow = (windows.withColumn("usual_tenths", F.sum("tenths").over(usual)).withColumn("usual_speeds", F.sum("speeds").over(usual))
            .where((F.col("speeds") > 0) & (whole(F.col("tenths")) * whole(F.col("usual_speeds")) * of
                                            < whole(F.col("usual_tenths")) * whole(F.col("speeds")) * part)))
    # adjacent windows keep the same distance to their rank
    rank = F.row_number().over(Window.partitionBy("direction").orderBy("slot"))
    return (slow.withColumn("run", F.col("slot") - rank).groupBy("direction", "run")
            .agg(F.min("slot").alias("first"), F.max("slot").alias("last"), F.count(F.lit(1)).alias("windows"),
                 F.sum("vehicles").alias("vehicles"), F.sum("tenths").alias("tenths"), F.sum("speeds").alias("speeds"))
            .select("direction", tp.ntz_from_micros(F.col("first") * _width(cfg)).alias("period_start"),
                    tp.ntz_from_micros((F.col("last") + 1) * _width(cfg)).alias("period_end"), "windows", "vehicles",
                    (F.col("tenths").cast("double") / (F.lit(10.0) * F.col("speeds"))).alias("mean_speed")))


# DuckDB statements of the same results, over a ``passage_log`` view.
BUSIEST_HOUR_PER_DATE_SQL = """
WITH days AS (SELECT CAST(timestamp AS DATE) AS date, direction, count(*) AS day_count FROM passage_log GROUP BY ALL),
spans AS (SELECT days.*, date + to_minutes(5 * k) AS hour_start FROM days, range(277) AS starts(k)),
counted AS (
  SELECT s.date, s.direction, s.hour_start, count(*) AS vehicle_count, s.day_count
  FROM spans s JOIN passage_log p ON p.direction IS NOT DISTINCT FROM s.direction
   AND p.timestamp >= s.hour_start AND p.timestamp < s.hour_start + INTERVAL 60 MINUTE
  GROUP BY ALL)
SELECT date, direction, hour_start, vehicle_count, day_count FROM counted
QUALIFY row_number() OVER (PARTITION BY date, direction ORDER BY vehicle_count DESC, hour_start) = 1
"""

SLOW_TRAFFIC_PERIODS_SQL = """
WITH windows AS (
  SELECT direction, time_bucket(INTERVAL 5 MINUTE, timestamp) AS start, count(*) AS vehicles,
         count(speed) AS speeds, sum(CAST(round(speed * 10) AS BIGINT)) AS tenths
  FROM passage_log GROUP BY ALL),
compared AS (
  SELECT *, sum(tenths) OVER usual AS usual_tenths, sum(speeds) OVER usual AS usual_speeds
  FROM windows WINDOW usual AS (PARTITION BY direction, CAST(start AS TIME))),
slow AS (
  SELECT *, start - to_minutes(5 * row_number() OVER (PARTITION BY direction ORDER BY start)) AS run
  FROM compared WHERE speeds > 0 AND 5 * tenths * usual_speeds < 4 * usual_tenths * speeds)
SELECT direction, min(start) AS period_start, max(start) + INTERVAL 5 MINUTE AS period_end, count(*) AS windows,
       CAST(sum(vehicles) AS BIGINT) AS vehicles, CAST(sum(tenths) AS DOUBLE) / (10.0 * sum(speeds)) AS mean_speed
FROM slow GROUP BY direction, run
"""
