"""Reports over stored passages (id, vehicle_type, direction, speed, timestamp).

All reports are single-pass aggregations: Spark combines partial counts and
sums on the map side, so the shuffle carries one row per group and partition
however skewed a direction or time bucket is.  Speeds are summed as exact
integer tenths, which makes means independent of summation order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import speed as spd
from kerbside.functions import timeparts as tp


def time_parts(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Date, hour, minute, second, bucket and bucket label of each passage."""
    ts = F.col("timestamp")
    return passages.select(
        "id",
        F.to_date(ts).alias("date"),
        F.hour(ts).alias("hour_of_day"),
        F.minute(ts).alias("minute_of_hour"),
        F.second(ts).alias("second_of_minute"),
        tp.five_min_bucket(ts, cfg.bucket_minutes).cast("int").alias("five_min_bucket"),
        tp.time_label(ts, cfg.bucket_minutes).alias("time_label"),
    )


def speed_limit_flags(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each passage with ``exceeded_speed_limit`` 1 or 0."""
    return passages.select(
        "id", "vehicle_type", "speed",
        spd.speed_limit_flag(F.col("vehicle_type"), F.col("speed"), cfg).alias("exceeded_speed_limit"))


def vehicles_per_direction(passages: DataFrame) -> DataFrame:
    """Q1: stored passages per direction, null direction its own row."""
    return passages.groupBy("direction").agg(F.count(F.lit(1)).alias("vehicle_count"))


def vehicles_above_limit(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Q2: one row, the number of passages over their type's limit.

    The limit test is a plain filter, so it reaches the Parquet scan; a global
    count still yields one row, 0 on empty input.
    """
    return (passages.filter(spd.limit_condition(F.col("vehicle_type"), F.col("speed"), cfg))
            .agg(F.count(F.lit(1)).alias("total_exceeded")))


def count_by_window(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Passages per date, tumbling window and direction."""
    width = f"{cfg.bucket_minutes} minutes"
    return (passages
            .groupBy(F.to_date("timestamp").alias("date"),
                     F.window("timestamp", width).alias("w"), "direction")
            .agg(F.count(F.lit(1)).alias("count"))
            .select("date", F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), "direction", "count"))


def vehicles_per_time_of_day(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Q3: passages per bucket time of day and direction, dates merged.

    One aggregation replaces count-per-date-then-sum: grouping by the label
    directly gives the same totals with one shuffle.  Ordered by label, then
    direction with nulls first.
    """
    return (passages
            .groupBy(tp.time_label(F.col("timestamp"), cfg.bucket_minutes).alias("timestamp"), "direction")
            .agg(F.count(F.lit(1)).alias("total_count"))
            .orderBy(F.col("timestamp").asc(), F.col("direction").asc_nulls_first()))


def speeding_by_time_of_day(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Vehicles and speeders per bucket time of day and direction."""
    flag = spd.exceeds_limit(F.col("vehicle_type"), F.col("speed"), cfg)
    return (passages
            .groupBy(tp.time_label(F.col("timestamp"), cfg.bucket_minutes).alias("timestamp"), "direction")
            .agg(F.count(F.lit(1)).alias("total_count"),
                 F.count_if(flag).cast("long").alias("speeding_count")))


def _speed_groups(passages: DataFrame, cfg: TrafficConfig) -> DataFrame:
    ts = F.col("timestamp")
    return (passages
            .groupBy("direction", F.hour(ts).alias("hour_of_day"),
                     tp.five_min_bucket(ts, cfg.bucket_minutes).alias("five_min_bucket"))
            .agg(F.sum(tp.tenths(F.col("speed"))).alias("sum_tenths"),
                 F.count("speed").alias("n_speeds")))


def _mean_from_tenths(sum_tenths, n):
    return F.when(n > 0, sum_tenths.cast("double") / (F.lit(10.0) * n.cast("double")))


def avg_speed_by_time_of_day(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Q4 groups: mean speed per direction, hour and bucket, dates merged."""
    return (_speed_groups(passages, cfg)
            .select("direction", "hour_of_day", "five_min_bucket",
                    _mean_from_tenths(F.col("sum_tenths"), F.col("n_speeds")).alias("average_speed")))


def _indexed(groups: DataFrame) -> DataFrame:
    # At most 24 * 12 groups per direction survive the aggregation, so the
    # per-direction window sorts a bounded number of rows.
    w = Window.partitionBy("direction").orderBy("hour_of_day", "five_min_bucket")
    return groups.withColumn("interval_index", F.row_number().over(w))


def interval_index(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each direction's non-empty buckets numbered from 1 in time order."""
    return (_indexed(_speed_groups(passages, cfg))
            .select("direction", "hour_of_day", "five_min_bucket", "interval_index"))


def average_speed_lines(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Q4 as text: ``(inbound, 1st 5min, 00:00:00, 89.29 km/h)`` per bucket.

    Lines come ordered by direction (null first), hour and bucket; a group
    without any speed has no line.  A null direction prints as ``None``.
    """
    g = _indexed(_speed_groups(passages, cfg)).filter(F.col("n_speeds") > 0)
    mean_text = tp.hundredths_text(tp.mean_hundredths(F.col("sum_tenths"), F.col("n_speeds")))
    line = F.concat(F.lit("("), F.coalesce(F.col("direction"), F.lit("None")), F.lit(", "),
                    tp.ordinal(F.col("interval_index")), F.lit(" 5min, "),
                    tp.bucket_label(F.col("hour_of_day"), F.col("five_min_bucket"), cfg.bucket_minutes),
                    F.lit(", "), mean_text, F.lit(" km/h)"))
    return (g.select(line.alias("line"), "direction", "hour_of_day", "five_min_bucket")
            .orderBy(F.col("direction").asc_nulls_first(), "hour_of_day", "five_min_bucket")
            .select("line"))


def speed_alert_lines(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """One warning per stored passage at or above the alert speed."""
    return (passages.filter(F.col("speed") >= F.lit(cfg.alert_speed))
            .select(F.col("id").alias("vehicle_id"), "vehicle_type", "speed",
                    spd.alert_message(F.col("id"), F.col("vehicle_type"), F.col("speed")).alias("message")))


def speed_quantiles_by_direction(passages: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 85th and 95th percentile speed per direction.

    ``percentile_approx`` keeps a mergeable sketch per partition, so a
    direction holding most rows is still aggregated in parallel; with the
    default accuracy the rank error is at most n / 10000.
    """
    q = F.percentile_approx("speed", [0.5, 0.85, 0.95], accuracy)
    return (passages.filter(F.col("direction").isNotNull() & F.col("speed").isNotNull())
            .groupBy("direction")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("direction", "n", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p85"), F.col("q")[2].alias("p95")))


def traffic_by_hour_and_type(passages: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Vehicles, mean speed and speeders per hour of day, direction and type.

    Dates are merged, as in the other time-of-day reports; the mean is over
    non-null speeds, computed from exact tenths.
    """
    flag = spd.exceeds_limit(F.col("vehicle_type"), F.col("speed"), cfg)
    return (passages
            .groupBy(F.hour("timestamp").alias("hour_of_day"), "direction", "vehicle_type")
            .agg(F.count(F.lit(1)).alias("vehicles"),
                 F.sum(tp.tenths(F.col("speed"))).alias("_s"), F.count("speed").alias("_n"),
                 F.count_if(flag).cast("long").alias("speeding"))
            .select("hour_of_day", "direction", "vehicle_type", "vehicles",
                    _mean_from_tenths(F.col("_s"), F.col("_n")).alias("mean_speed"), "speeding"))


def dedupe_passages(passages: DataFrame) -> DataFrame:
    """Keep the smallest id of each set of rows equal in every other column.

    The other four columns are the grouping key (nulls group together), so
    the aggregation alone yields the kept rows; partial aggregation collapses
    a hot set of copies before the shuffle.
    """
    return (passages.groupBy("vehicle_type", "direction", "speed", "timestamp")
            .agg(F.min("id").alias("id"))
            .select("id", "vehicle_type", "direction", "speed", "timestamp"))


# DuckDB statements over a ``passage_log`` view stating what the reports
# above return; the tests compare each report with its statement.
VEHICLES_PER_DIRECTION_SQL = """
SELECT direction, count(*)::BIGINT AS vehicle_count FROM passage_log GROUP BY direction
"""

VEHICLES_ABOVE_LIMIT_SQL = """
SELECT count(*) FILTER (WHERE (vehicle_type = 'car' AND speed > 90)
                          OR (vehicle_type = 'truck' AND speed > 80))::BIGINT AS total_exceeded
FROM passage_log
"""

COUNT_BY_WINDOW_SQL = """
SELECT CAST("timestamp" AS DATE) AS date,
       date_trunc('hour', "timestamp") + to_minutes(CAST(minute("timestamp") // 5 * 5 AS BIGINT)) AS window_start,
       date_trunc('hour', "timestamp") + to_minutes(CAST(minute("timestamp") // 5 * 5 + 5 AS BIGINT)) AS window_end,
       direction, count(*)::BIGINT AS count
FROM passage_log GROUP BY ALL
"""

VEHICLES_PER_TIME_OF_DAY_SQL = """
SELECT printf('%02d:%02d:00', hour("timestamp"), minute("timestamp") // 5 * 5) AS "timestamp",
       direction, count(*)::BIGINT AS total_count
FROM passage_log GROUP BY ALL ORDER BY 1, 2 NULLS FIRST
"""

SPEEDING_BY_TIME_OF_DAY_SQL = """
SELECT printf('%02d:%02d:00', hour("timestamp"), minute("timestamp") // 5 * 5) AS "timestamp",
       direction, count(*)::BIGINT AS total_count,
       count(*) FILTER (WHERE (vehicle_type = 'car' AND speed > 90)
                          OR (vehicle_type = 'truck' AND speed > 80))::BIGINT AS speeding_count
FROM passage_log GROUP BY ALL
"""

AVG_SPEED_BY_TIME_OF_DAY_SQL = """
SELECT direction, hour("timestamp")::INTEGER AS hour_of_day,
       (minute("timestamp") // 5)::BIGINT AS five_min_bucket,
       CASE WHEN count(speed) > 0
            THEN sum(round(speed * 10)::BIGINT)::DOUBLE / (10.0 * count(speed)) END AS average_speed
FROM passage_log GROUP BY ALL
"""

INTERVAL_INDEX_SQL = """
SELECT direction, hour_of_day, five_min_bucket,
       (row_number() OVER (PARTITION BY direction ORDER BY hour_of_day, five_min_bucket))::INTEGER AS interval_index
FROM (SELECT DISTINCT direction, hour("timestamp")::INTEGER AS hour_of_day,
             (minute("timestamp") // 5)::BIGINT AS five_min_bucket FROM passage_log)
"""

TIME_PARTS_SQL = """
SELECT id, CAST("timestamp" AS DATE) AS date, hour("timestamp")::INTEGER AS hour_of_day,
       minute("timestamp")::INTEGER AS minute_of_hour, second("timestamp")::INTEGER AS second_of_minute,
       (minute("timestamp") // 5)::INTEGER AS five_min_bucket,
       printf('%02d:%02d:00', hour("timestamp"), minute("timestamp") // 5 * 5) AS time_label
FROM passage_log
"""

SPEED_LIMIT_FLAGS_SQL = """
SELECT id, vehicle_type, speed,
       CASE WHEN (vehicle_type = 'car' AND speed > 90) OR (vehicle_type = 'truck' AND speed > 80)
            THEN 1 ELSE 0 END::INTEGER AS exceeded_speed_limit
FROM passage_log
"""

AVERAGE_SPEED_LINES_SQL = """
WITH g AS (
  SELECT direction, hour("timestamp") AS h, minute("timestamp") // 5 AS b,
         sum(round(speed * 10)::BIGINT) AS s, count(speed) AS c
  FROM passage_log GROUP BY ALL),
n AS (SELECT *, row_number() OVER (PARTITION BY direction ORDER BY h, b) AS k FROM g)
SELECT '(' || coalesce(direction, 'None') || ', ' || k ||
       CASE WHEN k % 100 BETWEEN 11 AND 13 THEN 'th' WHEN k % 10 = 1 THEN 'st'
            WHEN k % 10 = 2 THEN 'nd' WHEN k % 10 = 3 THEN 'rd' ELSE 'th' END ||
       ' 5min, ' || printf('%02d:%02d:00', h, b * 5) || ', ' ||
       printf('%d.%02d', ((20 * s + c) // (2 * c)) // 100, ((20 * s + c) // (2 * c)) % 100) || ' km/h)' AS line
FROM n WHERE c > 0
ORDER BY direction NULLS FIRST, h, b
"""

SPEED_ALERT_LINES_SQL = """
SELECT id AS vehicle_id, vehicle_type, speed,
       'Speed Alert: Vehicle ' || id || ' (' || coalesce(vehicle_type, 'unknown') || ') detected with speed '
       || printf('%.2f', speed) || ' km/h.' AS message
FROM passage_log WHERE speed >= 130
"""

DEDUPE_PASSAGES_SQL = """
SELECT min(id) AS id, vehicle_type, direction, speed, "timestamp"
FROM passage_log GROUP BY vehicle_type, direction, speed, "timestamp"
"""

TRAFFIC_BY_HOUR_AND_TYPE_SQL = """
SELECT hour("timestamp")::INTEGER AS hour_of_day, direction, vehicle_type, count(*)::BIGINT AS vehicles,
       CASE WHEN count(speed) > 0
            THEN sum(round(speed * 10)::BIGINT)::DOUBLE / (10.0 * count(speed)) END AS mean_speed,
       count(*) FILTER (WHERE (vehicle_type = 'car' AND speed > 90)
                          OR (vehicle_type = 'truck' AND speed > 80))::BIGINT AS speeding
FROM passage_log GROUP BY ALL
"""

SCAN_PASSAGES_SQL = """
SELECT id, vehicle_type, direction, speed, "timestamp" FROM passage_log
"""
