"""Report jobs over the stored passage table.

Each function reads ``passage_log`` below ``base_dir`` with its fixed schema
and returns the report; the jobs that keep a file (the speed log, the alert
log, the repaired store) also write it, to ``out`` or to a fresh folder
below the store root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.operators import forecast, headways, levels
from kerbside.operators import periods as P
from kerbside.operators import reports as R
from kerbside.session import fresh_location
from kerbside.sources import stores
from kerbside.sources.tables import read_passage_log


def scan_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored passage, typed by the fixed schema, nothing dropped."""
    return read_passage_log(spark, base_dir)


def report_vehicles_per_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.vehicles_per_direction(read_passage_log(spark, base_dir))


def report_vehicles_above_limit(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.vehicles_above_limit(read_passage_log(spark, base_dir))


def count_by_window(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.count_by_window(read_passage_log(spark, base_dir))


def report_vehicles_per_time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.vehicles_per_time_of_day(read_passage_log(spark, base_dir))


def speeding_by_time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.speeding_by_time_of_day(read_passage_log(spark, base_dir))


def avg_speed_by_time_of_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.avg_speed_by_time_of_day(read_passage_log(spark, base_dir))


def interval_index(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.interval_index(read_passage_log(spark, base_dir))


def time_parts(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.time_parts(read_passage_log(spark, base_dir))


def speed_limit_flags(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.speed_limit_flags(read_passage_log(spark, base_dir))


def traffic_by_hour_and_type(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.traffic_by_hour_and_type(read_passage_log(spark, base_dir))


def busiest_hour_per_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.busiest_hour_per_date(read_passage_log(spark, base_dir))


def slow_traffic_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    return P.slow_traffic_periods(read_passage_log(spark, base_dir))


def speed_quantiles_by_direction(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.speed_quantiles_by_direction(read_passage_log(spark, base_dir))


def report_average_speed_log(spark: SparkSession, base_dir: str, out: str | None = None,
                             cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Q4 written as a text log (overwritten), lines returned in file order."""
    lines = R.average_speed_lines(read_passage_log(spark, base_dir), cfg)
    out = out or fresh_location(spark, "average_speed_per_stream.log")
    stores.write_lines(lines, out, single_file=True)
    return lines


def speed_alert_log(spark: SparkSession, base_dir: str, out: str | None = None,
                    cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """One warning per stored passage at or above the alert speed, also
    written as lines of an alert log."""
    alerts = R.speed_alert_lines(read_passage_log(spark, base_dir), cfg)
    out = out or fresh_location(spark, "speed_alerts.log")
    stores.write_lines(alerts.select(F.col("message").alias("line")), out)
    return alerts


def dedupe_passage_log(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Repair job: drop rows stored twice, keeping the first stored copy, and
    overwrite the passage store with the kept rows."""
    kept = R.dedupe_passages(read_passage_log(spark, base_dir))
    store = store or fresh_location(spark, "passages")
    stores.overwrite(kept.withColumn("date", F.to_date("timestamp")), store, partition_col="date")
    return spark.read.parquet(store).select(*kept.columns)


def write_passages(spark: SparkSession, base_dir: str, store: str | None = None) -> DataFrame:
    """Append the stored passages to a date-partitioned store, skipping ids
    already there, and return the store's content."""
    rows = read_passage_log(spark, base_dir)
    store = store or fresh_location(spark, "passages")
    stores.append_new_rows(rows, store, ["id"])
    return spark.read.parquet(store).select(*rows.columns, "date")


def vehicle_headways(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seconds between each vehicle and the one before it in the same direction."""
    return headways.vehicle_headways(read_passage_log(spark, base_dir))


def traffic_level_shifts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stretches of dates between lasting changes of a direction's daily traffic."""
    return levels.traffic_level_shifts(read_passage_log(spark, base_dir))


def traffic_forecast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vehicles to expect per direction and hour in the week after the stored passages end."""
    return forecast.traffic_forecast(read_passage_log(spark, base_dir))
