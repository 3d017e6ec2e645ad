"""Hand-worked report cases."""

import datetime as dt

from pyspark.sql import functions as F

from kerbside import schemas
from kerbside.operators import reports as R


def passages(spark, rows):
    return spark.createDataFrame(rows, schemas.PASSAGE_LOG)


T0 = dt.datetime(2024, 3, 1, 0, 0, 0)


def test_ordinals(spark):
    from kerbside.functions.timeparts import ordinal
    ns = [1, 2, 3, 4, 11, 12, 13, 21, 111]
    df = spark.createDataFrame([(n,) for n in ns], "n int")
    got = [r[0] for r in df.select(ordinal(F.col("n"))).collect()]
    assert got == ["1st", "2nd", "3rd", "4th", "11th", "12th", "13th", "21st", "111th"]


def test_mean_prints_half_up_exactly(spark):
    rows = [(i, "car", "inbound", s, T0) for i, s in enumerate([80.1, 80.1, 80.1, 80.2])]
    [line] = [r[0] for r in R.average_speed_lines(passages(spark, rows)).collect()]
    assert line == "(inbound, 1st 5min, 00:00:00, 80.13 km/h)"


def test_limit_flags(spark):
    rows = [(1, "car", "inbound", 90.0, T0), (2, "car", "inbound", 90.1, T0), (3, "truck", "inbound", 80.0, T0),
            (4, "truck", "inbound", 80.1, T0), (5, "unknown", "inbound", 200.0, T0), (6, None, None, None, T0)]
    got = [r["exceeded_speed_limit"] for r in R.speed_limit_flags(passages(spark, rows)).orderBy("id").collect()]
    assert got == [0, 1, 0, 1, 0, 0]


def test_empty_table_counts_zero(spark):
    assert R.vehicles_above_limit(passages(spark, [])).collect()[0][0] == 0


def test_time_of_day_merges_dates(spark):
    rows = [(1, "car", "inbound", 50.0, dt.datetime(2024, 3, 1, 0, 4, 59)),
            (2, "car", "inbound", 50.0, dt.datetime(2024, 3, 2, 0, 4, 59)),
            (3, "car", "inbound", 50.0, dt.datetime(2024, 3, 2, 0, 5, 0))]
    got = [(r[0], r[2]) for r in R.vehicles_per_time_of_day(passages(spark, rows)).collect()]
    assert got == [("00:00:00", 2), ("00:05:00", 1)]


def test_interval_index_skips_empty_buckets(spark):
    rows = [(1, "car", "inbound", 50.0, dt.datetime(2024, 3, 1, 0, 0, 0)),
            (2, "car", "inbound", 50.0, dt.datetime(2024, 3, 1, 0, 15, 0))]
    got = [r["interval_index"] for r in R.interval_index(passages(spark, rows)).orderBy("five_min_bucket").collect()]
    assert got == [1, 2]


def test_alert_threshold(spark):
    rows = [(1, "car", "inbound", 129.9, T0), (2, None, "inbound", 130.0, T0)]
    got = R.speed_alert_lines(passages(spark, rows)).collect()
    assert [r["message"] for r in got] == ["Speed Alert: Vehicle 2 (unknown) detected with speed 130.00 km/h."]


def test_null_direction_prints_none(spark):
    rows = [(1, "car", None, 50.0, T0), (2, "car", "inbound", None, T0)]
    got = [r[0] for r in R.average_speed_lines(passages(spark, rows)).collect()]
    assert got == ["(None, 1st 5min, 00:00:00, 50.00 km/h)"]
