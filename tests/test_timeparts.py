"""Wall-clock arithmetic on zoneless timestamps ignores the session zone."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kerbside.functions import timeparts as tp


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Kathmandu"])
def test_plus_seconds_across_daylight_saving_gap(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(dt.datetime(2024, 3, 10, 1, 59, 30, 250000), 60),
                                    (dt.datetime(2024, 3, 10, 2, 30, 0), 3600),
                                    (dt.datetime(1969, 12, 31, 23, 59, 59), 2)],
                                   "t timestamp_ntz, s int")
        got = [r[0] for r in df.select(tp.ntz_plus_seconds(F.col("t"), F.col("s"))).collect()]
        assert got == [dt.datetime(2024, 3, 10, 2, 0, 30, 250000), dt.datetime(2024, 3, 10, 3, 30, 0),
                       dt.datetime(1970, 1, 1, 0, 0, 1)]
        micros = [r[0] for r in df.select(tp.ntz_to_micros(F.col("t"))).collect()]
        assert micros[1] == (dt.datetime(2024, 3, 10, 2, 30) - dt.datetime(1970, 1, 1)) // dt.timedelta(microseconds=1)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
