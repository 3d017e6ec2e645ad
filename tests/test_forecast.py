"""Forecasts against held-back dates and against sums over plain lists."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kerbside import schemas
from kerbside.operators.forecast import traffic_forecast
from kerbside.sources.tables import read_passage_log

DAY = dt.timedelta(days=1)


def by_hour(passages):
    rows = passages.groupBy("direction", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour")).count().collect()
    return Counter({(r.direction, dt.datetime.combine(r.date, dt.time(r.hour))): r["count"] for r in rows})


@pytest.mark.parametrize("name, dates", [("sf0.001", 14), ("sf0.01", 14), ("sf0.01", 21)])
def test_forecast_beats_repeating_the_last_week(spark, name, dates):
    log = read_passage_log(spark, data_dir(name))
    first = log.agg(F.min(F.to_date("timestamp"))).first()[0]
    cut = first + dates * DAY
    got = {(r.direction, r.hour_start): r.vehicles for r in traffic_forecast(log.where(F.to_date("timestamp") < F.lit(cut))).collect()}
    counts = by_hour(log)
    assert len(got) == 168 * log.where(F.to_date("timestamp") < F.lit(cut)).select("direction").distinct().count()
    assert min(t for _, t in got) == dt.datetime.combine(cut, dt.time()) and min(got.values()) >= 0
    repeated = sum(abs(counts[d, t] - counts[d, t - 7 * DAY]) for d, t in got)
    assert sum(abs(counts[k] - v) for k, v in got.items()) <= 0.9 * repeated


def passages(spark, counts):
    """``counts``: passages at 8 o'clock by direction and day, made up for the test."""
    first = dt.datetime(2024, 2, 26, 8)
    return spark.createDataFrame([(0, "car", d, 50.0, first + i * DAY + dt.timedelta(seconds=k)) for d, days in counts.items() for i, n in enumerate(days)
                                  for k in range(n)], schemas.PASSAGE_LOG)


def test_weekdays_levels_and_gaps(spark):
    """Free Sundays are followed, a closed road is forecast at its new level, and a direction without recent traffic fades."""
    counts = {"inbound": [20, 20, 20, 20, 20, 20, 0] * 4, "outbound": [90] * 14 + [10] * 14, None: [7] + [0] * 27}
    got = {(r.direction, r.hour_start): r.vehicles for r in traffic_forecast(passages(spark, counts)).collect()}
    assert len(got) == 3 * 168
    at = lambda d: [got[d, dt.datetime(2024, 3, 25, 8) + i * DAY] for i in range(7)]
    assert at("inbound") == [20] * 6 + [0] and at("outbound") == [10] * 7
    assert at(None) == [0.25] * 7 or max(at(None)) <= 7 / 4
    assert all(v == 0 for (_, t), v in got.items() if t.hour != 8)


def test_short_and_empty_tables(spark):
    got = traffic_forecast(passages(spark, {"inbound": [4, 0, 2]})).collect()
    assert len(got) == 168 and {r.vehicles for r in got} == {0.0, 2.0}
    assert traffic_forecast(passages(spark, {})).count() == 0
