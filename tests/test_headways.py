"""Headways where ranges of rows begin and end within a direction."""

import datetime as dt
import random

from kerbside import schemas
from kerbside.operators.headways import vehicle_headways


def test_headways_run_on_across_ranges(spark):
    draw = random.Random(2)
    start = dt.datetime(2024, 3, 30, 23, 0)
    rows = [(i, "car", draw.choice(["inbound", "inbound", "outbound", "", None]), 50.0, start + dt.timedelta(seconds=draw.choice([0, 7, draw.randrange(90_000)]), microseconds=i % 3))
            for i in range(600)]
    before, want = {}, {}
    for i, _, direction, _, at in sorted(rows, key=lambda r: (r[4], r[0])):
        want[i] = (at - before[direction]) / dt.timedelta(seconds=1) if direction in before else None
        before[direction] = at
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = vehicle_headways(spark.createDataFrame(rows, schemas.PASSAGE_LOG)).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert {r.id: r.headway_s for r in got} == want and len(got) == len(rows)
    assert vehicle_headways(spark.createDataFrame([], schemas.PASSAGE_LOG)).count() == 0
