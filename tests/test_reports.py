"""Passage reports against DuckDB statements of the same results."""

import os

import duckdb
import pytest

from conftest import data_dir
from kerbside.operators import headways as H
from kerbside.operators import periods as P
from kerbside.operators import reports as R
from kerbside.sources.tables import read_passage_log

PAIRS = [
    (R.vehicles_per_direction, R.VEHICLES_PER_DIRECTION_SQL),
    (R.vehicles_above_limit, R.VEHICLES_ABOVE_LIMIT_SQL),
    (R.count_by_window, R.COUNT_BY_WINDOW_SQL),
    (R.vehicles_per_time_of_day, R.VEHICLES_PER_TIME_OF_DAY_SQL),
    (R.speeding_by_time_of_day, R.SPEEDING_BY_TIME_OF_DAY_SQL),
    (R.avg_speed_by_time_of_day, R.AVG_SPEED_BY_TIME_OF_DAY_SQL),
    (R.interval_index, R.INTERVAL_INDEX_SQL),
    (R.time_parts, R.TIME_PARTS_SQL),
    (R.speed_limit_flags, R.SPEED_LIMIT_FLAGS_SQL),
    (R.speed_alert_lines, R.SPEED_ALERT_LINES_SQL),
    (R.dedupe_passages, R.DEDUPE_PASSAGES_SQL),
    (R.traffic_by_hour_and_type, R.TRAFFIC_BY_HOUR_AND_TYPE_SQL),
    (P.busiest_hour_per_date, P.BUSIEST_HOUR_PER_DATE_SQL),
    (P.slow_traffic_periods, P.SLOW_TRAFFIC_PERIODS_SQL),
    (H.vehicle_headways, H.VEHICLE_HEADWAYS_SQL),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, spark):
    base = data_dir(request.param)
    if not os.path.exists(base):
        pytest.skip(f"no {base}")
    con = duckdb.connect()
    con.execute(f"CREATE VIEW passage_log AS SELECT * FROM '{base}/passage_log.parquet'")
    return read_passage_log(spark, base), con


@pytest.mark.parametrize("report,sql", PAIRS, ids=[p[0].__name__ for p in PAIRS])
def test_report_matches_sql(tables, report, sql):
    df, con = tables
    got = sorted(map(tuple, report(df).collect()), key=repr)
    assert got == sorted(con.execute(sql).fetchall(), key=repr)


def test_speed_log_lines_in_order(tables):
    df, con = tables
    got = [r[0] for r in R.average_speed_lines(df).collect()]
    assert got == [r[0] for r in con.execute(R.AVERAGE_SPEED_LINES_SQL).fetchall()]


def test_time_of_day_sorted(tables):
    df, _ = tables
    rows = R.vehicles_per_time_of_day(df).collect()
    keys = [(r["timestamp"], r["direction"] is not None, r["direction"] or "") for r in rows]
    assert keys == sorted(keys)


def test_quantiles_rank_error(tables):
    df, con = tables
    for r in R.speed_quantiles_by_direction(df).collect():
        speeds = [s for (s,) in con.execute(
            "SELECT speed FROM passage_log WHERE direction = ? AND speed IS NOT NULL", [r["direction"]]).fetchall()]
        n = len(speeds)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.85, r["p85"]), (0.95, r["p95"])):
            assert v in speeds
            le = sum(1 for s in speeds if s <= v)
            assert (q - 0.01) * n <= le <= (q + 0.01) * n + 1
