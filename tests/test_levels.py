"""Levels of daily traffic against every possible cut."""

import datetime as dt
import math
from fractions import Fraction

import numpy as np
import pytest

from kerbside import schemas
from kerbside.operators.levels import cut_levels, traffic_level_shifts


def cuts(n, least):
    """All ways to cut n dates into levels, as lists of starts."""
    yield [0]
    for last in range(least, n - least + 1):
        yield from ([*starts, last] for starts in cuts(last, least))


def best_cut(counts, least):
    deviation = lambda part: sum(x * x for x in part) - Fraction(sum(part) ** 2, len(part))
    n = len(counts)
    penalty = 2 * float(deviation(counts)) / n * math.log(n)
    scored = [(float(sum(deviation(counts[a:b]) for a, b in zip(s, [*s[1:], n]))) + penalty * (len(s) - 1), len(s), s) for s in cuts(n, least)]
    least_total = min(scored)[0]
    return min(s[1:] for s in scored if s[0] <= least_total + 1e-7)[1]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_a_search_of_all(seed):
    random = np.random.default_rng(seed)
    n = int(random.integers(5, 18))
    counts = [int(x) for x in np.repeat(random.integers(0, 40, 6), 3)[:n] + random.integers(0, 3 + seed, n)]
    assert cut_levels(np.array(counts, float), 3) == best_cut(counts, 3)


def test_ties_and_constant_traffic():
    assert cut_levels(np.full(60, 5.0)) == [0]
    assert cut_levels(np.array([0.0] * 13)) == [0] and cut_levels(np.array([9.0])) == [0]
    assert cut_levels(np.repeat([10.0, 90.0, 10.0], 20)) == [0, 20, 40]


def test_levels_by_direction(spark):
    """A road that loses half its traffic, with a day without any, made up for the test."""
    first = dt.datetime(2024, 2, 20)
    counts = {"inbound": [20] * 15 + [10] * 5 + [0] + [10] * 10, None: [3], "outbound": [4, 0, 4]}
    rows = [(0, "car", d, 50.0, first + dt.timedelta(days=i, minutes=k)) for d, days in counts.items() for i, n in enumerate(days) for k in range(n)]
    got = sorted(map(tuple, traffic_level_shifts(spark.createDataFrame(rows, schemas.PASSAGE_LOG)).collect()), key=lambda r: (str(r[0]), r[1]))
    day = lambda i: (first + dt.timedelta(days=i)).date()
    mean = 150 / 16
    assert got == [(None, day(0), day(0), 1, 3.0, None), ("inbound", day(0), day(14), 15, 20.0, None), ("inbound", day(15), day(30), 16, mean, mean - 20),
                   ("outbound", day(0), day(2), 3, 8 / 3, None)]
    assert traffic_level_shifts(spark.createDataFrame([], schemas.PASSAGE_LOG)).count() == 0
