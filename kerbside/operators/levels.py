"""Lasting changes of a direction's daily traffic.

The counts of all dates are cut into levels.  Every further level must lower the
squared deviations from the level means by more than a penalty that grows with
the overall scatter, so single odd days and mere noise cut nothing.  Passages are
counted by date first; the cut works on one number per date and direction.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import ship_package

#: Dates in a level at least.
LEAST_DATES = 7
LEVELS = "direction string, level_start date, level_end date, dates long, mean_count double, change double"


def cut_levels(counts: np.ndarray, least: int = LEAST_DATES) -> list[int]:
    """First places of the levels that make deviations plus penalties least.

    Of equal totals the one with fewer levels counts, then the one whose levels
    start earlier where they first differ.
    """
    n = len(counts)
    centred = counts - np.round(counts.mean())
    sums, squares = (np.concatenate([[0.0], np.cumsum(centred ** power)]) for power in (1, 2))
    scatter = squares[n] - sums[n] ** 2 / n
    penalty, close = 2 * scatter / n * np.log(n), 1e-9 * (scatter + 1)
    # for the first j dates: the least total and the starts of its levels
    total, starts = np.full(n + 1, np.inf), [[] for _ in range(n + 1)]
    total[0] = -penalty
    for j in range(least, n + 1):
        i = np.arange(j - least + 1)
        totals = total[i] + penalty + squares[j] - squares[i] - (sums[j] - sums[i]) ** 2 / (j - i)
        best = np.flatnonzero(totals <= totals.min() + close)
        starts[j] = min(([*starts[k], int(k)] for k in best), key=lambda s: (len(s), s))
        total[j] = totals.min()
    return starts[n] or [0]


def traffic_level_shifts(passages: DataFrame) -> DataFrame:
    """Levels of each direction's daily counts, with the change from the level before.

    Dates without a passage between the first and the last count as 0.
    """
    return daily_levels(passages.groupBy("direction", F.to_date("timestamp").alias("date")).agg(F.count(F.lit(1)).alias("vehicles")))


def daily_levels(daily: DataFrame) -> DataFrame:
    """The levels of ``vehicles`` by ``direction`` and ``date``, one row each; missing dates in between count as 0."""
    ship_package(daily.sparkSession)

    def levels(days: pd.DataFrame) -> pd.DataFrame:
        places = np.array([day.toordinal() for day in days["date"]])
        first = int(places.min())
        counts = np.zeros(places.max() - first + 1)
        counts[places - first] = days["vehicles"]
        starts = cut_levels(counts)
        ends = [*starts[1:], len(counts)]
        means = [counts[a:b].mean() for a, b in zip(starts, ends)]
        date = lambda place: dt.date.fromordinal(first + place)
        return pd.DataFrame({"direction": days["direction"].iloc[0], "level_start": [date(a) for a in starts], "level_end": [date(b - 1) for b in ends],
                             "dates": np.subtract(ends, starts), "mean_count": means, "change": pd.array([None, *np.diff(means)], "Float64")})

    return daily.groupBy("direction").applyInPandas(levels, LEVELS)
