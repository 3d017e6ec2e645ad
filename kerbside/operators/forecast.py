"""Hourly traffic to expect in the week after the stored passages end.

An hour's forecast lies between its mean over all dates and its mean over the
same weekday.  How far it follows the weekday is decided by how much weekdays
differ beyond the scatter between equal weekdays, so noise is not taken for a
weekly pattern.  Only dates since the direction's last lasting change count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions import timeparts as tp
from kerbside.operators.levels import daily_levels
from kerbside.session import materialize

#: Decimals of the forecast.
DECIMALS = 6


def traffic_forecast(passages: DataFrame) -> DataFrame:
    """Expected ``vehicles`` for every direction and hour of the seven dates after the latest one.

    Passages without a direction are one more direction.  Hours without a
    passage count as 0, from the earliest date of the table to its latest.
    An empty table gives no rows.
    """
    hourly = materialize(passages.where("timestamp is not null")
                         .groupBy("direction", F.to_date("timestamp").alias("date"), F.hour("timestamp").alias("hour"))
                         .agg(F.count(F.lit(1)).alias("n")), "hourly")
    span = hourly.agg(F.min("date").alias("first"), F.max("date").alias("last")).first()
    first, last = F.lit(span["first"]).cast("date"), F.lit(span["last"]).cast("date")
    # every direction is followed over all dates, also where it has no passages at either end
    ends = passages.select("direction").distinct().select("direction", F.explode(F.array(first, last)).alias("date"), F.lit(0).alias("n"))
    daily = (hourly.select("direction", "date", "n").unionByName(ends).where("date is not null")
             .groupBy("direction", "date").agg(F.sum("n").alias("vehicles")))
    since = materialize(daily_levels(daily).groupBy("direction").agg(F.max("level_start").alias("since")), "since")

    # slot 1 is the first date of the forecast, and all dates of its weekday before
    slots = (since.select(F.col("direction").alias("way"), "since", F.explode(F.sequence(F.lit(1), F.lit(7))).alias("slot"))
             .select("*", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
             .withColumns({"dates": F.datediff(last, "since") + 1, "weeks": F.floor((F.datediff(last, "since") + F.col("slot")) / 7)}))
    seen = hourly.withColumn("slot", 7 - F.datediff(last, "date") % 7)
    same = F.col("way").eqNullSafe(F.col("direction")) & (slots["slot"] == seen["slot"]) & (slots["hour"] == seen["hour"]) & (F.col("date") >= F.col("since"))
    sums = (slots.join(seen, same, "left").groupBy("way", slots["slot"], slots["hour"], "dates", "weeks")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("total"), F.coalesce(F.sum(F.col("n") * F.col("n")), F.lit(0)).alias("squares")))

    of_hour = Window.partitionBy("way", "hour")
    # in a fixed order, so that rounding never depends on the order of the rows
    of_way = Window.partitionBy("way").orderBy("slot", "hour").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    usual = F.sum("total").over(of_hour) / F.col("dates")
    on_weekday = F.when(F.col("weeks") > 0, F.col("total") / F.col("weeks")).otherwise(F.col("usual"))
    means = sums.withColumn("usual", usual).withColumn("on_weekday", on_weekday)
    gap = F.col("on_weekday") - F.col("usual")
    scatter = F.sum(F.when(F.col("weeks") > 0, F.col("squares") - F.col("total") * F.col("on_weekday"))).over(of_way)
    repeats = F.sum(F.greatest(F.col("weeks") - 1, F.lit(0))).over(of_way)
    between = F.sum(F.col("weeks") * gap * gap).over(of_way) / (24 * 6)
    follow = F.when((F.col("repeats") > 0) & (F.col("between") > 0), F.greatest(F.lit(0.0), 1 - F.col("scatter") / F.col("repeats") / F.col("between")))
    expected = F.col("usual") + F.coalesce(follow, F.lit(0.0)) * gap
    start = tp.ntz_plus_seconds(F.date_add(last, F.col("slot")).cast("timestamp_ntz"), F.col("hour") * 3600)
    return (means.withColumns({"scatter": scatter, "repeats": repeats, "between": between})
            .select(F.col("way").alias("direction"), start.alias("hour_start"), F.round(F.greatest(expected, F.lit(0.0)), DECIMALS).alias("vehicles")))
