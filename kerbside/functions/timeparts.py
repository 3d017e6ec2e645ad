"""Time-of-day parts and labels used by the reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def five_min_bucket(ts: Column, minutes: int = 5) -> Column:
    """Bucket of the hour, 0..11 for 5-minute buckets."""
    return F.floor(F.minute(ts) / F.lit(minutes))


def bucket_label(hour: Column, bucket: Column, minutes: int = 5) -> Column:
    """Zero-padded ``HH:MM:00`` of a bucket start."""
    return F.format_string("%02d:%02d:00", hour.cast("int"), (bucket * minutes).cast("int"))


def time_label(ts: Column, minutes: int = 5) -> Column:
    """``HH:MM:00`` of the start of the bucket holding ``ts``."""
    return bucket_label(F.hour(ts), five_min_bucket(ts, minutes), minutes)


def ordinal(n: Column) -> Column:
    """1st, 2nd, 3rd, 4th ...; 11th to 13th in every hundred."""
    last = n % 10
    teen = (n % 100).between(11, 13)
    suffix = (F.when(teen, "th")
              .when(last == 1, "st")
              .when(last == 2, "nd")
              .when(last == 3, "rd")
              .otherwise("th"))
    return F.concat(n.cast("string"), suffix)


def floor_div(a: Column, b: Column) -> Column:
    """Integer division rounding toward minus infinity.

    ``a - pmod(a, b)`` is an exact multiple of ``b``, so the quotient is exact
    for any magnitude below 2**53.
    """
    return ((a - F.pmod(a, b)) / b).cast("long")


def hundredths_text(h: Column) -> Column:
    """Fixed two-decimal text of an integer number of hundredths."""
    mag = F.abs(h)
    return F.concat(F.when(h < 0, F.lit("-")).otherwise(F.lit("")),
                    floor_div(mag, F.lit(100)).cast("string"), F.lit("."),
                    F.lpad((mag % 100).cast("string"), 2, "0"))


def mean_hundredths(sum_tenths: Column, n: Column) -> Column:
    """Mean of one-decimal values, as hundredths rounded half up.

    With ``s`` the sum in tenths and ``n`` the count, the mean in hundredths is
    ``10 s / n``; adding half a unit and flooring gives ``(20 s + n) div 2n``.
    Working in integers keeps exact ties exact, where a double mean printed
    with ``%.2f`` would depend on summation order.
    """
    return floor_div(F.lit(20) * sum_tenths + n, F.lit(2) * n)


def tenths(speed: Column) -> Column:
    """A one-decimal speed as an exact integer number of tenths."""
    return F.round(speed * 10).cast("long")


# Spark applies the session time zone when it adds to or subtracts zoneless
# timestamps, so a wall-clock time inside a daylight-saving gap moves by an
# hour.  The helpers below work on calendar parts and dates only, so they
# give the same wall-clock result in every session time zone.

_MICROS_PER_DAY = 86_400_000_000


def ntz_to_micros(ts: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zoneless timestamp."""
    seconds = F.date_part(F.lit("SECOND"), ts)
    return (F.unix_date(F.to_date(ts)).cast("long") * F.lit(_MICROS_PER_DAY)
            + F.hour(ts).cast("long") * F.lit(3_600_000_000)
            + F.minute(ts).cast("long") * F.lit(60_000_000)
            + (seconds * 1_000_000).cast("long"))


def ntz_from_micros(m: Column) -> Column:
    """The zoneless timestamp ``m`` microseconds after 1970-01-01 00:00."""
    day = floor_div(m, F.lit(_MICROS_PER_DAY))
    rem = m - day * F.lit(_MICROS_PER_DAY)
    date = F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int"))
    hours = (rem / F.lit(3_600_000_000)).cast("int")
    minutes = ((rem % F.lit(3_600_000_000)) / F.lit(60_000_000)).cast("int")
    seconds = ((rem % F.lit(60_000_000)).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(8,6)")
    return F.make_timestamp_ntz(F.year(date), F.month(date), F.dayofmonth(date), hours, minutes, seconds)


def ntz_plus_seconds(ts: Column, seconds: Column) -> Column:
    """A zoneless timestamp moved by whole seconds, on the wall clock."""
    return ntz_from_micros(ntz_to_micros(ts) + seconds.cast("long") * F.lit(1_000_000))
