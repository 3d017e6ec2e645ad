"""Segment file names: building them and reading positions back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The leftmost "A-of-B-C-of-D" in a segment name: outer piece A of B, inner
# segment C of D.
POSITION_PATTERN = r"(\d+)-of-(\d+)-(\d+)-of-(\d+)"

# Extensions the folder runner processes, matched ignoring case.
FOLDER_EXTENSIONS = (".mp4", ".avi", ".mov", ".mkv")


def base_name(name: Column) -> Column:
    """The name up to its last '.', or the whole name when it has no dot."""
    ext = F.substring_index(name, ".", -1)
    return F.when(F.instr(name, ".") > 0,
                  name.substr(F.lit(1), F.length(name) - F.length(ext) - 1)).otherwise(name)


def extension(name: Column) -> Column:
    """The part after the last '.', or null without a dot."""
    return F.when(F.instr(name, ".") > 0, F.substring_index(name, ".", -1))


def position_part(name: Column, group: int) -> Column:
    """One number of the position, null when absent or beyond a 32-bit int."""
    raw = F.regexp_extract(name, POSITION_PATTERN, group)
    return F.when(raw != "", raw.try_cast("int"))


def positions(name: Column) -> dict:
    """outer_no, outer_count, inner_no, inner_count and has_position."""
    parts = {k: position_part(name, i) for i, k in
             enumerate(["outer_no", "outer_count", "inner_no", "inner_count"], start=1)}
    has = F.coalesce(F.regexp_like(name, F.lit(POSITION_PATTERN)), F.lit(False))
    for c in parts.values():
        has = has & c.isNotNull()
    parts = {k: F.when(has, c) for k, c in parts.items()}
    parts["has_position"] = has
    return parts


def folder_ok(name: Column) -> Column:
    low = F.lower(name)
    cond = F.lit(False)
    for ext in FOLDER_EXTENSIONS:
        cond = cond | low.endswith(ext)
    return F.coalesce(cond, F.lit(False))
