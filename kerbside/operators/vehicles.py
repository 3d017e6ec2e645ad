"""Vehicles behind the tracks: tracks that missed frames split, or that merged, count once.

A track that ends goes on at a birth nearby within a few frames.  Ends thus
point to later ends.  The tracks of a block of frames meet in one group, so they
move once, and there each end is led as far as the block goes.  Only the few that
go on in a later block are followed by joins, twice as far each round.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import timeparts as tp
from kerbside.operators.tracking import REC, nearest_rows
from kerbside.session import materialize, ship_package

#: Frames in which a vehicle may be missed before its next track begins.
MISSED_FRAMES = 5
END = [REC, "tail_frame", "tail_idx"]
#: Frames over which one task keeps a running count.
SWEEP_FRAMES = 3000
#: Frames whose tracks meet in one group.
BLOCK_FRAMES = 15_000
END_SCHEMA = (f"{REC} long, tail_frame long, tail_idx int, tail_cy int, birth_frame long, birth_idx int, head_cy int, "
              "tracks long, passages long, longest int, to_frame long, to_idx int, leaves boolean")


def by_block(tracks: DataFrame) -> DataFrame:
    """Tracks with the ``block`` of frames in which they end, and again for each other block whose ends may go on at their birth."""
    block = lambda frame: F.floor(frame / BLOCK_FRAMES)
    birth = F.col("birth_frame")
    near = F.array_distinct(F.array(block(F.col("tail_frame")), block(F.greatest(birth - 2, F.lit(1))), block(F.greatest(birth - 1 - MISSED_FRAMES, F.lit(1)))))
    return tracks.select(*END, "tail_cx", "tail_cy", "birth_frame", "birth_idx", "head_cx", "head_cy", "n_points",
                         (F.col("closed") & F.col("drop_reason").isNull()).alias("passage"), F.explode(near).alias("block"))


def _next_tracks(tracks: pd.DataFrame, ends: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each row in ``ends`` the row of the track it goes on with, or -1, with the frame and distance.

    Of the births inside the radius the first frame decides, then the distance, then the order of the rows."""
    both = lambda tail, head: np.concatenate([tracks[tail].to_numpy(np.int64), tracks[head].to_numpy(np.int64)])
    frame, cx, cy = both("tail_frame", "birth_frame"), both("tail_cx", "head_cx"), both("tail_cy", "head_cy")
    births = np.arange(len(tracks), len(frame))
    found = np.full(len(ends), -1)
    for ahead in range(2, 2 + MISSED_FRAMES):
        open_ = np.flatnonzero(found < 0)
        found[open_] = nearest_rows(frame, cx, cy, radius, ends[open_], births, ahead)
    distance = (cx[found] - cx[ends]) ** 2 + (cy[found] - cy[ends]) ** 2
    return np.where(found < 0, -1, found - len(tracks)), frame[found], distance


def _ends_of_block(tracks: pd.DataFrame, radius: int) -> pd.DataFrame:
    """The ends in a block in the columns of ``END_SCHEMA``, led as far as the block goes."""
    keys = ["birth_frame", "birth_idx", "tail_frame", "tail_idx", "head_cy"]
    tracks = tracks.iloc[np.lexsort([tracks[c].to_numpy() for c in reversed(keys)])]
    tail_frame, tail_idx = tracks["tail_frame"].to_numpy(np.int64), tracks["tail_idx"].to_numpy(np.int64)
    here = tail_frame // BLOCK_FRAMES == tracks["block"].to_numpy(np.int64)
    rows = np.flatnonzero(here)
    after, frame, distance = _next_tracks(tracks, rows, radius)
    # tracks that merged share their end; what is nearest to it comes first
    order = np.lexsort((after, distance, frame, after < 0, tail_idx[rows], tail_frame[rows]))
    rows, after = rows[order], after[order]
    starts = np.flatnonzero(np.append(True, (np.diff(tail_frame[rows]) != 0) | (np.diff(tail_idx[rows]) != 0))[:len(rows)])
    number = np.full(len(tracks), -1)
    number[rows] = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(rows)))
    after = after[starts]
    inside = (after >= 0) & here[after]
    last = np.where(inside, number[after], np.arange(len(starts)))
    while (last[last] != last).any():
        last = last[last]
    leaves = ((after >= 0) & ~inside)[last]
    to = np.where(leaves, after[last], rows[starts][last])
    goes_on = leaves | (last != np.arange(len(starts)))
    per_end = lambda combine, name: combine.reduceat(tracks[name].to_numpy(np.int64)[rows], starts) if len(rows) else np.zeros(0, np.int64)
    first = tracks.iloc[np.minimum.reduceat(rows, starts) if len(rows) else rows]  # rows are in order of birth
    return pd.DataFrame({
        REC: first[REC].to_numpy(), "tail_frame": tail_frame[rows[starts]], "tail_idx": tail_idx[rows[starts]], "tail_cy": per_end(np.maximum, "tail_cy"),
        "birth_frame": first["birth_frame"].to_numpy(), "birth_idx": first["birth_idx"].to_numpy(), "head_cy": first["head_cy"].to_numpy(),
        "tracks": np.diff(starts, append=len(rows)), "passages": per_end(np.add, "passage"), "longest": per_end(np.maximum, "n_points"),
        "to_frame": pd.Series(tail_frame[to]).astype("Int64").where(goes_on), "to_idx": pd.Series(tail_idx[to]).astype("Int64").where(goes_on), "leaves": leaves})


def final_ends(steps: DataFrame) -> DataFrame:
    """The last end that each end in ``steps`` leads to."""
    steps = materialize(steps.select(*END, "to_frame", "to_idx"), "steps")
    while True:
        further = steps.select(REC, F.col("tail_frame").alias("to_frame"), F.col("tail_idx").alias("to_idx"),
                               F.col("to_frame").alias("far_frame"), F.col("to_idx").alias("far_idx"))
        moved = materialize(steps.join(further, [REC, "to_frame", "to_idx"], "left"), "steps")
        steps = moved.select(*END, F.coalesce("far_frame", "to_frame").alias("to_frame"), F.coalesce("far_idx", "to_idx").alias("to_idx"))
        if moved.where("far_frame is not null").isEmpty():
            return steps


def vehicle_ends(tracks: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each end of tracks once, with the last point (``to_frame``, ``to_idx``) of its vehicle, null where that is the end itself.

    Of the tracks that share the end, ``birth_frame``, ``birth_idx`` and ``head_cy`` tell the first birth, ``tracks`` and
    ``passages`` their numbers and ``longest`` the most points."""
    ship_package(tracks.sparkSession)
    radius = cfg.link_radius_px
    ends = materialize(by_block(tracks).groupBy(REC, "block").applyInPandas(lambda pdf: _ends_of_block(pdf, radius), END_SCHEMA), "ends")
    within = ends.where("to_frame is not null and not leaves").select(
        REC, F.col("tail_frame").alias("to_frame"), F.col("tail_idx").alias("to_idx"), F.col("to_frame").alias("far_frame"), F.col("to_idx").alias("far_idx"))
    led = (final_ends(ends.where("leaves")).join(within, [REC, "to_frame", "to_idx"], "left")
           .select(*END, F.coalesce("far_frame", "to_frame").alias("to_frame"), F.coalesce("far_idx", "to_idx").alias("to_idx")))
    return (ends.where("not leaves").drop("leaves")
            .unionByName(ends.where("leaves").drop("leaves", "to_frame", "to_idx").join(led, END)))


def by_vehicle(ends: DataFrame):
    """Ends grouped by the last point (``last_frame``, ``last_idx``) of their vehicle."""
    return ends.groupBy(REC, F.coalesce("to_frame", "tail_frame").alias("last_frame"), F.coalesce("to_idx", "tail_idx").alias("last_idx"))


def distinct_vehicles(tracks: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per vehicle with a passage: its first birth, direction, and numbers of tracks and passages."""
    # the end that is the last point itself knows where it lies
    last_cy = F.max(F.when(F.col("to_frame").isNull(), F.col("tail_cy"))).alias("last_cy")
    first = F.min(F.struct("birth_frame", "birth_idx", "head_cy")).alias("first")
    return (by_vehicle(vehicle_ends(tracks, cfg))
            .agg(first, last_cy, F.sum("tracks").alias("tracks"), F.sum("passages").alias("passages"))
            .where(F.col("passages") > 0)
            .select(REC, "first.birth_frame", "first.birth_idx",
                    F.when(F.col("first.head_cy") < F.col("last_cy"), "inbound").otherwise("outbound").alias("direction"),
                    "tracks", "passages"))


def running_counts(spans: DataFrame) -> DataFrame:
    """How many spans (``first``, ``last``, both included) of a recording cover each frame.

    Returns stretches: the ``frame`` at which the number changes to ``vehicles`` and
    the ``frames`` for which it stays.  Changes are added up within blocks of
    frames, and each block starts from the total of the blocks before it, so a
    recording may run for any length.
    """
    edges = F.explode(F.array(F.struct(F.col("first").alias("frame"), F.lit(1).alias("change")), F.struct((F.col("last") + 1).alias("frame"), F.lit(-1).alias("change"))))
    changes = (spans.select(REC, edges.alias("e")).groupBy(REC, F.col("e.frame").alias("frame")).agg(F.sum("e.change").alias("change"))
               .withColumn("block", F.floor(F.col("frame") / SWEEP_FRAMES)))
    blocks = changes.groupBy(REC, "block").agg(F.sum("change").alias("total"), F.min("frame").alias("begins"))
    of_recording = Window.partitionBy(REC).orderBy("block")
    carried = blocks.select(REC, "block", F.coalesce(F.sum("total").over(of_recording.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
                            F.lead("begins").over(of_recording).alias("next_begins"))
    of_block = Window.partitionBy(REC, "block").orderBy("frame")
    return (changes.withColumn("inside", F.sum("change").over(of_block)).withColumn("next", F.lead("frame").over(of_block))
            .join(carried, [REC, "block"])
            .select(REC, "frame", (F.col("before") + F.col("inside")).alias("vehicles"),
                    (F.coalesce("next", "next_begins") - F.col("frame")).alias("frames")))


def vehicles_in_view(tracks: DataFrame, videos: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """The most vehicles in view at once in each recording, the first frame with so many, and how many frames have them.

    A vehicle is in view from its first birth to its last point, missed frames
    included, if at least one of its tracks is long enough to be measured.
    """
    spans = (by_vehicle(vehicle_ends(tracks, cfg))
             .agg(F.min("birth_frame").alias("first"), F.max("longest").alias("longest"))
             .where(F.col("longest") > cfg.min_track_points).select(REC, "first", F.col("last_frame").alias("last")))
    levels = running_counts(spans).groupBy(REC, "vehicles").agg(F.min("frame").alias("peak_frame"), F.sum("frames").alias("peak_frames"))
    peak = levels.groupBy(REC).agg(F.max(F.struct("vehicles", "peak_frame", "peak_frames")).alias("peak")).select(REC, "peak.*")
    seconds = F.floor(F.col("peak_frame") / cfg.fps)
    return (peak.join(videos.select(REC, "recording_start"), REC, "left")
            .select(REC, "vehicles", "peak_frame", "peak_frames", tp.ntz_plus_seconds(F.col("recording_start"), seconds).alias("peak_time")))
