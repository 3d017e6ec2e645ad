"""Vehicles that stand still in view, such as breakdowns and queues.

Every point leads to the next point of its vehicle.  The points of a stretch of
frames meet in one task, with the few frames around it, and each goes as far as
the vehicle stays in a small square.  Most stands end there.  Only those that
reach the next stretch are joined further: a vehicle that stands through whole
stretches passes 1, 2, 4, ... of them at a time, so neither one that stands for
days nor a busy recording ends up in one task.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import timeparts as tp
from kerbside.operators.tracking import REC, linked_rows, nearest_rows, stretch_start
from kerbside.operators.vehicles import END, MISSED_FRAMES, vehicle_ends
from kerbside.session import materialize, ship_package

#: Pixels by which the centres of a standing vehicle may differ in each direction.
STILL_PX = 20
#: Frames from the first to the last point of a stand, at least.
LEAST_FRAMES = 250
POINT = [REC, "frame", "det_idx"]
TO = ["to_frame", "to_idx"]
LOW, HIGH = ["left", "top"], ["right", "bottom"]
HEAD = [REC, "head_frame", "head_idx"]
#: ``part`` tells a stand that ends in its stretch (``ends``), one that reaches the next (``leaves``), and of the
#: points at which vehicles enter a stretch, whether they stand through it (``passes``) and how far in which box (``way``).
PART_SCHEMA = (f"part string, {REC} long, frame long, det_idx int, cx int, cy int, head_frame long, head_idx int, "
               "to_frame long, to_idx int, left int, top int, right int, bottom int")


def _next_rows(frame: np.ndarray, cx: np.ndarray, cy: np.ndarray, link: np.ndarray, radius: int) -> np.ndarray:
    """The row each point leads to: the one it links to, else the birth at which its vehicle goes on after missed frames, or -1."""
    after, picked = link.copy(), np.zeros(len(link), dtype=bool)
    picked[link[link >= 0]] = True
    births = np.flatnonzero(~picked)
    for ahead in range(2, MISSED_FRAMES + 2):
        ends = np.flatnonzero(after < 0)
        after[ends] = nearest_rows(frame, cx, cy, radius, ends, births, ahead)
    return after


def _joint(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Boxes (left, top, -right, -bottom) around two boxes each."""
    return np.minimum(one, other)


def _is_still(box: np.ndarray) -> np.ndarray:
    return (-box[:, 2:] - box[:, :2] <= STILL_PX).all(axis=1)


def _reach(after: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The last row that each row gets to within a still box, and that box."""
    rows = np.arange(len(after))
    box = _joint(own, own[after])
    to = np.where((after >= 0) & _is_still(box), after, -1)
    jumps = []
    while (to >= 0).any():
        jumps.append((to, box))
        box = _joint(box, box[to])
        to = np.where((to >= 0) & (to[to] >= 0) & _is_still(box), to[to], -1)
    end, around = rows.copy(), own.copy()
    for to, box in reversed(jumps):
        further = _joint(around, box[end])
        goes = (to[end] >= 0) & _is_still(further)
        end, around = np.where(goes, to[end], end), np.where(goes[:, None], further, around)
    return end, around


def _first_rows(nxt: np.ndarray) -> np.ndarray:
    """A head of the fragment on which each row lies."""
    first = np.arange(len(nxt))
    first[nxt[nxt >= 0]] = np.flatnonzero(nxt >= 0)
    while (first[first] != first).any():
        first = first[first]
    return first


def _ways(entries: np.ndarray, after: np.ndarray, end: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each entry the last rows before its box grows, up to where it is no longer still, with the box until then."""
    whose, rows, boxes = [entries[:0]], [entries[:0]], [own[:0]]
    for entry in entries.tolist():
        path = [entry]
        while path[-1] != end[entry]:
            path.append(after[path[-1]])
        around = np.minimum.accumulate(own[path])
        last = np.append((around[1:] != around[:-1]).any(axis=1), True)
        whose.append(np.full(last.sum(), entry))
        rows.append(np.array(path)[last])
        boxes.append(around[last])
    return np.concatenate(whose), np.concatenate(rows), np.concatenate(boxes)


def _stands_of_stretch(pdf: pd.DataFrame, cfg: TrafficConfig) -> pd.DataFrame:
    begin = pdf["stretch"].iloc[0]
    pdf, link, nxt = linked_rows(pdf, cfg.link_radius_px)
    frame, cx, cy = (pdf[c].to_numpy(np.int64) for c in ("frame", "cx", "cy"))
    idx = pdf["det_idx"].to_numpy(np.int64)
    inside = stretch_start(frame, cfg) == begin
    after = np.where(inside, _next_rows(frame, cx, cy, link, cfg.link_radius_px), -1)
    own = np.stack([cx, cy, -cx, -cy], axis=1)
    end, box = _reach(after, own)
    head = _first_rows(np.where((nxt >= 0) & inside & inside[nxt], nxt, -1))

    def part(name, rows, to, box):
        return pd.DataFrame({"part": name, REC: pdf[REC].to_numpy()[rows], "frame": frame[rows], "det_idx": idx[rows], "cx": cx[rows], "cy": cy[rows],
                             "head_frame": frame[head[rows]], "head_idx": idx[head[rows]], "to_frame": frame[to], "to_idx": idx[to],
                             "left": box[:, 0], "top": box[:, 1], "right": -box[:, 2], "bottom": -box[:, 3]})

    leaves = inside & ~inside[end]
    ends = np.flatnonzero(inside & ~leaves & (frame[end] - frame >= LEAST_FRAMES))
    rows = np.flatnonzero(leaves)
    entries = np.flatnonzero(inside & (frame <= begin + 1 + MISSED_FRAMES))
    passing = entries[leaves[entries]]
    whose, reached, around = _ways(entries, after, end, own)
    # rows are in order, so the earliest start of each end and box stays
    return pd.concat([part("ends", ends, end[ends], box[ends]).drop_duplicates(TO),
                      part("leaves", rows, end[rows], box[rows]).drop_duplicates([*TO, *LOW, *HIGH]),
                      part("passes", passing, end[passing], box[passing]), part("way", whose, reached, around)])


def stands_by_stretch(points: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Stands and parts of stands within each stretch of frames, see ``PART_SCHEMA``; ``points`` may hold copies."""
    ship_package(points.sparkSession)
    frame = F.col("frame")
    # the last frame before a stretch and those that may be missed after it take part as well
    near = F.array_distinct(F.array(*[stretch_start(f, cfg) for f in (frame, frame + 1, F.greatest(frame - 1 - MISSED_FRAMES, F.lit(1)))]))
    return (points.select(REC, "segment_name", "frame", "det_idx", "cx", "cy", F.explode(near).alias("stretch"))
            .groupBy(REC, "stretch").applyInPandas(lambda pdf: _stands_of_stretch(pdf, cfg), PART_SCHEMA))


def _after(stretches: DataFrame) -> DataFrame:
    """Stretches named for a join with what ends at their first point."""
    return stretches.select(REC, F.col("frame").alias("to_frame"), F.col("det_idx").alias("to_idx"), F.col("to_frame").alias("far_frame"),
                            F.col("to_idx").alias("far_idx"), *[F.col(c).alias(f"far_{c}") for c in LOW + HIGH])


def _joint_box() -> dict:
    return {c: pick(c, f"far_{c}") for cs, pick in ((LOW, F.least), (HIGH, F.greatest)) for c in cs}


def _still(box: dict):
    return (box["right"] - box["left"] <= STILL_PX) & (box["bottom"] - box["top"] <= STILL_PX)


def passed_stretches(passes: DataFrame) -> list[DataFrame]:
    """For k = 0, 1, ... where vehicles get that stand through ``2**k`` stretches, by the point at which they enter."""
    found: list[DataFrame] = []
    passed = passes.select(*POINT, *TO, *LOW, *HIGH)
    while not passed.isEmpty():
        found.append(passed)
        box = _joint_box()
        passed = materialize(passed.join(_after(passed), [REC, *TO]).where(_still(box))
                             .select(*POINT, F.col("far_frame").alias("to_frame"), F.col("far_idx").alias("to_idx"), *[box[c].alias(c) for c in LOW + HIGH]), "still")
    return found


def longest_stands(parts: DataFrame) -> DataFrame:
    """Stands of at least ``LEAST_FRAMES`` with their first point, a head that leads to it, and their last frame."""
    stand = [*POINT, "cx", "cy", "head_frame", "head_idx"]
    at = parts.where("part = 'leaves'").drop("part")
    box = _joint_box()
    for further in reversed(passed_stretches(parts.where("part = 'passes'"))):
        goes = F.col("far_frame").isNotNull() & _still(box)
        at = at.join(_after(further), [REC, *TO], "left").select(
            *stand, F.when(goes, F.col("far_frame")).otherwise(F.col("to_frame")).alias("to_frame"),
            F.when(goes, F.col("far_idx")).otherwise(F.col("to_idx")).alias("to_idx"),
            *[F.when(goes, box[c]).otherwise(F.col(c)).alias(c) for c in LOW + HIGH])
    ways = parts.where("part = 'way'").groupBy(*POINT).agg(F.collect_list(F.struct("to_frame", *LOW, *HIGH)).alias("ways"))
    ways = ways.withColumnsRenamed({"frame": "to_frame", "det_idx": "to_idx"})
    within = lambda w: _still({c: pick(F.col(c), w[c]) for cs, pick in ((LOW, F.least), (HIGH, F.greatest)) for c in cs})
    last = F.array_max(F.transform(F.filter("ways", within), lambda w: w["to_frame"]))
    left = at.join(ways, [REC, *TO], "left").select(*stand, F.coalesce(last, "to_frame").alias("end_frame"))
    return (left.unionByName(parts.where("part = 'ends'").select(*stand, F.col("to_frame").alias("end_frame")))
            .where(F.col("end_frame") - F.col("frame") >= LEAST_FRAMES))


def stopped_vehicles(points: DataFrame, paths: DataFrame, tracks: DataFrame, videos: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """The longest stand of every vehicle that stands still for ten seconds or more.

    Vehicles of all classes count, also those still standing when the input
    ends.  Single missed frames do not end a stand.  Of equally long stands the
    earlier counts, then the one with the smaller index.  ``start_time`` is null for
    recordings without a row in ``videos``.
    """
    stands = materialize(longest_stands(materialize(stands_by_stretch(points, cfg), "stretches")), "stands")
    # the track on which a stand lies leads to the last point of the vehicle
    on_track = (stands.join(paths.select(*HEAD, "tail_frame", "tail_idx"), HEAD)
                .join(vehicle_ends(tracks, cfg).select(*END, *TO), END, "left"))
    longest = F.min(F.struct((F.col("frame") - F.col("end_frame")).alias("before"), "frame", "det_idx", "cx", "cy", "end_frame")).alias("stand")
    best = on_track.groupBy(REC, F.coalesce("to_frame", "tail_frame"), F.coalesce("to_idx", "tail_idx")).agg(longest)
    start = F.col("stand.frame")
    return (best.join(videos.select(REC, "recording_start"), REC, "left")
            .select(REC, start.alias("start_frame"), F.col("stand.det_idx").alias("start_idx"), "stand.end_frame",
                    ((F.col("stand.end_frame") - start) / cfg.fps).alias("seconds"), "stand.cx", "stand.cy",
                    tp.ntz_plus_seconds(F.col("recording_start"), F.floor(start / cfg.fps)).alias("start_time")))
