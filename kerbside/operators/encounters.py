"""Pairs of tracks that stay close together: near misses, tailgating, or objects a tracker may confuse."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.operators.tracking import REC, stretch_start
from kerbside.session import ship_package

#: Adjacent frames in which two tracks must be close.
LEAST_FRAMES = 5
PAIR = [REC, "birth_frame_a", "birth_idx_a", "birth_frame_b", "birth_idx_b"]
RUN_SCHEMA = f"{REC} long, birth_frame_a long, birth_idx_a int, birth_frame_b long, birth_idx_b int, first_frame long, last_frame long, min_dist2 int"


def _close_runs(points: pd.DataFrame, cfg: TrafficConfig) -> pd.DataFrame:
    """Runs of close frames of every pair of tracks in one stretch, without short ones that cannot go on in another stretch."""
    points = points.sort_values(["frame", "birth_frame", "birth_idx"]).reset_index(drop=True)
    frame, idx, cx, cy = (points[c].to_numpy(np.int64) for c in ("frame", "det_idx", "cx", "cy"))
    track = points.groupby(["birth_frame", "birth_idx"]).ngroup().to_numpy()
    end = np.searchsorted(frame, frame, "right")
    one, other, found = np.arange(len(frame)), np.arange(len(frame)) + 1, []
    while len(one := one[inside := other < end[one]]):
        other = other[inside]
        dist2 = (cx[one] - cx[other]) ** 2 + (cy[one] - cy[other]) ** 2
        close = (dist2 < cfg.link_radius_px ** 2) & (idx[one] != idx[other])
        found.append(np.stack([one, other, dist2])[:, close])
        other = other + 1
    one, other, dist2 = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
    order = np.lexsort((frame[one], track[other], track[one]))
    one, other, dist2 = one[order], other[order], dist2[order]
    steps = np.stack([track[one], track[other], frame[one] - np.arange(len(one))])
    first = np.flatnonzero(np.append(True, (steps[:, 1:] != steps[:, :-1]).any(axis=0))[:len(one)])
    last = np.append(first[1:], len(one))[:len(first)] - 1
    begins, ends = frame[one[first]], frame[one[last]]
    least = np.minimum.reduceat(dist2, first) if len(first) else dist2
    keep = ((ends - begins + 1 >= LEAST_FRAMES) | (begins == stretch_start(begins, cfg) + 1)
            | (stretch_start(ends + 1, cfg) != stretch_start(ends, cfg)))
    a, b = points.iloc[one[first]], points.iloc[other[first]]
    return pd.DataFrame({REC: a[REC].to_numpy(), "birth_frame_a": a["birth_frame"].to_numpy(), "birth_idx_a": a["birth_idx"].to_numpy(),
                         "birth_frame_b": b["birth_frame"].to_numpy(), "birth_idx_b": b["birth_idx"].to_numpy(),
                         "first_frame": begins, "last_frame": ends, "min_dist2": least})[keep]


def close_encounters(track_points: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per pair of tracks that are close for several frames on end, with the longest such run.

    Close means that both have a point in the frame, by different detections,
    within the link radius; merged tracks share their points and are not close.
    The points of a stretch of frames meet in one group, which yields runs, not
    pairs of points; runs that meet at the end of a stretch are put together.
    """
    ship_package(track_points.sparkSession)
    points = track_points.select(REC, "birth_frame", "birth_idx", "frame", "det_idx", "cx", "cy", stretch_start(F.col("frame"), cfg).alias("stretch"))
    pieces = points.groupBy(REC, "stretch").applyInPandas(lambda found: _close_runs(found, cfg), RUN_SCHEMA)
    in_order = Window.partitionBy(*PAIR).orderBy("first_frame")
    begins = F.coalesce(F.lag("last_frame").over(in_order) + 1 != F.col("first_frame"), F.lit(True))
    runs = (pieces.withColumn("begins", begins).withColumn("run", F.count_if("begins").over(in_order)).groupBy(*PAIR, "run")
            .agg(F.min("first_frame").alias("first_frame"), F.sum(F.col("last_frame") - F.col("first_frame") + 1).cast("int").alias("frames"),
                 F.min("min_dist2").alias("min_dist2"))
            .where(F.col("frames") >= LEAST_FRAMES))
    longest = F.max(F.struct("frames", F.negative("first_frame").alias("before"), "min_dist2")).alias("longest")
    return runs.groupBy(*PAIR).agg(longest).select(
        *PAIR, F.negative("longest.before").alias("first_frame"), "longest.frames", "longest.min_dist2")
