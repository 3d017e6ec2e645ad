"""Vehicle tracking as relational operators.

A frame-by-frame tracker walks frames in order and chains each live object
to the nearest detection of the next frame.  That successor depends on two
adjacent frames only, so tracking splits into:

1. ``segment_fragments``: the boxes of one stretch of a recording (as long as a
   segment, at most ``fps * 120`` frames) meet in one group, so they move once.
   There each point finds the nearest point of the next frame.  Links form a
   forest: every point has at most one successor, and several points may pick
   the same one.  Vectorised pointer jumping in NumPy follows the links and gives
   one summary per local fragment.  Groups are bounded by the length of the
   stretch, not by the recording, so a long live recording spreads over many tasks.
2. ``with_boundary_links``: the few fragments that reach the end of a stretch link
   to the points of the next frame by a join on recording, frame and grid cell.
3. ``stitch_fragments``: pointer jumping over the fragments at such ends
   combines their summaries in ``log2(segments spanned)`` rounds, each a join
   whose result is stored to keep the lineage short.  All others are whole tracks.

``link_points`` gives the same links as a table of their own.

A track is the path from a birth (a point no link picks) to a point without a
successor.  Two tracks that pick the same point share every later point and
are both kept, so this is path following, not connected components.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.session import materialize, ship_package

REC = "recording_id"


# --------------------------------------------------------------------------
# Links
# --------------------------------------------------------------------------

def pairs_in_reach(src: DataFrame, dst: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every source point with each target of the next frame inside the link radius.

    ``src``: recording, ``src_frame``, ``src_idx``, ``sx``, ``sy``;
    ``dst``: recording, ``frame``, ``next_det_idx``, ``tx``, ``ty``.
    Targets sit in square cells four times the radius wide; a source probes
    only the cells its radius square overlaps (one to four, about two on
    average), so candidate pairs
    stay local even in a crowded frame and the join never enumerates all
    pairs of two frames.  Only pairs strictly inside the radius count.
    """
    r = cfg.link_radius_px
    cell = 4 * r
    reach = r - 1  # |dx| < r for integer offsets inside the radius

    def cells(c):
        return F.sequence(F.floor((F.col(c) - reach) / cell), F.floor((F.col(c) + reach) / cell))

    probes = (src.select(REC, "src_frame", "src_idx", "sx", "sy", (F.col("src_frame") + 1).alias("frame"),
                         F.explode(cells("sx")).alias("gx"))
              .select("*", F.explode(cells("sy")).alias("gy")))
    targets = dst.select(REC, "frame", "next_det_idx", "tx", "ty",
                         F.floor(F.col("tx") / cell).alias("gx"), F.floor(F.col("ty") / cell).alias("gy"))
    pairs = probes.join(targets, [REC, "frame", "gx", "gy"])
    dx = F.col("tx") - F.col("sx")
    dy = F.col("ty") - F.col("sy")
    return (pairs.select(REC, "src_frame", "src_idx", "next_det_idx", (dx * dx + dy * dy).alias("dist2"))
            .filter(F.col("dist2") < r * r))


def nearest_next(src: DataFrame, dst: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """For each source point, the nearest target of the next frame, ties to the smaller ``det_idx``.

    See ``pairs_in_reach`` for the columns.
    """
    pairs = pairs_in_reach(src, dst, cfg)
    # (dist2, det_idx) packed into one long keeps the minimum a hash
    # aggregate; det_idx is a non-negative int, so it fits the low 32 bits.
    packed = F.col("dist2").cast("long") * F.lit(1 << 32) + F.col("next_det_idx").cast("long")
    best = pairs.groupBy(REC, "src_frame", "src_idx").agg(F.min(packed).alias("b"))
    return best.select(REC, "src_frame", "src_idx",
                       (F.col("b") % F.lit(1 << 32)).cast("int").alias("next_det_idx"),
                       F.shiftright(F.col("b"), 32).cast("int").alias("dist2"))


def both_ends(points: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Points as sources and as targets of links."""
    src = points.select(REC, F.col("frame").alias("src_frame"), F.col("det_idx").alias("src_idx"),
                        F.col("cx").alias("sx"), F.col("cy").alias("sy"))
    dst = points.select(REC, "frame", F.col("det_idx").alias("next_det_idx"), F.col("cx").alias("tx"), F.col("cy").alias("ty"))
    return src, dst


def link_points(points: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Link each point to the nearest point of the next frame of its recording."""
    return (nearest_next(*both_ends(points), cfg)
            .select(REC, F.col("src_frame").alias("frame"), F.col("src_idx").alias("det_idx"),
                    "next_det_idx", "dist2"))


def boundary_links(fragments: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Links from the last frame of a stretch to the first frame of the next.

    All points of a stretch's first frame head fragments, so the heads are all the candidates."""
    src = fragments.where(F.col("joins_after") & F.col("next_idx").isNull()).select(
        REC, F.col("tail_frame").alias("src_frame"), F.col("tail_idx").alias("src_idx"),
        F.col("tail_cx").alias("sx"), F.col("tail_cy").alias("sy"))
    dst = fragments.where("joins_before").select(
        REC, F.col("head_frame").alias("frame"), F.col("head_idx").alias("next_det_idx"),
        F.col("head_cx").alias("tx"), F.col("head_cy").alias("ty"))
    return nearest_next(src.distinct(), dst, cfg).select(
        REC, F.col("src_frame").alias("tail_frame"), F.col("src_idx").alias("tail_idx"),
        F.col("next_det_idx").alias("next_idx"))


def with_boundary_links(fragments: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fragments with the tail's link into the next stretch filled in.

    Only fragments that reach the end of their stretch are joined and stored anew."""
    reaches_end = F.col("joins_after") & F.col("next_idx").isNull()
    linked = (fragments.where(reaches_end).drop("next_idx")
              .join(boundary_links(fragments, cfg), [REC, "tail_frame", "tail_idx"], "left")
              .select(*FRAGMENT_SCHEMA.fieldNames()))
    return fragments.where(~reaches_end).unionByName(materialize(linked, "boundary"))


# --------------------------------------------------------------------------
# Fragments inside one segment
# --------------------------------------------------------------------------

FRAGMENT_SCHEMA = T.StructType([
    T.StructField(REC, T.LongType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("head_frame", T.LongType()),
    T.StructField("head_idx", T.IntegerType()),
    T.StructField("head_frame_no", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("head_cx", T.IntegerType()),
    T.StructField("head_cy", T.IntegerType()),
    T.StructField("seg_first_frame", T.LongType()),
    T.StructField("seg_last_frame", T.LongType()),
    T.StructField("n_points", T.IntegerType()),
    T.StructField("n_zone", T.IntegerType()),
    T.StructField("fz_cx", T.IntegerType()),
    T.StructField("fz_cy", T.IntegerType()),
    T.StructField("lz_cx", T.IntegerType()),
    T.StructField("lz_cy", T.IntegerType()),
    T.StructField("tail_frame", T.LongType()),
    T.StructField("tail_idx", T.IntegerType()),
    T.StructField("tail_cx", T.IntegerType()),
    T.StructField("tail_cy", T.IntegerType()),
    T.StructField("next_idx", T.IntegerType()),
    T.StructField("joins_before", T.BooleanType()),
    T.StructField("joins_after", T.BooleanType()),
])

FRAGMENT_POINT_SCHEMA = T.StructType([
    T.StructField(REC, T.LongType()),
    T.StructField("head_frame", T.LongType()),
    T.StructField("head_idx", T.IntegerType()),
    T.StructField("local_no", T.IntegerType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("frame", T.LongType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("cx", T.IntegerType()),
    T.StructField("cy", T.IntegerType()),
])


def stretch_start(frame, cfg: TrafficConfig = DEFAULT_CONFIG):
    """Frames before the stretch that holds ``frame`` (a column or an array).

    Stretches are cut like the segments of a recording: outer pieces, each cut into inner ones.
    """
    before = frame - 1
    return before - before % (cfg.fps * cfg.outer_segment_s) % (cfg.fps * cfg.inner_segment_s)


def nearest_rows(frame: np.ndarray, cx: np.ndarray, cy: np.ndarray, radius: int, source: np.ndarray, target: np.ndarray, ahead: int = 1) -> np.ndarray:
    """For each source row the row of the nearest target ``ahead`` frames later inside the radius, or -1; targets are in order of frame and index."""
    first, end = (np.searchsorted(frame[target], frame[source] + ahead, side) for side in ("left", "right"))
    least = np.full(len(source), radius * radius, dtype=np.int64)
    found = np.full(len(source), -1, dtype=np.int64)
    rows, other = np.flatnonzero(first < end), first[first < end]
    while len(rows):
        here, there = source[rows], target[other]
        dist2 = (cx[there] - cx[here]) ** 2 + (cy[there] - cy[here]) ** 2
        nearer = dist2 < least[rows]  # of equally near points the first stays
        least[rows[nearer]], found[rows[nearer]] = dist2[nearer], there[nearer]
        more = other + 1 < end[rows]
        rows, other = rows[more], other[more] + 1
    return found


def linked_rows(pdf: pd.DataFrame, radius: int) -> tuple[pd.DataFrame, np.ndarray, np.ndarray]:
    """The points in order, copies left out, with the row of each point's successor:
    in any segment, and in the same segment only (-1 without one)."""
    segment = pd.factorize(pdf["segment_name"])[0]
    frame, idx = pdf["frame"].to_numpy(np.int64), pdf["det_idx"].to_numpy(np.int64)
    order = np.lexsort((segment, idx, frame))
    keys = np.stack([frame, idx, segment])[:, order]
    order = order[np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))]
    pdf, segment = pdf.iloc[order].reset_index(drop=True), segment[order]
    every = np.arange(len(pdf))
    link = nearest_rows(frame[order], pdf["cx"].to_numpy(np.int64), pdf["cy"].to_numpy(np.int64), radius, every, every)
    return pdf, link, np.where((link >= 0) & (segment[link] == segment), link, -1)


def _heads(nxt: np.ndarray) -> np.ndarray:
    picked = np.zeros(len(nxt), dtype=bool)
    picked[nxt[nxt >= 0]] = True
    return np.flatnonzero(~picked)


def _suffix_summaries(nxt: np.ndarray, in_zone: np.ndarray):
    """Pointer jumping: for every point, the summary of its path to the end.

    Returns points count, zone count, first and last zone point (row index or
    -1) and the tail row.  Each round doubles the distance covered, so a
    segment of F frames needs at most log2(F) vectorised rounds.
    """
    n_rows = len(nxt)
    ar = np.arange(n_rows)
    n = np.ones(n_rows, dtype=np.int64)
    nz = in_zone.astype(np.int64)
    fz = np.where(in_zone, ar, -1)
    lz = fz.copy()
    tail = ar.copy()
    jump = nxt.copy()
    while True:
        m = jump >= 0
        if not m.any():
            break
        j = np.where(m, jump, 0)
        n_new = n + np.where(m, n[j], 0)
        nz_new = nz + np.where(m, nz[j], 0)
        fz_new = np.where(fz >= 0, fz, np.where(m, fz[j], -1))
        lz_new = np.where(m & (lz[j] >= 0), lz[j], lz)
        tail_new = np.where(m, tail[j], tail)
        jump = np.where(m, jump[j], -1)
        n, nz, fz, lz, tail = n_new, nz_new, fz_new, lz_new, tail_new
    return n, nz, fz, lz, tail


def _nullable_int(values: np.ndarray, valid: np.ndarray) -> pd.arrays.IntegerArray:
    return pd.arrays.IntegerArray(np.where(valid, values, 0).astype(np.int32), ~valid)


def zone_test(cfg: TrafficConfig):
    """Vectorised inside-the-zone test on integer centre arrays.

    The band is ``zone_y_min <= cy <= zone_y_max``.  The sloped zone lies on
    or between two lines ``y = (a/b) x + (c/d)``; multiplying out by ``b * d``
    keeps the comparison exact in integers.
    """
    if cfg.zone_shape == "band":
        lo, hi = cfg.zone_y_min, cfg.zone_y_max
        return lambda cx, cy: (cy >= lo) & (cy <= hi)
    if cfg.zone_shape == "sloped":
        ua, ub, uc, ud = cfg.sloped_upper
        la, lb, lc, ld = cfg.sloped_lower
        return lambda cx, cy: ((cy * ub * ud >= ua * ud * cx + uc * ub)
                               & (cy * lb * ld <= la * ld * cx + lc * lb))
    raise ValueError(f"unknown zone shape {cfg.zone_shape!r}")


def _fragment_summaries(pdf: pd.DataFrame, in_zone_fn, cfg: TrafficConfig) -> pd.DataFrame:
    pdf, link, nxt = linked_rows(pdf, cfg.link_radius_px)
    cx = pdf["cx"].to_numpy(np.int64)
    cy = pdf["cy"].to_numpy(np.int64)
    in_zone = in_zone_fn(cx, cy)
    n, nz, fz, lz, tail = _suffix_summaries(nxt, in_zone)
    h = _heads(nxt)
    fz_h, lz_h, tail_h = fz[h], lz[h], tail[h]
    has_z = fz_h >= 0
    frame, idx = pdf["frame"].to_numpy(np.int64), pdf["det_idx"].to_numpy(np.int32)
    first_frame = pdf["seg_first_frame"].to_numpy(np.int64)
    # a tail may link to a point of another segment with the same frames
    has_next = link[tail_h] >= 0
    joins_before, joins_after = joins_others(frame, link, h, tail_h, cfg)
    return pd.DataFrame({
        REC: pdf[REC].to_numpy()[h],
        "segment_name": pdf["segment_name"].to_numpy()[h],
        "head_frame": frame[h],
        "head_idx": idx[h],
        "head_frame_no": (frame - first_frame + 1)[h].astype(np.int32),
        "class_id": pdf["class_id"].to_numpy(np.int32)[h],
        "head_cx": cx[h].astype(np.int32),
        "head_cy": cy[h].astype(np.int32),
        "seg_first_frame": first_frame[h],
        "seg_last_frame": pdf["seg_last_frame"].to_numpy(np.int64)[h],
        "n_points": n[h].astype(np.int32),
        "n_zone": nz[h].astype(np.int32),
        "fz_cx": _nullable_int(cx[np.maximum(fz_h, 0)], has_z),
        "fz_cy": _nullable_int(cy[np.maximum(fz_h, 0)], has_z),
        "lz_cx": _nullable_int(cx[np.maximum(lz_h, 0)], has_z),
        "lz_cy": _nullable_int(cy[np.maximum(lz_h, 0)], has_z),
        "tail_frame": frame[tail_h],
        "tail_idx": idx[tail_h],
        "tail_cx": cx[tail_h].astype(np.int32),
        "tail_cy": cy[tail_h].astype(np.int32),
        "next_idx": _nullable_int(idx[link[tail_h]], has_next),
        "joins_before": joins_before,
        "joins_after": joins_after,
    })


def path_rows(nxt: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The rows on the path from each head, path by path: the head, the row and its number on the path, from 1."""
    heads = _heads(nxt)
    owner, rows, steps = [], [], []
    cur, own, step = heads, heads, 1
    while len(cur):
        owner.append(own)
        rows.append(cur)
        steps.append(np.full(len(cur), step, dtype=np.int32))
        nx = nxt[cur]
        keep = nx >= 0
        cur, own, step = nx[keep], own[keep], step + 1
    owner = np.concatenate(owner) if owner else np.zeros(0, dtype=np.int64)
    rows = np.concatenate(rows) if rows else np.zeros(0, dtype=np.int64)
    steps = np.concatenate(steps) if steps else np.zeros(0, dtype=np.int32)
    # neighbours in a fragment are nearly alike, which compresses well when they move
    order = np.lexsort((steps, owner))
    return owner[order], rows[order], steps[order]


def joins_others(frame: np.ndarray, link: np.ndarray, heads: np.ndarray, tails: np.ndarray, cfg: TrafficConfig) -> tuple[np.ndarray, np.ndarray]:
    """For fragments of one stretch, whether others may lead to the head, and whether the tail may lead to others."""
    picked = np.zeros(len(frame), dtype=bool)
    picked[link[link >= 0]] = True
    start = stretch_start(frame, cfg)
    return (picked[heads] | (frame[heads] == start[heads] + 1),
            (link[tails] >= 0) | (stretch_start(frame[tails] + 1, cfg) != start[tails]))


def fragment_rows(pdf: pd.DataFrame, owner: np.ndarray, rows: np.ndarray, steps: np.ndarray) -> pd.DataFrame:
    """Points in the columns of ``FRAGMENT_POINT_SCHEMA``; see ``path_rows`` for the arrays."""
    frame = pdf["frame"].to_numpy(np.int64)
    idx = pdf["det_idx"].to_numpy(np.int32)
    return pd.DataFrame({
        REC: pdf[REC].to_numpy()[rows],
        "head_frame": frame[owner],
        "head_idx": idx[owner],
        "local_no": steps,
        "segment_name": pdf["segment_name"].to_numpy()[rows],
        "frame": frame[rows],
        "det_idx": idx[rows],
        "cx": pdf["cx"].to_numpy(np.int32)[rows],
        "cy": pdf["cy"].to_numpy(np.int32)[rows],
    })


_FRAGMENT_INPUT = [REC, "segment_name", "frame", "det_idx", "class_id", "cx", "cy", "seg_first_frame", "seg_last_frame"]


def by_stretch(points: DataFrame, columns: list, cfg: TrafficConfig):
    ship_package(points.sparkSession)
    return points.select(*columns, stretch_start(F.col("frame"), cfg).alias("stretch")).groupBy(REC, "stretch")


def segment_fragments(points: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """One summary per fragment: a path inside one segment from a local head
    (a point no point of the same segment picks) to its last point there.

    ``points`` may hold copies of a point; they count once.  The summary holds
    the head (frame, index, class, centre, frame number),
    the point and zone counts, the first and last zone points, the tail and
    the ``det_idx`` the tail links to in another segment of the same frames, if any.
    ``joins_before`` and ``joins_after`` tell whether other fragments may lead to
    the head, and whether the tail may lead to others.
    """
    in_zone_fn = zone_test(cfg)

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        return _fragment_summaries(pdf, in_zone_fn, cfg)

    return by_stretch(points, _FRAGMENT_INPUT, cfg).applyInPandas(run, schema=FRAGMENT_SCHEMA)


def segment_fragment_points(points: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every fragment's points in order: ``local_no`` 1 is the head."""
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf, _, nxt = linked_rows(pdf, cfg.link_radius_px)
        return fragment_rows(pdf, *path_rows(nxt))

    return by_stretch(points, _FRAGMENT_INPUT[:4] + ["cx", "cy"], cfg).applyInPandas(run, schema=FRAGMENT_POINT_SCHEMA)


# --------------------------------------------------------------------------
# Stitching fragments across segments
# --------------------------------------------------------------------------

_ACC = ["n_points", "n_zone", "fz_cx", "fz_cy", "lz_cx", "lz_cy", "tail_frame", "tail_idx",
        "tail_cx", "tail_cy", "tail_segment", "tail_seg_last_frame", "n_segments"]


def _checkpoint(df: DataFrame) -> DataFrame:
    return materialize(df, "stitch")


class Stitched:
    """Result of stitching: full path summaries and the jump tables.

    ``paths`` has one row per fragment with the summary of the path from its
    head to the end of the track; ``jumps[k]`` maps a fragment to the one
    ``2**k`` fragments further along (null past the end).  ``alone`` marks
    fragments that are whole tracks by themselves.
    """

    def __init__(self, paths: DataFrame, jumps: list):
        self.paths = paths
        self.jumps = jumps


def stitch_fragments(fragments: DataFrame) -> Stitched:
    """Combine fragment summaries along boundary links by pointer jumping.

    Fragments that lead to no other and that no other leads to are complete and take no part."""
    key = [REC, "head_frame", "head_idx"]
    paths = fragments.select(
        *key, "segment_name", "head_frame_no", "class_id", "head_cx", "head_cy",
        "seg_first_frame", "seg_last_frame", "joins_before", "joins_after",
        "n_points", "n_zone", "fz_cx", "fz_cy", "lz_cx", "lz_cy",
        "tail_frame", "tail_idx", "tail_cx", "tail_cy",
        F.col("segment_name").alias("tail_segment"), F.col("seg_last_frame").alias("tail_seg_last_frame"),
        F.lit(1).alias("n_segments"),
        F.when(F.col("next_idx").isNotNull(), F.col("tail_frame") + 1).alias("jump_frame"),
        F.col("next_idx").alias("jump_idx"))
    joined = F.col("joins_before") | F.col("joins_after")
    state = _checkpoint(paths.where(joined))
    jumps = [state.select(*key, "jump_frame", "jump_idx").filter(F.col("jump_idx").isNotNull())]
    while not state.filter(F.col("jump_idx").isNotNull()).isEmpty():
        right = state.select(
            F.col(REC).alias("r_rec"), F.col("head_frame").alias("r_frame"), F.col("head_idx").alias("r_idx"),
            *[F.col(c).alias("r_" + c) for c in _ACC],
            F.col("jump_frame").alias("r_jump_frame"), F.col("jump_idx").alias("r_jump_idx"))
        active = state.filter(F.col("jump_idx").isNotNull())
        done = state.filter(F.col("jump_idx").isNull())
        cond = ((active[REC] == right["r_rec"]) & (active["jump_frame"] == right["r_frame"])
                & (active["jump_idx"] == right["r_idx"]))
        j = active.join(right, cond, "left")
        hit = F.col("r_rec").isNotNull()
        left_has_zone = F.col("n_zone") > 0
        right_has_zone = F.col("r_n_zone") > 0
        combined = j.select(
            *key, "segment_name", "head_frame_no", "class_id", "head_cx", "head_cy",
            "seg_first_frame", "seg_last_frame", "joins_before", "joins_after",
            F.when(hit, F.col("n_points") + F.col("r_n_points")).otherwise(F.col("n_points")).alias("n_points"),
            F.when(hit, F.col("n_zone") + F.col("r_n_zone")).otherwise(F.col("n_zone")).alias("n_zone"),
            *[F.when(left_has_zone | ~hit, F.col(c)).otherwise(F.col("r_" + c)).alias(c) for c in ("fz_cx", "fz_cy")],
            *[F.when(hit & right_has_zone, F.col("r_" + c)).otherwise(F.col(c)).alias(c) for c in ("lz_cx", "lz_cy")],
            *[F.when(hit, F.col("r_" + c)).otherwise(F.col(c)).alias(c) for c in
              ("tail_frame", "tail_idx", "tail_cx", "tail_cy", "tail_segment", "tail_seg_last_frame")],
            F.when(hit, F.col("n_segments") + F.col("r_n_segments")).otherwise(F.col("n_segments")).alias("n_segments"),
            F.when(hit, F.col("r_jump_frame")).alias("jump_frame"),
            F.when(hit, F.col("r_jump_idx")).alias("jump_idx"))
        state = _checkpoint(done.unionByName(combined))
        # Each round's jump table is a projection of that round's stored
        # state, so it needs no copy of its own.
        jumps.append(state.select(*key, "jump_frame", "jump_idx").filter(F.col("jump_idx").isNotNull()))
    # The last table is empty by construction; keep only tables that can hop.
    whole = paths.where(~joined).withColumn("alone", F.lit(True)).unionByName(state.withColumn("alone", F.lit(False))).drop("jump_frame", "jump_idx", "joins_after")
    return Stitched(whole, jumps[:-1] if len(jumps) > 1 else jumps)


def births_of(fragments: DataFrame) -> DataFrame:
    """Fragment heads that no fragment tail links into: the track births."""
    targets = (fragments.filter(F.col("joins_after") & F.col("next_idx").isNotNull())
               .select(REC, (F.col("tail_frame") + 1).alias("head_frame"), F.col("next_idx").alias("head_idx"))
               .distinct())
    picked = fragments.where("joins_before").join(targets, [REC, "head_frame", "head_idx"], "left_anti")
    return fragments.where(~F.col("joins_before")).unionByName(picked.select(*fragments.columns))


# --------------------------------------------------------------------------
# Track ends
# --------------------------------------------------------------------------

#: Frames per block in which segments and track ends meet.
END_BLOCK = 3000


def end_closed(ends: DataFrame, current_readable: DataFrame, frame_col: str,
               seg_last_col: str) -> DataFrame:
    """Add ``closed``: true when the frame after the end lies in a readable
    segment of the recording, so the track missed a frame and stopped.

    Each fixed block of frames lists the few segments that reach into it, so
    one equi-join on (recording, block) brings an end all ranges to test.
    """
    block = lambda frame: F.floor((frame - 1) / END_BLOCK)
    ranges = (current_readable.filter(F.col("last_frame") >= F.col("first_frame"))
              .select(F.col("seg_recording_id").alias(REC), F.struct("first_frame", "last_frame").alias("_range"),
                      F.explode(F.sequence(block(F.col("first_frame")), block(F.col("last_frame")))).alias("_block"))
              .groupBy(REC, "_block").agg(F.collect_set("_range").alias("_ranges")))
    following = F.col(frame_col) + 1
    covered = F.exists("_ranges", lambda r: following.between(r["first_frame"], r["last_frame"]))
    return (ends.withColumn("_block", block(following)).join(ranges, [REC, "_block"], "left")
            .withColumn("closed", (following <= F.col(seg_last_col)) | F.coalesce(covered, F.lit(False)))
            .drop("_block", "_ranges"))


# --------------------------------------------------------------------------
# Ranks within a recording without one task per recording
# --------------------------------------------------------------------------

def rank_in_recording(df: DataFrame, block_col: str, order_cols: list, out: str) -> DataFrame:
    """0-based rank of each row in its recording by ``order_cols``.

    ``block_col`` must grow with the order (a segment's first frame does).
    Rows are numbered within (recording, block), which is bounded by the
    segment length, and each block adds the total of earlier blocks of its
    recording; that prefix sum runs over one row per block.
    """
    return rank_from(df, block_offsets(df, block_col), block_col, order_cols, out)


def block_offsets(df: DataFrame, block_col: str) -> DataFrame:
    """For each block its rows (``_n``) and those of the recording's earlier blocks (``_off``)."""
    counts = df.groupBy(REC, block_col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(REC).orderBy(block_col).rowsBetween(Window.unboundedPreceding, -1)
    return counts.select(REC, block_col, "_n", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_off"))


def rank_from(df: DataFrame, offsets: DataFrame, block_col: str, order_cols: list, out: str) -> DataFrame:
    """Number the rows of each block by ``order_cols``, from the block's ``_off`` on."""
    local = F.row_number().over(Window.partitionBy(REC, block_col).orderBy(*order_cols))
    return (df.withColumn("_local", local)
            .join(offsets.select(REC, block_col, "_off"), [REC, block_col])
            .withColumn(out, (F.col("_off") + F.col("_local") - 1).cast("long"))
            .drop("_local", "_off"))


# --------------------------------------------------------------------------
# Expanding tracks into their points
# --------------------------------------------------------------------------

def expand_tracks(births: DataFrame, stitched: Stitched, fragment_points: DataFrame) -> DataFrame:
    """Every track's points in order, shared points listed once per track.

    For a birth spanning ``m`` fragments, the ``t``-th fragment is reached by
    binary lifting over the jump tables (one join per bit of ``t``), and its
    points start after ``n(birth) - n(fragment)`` points, the difference of
    the two path totals.
    """
    key = [REC, "head_frame", "head_idx"]
    paths = stitched.paths.select(*key, "n_points", "n_segments")
    b = (births.select(*key).join(paths, key)
         .select(REC, F.col("head_frame").alias("birth_frame"), F.col("head_idx").alias("birth_idx"),
                 F.col("n_points").alias("total"),
                 F.explode(F.sequence(F.lit(0), F.col("n_segments") - 1)).alias("t"))
         .withColumn("cur_frame", F.col("birth_frame")).withColumn("cur_idx", F.col("birth_idx")))
    for k, jt in enumerate(stitched.jumps):
        bit = F.shiftright(F.col("t"), k).bitwiseAND(1) == 1
        hop = jt.select(F.col(REC).alias("_r"), F.col("head_frame").alias("_f"), F.col("head_idx").alias("_i"),
                        F.col("jump_frame").alias("_jf"), F.col("jump_idx").alias("_ji"))
        cond = bit & (b[REC] == hop["_r"]) & (b["cur_frame"] == hop["_f"]) & (b["cur_idx"] == hop["_i"])
        b = (b.join(hop, cond, "left")
             .withColumns({"cur_frame": F.coalesce("_jf", "cur_frame"), "cur_idx": F.coalesce("_ji", "cur_idx")})
             .drop("_r", "_f", "_i", "_jf", "_ji"))
    frag = (b.join(paths.select(F.col(REC), F.col("head_frame").alias("cur_frame"),
                                F.col("head_idx").alias("cur_idx"), F.col("n_points").alias("suffix")),
                   [REC, "cur_frame", "cur_idx"])
            .withColumn("offset", F.col("total") - F.col("suffix")))
    pts = fragment_points.select(REC, F.col("head_frame").alias("cur_frame"), F.col("head_idx").alias("cur_idx"),
                                 "local_no", "segment_name", "frame", "det_idx", "cx", "cy")
    return (frag.join(pts, [REC, "cur_frame", "cur_idx"])
            .select(REC, "birth_frame", "birth_idx",
                    (F.col("offset") + F.col("local_no")).cast("int").alias("point_no"),
                    "frame", "det_idx", "cx", "cy", "segment_name"))
