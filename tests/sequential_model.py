"""A direct, frame-by-frame model of the tracker used to check the Spark jobs.

It follows the rules literally on small pandas inputs: walk each recording's
frames in order, extend every live track by the nearest point of the next
frame, start a track for every point nobody picked, and stop a track that
found nothing.  Being sequential and single-machine, it is only a test oracle.
"""

from __future__ import annotations

import math
import re

import pandas as pd

POSITION = re.compile(r"(\d+)-of-(\d+)-(\d+)-of-(\d+)")


def current_segments(segments: pd.DataFrame) -> pd.DataFrame:
    s = segments.copy()
    s["_has"] = s["n_frames"].notna()
    s = s.sort_values(["segment_name", "uploaded_at", "size_bytes", "_has", "n_frames", "recording_id"],
                      na_position="first")
    return s.groupby("segment_name", sort=False).tail(1).drop(columns="_has")


def position(name: str):
    m = POSITION.search(name)
    if not m:
        return None
    nums = [int(g) for g in m.groups()]
    if any(n > 2**31 - 1 for n in nums):
        return None
    return nums


def points(detections: pd.DataFrame, segments: pd.DataFrame, fps: int = 25) -> pd.DataFrame:
    cur = current_segments(segments)
    rows = []
    for r in cur.itertuples():
        pos = position(r.segment_name)
        if pos is None or pd.isna(r.n_frames):
            continue
        start = 500 * (pos[0] - 1) + 120 * (pos[2] - 1)
        rows.append((r.segment_name, r.recording_id, int(r.n_frames), start))
    segs = pd.DataFrame(rows, columns=["segment_name", "seg_rec", "n_frames", "start_s"])
    d = detections[detections["score"] >= 0.5].drop_duplicates(
        ["recording_id", "segment_name", "frame_no", "det_idx"])
    p = d.merge(segs, on="segment_name")
    p["frame"] = fps * p["start_s"] + p["frame_no"]
    p["cx"] = (p["x"] + p["w"] / 2).astype(int)
    p["cy"] = (p["y"] + p["h"] / 2).astype(int)
    p["seg_first"] = fps * p["start_s"] + 1
    p["seg_last"] = fps * p["start_s"] + p["n_frames"]
    return p, segs


def track(p: pd.DataFrame, segs: pd.DataFrame, fps: int = 25, radius: int = 50) -> pd.DataFrame:
    """One row per track: key, points list, closed flag."""
    out = []
    ranges = {}
    for r in segs.itertuples():
        ranges.setdefault(r.seg_rec, []).append((fps * r.start_s + 1, fps * r.start_s + r.n_frames))

    def covered(rec, f):
        return any(lo <= f <= hi for lo, hi in ranges.get(rec, []))

    for rec, g in p.groupby("recording_id"):
        by_frame = {f: sub.sort_values("det_idx") for f, sub in g.groupby("frame")}
        live = []  # list of (birth_frame, birth_idx, [points])
        frames = sorted(by_frame)
        prev_frame = None
        for f in frames:
            cur = by_frame[f]
            pts = list(cur[["det_idx", "cx", "cy", "class_id", "segment_name", "frame_no"]].itertuples(index=False))
            picked = set()
            still = []
            for t in live:
                last = t[2][-1]
                if last["frame"] != f - 1:
                    out.append((rec, t, covered(rec, last["frame"] + 1)))
                    continue
                best = None
                for q in pts:
                    d2 = (q.cx - last["cx"]) ** 2 + (q.cy - last["cy"]) ** 2
                    if d2 < radius * radius and (best is None or (d2, q.det_idx) < best[0]):
                        best = ((d2, q.det_idx), q)
                if best is None:
                    out.append((rec, t, covered(rec, last["frame"] + 1)))
                    continue
                q = best[1]
                picked.add(q.det_idx)
                t[2].append({"frame": f, "det_idx": q.det_idx, "cx": q.cx, "cy": q.cy,
                             "segment_name": q.segment_name})
                still.append(t)
            for q in pts:
                if q.det_idx not in picked:
                    still.append((f, q.det_idx, [{"frame": f, "det_idx": q.det_idx, "cx": q.cx, "cy": q.cy,
                                                  "segment_name": q.segment_name, "class_id": q.class_id,
                                                  "frame_no": q.frame_no}]))
            live = still
            prev_frame = f
        for t in live:
            last = t[2][-1]
            out.append((rec, t, covered(rec, last["frame"] + 1)))
    return out


def summaries(tracks, videos: pd.DataFrame, fps: int = 25) -> pd.DataFrame:
    starts = dict(zip(videos["recording_id"], videos["recording_start"]))
    rows = []
    for rec, (bf, bi, pts), closed in tracks:
        head, tail = pts[0], pts[-1]
        zone = [q for q in pts if 420 <= q["cy"] <= 550]
        direction = "inbound" if head["cy"] < tail["cy"] else "outbound"
        speed = None
        if len(zone) >= 2:
            d = math.sqrt(float(zone[-1]["cx"] - zone[0]["cx"]) ** 2 + float(zone[-1]["cy"] - zone[0]["cy"]) ** 2)
            r = 0.18 if direction == "outbound" else 0.09
            v = (d * r) / (len(zone) * (1 / 25.0)) * 3.6
            speed = round(v * 10) / 10  # Python round is half to even, like rint
        vtype = {2: "car", 7: "truck"}.get(head["class_id"], "unknown")
        start = starts.get(rec)
        ts = None
        if start is not None and not pd.isna(start):
            offset = (bf - head["frame_no"]) // fps + head["frame_no"] // fps
            ts = pd.Timestamp(start) + pd.Timedelta(seconds=int(offset))
        reason = "too_short" if len(pts) <= 3 else ("outside_zone" if len(zone) < 2 else None)
        rows.append(dict(recording_id=rec, birth_frame=bf, birth_idx=bi, n_points=len(pts), n_zone=len(zone),
                         vehicle_type=vtype, direction=direction, speed=speed, timestamp=ts,
                         drop_reason=reason, closed=closed,
                         n_segments=len({q["segment_name"] for q in pts})))
    return pd.DataFrame(rows)
