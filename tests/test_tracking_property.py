"""Property test: on random small inputs the Spark tracker equals the
frame-by-frame model, however the rows are ordered or partitioned."""

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

import sequential_model as sm
from builders import START
from kerbside import schemas
from kerbside.plans.pipeline import TrackingPipeline

SEG1 = "cam-1-of-1-1-of-2.mp4"   # frames 1..3000
SEG2 = "cam-1-of-1-2-of-2.mp4"   # frames 3001..3040


@st.composite
def detections(draw):
    rows = []
    # The last frames of the first segment and the first of the second, so
    # tracks cross the boundary; crowded enough for merges and ties.
    for seg, frames in ((SEG1, range(2991, 3001)), (SEG2, range(1, 11))):
        for f in frames:
            n = draw(st.integers(0, 4))
            for i in range(n):
                rows.append((1, seg, f, i, draw(st.sampled_from([2, 7, 5])),
                             draw(st.sampled_from([0.9, 0.9, 0.9, 0.3])),
                             draw(st.integers(250, 330)), draw(st.integers(380, 560)), 41, 30))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=detections(), seed=st.integers(0, 1000))
def test_tracker_equals_model(spark, rows, seed):
    pdf = pd.DataFrame(rows, columns=schemas.DETECTIONS.fieldNames()).sample(frac=1.0, random_state=seed)
    segs = pd.DataFrame([(SEG1, 1, 3000, 1, START), (SEG2, 1, 40, 1, START)],
                        columns=schemas.SEGMENTS.fieldNames())
    vids = pd.DataFrame([(1, "cam.mp4", 240.0, START, 1, START)], columns=schemas.VIDEOS.fieldNames())
    p = TrackingPipeline(spark.createDataFrame(pdf, schemas.DETECTIONS).repartition(3),
                         spark.createDataFrame(segs, schemas.SEGMENTS), spark.createDataFrame(vids, schemas.VIDEOS))
    cols = ["recording_id", "birth_frame", "birth_idx", "n_points", "n_zone", "vehicle_type", "direction",
            "speed", "closed", "n_segments"]
    got = sorted(tuple(r) for r in p.tracks.select(*cols).collect())
    pts, seg_tab = sm.points(pdf, segs)
    expected = sm.summaries(sm.track(pts, seg_tab), vids) if len(pts) else pd.DataFrame(columns=cols)
    exp = sorted(tuple(None if pd.isna(v) else v for v in r) for r in expected[cols].itertuples(index=False))
    assert [tuple(None if v is None else v for v in r) for r in got] == exp
