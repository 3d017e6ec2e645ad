"""Fixed schemas of the input tables and of the passage store.

Readers apply these explicitly instead of inferring them, so a file with a
drifting type fails at the scan rather than deep inside a job.
"""

from pyspark.sql import types as T

VIDEOS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("duration_s", T.DoubleType()),
    T.StructField("recording_start", T.TimestampNTZType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

SEGMENTS = T.StructType([
    T.StructField("segment_name", T.StringType()),
    T.StructField("recording_id", T.LongType()),
    T.StructField("n_frames", T.IntegerType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("uploaded_at", T.TimestampNTZType()),
])

DETECTIONS = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("frame_no", T.IntegerType()),
    T.StructField("det_idx", T.IntegerType()),
    T.StructField("class_id", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("x", T.IntegerType()),
    T.StructField("y", T.IntegerType()),
    T.StructField("w", T.IntegerType()),
    T.StructField("h", T.IntegerType()),
])

FRAMES = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("segment_name", T.StringType()),
    T.StructField("frame_seq", T.IntegerType()),
    T.StructField("height", T.IntegerType()),
    T.StructField("width", T.IntegerType()),
    T.StructField("pixels", T.BinaryType()),
])

PASSAGE_LOG = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

# Passages computed from detections, keyed by the track's birth point.
PASSAGES = T.StructType([
    T.StructField("recording_id", T.LongType()),
    T.StructField("birth_frame", T.LongType()),
    T.StructField("birth_idx", T.IntegerType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("direction", T.StringType()),
    T.StructField("speed", T.DoubleType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

TABLES = {
    "videos": VIDEOS,
    "segments": SEGMENTS,
    "detections": DETECTIONS,
    "frames": FRAMES,
    "passage_log": PASSAGE_LOG,
}
