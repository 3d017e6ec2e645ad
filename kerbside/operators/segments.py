"""Upload validation, segment planning and the segment catalogue.

A video is cut into 500 s pieces and each piece into 120 s segments whose
names carry the position (``base-2-of-5-3-of-5.mp4``).  The plan is a pair
of ``explode(sequence(...))`` steps over the videos table, so it runs in the
scan's tasks with no shuffle; the catalogue keeps one current row per file
name, chosen with a partial aggregation that tolerates hot names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.config import TrafficConfig, DEFAULT_CONFIG
from kerbside.functions import names as nm
from kerbside.functions import timeparts as tp


def _upload_status() -> Column:
    name = F.col("file_name")
    return (F.when(name.isNull(), F.lit("missing_file"))
            .when(~name.endswith(".mp4"), F.lit("not_mp4"))
            .otherwise(F.lit("accepted")))


def admit_videos(videos: DataFrame) -> DataFrame:
    """Upload rule as ``status`` and folder rule as ``folder_ok``.

    The upload rule needs a file whose name ends exactly in ``.mp4``; the
    folder rule accepts four video extensions in any case.
    """
    return videos.select("recording_id", "file_name", _upload_status().alias("status"),
                         nm.folder_ok(F.col("file_name")).alias("folder_ok"))


def _accepted_with_seconds(videos: DataFrame) -> DataFrame:
    name = F.col("file_name")
    return (videos
            .filter(name.isNotNull() & name.endswith(".mp4") & F.col("duration_s").isNotNull())
            .withColumn("_d", F.floor("duration_s").cast("long"))
            .filter(F.col("_d") >= 1))


def _ceil_div(a, b: int):
    return ((a + F.lit(b - 1)) / F.lit(b)).cast("long")


def plan_segments(videos: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """One row per 120 s segment of every accepted video."""
    seg = cfg.inner_segment_s
    v = _accepted_with_seconds(videos).withColumn("_count", _ceil_div(F.col("_d"), seg))
    v = v.withColumn("seg_no", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_count"))))
    start = F.lit(seg) * (F.col("seg_no") - 1)
    name = F.col("file_name")
    return v.select(
        "recording_id",
        F.concat(nm.base_name(name), F.lit("-"), F.col("seg_no").cast("string"), F.lit("-of-"),
                 F.col("_count").cast("string"), F.lit("."), nm.extension(name)).alias("segment_name"),
        F.col("seg_no").cast("int").alias("seg_no"),
        F.col("_count").cast("int").alias("seg_count"),
        start.cast("int").alias("start_s"),
        F.least(F.lit(seg).cast("long"), F.col("_d") - start).cast("int").alias("length_s"),
    )


def plan_nested_segments(videos: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG, keep: tuple = ()) -> DataFrame:
    """Two-level plan: 500 s pieces, each cut into 120 s segments; ``keep`` names further columns of ``videos``."""
    outer, inner = cfg.outer_segment_s, cfg.inner_segment_s
    v = _accepted_with_seconds(videos).withColumn("outer_count", _ceil_div(F.col("_d"), outer))
    v = v.withColumn("outer_no", F.explode(F.sequence(F.lit(1).cast("long"), F.col("outer_count"))))
    piece_start = F.lit(outer) * (F.col("outer_no") - 1)
    v = v.withColumn("_plen", F.least(F.lit(outer).cast("long"), F.col("_d") - piece_start))
    v = v.withColumn("inner_count", _ceil_div(F.col("_plen"), inner))
    v = v.withColumn("inner_no", F.explode(F.sequence(F.lit(1).cast("long"), F.col("inner_count"))))
    start = piece_start + F.lit(inner) * (F.col("inner_no") - 1)
    length = F.least(F.lit(inner).cast("long"), F.col("_plen") - F.lit(inner) * (F.col("inner_no") - 1))
    name = F.concat(nm.base_name(F.col("file_name")), F.lit("-"), F.col("outer_no").cast("string"),
                    F.lit("-of-"), F.col("outer_count").cast("string"), F.lit("-"),
                    F.col("inner_no").cast("string"), F.lit("-of-"), F.col("inner_count").cast("string"),
                    F.lit(".mp4"))
    return v.select(
        "recording_id", name.alias("segment_name"),
        F.col("outer_no").cast("int").alias("outer_no"), F.col("outer_count").cast("int").alias("outer_count"),
        F.col("inner_no").cast("int").alias("inner_no"), F.col("inner_count").cast("int").alias("inner_count"),
        start.cast("int").alias("start_s"), length.cast("int").alias("length_s"),
        tp.ntz_plus_seconds(F.col("recording_start"), start).alias("segment_start"), *keep,
    )


def upsert_segments(segments: DataFrame) -> DataFrame:
    """Current state of the segment store: one row per exact file name.

    The arrival with the latest ``uploaded_at`` wins; ties go to the larger
    file, then to a readable one.  ``max_by`` is a partial aggregate, so a name
    delivered many times is reduced on the map side.
    """
    order = F.struct("uploaded_at", "size_bytes", F.col("n_frames").isNotNull(), "n_frames", "recording_id")
    return (segments.groupBy("segment_name")
            .agg(F.max_by(F.struct(*segments.columns), order).alias("r"))
            .select("r.*"))


def current_positioned_segments(segments: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current segments with their positions and frame ranges.

    The name is parsed before the per-name reduction, so the position flags
    are opaque fields of the aggregate.  Filtering on them then stays on the
    segments side of a join; a filter on an expression of ``segment_name``
    itself would be copied by the optimizer onto every detection row through
    the join key, running the regular expression once per detection.
    """
    return upsert_segments(with_positions(segments, cfg))


def segment_positions(segments: DataFrame) -> DataFrame:
    """Each distinct segment name with its position read from the name."""
    names = segments.select("segment_name").distinct()
    p = nm.positions(F.col("segment_name"))
    return names.select("segment_name", p["has_position"].alias("has_position"),
                        p["outer_no"].alias("outer_no"), p["outer_count"].alias("outer_count"),
                        p["inner_no"].alias("inner_no"), p["inner_count"].alias("inner_count"))


def with_positions(current: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Add the position, ``start_s`` and frame range of each segment row."""
    if "has_position" in current.columns:
        return current
    p = nm.positions(F.col("segment_name"))
    start = (F.lit(cfg.outer_segment_s).cast("long") * (p["outer_no"].cast("long") - 1)
             + F.lit(cfg.inner_segment_s).cast("long") * (p["inner_no"].cast("long") - 1))
    return (current
            .withColumn("has_position", p["has_position"])
            .withColumn("outer_no", p["outer_no"]).withColumn("inner_no", p["inner_no"])
            .withColumn("start_s", start)
            .withColumn("first_frame", F.lit(cfg.fps) * F.col("start_s") + 1)
            .withColumn("last_frame", F.lit(cfg.fps) * F.col("start_s") + F.col("n_frames")))


def segment_start_times(current: DataFrame, videos: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Offset, first frame and wall-clock start of each positioned segment."""
    seg = with_positions(current, cfg).filter("has_position")
    starts = videos.select("recording_id", "recording_start")
    return (seg.join(starts, "recording_id", "left")
            .select("segment_name", "recording_id", "start_s", "first_frame", "n_frames",
                    tp.ntz_plus_seconds(F.col("recording_start"), F.col("start_s")).alias("segment_start")))


def readable_segments(current: DataFrame, cfg: TrafficConfig = DEFAULT_CONFIG) -> DataFrame:
    """Current segments with a position and a frame count: the ones tracked."""
    return (with_positions(current, cfg)
            .filter(F.col("has_position") & F.col("n_frames").isNotNull())
            .select("segment_name", F.col("recording_id").alias("seg_recording_id"), "n_frames",
                    "start_s", "first_frame", "last_frame"))


def scan_video_files(current: DataFrame) -> DataFrame:
    """Catalogue of the stored files the folder runner would process."""
    name = F.col("segment_name")
    return (current.filter(nm.folder_ok(name))
            .select("segment_name", nm.base_name(name).alias("base_name"),
                    F.lower(nm.extension(name)).alias("extension"), "size_bytes"))


def recording_coverage(plan: DataFrame, current: DataFrame) -> DataFrame:
    """Planned segments of each upload checked against the store by name."""
    planned = plan.select("recording_id", "segment_name").distinct()
    stored = current.select("segment_name", "n_frames", F.lit(True).alias("_present"))
    checked = (planned.join(stored, "segment_name", "left")
               .groupBy("recording_id")
               .agg(F.count(F.lit(1)).alias("planned"),
                    F.count_if(F.col("_present") & F.col("n_frames").isNotNull()).alias("stored"),
                    F.count_if(F.col("_present") & F.col("n_frames").isNull()).alias("unreadable"),
                    F.count_if(F.col("_present").isNull()).alias("missing")))
    extra = (current.select("recording_id", "segment_name")
             .join(planned, ["recording_id", "segment_name"], "left_anti")
             .groupBy("recording_id").agg(F.count(F.lit(1)).alias("extra")))
    return (checked.join(extra, "recording_id", "left")
            .select("recording_id", F.col("planned").cast("long"), F.col("stored").cast("long"),
                    F.col("unreadable").cast("long"), F.col("missing").cast("long"),
                    F.coalesce(F.col("extra"), F.lit(0)).cast("long").alias("extra")))


def rejected_uploads(videos: DataFrame) -> DataFrame:
    """Uploads the upload rule turns away, with the reason."""
    d = F.col("duration_s")
    reason = (F.when(_upload_status() != "accepted", _upload_status())
              .when(d.isNull(), F.lit("no_duration"))
              .when(F.floor(d) < 1, F.lit("too_short")))
    return videos.select("recording_id", "file_name", reason.alias("reason")).filter(F.col("reason").isNotNull())


# DuckDB statements stating what the segment operators return, over views
# named after the input tables; the tests compare the operators with them.
ADMIT_VIDEOS_SQL = """
SELECT recording_id, file_name,
       CASE WHEN file_name IS NULL THEN 'missing_file'
            WHEN NOT suffix(file_name, '.mp4') THEN 'not_mp4' ELSE 'accepted' END AS status,
       coalesce(lower(file_name) LIKE '%.mp4' OR lower(file_name) LIKE '%.avi'
                OR lower(file_name) LIKE '%.mov' OR lower(file_name) LIKE '%.mkv', false) AS folder_ok
FROM videos
"""

PLAN_SEGMENTS_SQL = """
WITH v AS (
  SELECT recording_id, file_name, floor(duration_s)::BIGINT AS d FROM videos
  WHERE file_name IS NOT NULL AND suffix(file_name, '.mp4') AND duration_s IS NOT NULL
    AND floor(duration_s) >= 1),
c AS (SELECT *, (d + 119) // 120 AS cnt FROM v),
s AS (SELECT *, UNNEST(generate_series(1, cnt)) AS n FROM c)
SELECT recording_id,
       regexp_replace(file_name, '\\.[^.]*$', '') || '-' || n || '-of-' || cnt || '.'
         || regexp_extract(file_name, '\\.([^.]*)$', 1) AS segment_name,
       n::INTEGER AS seg_no, cnt::INTEGER AS seg_count, (120 * (n - 1))::INTEGER AS start_s,
       least(120, d - 120 * (n - 1))::INTEGER AS length_s
FROM s
"""

PLAN_NESTED_SEGMENTS_SQL = """
WITH v AS (
  SELECT recording_id, file_name, recording_start, floor(duration_s)::BIGINT AS d FROM videos
  WHERE file_name IS NOT NULL AND suffix(file_name, '.mp4') AND duration_s IS NOT NULL
    AND floor(duration_s) >= 1),
o AS (SELECT *, UNNEST(generate_series(1, (d + 499) // 500)) AS o, (d + 499) // 500 AS oc FROM v),
p AS (SELECT *, least(500, d - 500 * (o - 1)) AS plen FROM o),
i AS (SELECT *, UNNEST(generate_series(1, (plen + 119) // 120)) AS i, (plen + 119) // 120 AS ic FROM p)
SELECT recording_id,
       regexp_replace(file_name, '\\.[^.]*$', '') || '-' || o || '-of-' || oc || '-' || i || '-of-' || ic
         || '.mp4' AS segment_name,
       o::INTEGER AS outer_no, oc::INTEGER AS outer_count, i::INTEGER AS inner_no, ic::INTEGER AS inner_count,
       (500 * (o - 1) + 120 * (i - 1))::INTEGER AS start_s,
       least(120, plen - 120 * (i - 1))::INTEGER AS length_s,
       recording_start + to_seconds(500 * (o - 1) + 120 * (i - 1)) AS segment_start
FROM i
"""

SEGMENT_POSITIONS_SQL = """
WITH n AS (SELECT DISTINCT segment_name FROM segments),
p AS (
  SELECT segment_name,
         TRY_CAST(nullif(regexp_extract(segment_name, '(\\d+)-of-(\\d+)-(\\d+)-of-(\\d+)', 1), '') AS INTEGER) AS a,
         TRY_CAST(nullif(regexp_extract(segment_name, '(\\d+)-of-(\\d+)-(\\d+)-of-(\\d+)', 2), '') AS INTEGER) AS b,
         TRY_CAST(nullif(regexp_extract(segment_name, '(\\d+)-of-(\\d+)-(\\d+)-of-(\\d+)', 3), '') AS INTEGER) AS c,
         TRY_CAST(nullif(regexp_extract(segment_name, '(\\d+)-of-(\\d+)-(\\d+)-of-(\\d+)', 4), '') AS INTEGER) AS e
  FROM n),
h AS (SELECT *, (a IS NOT NULL AND b IS NOT NULL AND c IS NOT NULL AND e IS NOT NULL) AS ok FROM p)
SELECT segment_name, ok AS has_position,
       CASE WHEN ok THEN a END AS outer_no, CASE WHEN ok THEN b END AS outer_count,
       CASE WHEN ok THEN c END AS inner_no, CASE WHEN ok THEN e END AS inner_count
FROM h
"""

UPSERT_SEGMENTS_SQL = """
SELECT segment_name, recording_id, n_frames, size_bytes, uploaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY segment_name
      ORDER BY uploaded_at DESC, size_bytes DESC, (n_frames IS NOT NULL) DESC, n_frames DESC,
               recording_id DESC) AS rn
  FROM segments) WHERE rn = 1
"""

SCAN_VIDEO_FILES_SQL = """
SELECT segment_name, regexp_replace(segment_name, '\\.[^.]*$', '') AS base_name,
       lower(regexp_extract(segment_name, '\\.([^.]*)$', 1)) AS extension, size_bytes
FROM (""" + UPSERT_SEGMENTS_SQL + """)
WHERE lower(segment_name) LIKE '%.mp4' OR lower(segment_name) LIKE '%.avi'
   OR lower(segment_name) LIKE '%.mov' OR lower(segment_name) LIKE '%.mkv'
"""
