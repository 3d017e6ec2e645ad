"""Streams over many batches with repeats and a restart, against the whole tables."""

import itertools
import random
import tempfile

import duckdb
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from kerbside import schemas
from kerbside.operators.segments import upsert_segments
from kerbside.sources.tables import read_detections, read_passage_log, read_segments
from kerbside.streaming import orphans, reports


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def file_stream(spark, folder, schema):
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true").parquet(folder)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_reports_equal_those_of_the_whole_table(spark, name):
    passages = read_passage_log(spark, data_dir(name))
    folder, store, checkpoint = (tempfile.mkdtemp(prefix="reports-") for _ in range(3))
    parts = passages.withColumn("part", F.pmod(F.hash("id"), F.lit(5)))
    for part in (0, 1, 2, 1, 3, 4):  # one part is delivered twice
        parts.where(F.col("part") == part).drop("part").coalesce(1).write.mode("append").parquet(folder)
        if part in (1, 4):  # the stream stops and starts again
            reports.maintain_reports(file_stream(spark, folder, schemas.PASSAGE_LOG), store, checkpoint)
    con = duckdb.connect()
    con.execute(f"CREATE VIEW passage_log AS SELECT * FROM '{data_dir(name)}/passage_log.parquet'")
    assert rows(reports.read_report(spark, store)) == sorted(con.execute(reports.MAINTAINED_REPORT_SQL).fetchall(), key=repr)


def test_a_batch_run_again_counts_once(spark):
    passages = read_passage_log(spark, data_dir("sf0.001"))
    store = tempfile.mkdtemp(prefix="reports-")
    half = F.col("id") % 2 == 0
    for batch, part in ((0, half), (0, half), (1, ~half), (1, ~half), (2, F.lit(False))):
        reports.merge_batch(passages.where(part), store, batch)
    assert reports.read_report(spark, store).agg(F.sum("total_count")).first()[0] == passages.count()
    with pytest.raises(ValueError):
        reports.merge_batch(passages, store, 6)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_orphans_equal_those_of_the_whole_tables(spark, name):
    """Names lose their segment rows or detections, and the rest arrives shuffled, so many reports are withdrawn."""
    detections, segments = read_detections(spark, data_dir(name)), read_segments(spark, data_dir(name))
    kept = lambda salt: F.pmod(F.hash("segment_name", F.lit(salt)), F.lit(4)) != 0
    detections, segments = detections.where(kept(1)), segments.where(kept(2))
    folders = [tempfile.mkdtemp(prefix="orphans-") for _ in range(2)]
    store, checkpoint = tempfile.mkdtemp(prefix="orphans-") + "/store", tempfile.mkdtemp(prefix="orphans-")
    draw = random.Random(1)
    parts = [(table, part) for table, part in itertools.product(range(2), range(3))]
    draw.shuffle(parts)
    for n, (table, part) in enumerate([*parts, parts[0]]):
        df = (detections, segments)[table]
        df.where(F.pmod(F.hash(*df.columns), F.lit(3)) == part).coalesce(1).write.mode("append").parquet(folders[table])
        if n in (3, 6):
            orphans.stream_orphans(file_stream(spark, folders[0], schemas.DETECTIONS), file_stream(spark, folders[1], schemas.SEGMENTS), store, checkpoint)
    without = (detections.join(segments.select("segment_name"), "segment_name", "left_anti").distinct()
               .groupBy("recording_id", "segment_name").count().select("recording_id", "segment_name", F.lit("segment"), "count"))
    empty = (upsert_segments(segments).where("n_frames is not null").join(detections.select("segment_name"), "segment_name", "left_anti")
             .select("recording_id", "segment_name", F.lit("detections"), F.lit(0)))
    want = rows(without.union(empty))
    assert rows(orphans.read_orphans(spark, store)) == want and len({r[2] for r in want}) == 2
