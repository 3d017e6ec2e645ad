"""Stores that are replaced key by key."""

import os

from kerbside.sources import stores


def test_many_keys_share_few_folders_and_others_keep_their_rows(spark, tmp_path):
    path = str(tmp_path / "store")
    rows = spark.range(300).selectExpr("id as recording_id", "'old' as value")
    stores.replace_by_key(rows, path, "recording_id", rows, parts=8)
    assert len([d for d in os.listdir(path) if d.startswith("part=")]) == 8
    touched = spark.range(2).selectExpr("id as recording_id")
    stores.replace_by_key(spark.sql("select 1L as recording_id, 'new' as value"), path, "recording_id", touched, parts=8)
    found = dict(stores.read_partitions(spark, path, "recording_id").select("recording_id", "value").collect())
    assert found == {1: "new"} | {i: "old" for i in range(2, 300)}
