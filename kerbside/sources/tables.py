"""Scans of the input tables with their fixed schemas.

Each reader names its schema, so Catalyst prunes columns and pushes filters
into the Parquet scan from the first projection on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbside import schemas


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``name`` below ``base_dir`` with its fixed schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_videos(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "videos")


def read_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "segments")


def read_detections(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "detections")


def read_frames(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "frames")


def read_passage_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "passage_log")
