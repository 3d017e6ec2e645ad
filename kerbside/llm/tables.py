"""Reading the corpus tables and numbering their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores added until no column has that name."""
    taken = {c.lower() for c in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def remainder(key: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo ``divisor``: a stable fold number."""
    return F.crc32(key.cast("string").cast("binary")) % divisor
