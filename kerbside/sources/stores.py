"""Stores the jobs write: the passage store, keyed tables and text logs.

All stores are Parquet folders.  The passage store is partitioned by date
and appended to idempotently: a rerun anti-joins its rows against the stored
keys, of which only the batch's range is read.  Keyed tables (the segment catalogue) are spread over hash buckets
of the key and upserted by overwriting only the buckets a batch touches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.session import checkpoint_dir, materialize


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def store_exists(spark: SparkSession, path: str) -> bool:
    return _exists(spark, path)


def new_rows(rows: DataFrame, path: str, key: list) -> DataFrame:
    """The rows whose ``key`` the store does not hold yet.

    Only the key decides: a stored row stays known when its date changes.  The
    store is read within the batch's range of the first key column, which
    Parquet's statistics use to skip files.
    """
    spark = rows.sparkSession
    if not _exists(spark, path):
        return rows
    low, high = rows.agg(F.min(key[0]), F.max(key[0])).first()
    stored = spark.read.parquet(path).filter(F.col(key[0]).between(F.lit(low), F.lit(high)))
    return rows.join(stored.select(*key), key, "left_anti")


def append_new_rows(rows: DataFrame, path: str, key: list, date_from: str | None = "timestamp") -> None:
    """Append ``rows`` to a store, skipping stored keys, so a rerun adds nothing.

    With ``date_from`` the store is partitioned by that column's date, and each
    date's rows are gathered in a few tasks first, which keeps files large.
    """
    rows = new_rows(rows, path, key)
    if date_from is None:
        rows.write.mode("append").parquet(path)
        return
    rows = rows.withColumn("date", F.to_date(F.col(date_from)))
    rows = rows.repartition("date", F.pmod(F.xxhash64(*key), F.lit(8)))
    rows.write.mode("append").partitionBy("date").parquet(path)


def largest_id(spark: SparkSession, path: str) -> int:
    return (spark.read.parquet(path).agg(F.max("id")).first()[0] or 0) if _exists(spark, path) else 0


def overwrite(rows: DataFrame, path: str, partition_col: str | None = None) -> None:
    """Replace the store at ``path`` with ``rows``.

    The rows are checkpointed first, so a store may be rewritten from data
    derived from its own content.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint(eager=True)
    w = rows.write.mode("overwrite")
    if partition_col:
        w = w.partitionBy(partition_col)
    w.parquet(path)


def upsert_by_key(rows: DataFrame, path: str, key: str, order: list, buckets: int = 64) -> None:
    """Keep one row per ``key`` in the store: the one greatest by ``order``.

    The store is partitioned by ``bucket = pmod(xxhash64(key), buckets)``.
    Only the buckets holding a key of ``rows`` are read, merged and
    overwritten (dynamic partition overwrite); other buckets are untouched.
    """
    spark = rows.sparkSession
    cols = rows.columns
    bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
    incoming = rows.withColumn("bucket", bucket)
    if _exists(spark, path):
        touched = [r[0] for r in incoming.select("bucket").distinct().collect()]  # at most ``buckets`` numbers
        old = spark.read.parquet(path).filter(F.col("bucket").isin(touched)).select(*cols, "bucket")
        incoming = incoming.unionByName(old)
    best = F.max_by(F.struct(*cols), F.struct(*order))
    merged = (incoming.groupBy("bucket", key).agg(best.alias("r"))
              .select("r.*", "bucket"))
    checkpoint_dir(spark)
    merged = merged.checkpoint(eager=True)
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(path)


def read_keyed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).drop("bucket")


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite a text log with the ``line`` column.

    ``single_file`` keeps the given order in one file; use it only for
    reports whose size is bounded (the speed report has at most 288 lines
    per direction).  Unbounded logs stay split across tasks.
    """
    out = lines.select("line")
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_passages_jdbc(spark: SparkSession, url: str, table: str, properties: dict,
                       lower_id: int, upper_id: int, partitions: int) -> DataFrame:
    """Read a passage table over JDBC in parallel ranges of ``id``."""
    from kerbside import schemas
    df = spark.read.jdbc(url, table, column="id", lowerBound=lower_id, upperBound=upper_id,
                         numPartitions=partitions, properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schemas.PASSAGE_LOG.fields])


def replace_partitions(rows: DataFrame, path: str, column: str, touched: DataFrame) -> None:
    """Make the store hold exactly ``rows`` in the partitions that ``touched`` lists.

    Other partitions keep their files.  An overwrite cannot empty a partition,
    so one left without rows gets a single row that is null but for ``column``;
    ``read_partitions`` leaves such rows out.
    """
    rows = materialize(rows, "partitions")
    left = rows.select(F.col(column).alias("_kept")).distinct()
    emptied = touched.select(column).distinct().join(left, F.col(column).eqNullSafe(F.col("_kept")), "left_anti")
    marks = emptied.select(*[F.col(column) if f.name == column else F.lit(None).cast(f.dataType).alias(f.name)
                             for f in rows.schema.fields])
    # few tasks write each partition, which keeps files large
    rows.unionByName(marks).hint("rebalance", column).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(column).parquet(path)


def replace_by_key(rows: DataFrame, path: str, key: str, touched: DataFrame, parts: int = 128) -> None:
    """Make the store hold exactly ``rows`` for the keys that ``touched`` lists; other keys keep their rows.

    The store is spread over ``parts`` partitions by a hash of the key, so
    it has few folders however many keys there are.
    """
    part = F.pmod(F.xxhash64(key), F.lit(parts)).cast("int").alias("part")
    if _exists(rows.sparkSession, path):
        numbers = [r[0] for r in touched.select(part).distinct().collect()]  # at most ``parts`` numbers
        stored = read_partitions(rows.sparkSession, path, key, rows.schema).where(F.col("part").isin(numbers))
        rows = rows.unionByName(stored.join(touched.select(key), key, "left_anti").select(*rows.columns))
    replace_partitions(rows.select("*", part), path, "part", touched.select(part))


def read_partitions(spark: SparkSession, path: str, present: str, schema=None) -> DataFrame:
    """Read such a store; ``present`` is a column that real rows always fill."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(path).filter(F.col(present).isNotNull())
