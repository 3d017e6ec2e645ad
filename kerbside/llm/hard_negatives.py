"""Hard negatives for contrastive training: the closest rows with another label.

Scores are inner products of integer vectors, so the search is one for large
inner products.  Rows are sorted by length and cut into buckets; a bucket also
keeps the order of its rows by every single coordinate.  A query that already
has enough good rows knows the least score that still matters.  From it follows
how long a row must be, and in which range each of its coordinates must lie.
Buckets of shorter rows are skipped.  In the others the ranges of the query's largest
coordinates are looked up in the sorted lists and intersected, and only the rows
left are scored.  Where the ranges exclude little, as among spread-out vectors, the
whole bucket is scored by one matrix product, which is as exact and cheaper.

Queries are broadcast in waves of bounded size and every wave passes over the whole
index.  A pass over one row in ``SAMPLE`` first gives each query a least score, so
tasks report few rows that do not last.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from kerbside.llm.tables import read_table
from kerbside.session import materialize, ship_package

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
#: A negative's score lies between these hundredths of the positive's.
LEAST, MOST = 30, 90
#: Rows of a bucket.
BUCKET = 4096
#: Queries compared with a bucket at once, and bytes of their vectors in one broadcast.
TOGETHER = 1024
SHARED_BYTES = 1 << 24
#: Coordinates of a query whose ranges are intersected, and the share of a bucket below which that is worth it.
FOCUS = 3
WORTHWHILE = 1 / 16
SAMPLE = 16
#: The largest length for which scores are exact in double precision.
LONGEST = 2.0 ** 26
FOUND = "query long, row long, id long, score long"


def grid_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """Usable rows as ``row`` (a number of its own), ``id``, ``label``, packed ``vector``, ``size`` and ``length``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = rows.where(F.col("label").isNotNull() & F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite)

    @F.pandas_udf("vector binary, length double")
    def packed(embeddings: pd.Series) -> pd.DataFrame:
        found = []
        for v in embeddings:
            v = np.floor(np.asarray(v, np.float64) * scale)
            length = np.linalg.norm(v)
            if length >= LONGEST:
                raise ValueError("a vector is too long for exact scores")
            found.append((v.astype("<i4").tobytes(), length))
        return pd.DataFrame(found, columns=["vector", "length"])

    return (usable.select("*", packed("embedding").alias("p"))
            .select(F.monotonically_increasing_id().alias("row"), F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                    "p.vector", F.size("embedding").alias("size"), "p.length", *(["anchor"] if "anchor" in rows.columns else [])))


def build_index(rows: DataFrame) -> DataFrame:
    """Buckets of rows of one size and similar length, with the order of their rows by each coordinate."""
    schema = "size int, shortest double, longest double, ids array<long>, numbers array<long>, labels array<long>, vectors binary, orders binary"

    def bucket(rows: pd.DataFrame) -> dict:
        vectors = np.frombuffer(b"".join(rows["vector"]), "<i4").reshape(len(rows), -1)
        return {"size": rows["size"].iloc[0], "shortest": rows["length"].min(), "longest": rows["length"].max(), "ids": rows["id"].to_numpy(),
                "numbers": rows["row"].to_numpy(), "labels": rows["label"].to_numpy(), "vectors": vectors.tobytes(),
                "orders": np.argsort(vectors, axis=0, kind="stable").T.astype("<u2").tobytes()}

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby("size", sort=False):
                yield pd.DataFrame([bucket(same.iloc[at:at + BUCKET]) for at in range(0, len(same), BUCKET)])

    # the row number splits rows of equal length
    ordered = rows.repartitionByRange("size", "length", "row").sortWithinPartitions("size", "length", "row")
    return ordered.select("row", "id", "label", "vector", "size", "length").mapInPandas(build, schema)


class Search:
    """Queries of one size with the best rows found so far."""

    def __init__(self, queries: pd.DataFrame, take: int, same_label: bool):
        self.names, self.rows, self.labels = (queries[c].to_numpy(np.int64) for c in ("query", "row", "label"))
        self.high, self.low = queries["high"].to_numpy(np.float64), queries["low"].to_numpy(np.float64)
        self.vectors = np.frombuffer(b"".join(queries["vector"]), "<i4").reshape(len(queries), -1)
        self.lengths = np.linalg.norm(self.vectors, axis=1)
        self.take, self.same_label = take, same_label
        #: Query, score, id and number of the rows found, best first for each query.
        self.best = np.zeros((4, 0), np.int64)
        #: The largest id that may still enter at the least score.
        self.last = np.full(len(queries), np.iinfo(np.int64).max)
        largest = np.argsort(-np.abs(self.vectors), axis=1)
        self.focus = largest[:, :FOCUS]

    def feasible(self, at: np.ndarray, vectors: np.ndarray, orders: np.ndarray, shortest: float, longest: float) -> tuple[np.ndarray, np.ndarray]:
        """For queries ``at``, the first and last place of possible rows in the sorted list of each focus coordinate."""
        first = np.zeros((len(at), self.focus.shape[1]), np.int64)
        last = np.full_like(first, len(vectors))
        norm = self.lengths[at]
        bounded = np.flatnonzero((self.low[at] > 0) & (norm > 0))
        cosine = np.minimum(self.low[at][bounded] / (norm[bounded] * longest), 1)
        for f in range(self.focus.shape[1]):
            axes = self.focus[at[bounded], f]
            own = self.vectors[at[bounded], axes] / norm[bounded]
            spread = np.sqrt(np.maximum((1 - own ** 2) * (1 - cosine ** 2), 0))
            # a row along the axis itself may be close enough, then nothing bounds that side
            low = np.where(-own >= cosine, -1, own * cosine - spread)
            high = np.where(own >= cosine, 1, own * cosine + spread)
            low = np.floor(low * np.where(low < 0, longest, shortest) - 1e-3)
            high = np.ceil(high * np.where(high > 0, longest, shortest) + 1e-3)
            for axis in np.unique(axes):
                here = axes == axis
                values = vectors[orders[axis], axis]
                first[bounded[here], f] = np.searchsorted(values, low[here])
                last[bounded[here], f] = np.searchsorted(values, high[here], "right")
        return first, last

    def scores(self, at: np.ndarray, vectors: np.ndarray, orders: np.ndarray, shortest: float, longest: float) -> np.ndarray:
        """Scores of queries ``at`` with the rows of a bucket; rows outside a feasible range have none."""
        exact = np.float32 if self.lengths[at].max() * longest < 1 << 24 else np.float64
        first, last = self.feasible(at, vectors, orders, shortest, longest)
        few = (last - first).min(1, initial=len(vectors)) < WORTHWHILE * len(vectors)
        found = np.full((len(at), len(vectors)), -np.inf, exact)
        found[~few] = self.vectors[at[~few]].astype(exact) @ vectors.astype(exact).T
        for i in np.flatnonzero(few):
            ranges = [orders[axis, a:b] for axis, a, b in zip(self.focus[at[i]], first[i], last[i])]
            left = reduce(lambda a, b: np.intersect1d(a, b, assume_unique=True), sorted(ranges, key=len))
            found[i, left] = vectors[left].astype(exact) @ self.vectors[at[i]].astype(exact)
        return found

    def scan(self, ids: np.ndarray, numbers: np.ndarray, labels: np.ndarray, vectors: np.ndarray, orders: np.ndarray, shortest: float, longest: float) -> None:
        # no row of the bucket scores more than the product of both lengths
        reached = np.flatnonzero(self.lengths * longest * (1 + 1e-12) >= self.low)
        for start in range(0, len(reached), TOGETHER):
            at = reached[start:start + TOGETHER]
            found = self.scores(at, vectors, orders, shortest, longest)
            found[found > self.high[at, None]] = -np.inf
            found[(self.labels[at, None] == labels) != self.same_label] = -np.inf
            _, own, same = np.intersect1d(self.rows[at], numbers, return_indices=True)
            if self.same_label:
                found[own, same] = -np.inf
            least = self.low[at]
            if len(ids) > self.take:
                # of one bucket, only the best few matter
                least = np.maximum(least, np.partition(found, -self.take, axis=1)[:, -self.take])
            a, b = np.nonzero((found >= least[:, None]) & (found > -np.inf))
            score = found[a, b].astype(np.int64)
            new = (score > self.low[at[a]]) | (ids[b] <= self.last[at[a]])
            self.keep(np.stack([at[a], score, ids[b], numbers[b]])[:, new])

    def keep(self, new: np.ndarray) -> None:
        """Merge rows into the best and raise the least score of queries that have enough."""
        if not new.shape[1]:
            return
        touched = np.isin(self.best[0], new[0])
        best = np.concatenate([self.best[:, touched], new], axis=1)
        best = best[:, np.lexsort((best[3], best[2], -best[1], best[0]))]
        rank = np.arange(best.shape[1]) - np.searchsorted(best[0], best[0])
        full = best[:, rank == self.take - 1]
        self.low[full[0]], self.last[full[0]] = full[1], full[2]
        self.best = np.concatenate([self.best[:, ~touched], best[:, rank < self.take]], axis=1)

    def found(self) -> pd.DataFrame:
        query, score, ids, numbers = self.best
        return pd.DataFrame({"query": self.names[query], "row": numbers, "id": ids, "score": score})


def search(index: DataFrame, queries: DataFrame, take: int, same_label: bool) -> DataFrame:
    """For each query the ``take`` rows of the highest scores from ``low`` to ``high``, ties by id, with their ``rank``.

    ``queries`` have ``query``, ``row`` (their own, never returned), ``label``,
    ``vector``, ``size``, ``low`` and ``high``.  Rows have the same label or another one.
    """
    spark = index.sparkSession
    number, widest = queries.agg(F.count("*"), F.max(F.octet_length("vector"))).first()
    waves = max(1, math.ceil(number * (widest or 0) / SHARED_BYTES))
    found = []
    for wave in range(waves):
        shared = spark.sparkContext.broadcast(queries.where(F.pmod(F.xxhash64("query"), F.lit(waves)) == wave).toArrow().to_pandas())

        def scan(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            searches = {size: Search(same, take, same_label) for size, same in shared.value.groupby("size")}
            for batch in batches:
                for bucket in batch.itertuples(index=False):
                    if bucket.size in searches:
                        vectors = np.frombuffer(bucket.vectors, "<i4").reshape(len(bucket.ids), -1)
                        orders = np.frombuffer(bucket.orders, "<u2").reshape(-1, len(bucket.ids))
                        searches[bucket.size].scan(bucket.ids, bucket.numbers, bucket.labels, vectors, orders, bucket.shortest, bucket.longest)
            for one in searches.values():
                yield one.found()

        found.append(materialize(index.mapInPandas(scan, FOUND), "found"))
        shared.unpersist()
    best = Window.partitionBy("query").orderBy(F.desc("score"), "id", "row")
    return reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= take)


def search_from_sample(index: DataFrame, sample: DataFrame, queries: DataFrame, take: int, same_label: bool) -> DataFrame:
    """``search``, with each query's least score raised to what a sample of the rows already reaches."""
    reached = search(sample, queries, take, same_label).where(F.col("rank") == take).select("query", F.col("score").cast("double").alias("reached"))
    raised = queries.join(reached, "query", "left").withColumn("low", F.greatest("low", "reached")).drop("reached")
    return search(index, materialize(raised, "queries"), take, same_label)


def mine_hard_negatives(vectors: DataFrame, anchors: Column, positives: int = POSITIVES, negatives: int = NEGATIVES,
                        least: int = LEAST, most: int = MOST, scale: int = SCALE) -> DataFrame:
    """Find, for each anchor and each of its closest rows of the same label, the closest rows of other labels.

    ``vectors`` have ``vec_id``, ``embedding`` and ``label``; ``anchors`` says which
    rows are anchors.  A score is the inner product of ``floor(scale * x)``.  A negative's score
    lies between ``least`` and ``most`` hundredths of the positive's, so a positive with a
    negative score has no negatives.  Returns ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows take no part if their id, label or vector is null or a component is null or not
    finite; vectors of different sizes do not meet; equal scores go by id; repeated
    rows count each; an empty table gives no rows.
    """
    ship_package(vectors.sparkSession)
    rows = materialize(grid_vectors(vectors.select("vec_id", "embedding", "label", F.coalesce(anchors, F.lit(False)).alias("anchor")), scale), "vectors")
    index = materialize(build_index(rows), "index")
    sample = materialize(build_index(rows.where(F.pmod(F.xxhash64("row"), F.lit(SAMPLE)) == 0)), "index")
    chosen = materialize(rows.where("anchor").select(F.col("row").alias("query"), "row", "id", "label", "vector", "size",
                                                     F.lit(-np.inf).alias("low"), F.lit(np.inf).alias("high")), "anchors")
    near = search_from_sample(index, sample, chosen, positives, True).select(
        "query", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = materialize(near.where("positive_score >= 0").join(chosen.drop("low", "high"), "query").select(
        F.monotonically_increasing_id().alias("query"), "row", "label", "vector", "size", F.col("id").alias("anchor_id"), "positive_id", "positive_score",
        F.ceil(F.col("positive_score") * least / 100).cast("double").alias("low"), F.floor(F.col("positive_score") * most / 100).cast("double").alias("high")), "windows")
    far = search_from_sample(index, sample, windows.drop("anchor_id", "positive_id", "positive_score"), negatives, False)
    return far.select("query", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score")).join(
        windows.select("query", "anchor_id", "positive_id", "positive_score"), "query").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def mislabelled_hard_negatives(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, where every seventh row carries the next of ten labels."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return mine_hard_negatives(read_table(spark, base_dir, "embeddings").withColumn("label", label), F.col("vec_id") % 100 == 0)
