"""K-means whose vectors wait in heaps until their centroid may have changed.

A vector stays with its centroid as long as the gap between its second nearest
and its nearest centroid exceeds what the centroids have moved since the gap was
measured.  Each cluster therefore keeps a heap of expiry points, the gap plus the
cluster's drift so far, and a round pops only the vectors whose point has been
passed.  These are compared with all centroids again, exactly, and enter the heap
of their new cluster.

Vectors lie in blocks, each with its own heaps.  A block and its heaps are one row
of a stored table that every round reads and writes anew, so a lost executor
costs one round.  Only sums over moved vectors and the centroids pass the driver.
All arithmetic on vectors is in integers; distances as floating-point numbers
serve the gaps alone and are rounded towards an early pop.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import read_table
from kerbside.session import materialize, ship_package

DIMENSIONS = 64
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
#: Vectors in one block.
BLOCK = 4096
#: The largest component for which squared distances fit 64 bits.
LARGEST = 1 << 27
#: By how much gaps are shortened, far above any rounding error.
SLACK = 1e-3


def nearest_two(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, ties to the smaller number, and the gap to the second."""
    squares = (vectors ** 2).sum(1)[:, None] - 2 * (vectors @ centroids.T) + (centroids ** 2).sum(1)
    first = squares.argmin(1)
    if len(centroids) == 1:
        return first, np.full(len(vectors), np.inf)
    two = np.sqrt(np.partition(squares, 1, axis=1)[:, :2])
    return first, two[:, 1] - two[:, 0] - SLACK


class Block:
    """Some vectors and, for every cluster, a heap of expiry points and places in the block."""

    def __init__(self, vectors: np.ndarray, heaps: list[list[tuple[float, int]]]):
        self.vectors = vectors
        self.heaps = heaps

    @classmethod
    def read(cls, vectors: bytes, kind: str, expiry: bytes, places: bytes, sizes: np.ndarray) -> Block:
        entries = list(zip(np.frombuffer(expiry).tolist(), np.frombuffer(places, np.int32).tolist()))
        ends = np.cumsum(sizes).tolist()
        heaps = [entries[end - size:end] for end, size in zip(ends, sizes)]
        flat = np.frombuffer(vectors, kind)
        return cls(flat.reshape(len(entries), -1).astype(np.int64), heaps)

    def rows(self) -> dict:
        kind = "<i2" if np.abs(self.vectors).max(initial=0) < 1 << 15 else "<i4"
        entries = [entry for heap in self.heaps for entry in heap]
        return {"vectors": self.vectors.astype(kind).tobytes(), "kind": kind,
                "expiry": np.array([e for e, _ in entries], np.float64).tobytes(),
                "places": np.array([p for _, p in entries], np.int32).tobytes(), "sizes": [len(heap) for heap in self.heaps]}

    def place(self, places: np.ndarray, centroids: np.ndarray, drift: np.ndarray) -> np.ndarray:
        """Compare vectors with all centroids and push them onto the heaps of the nearest."""
        first, gap = nearest_two(self.vectors[places], centroids)
        for cluster, expiry, place in zip(first.tolist(), (gap + drift[first]).tolist(), places.tolist()):
            heapq.heappush(self.heaps[cluster], (expiry, place))
        return first

    def advance(self, centroids: np.ndarray, drift: np.ndarray, moves: np.ndarray) -> None:
        """Pop and place the vectors whose expiry point is passed; add what moved to ``moves`` (counts, then sums)."""
        popped, old = [], []
        for cluster, (heap, passed) in enumerate(zip(self.heaps, drift.tolist())):
            while heap and heap[0][0] <= passed:
                popped.append(heapq.heappop(heap)[1])
                old.append(cluster)
        if not popped:
            return
        places, old = np.array(popped), np.array(old)
        new = self.place(places, centroids, drift)
        moved = new != old
        record(moves, new[moved], self.vectors[places[moved]], 1)
        record(moves, old[moved], self.vectors[places[moved]], -1)

    def clusters(self) -> np.ndarray:
        found = np.empty(len(self.vectors), np.int32)
        for cluster, heap in enumerate(self.heaps):
            found[[place for _, place in heap]] = cluster
        return found


def record(moves: np.ndarray, clusters: np.ndarray, vectors: np.ndarray, sign: int) -> None:
    np.add.at(moves[:, 0], clusters, sign)
    np.add.at(moves[:, 1:], clusters, sign * vectors)


def _frame(rows: list[dict], moves: np.ndarray | None = None) -> pd.DataFrame:
    """Block rows, or one row that holds only a task's ``moves``."""
    empty = dict.fromkeys(["ids", "vectors", "kind", "expiry", "places", "sizes", "moves"])
    rows = rows + ([{"moves": moves.ravel()}] if moves is not None else [])
    return pd.DataFrame([empty | row for row in rows], columns=list(empty))


def _blocks(batch: pd.DataFrame) -> Iterator[tuple[list, Block]]:
    for ids, *state in zip(*(batch[c] for c in ("ids", "vectors", "kind", "expiry", "places", "sizes"))):
        if ids is not None:
            yield ids, Block.read(*state)


def _total_moves(blocks: DataFrame, shape: tuple[int, int]) -> np.ndarray:
    """Moves of all tasks together: as many numbers as the centroids have, whatever the input."""
    sums = blocks.where("moves is not null").select(F.posexplode("moves").alias("at", "n")).groupBy("at").agg(F.sum("n").alias("n")).collect()
    total = np.zeros(shape[0] * shape[1], np.int64)
    for row in sums:
        total[row["at"]] = row["n"]
    return total.reshape(shape)


def first_centroids(kept: DataFrame, clusters: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:vec_id``, in that order; null ids come last."""
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")).cast("binary"), 256)
    chosen = kept.orderBy(order.asc_nulls_last(), "grid").limit(clusters).select("grid").collect()
    return np.array([row["grid"] for row in chosen], np.int64)


def cluster_vectors(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS,
                    scale: int = SCALE, seed: int = 1) -> DataFrame:
    """Cluster ``embedding`` by k-means on the integers ``floor(scale * x)``.

    Returns ``vec_id``, ``cluster``, ``distance`` (squared, to its centroid),
    ``cluster_inertia`` and ``inertia`` (distances summed over the cluster and over
    all) and ``centroid_sha256``.  Vectors that are null, of another size or hold
    null or non-finite components are left out; repeated rows and null ids are
    clustered like others; with fewer vectors than ``clusters`` each starts a cluster;
    equally near centroids go by number; an empty table gives no rows.  Components
    beyond ``LARGEST`` after scaling are an error, as distances would not fit.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = (F.size("embedding") == dimensions) & F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    fits = F.forall("embedding", lambda x: F.abs(x.cast("double") * scale) < LARGEST)
    kept = vectors.where(usable).select("vec_id", F.when(fits, scaled).otherwise(
        F.raise_error(F.lit("a component is too large for exact distances")).cast("array<bigint>")).alias("grid"))
    centroids = first_centroids(kept, clusters, seed)
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    result = f"vec_id {id_type}, cluster int, distance long"
    if not len(centroids):
        return spark.createDataFrame([], result + ", cluster_inertia long, inertia long, centroid_sha256 string")
    shape = len(centroids), dimensions + 1
    state = f"ids array<{id_type}>, vectors binary, kind string, expiry binary, places binary, sizes array<int>, moves array<long>"

    def start(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        moves = np.zeros(shape, np.int64)
        for batch in batches:
            for at in range(0, len(batch), BLOCK):
                part = batch.iloc[at:at + BLOCK]
                block = Block(np.stack(part["grid"].to_list()), [[] for _ in centroids])
                record(moves, block.place(np.arange(len(part)), centroids, np.zeros(len(centroids))), block.vectors, 1)
                ids = part["vec_id"].astype(object).where(part["vec_id"].notna(), None)
                yield _frame([{"ids": ids.to_list(), **block.rows()}])
        yield _frame([], moves)

    blocks = materialize(kept.mapInPandas(start, state), "clusters")
    totals, drift = _total_moves(blocks, shape), np.zeros(len(centroids))
    for left in reversed(range(rounds)):
        counts = np.maximum(totals[:, :1], 1)
        moved_to = np.where(totals[:, :1] > 0, totals[:, 1:] // counts, centroids)
        steps = np.sqrt(((moved_to - centroids).astype(np.float64) ** 2).sum(1))
        # a gap shrinks by its own centroid's step and by the longest step of another
        others = [np.delete(steps, c).max(initial=0) for c in range(len(steps))]
        centroids, drift = moved_to, drift + steps + others

        def advance(batches: Iterator[pd.DataFrame], centroids=centroids, drift=drift) -> Iterator[pd.DataFrame]:
            moves = np.zeros(shape, np.int64)
            for batch in batches:
                for ids, block in _blocks(batch):
                    block.advance(centroids, drift, moves)
                    yield _frame([{"ids": ids, **block.rows()}])
            yield _frame([], moves)

        if left:
            blocks = materialize(blocks.mapInPandas(advance, state), "clusters")
            totals = totals + _total_moves(blocks, shape)

    def finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, block in _blocks(batch):
                block.advance(centroids, drift, np.zeros(shape, np.int64))
                found = block.clusters()
                yield pd.DataFrame({"vec_id": ids, "cluster": found, "distance": ((block.vectors - centroids[found]) ** 2).sum(1)})

    placed = materialize(blocks.mapInPandas(finish, result), "clustered")
    inertia = {row["cluster"]: row["inertia"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [(c, inertia.get(c, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
               for c, centroid in enumerate(centroids.tolist())]
    summary = spark.createDataFrame(digests, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(summary), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cluster of every 64-component vector after three rounds from 16 starting vectors."""
    return cluster_vectors(read_table(spark, base_dir, "embeddings"))
