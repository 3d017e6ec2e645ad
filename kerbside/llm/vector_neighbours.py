"""Near-duplicate vectors found by nearest-neighbour descent.

Every vector keeps a short list of its nearest neighbours.  The lists start
from vectors that lie close on random projections and improve by the rule that
a neighbour's neighbour is likely a neighbour.  Links are the pairs at or above
the threshold, and they join vectors to components.  Where links fill a whole
list there may be more of them, so these vectors search again, now outside their
own component, until no list is full of links.  The links within a component are
then counted exactly, block by block.  Some vectors are compared with all others
to measure recall, and the search goes on from new projections while it is too
low; if it stays so, that is an error.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.tables import read_table
from kerbside.session import materialize, ship_package

THRESHOLD = 0.98
NEIGHBOURS = 10
PROJECTIONS = 3
#: Vectors on each side, in the order of a projection, among which first neighbours are sought.
REACH = 64
#: Candidates that one meeting of neighbours may propose to a vector at once; later rounds bring the rest.
PROPOSALS = 5
#: The descent ends when no more than this share of the close list entries change.
SETTLED = 0.002
#: Vectors compared with all others, the share of their links that must have been found, and the searches until then at most.
AUDITED = 4096
RECALL = 0.98
SEARCHES = 12
#: Vectors of a component that are compared at once.
BLOCK = 512
EDGES = "u long, v long, cosine double"


def distinct_vectors(vectors: DataFrame) -> DataFrame:
    """One row per different usable vector of a label: ``node``, ``space``, unit ``vector`` as packed doubles, ``copies``.

    Usable are vectors with a label, finite components and a length above zero.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.where(F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))

    @F.pandas_udf("binary")
    def unit(embeddings: pd.Series) -> pd.Series:
        def scaled(v: np.ndarray) -> bytes:
            v = np.asarray(v, np.float64)
            v = v / np.abs(v).max()
            return (v / np.linalg.norm(v)).tobytes()

        return pd.Series([scaled(v) for v in embeddings], dtype=object)

    groups = usable.groupBy("label", "embedding").agg(F.count("*").alias("copies"))
    return groups.select(F.monotonically_increasing_id().alias("node"), F.struct("label", F.size("embedding")).cast("string").alias("space"),
                         "label", "embedding", unit("embedding").alias("vector"), "copies")


def _stack(vectors) -> np.ndarray:
    return np.frombuffer(b"".join(vectors), np.float64).reshape(len(vectors), -1)


def _edges(u, v, cosine) -> pd.DataFrame:
    return pd.DataFrame({"u": u, "v": v, "cosine": cosine})


def first_neighbours(nodes: DataFrame, seeds: range, size: int) -> DataFrame:
    """For each vector the nearest of those next to it in one random order per seed, outside its own ``home``.

    An order is by the signs of random projections, then by one more.  There
    are as many signs as leave about ``REACH`` of the ``size`` vectors with the same
    ones, so close vectors stay close in the order of a large table.
    """
    signs = max(0, math.ceil(math.log2(max(size, 1) / REACH)))

    @F.pandas_udf("cell long, place double")
    def projected(vectors: pd.Series, seeds: pd.Series) -> pd.DataFrame:
        axes: dict[tuple[int, int], np.ndarray] = {}
        found = []
        for v, seed in zip(map(np.frombuffer, vectors), seeds):
            if (seed, len(v)) not in axes:
                axes[seed, len(v)] = np.random.default_rng(seed).standard_normal((signs + 1, len(v)))
            *sides, place = axes[seed, len(v)] @ v
            found.append((sum(1 << i for i, x in enumerate(sides) if x > 0), place))
        return pd.DataFrame(found, columns=["cell", "place"])

    def neighbours(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            for _, same in rows.groupby(["seed", "space"], sort=False):
                ids, home, m = same["node"].to_numpy(), same["home"].to_numpy(), _stack(same["vector"].tolist())
                for at in range(0, len(ids), REACH):
                    low, high = max(0, at - REACH), min(len(ids), at + 2 * REACH)
                    near = m[at:at + REACH] @ m[low:high].T
                    near[home[at:at + REACH, None] == home[None, low:high]] = -2
                    best = np.argsort(-near, axis=1)[:, :NEIGHBOURS]
                    cosine = np.take_along_axis(near, best, 1)
                    a, b = np.nonzero(cosine > -2)
                    yield _edges(ids[at + a], ids[low + best[a, b]], cosine[a, b])
            held = rows.tail(REACH)

    order, kept = ["seed", "space", "at.cell", "at.place"], ["seed", "space", "node", "home", "vector"]
    return (nodes.withColumn("seed", F.explode(F.lit(list(seeds)))).select(*kept, projected("vector", "seed").alias("at"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select(*kept).mapInPandas(neighbours, EDGES))


def _nearest(edges: DataFrame) -> DataFrame:
    """The ``NEIGHBOURS`` best different entries of each list, and the cosine that a better one has to exceed (``worst``)."""
    whole = Window.partitionBy("u")
    return (edges.repartition("u").groupBy("u", "v").agg(F.max("cosine").alias("cosine"), F.min("fresh").alias("fresh"))
            .withColumn("rank", F.row_number().over(whole.orderBy(F.desc("cosine"), "v"))).where(F.col("rank") <= NEIGHBOURS)
            .withColumn("worst", F.when(F.count("*").over(whole) >= NEIGHBOURS, F.min("cosine").over(whole)).otherwise(-1.5)))


def _meet(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Compare the vectors around one vector with each other and propose better neighbours of another ``home``."""
    for batch in batches:
        found = []
        for ids, homes, fresh, worst, vectors in zip(*(batch[c] for c in ("ids", "homes", "fresh", "worst", "vectors"))):
            m, homes = _stack(list(vectors)), np.asarray(homes)
            near = m @ m.T
            fresh = np.asarray(fresh, bool)
            near[~(fresh[:, None] | fresh[None, :])] = -2
            near[homes[:, None] == homes[None, :]] = -2
            best = np.argsort(-near, axis=1)[:, :PROPOSALS]
            cosine = np.take_along_axis(near, best, 1)
            a, b = np.nonzero(cosine > np.asarray(worst)[:, None])
            found.append(_edges(np.asarray(ids)[a], np.asarray(ids)[best[a, b]], cosine[a, b]))
        yield pd.concat(found) if found else _edges([], [], [])


def descend(nodes: DataFrame, edges: DataFrame, links: DataFrame, size: int, least: float) -> DataFrame:
    """Refine neighbour lists through meetings of neighbours until they settle.

    Vectors that known ``links`` lead to join the meetings, so that what one
    vector of a component finds outside reaches the others.  What two links in a
    row join lies within twice the angle of a link, so a list has settled once its
    entries within that angle have, or once it is full of links: closer ones
    would only take their place.  News travels one step a round, so the most
    rounds follow the logarithm of ``size``, the number of vectors.
    """
    lists = materialize(_nearest(edges), "neighbours")
    joined = links.join(nodes.select(F.col("node").alias("u")), "u", "left_semi").select("u", "v", F.lit(False).alias("fresh"))
    open_ = (F.col("worst") < least) & (F.col("cosine") >= (2 * least ** 2 - 1 if least > 0 else -1))
    back = Window.partitionBy("v").orderBy(F.desc("cosine"), "u")
    for _ in range(max(6, math.ceil(math.log2(max(size, 1))))):
        reverse = (lists.select("u", "v", "cosine", "fresh").withColumn("rank", F.row_number().over(back)).where(F.col("rank") <= NEIGHBOURS)
                   .select(F.col("v").alias("u"), F.col("u").alias("v"), "fresh"))
        heads = lists.where("rank = 1").select(F.col("u").alias("v"), "worst")
        around = (lists.select("u", "v", "fresh").unionByName(reverse).unionByName(joined)
                  .unionByName(heads.select(F.col("v").alias("u"), "v", F.lit(False).alias("fresh")))
                  .repartition("v").groupBy("u", "v").agg(F.max("fresh").alias("fresh")))
        guests = (nodes.select(F.col("node").alias("v"), "home", "vector").join(heads, "v", "left")
                  .withColumn("worst", F.coalesce("worst", F.lit(-1.5))))
        met = (around.join(guests, "v").groupBy("u").agg(F.collect_list(F.struct("v", "home", "fresh", "worst", "vector")).alias("g"))
               .where(F.exists("g", lambda x: x["fresh"]))
               .select(F.col("g.v").alias("ids"), F.col("g.home").alias("homes"), F.col("g.fresh").alias("fresh"), F.col("g.worst").alias("worst"), F.col("g.vector").alias("vectors")))
        proposed = met.mapInPandas(_meet, EDGES).withColumn("fresh", F.lit(True))
        known = lists.select("u", "v", "cosine", F.lit(False).alias("fresh"))
        lists = materialize(_nearest(known.unionByName(proposed)), "neighbours")
        changed, total = lists.where(open_).agg(F.count_if("fresh"), F.count("*")).first()
        if changed <= SETTLED * total:
            break
    return lists


def audit(nodes: DataFrame, least: float) -> DataFrame:
    """The links of ``AUDITED`` vectors, chosen by a hash, by comparison with every vector.

    ``nodes`` have their component as ``home``.  Returns, in parts, the number of
    ``links`` of ``u`` into a component, one end ``v`` of them, and whether that
    component is its own (``found``).
    """
    chosen = nodes.orderBy(F.xxhash64("vector"), "node").limit(AUDITED).select("node", "space", "home", "vector").toPandas()
    shared = nodes.sparkSession.sparkContext.broadcast(
        {k: (g["node"].to_numpy(), g["home"].to_numpy(), _stack(g["vector"].tolist())) for k, g in chosen.groupby("space")})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for space, same in batch.groupby("space"):
                if space not in shared.value:
                    continue
                ids, homes, m = shared.value[space]
                for at in range(0, len(same), BLOCK):
                    part = same.iloc[at:at + BLOCK]
                    others, theirs = part["node"].to_numpy(), part["home"].to_numpy()
                    a, b = np.nonzero((m @ _stack(part["vector"].tolist()).T >= least) & (ids[:, None] != others[None, :]))
                    links = pd.DataFrame({"u": ids[a], "v": others[b], "home": theirs[b], "found": homes[a] == theirs[b]})
                    yield links.groupby(["u", "home", "found"], as_index=False).agg(v=("v", "min"), links=("v", "size"))[["u", "v", "links", "found"]]

    return nodes.select("space", "node", "home", "vector").mapInPandas(compare, "u long, v long, links long, found boolean")


def recall(audited: DataFrame) -> float:
    """The share of its links that a vector has found, on average.

    Vectors with few links and those with more than a list holds are averaged
    apart, and the lower value counts, so a large group does not hide missed pairs.
    """
    each = audited.groupBy("u").agg(F.sum("links").alias("links"), F.sum(F.when(F.col("found"), F.col("links")).otherwise(0)).alias("found"))
    shares = each.groupBy(F.col("links") > NEIGHBOURS).agg(F.avg(F.col("found") / F.col("links")).alias("share")).collect()
    return min((r.share for r in shares), default=1.0)


def count_links(nodes: DataFrame, roots: DataFrame, least: float) -> DataFrame:
    """For each vector of a component, the vectors (with copies) in it that it links to."""
    members = roots.join(nodes, "node").select("root", "node", "vector", "copies")
    blocks = roots.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"))
    members = members.join(blocks, "root").withColumn("block", F.pmod(F.xxhash64("node"), "blocks"))
    pairs = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    meetings = pairs.groupBy("root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.collect_list(F.struct("node", "block", "copies", "vector")).alias("g"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low, high, ids, block, copies, vectors in zip(*(batch[c] for c in ("low", "high", "ids", "block", "copies", "vectors"))):
                m, block = _stack(list(vectors)), np.asarray(block)
                linked = m @ m.T >= least
                np.fill_diagonal(linked, False)
                if low != high:  # pairs within a block are counted where it meets itself
                    linked &= block[:, None] != block[None, :]
                yield pd.DataFrame({"node": ids, "links": linked @ np.asarray(copies)})

    fields = [F.col("g.node").alias("ids"), F.col("g.block").alias("block"), F.col("g.copies").alias("copies"), F.col("g.vector").alias("vectors")]
    return (meetings.select("low", "high", *fields).mapInPandas(count, "node long, links long")
            .groupBy("node").agg(F.sum("links").alias("links")))


def link_vectors(vectors: DataFrame, least: float = THRESHOLD) -> DataFrame:
    """Link vectors (``vec_id``, ``embedding``, ``label``) of equal label with a cosine of at least ``least``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly) and ``component_id``, the smallest id that links reach.  Vectors
    without a label, or that are null, zero or not finite, link with nothing;
    copies link with each other; vectors of different sizes do not meet; an empty
    table gives no rows.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("vec_id", "embedding", "label")
    nodes = materialize(distinct_vectors(vectors), "vectors")
    size = nodes.count()
    links = nodes.sparkSession.createDataFrame([], EDGES).select("u", "v")
    seeking, audits = nodes.withColumn("home", F.col("node")), 0
    for search in itertools.count():
        edges = first_neighbours(seeking, range(search * PROJECTIONS, (search + 1) * PROJECTIONS), size)
        lists = descend(seeking, edges.withColumn("fresh", F.lit(True)), links, size, least)
        links = links.unionByName(lists.where(F.col("cosine") >= least).select("u", "v"))
        roots = materialize(connected_components(links), "roots")
        everyone = materialize(nodes.join(roots, "node", "left").withColumn("home", F.coalesce("root", "node")).drop("root"), "homes")
        # a link is still unseen only if the lists of both its ends are full of closer ones
        full = lists.groupBy(F.col("u").alias("node")).agg(F.min("cosine").alias("worst"), F.count("*").alias("n"))
        seeking = materialize(everyone.join(full.where((F.col("n") >= NEIGHBOURS) & (F.col("worst") >= least)), "node", "left_semi"), "seeking")
        if not seeking.groupBy("space").agg(F.min("home").alias("low"), F.max("home").alias("high")).where("low < high").isEmpty():
            continue
        audited, audits = materialize(audit(everyone, least), "audit"), audits + 1
        share = recall(audited)
        if share >= RECALL:
            break
        if audits >= SEARCHES:
            raise RuntimeError(f"{search + 1} searches found only {share:.1%} of the links")
        seeking = everyone
    missed = audited.where("not found").select("u", "v")
    if not missed.isEmpty():
        roots = materialize(connected_components(links.unionByName(missed)), "roots")
    counted = count_links(nodes, roots, least)
    rooted = nodes.select("node", "label", "embedding", "copies").join(roots, "node", "left").join(counted, "node", "left").select(
        "label", "embedding", F.coalesce("root", "node").alias("root"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    placed = materialize(vectors.join(rooted, ["label", "embedding"], "left").select("vec_id", "root", "n_links"), "placed")
    lowest = placed.where("root is not null").groupBy("root").agg(F.min("vec_id").alias("low"))
    return placed.join(lowest, "root", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("low", "vec_id").alias("component_id"))


def linked_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and component of every vector; the first of each component is kept."""
    return link_vectors(read_table(spark, base_dir, "embeddings")).withColumn("kept", F.col("vec_id") == F.col("component_id"))
