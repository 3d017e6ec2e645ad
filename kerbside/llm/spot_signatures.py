"""Document fingerprints from spot signatures.

A spot is a common word, the anchor, together with the next content words after
it.  Boilerplate such as menus has few of them, running prose has many, so the
set of a text's spots follows what it says.  Chains of any words, chosen by their
hash, join them, so that short texts and texts without an anchor have spots too and
compare with all others.  The fingerprint is that whole set, hashed; two
fingerprints compare by the Jaccard similarity of their sets.
"""

from __future__ import annotations

import base64
import math
import re
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbside.session import materialize, ship_package

#: Common words of English, French, German and Spanish, after which spots begin.
ANCHORS = frozenset("""
a an the is are was be of to in on at by for with from and or that this it as
le la les un une des du de et est en que qui dans pour par sur au aux ce il elle
der die das ein eine und ist von zu den dem im mit auf nicht sich als
el los las una unos del y es con para por su al lo se no
""".split())
#: Content words in a chain.
CHAIN = 2
#: Chains of any words in a fingerprint: those with the smallest hashes, which in a short text are all.
WORD_SPOTS = 64
WORD = re.compile(r"\w+")
SIMILARITY = 0.8


def spots(text: str | None, chain: int = CHAIN) -> np.ndarray:
    """Sorted distinct 32-bit hashes of the spots of ``text``."""
    words = WORD.findall((text or "").lower())
    content: list[str] = []
    begins: list[tuple[str, int]] = []
    for word in words:
        if word in ANCHORS:
            begins.append((word, len(content)))
        else:
            content.append(word)
    hashed = lambda *chained: crc32(" ".join(chained).encode("utf-8", "replace"))
    found = {hashed(anchor, *content[i:i + chain]) for anchor, i in begins}
    found.update(sorted({hashed("", *words[i:i + chain]) for i in range(len(words))})[:WORD_SPOTS])
    return np.sort(np.fromiter(found, "<u4", len(found)))


def fingerprint(text: str | None, chain: int = CHAIN) -> str:
    """The spots of ``text`` as base64; empty if it has no word."""
    return base64.b64encode(spots(text, chain).tobytes()).decode()


def likeness(a: str | None, b: str | None) -> float:
    """Jaccard similarity of two fingerprints, 1 for equal ones, 0 if either is null."""
    if a is None or b is None:
        return 0.0
    if a == b:
        return 1.0
    x, y = (np.frombuffer(base64.b64decode(f), "<u4") for f in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return common / (len(x) + len(y) - common)


def fingerprint_column(text: Column, chain: int = CHAIN) -> Column:
    @F.pandas_udf("string")
    def printed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, chain) for t in texts], dtype=object)

    return printed(text)


def likeness_column(a: Column, b: Column) -> Column:
    @F.pandas_udf("double")
    def alike(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series(list(map(likeness, left, right)), dtype="float64")

    return alike(a, b)


def similar_fingerprints(prints: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Pairs of distinct ``fingerprint`` values with a Jaccard similarity of at least ``least``.

    Sets are partitioned by their length on a scale on which similar ones lie
    in the same or the next step.  Within a step only sets that share one of
    their rarest spots meet: with the spots ordered by rarity, similar sets agree
    within the first ``n - ceil(least * n) + 1``.  Returns ``fingerprint``,
    ``other`` and ``likeness``; empty fingerprints are like nothing, and each
    pair comes once.
    """
    ship_package(prints.sparkSession)

    @F.pandas_udf("array<long>")
    def unpacked(values: pd.Series) -> pd.Series:
        return pd.Series([np.frombuffer(base64.b64decode(v), "<u4").astype("int64") for v in values])

    distinct = prints.select("fingerprint").where("fingerprint <> ''").distinct()
    sets = materialize(distinct.select(F.xxhash64("fingerprint").alias("id"), "fingerprint", unpacked("fingerprint").alias("spots")), "spots")
    members = sets.select("id", F.size("spots").alias("n"), F.explode("spots").alias("spot"))
    rarity = members.groupBy("spot").agg(F.count("*").alias("sets"))
    ranked = (members.join(rarity.where("sets > 1"), "spot").groupBy("id", "n")
              .agg(F.array_sort(F.collect_list(F.struct("sets", "spot"))).alias("rare")))
    # spots of a single set sort first and meet nothing, so they only shorten the rest of the prefix
    alone = F.col("n") - F.size("rare")
    prefix = F.greatest(F.lit(0), (F.col("n") - F.ceil(F.col("n") * least - 1e-9) + 1 - alone).cast("int"))
    step = F.floor(F.log("n") / -math.log(least) + 1e-9)
    index = ranked.select("id", "n", step.alias("step"), F.explode(F.slice("rare", 1, prefix)["spot"]).alias("spot"))
    other = index.select(F.col("id").alias("other_id"), F.col("n").alias("m"), "spot",
                         F.explode(F.array(F.col("step"), F.col("step") + 1)).alias("step"))
    near = (index.join(other, ["spot", "step"])
            .where((F.col("m") <= F.col("n")) & (F.col("m") >= F.col("n") * least - 1e-9)
                   & ((F.col("m") < F.col("n")) | (F.col("id") < F.col("other_id"))))
            .select("id", "other_id").distinct())
    theirs = sets.select(F.col("id").alias("other_id"), F.col("fingerprint").alias("other"), F.col("spots").alias("others"))
    common = F.size(F.array_intersect("spots", "others"))
    return (near.join(sets, "id").join(theirs, "other_id")
            .select("fingerprint", "other", (common / (F.size("spots") + F.size("others") - common)).alias("likeness"))
            .where(F.col("likeness") >= least))
