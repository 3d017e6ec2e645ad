"""SimHash near-duplicates: 64-bit fingerprints within a few differing bits.

A fingerprint is embedded as 32 counts, the bits set in each of its two-bit
segments.  The Manhattan distance of two such vectors never exceeds the number
of differing bits, so a grid join on the counts finds every pair: of the three
bits that may differ, one half of the fingerprint holds at most one, hence the
counts of that half are equal or differ by one in a single segment.  Pairs the
grid brings together are then compared bit by bit.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.components import connected_components
from kerbside.llm.tables import free_name, read_table
from kerbside.session import materialize, ship_package

HASH_SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 3
#: Shingles whose bits are counted at once; bounds the memory for very long texts.
CHUNK = 1 << 16
EVEN_BITS = 0x55555555


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of the word shingles of ``text``; 0 without words."""
    tokens = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not tokens:
        return 0
    joined = b" ".join(tokens)
    ends = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(words, len(tokens)) - 1
    bounds = zip(starts[:len(starts) - span].tolist(), ends[span:].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in bounds], dtype=">u8").view(np.uint8).reshape(-1, 8)
    ones = sum(np.unpackbits(hashes[i:i + CHUNK], axis=1).sum(0, dtype=np.int64) for i in range(0, len(hashes), CHUNK))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big", signed=True)


def fingerprint_column(text: Column, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, words) for t in texts], dtype="int64")

    return hashed(text)


def close_pairs(fingerprints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``u < v`` of distinct ``fp`` values within ``max_bits`` (at most 3) bits."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the grid finds pairs within at most 3 bits")
    halves = F.array(F.col("fp").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fp", 32))
    counts = F.transform(halves, lambda h, i: h - F.shiftrightunsigned(h, 1).bitwiseAND(F.lit(EVEN_BITS)) + i * F.lit(1 << 32))
    cells = fingerprints.select("fp", F.explode(counts).alias("cell"))
    one_more = F.filter(F.array(*[
        F.when(F.col("cell").bitwiseAND(F.lit(2 << s)) == 0, F.col("cell") + F.lit(1 << s)) for s in range(0, 32, 2)
    ]), lambda c: c.isNotNull())
    probes = cells.select(F.col("fp").alias("other"), F.col("cell").alias("own"),
                          F.explode(F.concat(F.array("cell"), one_more)).alias("cell"))
    return (probes.join(cells, "cell")
            .where((F.bit_count(F.col("fp").bitwiseXOR(F.col("other"))) <= max_bits)
                   & ((F.col("own") != F.col("cell")) | (F.col("fp") < F.col("other"))))
            .select(F.least("fp", "other").alias("u"), F.greatest("fp", "other").alias("v")).distinct())


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Fingerprint every text and group documents that links connect.

    Returns one row per document: ``row`` (its number in ``docs``),
    ``doc_id``, ``fp``, ``group`` (a fingerprint that stands for the group) and
    ``component_id``, the smallest id in it; ids may repeat, groups do not.
    Copies share a fingerprint, so links are sought between distinct ones
    only.  A null or blank text has fingerprint zero and links like any other;
    null ids never name a group unless it has no other; repeated rows stay; an
    empty table gives no rows.
    """
    ship_package(docs.sparkSession)
    prints = materialize(docs.select(F.monotonically_increasing_id().alias("row"), "doc_id",
                                     fingerprint_column(F.col("text"), words).alias("fp")), "fingerprints")
    classes = materialize(prints.groupBy("fp").agg(F.min("doc_id").alias("low")), "classes")
    roots = connected_components(close_pairs(classes, max_bits))
    rooted = classes.join(roots, classes.fp == roots.node, "left").select("fp", "low", F.coalesce("root", "fp").alias("root"))
    named = rooted.groupBy("root").agg(F.min("low").alias("component_id"))
    members = rooted.join(named, "root").select("fp", F.col("root").alias("group"), "component_id")
    return prints.join(members, "fp").select("row", "doc_id", "fp", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Keep one document of each group: the smallest id, of repeated rows the first."""
    row = free_name(docs, "row_number")
    groups = near_duplicates(docs, words, max_bits)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = groups.groupBy("group").agg(first)
    return (docs.withColumn(row, F.monotonically_increasing_id())
            .join(kept.select(F.col("first.row").alias(row)), row, "left_semi").drop(row))


def simhash_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
