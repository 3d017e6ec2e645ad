"""How far a fingerprint still recognises a text whose end was replaced.

Every document is edited: its last quarter gives way to the beginning of the next
document.  The fingerprint of the edited text should stay close to the text's own,
that of the next document should not.  Ids are cut into ranges of about equally
many documents.  The first document of each range is also sent to the range before
it, so each range finds all its neighbours by itself.
"""

from __future__ import annotations

import base64
import hashlib
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.spot_signatures import fingerprint, likeness
from kerbside.llm.tables import read_table
from kerbside.session import ship_package

#: Documents of a range, roughly, and most quantiles of the ids that are looked up; between them ranges have equal widths.
ROWS_PER_RANGE = 250
QUANTILES = 1000
#: Bounds the table of first documents, which every task receives.
MOST_RANGES = 100_000
COMPARED = ("n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double")


def id_ranges(docs: DataFrame):
    """A function from doc_id to the number of its range."""
    n = docs.count()
    ranges = min(MOST_RANGES, max(1, n // ROWS_PER_RANGE))
    parts = min(QUANTILES, ranges)
    edges = docs.select(F.col("doc_id").cast("double").alias("id")).approxQuantile("id", [i / parts for i in range(parts + 1)], 1 / (4 * parts))
    edges = np.unique(edges) if edges else np.zeros(1)
    within = -(-ranges // parts)

    @F.pandas_udf("long")
    def number(ids: pd.Series) -> pd.Series:
        at = ids.astype("float64").fillna(edges[0]).clip(edges[0], edges[-1]).to_numpy()
        part = np.minimum(np.searchsorted(edges, at, "right") - 1, max(len(edges) - 2, 0))
        low, high = edges[part], edges[np.minimum(part + 1, len(edges) - 1)]
        share = (at - low) / np.maximum(high - low, 1)
        return pd.Series(part * within + np.minimum((share * within).astype("int64"), within - 1))

    return number


def with_next(docs: DataFrame) -> DataFrame:
    """Each ``doc_id`` with its text and fingerprint and those of the next document, all packed.

    The next document has the next larger id; equal ids go by a hash of the text, null
    ids come first, and the last document is followed by the first.  Texts are
    fingerprinted and compressed before they move.
    """
    @F.pandas_udf("text binary, print binary")
    def packed(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([(zlib.compress(t.encode("utf-8", "surrogatepass"), 1), base64.b64decode(fingerprint(t))) for t in texts], columns=["text", "print"])

    number = id_ranges(docs)
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("range", number("doc_id"))
    firsts = docs.groupBy("range").agg(F.min(F.struct("doc_id", F.xxhash64("text").alias("hash"))).alias("first"))
    order = Window.orderBy("range")
    last = firsts.agg(F.max("range")).first()[0]
    before = firsts.select("first", F.coalesce(F.lag("range").over(order), F.lit(last)).alias("to_range"))
    is_first = F.col("first.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("first.hash") == F.xxhash64("text"))
    copies = docs.join(F.broadcast(before), is_first).select("doc_id", "text", F.col("to_range").alias("range"), F.lit(1).alias("copy"))
    rows = docs.withColumn("copy", F.lit(0)).unionByName(copies).select("doc_id", "range", "copy", F.xxhash64("text").alias("hash"), packed("text").alias("own"))
    following = Window.partitionBy("range").orderBy("copy", "doc_id", "hash")
    return rows.withColumn("next", F.lead("own").over(following)).where("copy = 0").select("doc_id", "own", "next")


def compare_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and its edited text, and compare it with that and with the next document.

    Null texts count as empty; repeated rows each stay; an empty table gives no rows.
    """
    ship_package(docs.sparkSession)

    @F.pandas_udf(COMPARED)
    def compared(own: pd.DataFrame, following: pd.DataFrame) -> pd.DataFrame:
        found = []
        for text, print_, next_text, next_print in zip(own["text"], own["print"], following["text"], following["print"]):
            text, next_text = (zlib.decompress(t).decode("utf-8", "surrogatepass") for t in (text, next_text))
            print_, next_print = (base64.b64encode(p).decode() for p in (print_, next_print))
            tail = len(text) // 4
            edited = text[:len(text) - tail] + next_text[:tail]
            edited_print = fingerprint(edited)
            found.append((len(text), hashlib.sha256(edited.encode("utf-8", "replace")).hexdigest(), print_, edited_print,
                          likeness(print_, edited_print), likeness(print_, next_print)))
        return pd.DataFrame(found, columns=[c.split()[0] for c in COMPARED.split(", ")])

    return with_next(docs).select("doc_id", compared("own", "next").alias("c")).select("doc_id", "c.*")


def document_fingerprints(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited texts; see ``compare_edited``."""
    return compare_edited(read_table(spark, base_dir, "documents"))
