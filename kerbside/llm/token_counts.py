"""Token counts by a two-tier lookup of word lengths.

A few ten thousand words make up most of a corpus.  Their lengths in tokens are
broadcast as a compact hash table, so most words cost one lookup.  Any other
word is encoded where it occurs, and the Python worker keeps its length for the
next time.  Words never move between executors.

The frequent words come from summaries of bounded size: each task counts the
words of its texts and, when its table is full, takes the count of the first word
beyond it off all others.  Summaries merge by the same rule.  A word that makes
up more than one part in ``FREQUENT`` of the corpus is always in the table,
however its occurrences are spread.
"""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.byte_pairs import default_vocabulary, read_tokens, read_vocabulary
from kerbside.llm.tables import read_table
from kerbside.llm.words import find_words, word_encoder
from kerbside.session import materialize, ship_package

#: Words in the broadcast table, and the most letters of one: together they bound its size.
FREQUENT = 65_536
LONGEST = 48
#: Other words whose lengths a Python worker keeps.
KEPT = 200_000
#: Summaries merged by one task.
MERGED = 32
LIMIT = 1024
SUMMARY = "part long, words array<string>, counts array<long>"


def trim(counts: Counter, size: int) -> Counter:
    """The most frequent ``size`` words, less the count of the first word left out."""
    if len(counts) <= size:
        return counts
    least = sorted(counts.values(), reverse=True)[size]
    return Counter({word: n - least for word, n in counts.items() if n > least})


def summarize(texts: Iterable[str | None], size: int = FREQUENT) -> Counter:
    """Frequent words of ``texts`` in a table that never holds many more than twice ``size``."""
    counts: Counter = Counter()
    for text in texts:
        counts.update(word for word in find_words(text or "") if len(word) <= LONGEST)
        if len(counts) > 2 * size:
            counts = trim(counts, size)
    return trim(counts, size)


def _row(part: int, counts: Counter) -> pd.DataFrame:
    return pd.DataFrame({"part": [part], "words": [list(counts)], "counts": [list(counts.values())]})


def frequent_words(docs: DataFrame, size: int = FREQUENT) -> list[str]:
    """The most frequent words of all texts, found without moving single words."""
    ship_package(docs.sparkSession)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        yield _row(TaskContext.get().partitionId(), summarize((text for batch in batches for text in batch["text"]), size))

    def merge(group: pd.DataFrame) -> pd.DataFrame:
        merged: Counter = Counter()
        for words, counts in zip(group["words"], group["counts"]):
            merged.update(dict(zip(words, counts.tolist())))
        return _row(group["part"].iloc[0] // MERGED, trim(merged, size))

    parts = materialize(docs.select("text").mapInPandas(count, SUMMARY), "words")
    while parts.count() > 1:
        parts = materialize(parts.groupBy(F.floor(F.col("part") / MERGED)).applyInPandas(merge, SUMMARY), "words")
    last = parts.first()
    return list(last["words"]) if last else []


class Lengths(dict):
    """Tokens of a word: frequent words are entries, others are encoded and kept for a while."""

    def __init__(self, vocabulary_json: str, frequent: list[str]):
        vocabulary, _, special = read_tokens(vocabulary_json)
        encode = word_encoder(vocabulary)
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
        self.encoded = lambda word: len(encode(word))
        self.other = lru_cache(KEPT)(self.encoded)
        super().__init__((word, self.encoded(word)) for word in frequent)

    def __missing__(self, word: str) -> int:
        return self.other(word) if len(word) <= LONGEST else self.encoded(word)

    def count(self, text: str | None) -> int:
        """Tokens of ``text``; a special string in it is one token and parts the words around it."""
        if not text:
            return 0
        specials = 0
        if self.special and self.special.search(text):
            parts = self.special.split(text)
            specials = len(parts) - 1
        else:
            parts = [text]
        return specials + sum(sum(map(self.__getitem__, find_words(part))) for part in parts)


@lru_cache(maxsize=1)
def _lengths(shared: bytes) -> Lengths:
    """The two tiers, built once per Python worker."""
    return Lengths(*pickle.loads(shared))


def token_count(text: Column, shared) -> Column:
    """Tokens of each text, with ``shared`` from ``share_lengths``."""

    @F.pandas_udf("long")
    def counted(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(_lengths(shared.value).count, texts)), dtype="int64")

    return counted(text)


def share_lengths(docs: DataFrame, vocabulary: str):
    """Broadcast the vocabulary and the corpus's frequent words, ``FREQUENT`` at most."""
    spark = docs.sparkSession
    return spark.sparkContext.broadcast(pickle.dumps((read_vocabulary(spark, vocabulary), frequent_words(docs))))


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of every text.

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``
    (more than ``limit`` tokens), one row per document.  Null and empty texts
    have none; repeated rows and null ids stay; an empty table gives no rows.
    """
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                          token_count(F.col("text"), share_lengths(docs, vocabulary)).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Bytes and tokens of every document; ``vocabulary`` defaults to ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``."""
    return count_tokens(read_table(spark, base_dir, "documents"), vocabulary or default_vocabulary())
