"""Language identification with character language models.

For every language an interpolated Kneser-Ney model gives the probability of
each character after the three before it.  The models of all languages share
sorted arrays of packed character sequences, so one search per character finds
its probability in each.  The language with the lowest cross-entropy per
character wins.  A text that fits even that one no better than texts of the other
languages do is rejected.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.tables import free_name, read_table, remainder
from kerbside.session import ship_package

ORDER = 4
DISCOUNT = 0.75
#: Different labelled texts per language that the models are fitted to.
EXAMPLES = 500
#: Bits of a character's symbol.
BITS = 16
UNKNOWN = "und"
#: Standard errors by which a text may exceed a language's limit.
TOLERANCE = 4.0
#: Above the usual cross-entropy by this much lies the limit of a language that has no other to compare with.
ALONE = 2.0
#: Texts of other languages that calibrate a limit.
STRANGERS = 50
#: Characters scored at once; bounds the memory for very long texts.
CHUNK = 1 << 18


@lru_cache(maxsize=1)
def alphabet() -> np.ndarray:
    """Symbol of every code point: 0 if it is no letter, else its number.

    Letters beyond the basic plane take turns on the numbers from D800 to F8FF,
    which no letter has.
    """
    codes = np.arange(0x110000)
    letters = np.fromiter((chr(c).isalpha() for c in range(len(codes))), bool, len(codes))
    return (np.where(codes < 0x10000, codes, 0xD800 + codes % 0x2100) * letters).astype(np.uint16)


def symbols_of(text: str) -> np.ndarray:
    """Symbols of a lower-cased text: 0 for each run of characters that are no letters."""
    found = alphabet()[np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")]
    kept = np.ones(len(found), bool)
    kept[1:] = (found[1:] != 0) | (found[:-1] != 0)
    return found[kept]


def pack(symbols: np.ndarray, order: int) -> np.ndarray:
    """The sequence of ``order`` symbols that ends at each symbol, ``BITS`` each."""
    wide = np.concatenate((np.zeros(order - 1, np.uint64), symbols.astype(np.uint64)))
    packed = np.zeros(len(symbols), np.uint64)
    for i in range(order):
        packed = packed << BITS | wide[i:i + len(symbols)]
    return packed


def latest(grams: np.ndarray, order: int) -> np.ndarray:
    """The last ``order`` symbols of packed sequences."""
    return grams & ((1 << BITS * order) - 1)


@dataclass
class KneserNey:
    """Counts of one language: for each order the sorted sequences, their log probabilities, and the contexts' weights.

    ``unseen`` is the log probability of a symbol about which nothing is known.
    """

    unseen: float
    grams: list[np.ndarray] = field(default_factory=list)
    chances: list[np.ndarray] = field(default_factory=list)
    contexts: list[np.ndarray] = field(default_factory=list)
    weights: list[np.ndarray] = field(default_factory=list)


def fit(symbols: np.ndarray, unseen: float) -> KneserNey:
    """Interpolated Kneser-Ney: lower orders count the distinct symbols before a sequence, not its uses."""
    model = KneserNey(unseen)
    grams, counts = np.unique(pack(symbols, ORDER), return_counts=True)
    levels = [(grams, counts)]
    for order in range(ORDER - 1, 0, -1):
        levels.append(np.unique(latest(levels[-1][0], order), return_counts=True))
    for grams, counts in reversed(levels):
        contexts, at = np.unique(grams >> BITS, return_inverse=True)
        total = np.bincount(at, counts)
        weight = DISCOUNT * np.bincount(at) / total
        below = np.exp(lookup(model, len(model.grams) - 1, latest(grams, len(model.grams))))
        chances = np.log((counts - DISCOUNT) / total[at] + weight[at] * below)
        model.grams.append(grams)
        model.chances.append(chances)
        model.contexts.append(contexts)
        model.weights.append(np.log(weight))
    return model


def _find(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return at, keys[at] == wanted


def lookup(model: KneserNey, level: int, grams: np.ndarray) -> np.ndarray:
    """Log probabilities of sequences of ``level + 1`` symbols, backing off where one is unseen."""
    if level < 0:
        return np.full(len(grams), model.unseen)
    at, known = _find(model.grams[level], grams)
    found = np.where(known, model.chances[level][at], 0.0)
    if not known.all():
        missing = grams[~known]
        at, seen = _find(model.contexts[level], missing >> BITS)
        found[~known] = np.where(seen, model.weights[level][at], 0.0) + lookup(model, level - 1, latest(missing, level))
    return found


@dataclass
class LanguageModels:
    languages: list[str]
    models: list[KneserNey]
    grams: np.ndarray
    chances: np.ndarray
    limit: np.ndarray
    noise: np.ndarray

    def entropies(self, text: str) -> tuple[np.ndarray, int]:
        """Cross-entropy per symbol under each language, and the number of symbols."""
        symbols = symbols_of(text)
        grams = pack(symbols, ORDER)
        total = np.zeros(len(self.languages))
        for start in range(0, len(grams), CHUNK):
            part = grams[start:start + CHUNK]
            at, known = _find(self.grams, part)
            total += self.chances[at[known]].sum(0, dtype=np.float64)
            if not known.all():
                total += [lookup(m, ORDER - 1, part[~known]).sum() for m in self.models]
        return -total / max(len(grams), 1), len(grams)

    def identify(self, text: str | None) -> tuple[str, float, bool]:
        """Language, confidence from 0 to 1, and whether the text is accepted as of that language."""
        if not text or not any(map(str.isalpha, text)) or not self.languages:
            return UNKNOWN, 0.0, False
        entropy, size = self.entropies(text)
        best = int(np.argmin(entropy))
        score = 1 / np.exp(-(entropy - entropy[best]) * min(size, 100)).sum()
        limit = self.limit[best] + TOLERANCE * self.noise[best] / np.sqrt(size)
        return self.languages[best], float(score), bool(entropy[best] <= limit)


def train(examples: dict[str, list[str]]) -> LanguageModels:
    """Fit a model per language to every second text, and calibrate rejection on the others."""
    languages = sorted(k for k, texts in examples.items() if any(any(map(str.isalpha, t)) for t in texts))
    split = {k: (examples[k][::2], examples[k][1::2] or examples[k]) for k in languages}
    symbols = [np.concatenate([symbols_of(t + " ") for t in split[k][0]]) for k in languages]
    # a letter that no example holds is one more beside those of all languages
    unseen = -np.log(len(np.unique(np.concatenate(symbols))) + 1) if symbols else 0.0
    models = [fit(s, unseen) for s in symbols]
    grams = np.unique(np.concatenate([m.grams[-1] for m in models])) if models else np.zeros(1, np.uint64)
    chances = np.stack([lookup(m, ORDER - 1, grams) for m in models], 1).astype(np.float32) if models else np.zeros((1, 0), np.float32)
    result = LanguageModels(languages, models, grams, chances, *np.zeros((2, len(languages))))
    for i, language in enumerate(languages):
        under = lambda texts: np.concatenate([lookup(models[i], ORDER - 1, pack(symbols_of(t), ORDER)) for t in texts if t])
        own = under(split[language][1])
        strange = [t for k in languages if k != language for t in split[k][1][:STRANGERS]]
        result.noise[i] = own.std()
        result.limit[i] = -under(strange).mean() if strange else ALONE - own.mean()
    return result


def train_on(labelled: DataFrame, examples: int = EXAMPLES) -> LanguageModels:
    """Fit to ``examples`` different texts (``text``, ``lang``) of each language, or all if it has fewer: those with the smallest hashes."""
    labelled = labelled.where("lang is not null and text is not null").select("lang", "text", F.xxhash64("text").alias("draw"))
    sizes = {r.lang: r.n for r in labelled.groupBy("lang").agg(F.approx_count_distinct("draw").alias("n")).collect()}
    # a bound that about twice as many texts pass keeps the exact choice small
    bounds = {k: -(1 << 63) + (2 * examples + 100 << 64) // n for k, n in sizes.items() if n > 2 * examples + 100}
    chosen = ~F.col("lang").isin(*bounds)
    for language, bound in bounds.items():
        chosen = chosen | ((F.col("lang") == language) & (F.col("draw") < bound))
    smallest = Window.partitionBy("lang").orderBy("draw", "text")
    rows = labelled.where(chosen).distinct().withColumn("rank", F.row_number().over(smallest)).where(F.col("rank") <= examples)
    texts: dict[str, list[str]] = {k: [] for k in sizes}
    for r in rows.orderBy("lang", "rank").select("lang", "text").collect():
        texts[r.lang].append(r.text)
    return train(texts)


def identify_column(text: Column, shared) -> Column:
    """Struct of ``lang_pred``, ``score`` and ``accepted`` under broadcast models."""

    @F.pandas_udf("lang_pred string, score double, accepted boolean")
    def identified(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(shared.value.identify, texts)), columns=["lang_pred", "score", "accepted"])

    return identified(text)


def identify_languages(docs: DataFrame, labelled: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Predict the language of every text from models fitted to ``labelled``.

    Adds ``language``, a struct of ``lang_pred``, ``score`` and ``accepted``,
    to ``docs`` (under that name plus underscores if it is taken).  Null texts
    and texts without a letter are ``und`` with score 0 and are not accepted; so
    is everything if no labelled text has a letter.  Ties go to the first
    language by name.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(train_on(labelled, examples))
    return docs.withColumn(free_name(docs, "language"), identify_column(F.col("text"), shared))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; one third by id is held out from training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(remainder(F.col("doc_id"), 3) == 1, F.lit(False))
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out))
    return found.select("doc_id", held_out.alias("held_out"), "language.lang_pred", "language.score", "language.accepted")
