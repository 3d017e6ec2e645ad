"""Quality classifier: multiple-instance learning with gated attention.

A document is a bag of passages.  Every passage is encoded by how its
characters follow one another and how often its words repeat; a gated attention
layer weighs the passages, and the weighted sum of their codes gives the
document's score.  Labels are needed for documents only: the attention learns
which passages decide.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.tables import free_name, read_table, remainder
from kerbside.session import ship_package

PASSAGE = 400
#: Labelled documents, at most, that the classifier is fitted to.
EXAMPLES = 4000
ACCEPT = 0.3
HIDDEN = 24
EPOCHS = 40
BATCH = 64
RATE = 0.004
#: Characters of a kind behave alike; letters and digits are told apart by case, others by these groups.
GROUPS = ["\n", " \t\r\x0b\x0c", ".", ",;:", "!?", "\"'()[]{}<>", "|", "#*$%&@^~=_+/\\-"]
LOWER, UPPER, DIGIT, REST = range(len(GROUPS), len(GROUPS) + 4)
KINDS = len(GROUPS) + 4
FEATURES = KINDS * KINDS + 3


def _kinds() -> np.ndarray:
    """Kind of every code point of the basic plane, with one entry for all others."""
    kind = np.full(0x10001, REST, np.int64)
    for code in range(0x10000):
        c = chr(code)
        if c.isalpha():
            kind[code] = UPPER if c.isupper() else LOWER
        elif c.isdigit():
            kind[code] = DIGIT
    for i, group in enumerate(GROUPS):
        kind[[ord(c) for c in group]] = i
    return kind


KIND = _kinds()


def passages(text: str | None) -> np.ndarray:
    """One row of features per passage of ``PASSAGE`` characters; one row of zeros without text."""
    text = text or ""
    if not text:
        return np.zeros((1, FEATURES), np.float32)
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), "<u4")
    kinds = KIND[np.minimum(codes, 0x10000)]
    count = max(1, round(len(text) / PASSAGE))
    starts = np.linspace(0, len(text), count + 1).astype(np.int64)
    of = np.repeat(np.arange(count), np.diff(starts))
    pairs = kinds[:-1] * KINDS + kinds[1:]
    size = KINDS * KINDS
    found = np.zeros((count, FEATURES), np.float32)
    found[:, :size] = np.bincount(of[1:] * size + pairs, minlength=count * size).reshape(count, size)
    found[:, :size] = np.sqrt(found[:, :size] / np.maximum(np.diff(starts), 1)[:, None])
    for i, (a, b) in enumerate(zip(starts[:-1].tolist(), starts[1:].tolist())):
        words = text[a:b].split()
        found[i, size] = len(set(words)) / max(len(words), 1)
        found[i, size + 1] = sum(map(str.__eq__, words, words[1:])) / max(len(words), 1)
    found[:, size + 2] = np.log1p(len(text)) / 10
    return found


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class AttentionModel:
    """Weights: encoder ``w``, ``b``; gated attention ``v``, ``u``, ``a``; output ``c``, ``d``."""

    weights: dict[str, np.ndarray]

    def forward(self, x: np.ndarray, starts: np.ndarray) -> dict[str, np.ndarray]:
        """Score the bags whose passages begin at ``starts`` in ``x``."""
        p = self.weights
        h = np.tanh(x @ p["w"] + p["b"])
        t, s = np.tanh(h @ p["v"]), _sigmoid(h @ p["u"])
        e = (t * s) @ p["a"]
        bag = np.repeat(np.arange(len(starts)), np.diff(np.append(starts, len(x))))
        e = np.exp(e - np.maximum.reduceat(e, starts)[bag])
        attention = e / np.add.reduceat(e, starts)[bag]
        z = np.add.reduceat(attention[:, None] * h, starts)
        return {"h": h, "t": t, "s": s, "bag": bag, "attention": attention, "z": z, "y": _sigmoid(z @ p["c"] + p["d"])}

    def score(self, text: str | None) -> float:
        return float(self.forward(passages(text), np.zeros(1, np.int64))["y"][0])

    def gradients(self, x: np.ndarray, starts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean cross-entropy."""
        p, f = self.weights, self.forward(x, starts)
        h, t, s, bag, attention = f["h"], f["t"], f["s"], f["bag"], f["attention"]
        dy = (f["y"] - labels) / len(labels)
        dz = dy[:, None] * p["c"]
        da = (h * dz[bag]).sum(1)
        de = attention * (da - np.add.reduceat(attention * da, starts)[bag])
        dg = de[:, None] * p["a"]
        dt, ds = dg * s * (1 - t * t), dg * t * s * (1 - s)
        dh = (attention[:, None] * dz[bag] + dt @ p["v"].T + ds @ p["u"].T) * (1 - h * h)
        return {"w": x.T @ dh, "b": dh.sum(0), "v": h.T @ dt, "u": h.T @ ds, "a": (t * s).T @ de, "c": f["z"].T @ dy, "d": dy.sum()}


def train(texts: list[str], labels: list[int], epochs: int = EPOCHS) -> AttentionModel:
    """Fit the model by Adam; without examples every score is one half."""
    random = np.random.default_rng(7)
    draw = lambda *size: (random.standard_normal(size) / np.sqrt(size[0])).astype(np.float32)
    model = AttentionModel({"w": draw(FEATURES, HIDDEN), "b": np.zeros(HIDDEN, np.float32), "v": draw(HIDDEN, HIDDEN),
                            "u": draw(HIDDEN, HIDDEN), "a": draw(HIDDEN), "c": np.zeros(HIDDEN, np.float32), "d": np.float32(0)})
    bags, target = [passages(t) for t in texts], np.array(labels, np.float32)
    first = {k: np.zeros_like(v) for k, v in model.weights.items()}
    second = {k: np.zeros_like(v) for k, v in model.weights.items()}
    step = 0
    for epoch in range(epochs if bags else 0):
        order = random.permutation(len(bags))
        rate = RATE * (1 - epoch / epochs)
        for at in range(0, len(order), BATCH):
            chosen = order[at:at + BATCH]
            sizes = [len(bags[i]) for i in chosen]
            found = model.gradients(np.concatenate([bags[i] for i in chosen]), np.cumsum([0, *sizes[:-1]]), target[chosen])
            step += 1
            for k, g in found.items():
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g * g
                model.weights[k] = (model.weights[k] - rate * (first[k] / (1 - 0.9 ** step))
                                    / (np.sqrt(second[k] / (1 - 0.999 ** step)) + 1e-8)).astype(np.float32)
    return model


def train_on(docs: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> AttentionModel:
    """Fit to at most ``examples`` documents with a ``quality`` label, chosen by a hash of their id."""
    chosen = (labels.where("quality is not null and doc_id is not null").select("doc_id", "quality")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(examples))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .orderBy(F.xxhash64("doc_id"), "doc_id", "text").limit(examples).select("text", "quality").collect())
    return train([r.text for r in rows], [r.quality for r in rows])


def score_column(text: Column, shared) -> Column:
    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(list(map(shared.value.score, texts)), dtype="float64")

    return scored(text)


def score_quality(docs: DataFrame, labelled: DataFrame, labels: DataFrame, examples: int = EXAMPLES) -> DataFrame:
    """Add ``quality_score``, the probability of quality label 1, to every document.

    The model is fitted to the documents in ``labelled`` that ``labels`` marks.
    Null and empty texts are scored as one empty passage; repeated rows score
    alike; the new column gets underscores if its name is taken; an empty table
    gives no rows.
    """
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(train_on(labelled, labels, examples))
    return docs.withColumn(free_name(docs, "quality_score"), score_column(F.col("text"), shared))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; one fifth by id is held out from training."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, base_dir, "labels")
    held_out = F.coalesce(remainder(F.col("doc_id"), 5) == 0, F.lit(False))
    scored = score_quality(docs, docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= ACCEPT).cast("int").alias("predicted"))
