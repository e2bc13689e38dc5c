"""Toxicity by a chain of linear classifiers.

The categories are predicted one after another: each model sees the hashed words
and word beginnings of a text and the probabilities of the categories before it.
While training, those probabilities come from models that have not seen the text
(out-of-fold), so later models learn how far earlier ones can be trusted.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_features import LETTERS, SLOTS, SlotCache, as_bytes, fitted_on_sample
from quarry.session import ship_package
from quarry.sources.tables import read_table

SAMPLE_ROWS = 12_000
BEGINNING = 5
#: Training works on so many texts at a time, which bounds its memory.
BLOCK = 512
_words, _beginnings = SlotCache(b"word"), SlotCache(b"beginning")


def features(text: str | None) -> np.ndarray:
    """Slots of the distinct words of a text and of their first bytes, which catch inflected words."""
    words = as_bytes(text).translate(LETTERS).split()
    return np.unique(np.concatenate([_words.of(words), _beginnings.of([w[:BEGINNING] for w in words])]))


def forget_words() -> None:
    """Empty the caches of this process.  A worker lives on after its task, and later jobs need its memory."""
    _words.clear()
    _beginnings.clear()


def sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


@dataclass
class Linear:
    """A logistic model over slots and earlier probabilities."""

    bias: float
    slots: np.ndarray
    earlier: np.ndarray

    def of(self, slots: np.ndarray, earlier: np.ndarray) -> float:
        return float(sigmoid(self.bias + self.slots[slots].sum() + self.earlier @ earlier))


def fit(rows: list[np.ndarray], earlier: np.ndarray, y: np.ndarray, steps: int = 80, passes: int = 8,
        rate: float = 0.05, decay: float = 1e-4, fewest: int = 4) -> Linear:
    """Adam on the logistic loss, a block of texts at a time: ``passes`` over them, and ``steps`` at least.

    Each slot is scaled by how much more often it stands in texts of the
    category than in others, so telling words lead; slots of under ``fewest``
    texts say too little to count.  One label only, or no rows, gives that
    label's smoothed share."""
    share = (y.sum() + 0.5) / (len(y) + 1)
    model = Linear(float(np.log(share / (1 - share))), np.zeros(SLOTS), np.zeros(earlier.shape[1]))
    if not 0 < y.sum() < len(y):
        return model
    texts, with_it = np.zeros(SLOTS), np.zeros(SLOTS)
    for slots, label in zip(rows, y):
        texts[slots] += 1
        with_it[slots] += label
    odds = np.log((with_it + share) / (texts - with_it + 1 - share)) - np.log(share / (1 - share))
    odds[texts < fewest] = 0
    used, k = np.flatnonzero(odds), 1 + earlier.shape[1]
    scale, place = odds[used], np.full(SLOTS, -1, dtype=np.int32)
    place[used] = np.arange(len(used))
    blocks = []
    for at in range(0, len(rows), BLOCK):
        kept = [p[p >= 0] for p in (place[r] for r in rows[at:at + BLOCK])]
        blocks.append((slice(at, at + len(kept)), np.concatenate(kept), [len(p) for p in kept]))
    w = np.zeros(k + len(used))
    w[0] = model.bias
    m, s = np.zeros_like(w), np.zeros_like(w)
    for t in range(1, max(steps, passes * len(blocks)) + 1):
        block, where, sizes = blocks[t % len(blocks)]
        row = np.repeat(np.arange(len(sizes)), sizes)
        z = w[0] + earlier[block] @ w[1:k] + np.bincount(row, (w[k:] * scale)[where], len(sizes))
        error = (sigmoid(z) - y[block]) / len(sizes)
        g = np.concatenate([[error.sum()], error @ earlier[block],
                            np.bincount(where, error[row], len(used)) * scale + decay * w[k:]])
        m, s = 0.9 * m + 0.1 * g, 0.99 * s + 0.01 * g * g
        w -= rate * (m / (1 - 0.9 ** t)) / (np.sqrt(s / (1 - 0.99 ** t)) + 1e-6)
    model.bias, model.earlier, model.slots[used] = float(w[0]), w[1:k], w[k:] * scale
    return model


@dataclass
class Chain:
    """One linear model a category, in order."""

    categories: list[str]
    models: list[Linear] = field(default_factory=list)

    def of(self, text: str | None) -> list[float]:
        slots, found = features(text), np.zeros(0)
        for model in self.models:
            found = np.append(found, model.of(slots, found))
        return found.tolist()


def fit_chain(rows: list[np.ndarray], labels: np.ndarray, categories: list[str], folds: int = 3) -> Chain:
    """Fit the categories in order, handing on out-of-fold probabilities."""
    chain, earlier, fold = Chain(categories), np.zeros((len(rows), 0)), np.arange(len(rows)) % folds
    for c in range(len(categories)):
        y = labels[:, c]
        chain.models.append(fit(rows, earlier, y))
        if c + 1 < len(categories):
            unseen = np.zeros(len(rows))
            for k in range(folds):
                train_on, apply_to = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
                model = fit([rows[i] for i in train_on], earlier[train_on], y[train_on])
                unseen[apply_to] = [model.of(rows[i], earlier[i]) for i in apply_to]
            earlier = np.column_stack([earlier, unseen])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: list[str], most_rows: int = SAMPLE_ROWS) -> Chain:
    """A chain for 0/1 label columns, from at most ``most_rows`` labelled documents."""
    ship_package(docs.sparkSession)
    return fitted_on_sample(docs, labels, categories, features, most_rows, partial(fit_chain, categories=categories))


def category_probabilities(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with a struct column ``toxicity`` of one probability per category, from each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def apply(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([shared.value.of(t) for t in texts], columns=chain.categories, dtype="float64")
        forget_words()

    return docs.withColumn("toxicity", apply("text"))


def junk_and_toxic(labels: DataFrame) -> DataFrame:
    """The label table as two categories: unreadable text first, which insults are not, then insults."""
    return labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Probabilities for every document and whether it counts as toxic."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    chain = train(docs, junk_and_toxic(read_table(spark, base_dir, "labels")), ["junk", "toxic"])
    scored = category_probabilities(docs, chain)
    return scored.select("doc_id", F.col("toxicity.junk").alias("junk_probability"),
                         F.col("toxicity.toxic").alias("toxic_probability"), (F.col("toxicity.toxic") >= 0.5).alias("toxic"))
