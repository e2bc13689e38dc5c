"""Text quality scores by a factorisation machine.

Each text is a set of hashed words plus binned statistics of its structure and
size.  Besides a weight, every feature has a short vector, and each pair of
features adds the product of their vectors.  All pairs are summed in linear time:
half the square of the summed vectors less the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_features import SLOTS, SlotCache, as_bytes, labelled_sample
from quarry.session import ship_package
from quarry.sources.tables import read_table

SAMPLE_ROWS = 12_000
THRESHOLD = 0.7
UPPER, DIGITS = bytes(range(65, 91)), bytes(range(48, 58))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
_words, _stats = SlotCache(b"word"), SlotCache(b"structure")


def structure(raw: bytes, words: list[bytes], distinct: int) -> list[bytes]:
    """Names of the bins that describe a text's shape; ratios in 20 bins, sizes by doubling."""
    size, n = max(1, len(raw)), max(1, len(words))
    without = lambda chars: size - len(raw.translate(None, chars))
    lines = raw.split(b"\n")
    named = {"upper": without(UPPER) / size, "digits": without(DIGITS) / size, "marks": 3 * without(MARKS) / size,
             "distinct": distinct / n, "repeated lines": 1 - len(set(lines)) / len(lines), "word length": size / n / 20}
    sizes = {"words": len(words), "lines": len(lines), "words a line": len(words) // len(lines)}
    return [f"{k} {min(20, int(20 * v))}".encode() for k, v in named.items()] + \
        [f"{k} {v.bit_length()}".encode() for k, v in sizes.items()]


def features(text: str | None) -> np.ndarray:
    """Slots of a text: its structure first, then its distinct words."""
    raw = as_bytes(text)
    words = raw.split()
    found = np.unique(_words.of(words))
    return np.concatenate([_stats.of(structure(raw, words, len(found))), found])


N_STATS = len(structure(b"", [], 0))


def weights_of(slots: np.ndarray) -> np.ndarray:
    """Structure counts in full; the words of a text share a weight of one in the square."""
    x = np.full(len(slots), 1 / np.sqrt(max(1, len(slots) - N_STATS)), dtype=np.float32)
    x[:N_STATS] = 1
    return x


@dataclass
class FactorisationMachine:
    """Bias, one weight and one short vector per slot."""

    bias: float
    linear: np.ndarray
    factors: np.ndarray

    def score(self, slots: np.ndarray) -> float:
        x = weights_of(slots)
        v = self.factors[slots] * x[:, None]
        total = v.sum(0)
        z = self.bias + self.linear[slots] @ x + 0.5 * (total @ total - (v * v).sum())
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, rank: int = 6, epochs: int = 8, batch: int = 256, rate: float = 0.02,
        decay: float = 1e-5, seed: int = 7) -> FactorisationMachine:
    """Adagrad on the logistic loss, in small batches that touch only their own slots.

    With no labelled rows every score is a half; with one label only, near that label's share."""
    rng = np.random.default_rng(seed)
    share = (labels.sum() + 1) / (len(labels) + 2)
    model = FactorisationMachine(float(np.log(share / (1 - share))), np.zeros(SLOTS, np.float32),
                                 rng.normal(0, 0.02, (SLOTS, rank)).astype(np.float32))
    seen_w, seen_v = np.full(SLOTS, 1e-4, np.float32), np.full((SLOTS, rank), 1e-4, np.float32)
    for _ in range(epochs if 0 < labels.sum() < len(labels) else 0):
        order = rng.permutation(len(rows))
        for at in range(0, len(order), batch):
            chosen = order[at:at + batch]
            starts = np.cumsum([0, *(len(rows[i]) for i in chosen)])[:-1]
            slots = np.concatenate([rows[i] for i in chosen])
            x = np.concatenate([weights_of(rows[i]) for i in chosen])
            row = np.repeat(np.arange(len(chosen)), np.diff([*starts, len(slots)]))
            v = model.factors[slots] * x[:, None]
            total = np.add.reduceat(v, starts)
            z = model.bias + np.add.reduceat(model.linear[slots] * x, starts) + 0.5 * (
                (total * total).sum(1) - np.add.reduceat((v * v).sum(1), starts))
            error = (1 / (1 + np.exp(-np.clip(z, -30, 30))) - labels[chosen]) / len(chosen)
            used, where = np.unique(slots, return_inverse=True)
            by = (error[row] * x).astype(np.float32)
            g = np.bincount(where, by) + decay * model.linear[used]
            seen_w[used] += g * g
            model.linear[used] -= rate * g / np.sqrt(seen_w[used])
            pull = by[:, None] * (total[row] - v)
            g = np.stack([np.bincount(where, pull[:, f]) for f in range(rank)], 1) + decay * model.factors[used]
            seen_v[used] += g * g
            model.factors[used] -= rate * g / np.sqrt(seen_v[used])
            model.bias -= rate * float(error.sum())
    return model


def train(docs: DataFrame, labels: DataFrame, most_rows: int = SAMPLE_ROWS) -> FactorisationMachine:
    """A model of ``labels.quality`` from at most ``most_rows`` labelled documents."""
    ship_package(docs.sparkSession)
    rows, y = labelled_sample(docs, labels, ["quality"], features, most_rows)
    return fit(rows, y[:, 0])


def quality_scores(docs: DataFrame, model: FactorisationMachine) -> DataFrame:
    """``docs`` with ``score``, 0 to 1, of each whole text; null texts score as empty ones."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([shared.value.score(features(t)) for t in texts], dtype="float64")

    return docs.withColumn("score", score("text"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document, learnt without the quarter of ids that is held out for measuring."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, base_dir, "labels").where(~held_out)
    scored = quality_scores(docs, train(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
