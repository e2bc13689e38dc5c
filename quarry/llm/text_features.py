"""Hashed word features of texts and bounded samples of labelled ones."""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
#: Lower-cases ASCII and turns ASCII punctuation, digits and control characters into spaces.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


class SlotCache(dict):
    """Word to hashed slot; emptied when it holds ``most`` words, so memory stays bounded."""

    def __init__(self, salt: bytes = b"", most: int = 100_000):
        super().__init__()
        self.salt, self.most = zlib.crc32(salt), most

    def __missing__(self, word: bytes) -> int:
        if len(self) >= self.most:
            self.clear()
        slot = self[word] = zlib.crc32(word, self.salt) % SLOTS
        return slot

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), dtype=np.int32, count=len(words))


def as_bytes(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""


def _sample(docs: DataFrame, labels: DataFrame, columns: list[str], features: Callable[[str | None], np.ndarray],
            most_rows: int) -> DataFrame:
    """``place`` (a hash of the id), ``slots`` and the label columns of up to ``most_rows`` labelled documents.

    A document with several label rows takes the largest label of each column."""
    known = labels.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(*[F.max(c).cast("int").alias(c) for c in columns]) \
        .dropna().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_rows)
    rows = docs.select("doc_id", "text").join(F.broadcast(known), "doc_id")

    def slots(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"slots": [features(t) for t in batch.pop("text")], **batch})

    return rows.select("text", F.xxhash64("doc_id").alias("place"), *columns).mapInPandas(
        slots, "slots array<int>, place long, " + ", ".join(f"{c} int" for c in columns))


def _as_arrays(found: pd.DataFrame, columns: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    return list(found.slots), found[columns].to_numpy(dtype=np.float64).reshape(-1, len(columns))


def labelled_sample(docs: DataFrame, labels: DataFrame, columns: list[str], features: Callable[[str | None], np.ndarray],
                    most_rows: int) -> tuple[list[np.ndarray], np.ndarray]:
    """Features and label columns of up to ``most_rows`` labelled documents, chosen by a hash of their id.

    Features are computed where the documents are; the driver gets slots only."""
    return _as_arrays(_sample(docs, labels, columns, features, most_rows).drop("place").toPandas(), columns)


def fitted_on_sample(docs: DataFrame, labels: DataFrame, columns: list[str], features: Callable[[str | None], np.ndarray],
                     most_rows: int, fit: Callable[[list[np.ndarray], np.ndarray], Any]) -> Any:
    """What ``fit`` makes of the sample.  It runs in one task, so the driver gets the model and no rows."""
    def train(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = [b for b in batches if len(b)]
        if found:
            yield pd.DataFrame({"model": [pickle.dumps(fit(*_as_arrays(pd.concat(found).sort_values("place"), columns)))]})

    rows = _sample(docs, labels, columns, features, most_rows).repartition(1)
    model = rows.mapInPandas(train, "model binary").collect()
    return pickle.loads(model[0].model) if model else fit([], np.zeros((0, len(columns))))
