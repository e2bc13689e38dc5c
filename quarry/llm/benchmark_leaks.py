"""Removes benchmark passages from documents with an FM-index per shard of documents.

Benchmark items are cut into windows of ten words.  A shard's words become
numbers, and stretches that can hold no window (words no item has) are left out
of its index.  Windows are searched backwards, all at once, through the ranks of a
wavelet matrix over the shard's Burrows-Wheeler transform; their places come from
sampled suffix positions, and overlapping places merge into removal spans.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_features import as_bytes
from quarry.session import scratch, ship_package
from quarry.sources.tables import read_table

WINDOW = 10
SHARD_WORDS = 1_000_000
#: Items of so many bytes are searched for in one pass; more take further passes over the documents.
PASS_BYTES = 16_000_000
SAMPLE_EVERY = 16
WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Lower-cases A-Z; every other ASCII character but a-z and 0-9 parts words.
PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256))
FOUND = "n_words long, starts array<int>, ends array<int>, items array<long>, kept_text string"


def words_of(text: str | None) -> list[bytes]:
    return as_bytes(text).translate(PLAIN).split()


class FmIndex:
    """Backward search over a sequence of small numbers."""

    def __init__(self, text: np.ndarray):
        text = np.append(text, 0).astype(np.int64) + 1
        text[-1] = 0
        order = suffix_order(text)
        last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text))])
        self.levels = []
        for bit in range(int(text.max()).bit_length() - 1, -1, -1):
            ones = (last >> bit & 1).astype(bool)
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones, dtype=np.int32)]), int((~ones).sum())))
            last = np.concatenate([last[~ones], last[ones]])
        self.sampled = order % SAMPLE_EVERY == 0
        self.sample_at = np.cumsum(self.sampled) - 1
        self.samples = order[self.sampled]

    def rank(self, symbols: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol stands among the first ``at`` of the transform."""
        start, end = np.zeros_like(at), at
        for bit, ones, zeros in self.levels:
            up = (symbols >> bit & 1).astype(bool)
            start, end = (np.where(up, zeros + ones[x], x - ones[x]) for x in (start, end))
        return end - start

    def symbol_at(self, at: np.ndarray) -> np.ndarray:
        symbols = np.zeros_like(at)
        for bit, ones, zeros in self.levels:
            up = ones[at + 1] > ones[at]
            symbols |= up.astype(at.dtype) << bit
            at = np.where(up, zeros + ones[at], at - ones[at])
        return symbols

    def search(self, phrases: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows of all phrases (right-aligned in a matrix) as half-open ranges."""
        lo, hi = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.sampled))
        for back in range(1, phrases.shape[1] + 1):
            todo = np.flatnonzero((sizes >= back) & (hi > lo))
            if not len(todo):
                break
            symbols = phrases[todo, -back].astype(np.int64) + 1
            known = symbols < len(self.before) - 1
            hi[todo[~known]] = lo[todo[~known]]
            todo, symbols = todo[known], symbols[known]
            lo[todo], hi[todo] = (self.before[symbols] + self.rank(symbols, x[todo]) for x in (lo, hi))
        return lo, hi

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of rows: step back until a sampled position is met."""
        found, steps, todo, rows = np.zeros(len(rows), np.int64), 0, np.arange(len(rows)), rows.copy()
        while len(todo):
            hit = self.sampled[rows]
            found[todo[hit]] = self.samples[self.sample_at[rows[hit]]] + steps
            todo, rows, steps = todo[~hit], rows[~hit], steps + 1
            symbols = self.symbol_at(rows)
            rows = self.before[symbols] + self.rank(symbols, rows)
        return found


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Start positions of the suffixes in sorted order, by doubling the sorted length."""
    rank, reach = text.astype(np.int64), 1
    while True:
        after = np.zeros_like(rank)
        after[:-reach] = rank[reach:] + 1
        key = rank * (int(after.max()) + 1) + after
        order = np.argsort(key, kind="stable")
        steps = np.diff(key[order]) != 0
        rank = np.empty_like(rank)
        rank[order] = np.concatenate([[0], np.cumsum(steps)])
        reach *= 2
        if steps.all() or reach >= len(text):
            return order


@dataclass
class Phrases:
    """The windows of some benchmark items, as numbers of their words."""

    numbers: dict[bytes, int]
    windows: np.ndarray
    sizes: np.ndarray
    items: list[list[int]]

    @classmethod
    def of(cls, items: list[tuple[int | None, str | None]]) -> "Phrases":
        numbers: dict[bytes, int] = {}
        windows: dict[tuple[int, ...], set[int]] = {}
        for item_id, text in items:
            codes = [numbers.setdefault(w, len(numbers) + 1) for w in words_of(text)]
            for at in range(max(1, len(codes) - WINDOW + 1) if codes else 0):
                windows.setdefault(tuple(codes[at:at + WINDOW]), set()).update([] if item_id is None else [item_id])
        matrix = np.zeros((len(windows), WINDOW), np.int32)
        for row, codes in zip(matrix, windows):
            row[WINDOW - len(codes):] = codes
        return cls(numbers, matrix, (matrix > 0).sum(1), [sorted(i) for i in windows.values()])

    def find(self, codes: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray, list[int]]]:
        """For each document of a shard: starts and ends of merged spans of words, and the items found."""
        nothing = np.zeros(0, np.int32)
        out = [(nothing, nothing, []) for _ in codes]
        borders = np.cumsum([0, *(len(c) + 1 for c in codes)])
        joined = np.zeros(borders[-1] + 1, np.int32)
        for at, c in zip(borders, codes):
            joined[at + 1:at + 1 + len(c)] = c
        edges = np.flatnonzero(np.diff(joined > 0)) + 1
        starts, sizes = edges[::2], edges[1::2] - edges[::2]
        enough = sizes >= self.sizes.min(initial=WINDOW)
        starts, sizes = starts[enough], sizes[enough] + 1
        if not len(starts):
            return out
        offsets = np.cumsum(sizes) - sizes
        places = np.repeat(starts - offsets, sizes) + np.arange(sizes.sum())
        index = FmIndex(joined[places])
        lo, hi = index.search(self.windows, self.sizes)
        counts = hi - lo
        if not counts.any():
            return out
        window = np.repeat(np.arange(len(counts)), counts)
        rows = np.repeat(lo - (np.cumsum(counts) - counts), counts) + np.arange(counts.sum())
        at = places[index.locate(rows)] - 1
        doc = np.searchsorted(borders, at, side="right") - 1
        order = np.lexsort((at, doc))
        at, doc, window = at[order], doc[order], window[order]
        firsts = np.flatnonzero(np.diff(doc, prepend=-1))
        for a, b in zip(firsts, [*firsts[1:], len(doc)]):
            start = at[a:b] - borders[doc[a]]
            end = np.maximum.accumulate(start + self.sizes[window[a:b]])
            new = np.concatenate([[True], start[1:] > end[:-1]])
            out[doc[a]] = (start[new].astype(np.int32), end[np.append(new[1:], True)].astype(np.int32),
                           sorted({i for w in set(window[a:b].tolist()) for i in self.items[w]}))
        return out


def without_spans(text: str, starts: np.ndarray, ends: np.ndarray) -> str:
    """``text`` without the words ``starts[i]`` to before ``ends[i]`` and what stands between them."""
    words = [m.span() for m in WORD.finditer(text)]
    kept, at = [], 0
    for a, b in zip(starts, ends):
        kept.append(text[at:words[a][0]])
        at = words[b - 1][1]
    return "".join([*kept, text[at:]])


def merged(a: tuple, b: tuple) -> tuple:
    """The union of two documents' spans and items."""
    spans = sorted([*zip(a[0], a[1]), *zip(b[0], b[1])])
    out: list[list[int]] = []
    for start, end in spans:
        if out and start <= out[-1][1]:
            out[-1][1] = max(end, out[-1][1])
        else:
            out.append([start, end])
    ends = np.array(out, np.int32).reshape(-1, 2)
    return ends[:, 0], ends[:, 1], sorted({*a[2], *b[2]})


def passes(benchmark: DataFrame, most_bytes: int) -> Iterator[list[tuple[int | None, str | None]]]:
    """Items in groups of bounded size; the driver holds one group at a time."""
    group, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        group.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= most_bytes:
            yield group
            group, size = [], 0
    if group:
        yield group


def find_leaks(docs: DataFrame, benchmark: DataFrame, pass_bytes: int = PASS_BYTES) -> DataFrame:
    """``docs`` with a struct ``leak``: word count, merged spans of leaked words, the items they come from, and the
    text without them (null where nothing leaked).

    An item without an id still marks words; a null or empty text has no words and no spans.  Items beyond
    ``pass_bytes`` are searched for in further passes: each is written to the shared work folder before the
    next items are read, so one group of items is held at a time."""
    spark = docs.sparkSession
    ship_package(spark)
    found = docs.withColumn("leak", F.lit(None).cast(f"struct<{FOUND.replace(' ', ':').replace(',:', ',')}>"))
    held = None
    for group in passes(benchmark, pass_bytes):
        if held:
            path = scratch(spark, "leaks")
            found.write.parquet(path)
            held.destroy()
            found = spark.read.parquet(path)
        held = spark.sparkContext.broadcast(Phrases.of(group))
        found = found.withColumn("leak", _search(held)("text", "leak"))
    return found if held else found.withColumn("leak", _search(spark.sparkContext.broadcast(Phrases.of([])))("text", "leak"))


def _search(phrases: Broadcast):
    @F.pandas_udf(FOUND)
    def search(batches: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for texts, earlier in batches:
            yield _searched(phrases.value, texts, earlier)

    return search


def _searched(phrases: Phrases, texts: pd.Series, earlier: pd.DataFrame) -> pd.DataFrame:
    number, shard, size, spans, counts = phrases.numbers.get, [], 0, [], []
    for text in texts:
        words = words_of(text)
        counts.append(len(words))
        shard.append(np.fromiter(map(number, words, repeat(0)), np.int32, len(words)))
        size += len(words)
        if size >= SHARD_WORDS:
            spans += phrases.find(shard)
            shard, size = [], 0
    spans += phrases.find(shard) if shard else []
    if earlier["n_words"].notna().any():
        spans = [merged((a, b, c), s) for a, b, c, s in zip(earlier["starts"], earlier["ends"], earlier["items"], spans)]
    return pd.DataFrame({"n_words": counts, "starts": [s[0] for s in spans], "ends": [s[1] for s in spans],
                         "items": [s[2] for s in spans],
                         "kept_text": [without_spans(t, s[0], s[1]) if len(s[0]) else None for t, s in zip(texts, spans)]})


def document_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document stand in benchmark items, and in which."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    found = find_leaks(docs, read_table(spark, base_dir, "benchmark"))
    length = F.aggregate(F.zip_with("leak.starts", "leak.ends", lambda a, b: b - a), F.lit(0), lambda t, x: t + x)
    names = F.array_join(F.array_sort(F.transform("leak.items", lambda i: i.cast("string"))), ",")
    return found.select("doc_id", F.col("leak.n_words").alias("n_words"), length.cast("long").alias("n_hit"),
                        F.size("leak.items").cast("long").alias("n_items"), F.sha2(names, 256).alias("items_sha256"),
                        (F.size("leak.starts") > 0).alias("contaminated"))
