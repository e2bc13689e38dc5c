"""Exact ranked search of many items at once by a dual-tree search.

Items and documents are sparse vectors over the words of the items.  Both sides are
put into hierarchies whose nodes hold the largest value of every coordinate, so the
product of two nodes bounds the score of every pair below them.  A pair of nodes is left out as a
whole if its bound is below the weakest k-th best score of its items.

The score of a document is the sum, over the words of the item with repeats, of
``w * ((10**9 * tf) div (1000 * tf + 12 * m))``: ``w`` falls with the number of documents
that hold the word, and ``m`` grows with the length of the document.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import scratch, ship_package
from quarry.sources.tables import read_table

#: Lower-cases A-Z, and turns every other ASCII sign but a-z and 0-9 into a space.
WORDS = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
#: Items are searched in groups of so many words at most (or one longer item); each group reads the documents once.
GROUP_WORDS = 30_000
#: Cells of the matrix of documents that a task works on at a time.
CELLS = 4_000_000
ITEM_LEAF, DOCUMENT_LEAF = 8, 32


def words_of(text: str | None) -> list[bytes]:
    return text.encode("utf-8", "surrogatepass").translate(WORDS).split() if isinstance(text, str) else []


class MaximaTree:
    """A binary hierarchy over the rows of a matrix; each node keeps its rows' largest values."""

    def __init__(self, rows: np.ndarray, numbers: np.ndarray, leaf: int):
        self.numbers, self.below = numbers, ()
        if len(numbers) <= leaf:
            self.rows = rows[numbers]
            self.largest = self.rows.max(0)
            return
        # Alike rows go together: near the longest row, or near the row least like it.
        own = rows[numbers]
        far = own @ own[own.sum(1).argmax()]
        side = own @ (own[far.argmin()] / max(own[far.argmin()].sum(), 1) - own[far.argmax()] / max(own[far.argmax()].sum(), 1))
        order = numbers[np.argsort(side, kind="stable")]
        del own
        self.below = tuple(MaximaTree(rows, part, leaf) for part in (order[:len(order) // 2], order[len(order) // 2:]))
        self.largest = np.maximum(self.below[0].largest, self.below[1].largest)


class Best:
    """The ``k`` best documents of every item so far: highest scores, ties to smaller ids."""

    def __init__(self, n_items: int, k: int):
        self.k, self.floor = k, np.zeros(n_items, dtype=np.int64)
        self.scores = [np.zeros(0, dtype=np.int64)] * n_items
        self.ids = [np.zeros(0, dtype=np.int64)] * n_items

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.concatenate([self.scores[item], scores]), np.concatenate([self.ids[item], ids])
        order = np.lexsort((ids, -scores))[:self.k]
        self.scores[item], self.ids[item] = scores[order], ids[order]
        if len(order) == self.k:
            self.floor[item] = scores[order[-1]]


def search(items: MaximaTree, documents: MaximaTree, ids: np.ndarray, best: Best) -> int:
    """Adds all documents that can be among the best of an item; returns how many pairs were scored."""
    scored, agenda = 0, [(math.inf, items, documents)]
    while agenda:
        bound, a, b = agenda.pop()
        floor = best.floor[a.numbers].min()
        if bound < max(floor, 1):
            continue
        if not a.below and not b.below:
            scores = a.rows @ b.rows.T
            scored += scores.size
            for item, row in zip(a.numbers.tolist(), scores):
                hit = np.flatnonzero(row >= max(best.floor[item], 1))
                if len(hit):
                    best.add(item, row[hit].astype(np.int64), ids[b.numbers[hit]])
            continue
        pairs = [(x, y) for x in a.below or (a,) for y in b.below or (b,)]
        agenda += sorted(((float(x.largest @ y.largest), x, y) for x, y in pairs), key=lambda p: p[0])
    return scored


def _groups(items: DataFrame) -> Iterator[list[tuple[object, Counter]]]:
    """Items as word counts, one bounded group at a time."""
    group, size = [], 0
    for item_id, text in items.select("item_id", "text").toLocalIterator():
        words = Counter(words_of(text))
        if group and size + len(words) > GROUP_WORDS:
            yield group
            group, size = [], 0
        if words:
            group.append((item_id, words))
            size += len(words)
    if group:
        yield group


def _search_group(docs: DataFrame, group: list[tuple[object, Counter]], k: int) -> DataFrame:
    """The best documents for some items as ``(item, doc_id, score)``, ``item`` being a place in the group."""
    spark = docs.sparkSession
    place = {word: i for i, word in enumerate(sorted(set().union(*(words for _, words in group))))}
    shared = spark.sparkContext.broadcast(place)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        place = shared.value
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.doc_id, batch.text):
                words = words_of(text)
                known = Counter(map(place.get, words))
                known.pop(None, None)
                rows.append((doc_id, len(words), [*known], [*known.values()]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "words", "counts"])

    path = scratch(spark, "item-words")
    docs.where("doc_id is not null").select(F.col("doc_id").cast("long"), "text") \
        .mapInPandas(count, "doc_id long, n long, words array<int>, counts array<int>").where("n > 0").write.parquet(path)
    counted = spark.read.parquet(path)
    n_docs, n_words = counted.select(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
    holding = np.zeros(len(place), dtype=np.int64)
    for word, held in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect():
        holding[word] = held
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held + 1))) for held in holding.tolist()], dtype=np.int64)
    asked = [(np.array([place[w] for w in words]), np.array([*words.values()])) for _, words in group]
    # Doubles hold every whole number up to 2**53; longer items need whole-number arithmetic.
    exact = max(int((weight[at] * times).sum()) for at, times in asked) * 10 ** 6 < 2 ** 53
    plan = spark.sparkContext.broadcast((asked, weight, np.float64 if exact else np.int64))

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        asked, weight, kind = plan.value
        wanted = np.zeros((len(asked), len(weight)), dtype=kind)
        for i, (at, times) in enumerate(asked):
            wanted[i, at] = weight[at] * times
        items, best = MaximaTree(wanted, np.arange(len(asked)), ITEM_LEAF), Best(len(asked), k)
        step = max(DOCUMENT_LEAF, CELLS // len(weight))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                tf = np.concatenate(part.counts.to_numpy()).astype(np.int64)
                row = np.repeat(np.arange(len(part)), part.words.map(len))
                m = 75 + 25 * part.n.to_numpy() * n_docs // n_words
                values = np.zeros((len(part), len(weight)), dtype=kind)
                values[row, np.concatenate(part.words.to_numpy()).astype(np.int64)] = 10 ** 9 * tf // (1000 * tf + 12 * m[row])
                search(items, MaximaTree(values, np.arange(len(part)), DOCUMENT_LEAF), part.doc_id.to_numpy(), best)
        yield pd.DataFrame({"item": np.repeat(np.arange(len(asked)), [len(s) for s in best.scores]),
                            "doc_id": np.concatenate(best.ids), "score": np.concatenate(best.scores)})

    return counted.mapInPandas(find, "item int, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents with the highest scores above 0 for each item, ties to smaller ids.

    ``docs`` holds ``doc_id, text`` and ``items`` holds ``item_id, text``; other columns play no part.
    Null and empty texts have no words: such documents are found by no item, such items
    find nothing, and neither counts towards the statistics.  Rows without a ``doc_id`` are
    left out.  Repeated item rows count once; items that share an id but not the text are
    ranked together."""
    spark = docs.sparkSession
    ship_package(spark)
    kind = dict(items.dtypes)["item_id"]
    path = scratch(spark, "ranked-documents")
    spark.createDataFrame([], f"item_id {kind}, doc_id long, score long").write.parquet(path)
    for group in _groups(items.distinct()):
        names = spark.createDataFrame([(i, name) for i, (name, _) in enumerate(group)], f"item int, item_id {kind}")
        _search_group(docs, group, k).join(F.broadcast(names), "item") \
            .select("item_id", "doc_id", "score").write.mode("append").parquet(path)
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return spark.read.parquet(path).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score")


def benchmark_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The twenty documents that match each benchmark item best."""
    return ranked_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
