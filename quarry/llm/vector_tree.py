"""Approximate nearest neighbours by cosine, in a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector then descends to one of its
leaves.  A query visits leaves best bin first: a priority queue always opens the node
whose centre is most like the query.  How many leaves a query visits is calibrated:
for some vectors the true neighbours are found by brute force, and visits widen until
the wanted share of these neighbours is reached.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage, ship_package
from quarry.sources.tables import read_table

#: The tree is fitted on about so many vectors; raise it with the table, to keep leaves small.
SAMPLE_ROWS = 20_000
LEAF_SAMPLE, BRANCHES, ROUNDS = 64, 12, 8
#: Vectors, and queries, that one task compares at a time.
BLOCK_ROWS = 8192
TEST_QUERIES = 250
#: Aimed at for the test queries, so that other queries stay well above 0.9.
RECALL = 0.95
NEAR = 1e-12


def unit_rows(vectors, dims: int) -> np.ndarray:
    """Vectors of length one as rows of doubles; shorter ones end in zeros."""
    vectors, x = list(vectors), np.zeros((len(vectors), dims))
    for size in {len(v) for v in vectors}:
        at = [i for i, v in enumerate(vectors) if len(v) == size]
        x[at, :size] = np.vstack([vectors[i] for i in at])
    x /= np.abs(x).max(1, keepdims=True, initial=1e-300)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


class VectorTree:
    """Centres of nested k-means clusters; node 0 is the root."""

    def __init__(self, sample: np.ndarray, leaf_rows: int = LEAF_SAMPLE, seed: int = 0):
        self.dims, rng = sample.shape[1], np.random.default_rng(seed)
        centres, self.children, open_nodes = [sample.sum(0)], {}, [(0, np.arange(len(sample)))]
        while open_nodes:
            node, rows = open_nodes.pop()
            x = sample[rows]
            parts = min(BRANCHES, -(-len(rows) // leaf_rows))
            if parts < 2:
                continue
            middle = x[rng.choice(len(x), parts, replace=False)]
            for _ in range(ROUNDS):
                own = (x @ middle.T).argmax(1)
                sums = np.zeros_like(middle)
                np.add.at(sums, own, x)
                size = np.linalg.norm(sums, axis=1, keepdims=True)
                middle = np.where(size > 0, sums / np.maximum(size, 1e-300), middle)
            own = (x @ middle.T).argmax(1)
            used = np.unique(own)
            if len(used) < 2:
                continue
            self.children[node] = np.arange(len(centres), len(centres) + len(used))
            open_nodes += [(len(centres) + i, rows[own == c]) for i, c in enumerate(used)]
            centres += list(middle[used])
        self.centres = np.vstack(centres)

    def leaves_of(self, x: np.ndarray) -> np.ndarray:
        """The leaf of each row, by the most similar child at every node."""
        at = np.zeros(len(x), dtype=np.int32)
        moving = np.arange(len(x)) if self.children else np.zeros(0, dtype=int)
        while len(moving):
            for node in np.unique(at[moving]).tolist():
                rows, below = moving[at[moving] == node], self.children[node]
                at[rows] = below[(x[rows] @ self.centres[below].T).argmax(1)]
            moving = moving[[n in self.children for n in at[moving].tolist()]]
        return at

    def best_first(self, query: np.ndarray) -> Iterator[int]:
        """All leaves, each as soon as it is the best open bin."""
        agenda = [(0.0, 0)]
        while agenda:
            _, node = heappop(agenda)
            below = self.children.get(node)
            if below is None:
                yield node
            else:
                for similarity, child in zip((self.centres[below] @ query).tolist(), below.tolist()):
                    heappush(agenda, (-similarity, child))


def usable(vectors: DataFrame) -> DataFrame:
    """``(vec_id, embedding, dims)`` of the vectors that have a direction: not null, not zero, all components finite."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda c: c != 0)) \
        .select(F.col("vec_id").cast("long").alias("vec_id"), "embedding", F.size("embedding").alias("dims"))


def _some(vectors: DataFrame, rows: int, n_rows: int, salt: int) -> list:
    """About ``rows`` vectors, chosen by a hash of their id."""
    chosen = F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1 << 30)) < int((1 << 30) * min(1.0, rows / max(1, n_rows)))
    return vectors.where(chosen).limit(2 * rows).collect()


def _leading(query: np.ndarray, score: np.ndarray, vec_id: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` best rows of each query, ties to smaller ids."""
    order = np.lexsort((vec_id, -score, query))
    q = query[order]
    return order[np.arange(len(q)) - np.searchsorted(q, q) < k]


def nearest_in_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray, k: int) -> tuple:
    """Query ids, vector ids and cosines of the ``k`` nearest rows of ``block``; a query's own id is no candidate.

    Copies of one vector are compared once and stand for the smallest of their ids."""
    order = np.lexsort((ids, *block.T))
    same = np.concatenate([[False], (block[order][1:] == block[order][:-1]).all(1)])
    group = np.cumsum(~same) - 1
    first = np.flatnonzero(~same)
    repeated = np.concatenate([[False], same[1:] & (ids[order][1:] == ids[order][:-1])])
    order, group = order[~repeated], group[~repeated]
    starts = np.searchsorted(group, np.arange(len(first)))
    kept = np.arange(len(group)) - starts[group] <= k
    order, group = order[kept], group[kept]
    starts = np.append(np.searchsorted(group, np.arange(len(first))), len(group))
    distinct = block[order[starts[:-1]]]
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at:at + 256] @ distinct.T
        most = min(k + 1, len(distinct))
        reach = np.partition(scores, -most, axis=1)[:, -most]
        q, v = np.nonzero(scores >= reach[:, None] - NEAR)
        exact = np.einsum("ij,ij->i", queries[at + q], distinct[v])
        copies = starts[v + 1] - starts[v]
        rows = order[np.repeat(starts[v], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)]
        q, exact = np.repeat(q, copies), np.repeat(exact, copies)
        other = query_ids[at + q] != ids[rows]
        q, exact, rows = q[other], exact[other], rows[other]
        best = _leading(q, exact, ids[rows], k)
        found.append((query_ids[at + q[best]], ids[rows[best]], exact[best]))
    return tuple(map(np.concatenate, zip(*found)))


def _visits_needed(placed: DataFrame, tree: VectorTree, n_rows: int, k: int, recall: float) -> int:
    """Leaves to visit so that the test queries find ``recall`` of their true neighbours among all vectors."""
    tests = _some(placed, TEST_QUERIES, n_rows, 2)
    shared = placed.sparkSession.sparkContext.broadcast(
        (np.array([r.vec_id for r in tests]), unit_rows([r.embedding for r in tests], tree.dims), np.array([r.dims for r in tests])))

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, queries, dims = shared.value
        for batch in batches:
            x, leaf = unit_rows(batch.embedding, queries.shape[1]), batch.leaf.to_numpy()
            for size in np.unique(batch.dims):
                some, alike = np.flatnonzero(dims == size), np.flatnonzero(batch.dims == size)
                if len(some):
                    q, v, score = nearest_in_block(ids[some], queries[some], batch.vec_id.to_numpy()[alike], x[alike], k)
                    place = pd.Series(leaf[alike], batch.vec_id.to_numpy()[alike]).groupby(level=0).first()
                    yield pd.DataFrame({"query_id": q, "vec_id": v, "score": score, "leaf": place[v].to_numpy()})

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    true = placed.mapInPandas(compare, "query_id long, vec_id long, score double, leaf int") \
        .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas()
    depth = []
    for query_id, query in zip(*shared.value[:2]):
        wanted = true.leaf[true.query_id == query_id].tolist()
        place = {leaf: i for i, leaf in enumerate(tree.best_first(query), 1)} if wanted else {}
        depth += [place[leaf] for leaf in wanted]
    return int(np.quantile(depth, recall, method="higher")) if depth else 1


def nearest_by_tree(vectors: DataFrame, queries: DataFrame, k: int = 5, recall: float = RECALL, sample_rows: int = SAMPLE_ROWS,
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """About the ``k`` largest cosines of each query with vectors of other ids.

    Both frames hold ``vec_id, embedding``; further columns play no part.  Vectors that are
    null, zero, or hold a null or non-finite component take no part, and only vectors of
    equal length are compared.  Rows that repeat an id and its vector count once.  A query
    with fewer than ``k`` candidates gets them all.  Ties go to the smaller id."""
    spark = vectors.sparkSession
    ship_package(spark)
    held, asked = usable(vectors), usable(queries).dropDuplicates(["vec_id"])
    n_rows, dims = held.select(F.count(F.lit(1)), F.max("dims")).first()
    result = "query_id long, rank int, vec_id long, score double"
    if not n_rows:
        return spark.createDataFrame([], result)
    sample = _some(held, sample_rows, n_rows, 1) or held.limit(sample_rows).collect()
    tree = VectorTree(unit_rows([r.embedding for r in sample], dims))
    shared = spark.sparkContext.broadcast(tree)

    @F.pandas_udf("int")
    def leaf_of(embedding: pd.Series) -> pd.Series:
        return pd.Series(shared.value.leaves_of(unit_rows(embedding, shared.value.dims)))

    placed = held.withColumn("leaf", leaf_of("embedding"))
    # One row for each leaf of the tree and length of vectors.
    sizes = placed.groupBy("dims", "leaf").count().toPandas().sort_values(["dims", "leaf"])
    visits = _visits_needed(placed, tree, n_rows, k, recall)
    # Leaves share blocks of bounded size; a larger leaf is cut into several.
    layout, blocks, room, last = {}, 0, 0, None
    for size, leaf, count in sizes.itertuples(index=False):
        parts = -(-count // block_rows)
        if size != last or count > room:
            blocks, room, last = blocks + parts, parts * block_rows if parts == 1 else 0, size
        room -= count
        layout[size, leaf] = blocks - parts, parts, count
    where = spark.sparkContext.broadcast(layout)
    places = F.broadcast(spark.createDataFrame([(*key, *v[:2]) for key, v in layout.items()], "dims int, leaf int, first int, parts int"))

    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tree = shared.value
        for batch in batches:
            rows = []
            for query_id, vector, size, unit in zip(batch.vec_id, batch.embedding, batch.dims, unit_rows(batch.embedding, tree.dims)):
                opened, seen, done = {}, 0, 0
                for leaf in tree.best_first(unit):
                    if done >= visits and seen > k:
                        break
                    first, parts, count = where.value.get((size, leaf), (0, 0, 0))
                    for block in range(first, first + parts):
                        opened.setdefault(block, []).append(leaf)
                    seen, done = seen + count, done + 1
                rows += [(query_id, vector, block, leaves) for block, leaves in opened.items()]
            yield pd.DataFrame(rows, columns=["vec_id", "embedding", "block", "leaves"])

    kind = dict(held.dtypes)["embedding"]
    visited = cut_lineage(asked.mapInPandas(visit, f"vec_id long, embedding {kind}, block int, leaves array<int>"))
    slices = visited.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / block_rows).cast("int").alias("slices"))
    hashed = lambda salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(1 << 30))
    left = visited.join(slices, "block").withColumn("slice", (hashed(3) % F.col("slices")).cast("int")).drop("slices")
    right = placed.join(places, ["dims", "leaf"]) \
        .select("vec_id", "embedding", "leaf", (F.col("first") + hashed(4) % F.col("parts")).cast("int").alias("block")) \
        .join(slices, "block").withColumn("slice", F.explode(F.sequence(F.lit(0), F.col("slices") - 1))).drop("slices")

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(held):
            dims = len(held.embedding.iloc[0])
            queries, x = unit_rows(asked.embedding, dims), unit_rows(held.embedding, dims)
            ids, query_ids, leaf = held.vec_id.to_numpy(), asked.vec_id.to_numpy(), held.leaf.to_numpy()
            visitors = asked.leaves.explode()
            by_leaf = {name: g.index.to_numpy() for name, g in visitors.groupby(visitors)}
            for one in np.unique(leaf).tolist():
                if one in by_leaf:
                    own = np.flatnonzero(leaf == one)
                    found.append(nearest_in_block(query_ids[by_leaf[one]], queries[by_leaf[one]], ids[own], x[own], k))
        q, v, score = map(np.concatenate, zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        best = _leading(q, score, v, k)
        return pd.DataFrame({"query_id": q[best], "vec_id": v[best], "score": score[best]})

    keys = ["block", "slice"]
    tiles = left.groupBy(keys).cogroup(right.groupBy(keys)).applyInPandas(search, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tiles.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest others of every fiftieth vector."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest_by_tree(vectors, vectors.where(F.col("vec_id") % 50 == 0))
