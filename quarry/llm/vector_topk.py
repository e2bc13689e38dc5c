"""Exact top-k inner products by columnar branch and bound.

Vectors are stored vertically (one row of the matrix per dimension).  A query
adds up its products dimension block by dimension block; after each block the
mass that is left in the query and in a candidate bounds what the candidate can
still gain or lose, and only candidates that can reach the k-th best survive.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.session import ship_package
from quarry.sources.tables import read_table

BLOCK_ROWS = 4096
DIMS_PER_STEP = 16


def whole_number_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``(vec_id, v)`` with every component turned into ``floor(scale * x)``.

    Rows without an id, without a vector, or with a null or non-finite
    component are left out; repeated rows count once."""
    x = F.transform("embedding", lambda c: F.lit(scale) * c.cast("double"))
    finite = F.forall("_x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).select("vec_id", x.alias("_x")) \
        .where(finite).select(F.col("vec_id").cast("long").alias("vec_id"),
                              F.transform("_x", lambda c: F.floor(c).cast("long")).alias("v")).distinct()


def best_of_block(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, block: np.ndarray, k: int):
    """For each query row the ``k`` best rows of ``block`` with another id, ties to smaller ids."""
    columns = np.ascontiguousarray(block.T)
    real = columns.astype(np.float64)
    cuts = [*range(0, len(columns), DIMS_PER_STEP), len(columns)]
    left = [np.sqrt((real[c:] ** 2).sum(0)) for c in cuts[1:]]
    for query_id, query in zip(query_ids, queries):
        q = query.astype(np.float64)
        alive = np.flatnonzero(ids != query_id)
        partial = np.zeros(len(alive))
        for a, b, rest in zip(cuts, cuts[1:], left):
            partial += q[a:b] @ real[a:b, alive]
            if len(alive) <= k:
                continue
            slack = np.sqrt((q[b:] ** 2).sum()) * rest[alive]
            slack += 1e-9 * (np.abs(partial) + slack) + 1e-6
            reach = np.partition(partial - slack, -k)[-k]
            keep = partial + slack >= reach
            alive, partial = alive[keep], partial[keep]
        score = query @ columns[:, alive]
        order = np.lexsort((ids[alive], -score))[:k]
        yield query_id, ids[alive][order], score[order]


def top_k_products(vectors: DataFrame, queries: DataFrame, k: int = 5, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` highest inner products of each query with vectors of other ids.

    Both frames hold ``(vec_id, v)`` as :func:`whole_number_vectors` returns
    them; only vectors of equal length are compared.  Queries meet candidates
    in blocks of ``block_rows``, each block keeping ``k`` rows a query."""
    ship_package(vectors.sparkSession)
    n = vectors.select(F.count(F.lit(1))).first()[0]
    m = queries.select(F.count(F.lit(1))).first()[0]
    n_blocks, q_blocks = (max(1, -(-size // block_rows)) for size in (n, m))
    block = lambda parts: F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    keys = ["dims", "qb", "cb"]
    asked = queries.select("vec_id", "v", F.size("v").alias("dims"), block(q_blocks).alias("qb"),
                           every(n_blocks).alias("cb"))
    held = vectors.select("vec_id", "v", F.size("v").alias("dims"), block(n_blocks).alias("cb"),
                          every(q_blocks).alias("qb"))

    def search(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            found = [pd.DataFrame({"query_id": q, "vec_id": i, "score": s}) for q, i, s in best_of_block(
                left.vec_id.to_numpy(), np.vstack(left.v.to_numpy()),
                right.vec_id.to_numpy(), np.vstack(right.v.to_numpy()), k)]
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    tiles = asked.groupBy(keys).cogroup(held.groupBy(keys)).applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return tiles.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k) \
        .select("query_id", F.col("rank").cast("int").alias("rank"), "vec_id", "score")


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best partners, by inner product of whole-number components, of every fiftieth vector."""
    v = whole_number_vectors(read_table(spark, base_dir, "embeddings"))
    return top_k_products(v, v.where(F.col("vec_id") % 50 == 0), 5)
