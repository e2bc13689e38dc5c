"""Sets of items that occur together in many rows."""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage, ship_package


def _bitmaps(items: list[str]):
    """Turns a batch of rows into one bit for each frequent item and row."""
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = pc.index_in(batch.column(0).flatten(), value_set=pa.array(items, batch.column(0).type.value_type))
            known = at.is_valid().to_numpy(zero_copy_only=False)
            held = np.zeros((len(items), len(batch)), bool)
            held[at.drop_null().to_numpy(), pc.list_parent_indices(batch.column(0)).to_numpy()[known]] = True
            yield pa.RecordBatch.from_arrays([pa.array([np.packbits(held, axis=1).tobytes()], pa.binary())], ["bits"])
    return fn


def _rows_with(sets: list[tuple[int, ...]], n_items: int):
    """Counts the rows that hold all items of each set."""
    def fn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, at = np.zeros(len(sets), np.int64), [list(s) for s in sets]
        for batch in batches:
            for bits in batch.column(0):
                held = np.frombuffer(bits.as_py(), np.uint8).reshape(n_items, -1)
                found += [int(np.bitwise_count(np.bitwise_and.reduce(held[s])).sum()) for s in at]
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(sets))), pa.array(found)], ["at", "freq"])
    return fn


def _one_larger(sets: list[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """Sets with one more item, all of whose parts are among ``sets``."""
    known, by_start = set(sets), {}
    for s in sorted(sets):
        by_start.setdefault(s[:-1], []).append(s[-1])
    larger = (start + pair for start, ends in by_start.items() for pair in combinations(ends, 2))
    return [s for s in larger if all(part in known for part in combinations(s, len(s) - 1))]


def frequent_itemsets(rows: DataFrame, share: float) -> DataFrame:
    """``items, freq, support`` of every set of items that at least ``share`` of the rows hold.

    ``rows`` has one column, an array without repeats.  Only frequent items can be in a frequent
    set, and there are few: the rows become one bit for each of them, and sets are counted on
    these bits, those of two items first.  The driver holds the frequent sets, never rows."""
    spark = rows.sparkSession
    ship_package(spark)
    n = rows.count()
    least = max(1, math.ceil(share * n))
    single = rows.select(F.explode(rows.columns[0]).alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq")) \
        .where(F.col("freq") >= least).orderBy("item").collect()
    items = [r["item"] for r in single]
    level = {(i,): r["freq"] for i, r in enumerate(single)}
    found = dict(level)
    bits = cut_lineage(rows.mapInArrow(_bitmaps(items), "bits binary")) if len(items) > 1 else None
    while sets := _one_larger(list(level)):
        counts = bits.mapInArrow(_rows_with(sets, len(items)), "at long, freq long").groupBy("at").agg(F.sum("freq").alias("freq"))
        level = {sets[r["at"]]: r["freq"] for r in counts.where(F.col("freq") >= least).collect()}
        found |= level
    return spark.createDataFrame([([items[i] for i in s], freq, freq / n) for s, freq in found.items()],
                                 "items array<string>, freq long, support double")
