"""Per-key ordered scans that stay parallel when one key is very large.

Rows are range-partitioned on ``(keys..., order...)``, so a hot key is split
into consecutive segments over many partitions.  Each segment is scanned
locally; a small table with one row per (partition, key) segment carries
the totals (or boundary rows) of earlier segments of the same key, and is
joined back.  Its size is bounded by the number of keys plus partitions,
never by the rows of a key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null equals null; keeps the left key columns."""
    renamed = right
    for c in cols:
        renamed = renamed.withColumnRenamed(c, f"{c}__r")
    cond = [left[c].eqNullSafe(renamed[f"{c}__r"]) for c in cols]
    return left.join(renamed, cond, how).drop(*[f"{c}__r" for c in cols])


def _ranged(df: DataFrame, keys: list[str], order: list[Column], num_partitions: int | None) -> DataFrame:
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(k) for k in keys] + list(order)
    out = df.repartitionByRange(n, *sort_cols).withColumn("_pid", F.spark_partition_id())
    # Cut lineage so the segment table and the rows agree on partitioning.
    return cut_lineage(out)


def running_aggregates(df: DataFrame, keys: list[str], order: list[Column],
                       sums: dict[str, str] | None = None, count_out: str | None = "running_count",
                       num_partitions: int | None = None) -> DataFrame:
    """Add, per key in ``order``, the running row count and running sums.

    ``sums`` maps output column to input column; a running sum is null
    until the first non-null input value.
    """
    sums = sums or {}
    r = _ranged(df, keys, order, num_partitions)
    seg = ["_pid"] + keys
    w = Window.partitionBy(*seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r
    if count_out:
        local = local.withColumn("_lc", F.count(F.lit(1)).over(w))
    for out, src in sums.items():
        local = local.withColumn(f"_ls_{out}", F.sum(src).over(w))
    seg_aggs = []
    if count_out:
        seg_aggs.append(F.count(F.lit(1)).alias("_sc"))
    for out, src in sums.items():
        seg_aggs.append(F.sum(src).alias(f"_ss_{out}"))
    segments = r.groupBy(*seg).agg(*seg_aggs)
    prior = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offs = [F.col(c) for c in seg]
    if count_out:
        offs.append(F.coalesce(F.sum("_sc").over(prior), F.lit(0)).alias("_oc"))
    for out in sums:
        offs.append(F.sum(f"_ss_{out}").over(prior).alias(f"_os_{out}"))
    offsets = segments.select(*offs)
    joined = join_null_safe(local, offsets, seg)
    if count_out:
        joined = joined.withColumn(count_out, (F.col("_lc") + F.col("_oc")).cast("long"))
    for out in sums:
        ls, os_ = F.col(f"_ls_{out}"), F.col(f"_os_{out}")
        joined = joined.withColumn(out, F.when(ls.isNull() & os_.isNull(), F.lit(None))
                                   .otherwise(F.coalesce(ls, F.lit(0)) + F.coalesce(os_, F.lit(0))))
    drop = [c for c in joined.columns if c.startswith("_")]
    return joined.drop(*drop)


def neighbours(df: DataFrame, keys: list[str], order: list[Column], cols: list[str],
               num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` and ``next_<c>`` for each column in ``cols``: the
    values of the previous and next row of the same key in ``order``.

    ``order`` holds plain ascending columns (nulls sort first)."""
    r = _ranged(df, keys, order, num_partitions)
    seg = ["_pid"] + keys
    w = Window.partitionBy(*seg).orderBy(*order)
    first = Window.partitionBy(*seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    local = r
    for c in cols:
        local = local.withColumn(f"prev_{c}", F.lag(c).over(w)).withColumn(f"next_{c}", F.lead(c).over(w))
    local = local.withColumn("_rn", F.row_number().over(w)) \
                 .withColumn("_cnt", F.count(F.lit(1)).over(first))
    # Boundary rows of every segment, one row per (partition, key).
    packed = F.struct(*[F.col(c) for c in cols])
    seg_rows = r.groupBy(*seg).agg(
        F.min_by(packed, F.struct(*order)).alias("_first"),
        F.max_by(packed, F.struct(*order)).alias("_last"))
    kw = Window.partitionBy(*keys).orderBy("_pid")
    seg_rows = seg_rows.select(*seg, F.lag("_last").over(kw).alias("_prev_seg_last"),
                               F.lead("_first").over(kw).alias("_next_seg_first"))
    joined = join_null_safe(local, seg_rows, seg)
    for c in cols:
        joined = joined.withColumn(
            f"prev_{c}", F.when(F.col("_rn") == 1, F.col("_prev_seg_last")[c]).otherwise(F.col(f"prev_{c}")))
        joined = joined.withColumn(
            f"next_{c}", F.when(F.col("_rn") == F.col("_cnt"), F.col("_next_seg_first")[c])
            .otherwise(F.col(f"next_{c}")))
    drop = [c for c in joined.columns if c.startswith("_")]
    return joined.drop(*drop)


def position_in_key(df: DataFrame, keys: list[str], order: list[Column], out: str = "pos",
                    num_partitions: int | None = None) -> DataFrame:
    """0-based position of every row within its key in ``order``."""
    res = running_aggregates(df, keys, order, {}, count_out=out, num_partitions=num_partitions)
    return res.withColumn(out, F.col(out) - 1)


def carry_forward(df: DataFrame, keys: list[str], order: list[Column], col: str, out: str,
                  num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: the last non-null ``col`` at or before each row of the
    same key in ``order`` (plain ascending columns).

    Each range segment carries values forward locally; a row that has no
    value in its own segment takes the last value of the key's earlier
    segments, from a table of one row per (partition, key)."""
    r = _ranged(df, keys, order, num_partitions)
    seg = ["_pid"] + keys
    w = Window.partitionBy(*seg).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = r.withColumn("_loc", F.last(col, ignorenulls=True).over(w))
    last_key = F.when(F.col(col).isNotNull(), F.struct(*order))
    segments = r.groupBy(*seg).agg(F.max_by(col, last_key).alias("_seg_last"))
    prior = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    segments = segments.select(*seg, F.last("_seg_last", ignorenulls=True).over(prior).alias("_before"))
    joined = join_null_safe(local, segments, seg)
    joined = joined.withColumn(out, F.coalesce(F.col("_loc"), F.col("_before")))
    return joined.drop(*[c for c in joined.columns if c.startswith("_")])


def gap_sessions(df: DataFrame, keys: list[str], ts: str, tiebreak: str, gap_us: int,
                 num_partitions: int | None = None) -> DataFrame:
    """Add ``session``: a per-key session number that starts at the first
    row and whenever a row comes more than ``gap_us`` after the previous one
    (exactly ``gap_us`` stays in the session).  Both passes are
    range-partitioned, so a key with very many rows is split."""
    order = [F.col(ts), F.col(tiebreak)]
    n = neighbours(df, keys, order, [ts], num_partitions)
    gap = F.unix_micros(F.col(ts)) - F.unix_micros(F.col(f"prev_{ts}"))
    n = n.withColumn("opens_", F.when(F.col(f"prev_{ts}").isNull() | (gap > gap_us), 1).otherwise(0))
    out = running_aggregates(n, keys, order, {"session": "opens_"}, count_out=None, num_partitions=num_partitions)
    return out.drop("opens_", f"prev_{ts}", f"next_{ts}")
