"""Total orders and dense row numbers without a single-partition window.

``zip_with_index`` range-partitions the rows on the sort keys, numbers rows
inside each partition, counts rows per partition (a tiny table of one row
per partition), turns the counts into offsets and adds them back with a
broadcast join.  The broadcast side has exactly one row per partition, so
its size is bounded by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.session import cut_lineage

_LOW_BITS = (1 << 33) - 1


def zip_with_index(df: DataFrame, order: list[Column], out: str = "idx",
                   num_partitions: int | None = None, start: int = 0) -> DataFrame:
    """Add a dense, gap-free ``out`` column following ``order``.

    ``order`` must be a total order (add a unique key as the last column)
    for the numbering to be reproducible.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id())
    tagged = tagged.withColumn("_pid", F.shiftright(F.col("_mid"), 33)) \
                   .withColumn("_local", F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)))
    # Cut lineage so both uses below see the same partitioning.
    tagged = cut_lineage(tagged)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_pid",
        (F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"))
    out_df = tagged.join(F.broadcast(offsets), "_pid")
    return out_df.withColumn(out, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local") + F.lit(start))
                             .cast("long")).drop("_mid", "_pid", "_local", "_off")
