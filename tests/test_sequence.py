"""The range-partitioned per-key scans agree with plain per-key windows,
also when one key holds most rows and spans many partitions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quarry.operators import sequence as seq


def _data(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else f"k{i % 11}"
        val = None if rnd.random() < 0.2 else rnd.randint(-5, 50)
        rows.append((key, rnd.randint(0, 400), i, val))
    rows.append((None, 1, 99999, 4))
    return spark.createDataFrame(rows, "k string, t int, id int, v int")


def test_running_aggregates_match_windows(spark):
    df = _data(spark)
    order = [F.col("t"), F.col("id")]
    got = seq.running_aggregates(df, ["k"], order, {"rs": "v"}, count_out="rc", num_partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.count(F.lit(1)).over(w).alias("rc"), F.sum("v").over(w).alias("rs"))
    assert got.select("id", "rc", "rs").exceptAll(want).count() == 0 and got.count() == want.count()


def test_neighbours_match_lag_and_lead(spark):
    df = _data(spark)
    got = seq.neighbours(df, ["k"], [F.col("t"), F.col("id")], ["v", "id"], num_partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.lag("v").over(w).alias("prev_v"), F.lead("v").over(w).alias("next_v"),
                     F.lag("id").over(w).alias("prev_id"), F.lead("id").over(w).alias("next_id"))
    assert got.select("id", "prev_v", "next_v", "prev_id", "next_id").exceptAll(want).count() == 0


def test_carry_forward_matches_last_ignore_nulls(spark):
    df = _data(spark)
    got = seq.carry_forward(df, ["k"], [F.col("t"), F.col("id")], "v", "c", num_partitions=7)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.last("v", ignorenulls=True).over(w).alias("c"))
    assert got.select("id", "c").exceptAll(want).count() == 0


def test_dense_index_is_gap_free(spark):
    from quarry.operators.ordering import zip_with_index
    df = _data(spark)
    idx = zip_with_index(df, [F.col("t"), F.col("id")], num_partitions=5)
    w = Window.orderBy("t", "id")
    want = df.select("id", (F.row_number().over(w) - 1).cast("long").alias("idx"))
    assert idx.select("id", "idx").exceptAll(want).count() == 0


def test_components_of_a_long_chain(spark):
    from quarry.operators.graph import connected_components
    names = [f"p{i:03d}" for i in range(302)]
    vertices = spark.createDataFrame([(n,) for n in names], "id string")
    edges = spark.createDataFrame(list(zip(names[:300], names[1:301])), "src string, dst string")
    got = connected_components(vertices, edges).groupBy("component", "size").count().collect()
    assert sorted(tuple(r) for r in got) == [("p000", 301, 301), ("p301", 1, 1)]
