"""Merging into a stored table, replaying, compacting and concurrent writers; rows are made up for the test."""

import itertools
import os
import tempfile

import pytest

from quarry.operators.stored_table import StoredTable

SCHEMA = "id long, lsn long, part int, name string"
CHANGES = [(1, 10, 0, "a"), (2, 11, 0, "b"), (1, 12, 1, "c"), (3, 12, 0, None), (2, 9, 0, "old"), (4, 13, 0, "d"), (1, 12, 0, "tie")]
WANT = [(1, 12, 1, "c"), (2, 11, 0, "b"), (3, 12, 0, None), (4, 13, 0, "d")]


def new_table(spark):
    return StoredTable(spark, os.path.join(tempfile.mkdtemp(prefix="stored-"), "t"))


def rows(df):
    return sorted(map(tuple, df.select("id", "lsn", "part", "name").collect()))


def test_merges_in_any_order_and_replays(spark):
    for cut, turned in itertools.product((1, 4), (False, True)):
        table, batches = new_table(spark), [CHANGES[:cut], CHANGES[cut:]]
        for batch in reversed(batches) if turned else batches:
            table.merge(spark.createDataFrame(batch, SCHEMA), "id", ["lsn", "part"], 3)
        version = table.versions()[-1]
        for batch in batches:
            assert table.merge(spark.createDataFrame(batch, SCHEMA), "id", ["lsn", "part"]) == version
        assert rows(table.read()) == WANT


def test_only_changed_buckets_are_written(spark):
    table = new_table(spark)
    table.merge(spark.createDataFrame([(i, 1, 0, "x") for i in range(200)], SCHEMA), "id", ["lsn"], 8)
    before = table.parts()
    table.merge(spark.createDataFrame([(5, 2, 0, "y")], SCHEMA), "id", ["lsn"])
    after = table.parts()
    assert len(before) == 8 and set(after) == set(before)
    assert sum(after[p] != before[p] for p in after) == 1
    assert table.read().count() == 200 and rows(table.read().where("id = 5")) == [(5, 2, 0, "y")]
    assert rows(table.read(1).where("id = 5")) == [(5, 1, 0, "x")]


def test_the_second_of_two_writers_fails(spark):
    table = new_table(spark)
    table.publish({"day=1": "a"}, 0)
    with pytest.raises(Exception, match="exist"):
        table.publish({"day=1": "b"}, 0)
    assert table.parts() == {"day=1": "a"}


def test_stream_of_changes(spark):
    root = tempfile.mkdtemp(prefix="follow-")
    table = StoredTable(spark, os.path.join(root, "t"))
    for k, part in enumerate((CHANGES[:3], CHANGES[3:])):
        spark.createDataFrame(part, SCHEMA).coalesce(1).write.parquet(os.path.join(root, f"in/p{k}"))
        stream = spark.readStream.schema(SCHEMA).parquet(os.path.join(root, "in/*"))
        table.follow(stream, "id", ["lsn", "part"], os.path.join(root, "ckpt")).awaitTermination()
    assert rows(table.read()) == WANT
