"""Token rules on the edge-case lines, and the word-count laws."""

import pytest
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.operators import wordcount as wc

# (line, one space, ASCII whitespace, lower + whitespace, lower + word characters)
EDGE_LINES = [
    ("", [""], [""], [""], []),
    ("  ", [], [], [], []),
    ("a b ", ["a", "b"], ["a", "b"], ["a", "b"], ["a", "b"]),
    (" a  b", ["", "a", "", "b"], ["", "a", "b"], ["", "a", "b"], ["a", "b"]),
    ("a\tb", ["a\tb"], ["a", "b"], ["a", "b"], ["a", "b"]),
    ("It's A_b, a!", ["It's", "A_b,", "a!"], ["It's", "A_b,", "a!"], ["it's", "a_b,", "a!"], ["it", "s", "a_b", "a"]),
    ("Été x", ["Été", "x"], ["Été", "x"], ["été", "x"], ["t", "x"]),
    ("a\x0bb", ["a\x0bb"], ["a", "b"], ["a", "b"], ["a", "b"]),
    ("a\xa0b", ["a\xa0b"], ["a\xa0b"], ["a\xa0b"], ["a", "b"]),
    ("﻿Head İstanbul", ["﻿Head", "İstanbul"], ["﻿Head", "İstanbul"],
     ["﻿head", "i̇stanbul"], ["head", "i", "stanbul"]),
    ("x \f\r", ["x", "\f\r"], ["x"], ["x"], ["x"]),
]
PROFILES = ["space", "whitespace", "lower_whitespace", "nonword"]


@pytest.mark.parametrize("i", range(len(EDGE_LINES)))
def test_edge_lines(spark, i):
    line = EDGE_LINES[i][0]
    df = spark.createDataFrame([(line,)], "value string")
    got = df.select(*[tokens(F.col("value"), p).alias(p) for p in PROFILES]).first()
    for k, p in enumerate(PROFILES):
        assert list(got[p]) == EDGE_LINES[i][k + 1], (p, line)


def _lines(spark, texts):
    return spark.createDataFrame([(t,) for t in texts], "value string")


def test_manual_word_count(spark):
    df = _lines(spark, ["Hello World Bye World", "Hello Hadoop Goodbye Hadoop"])
    got = dict(wc.word_count(df, "whitespace").collect())
    assert got == {"Bye": 1, "Goodbye": 1, "Hadoop": 2, "Hello": 2, "World": 2}


def test_final_and_rolling_counts_of_two_batches(spark):
    df = _lines(spark, ["a b a", "b a"])
    assert dict(wc.word_count(df, "whitespace").collect()) == {"a": 3, "b": 2}
    rolling = sorted(tuple(r) for r in wc.rolling_counts(df, "whitespace").collect())
    assert rolling == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2)]


def test_rolling_expansion_in_chunks(spark):
    counts = spark.createDataFrame([("hot", 10_005), ("cold", 1)], "value string, count long")
    out = wc.expand_running_counts(counts, chunk=1000)
    got = {r[0]: (r[1], r[2], r[3]) for r in out.groupBy("value").agg(
        F.count(F.lit(1)), F.min("count"), F.max("count")).collect()}
    assert got == {"hot": (10_005, 1, 10_005), "cold": (1, 1, 1)}
    assert out.distinct().count() == 10_006


def test_laws_hold_for_every_profile(spark, sf0001):
    from quarry.sources.tables import read_table
    lines = read_table(spark, sf0001, "text_lines").select("value")
    for p in PROFILES:
        counts = wc.word_count(lines, p)
        total = lines.select(F.sum(F.size(tokens(F.col("value"), p)))).first()[0]
        assert counts.agg(F.sum("count")).first()[0] == total
        assert counts.where("count < 1").count() == 0
        assert counts.groupBy("value").count().where("count > 1").count() == 0
        # independent of input partitioning
        again = wc.word_count(lines.repartition(7), p)
        assert counts.exceptAll(again).count() == 0
        # the last rolling value of a word is its final count
        roll = wc.rolling_counts(lines, p).groupBy("value").agg(F.max("count").alias("count"))
        assert roll.exceptAll(counts).count() == 0


def test_validate_compare_agreement(spark, sf0001):
    from quarry.plans import wordcount as plans
    assert all(r["ok"] for r in plans.wordcount_validate(spark, sf0001).collect())
    cmp = plans.wordcount_compare(spark, sf0001)
    assert set(r[0] for r in cmp.select("status").distinct().collect()) <= {"equal", "changed", "missing", "extra"}
    agree = plans.wordcount_profile_agreement(spark, sf0001).collect()
    assert len(agree) == 6
    for r in agree:
        assert 0 <= r["jaccard"] <= 1 and r["shared"] <= min(r["words_a"], r["words_b"])


def test_long_separator_runs_stay_linear(spark):
    # Runs of thousands of blanks inside and at the end of a line.
    line = "a" + " \t" * 5000 + "b" + " " * 5000
    df = spark.createDataFrame([(line,)], "value string")
    got = df.select(tokens(F.col("value"), "whitespace").alias("w"), tokens(F.col("value"), "space").alias("s")).first()
    assert list(got["w"]) == ["a", "b"]
    assert len(got["s"]) == 1 + 5000 and got["s"][-1] == "\tb"
