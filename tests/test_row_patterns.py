"""Row patterns with greedy and reluctant repeats, skip rules and time limits; rows are made up for the test."""

from datetime import datetime, timedelta

import pytest

from quarry.operators.row_patterns import match_rows

T0 = datetime(2026, 3, 1)
PRICES = {"A": [5, 4, 3, 3, 4, 2, 6, 7], "B": [1, 2, 3, 4, 5, 6, None, 7]}


@pytest.fixture(scope="module")
def ticks(spark):
    rows = [(k, T0 + timedelta(seconds=4 * i), p, i) for k, prices in PRICES.items() for i, p in enumerate(prices)]
    return spark.createDataFrame(rows, "k string, t timestamp, price long, i int")


def found(ticks, pattern, define, skip=("past last row", None), within=None, names="SE"):
    ends = {"a": (names[0], "first", "i"), "b": (names[-1], "last", "i")}
    got = match_rows(ticks, ["k"], ["t"], pattern, define, ends, ["price"], skip, within)
    return sorted(map(tuple, got.collect()))


UP = "price > prev_price"


def test_greedy_and_reluctant(ticks):
    assert found(ticks, "S U+ E", {"U": UP, "E": UP}) == [("A", 5, 7), ("B", 0, 5)]
    assert found(ticks, "S U+? E", {"U": UP, "E": UP}) == [("A", 5, 7), ("B", 0, 2), ("B", 3, 5)]
    assert found(ticks, "S U{3} E", {"U": UP, "E": UP}) == [("B", 0, 4)]


def test_skip_rules(ticks):
    define = {"U": UP, "E": UP}
    assert found(ticks, "S U E", define, ("to next row", None)) == [("A", 5, 7), *(("B", i, i + 2) for i in range(4))]
    assert found(ticks, "S U E", define, ("to last", "E")) == [("A", 5, 7), ("B", 0, 2), ("B", 2, 4)]
    assert found(ticks, "S U E", define, ("to first", "U")) == [("A", 5, 7), *(("B", i, i + 2) for i in range(4))]


def test_time_limit_choice_and_missing_rows(ticks):
    assert found(ticks, "S U+ E", {"U": UP, "E": UP}, within=("t", 9_000_000)) == [("A", 5, 7), ("B", 0, 2), ("B", 3, 5)]
    assert found(ticks, "S (D | U) E", {"D": "price < prev_price", "U": "price > prev_price + 3", "E": "price is not null"}) == [
        ("A", 0, 2), ("A", 4, 6)]
    assert found(ticks, "S N? E", {"S": "price = 6", "N": "price is null"}, names="SN") == [("A", 6, None), ("B", 5, 6)]


def test_no_rows(spark, ticks):
    assert found(ticks.limit(0), "S U E", {"U": UP, "E": UP}) == []
