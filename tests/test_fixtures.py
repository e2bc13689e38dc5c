"""Worked examples: time windows, set operations, row patterns, changelogs,
skip patterns.  Bids, ticks and product prices are worked examples from public
stream-processing manuals; the other rows are made up for the tests."""

from datetime import datetime, timedelta, timezone
from decimal import Decimal

from pyspark.sql import functions as F

from quarry.plans import bids, changelog, relational, ticks
from tests.helpers import rows, table_dir

UTC = timezone.utc
BIDS = "bid_id long, bidtime timestamp, price decimal(10,2), item string, supplier_id string, arrived_at timestamp"


def _bid_table(spark):
    day = datetime(2020, 4, 15, 8, 0, tzinfo=UTC)
    prices = [(5, 4), (7, 2), (9, 5), (11, 3), (13, 1), (17, 6)]
    data = [(i, day + timedelta(minutes=m), Decimal(p), "1", "s-1 ", day + timedelta(minutes=m, seconds=5))
            for i, (m, p) in enumerate(prices)]
    data.append(data[0])  # a redelivered bid
    return table_dir(spark, {"bids": (data, BIDS)})


def _sums(df, key):
    return {r[key].strftime("%H:%M"): int(r["sum_price"]) for r in df.collect()}


def test_window_examples(spark):
    d = _bid_table(spark)
    assert _sums(bids.bids_tumble(spark, d), "window_start") == {"08:00": 11, "08:10": 10}
    assert _sums(bids.bids_hop(spark, d), "window_start") == {"08:00": 11, "08:05": 15, "08:10": 10,
                                                               "08:15": 6}
    assert _sums(bids.bids_cumulate(spark, d), "window_end") == {
        "08:06": 4, "08:08": 6, "08:10": 11, "08:12": 3, "08:14": 4, "08:16": 4, "08:18": 10, "08:20": 10}


def test_supplier_jobs_on_example(spark):
    d = _bid_table(spark)
    rt = bids.supplier_running_total(spark, d).orderBy("running_count").collect()
    assert [int(r["running_sum"]) for r in rt] == [4, 6, 11, 14, 15, 21]
    assert {r["supplier_id"] for r in rt} == {"S-1"}
    s = bids.supplier_sessions(spark, d).collect()
    assert len(s) == 1 and s[0]["n_bids"] == 6
    assert bids.supplier_price_median(spark, d).first()["median_price"] == 3.5


def test_set_operation_example(spark):
    nation = ([(i, n, 0) for i, n in enumerate("abcde")], "n_nationkey int, n_name string, n_regionkey int")
    cust = ([(k, "c", "abcde".index(x), 0.0, "m") for k, x in enumerate("cabbc")],
            "c_custkey long, c_name string, c_nationkey int, c_acctbal double, c_mktsegment string")
    supp = ([(k, "s", "abcde".index(x), 0.0) for k, x in enumerate("deabb")],
            "s_suppkey long, s_name string, s_nationkey int, s_acctbal double")
    d = table_dir(spark, {"nation": nation, "customer": cust, "supplier": supp})
    out = relational.nation_set_ops(spark, d)

    def op(name):
        return sorted((r["n_name"], r["n"]) for r in out.where(F.col("op") == name).collect())
    assert op("union") == [(x, 1) for x in "abcde"]
    assert op("intersect") == [("a", 1), ("b", 1)]
    assert op("intersect_all") == [("a", 1), ("b", 2)]
    assert op("except") == [("c", 1)]
    assert op("except_all") == [("c", 2)]


def test_row_pattern_example(spark):
    t0 = datetime(2020, 1, 1, 10, 0, tzinfo=UTC)
    prices = [12, 17, 19, 21, 25, 18, 15, 14, 24, 25, 19]
    data = [("ACME", t0 + timedelta(seconds=i), p, 1) for i, p in enumerate(prices)]
    d = table_dir(spark, {"ticks": (data, "symbol string, rowtime timestamp, price long, tax long")})
    v = ticks.ticks_v_shape(spark, d).collect()
    assert [(r["start_ts"].second, r["bottom_ts"].second, r["end_ts"].second) for r in v] == [(4, 7, 8)]
    rise = ticks.ticks_rise_sequence(spark, d).orderBy("start_ts").collect()
    assert [(r["start_price"], r["end_price"]) for r in rise] == [(12, 19), (14, 25)]


def test_changelog_example(spark):
    def env(op, before, after, t, lsn):
        import json
        return json.dumps({"before": before, "after": after, "op": op, "ts_ms": t, "source": {"lsn": lsn}})
    h = 3600 * 1000
    p1 = {"id": 1, "name": "p_001", "description": "", "weight": 1.0}
    p2 = {"id": 2, "name": "p_002", "description": "", "weight": 1.0}
    feed = [
        (0, 0, "1", env("c", None, {**p1, "price": 11.11}, 60 * 1000, 1)),
        (0, 1, "2", env("c", None, {**p2, "price": 23.11}, 120 * 1000, 2)),
        (0, 2, "1", env("u", None, {**p1, "price": 12.99}, 12 * h, 3)),
        (0, 3, "2", env("u", None, {**p2, "price": 19.99}, 12 * h, 4)),
        (0, 4, "1", env("d", {"id": 1}, None, 18 * h, 5)),
        (0, 5, "1", None),
        (0, 5, "1", None),
        (0, 6, "9", '{"before": {"id": 1'),
    ]
    schema = "partition int, offset long, key string, payload string"
    data = [(p, o, k, v) for p, o, k, v in feed]
    df = spark.createDataFrame(data, schema).withColumn("ingested_at", F.current_timestamp())
    d = table_dir(spark, {"product_changes": df})
    vers = changelog.cdc_retract_emit(spark, d)
    assert rows(vers, "id", "kind") == [(1, "+I"), (1, "+U"), (1, "-D"), (1, "-U"), (2, "+I"), (2, "+U"), (2, "-U")]
    cur = changelog.products_upsert(spark, d).collect()
    assert [(r["id"], float(r["price"])) for r in cur] == [(2, 19.99)]
    v = changelog.cl.versions(changelog.changes(spark, d))

    def at(hour):
        return sorted(float(r["price"]) for r in changelog.cl.snapshot_at(
            v, datetime(1970, 1, 1, hour, tzinfo=UTC).strftime("%Y-%m-%d %H:%M:%S")).collect())
    assert at(10) == [11.11, 23.11]
    assert at(13) == [12.99, 19.99]
    assert changelog.cdc_quarantine(spark, d).count() == 1
