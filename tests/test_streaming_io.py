"""Streaming jobs fed in several batches of invented files, stopped and
restarted from their checkpoints; sinks and exports read back."""

import os
import tempfile
import time
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from quarry.operators import sinks
from quarry.plans import io_jobs
from quarry.session import setting
from quarry.streaming import bids as sb
from quarry.streaming import closing_windows
from quarry.streaming import wordcount as sw

UTC = timezone.utc


def _offer(path, name, lines, t):
    with open(os.path.join(path, name), "w", encoding="utf-8") as f:
        f.write("\n".join(lines) + "\n")
    os.utime(os.path.join(path, name), (t, t))


def test_snapshot_stream_restarts_without_recounting(spark):
    root = tempfile.mkdtemp(prefix="quarry-stream-")
    inp, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    os.makedirs(inp)
    now = time.time()
    _offer(inp, "1.txt", ["a b a"], now - 10)
    sw.snapshot_word_count(sw.stream_scan_text(spark, inp), out, ckpt).awaitTermination()
    assert dict(sw.latest_snapshot(spark, out).collect()) == {"a": 2, "b": 1}
    _offer(inp, "2.txt", ["b a", ""], now - 5)
    sw.snapshot_word_count(sw.stream_scan_text(spark, inp), out, ckpt).awaitTermination()
    assert dict(sw.latest_snapshot(spark, out).collect()) == {"a": 3, "b": 2, "": 1}
    # the same checkpoint again: nothing new, nothing counted twice
    sw.snapshot_word_count(sw.stream_scan_text(spark, inp), out, ckpt).awaitTermination()
    assert dict(sw.latest_snapshot(spark, out).collect()) == {"a": 3, "b": 2, "": 1}
    assert dict(sw.read_count_state(spark, ckpt).collect()) == {"a": 3, "b": 2, "": 1}
    assert not [n for n in os.listdir(out) if n.startswith("_tmp")]


def test_large_snapshot_is_written_by_many_tasks(spark, tmp_path):
    (tmp_path / "in").mkdir()
    _offer(str(tmp_path / "in"), "1.txt", [f"word{i}" for i in range(4000)], time.time() - 10)
    out = str(tmp_path / "out")
    with setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes", "4k"), \
            setting(spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k"):
        sw.snapshot_word_count(sw.stream_scan_text(spark, str(tmp_path / "in")), out, str(tmp_path / "ckpt")).awaitTermination()
    found = sw.latest_snapshot(spark, out)
    assert len(found.inputFiles()) > 1
    assert found.count() == found.where("count = 1").distinct().count() == 4000


def test_tuple_updates_keep_every_word(spark, tmp_path):
    """Words may hold commas, brackets and the next-line character."""
    words = ["a,1", "(b)", "c\u0085d", ")"]
    (tmp_path / "in").mkdir()
    _offer(str(tmp_path / "in"), "1.txt", [" ".join(words + words[:1])], time.time() - 10)
    out = str(tmp_path / "out")
    sw.rolling_word_count(sw.stream_scan_text(spark, str(tmp_path / "in")), out, str(tmp_path / "counts"), str(tmp_path / "ckpt"),
                          "whitespace", tuples=True).awaitTermination()
    assert sorted(map(tuple, sw.read_tuple_updates(spark, out).collect())) == sorted([(w, 1) for w in words] + [("a,1", 2)])


def test_blocked_words_follow_rule_changes(spark):
    root = tempfile.mkdtemp(prefix="quarry-block-")
    inp, state, ckpt, rules = (os.path.join(root, x) for x in ("in", "state", "ckpt", "rules"))
    schema = "rule_id long, kind string, pattern string, case_sensitive boolean, active_from timestamp, " \
             "active_to timestamp"
    t0 = datetime(2026, 3, 1, tzinfo=UTC)
    spark.createDataFrame([(1, "block", " Foo", None, t0, t0 + timedelta(days=1))], schema).write.parquet(rules)
    lines = "file_path string, line_no long, value string, modified_at timestamp"
    spark.createDataFrame([("f1", 1, "foo bar foo", t0 + timedelta(hours=1))], lines).write.parquet(inp + "/a")
    spark.createDataFrame([("f2", 1, "foo bar", t0 + timedelta(days=2))], lines).write.parquet(inp + "/b")
    src = sw.stream_lines(spark, inp + "/*")
    sw.blocked_word_count(src, rules, state, ckpt).awaitTermination()
    assert dict(sw.latest_counts(spark, state).collect()) == {"bar": 2, "foo": 1}


def test_dedup_and_file_sink_restart(spark):
    root = tempfile.mkdtemp(prefix="quarry-bids-")
    inp, out, ckpt, dout, dckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt", "dout", "dckpt"))
    t0 = datetime(2026, 3, 1, 23, 50, tzinfo=UTC)
    rows = [(i, t0 + timedelta(minutes=5 * i), None, "1", "S-1", t0 + timedelta(minutes=5 * i + 1)) for i in range(6)]
    batch1 = spark.createDataFrame(rows[:3] + rows[:1], sb.BIDS_SCHEMA)
    batch2 = spark.createDataFrame(rows[3:] + rows[2:3], sb.BIDS_SCHEMA)
    batch1.coalesce(1).write.parquet(inp + "/p1")
    sb.start_file_sink(sb.stream_bids(spark, inp + "/*"), out, ckpt).awaitTermination()
    sb.start_dedup_sink(sb.stream_bids(spark, inp + "/*"), dout, dckpt).awaitTermination()
    batch2.coalesce(1).write.parquet(inp + "/p2")
    sb.start_file_sink(sb.stream_bids(spark, inp + "/*"), out, ckpt).awaitTermination()
    sb.start_dedup_sink(sb.stream_bids(spark, inp + "/*"), dout, dckpt).awaitTermination()
    back = spark.read.parquet(out)
    assert back.count() == 8
    assert sorted(r[0] for r in back.select("day").distinct().collect()) == [
        datetime(2026, 3, 1).date(), datetime(2026, 3, 2).date()]
    assert sorted(r[0] for r in spark.read.parquet(dout).select("bid_id").collect()) == list(range(6))


def test_csv_and_text_sinks_round_trip(spark):
    root = tempfile.mkdtemp(prefix="quarry-sinks-")
    counts = spark.createDataFrame([("", 2), ("\ta ", 1), ('q"x,y', 3)], "value string, count long")
    sinks.sink_csv_single(counts, root + "/single")
    parts = [f for f in os.listdir(root + "/single") if f.startswith("part-")]
    assert len(parts) == 1
    text = open(os.path.join(root, "single", parts[0]), encoding="utf-8").read()
    assert text.startswith("value,count\n") and '"",2' in text
    back = sinks.read_csv_counts(spark, root + "/single", header=True)
    assert sorted(back.collect()) == sorted(counts.collect())
    sinks.sink_csv_parts(counts, root + "/parts")
    assert sorted(sinks.read_csv_counts(spark, root + "/parts", header=False).collect()) == sorted(counts.collect())
    sinks.sink_delimited(counts.where("count = 1"), root + "/delim")
    assert spark.read.text(root + "/delim").first()[0] == "\ta  1"
    sinks.sink_tuple_text(counts.where("count = 3"), root + "/tuple")
    assert spark.read.text(root + "/tuple").first()[0] == '(q"x,y,3)'
    with pytest.raises(Exception):
        sinks.sink_csv_parts(counts, root + "/parts")


def test_exports_and_partitioned_table(spark, sf0001):
    assert all(r["same"] for r in io_jobs.runs_export_formats(spark, sf0001).collect())
    t = io_jobs.runs_partitioned_table(spark, sf0001)
    runs = spark.read.parquet(sf0001 + "/runs.parquet")
    assert t.count() == runs.count() and t.drop("start_day").exceptAll(runs).count() == 0


def test_rolling_stream_emits_every_update_once(spark):
    root = tempfile.mkdtemp(prefix="quarry-roll-")
    inp, out, state, ckpt = (os.path.join(root, x) for x in ("in", "out", "state", "ckpt"))
    os.makedirs(inp)
    now = time.time()
    _offer(inp, "1.txt", ["A b a"], now - 10)
    sw.rolling_word_count(sw.stream_scan_text(spark, inp), out, state, ckpt).awaitTermination()
    first = sorted(tuple(r) for r in sw.read_updates(spark, out).collect())
    assert first == [("a", 1), ("a", 2), ("b", 1)]
    _offer(inp, "2.txt", ["b a"], now - 5)
    sw.rolling_word_count(sw.stream_scan_text(spark, inp), out, state, ckpt).awaitTermination()
    sw.rolling_word_count(sw.stream_scan_text(spark, inp), out, state, ckpt).awaitTermination()
    allu = sorted(tuple(r) for r in sw.read_updates(spark, out).collect())
    assert allu == [("a", 1), ("a", 2), ("a", 3), ("b", 1), ("b", 2)]
    assert dict(sw.latest_counts(spark, state).collect()) == {"a": 3, "b": 2}


def test_updates_are_read_from_the_merged_counts(spark, tmp_path):
    """The counts of a batch are merged once, and its updates need no join with the counts before."""
    state, seen = str(tmp_path / "counts"), []

    def emit(counts, batch_id):
        plan = counts._jdf.queryExecution().optimizedPlan().toString()
        seen.append((batch_id, {r.value: (r["count"], r.added) for r in counts.collect()}, "Join" in plan or "Aggregate" in plan))

    words = lambda batch: batch.select(F.explode(F.split("value", " ")).alias("value"))
    merge = sw._merge_counts(state, lambda batch: words(batch).groupBy("value").count(), emit)
    merge(spark.createDataFrame([("a b a",), (None,), ("",)], "value string"), 0)
    merge(spark.createDataFrame([("b c",), ("b c",)], "value string"), 1)
    merge(spark.createDataFrame([("b c",)], "value string"), 1)  # a batch that is offered again
    assert seen == [(0, {"a": (2, 2), "b": (1, 1), "": (1, 1)}, False),
                    (1, {"a": (2, 0), "b": (3, 2), "c": (2, 2), "": (1, 0)}, False)]
    assert dict(sw.latest_counts(spark, state).collect()) == {"a": 2, "b": 3, "c": 2, "": 1}


def test_watermark_stream_matches_arrival_batches(spark):
    from quarry.plans import arrivals
    from tests.helpers import table_dir
    root = tempfile.mkdtemp(prefix="quarry-wm-")
    inp, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    t0 = datetime(2026, 3, 2, 10, 0, tzinfo=UTC)
    from decimal import Decimal
    # invented bids in three arrival hours; the third hour brings one bid
    # 50 minutes behind the watermark (dropped) and one 20 minutes behind (kept)
    hours = [
        [(1, t0 + timedelta(minutes=1), "1.00"), (2, t0 + timedelta(minutes=12), "2.00"),
         (3, t0 + timedelta(minutes=55), "3.00")],
        [(4, t0 + timedelta(minutes=70), "4.00"), (5, t0 + timedelta(minutes=90), "5.00")],
        [(6, t0 + timedelta(minutes=9), "6.00"), (7, t0 + timedelta(minutes=71), "7.00"),
         (8, t0 + timedelta(minutes=125), "8.00")],
    ]
    all_rows = []
    now = time.time()
    for h, batch in enumerate(hours):
        arrived = t0 + timedelta(hours=h + 1, minutes=30)
        rows = [(i, bt, Decimal(p), "1", "S-1", arrived) for i, bt, p in batch]
        all_rows += rows
        d = os.path.join(inp, f"h{h}")
        spark.createDataFrame(rows, sb.BIDS_SCHEMA).coalesce(1).write.parquet(d)
        for f in os.listdir(d):
            os.utime(os.path.join(d, f), (now - 100 + h, now - 100 + h))
    stream = lambda: closing_windows.start_window_totals(sb.stream_bids(spark, inp + "/*", 2), out, ckpt, 60, drop_all_behind=True)
    stream().awaitTermination()
    stream().awaitTermination()
    got = sorted((r["window_start"], r["n_bids"], r["sum_price"]) for r in closing_windows.window_totals(spark, out).collect())
    base = table_dir(spark, {"bids": (all_rows, sb.BIDS_SCHEMA)})
    want = sorted((r["window_start"], r["n_bids"], r["sum_price"])
                  for r in arrivals.bids_watermark_agg(spark, base).collect())
    assert got == want
    # bid 6 (10:09) came after the watermark had reached 11:00 and is dropped
    first = [w for w in want if w[0] == t0.replace(tzinfo=None)]
    assert first and first[0][1] == 1


def test_keyed_state_stream_matches_batch_semantics(spark):
    from decimal import Decimal

    from quarry.plans import arrivals
    from quarry.streaming import keyed_state as ks
    from tests.helpers import table_dir
    root = tempfile.mkdtemp(prefix="quarry-state-")
    inp, ckpt = os.path.join(root, "in"), os.path.join(root, "ckpt")
    t0 = datetime(2026, 3, 3, 8, 0, tzinfo=UTC)
    # invented bids of two suppliers, offered in event-time order in three files, one of them twice
    mins = {"S-1": [0, 20, 50, 200, 230, 400], " s-2": [5, 70, 140, 141, 300]}
    rows = []
    i = 0
    for s, ms in mins.items():
        for m in ms:
            i += 1
            rows.append((i, t0 + timedelta(minutes=m), Decimal("1.00"), "1", s, t0 + timedelta(minutes=m, seconds=1)))
    rows.sort(key=lambda r: r[1])
    now = time.time()
    for k, part in enumerate([rows[:4], rows[4:8], rows[8:] + rows[7:8]]):
        d = os.path.join(inp, f"p{k}")
        spark.createDataFrame(part, sb.BIDS_SCHEMA).coalesce(1).write.parquet(d)
        for f in os.listdir(d):
            os.utime(os.path.join(d, f), (now - 100 + k, now - 100 + k))
    act = ks.supplier_activity(sb.stream_bids(spark, inp + "/*"))
    q = (act.writeStream.outputMode("append").format("memory").queryName("activity")
         .option("checkpointLocation", ckpt).trigger(availableNow=True).start())
    q.awaitTermination()
    got = spark.table("activity")
    base = table_dir(spark, {"bids": (rows, sb.BIDS_SCHEMA)})
    assert sorted(ks.as_counts(got).collect()) == sorted(arrivals.supplier_state_ttl(spark, base).collect())
    assert sorted(tuple(r) for r in ks.as_periods(got).collect()) == \
        sorted(tuple(r) for r in arrivals.supplier_inactivity(spark, base).collect())


def test_stream_stream_outer_join_matches_batch_join(spark):
    from quarry.plans import arrivals
    from quarry.streaming import joins
    from tests.helpers import table_dir
    root = tempfile.mkdtemp(prefix="quarry-join-")
    t0 = datetime(2026, 3, 4, 9, 0, tzinfo=UTC)

    def run(i, m):
        return (i, "spark", "m", "wordcount", 1, t0 + timedelta(minutes=m), None, True, False, None, None, "u", "in",
                None)
    # invented runs and console lines: run 3 has no line within its hour, run 2 a repeated line
    runs = [run(1, 0), run(2, 10), run(3, 30), run(4, 200)]
    logs = [(1, 1, t0 + timedelta(minutes=1), "stdout", "x"), (1, 2, t0 + timedelta(minutes=59), "stdout", "y"),
            (2, 1, t0 + timedelta(minutes=15), "stderr", "z"), (2, 1, t0 + timedelta(minutes=15), "stderr", "z"),
            (3, 1, t0 + timedelta(minutes=95), "stdout", "late"), (4, 1, t0 + timedelta(minutes=205), "stdout", "w")]
    closing_run = [run(99, 60 * 24 * 3)]
    closing_log = [(99, 1, t0 + timedelta(days=3, minutes=1), "stdout", "end")]
    now = time.time()
    for name, parts, schema in (("runs", [runs[:2], runs[2:], closing_run], joins.RUNS_SCHEMA),
                                ("logs", [logs[:3], logs[3:], closing_log], joins.LOGS_SCHEMA)):
        for k, part in enumerate(parts):
            d = os.path.join(root, name, f"p{k}")
            spark.createDataFrame(part, schema).coalesce(1).write.parquet(d)
            for f in os.listdir(d):
                os.utime(os.path.join(d, f), (now - 100 + k, now - 100 + k))
    j = joins.runs_with_log_lines(joins.stream_table(spark, os.path.join(root, "runs", "*"), joins.RUNS_SCHEMA),
                                  joins.stream_table(spark, os.path.join(root, "logs", "*"), joins.LOGS_SCHEMA))
    q = (j.writeStream.outputMode("append").format("memory").queryName("run_logs")
         .option("checkpointLocation", os.path.join(root, "ckpt")).trigger(availableNow=True).start())
    q.awaitTermination()
    got = sorted(tuple(r) for r in spark.table("run_logs").where("run_id <> 99").collect())
    base = table_dir(spark, {"runs": (runs, joins.RUNS_SCHEMA), "build_logs": (logs, joins.LOGS_SCHEMA)})
    want = sorted(tuple(r) for r in arrivals.run_log_stream_join(spark, base).collect())
    assert got == want
    assert (3, None, "spark", None, None) in got


def test_late_router_matches_batch_routing(spark):
    from decimal import Decimal

    from quarry.plans import arrivals
    from quarry.streaming import routing
    from tests.helpers import table_dir
    root = tempfile.mkdtemp(prefix="quarry-route-")
    inp, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    t0 = datetime(2026, 3, 5, 12, 0, tzinfo=UTC)
    # invented bids in three arrival hours; hour 3 brings one bid late but
    # within the allowed hour, one far too late, and one without a price
    hours = [[(1, 5, "2.00"), (2, 50, "3.00")],
             [(3, 95, "4.00"), (4, 40, "5.00"), (5, 130, None)],
             [(6, 100, "6.00"), (7, 2, "7.00"), (8, 150, "8.00"), (9, 150, "8.00")]]
    rows = []
    now = time.time()
    for h, part in enumerate(hours):
        arrived = t0 + timedelta(hours=h + 2, minutes=30)
        prows = [(i, t0 + timedelta(minutes=m), None if p is None else Decimal(p), "1", "S-1", arrived)
                 for i, m, p in part]
        if h == 2:
            prows.append(prows[0])  # a redelivery
        rows += prows
        d = os.path.join(inp, f"h{h}")
        spark.createDataFrame(prows, sb.BIDS_SCHEMA).coalesce(1).write.parquet(d)
        for f in os.listdir(d):
            os.utime(os.path.join(d, f), (now - 100 + h, now - 100 + h))
    routing.start_late_router(sb.stream_bids(spark, inp + "/*"), out, ckpt).awaitTermination()
    got = {}
    for name in routing.OUTPUTS:
        for r in routing.read_output(spark, out, name).collect():
            got[r["bid_id"]] = r["status"]
    base = table_dir(spark, {"bids": (rows, sb.BIDS_SCHEMA)})
    want = {r["bid_id"]: r["status"] for r in arrivals.bids_route_late(spark, base).collect()}
    assert got == want
    assert {"too_late", "late_accepted", "invalid", "on_time"} <= set(want.values())
    acc = routing.accepted_window_totals(spark, out).count()
    assert acc >= 1


def test_windows_close_once(spark):
    from decimal import Decimal
    root = tempfile.mkdtemp(prefix="quarry-close-")
    inp, out, ckpt = (os.path.join(root, x) for x in ("in", "out", "ckpt"))
    t0 = datetime(2026, 3, 2, tzinfo=UTC)
    at = lambda m: t0 + timedelta(minutes=m)
    # invented bids in four arrival periods: (id, minute of the bid, price)
    periods = [[(1, 1, 1), (2, 12, 2), (2, 12, 2), (3, 35, None)],  # watermark 00:05: closes nothing
               [(4, 3, 4), (5, 45, 5), (1, 1, 1)],                  # 4 still counts; watermark 00:15 closes 00:00
               [(6, 9, 6), (7, 11, 7), (8, 61, 8)],                 # 6 comes too late; watermark 00:31 closes 00:10
               [(9, 62, 9)]]
    now = time.time()

    def offer(numbers):
        for n in numbers:
            rows = [(i, at(m), p and Decimal(p), "1", "S-1", at(360 * n + 5)) for i, m, p in periods[n]]
            d = os.path.join(inp, f"p{n}")
            spark.createDataFrame(rows, sb.BIDS_SCHEMA).coalesce(1).write.parquet(d)
            for f in os.listdir(d):
                os.utime(os.path.join(d, f), (now - 100 + n, now - 100 + n))

    run = lambda files: closing_windows.start_window_totals(sb.stream_bids(spark, inp + "/*", files), out, ckpt).awaitTermination()
    offer([0, 1, 2])
    run(2)
    offer([3])
    run(2)
    naive = lambda m: None if m is None else at(m).replace(tzinfo=None)
    got = {tuple(r) for r in closing_windows.window_totals(spark, out).collect()}
    assert got == {(naive(a), naive(a + 10), n, total and Decimal(total), naive(by)) for a, n, total, by in [
        (0, 2, 5, 360), (10, 2, 9, 720), (30, 1, None, None), (40, 1, 5, None), (60, 2, 17, None)]}


def test_dedup_state_has_no_more_parts_than_the_cores_need(spark, tmp_path):
    """Made-up bids; a session set up for large shuffles."""
    at = "timestamp_seconds(1772323200 + id * 60)"
    spark.range(100).selectExpr("id % 60 bid_id", f"{at} bidtime", "cast(1 as decimal(10,2)) price", "'x' item", "'s' supplier_id",
                                f"{at} arrived_at").coalesce(1).write.parquet(str(tmp_path / "in"))
    out, checkpoint = str(tmp_path / "out"), tmp_path / "checkpoint"
    with setting(spark, "spark.sql.shuffle.partitions", "40"):
        sb.start_dedup_sink(sb.stream_bids(spark, str(tmp_path / "in")), out, str(checkpoint)).awaitTermination()
        assert spark.conf.get("spark.sql.shuffle.partitions") == "40"
    assert spark.read.parquet(out).count() == 60
    assert len([p for p in (checkpoint / "state" / "0").iterdir() if p.name.isdigit()]) == 2 * spark.sparkContext.defaultParallelism
