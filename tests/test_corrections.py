"""Inputs that once gave wrong answers or stopped a job; all rows are made up for the test."""

import json
from datetime import UTC, datetime

import pytest

from quarry.plans import builds, changelog, relational
from tests.helpers import table_dir


def test_text_is_no_number(spark):
    props = ['{"k":"5"}', '{"k":7}', '{"k":7.5}', '{"k":null}', "[1]", "broken", None, '{"j":1}']
    base = table_dir(spark, {"events": ([("a", p) for p in props], "event_type string, props string")})
    r, = relational.events_props_parse(spark, base).collect()
    assert (r.n, r.n_k, r.min_k, r.max_k) == (8, 1, 7, 7)


def test_path_without_folders(spark):
    from quarry.functions.text import collection
    paths = spark.createDataFrame([("a.txt",), ("in/books/a.txt",)], "p string")
    assert [r[0] for r in paths.select(collection(paths.p)).collect()] == [None, "books"]


def test_later_change_with_an_earlier_time(spark):
    def change(offset, lsn, second, price):
        row = {"id": 7, "name": f"v{lsn}", "description": "", "weight": 1.0, "price": price}
        return 0, offset, json.dumps({"op": "u", "ts_ms": second * 1000, "source": {"lsn": lsn}, "before": None, "after": row})
    at = lambda second: datetime.fromtimestamp(second, UTC)
    feed = [change(0, 1, 100, 1.0), change(1, 2, 300, 2.0), change(2, 3, 50, 3.0), change(3, 4, 60, 4.0), change(4, 5, 90_000, 5.0)]
    bids = [(1, at(200), "7"), (2, at(55), "7"), (3, at(10), "7"), (4, at(100_000), "7"), (5, at(200), "x"), (6, None, "7")]
    base = table_dir(spark, {"product_changes": (feed, "partition int, offset long, payload string"),
                             "bids": (bids, "bid_id long, bidtime timestamp, item string")})
    got = {r.bid_id: r.version_lsn for r in changelog.bids_price_asof(spark, base).collect()}
    assert got == {1: 4, 2: 3, 3: None, 4: 5, 5: None, 6: None}


def test_readable_lint_reports(spark):
    warning = '<warning level="Error" line="3" file="A" inspection="i" text="a &lt; b"/>'
    bodies = [
        ("xml", f'<?xml version="1.0"?><!-- made --><scapegoat count="1" errors="1" warns="0" infos="0">{warning}</scapegoat>', None),
        ("xml", f'<scapegoat count="many" errors="1" warns="0" infos="0">{warning}</scapegoat>', None),
        ("xml", f"<scapegoat>{warning}</scapegoat><more/>", "malformed_xml"),
        ("xml", "<scapegoat><warning", "malformed_xml"), ("xml", "", "malformed_xml"), ("xml", "<other/>", "wrong_root"),
        ("xml", None, "null_body"),
        ("json", '[{"severity":"major","location":{"path":"B","lines":{"begin":"12"}}}]', None), ("json", "[1", "malformed_json")]
    rows = [(i, i, "t", f, b) for i, (f, b, _) in enumerate(bodies)]
    base = table_dir(spark, {"lint_reports": (rows, "report_id long, run_id long, tool string, format string, body string")})
    bad = {r.report_id: r.reason for r in builds.lint_quarantine(spark, base).collect()}
    assert bad == {i: why for i, (_, _, why) in enumerate(bodies) if why}
    found = {r.report_id: (r.level, r.file, r.line, r.text) for r in builds.lint_findings(spark, base).collect()}
    assert found == {0: ("error", "A", 3, "a < b"), 1: ("error", "A", 3, "a < b"), 7: ("error", "B", 12, None)}
    total, = builds.lint_summary(spark, base).collect()
    assert (total.reports, total.unreadable, total.findings, total.stale_headers) == (9, 6, 3, 1)
