"""Merged layouts, file inventories and line differences; files and logs are made up for the test."""

import hashlib
import os
import random
import tempfile
from datetime import datetime, timedelta

from quarry.operators.line_diff import diff_lines
from quarry.plans import builds
from tests.helpers import table_dir


def longest_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(row[j], before[j + 1])
    return row[-1]


def test_diffs_keep_as_many_lines_as_possible():
    rng = random.Random(6)
    for _ in range(300):
        old, new = ([rng.choice("abcd") for _ in range(rng.randint(0, 12))] for _ in "xy")
        diff = diff_lines(old, new)
        assert [x[1:] for x in diff if x[0] != "+"] == old and [x[1:] for x in diff if x[0] != "-"] == new
        assert sum(x[0] == " " for x in diff) == longest_common(old, new)


def test_logs_of_successive_tries(spark):
    t0 = datetime(2026, 3, 1)
    runs = [(i, " Spark" if i == 2 else "spark", "m", "t", "u" if i < 5 else "w", t0 + timedelta(hours=h)) for i, h in
            [(1, 3), (2, 1), (3, 2), (4, 5), (5, 1)]]
    error = "[error] A.scala:{}:1: {}".format
    logs = [(2, 1, error(1, "x")), (2, 2, "\x1b[31m[info]\x1b[0m go\r"), (2, 2, "\x1b[31m[info]\x1b[0m go\r"), (1, 1, "[info] go"),
            (1, 2, error(9, "x")), (1, 3, error(2, "y")), (4, 7, "[info] go"), (5, 1, "alone")]
    base = table_dir(spark, {"runs": (runs, "run_id long, framework string, model string, task string, submitted_by string, started_at timestamp"),
                             "build_logs": (logs, "run_id long, seq int, line string")})
    got = {r.run_id: tuple(r)[1:] for r in builds.run_log_diff(spark, base).collect()}
    assert got == {1: (2, 1, 1, 2, ["-" + error(1, "x"), " [info] go", "+" + error(9, "x"), "+" + error(2, "y")]),
                   4: (1, 1, 2, 0, [" [info] go", "-" + error(9, "x"), "-" + error(2, "y")])}
    changes = {tuple(r) for r in builds.run_repair_changes(spark, base).collect()}
    assert changes == {(1, 2, "x", "kept"), (1, 2, "y", "new"), (4, 1, "x", "fixed"), (4, 1, "y", "fixed")}
