"""Line-by-line differences between two versions of a text, for many texts at once."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ship_package


def diff_lines(old: list[str], new: list[str]) -> list[str]:
    """All lines of both texts with a space, ``-`` or ``+`` in front; as many as possible are kept.

    The length of the longest common subsequence of ``old[:i]`` and ``new[:j]`` is the number
    of zeros among the lowest ``j`` bits of ``rows[i]``."""
    start = 0
    while start < min(len(old), len(new)) and old[start] == new[start]:
        start += 1
    a, b = old[start:], new[start:]
    places: dict[str, int] = {}
    for j, line in enumerate(b):
        places[line] = places.get(line, 0) | 1 << j
    full = (1 << len(b)) - 1
    rows = [full]
    for line in a:
        met = rows[-1] & places.get(line, 0)
        rows.append((rows[-1] + met | rows[-1] - met) & full)
    common = lambda i, j: j - (rows[i] & (1 << j) - 1).bit_count()
    found, i, j = [], len(a), len(b)
    while i or j:
        if i and j and a[i - 1] == b[j - 1]:
            i, j = i - 1, j - 1
            found.append(" " + a[i])
        elif not i or j and common(i, j - 1) == common(i, j):
            j -= 1
            found.append("+" + b[j])
        else:
            i -= 1
            found.append("-" + a[i])
    return [" " + line for line in old[:start]] + found[::-1]


def line_diffs(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row for each value of ``keys`` in either frame; lines (``seq, line``) are taken by ``seq``.

    Both texts of a key are held by one task."""
    ship_package(old.sparkSession)
    schema = old.select(*keys).schema.simpleString()[7:-1].replace(":", " ")

    def compare(key: tuple, left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        diff = diff_lines(*[list(side.sort_values("seq").line) for side in (left, right)])
        marks = [line[0] for line in diff]
        return pd.DataFrame([[*key, *map(marks.count, " -+"), diff]])

    # New names for all columns, since both sides may come from one table.
    old, new = (side.select(*[F.col(c).alias(c) for c in (*keys, "seq", "line")]) for side in (old, new))
    return old.groupBy(keys).cogroup(new.groupBy(keys)).applyInPandas(
        compare, f"{schema}, n_kept long, n_removed long, n_added long, diff array<string>")
