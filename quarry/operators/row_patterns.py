"""Find patterns over consecutive rows of a key, such as ``S D+ U``.

Every row becomes one character that says which variables it satisfies, and the pattern
becomes a regular expression over these characters.  So greedy (``D+``) and reluctant
(``D+?``) repeats, ``D*``, ``D?``, ``D{2,3}``, groups and ``A | B`` all mean what they mean there.

A row that satisfies no variable but the first can only start a match.  Rows are cut
there (and at gaps longer than ``within``) into stretches that are searched apart, so a key with very
many rows is spread over many tasks, unless the pattern allows any row everywhere.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.operators import sequence as seq
from quarry.session import ship_package

VARIABLE = re.compile(r"([A-Za-z_]\w*)((?:[+*?]|\{\d*,?\d*\})?\??)")
#: Codes start behind the control characters; eight variables give 256 of them.
FIRST_CODE, MOST_VARIABLES = 0x100, 8


def compiled(pattern: str, variables: list[str]) -> re.Pattern:
    """The pattern as a regular expression; each variable is a group named after it."""
    def one(m: re.Match) -> str:
        bit = 1 << variables.index(m[1])
        codes = "".join(chr(FIRST_CODE + c) for c in range(1 << len(variables)) if c & bit)
        return f"(?P<{m[1]}>[{codes}]{m[2]})"
    return re.compile(re.sub(r"\s+", "", VARIABLE.sub(one, pattern)))


def find_matches(codes: str, micros: list[int] | None, pattern: re.Pattern, skip: tuple[str, str | None],
                 within: int | None) -> list[list[int]]:
    """Per match the first and last row of the whole and of each variable (-1 where it took no row)."""
    found, at = [], 0
    while at < len(codes):
        end = len(codes)
        if within is not None:
            end = at + 1
            while end < len(codes) and micros[end] - micros[at] <= within:
                end += 1
        m = pattern.match(codes, at, end)
        if m is None or m.end() == at:
            at += 1
            continue
        spans = [m.span(name) for name in pattern.groupindex]
        found.append([x for a, b in [m.span(), *spans] for x in ((a, b - 1) if b > a else (-1, -1))])
        rule, name = skip
        after = {"past last row": m.end(), "to next row": at + 1}.get(rule)
        if after is None:
            first, last = m.span(name)
            after = first if rule == "to first" else last - 1
        at = max(after, at + 1)
    return found


def match_rows(df: DataFrame, keys: list[str], order: list[str], pattern: str, define: dict[str, str],
               measures: dict[str, tuple[str, str, str]], look: list[str], skip: tuple[str, str | None] = ("past last row", None),
               within: tuple[str, int] | None = None) -> DataFrame:
    """One row a match: the keys, and each measure as ``(variable, "first" or "last", column)``.

    Variables of ``pattern`` stand once each; those without a condition in ``define`` take any row.
    Conditions are SQL and may use ``prev_c`` and ``next_c`` for each column ``c`` of ``look``.
    ``skip`` says where the search goes on after a match: ``("past last row", None)``,
    ``("to next row", None)``, ``("to first", variable)`` or ``("to last", variable)``.
    ``within`` names a timestamp column and the microseconds a match may last.
    ``order`` has to rank the rows of a key without ties; a measure of a variable that took no row is null."""
    variables = list(dict.fromkeys(m[1] for m in VARIABLE.finditer(pattern)))
    if len(variables) > MOST_VARIABLES:
        raise ValueError(f"a pattern may have {MOST_VARIABLES} variables")
    ship_package(df.sparkSession)
    automaton = compiled(pattern, variables)
    look = list(dict.fromkeys([*look, *([within[0]] if within else [])]))
    rows = seq.neighbours(df, keys, [F.col(c) for c in order], look)
    holds = {v: F.coalesce(F.expr(define[v]), F.lit(False)) if v in define else F.lit(True) for v in variables}
    code = sum((F.when(holds[v], 1 << i).otherwise(0) for i, v in enumerate(variables)), F.lit(0))
    first = re.match(r"\s*([A-Za-z_]\w*)(?![\w+*{?])", pattern)
    goes_on = F.lit(False)
    for v in variables:
        if not first or v != first[1]:
            goes_on |= holds[v]
    if within:
        goes_on &= F.unix_micros(within[0]) - F.unix_micros(f"prev_{within[0]}") <= within[1]
    used = list(dict.fromkeys([*order, *(c for _, _, c in measures.values())]))
    rows = rows.select(*dict.fromkeys([*keys, *used, *([within[0]] if within else [])]), code.alias("code_"),
                       F.when(goes_on, 0).otherwise(1).alias("opens_"))
    cut = seq.running_aggregates(rows.withColumnRenamed("code_", "code").withColumnRenamed("opens_", "opens"), keys,
                                 [F.col(c) for c in order], {"stretch": "opens"}, count_out=None)
    clock = F.unix_micros(within[0]) if within else F.lit(0).cast("long")
    packed = F.struct(*order, clock.alias("clock_"), "code", *[F.col(c).alias(f"{c}_") for c in used])
    stretches = cut.groupBy(*keys, "stretch").agg(F.sort_array(F.collect_list(packed)).alias("rows"))

    @F.pandas_udf("array<array<int>>")
    def search(codes: pd.Series, clocks: pd.Series) -> pd.Series:
        return pd.Series([find_matches("".join(chr(FIRST_CODE + c) for c in row), None if within is None else list(clock),
                                       automaton, skip, within and within[1]) for row, clock in zip(codes, clocks)])

    matches = stretches.select(*keys, "rows", F.explode(search("rows.code", "rows.clock_")).alias("m"))

    def measure(variable: str, side: str, column: str) -> Column:
        place = F.col("m")[2 + 2 * variables.index(variable) + (side == "last")]
        return F.when(place >= 0, F.get("rows", place)[f"{column}_"])

    return matches.select(*keys, *[measure(*m).alias(name) for name, m in measures.items()])
