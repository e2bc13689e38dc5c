"""Small text helpers: collection names, blank-line tests, rule lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Characters that separate tokens under the skip-pattern word count:
# space, tab, line feed, carriage return and form feed.
SKIP_TOKEN = "[^ \\t\\n\\r\\f]+"
ASCII_BLANK = "^[ \\t\\n\\x0B\\f\\r]*$"
BOM = "﻿"


def collection(path: Column) -> Column:
    """Second segment of a '/'-separated path (the file's collection); null without one."""
    return F.try_element_at(F.split(path, "/"), F.lit(2))


def is_blank(col: Column) -> Column:
    """Empty or only ASCII whitespace."""
    return col.rlike(ASCII_BLANK)


def java_regex_valid(spark: SparkSession, pattern: str) -> bool:
    """Whether ``pattern`` compiles as a JVM regular expression."""
    try:
        spark.sparkContext._jvm.java.util.regex.Pattern.compile(pattern)
        return True
    except Exception:
        return False


def rule_rows(rules: DataFrame, kind: str) -> list:
    """The rule list of one kind, which is configuration, ordered by rule_id."""
    return rules.where(F.col("kind") == kind).orderBy("rule_id").collect()
