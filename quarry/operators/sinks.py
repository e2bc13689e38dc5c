"""Text-file sinks for word counts.

All sinks keep Spark's default save mode, so an existing output path is an
error.  CSV fields keep their leading and trailing whitespace; the empty
token is written as a quoted empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Marker for null fields, so that a null is never confused with the empty token.
NULL_MARK = "\\N"


def _csv(df: DataFrame):
    return (df.write.option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", '""')
            .option("nullValue", NULL_MARK))


def sink_csv_single(df: DataFrame, path: str) -> None:
    """One CSV part file with a ``value,count`` header.  The aggregate stays
    parallel; only the final write runs as one task."""
    _csv(df.repartition(1)).option("header", True).csv(path)


def sink_csv_parts(df: DataFrame, path: str) -> None:
    """Parallel CSV part files without header."""
    _csv(df).option("header", False).csv(path)


def sink_delimited(df: DataFrame, path: str, field_sep: str = " ", row_sep: str = "\n") -> None:
    """Text lines ``word<sep>count``."""
    df.select(F.concat_ws(field_sep, F.col("value"), F.col("count").cast("string")).alias("value")) \
      .write.option("lineSep", row_sep).text(path)


def sink_tuple_text(df: DataFrame, path: str) -> None:
    """Text lines ``(word,count)``."""
    df.select(F.format_string("(%s,%d)", F.col("value"), F.col("count")).alias("value")).write.text(path)


def read_csv_counts(spark, path: str, header: bool) -> DataFrame:
    """Read a count CSV back with its declared schema."""
    return (spark.read.schema("value string, count long").option("header", header)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .option("emptyValue", "").option("nullValue", NULL_MARK).csv(path))
