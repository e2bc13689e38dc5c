"""Text file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def scan_text(spark: SparkSession, path: str) -> DataFrame:
    """One row (``value``) per UTF-8 line of the files under ``path``."""
    return spark.read.option("encoding", "UTF-8").text(path)


def scan_files(spark: SparkSession, path: str, glob: str | None = None, recursive: bool = False,
               modified_after: str | None = None) -> DataFrame:
    """Lines of the selected files, with the source file name."""
    from pyspark.sql import functions as F
    r = spark.read
    if glob:
        r = r.option("pathGlobFilter", glob)
    if recursive:
        r = r.option("recursiveFileLookup", "true")
    if modified_after:
        r = r.option("modifiedAfter", modified_after)
    return r.text(path).withColumn("file_path", F.input_file_name())


def scan_whole_files(spark: SparkSession, path: str) -> DataFrame:
    """One row per file (``path``, ``content``), read recursively."""
    from pyspark.sql import functions as F
    return (spark.read.option("wholetext", "true").option("recursiveFileLookup", "true").text(path)
            .select(F.input_file_name().alias("path"), F.col("value").alias("content")))
