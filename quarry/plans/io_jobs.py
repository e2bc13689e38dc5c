"""Input/output jobs over the run records: compressed exports read back
with a declared schema, and a partitioned, bucketed table maintained with
dynamic partition overwrite."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage, scratch, setting
from quarry.sources.tables import read_table

RUNS_SCHEMA = ("run_id bigint, framework string, model string, task string, attempt int, "
               "started_at timestamp, finished_at timestamp, compiled boolean, hand_fixed boolean, ran boolean, "
               "exit_code int, submitted_by string, input_path string, output_path string")
TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
NULL_MARK = "\\N"

# Writer and reader options per format; every format is written compressed.
FORMATS = {
    "csv": {"compression": "gzip", "header": "true", "nullValue": NULL_MARK, "emptyValue": '""',
            "timestampFormat": TS_FORMAT, "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false"},
    "json": {"compression": "gzip", "timestampFormat": TS_FORMAT, "ignoreNullFields": "true"},
    "orc": {"compression": "zlib"},
    "parquet": {"compression": "zstd"},
}
READ_OPTIONS = {
    "csv": {"header": "true", "nullValue": NULL_MARK, "emptyValue": "", "timestampFormat": TS_FORMAT,
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"},
    "json": {"timestampFormat": TS_FORMAT, "mode": "FAILFAST"},
    "orc": {},
    "parquet": {},
}


def export_and_read(df: DataFrame, fmt: str, path: str, schema: str = RUNS_SCHEMA) -> DataFrame:
    df.write.format(fmt).options(**FORMATS[fmt]).save(path)
    return df.sparkSession.read.format(fmt).schema(schema).options(**READ_OPTIONS[fmt]).load(path)


def same_bag(a: DataFrame, b: DataFrame) -> bool:
    """True when the two frames hold the same multiset of rows."""
    return (a.exceptAll(b).limit(1).count() == 0) and (b.exceptAll(a).limit(1).count() == 0)


def runs_export_formats(spark: SparkSession, base_dir: str) -> DataFrame:
    runs = read_table(spark, base_dir, "runs").selectExpr(
        *[f"CAST({c.split()[0]} AS {c.split()[1]}) AS {c.split()[0]}" for c in RUNS_SCHEMA.split(", ")])
    runs = cut_lineage(runs)
    root = scratch(spark, "runs-export")
    n = runs.count()
    rows = []
    for fmt in FORMATS:
        back = export_and_read(runs, fmt, os.path.join(root, fmt))
        rows.append((fmt, n, back.count(), same_bag(runs, back)))
    return spark.createDataFrame(rows, "format string, rows_written long, rows_read long, same boolean")


def runs_partitioned_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """Create a run table partitioned by start day and bucketed by run_id,
    then rewrite the latest day with dynamic partition overwrite."""
    runs = read_table(spark, base_dir, "runs").withColumn("start_day", F.to_date("started_at"))
    root = scratch(spark, "runs-table")
    name = "runs_by_day_" + os.path.basename(root).replace("-", "_")
    (runs.write.partitionBy("start_day").bucketBy(8, "run_id").sortBy("run_id")
     .option("path", root).saveAsTable(name))
    latest = runs.select(F.max("start_day")).first()[0]
    day_rows = spark.table(name).where(F.col("start_day") == F.lit(latest))
    day_rows = cut_lineage(day_rows)
    with setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        day_rows.select(*spark.table(name).columns).write.insertInto(name, overwrite=True)
    return spark.table(name)


RUNS_EXPORT_FORMATS_SQL = """
SELECT f AS format, (SELECT count(*) FROM runs)::BIGINT AS rows_written, (SELECT count(*) FROM runs)::BIGINT AS rows_read,
       true AS same
FROM (VALUES ('csv'), ('json'), ('orc'), ('parquet')) t(f)
"""

RUNS_PARTITIONED_TABLE_SQL = "SELECT *, CAST(timezone('UTC', started_at) AS DATE) AS start_day FROM runs"
