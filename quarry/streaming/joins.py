"""Stream-stream join of started runs with their console lines.

Both inputs carry event-time watermarks and the join condition bounds
``logged_at`` to the hour after ``started_at``, so Spark releases join
state once the watermarks pass, and emits a run without matching lines
(left outer) when its hour has passed the watermark.  A stream's last
unmatched runs are emitted after a later event moves the watermark on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RUNS_SCHEMA = ("run_id long, framework string, model string, task string, attempt int, started_at timestamp, "
               "finished_at timestamp, compiled boolean, hand_fixed boolean, ran boolean, exit_code int, "
               "submitted_by string, input_path string, output_path string")
LOGS_SCHEMA = "run_id long, seq int, logged_at timestamp, stream string, line string"


def stream_table(spark: SparkSession, directory: str, schema: str, max_files_per_trigger: int = 1) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger).parquet(directory)


def runs_with_log_lines(runs: DataFrame, logs: DataFrame, delay: str = "1 hour") -> DataFrame:
    r = runs.select("run_id", "framework", "started_at").withWatermark("started_at", delay)
    l = (logs.select(F.col("run_id").alias("lr"), "seq", "logged_at").withWatermark("logged_at", delay)
         .dropDuplicatesWithinWatermark(["lr", "seq"]))
    cond = (F.col("run_id") == F.col("lr")) & (F.col("logged_at") >= F.col("started_at")) & \
        (F.col("logged_at") <= F.col("started_at") + F.expr("INTERVAL 1 HOUR"))
    j = r.join(l, cond, "leftOuter")
    delay_ms = F.floor((F.unix_micros("logged_at") - F.unix_micros("started_at")) / 1000).cast("long")
    return j.select("run_id", "seq", "framework", "logged_at", delay_ms.alias("delay_ms"))
