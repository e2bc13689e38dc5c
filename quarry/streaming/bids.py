"""Streaming jobs over the bid feed: de-duplication with bounded state and a
day-partitioned restartable file sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import setting

BIDS_SCHEMA = ("bid_id long, bidtime timestamp, price decimal(10,2), item string, supplier_id string, "
               "arrived_at timestamp")


def stream_bids(spark: SparkSession, directory: str, max_files_per_trigger: int = 1) -> DataFrame:
    return (spark.readStream.schema(BIDS_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(directory))


def dedup_bids(bids: DataFrame, delay: str = "1 day") -> DataFrame:
    """Keep each bid's first delivery.  State for a bid_id is kept while
    the arrival-time watermark is within ``delay`` of it, then released."""
    return bids.withWatermark("arrived_at", delay).dropDuplicatesWithinWatermark(["bid_id"])


def with_day(bids: DataFrame) -> DataFrame:
    return bids.withColumn("day", F.to_date("bidtime"))


def start_file_sink(bids: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append every row to Parquet files partitioned by ``day``.

    The file sink commits files through its own log in ``out_dir`` together
    with the checkpoint, so a restart neither loses nor duplicates rows and
    readers only see committed files."""
    w = (with_day(bids).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .partitionBy("day").outputMode("append"))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start(out_dir)


def start_dedup_sink(bids: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Append each bid's first delivery to Parquet files.

    Every micro-batch opens and saves each part of the state, however little is in it,
    so there are no more parts than two for each core."""
    w = (dedup_bids(bids).writeStream.format("parquet").option("checkpointLocation", checkpoint)
         .outputMode("append"))
    if available_now:
        w = w.trigger(availableNow=True)
    spark = bids.sparkSession
    parts = min(int(spark.conf.get("spark.sql.shuffle.partitions")), 2 * spark.sparkContext.defaultParallelism)
    with setting(spark, "spark.sql.shuffle.partitions", str(parts)):
        return w.start(out_dir)
