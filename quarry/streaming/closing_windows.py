"""Window totals of a bid stream, each given out once, when the watermark closes its window.

The watermark is the latest event time of all arrival periods so far, less a delay.  It
is kept with the results of every micro-batch, so each period is judged by exactly the
periods before it, however many periods one micro-batch holds.  Spark's own watermark
moves only between micro-batches.

A micro-batch leaves one folder ``batch=N`` with the windows it closed, the bids of
windows that are still open, and the latest event time.  It appears by one rename when
it is complete, and a repeated micro-batch finds it there.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming import files

OPEN = "bid_id long, period long, window_start timestamp, window_end timestamp, price decimal(10,2)"
CLOSED = ("window_start timestamp, window_end timestamp, n_bids long, sum_price decimal(20,2), closed_by timestamp")


def _published(spark: SparkSession, out_dir: str) -> list[str]:
    return sorted(n for n in files.list_names(spark, out_dir) if n.startswith("batch="))


def _totals(bids: DataFrame) -> DataFrame:
    return bids.groupBy("window_start", "window_end").agg(
        F.count(F.lit(1)).alias("n_bids"), F.sum("price").cast("decimal(20,2)").alias("sum_price"))


def start_window_totals(bids: DataFrame, out_dir: str, checkpoint: str, period_minutes: int = 360, window: str = "10 minutes",
                        delay_minutes: int = 30, drop_all_behind: bool = False, available_now: bool = True):
    """Count and add up bids by event-time window.

    A file of the stream holds one whole period of ``arrived_at``, and files come in time
    order.  A bid is dropped if its window was closed by an earlier period; with
    ``drop_all_behind`` also if it is itself behind the watermark of the earlier periods.
    Repeats of a ``bid_id`` count once.  Bids without an id, event time or arrival time are left out."""
    period, delay = period_minutes * 60_000_000, delay_minutes * 60_000_000
    own_open: list[str] = []

    def close(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = os.path.join(out_dir, f"batch={batch_id:010d}")
        if files.exists(spark, final):
            return
        earlier = [os.path.join(out_dir, n) for n in _published(spark, out_dir) if n < os.path.basename(final)]
        latest = json.loads(files.read_text(spark, os.path.join(earlier[-1], "latest.json"))) if earlier else None
        arrived = F.unix_micros("arrived_at")
        rows = batch.where("bid_id is not null and bidtime is not null and arrived_at is not null").select(
            "bid_id", (arrived - F.pmod(arrived, F.lit(period))).alias("period"), F.window("bidtime", window).alias("w"), "bidtime", "price")
        # One row for each period of the micro-batch.
        marks = []
        for start, newest in sorted(map(tuple, rows.groupBy("period").agg(F.max(F.unix_micros("bidtime"))).collect())):
            before, latest = latest, newest if latest is None else max(latest, newest)
            marks.append((start, None if before is None else before - delay, latest - delay))
        known = spark.createDataFrame(marks, "period long, before long, after long")
        end = F.unix_micros("window_end")
        on_time = F.col("before").isNull() | (end > F.col("before"))
        if drop_all_behind:
            on_time &= F.col("before").isNull() | (F.unix_micros("bidtime") >= F.col("before"))
        counted = rows.withColumns({"window_start": F.col("w.start"), "window_end": F.col("w.end")}) \
            .join(F.broadcast(known), "period").where(on_time).select("bid_id", "period", "window_start", "window_end", "price")
        if earlier:
            counted = spark.read.schema(OPEN).parquet(os.path.join(earlier[-1], "open")).unionByName(counted)
        held = counted.groupBy("bid_id").agg(F.min_by(F.struct(*counted.columns), "period").alias("b")).select("b.*").persist()
        tmp = os.path.join(out_dir, f"_tmp-{batch_id}-{uuid.uuid4().hex[:8]}")
        reached = marks[-1][2] if marks else None if latest is None else latest - delay
        closes = F.lit(False) if reached is None else end <= reached
        held.where(~closes).write.parquet(os.path.join(tmp, "open"))
        closing = _totals(held.where(closes)).join(F.broadcast(known), F.col("after") >= end, "left") \
            .groupBy("window_start", "window_end", "n_bids", "sum_price").agg(F.timestamp_micros(F.min("period")).alias("closed_by"))
        closing.coalesce(1).write.parquet(os.path.join(tmp, "closed"))
        held.unpersist()
        files.write_text(spark, os.path.join(tmp, "latest.json"), json.dumps(latest))
        files.rename(spark, tmp, final)
        # The bids that were open before are part of the new folder, or of closed windows.
        if own_open:
            files.delete_own(spark, own_open.pop())
        own_open.append(os.path.join(final, "open"))

    writer = bids.writeStream.option("checkpointLocation", checkpoint).foreachBatch(close)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def window_totals(spark: SparkSession, out_dir: str) -> DataFrame:
    """All closed windows, and those still open with ``closed_by`` null."""
    batches = [os.path.join(out_dir, n) for n in _published(spark, out_dir)]
    if not batches:
        return spark.createDataFrame([], CLOSED)
    closed = spark.read.schema(CLOSED).parquet(*[os.path.join(b, "closed") for b in batches])
    still_open = _totals(spark.read.schema(OPEN).parquet(os.path.join(batches[-1], "open")))
    return closed.unionByName(still_open.withColumn("closed_by", F.lit(None).cast("timestamp")))
