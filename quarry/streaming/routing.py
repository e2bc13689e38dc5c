"""Late-data routing of the bid stream into several outputs.

Each micro-batch is judged against the high-water mark of event time seen
in earlier batches (stored per batch id in the output folder, so a replayed
batch is routed exactly as before):

* ``accepted/``  on-time bids and late bids whose window is still within the
  allowed lateness; window totals are read from here, so a late-accepted bid
  updates its window's result;
* ``too_late/``  the side output of bids beyond the allowed lateness;
* ``quarantine/`` bids without a price or supplier.

Every batch's files are written under a temporary name and published by
rename; redeliveries are dropped before routing with bounded state.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.streaming import files
from quarry.streaming.bids import BIDS_SCHEMA, dedup_bids

OUTPUTS = {"accepted": ("on_time", "late_accepted"), "too_late": ("too_late",), "quarantine": ("invalid",)}


def _status(wm_us, lateness_us: int):
    end = F.window("bidtime", "10 minutes").end
    return (F.when(F.col("price").isNull() | F.col("supplier_id").isNull(), "invalid")
            .when(F.lit(wm_us).isNull() | (F.unix_micros("bidtime") >= F.lit(wm_us)), "on_time")
            .when(F.unix_micros(end) + lateness_us > F.lit(wm_us), "late_accepted")
            .otherwise("too_late"))


def _marks(out_root: str) -> str:
    return os.path.join(out_root, "_marks")


def _mark_before(spark: SparkSession, out_root: str, batch_id: int):
    names = sorted(n for n in files.list_names(spark, _marks(out_root)) if n.startswith("batch="))
    names = [n for n in names if int(n.split("=")[1]) < batch_id]
    if not names:
        return None
    text = files.read_text(spark, os.path.join(_marks(out_root), names[-1]))
    return int(text) if text and text != "none" else None


def _route(out_root: str, lateness_us: int):
    def route(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        mark_path = os.path.join(_marks(out_root), f"batch={batch_id:010d}")
        if files.exists(spark, mark_path):
            return
        wm = _mark_before(spark, out_root, batch_id)
        judged = batch.withColumn("batch_id", F.lit(batch_id).cast("long")) \
                      .withColumn("status", _status(wm, lateness_us)).persist()
        for name, statuses in OUTPUTS.items():
            final = os.path.join(out_root, name, f"batch={batch_id:010d}")
            if files.exists(spark, final):  # published before the batch was interrupted
                continue
            tmp = os.path.join(out_root, name, f"_tmp-{batch_id}-{uuid.uuid4().hex[:8]}")
            judged.where(F.col("status").isin(*statuses)).write.parquet(tmp)
            files.rename(spark, tmp, final)
        top = judged.select(F.max(F.unix_micros("bidtime"))).first()[0]
        judged.unpersist()
        new = max(v for v in (wm, top) if v is not None) if (wm is not None or top is not None) else None
        files.write_text(spark, mark_path, "none" if new is None else str(new))
    return route


def start_late_router(bids: DataFrame, out_root: str, checkpoint: str, lateness_us: int = 3600 * 1_000_000,
                      available_now: bool = True):
    w = dedup_bids(bids).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _route(out_root, lateness_us))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_output(spark: SparkSession, out_root: str, name: str) -> DataFrame:
    path = os.path.join(out_root, name)
    names = [n for n in files.list_names(spark, path) if n.startswith("batch=")]
    schema = BIDS_SCHEMA + ", batch_id long, status string"
    if not names:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[os.path.join(path, n) for n in names])


def accepted_window_totals(spark: SparkSession, out_root: str) -> DataFrame:
    a = read_output(spark, out_root, "accepted")
    g = a.groupBy(F.window("bidtime", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_bids"), F.sum("price").alias("sum_price"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_bids",
                    F.col("sum_price").cast("decimal(20,2)"))
