"""Per-key state with an event-time expiry: a supplier's bid counter that
restarts after a silence longer than ``gap``, and the closed activity
period emitted when its timer fires.

Implemented with ``applyInPandasWithState``: each micro-batch delivers a
supplier's new bids (bounded by the batch size); the state is four
numbers per supplier, and an event-time timeout at ``last bid + gap``
releases it once the watermark passes.  Input is expected in event-time
order across micro-batches.
"""

from __future__ import annotations

from typing import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

OUTPUT_SCHEMA = ("kind string, bid_id long, supplier_id string, count_in_state long, first_bidtime long, "
                 "last_bidtime long, n_bids long, fired_at long")
STATE_SCHEMA = "count long, first_us long, last_us long, n long"


def _rows(kind, supplier, bid_id=None, count=None, first=None, last=None, n=None, fired=None):
    return {"kind": kind, "bid_id": bid_id, "supplier_id": supplier, "count_in_state": count,
            "first_bidtime": first, "last_bidtime": last, "n_bids": n, "fired_at": fired}


def _activity(gap_us: int):
    def fn(key, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        supplier = key[0]
        if state.hasTimedOut:
            count, first, last, n = state.get
            state.remove()
            yield pd.DataFrame([_rows("period", supplier, first=first, last=last, n=n, fired=last + gap_us)])
            return
        pdf = pd.concat(list(batches), ignore_index=True).sort_values(["t", "bid_id"])
        count, first, last, n = state.get if state.exists else (0, None, None, 0)
        out = []
        for t, bid in zip(pdf["t"].tolist(), pdf["bid_id"].tolist()):
            if last is not None and t - last > gap_us:
                out.append(_rows("period", supplier, first=first, last=last, n=n, fired=last + gap_us))
                count, first, n = 0, None, 0
            count += 1
            n += 1
            first = t if first is None else first
            last = t
            out.append(_rows("bid", supplier, bid_id=bid, count=count))
        state.update((count, first, last, n))
        state.setTimeoutTimestamp((last + gap_us) // 1000)
        yield pd.DataFrame(out, columns=[c.split()[0] for c in OUTPUT_SCHEMA.split(", ")])
    return fn


def supplier_activity(bids: DataFrame, gap_us: int = 3600 * 1_000_000, delay: str = "0 seconds") -> DataFrame:
    """Stream of ``bid`` rows (counter after each bid) and ``period`` rows
    (an activity period closed by its inactivity timer)."""
    from quarry.session import ship_package
    ship_package(bids.sparkSession)
    b = (bids.withColumn("supplier_id", F.upper(F.trim("supplier_id"))).where(F.col("supplier_id").isNotNull())
         .withWatermark("bidtime", delay).dropDuplicatesWithinWatermark(["bid_id"])
         .withColumn("t", F.unix_micros("bidtime"))
         .select("supplier_id", "bid_id", "bidtime", "t"))
    return b.groupBy("supplier_id").applyInPandasWithState(
        _activity(gap_us), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)


def as_counts(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("kind") == "bid").select("bid_id", "supplier_id", "count_in_state")


def as_periods(activity: DataFrame) -> DataFrame:
    return activity.where(F.col("kind") == "period").select(
        "supplier_id", F.timestamp_micros("first_bidtime").alias("first_bidtime"),
        F.timestamp_micros("last_bidtime").alias("last_bidtime"), "n_bids",
        F.timestamp_micros("fired_at").alias("fired_at"))
