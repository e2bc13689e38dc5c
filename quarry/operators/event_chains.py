"""Chains of events that follow one another within a time limit, with those that broke off."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import cut_lineage


def event_chains(events: DataFrame, steps: list[str], within_seconds: int) -> DataFrame:
    """Every way in which the event types of ``steps`` follow one another for one user.

    ``events`` holds ``event_id, user_id, ts, event_type``, each row being an event of its own.
    Times grow strictly from step to step, and a chain ends at most ``within_seconds`` after it
    started.  An event may belong to many chains.  A chain that no further event continues comes
    out as far as it got.  Columns: ``user_id``, ``started``, ``event_ids`` and ``outcome``, which is
    ``complete``, ``timed_out`` if the events go on past the limit of the chain, else ``open``.

    Events meet by user and by slice of time as long as the limit, so a user with very many
    events is spread over many tasks."""
    span = within_seconds * 1_000_000
    known = cut_lineage(events.where("user_id is not null and ts is not null and event_type is not null").select(
        "event_id", "user_id", F.unix_micros(F.col("ts").cast("timestamp")).alias("at"), "event_type", F.monotonically_increasing_id().alias("row")))
    last = known.agg(F.max("at").alias("last"))
    part = lambda c: F.floor(F.col(c) / span)
    step = lambda name: known.where(F.col("event_type") == name)
    chains = step(steps[0]).select("user_id", F.col("at").alias("start"), "at", F.array("event_id").alias("event_ids"),
                                   F.array("row").alias("rows"))
    ended = []
    for name in steps[1:]:
        following = step(name).select("user_id", F.col("at").alias("next"), part("at").alias("part"), "event_id", "row")
        longer = chains.withColumn("part", F.explode(F.sequence(part("at"), F.floor((F.col("start") + span) / span)))) \
            .join(following, ["user_id", "part"]).where((F.col("next") > F.col("at")) & (F.col("next") <= F.col("start") + span))
        longer = cut_lineage(longer.select(
            "user_id", "start", F.col("next").alias("at"), F.array_append("event_ids", F.col("event_id")).alias("event_ids"),
            F.array_append("rows", F.col("row")).alias("rows")))
        continued = longer.select(F.slice("rows", 1, F.size("rows") - 1).alias("rows")).distinct()
        ended.append(chains.join(continued, "rows", "left_anti").select(*chains.columns))
        chains = longer
    for broken in ended:
        chains = chains.unionByName(broken)
    outcome = F.when(F.size("rows") == len(steps), "complete").when(F.col("last") > F.col("start") + span, "timed_out").otherwise("open")
    return chains.join(F.broadcast(last)).select("user_id", F.timestamp_micros("start").alias("started"), "event_ids", outcome.alias("outcome"))
