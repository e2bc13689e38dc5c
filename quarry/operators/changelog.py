"""Change-data-capture operators: parse an envelope feed, materialize the
latest state per key, encode retractions and derive validity periods."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.operators import sequence as seq

# Product row inside the change envelope, and the envelope itself.
ROW_STRUCT = "struct<id:bigint,name:string,description:string,weight:double,price:decimal(10,2)>"
ENVELOPE_SCHEMA = (f"before {ROW_STRUCT}, after {ROW_STRUCT}, op string, ts_ms bigint, "
                   "source struct<db:string,table:string,lsn:bigint>")

CHANGE_ORDER = ["lsn", "partition", "offset"]


def parse_envelopes(feed: DataFrame) -> DataFrame:
    """Parse ``payload`` with the declared envelope schema and attach a
    ``reason`` that is null for readable messages.  Redeliveries (same
    partition and offset) are dropped and tombstones (null payload) left out."""
    f = feed.dropDuplicates(["partition", "offset"]).where(F.col("payload").isNotNull())
    f = f.withColumn("j", F.from_json("payload", ENVELOPE_SCHEMA)) \
         .withColumn("_keys", F.json_object_keys("payload"))
    op = F.col("j.op")
    reason = (F.when(F.col("_keys").isNull(), "malformed_json")
              .when(op.isNull() | ~op.isin("r", "c", "u", "d"), "bad_op")
              .when(F.col("j.ts_ms").isNull(), "bad_ts_ms")
              .when(F.col("j.source.lsn").isNull(), "bad_lsn")
              .when(op.isin("r", "c", "u") & F.col("j.after").isNull(), "missing_after")
              .when((op == "d") & F.col("j.before.id").isNull(), "missing_before_id"))
    return f.withColumn("reason", reason)


def typed_messages(feed: DataFrame, *kept: str) -> DataFrame:
    """Every message with its typed change; ``reason`` says why a message is unreadable and is null for the others.

    ``kept`` names columns of the feed to pass on."""
    deleted = F.col("j.op") == "d"
    after = lambda c: F.when(~deleted, F.col(f"j.after.{c}")).alias(c)
    return parse_envelopes(feed).select(
        "partition", "offset", F.col("j.source.lsn").alias("lsn"), F.timestamp_millis(F.col("j.ts_ms")).alias("ts"),
        F.col("j.op").alias("op"), F.when(deleted, F.col("j.before.id")).otherwise(F.col("j.after.id")).alias("id"),
        after("name"), after("description"), after("weight"),
        F.when(~deleted, F.col("j.after.price")).cast("decimal(10,2)").alias("price"), "reason", *kept)


def split_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Typed changes, and the unreadable messages with the reason."""
    return messages.where(F.col("reason").isNull()).drop("reason"), \
        messages.where(F.col("reason").isNotNull()).select("partition", "offset", "reason")


def normalize(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the feed into typed changes and a quarantine of unreadable messages."""
    return split_messages(typed_messages(feed))


def store_messages(feed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the feed as two tables, ``readable=true`` and the quarantine ``readable=false``, in one pass.

    The tables are divided by the week in which a message came in."""
    messages = typed_messages(feed, "ingested_at").withColumns(
        {"readable": F.col("reason").isNull(), "week": F.to_date(F.date_trunc("week", "ingested_at"))})
    messages.drop("ingested_at").write.partitionBy("readable", "week").parquet(folder)
    good, bad = split_messages(feed.sparkSession.read.schema(messages.drop("ingested_at").schema).parquet(folder))
    return good.drop("readable"), bad


def apply_changes(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge changes into a stored state table keyed by ``id``.

    The state keeps the last change per id, deletes included, with its
    ordering columns, so merging the same changes again, or a prefix and
    then the rest, yields the same table.  ``present_products`` filters the
    deletes out.  The merge is one aggregation with map-side combining."""
    cols = ["id", "op", "name", "description", "weight", "price", "ts"] + CHANGE_ORDER
    both = changes.select(*cols)
    if current is not None:
        both = current.select(*cols).unionByName(both)
    latest = both.groupBy("id").agg(
        F.max_by(F.struct(*cols), F.struct(*[F.col(c) for c in CHANGE_ORDER])).alias("s"))
    return latest.select("s.*")


def present_products(state: DataFrame) -> DataFrame:
    return state.where(F.col("op") != "d").select(
        "id", "name", "description", "weight", "price", F.col("ts").alias("updated_at"), "lsn")


def with_prior(changes: DataFrame, cols: list[str]) -> DataFrame:
    """Attach the previous change of the same id (``prev_<c>``) and the next
    one (``next_<c>``), ordered by lsn, partition, offset."""
    return seq.neighbours(changes, ["id"], [F.col(c) for c in CHANGE_ORDER], cols)


def retract_rows(changes: DataFrame) -> DataFrame:
    """Encode the change sequence as +I / -U / +U / -D rows."""
    n = with_prior(changes, ["op", "name", "price"])
    has_prior = F.col("prev_op").isNotNull() & (F.col("prev_op") != "d")
    prior = F.struct(F.lit(0).alias("sub"), F.col("prev_name").alias("name"), F.col("prev_price").alias("price"))
    new = F.struct(F.lit(1).alias("sub"), F.col("name").alias("name"), F.col("price").alias("price"))

    def tag(s, kind):
        return F.struct(s["sub"].alias("sub"), F.lit(kind).alias("kind"), s["name"].alias("name"),
                        s["price"].alias("price"))
    rows = (F.when(F.col("op").isin("r", "c") | ((F.col("op") == "u") & ~has_prior), F.array(tag(new, "+I")))
            .when(F.col("op") == "u", F.array(tag(prior, "-U"), tag(new, "+U")))
            .when((F.col("op") == "d") & has_prior, F.array(tag(prior, "-D")))
            .otherwise(F.array()))
    out = n.select("id", "lsn", F.explode(rows).alias("r"))
    return out.select("id", "lsn", F.col("r.sub").cast("int").alias("sub"), F.col("r.kind").alias("kind"),
                      F.col("r.name").alias("name"), F.col("r.price").cast("decimal(10,2)").alias("price"))


def versions(changes: DataFrame) -> DataFrame:
    """Validity periods: every r, c or u change opens a version that ends at
    the id's next change of any kind."""
    n = with_prior(changes, ["ts"])
    return n.where(F.col("op") != "d").select(
        "id", F.col("ts").alias("valid_from"), F.col("next_ts").alias("valid_to"), "lsn",
        "name", "description", "weight", "price")


def snapshot_at(vers: DataFrame, at) -> DataFrame:
    """The version of every id valid at instant ``at`` (largest lsn if several)."""
    t = F.lit(at).cast("timestamp")
    valid = vers.where((F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to"))))
    best = valid.groupBy("id").agg(F.max_by(F.struct(*vers.columns), F.col("lsn")).alias("v"))
    return best.select("v.*")
