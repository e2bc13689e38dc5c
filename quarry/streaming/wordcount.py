"""Streaming word counts over newly arriving files.

``snapshot_word_count`` keeps the running counts in Spark's state store
(checkpointed with the query) and, after every micro-batch, writes the
complete count table as one snapshot folder.  A snapshot is written under
a temporary name and renamed into place only after the write succeeded,
so readers never see a partial snapshot, and a replayed batch id finds
its snapshot already published.

``blocked_word_count`` re-reads its rule table at every micro-batch, so
rule changes apply without restarting, and merges each batch's counts
into a versioned count table kept in the checkpoint folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.session import setting
from quarry.streaming import files

# Written for null fields and read back as null; the empty token is "".
NULL_MARK = "\\N"
LINES_SCHEMA = "file_path string, line_no long, value string, modified_at timestamp"


def stream_scan_text(spark: SparkSession, directory: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Lines of newly arriving UTF-8 text files, one row per line (``value``)."""
    return spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger).text(directory)


def stream_lines(spark: SparkSession, directory: str, schema: str = LINES_SCHEMA,
                 max_files_per_trigger: int = 1) -> DataFrame:
    """Rows of newly arriving Parquet files of lines, oldest file first."""
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files_per_trigger)
            .parquet(directory))


def snapshot_name(batch_id: int) -> str:
    return f"snapshot={batch_id:010d}"


def _publish_snapshot(out_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = os.path.join(out_dir, snapshot_name(batch_id))
        if files.exists(spark, final):
            return
        tmp = os.path.join(out_dir, f"_tmp-{batch_id}-{uuid.uuid4().hex[:8]}")
        # Few files for a small table, many for a large one; streams with state have this off otherwise.
        with setting(spark, "spark.sql.adaptive.enabled", "true"):
            (batch.hint("rebalance").write.option("header", True).option("emptyValue", '""').option("nullValue", NULL_MARK)
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(tmp))
        files.rename(spark, tmp, final)
    return write


def snapshot_word_count(lines: DataFrame, out_dir: str, checkpoint: str, profile: str = "whitespace",
                        available_now: bool = True):
    """Start the checkpointed complete-mode count, one snapshot per batch."""
    counts = (lines.select(F.explode(tokens(F.col("value"), profile)).alias("value"))
              .groupBy("value").agg(F.count(F.lit(1)).alias("count")))
    w = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(_publish_snapshot(out_dir)))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def latest_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """The most recent published snapshot, read with its declared schema."""
    names = sorted(n for n in files.list_names(spark, out_dir) if n.startswith("snapshot="))
    if not names:
        return spark.createDataFrame([], "value string, count long")
    return (spark.read.schema("value string, count long").option("header", True).option("emptyValue", "")
            .option("nullValue", NULL_MARK)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv(os.path.join(out_dir, names[-1])))


def read_count_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The per-word state of the latest committed batch, read as a table."""
    st = spark.read.format("statestore").load(checkpoint)
    return st.select(F.col("key.value").alias("value"), F.col("value.count").cast("long").alias("count"))


def _merge_versions(state_dir: str, batch_id: int):
    return os.path.join(state_dir, f"v={batch_id:010d}")


def latest_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    names = sorted(n for n in files.list_names(spark, state_dir) if n.startswith("v="))
    if not names:
        return spark.createDataFrame([], "value string, count long")
    return spark.read.parquet(os.path.join(state_dir, names[-1])).select("value", "count")


def _prior_version(spark: SparkSession, state_dir: str, batch_id: int) -> DataFrame:
    """The count table as it stood before ``batch_id`` (empty at first)."""
    names = sorted(n for n in files.list_names(spark, state_dir) if n.startswith("v="))
    names = [n for n in names if n < os.path.basename(_merge_versions(state_dir, batch_id))]
    if not names:
        return spark.createDataFrame([], "value string, count long")
    return spark.read.parquet(os.path.join(state_dir, names[-1])).select("value", "count")


def _merge_counts(state_dir: str, batch_counts_fn, emit=None):
    """foreachBatch body: merge one batch's counts into the next version of
    the count table.  Its column ``added`` tells how often a word came in this
    batch; ``emit(next_version, batch_id)`` may write per-batch output from it
    before it is published.  Versions are published by rename, and a replayed
    batch id finds its version already there."""
    def merge(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        final = _merge_versions(state_dir, batch_id)
        if files.exists(spark, final):
            return
        counts = batch_counts_fn(batch).withColumn("added", F.col("count"))
        prior = _prior_version(spark, state_dir, batch_id).withColumn("added", F.lit(0).cast("long"))
        merged = prior.unionByName(counts).groupBy("value").agg(F.sum("count").alias("count"), F.sum("added").alias("added"))
        tmp = os.path.join(state_dir, f"_tmp-{batch_id}-{uuid.uuid4().hex[:8]}")
        merged.write.parquet(tmp)
        if emit is not None:
            emit(spark.read.schema(merged.schema).parquet(tmp), batch_id)
        files.rename(spark, tmp, final)
    return merge


def rolling_word_count(lines: DataFrame, out_dir: str, state_dir: str, checkpoint: str,
                       profile: str = "lower_whitespace", available_now: bool = True, tuples: bool = False):
    """Running count per word across the whole stream; every occurrence
    appends one ``word,count`` line (CSV quoting) to ``out_dir``, or with
    ``tuples`` one text line ``(word,count)``.

    A word seen ``p`` times before a batch and ``n`` times in it emits the
    counts p+1 .. p+n, expanded in bounded chunks so a frequent word is
    written by many tasks."""
    from quarry.operators.wordcount import EXPAND_CHUNK

    def batch_counts(batch: DataFrame) -> DataFrame:
        return (batch.select(F.explode(tokens(F.col("value"), profile)).alias("value"))
                .groupBy("value").agg(F.count(F.lit(1)).cast("long").alias("count")))

    def emit(counts: DataFrame, batch_id: int) -> None:
        spark = counts.sparkSession
        final = os.path.join(out_dir, f"batch={batch_id:010d}")
        if files.exists(spark, final):
            return
        n, p = F.col("n"), F.col("p")
        seen = counts.where(F.col("added") > 0).select(
            "value", F.col("added").alias("n"), (F.col("count") - F.col("added")).alias("p"))
        chunks = seen.select(
            "value", n, p, F.explode(F.sequence(F.lit(0).cast("long"),
                                                F.floor((n - 1) / EXPAND_CHUNK).cast("long"))).alias("_c"))
        chunks = chunks.repartition(F.col("value"), F.col("_c"))
        lo = p + F.col("_c") * EXPAND_CHUNK + 1
        hi = p + F.least(n, (F.col("_c") + 1) * EXPAND_CHUNK)
        updates = chunks.select("value", F.explode(F.sequence(lo, hi)).alias("count"))
        tmp = os.path.join(out_dir, f"_tmp-{batch_id}-{uuid.uuid4().hex[:8]}")
        if tuples:
            updates.select(F.concat(F.lit("("), "value", F.lit(","), "count", F.lit(")"))).write.text(tmp)
            files.rename(spark, tmp, final)
            return
        (updates.write.option("emptyValue", '""').option("nullValue", NULL_MARK)
         .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(tmp))
        files.rename(spark, tmp, final)

    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        _merge_counts(state_dir, batch_counts, emit))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()


def read_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every update line written by ``rolling_word_count`` (published batches only)."""
    names = [n for n in files.list_names(spark, out_dir) if n.startswith("batch=")]
    if not names:
        return spark.createDataFrame([], "value string, count long")
    return (spark.read.schema("value string, count long").option("emptyValue", "").option("nullValue", NULL_MARK)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
            .csv([os.path.join(out_dir, n) for n in names]))


def read_tuple_updates(spark: SparkSession, out_dir: str) -> DataFrame:
    """The ``(word,count)`` lines written by ``rolling_word_count`` with ``tuples`` (published batches only)."""
    names = [n for n in files.list_names(spark, out_dir) if n.startswith("batch=")]
    if not names:
        return spark.createDataFrame([], "value string, count long")
    # The count is what follows the last comma; words may hold any character but line ends.
    lines = spark.read.text([os.path.join(out_dir, n) for n in names])
    count = F.rtrim(F.substring_index("value", ",", -1), F.lit(")"))
    word = F.substring("value", F.lit(2), F.length("value") - F.length(count) - 3)
    return lines.select(word.alias("value"), count.cast("long").alias("count"))


def blocked_word_count(lines: DataFrame, rules_path: str, state_dir: str, checkpoint: str,
                       available_now: bool = True):
    """Word count that withholds words on the block list active when each
    line's file arrived; the rule table is re-read every micro-batch."""
    def batch_counts(batch: DataFrame) -> DataFrame:
        spark = batch.sparkSession
        rules = spark.read.parquet(rules_path).where(F.col("kind") == "block").select(
            F.lower(F.trim("pattern")).alias("value"), "active_from", "active_to")
        toks = batch.select("modified_at", F.explode(tokens(F.col("value"), "nonword")).alias("value"))
        active = (F.col("r.active_from") <= F.col("t.modified_at")) & \
            (F.col("r.active_to").isNull() | (F.col("t.modified_at") < F.col("r.active_to")))
        kept = toks.alias("t").join(rules.alias("r"), (F.col("t.value") == F.col("r.value")) & active, "left_anti")
        return kept.groupBy("value").agg(F.count(F.lit(1)).alias("count"))
    w = lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(_merge_counts(state_dir, batch_counts))
    if available_now:
        w = w.trigger(availableNow=True)
    return w.start()
