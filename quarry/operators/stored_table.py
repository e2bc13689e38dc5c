"""Tables that change without readers ever seeing a half-done change.

A table is a folder of Parquet files with numbered lists of the parts that belong to it.
A change writes new files beside the old ones and then publishes the next list in one
atomic step.  Readers use the newest list, so they see all of a change or nothing of it;
of two writers at once, one fails and can try again.  Files of earlier versions stay
readable until whoever owns the folder clears it.
"""

from __future__ import annotations

import json
import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import cut_lineage
from quarry.streaming import files

TARGET_FILE_BYTES = 128 * 1024 * 1024


class StoredTable:
    """A table under ``path``, split into parts by one partition column."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def versions(self) -> list[int]:
        names = files.list_names(self.spark, os.path.join(self.path, "versions"))
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def parts(self, version: int | None = None) -> dict[str, str]:
        """Part name (``column=value``) to the folder that holds it, in one version or the newest."""
        known = self.versions()
        if not known:
            return {}
        name = f"{version or known[-1]:010d}.json"
        return json.loads(files.read_text(self.spark, os.path.join(self.path, "versions", name)))

    def publish(self, parts: dict[str, str], after: int) -> int:
        """Make ``parts`` the version that follows ``after``; fails if another writer came first."""
        text = json.dumps(parts, sort_keys=True)
        files.publish_text(self.spark, os.path.join(self.path, "versions", f"{after + 1:010d}.json"), text)
        return after + 1

    def read(self, version: int | None = None, parts: list[str] | None = None) -> DataFrame | None:
        """The table, or some of its parts, with the partition column; ``None`` if there are none."""
        found: dict[str, list[str]] = {}
        for name, base in self.parts(version).items():
            if parts is None or name in parts:
                found.setdefault(base, []).append(os.path.join(base, name))
        frames = [self.spark.read.option("basePath", base).parquet(*paths) for base, paths in sorted(found.items())]
        whole = frames[0] if frames else None
        for frame in frames[1:]:
            whole = whole.unionByName(frame)
        return whole

    def _write(self, rows: DataFrame, column: str) -> dict[str, str]:
        base = os.path.join(self.path, "data", uuid.uuid4().hex)
        rows.write.partitionBy(column).parquet(base)
        return {name: base for name in files.list_names(self.spark, base) if name.startswith(f"{column}=")}

    def adopt(self, folder: str, column: str) -> int:
        """Take the files of a folder partitioned by ``column`` as the first version."""
        names = [n for n in files.list_names(self.spark, folder) if n.startswith(f"{column}=")]
        return self.publish({name: folder for name in names}, 0)

    def merge(self, changes: DataFrame, key: str, order: list[str], buckets: int = 16) -> int:
        """Bring in changes: of all rows of a key, stored and new, the last by ``order`` stays.

        Only buckets of keys with news are written again, and changes that the table has
        seen already make no new version.  ``order`` must rank the changes of a key without
        ties.  ``buckets`` holds for the first merge and stays; a bucket should fit one task."""
        versions = self.versions()
        known = self.parts()
        if known:
            buckets = int(next(iter(known)).split("=")[1].split("-")[1])
        label = F.concat(F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string"), F.lit(f"-{buckets}"))
        last = F.max_by(F.struct(*changes.columns), F.struct(*order)).alias("row")
        news = changes.groupBy(key).agg(last).select("row.*").withColumn("bucket", label)
        stored = self.read() if known else None
        if stored is not None:
            seen = stored.select(key, "bucket", F.struct(*order).alias("_seen"))
            news = news.join(seen, [key, "bucket"], "left").where(F.col("_seen").isNull() | (F.struct(*order) > F.col("_seen"))).drop("_seen")
        news = cut_lineage(news)
        changed = [f"bucket={r.bucket}" for r in news.select("bucket").distinct().collect()]
        if not changed:
            return versions[-1] if versions else 0
        stored = self.read(parts=changed) if known else None
        if stored is not None:
            news = stored.join(news.select(key, "bucket"), [key, "bucket"], "left_anti").unionByName(news)
        return self.publish(known | self._write(news.repartition("bucket"), "bucket"), versions[-1] if versions else 0)

    def follow(self, changes: DataFrame, key: str, order: list[str], checkpoint: str, available_now: bool = True):
        """Merge every micro-batch of a stream of changes; one that runs again after a failure changes nothing."""
        writer = changes.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
            lambda batch, _: StoredTable(batch.sparkSession, self.path).merge(batch, key, order) and None)
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> int:
        """Write every part as files of about ``target_bytes``, and switch to them once all are complete."""
        version, known = self.versions()[-1], self.parts()
        column = next(iter(known)).split("=")[0]
        size = {name: files.total_bytes(self.spark, os.path.join(base, name)) for name, base in known.items()}
        # One row for each part of the table.
        shares = self.spark.createDataFrame(
            [(name, max(1, math.ceil(n / target_bytes))) for name, n in size.items()], "_part string, _files int")
        rows = self.read()
        part = F.concat(F.lit(f"{column}="), F.coalesce(F.col(column).cast("string"), F.lit("__HIVE_DEFAULT_PARTITION__")))
        spread = rows.withColumn("_part", part).join(F.broadcast(shares), "_part") \
            .withColumn("_slot", F.pmod(F.xxhash64(*rows.columns), F.col("_files"))).repartition(column, "_slot")
        return self.publish(self._write(spread.drop("_part", "_files", "_slot"), column), version)
