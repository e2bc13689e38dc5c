"""Session construction and the shared work folder.

Jobs that must cut lineage or persist intermediate state write into the
folder named by ``spark.checkpoint.dir``.  On a cluster that folder is shared
storage; the library only falls back to a fresh local folder when Spark runs
in local mode and nothing is configured.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import SparkConf
from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(master: str | None = None, app: str = "quarry",
                shuffle_partitions: int | None = None, conf: dict | None = None) -> SparkSession:
    """Build (or reuse) a session with the settings every job relies on.

    Without ``master`` the launcher's choice stands (``spark-submit
    --master``, ``spark.master``); a plain Python process runs locally."""
    builder = SparkSession.builder.appName(app)
    if master is None and not SparkConf().get("spark.master"):
        master = "local[*]"
    if master is not None:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the settings the jobs depend on for a session built elsewhere."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


_LOCAL_ROOTS: dict[str, str] = {}


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables."""
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or _LOCAL_ROOTS.get(context.applicationId)
    if not root:
        root = context.getCheckpointDir()
    if not root:
        if not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
        root = _LOCAL_ROOTS[context.applicationId] = tempfile.mkdtemp(prefix="quarry-work-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    if root.startswith("file:"):
        root = "/" + root[len("file:"):].lstrip("/")
    return root


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and continue from there."""
    work_root(df.sparkSession)
    return df.checkpoint(eager=True)


def free_unused(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files and checkpoints that no table refers to any more.

    Spark's cleaner waits for the driver to collect garbage.  A job of many small
    rounds makes little of it, so its files would otherwise pile up until the end."""
    spark.sparkContext._jvm.java.lang.System.gc()


def scratch(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the work root for one run of a job."""
    path = os.path.join(work_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")
    return path


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Hold one session setting for the jobs run inside the block, then restore it."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (pandas UDFs and
    grouped maps) by adding a zip of it to the session, once per session.

    The zip is the driver's own temporary file; Spark serves it to the
    executors, so no shared storage is involved."""
    key = spark.sparkContext.applicationId
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out = os.path.join(os.path.realpath(tempfile.mkdtemp(prefix="quarry-pkg-")), "quarry-pkg.zip")
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as z:
        for base, _, files in os.walk(pkg_dir):
            for f in files:
                if f.endswith((".py", ".sql")):
                    full = os.path.join(base, f)
                    z.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    spark.sparkContext.addPyFile(out)
    _SHIPPED.add(key)
