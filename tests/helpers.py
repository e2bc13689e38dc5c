"""Build small invented tables as Parquet folders so jobs can be run on them."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import DataFrame


def table_dir(spark, tables: dict[str, DataFrame | tuple]) -> str:
    """Write each table to ``<dir>/<name>.parquet`` and return ``<dir>``."""
    d = tempfile.mkdtemp(prefix="quarry-tables-")
    for name, t in tables.items():
        df = t if isinstance(t, DataFrame) else spark.createDataFrame(t[0], t[1])
        df.write.parquet(os.path.join(d, f"{name}.parquet"))
    return d


def rows(df, *cols):
    sel = df.select(*cols) if cols else df
    return sorted(tuple(r) for r in sel.collect())
