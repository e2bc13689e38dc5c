"""Row-pattern jobs over share price ticks: V shapes (fall then rise),
three strictly rising ticks within ten seconds, and price jumps not
followed by a lower price within a minute.

Both sequences are row patterns (``quarry.operators.row_patterns``), searched in short
stretches, so a symbol with a tenth of all ticks is still scanned by many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import sequence as seq
from quarry.operators.row_patterns import match_rows
from quarry.sources.tables import read_table

SEC = 1_000_000
HOUR = 3600 * SEC


def ticks_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "ticks").distinct()


def tick_order() -> list:
    """Per-symbol order: rowtime, then price, then tax (ascending puts nulls first)."""
    return [F.col("rowtime"), F.col("price"), F.col("tax")]


def ticks_v_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Start row, one or more falling rows (greedy), then a rise above the bottom, which may start the next V."""
    return match_rows(
        ticks_unique(spark, base_dir), ["symbol"], ["rowtime", "price", "tax"], "START DOWN+ UP",
        {"DOWN": "price < prev_price", "UP": "price > prev_price"},
        {"start_ts": ("START", "first", "rowtime"), "bottom_ts": ("DOWN", "last", "rowtime"), "end_ts": ("UP", "last", "rowtime"),
         "start_price": ("START", "first", "price"), "bottom_price": ("DOWN", "last", "price"), "end_price": ("UP", "last", "price")},
        look=["price"], skip=("to last", "UP"))


def ticks_rise_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three consecutive strictly rising ticks within ten seconds; matches never overlap."""
    return match_rows(
        ticks_unique(spark, base_dir), ["symbol"], ["rowtime", "price", "tax"], "LOW MIDDLE HIGH",
        {"MIDDLE": "price > prev_price", "HIGH": "price > prev_price"},
        {"start_ts": ("LOW", "first", "rowtime"), "end_ts": ("HIGH", "last", "rowtime"),
         "start_price": ("LOW", "first", "price"), "end_price": ("HIGH", "last", "price")},
        look=["price"], within=("rowtime", 10 * SEC))


def ticks_jump_without_drop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Jumps of at least 3 with no lower price in the following sixty seconds.

    The forward range is evaluated per (symbol, hour); every tick is also
    copied into the previous hour as context for that hour's last minute."""
    n = seq.neighbours(ticks_unique(spark, base_dir), ["symbol"], tick_order(), ["price"])
    n = n.withColumn("t", F.unix_micros("rowtime")).withColumn("_h", F.floor(F.col("t") / HOUR))
    own = n.withColumn("_own", F.lit(True))
    ctx = n.withColumn("_h", F.col("_h") - 1).withColumn("_own", F.lit(False))
    w = Window.partitionBy("symbol", "_h").orderBy("t").rangeBetween(1, 60 * SEC)
    both = own.unionByName(ctx).withColumn("min_after", F.min("price").over(w))
    jumps = both.where(F.col("_own") & (F.col("price") >= F.col("prev_price") + 3)
                       & (F.col("min_after").isNull() | (F.col("min_after") >= F.col("price"))))
    return jumps.select("symbol", "rowtime", "price", "prev_price")


_ORDERED = """
WITH t AS (SELECT DISTINCT * FROM ticks),
o AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY rowtime, price, tax NULLS FIRST) AS i FROM t)
"""

TICKS_JUMP_WITHOUT_DROP_SQL = _ORDERED + """,
p AS (SELECT *, lag(price) OVER (PARTITION BY symbol ORDER BY i) AS prev_price FROM o)
SELECT symbol, rowtime, price, prev_price FROM p j
WHERE price >= prev_price + 3 AND NOT EXISTS (
  SELECT 1 FROM o x WHERE x.symbol = j.symbol AND x.rowtime > j.rowtime
    AND x.rowtime <= j.rowtime + INTERVAL 60 SECOND AND x.price < j.price)
"""

TICKS_V_SHAPE_SQL = _ORDERED + """,
p AS (SELECT *, lag(price) OVER w AS pp, lead(price) OVER w AS np, lead(rowtime) OVER w AS nt
      FROM o WINDOW w AS (PARTITION BY symbol ORDER BY i)),
g AS (SELECT *, sum(CASE WHEN pp IS NOT NULL AND price < pp THEN 0 ELSE 1 END)
                  OVER (PARTITION BY symbol ORDER BY i ROWS UNBOUNDED PRECEDING) AS grp FROM p),
a AS (SELECT symbol, grp, count(*) AS n, arg_min(rowtime, i) AS start_ts, arg_min(price, i) AS start_price,
             arg_max(rowtime, i) AS bottom_ts, arg_max(price, i) AS bottom_price, arg_max(nt, i) AS end_ts,
             arg_max(np, i) AS end_price
      FROM g GROUP BY symbol, grp)
SELECT symbol, start_ts, bottom_ts, end_ts, start_price, bottom_price, end_price FROM a
WHERE n >= 2 AND end_price > bottom_price
"""

TICKS_RISE_SEQUENCE_SQL = """
WITH RECURSIVE t AS (SELECT DISTINCT * FROM ticks),
o AS (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY rowtime, price, tax NULLS FIRST) AS i FROM t),
c AS (SELECT a.symbol, a.i, a.rowtime AS start_ts, x.rowtime AS end_ts, a.price AS start_price, x.price AS end_price
      FROM o a JOIN o b ON b.symbol = a.symbol AND b.i = a.i + 1 JOIN o x ON x.symbol = a.symbol AND x.i = a.i + 2
      WHERE a.price < b.price AND b.price < x.price AND x.rowtime - a.rowtime <= INTERVAL 10 SECOND),
pick(symbol, i) AS (
  SELECT symbol, min(i) FROM c GROUP BY symbol
  UNION ALL
  SELECT p.symbol, (SELECT min(c.i) FROM c WHERE c.symbol = p.symbol AND c.i >= p.i + 3)
  FROM pick p WHERE p.i IS NOT NULL)
SELECT c.symbol, c.start_ts, c.end_ts, c.start_price, c.end_price FROM c JOIN pick USING (symbol, i)
"""


def ticks_daily_bars(spark: SparkSession, base_dir: str) -> DataFrame:
    """Open, high, low and close of each share and day, and the deepest fall from an earlier price."""
    t = read_table(spark, base_dir, "ticks").select("symbol", "rowtime", "price", "tax").distinct() \
        .withColumn("day", F.to_date("rowtime"))
    so_far = Window.partitionBy("symbol", "day").orderBy("rowtime", "price", "tax").rowsBetween(Window.unboundedPreceding, 0)
    place = F.struct("rowtime", "price", "tax")
    return t.withColumn("fall", F.max("price").over(so_far) - F.col("price")).groupBy("symbol", "day").agg(
        F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", place).alias("close"), F.count(F.lit(1)).alias("n_ticks"), F.max("fall").alias("max_drawdown"))


TICKS_DAILY_BARS_SQL = """
WITH t AS (SELECT DISTINCT symbol, rowtime, price, tax, rowtime::DATE AS day FROM ticks),
n AS (SELECT *, row_number() OVER (PARTITION BY symbol, day ORDER BY rowtime, price NULLS FIRST, tax NULLS FIRST) AS i FROM t),
f AS (SELECT a.symbol, a.day, max(a.price - b.price) AS fall FROM n a JOIN n b
      ON a.symbol IS NOT DISTINCT FROM b.symbol AND a.day = b.day AND a.i <= b.i GROUP BY ALL)
SELECT n.symbol, n.day, arg_min(price, i) AS open, max(price) AS high, min(price) AS low, arg_max(price, i) AS close,
       count(*)::BIGINT AS n_ticks, any_value(fall) AS max_drawdown
FROM n JOIN f ON n.symbol IS NOT DISTINCT FROM f.symbol AND n.day = f.day GROUP BY n.symbol, n.day
"""
