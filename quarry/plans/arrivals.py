"""Stream semantics of the bid, run and log feeds computed exactly in batch.

The feeds are processed as micro-batches by arrival hour.  Each job here
derives, with ordinary DataFrame operations, what the matching streaming
job in ``quarry.streaming`` produces once its input is exhausted:
watermarks are per-batch maxima carried forward over a small table of one
row per batch, so late-row decisions are exact and parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import sequence as seq
from quarry.plans.bids import with_supplier
from quarry.plans.changelog import PRODUCTS_UPSERT_SQL, current_products
from quarry.sources.tables import read_table

MIN = 60 * 1000 * 1000
HOUR = 60 * MIN


def first_arrivals(bids: DataFrame) -> DataFrame:
    """One row per bid_id: the earliest delivery, with its arrival-hour batch."""
    b = bids.groupBy("bid_id").agg(F.min_by(F.struct(*bids.columns), F.col("arrived_at")).alias("r")).select("r.*")
    return b.withColumn("batch_start", F.date_trunc("hour", "arrived_at"))


def batch_watermarks(rows: DataFrame, delay_us: int) -> DataFrame:
    """Per arrival batch: the largest event time of all earlier batches minus
    ``delay_us`` (null for the first batch).  One row per batch."""
    per = rows.groupBy("batch_start").agg(F.max("bidtime").alias("_m"))
    w = Window.orderBy("batch_start").rowsBetween(Window.unboundedPreceding, -1)
    return per.select("batch_start", F.timestamp_micros(F.unix_micros(F.max("_m").over(w)) - delay_us)
                      .alias("wm"))


def bids_watermark_agg(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute totals of bids not later than the 30-minute watermark."""
    b = first_arrivals(read_table(spark, base_dir, "bids"))
    wm = batch_watermarks(b, 30 * MIN)
    kept = b.join(F.broadcast(wm), "batch_start").where(F.col("wm").isNull() | (F.col("bidtime") >= F.col("wm")))
    g = kept.groupBy(F.window("bidtime", "10 minutes").alias("w")).agg(
        F.count(F.lit(1)).alias("n_bids"), F.sum("price").alias("sum_price"))
    return g.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n_bids",
                    F.col("sum_price").cast("decimal(20,2)"))


def route_late(b: DataFrame, lateness_us: int = HOUR) -> DataFrame:
    """Status per first arrival: invalid, on_time, late_accepted or too_late."""
    wm = batch_watermarks(b, 0)
    j = b.join(F.broadcast(wm), "batch_start")
    end = F.window("bidtime", "10 minutes").end
    status = (F.when(F.col("price").isNull() | F.col("supplier_id").isNull(), "invalid")
              .when(F.col("wm").isNull() | (F.col("bidtime") >= F.col("wm")), "on_time")
              .when(F.unix_micros(end) + lateness_us > F.unix_micros("wm"), "late_accepted")
              .otherwise("too_late"))
    return j.withColumn("status", status)


def bids_route_late(spark: SparkSession, base_dir: str) -> DataFrame:
    b = first_arrivals(read_table(spark, base_dir, "bids"))
    return route_late(b).select("bid_id", "batch_start", "status")


def _supplier_bids(spark, base_dir):
    return with_supplier(read_table(spark, base_dir, "bids").dropDuplicates(["bid_id"])).select(
        "bid_id", "supplier_id", "bidtime", "price")


def supplier_state_ttl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count held in per-supplier state that expires after an hour without a bid."""
    b = _supplier_bids(spark, base_dir)
    order = [F.col("bidtime"), F.col("bid_id")]
    n = seq.neighbours(b, ["supplier_id"], order, ["bidtime"])
    gap = F.unix_micros("bidtime") - F.unix_micros("prev_bidtime")
    n = n.withColumn("opens", F.when(F.col("prev_bidtime").isNull() | (gap > HOUR), 1).otherwise(0))
    p = seq.running_aggregates(n, ["supplier_id"], order, {"period": "opens"}, count_out=None)
    c = seq.running_aggregates(p, ["supplier_id", "period"], order, {}, count_out="count_in_state")
    return c.select("bid_id", "supplier_id", "count_in_state")


def supplier_inactivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per supplier, active periods whose one-hour inactivity timer fired."""
    b = _supplier_bids(spark, base_dir)
    last = b.select(F.max("bidtime")).scalar()
    s = seq.gap_sessions(b, ["supplier_id"], "bidtime", "bid_id", HOUR).groupBy("supplier_id", "session").agg(
        F.min("bidtime").alias("first_bidtime"), F.max("bidtime").alias("last_bidtime"),
        F.count(F.lit(1)).alias("n_bids"))
    s = s.withColumn("fired_at", F.col("last_bidtime") + F.expr("INTERVAL 1 HOUR"))
    return s.where(F.col("fired_at") <= last).select("supplier_id", "first_bidtime", "last_bidtime", "n_bids",
                                                     "fired_at")


def bids_enrich_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bid with the current product's name and list price (lookup join)."""
    b = read_table(spark, base_dir, "bids").dropDuplicates(["bid_id"])
    p = current_products(spark, base_dir).select(F.col("id").cast("string").alias("item"),
                                                F.col("name").alias("product_name"),
                                                F.col("price").alias("list_price"))
    j = b.join(p, "item", "left")
    return j.select("bid_id", "item", "product_name", "list_price",
                    (F.col("price") > F.col("list_price")).alias("over_list"))


def run_log_join(runs: DataFrame, logs: DataFrame) -> DataFrame:
    """Runs left-joined with their log lines logged within an hour of the start."""
    r = runs.select("run_id", "framework", "started_at")
    l = logs.dropDuplicates(["run_id", "seq"]).select(F.col("run_id").alias("lr"), "seq", "logged_at")
    cond = (r.run_id == l.lr) & (l.logged_at >= r.started_at) & \
           (l.logged_at <= r.started_at + F.expr("INTERVAL 1 HOUR"))
    j = r.join(l, cond, "left")
    delay = F.floor((F.unix_micros("logged_at") - F.unix_micros("started_at")) / 1000)
    return j.select("run_id", "seq", "framework", "logged_at", delay.cast("long").alias("delay_ms"))


def run_log_stream_join(spark: SparkSession, base_dir: str) -> DataFrame:
    return run_log_join(read_table(spark, base_dir, "runs"), read_table(spark, base_dir, "build_logs"))


_FIRST = """
WITH b AS (SELECT *, date_trunc('hour', arrived_at) AS batch_start FROM (
             SELECT *, row_number() OVER (PARTITION BY bid_id ORDER BY arrived_at) AS rn FROM bids) WHERE rn = 1),
per AS (SELECT batch_start, max(bidtime) AS m FROM b GROUP BY batch_start),
wm AS (SELECT batch_start, max(m) OVER (ORDER BY batch_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS m
       FROM per)
"""

BIDS_WATERMARK_AGG_SQL = _FIRST + """
SELECT time_bucket(INTERVAL 10 MINUTE, bidtime) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, bidtime) + INTERVAL 10 MINUTE AS window_end,
       count(*)::BIGINT AS n_bids, sum(price)::DECIMAL(20,2) AS sum_price
FROM b JOIN wm USING (batch_start) WHERE wm.m IS NULL OR bidtime >= wm.m - INTERVAL 30 MINUTE GROUP BY 1, 2
"""

BIDS_ROUTE_LATE_SQL = _FIRST + """
SELECT bid_id, batch_start,
       CASE WHEN price IS NULL OR supplier_id IS NULL THEN 'invalid'
            WHEN wm.m IS NULL OR bidtime >= wm.m THEN 'on_time'
            WHEN time_bucket(INTERVAL 10 MINUTE, bidtime) + INTERVAL 70 MINUTE > wm.m THEN 'late_accepted'
            ELSE 'too_late' END AS status
FROM b JOIN wm USING (batch_start)
"""

SUPPLIER_STATE_TTL_SQL = """
WITH b AS (SELECT bid_id, bidtime, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
n AS (SELECT *, CASE WHEN lag(bidtime) OVER w IS NULL OR bidtime - lag(bidtime) OVER w > INTERVAL 1 HOUR
                     THEN 1 ELSE 0 END AS opens
      FROM b WINDOW w AS (PARTITION BY s ORDER BY bidtime, bid_id)),
p AS (SELECT *, sum(opens) OVER (PARTITION BY s ORDER BY bidtime, bid_id ROWS UNBOUNDED PRECEDING) AS period FROM n)
SELECT bid_id, s AS supplier_id,
       row_number() OVER (PARTITION BY s, period ORDER BY bidtime, bid_id)::BIGINT AS count_in_state
FROM p
"""

SUPPLIER_INACTIVITY_SQL = """
WITH b AS (SELECT bid_id, bidtime, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
n AS (SELECT *, CASE WHEN lag(bidtime) OVER w IS NULL OR bidtime - lag(bidtime) OVER w > INTERVAL 1 HOUR
                     THEN 1 ELSE 0 END AS opens
      FROM b WINDOW w AS (PARTITION BY s ORDER BY bidtime)),
p AS (SELECT *, sum(opens) OVER (PARTITION BY s ORDER BY bidtime ROWS UNBOUNDED PRECEDING) AS period FROM n),
g AS (SELECT s, min(bidtime) AS first_bidtime, max(bidtime) AS last_bidtime, count(*)::BIGINT AS n_bids
      FROM p GROUP BY s, period)
SELECT s AS supplier_id, first_bidtime, last_bidtime, n_bids, last_bidtime + INTERVAL 1 HOUR AS fired_at FROM g
WHERE last_bidtime + INTERVAL 1 HOUR <= (SELECT max(bidtime) FROM b)
"""

RUN_LOG_STREAM_JOIN_SQL = """
WITH l AS (SELECT DISTINCT ON (run_id, seq) * FROM build_logs)
SELECT r.run_id, l.seq, r.framework, l.logged_at, (epoch_us(l.logged_at) - epoch_us(r.started_at)) // 1000 AS delay_ms
FROM runs r LEFT JOIN l ON r.run_id = l.run_id AND l.logged_at >= r.started_at
 AND l.logged_at <= r.started_at + INTERVAL 1 HOUR
"""

BIDS_ENRICH_PRODUCTS_SQL = f"""
WITH p AS ({PRODUCTS_UPSERT_SQL}),
b AS (SELECT DISTINCT ON (bid_id) * FROM bids)
SELECT b.bid_id, b.item, p.name AS product_name, p.price AS list_price, b.price > p.price AS over_list
FROM b LEFT JOIN p ON b.item = CAST(p.id AS VARCHAR)
"""
