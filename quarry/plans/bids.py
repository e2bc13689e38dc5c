"""Event-time jobs over the auction ``bids`` table: tumbling, sliding and
cumulating windows, sessions, per-window top-n, cascaded windows, count
windows, eviction, running totals, trailing ranges, ranking and scaling.

Repeated deliveries share a ``bid_id`` and are exact copies, so each job
first keeps one row per ``bid_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import sequence as seq
from quarry.sources.tables import read_table

MIN = 60 * 1000 * 1000  # one minute in microseconds
HOUR = 60 * MIN


def bids_unique(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per bid_id."""
    return read_table(spark, base_dir, "bids").dropDuplicates(["bid_id"])


def with_supplier(df: DataFrame) -> DataFrame:
    """Supplier ids trimmed and upper-cased; bids without a supplier left out."""
    return (df.withColumn("supplier_id", F.upper(F.trim(F.col("supplier_id"))))
              .where(F.col("supplier_id").isNotNull()))


def _window_totals(df: DataFrame, win) -> DataFrame:
    return (df.groupBy(win.alias("w"))
              .agg(F.count(F.lit(1)).alias("n_bids"), F.sum("price").alias("sum_price"))
              .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "n_bids", F.col("sum_price").cast("decimal(20,2)")))


def bids_tumble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bid count and exact price sum per ten-minute window."""
    return _window_totals(bids_unique(spark, base_dir), F.window("bidtime", "10 minutes"))


def bids_hop(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten-minute windows sliding every five minutes."""
    return _window_totals(bids_unique(spark, base_dir), F.window("bidtime", "10 minutes", "5 minutes"))


def cumulate_ends(ts_col: str, step_us: int, size_us: int):
    """Ends of the cumulating windows a timestamp belongs to."""
    t = F.unix_micros(F.col(ts_col))
    first_end = t - F.pmod(t, F.lit(step_us)) + F.lit(step_us)
    period_end = t - F.pmod(t, F.lit(size_us)) + F.lit(size_us)
    return F.explode(F.sequence(first_end, period_end, F.lit(step_us)))


def bids_cumulate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running totals within each ten-minute period, reported every two minutes."""
    b = bids_unique(spark, base_dir).select("bidtime", "price")
    e = b.select("price", cumulate_ends("bidtime", 2 * MIN, 10 * MIN).alias("end_us"))
    g = e.groupBy("end_us").agg(F.count(F.lit(1)).alias("n_bids"), F.sum("price").alias("sum_price"))
    return g.select(
        F.timestamp_micros(F.col("end_us") - 1 - F.pmod(F.col("end_us") - 1, F.lit(10 * MIN))).alias("window_start"),
        F.timestamp_micros("end_us").alias("window_end"), "n_bids",
        F.col("sum_price").cast("decimal(20,2)"))


def supplier_sessions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sessions per supplier closing after more than thirty minutes without a bid."""
    b = with_supplier(bids_unique(spark, base_dir)).select("supplier_id", "bid_id", "bidtime", "price")
    s = seq.gap_sessions(b, ["supplier_id"], "bidtime", "bid_id", 30 * MIN)
    g = s.groupBy("supplier_id", "session").agg(
        F.min("bidtime").alias("session_start"), F.max("bidtime").alias("_last"),
        F.count(F.lit(1)).alias("n_bids"), F.sum("price").alias("sum_price"))
    return g.select("supplier_id", "session_start",
                    (F.col("_last") + F.expr("INTERVAL 30 MINUTES")).alias("session_end"), "n_bids",
                    F.col("sum_price").cast("decimal(20,2)"))


def _supplier_windows(spark, base_dir, size: str) -> DataFrame:
    b = with_supplier(bids_unique(spark, base_dir))
    return b.groupBy("supplier_id", F.window("bidtime", size).alias("w")).agg(
        F.sum("price").alias("sum_price"), F.count(F.lit(1)).alias("n_bids"))


def bids_window_top3(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three suppliers with the highest price totals in every ten-minute window."""
    g = _supplier_windows(spark, base_dir, "10 minutes").where(F.col("sum_price").isNotNull())
    w = Window.partitionBy("w").orderBy(F.col("sum_price").desc(), F.col("supplier_id").asc())
    ranked = g.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return ranked.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         F.col("rank").cast("int"), "supplier_id",
                         F.col("sum_price").cast("decimal(20,2)"), "n_bids")


def bids_cascade(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly supplier totals folded from the ten-minute window results."""
    fine = _supplier_windows(spark, base_dir, "10 minutes")
    coarse = fine.groupBy("supplier_id", F.window(F.col("w.start"), "1 hour").alias("h")).agg(
        F.sum("sum_price").alias("sum_price"), F.sum("n_bids").alias("n_bids"),
        F.count(F.lit(1)).alias("n_windows"))
    return coarse.select(F.col("h.start").alias("hour_start"), "supplier_id",
                         F.col("sum_price").cast("decimal(20,2)"), F.col("n_bids").cast("long"),
                         F.col("n_windows").cast("long"))


def bids_count_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Statistics over every complete block of one hundred consecutive bids per supplier."""
    b = with_supplier(bids_unique(spark, base_dir)).select("supplier_id", "bidtime", "bid_id", "price")
    pos = seq.position_in_key(b, ["supplier_id"], [F.col("bidtime"), F.col("bid_id")])
    g = pos.groupBy("supplier_id", (F.floor(F.col("pos") / 100) + 1).alias("block_no")).agg(
        F.count(F.lit(1)).alias("_n"), F.min("bidtime").alias("first_bidtime"),
        F.max("bidtime").alias("last_bidtime"), F.sum("price").alias("sum_price"),
        F.max("price").alias("max_price"))
    return g.where(F.col("_n") == 100).select(
        "supplier_id", F.col("block_no").cast("long"), "first_bidtime", "last_bidtime",
        F.col("sum_price").cast("decimal(20,2)"), F.col("max_price").cast("decimal(10,2)"))


def bids_window_evict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Average price of only the last ten bids per supplier in each hourly window."""
    b = with_supplier(bids_unique(spark, base_dir)).withColumn("w", F.window("bidtime", "1 hour"))
    w = Window.partitionBy("w", "supplier_id").orderBy(F.col("bidtime").desc(), F.col("bid_id").desc())
    kept = b.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= 10)
    return kept.groupBy(F.col("w.start").alias("window_start"), "supplier_id").agg(
        F.count(F.lit(1)).alias("n_kept"), F.avg(F.col("price").cast("double")).alias("avg_price"))


def supplier_running_total(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running bid count and price total per supplier after every bid."""
    b = with_supplier(bids_unique(spark, base_dir)).select("bid_id", "supplier_id", "bidtime", "price")
    r = seq.running_aggregates(b, ["supplier_id"], [F.col("bidtime"), F.col("bid_id")],
                               {"running_sum": "price"}, count_out="running_count")
    return r.select("bid_id", "supplier_id", "running_count", F.col("running_sum").cast("decimal(20,2)"))


def bids_trailing_hour(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per bid, the supplier's bid count and price total over [t - 1 h, t].

    Each bid is placed in its own hour bucket and, as context, in the next
    one, so the range frame is evaluated per (supplier, hour) and a hot
    supplier is split by hour.
    """
    b = with_supplier(bids_unique(spark, base_dir)).select(
        "bid_id", "supplier_id", "price", F.unix_micros("bidtime").alias("t"))
    b = b.withColumn("_h", F.floor(F.col("t") / HOUR))
    own = b.withColumn("_own", F.lit(True))
    ctx = b.withColumn("_h", F.col("_h") + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(ctx)
    w = Window.partitionBy("supplier_id", "_h").orderBy("t").rangeBetween(-HOUR, 0)
    out = both.withColumn("n_hour", F.count(F.lit(1)).over(w)).withColumn("sum_hour", F.sum("price").over(w))
    return out.where("_own").select("bid_id", "supplier_id", F.col("n_hour").cast("long"),
                                    F.col("sum_hour").cast("decimal(20,2)"))


def bids_daily_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price ranks of each supplier's bids within a day, and the previous bid's price.

    A (supplier, day) group may be very large, so nothing sorts a whole
    group in one task: ranks come from per-price counts and their running
    sums, row numbers from positions in a range-partitioned order, and the
    previous price from the neighbour scan."""
    b = with_supplier(bids_unique(spark, base_dir)).withColumn("day", F.to_date("bidtime")) \
        .select("bid_id", "supplier_id", "day", "price", "bidtime")
    keys = ["supplier_id", "day"]
    by_price = [F.col("price").desc_nulls_last()]
    per_price = b.groupBy(*keys, "price").agg(F.count(F.lit(1)).alias("c_"))
    ranks = seq.running_aggregates(per_price, keys, by_price, {"cum_": "c_"}, count_out="dense")
    ranks = ranks.select(*keys, "price", (F.col("cum_") - F.col("c_") + 1).cast("int").alias("price_rank"),
                         F.col("dense").cast("int"))
    rows = seq.position_in_key(b.select("bid_id", *keys, "price"), keys, by_price + [F.col("bid_id")], out="row_no")
    prev = seq.neighbours(b.select("bid_id", *keys, "bidtime", "price"), keys, [F.col("bidtime"), F.col("bid_id")],
                          ["price"])
    out = seq.join_null_safe(rows, ranks, keys + ["price"]).join(prev.select("bid_id", "prev_price"), "bid_id")
    return out.select("bid_id", "supplier_id", "day", "price_rank", "dense",
                      (F.col("row_no") + 1).cast("int").alias("row_no"), "prev_price")


def supplier_price_median(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact median price per supplier from positions in a range-partitioned sort."""
    b = with_supplier(bids_unique(spark, base_dir)).where(F.col("price").isNotNull()) \
        .select("supplier_id", "price", "bid_id")
    pos = seq.position_in_key(b, ["supplier_id"], [F.col("price"), F.col("bid_id")])
    n = b.groupBy("supplier_id").agg(F.count(F.lit(1)).alias("n_priced"))
    mid = pos.join(n, "supplier_id").where(
        (F.col("pos") == F.floor((F.col("n_priced") - 1) / 2)) | (F.col("pos") == F.ceil((F.col("n_priced") - 1) / 2)))
    return mid.groupBy("supplier_id", "n_priced").agg(
        F.avg(F.col("price").cast("double")).alias("median_price"))


def bids_feature_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Standard-score, min-max and max-abs scaling of prices within each supplier."""
    b = with_supplier(bids_unique(spark, base_dir)).withColumn("p", F.col("price").cast("double"))
    stats = b.groupBy("supplier_id").agg(
        F.avg("p").alias("mean"), F.stddev_samp("p").alias("sd"), F.min("p").alias("mn"),
        F.max("p").alias("mx"), F.max(F.abs("p")).alias("ma"))
    j = b.join(stats, "supplier_id")

    def safe(num, den):
        return F.when(den.isNull() | (den == 0) | F.col("p").isNull(), None).otherwise(num / den)
    return j.select("bid_id", "supplier_id",
                    safe(F.col("p") - F.col("mean"), F.col("sd")).alias("z"),
                    safe(F.col("p") - F.col("mn"), F.col("mx") - F.col("mn")).alias("minmax"),
                    safe(F.col("p"), F.col("ma")).alias("maxabs_scaled"))


def bids_price_bins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ten approximately equal-count price bins from approximate deciles."""
    b = bids_unique(spark, base_dir)
    probs = [k / 10 for k in range(1, 10)]
    edges = b.where(F.col("price").isNotNull()).agg(
        F.percentile_approx("price", probs, 10000).alias("edges"))
    j = b.join(F.broadcast(edges), how="left")
    bin_ = F.size(F.filter(F.col("edges"), lambda e: e <= F.col("price")))
    return j.select("bid_id",
                    F.when(F.col("price").isNull(), None).otherwise(bin_).cast("int").alias("bin"),
                    F.when(F.col("price").isNull(), None).otherwise(F.col("price") > 100).alias("high"))


def bids_price_impute(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing prices filled with the supplier's mean, else the overall mean."""
    b = bids_unique(spark, base_dir).withColumn("supplier_id", F.upper(F.trim("supplier_id")))
    sup = b.where(F.col("supplier_id").isNotNull()).groupBy("supplier_id").agg(
        F.avg(F.col("price").cast("decimal(20,6)")).alias("_smean"))
    overall = b.agg(F.avg(F.col("price").cast("decimal(20,6)")).alias("_omean"))
    j = b.join(sup, "supplier_id", "left").join(F.broadcast(overall), how="left")
    filled = F.coalesce(F.col("price").cast("decimal(20,6)"), F.col("_smean"), F.col("_omean"))
    return j.select("bid_id", F.round(filled, 2).cast("decimal(10,2)").alias("price_filled"),
                    F.col("price").isNull().alias("imputed"))


def bids_small_then_large(spark: SparkSession, base_dir: str) -> DataFrame:
    """A bid under 1.00 directly followed by the supplier's next bid over 500.00 within a minute."""
    b = with_supplier(bids_unique(spark, base_dir)).select("supplier_id", "bid_id", "bidtime", "price")
    nb = seq.neighbours(b, ["supplier_id"], [F.col("bidtime"), F.col("bid_id")], ["bid_id", "bidtime", "price"])
    gap = F.unix_micros("next_bidtime") - F.unix_micros("bidtime")
    hit = nb.where(F.col("price").isNotNull() & (F.col("price") < 1) & (F.col("next_price") > 500)
                   & (gap <= MIN))
    return hit.select("supplier_id", F.col("bid_id").alias("small_bid_id"),
                      F.col("next_bid_id").alias("large_bid_id"), F.floor(gap / 1000).cast("long").alias("gap_ms"))


BIDS_TUMBLE_SQL = """
WITH b AS (SELECT DISTINCT ON (bid_id) * FROM bids)
SELECT time_bucket(INTERVAL 10 MINUTE, bidtime) AS window_start,
       time_bucket(INTERVAL 10 MINUTE, bidtime) + INTERVAL 10 MINUTE AS window_end,
       count(*)::BIGINT AS n_bids, sum(price)::DECIMAL(20,2) AS sum_price
FROM b GROUP BY 1, 2
"""

SUPPLIER_SESSIONS_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
m AS (SELECT *, CASE WHEN lag(bidtime) OVER (PARTITION BY s ORDER BY bidtime) IS NULL
                       OR bidtime - lag(bidtime) OVER (PARTITION BY s ORDER BY bidtime) > INTERVAL 30 MINUTE
                     THEN 1 ELSE 0 END AS new_s FROM b),
g AS (SELECT *, sum(new_s) OVER (PARTITION BY s ORDER BY bidtime ROWS UNBOUNDED PRECEDING) AS sid FROM m)
SELECT s AS supplier_id, min(bidtime) AS session_start, max(bidtime) + INTERVAL 30 MINUTE AS session_end,
       count(*)::BIGINT AS n_bids, sum(price)::DECIMAL(20,2) AS sum_price
FROM g GROUP BY s, sid
"""

SUPPLIER_RUNNING_TOTAL_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL)
SELECT bid_id, s AS supplier_id,
       count(*) OVER w::BIGINT AS running_count, sum(price) OVER w::DECIMAL(20,2) AS running_sum
FROM b WINDOW w AS (PARTITION BY s ORDER BY bidtime, bid_id ROWS UNBOUNDED PRECEDING)
"""

BIDS_TRAILING_HOUR_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL)
SELECT bid_id, s AS supplier_id,
       count(*) OVER w::BIGINT AS n_hour, sum(price) OVER w::DECIMAL(20,2) AS sum_hour
FROM b WINDOW w AS (PARTITION BY s ORDER BY bidtime RANGE BETWEEN INTERVAL 1 HOUR PRECEDING AND CURRENT ROW)
"""

SUPPLIER_PRICE_MEDIAN_SQL = """
WITH b AS (SELECT bid_id, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL AND price IS NOT NULL)
SELECT s AS supplier_id, count(*)::BIGINT AS n_priced, median(price::DOUBLE) AS median_price FROM b GROUP BY s
"""

BIDS_COUNT_WINDOW_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
p AS (SELECT *, (row_number() OVER (PARTITION BY s ORDER BY bidtime, bid_id) - 1) // 100 + 1 AS block_no FROM b)
SELECT s AS supplier_id, block_no::BIGINT AS block_no, min(bidtime) AS first_bidtime, max(bidtime) AS last_bidtime,
       sum(price)::DECIMAL(20,2) AS sum_price, max(price)::DECIMAL(10,2) AS max_price
FROM p GROUP BY s, block_no HAVING count(*) = 100
"""

BIDS_SMALL_THEN_LARGE_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
n AS (SELECT *, lead(bid_id) OVER w AS nb, lead(bidtime) OVER w AS nt, lead(price) OVER w AS np
      FROM b WINDOW w AS (PARTITION BY s ORDER BY bidtime, bid_id))
SELECT s AS supplier_id, bid_id AS small_bid_id, nb AS large_bid_id,
       (epoch_us(nt) - epoch_us(bidtime)) // 1000 AS gap_ms
FROM n WHERE price IS NOT NULL AND price < 1 AND np > 500 AND nt - bidtime <= INTERVAL 1 MINUTE
"""

BIDS_HOP_SQL = """
WITH b AS (SELECT DISTINCT ON (bid_id) * FROM bids),
w AS (SELECT price, time_bucket(INTERVAL 5 MINUTE, bidtime) - INTERVAL 5 MINUTE * k AS ws
      FROM b, (VALUES (0), (1)) t(k))
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, count(*)::BIGINT AS n_bids,
       sum(price)::DECIMAL(20,2) AS sum_price
FROM w GROUP BY ws
"""

BIDS_CUMULATE_SQL = """
WITH b AS (SELECT DISTINCT ON (bid_id) * FROM bids),
w AS (SELECT price, time_bucket(INTERVAL 10 MINUTE, bidtime) AS p,
             time_bucket(INTERVAL 10 MINUTE, bidtime) + INTERVAL 2 MINUTE * k AS we, bidtime
      FROM b, (VALUES (1), (2), (3), (4), (5)) t(k))
SELECT p AS window_start, we AS window_end, count(*)::BIGINT AS n_bids, sum(price)::DECIMAL(20,2) AS sum_price
FROM w WHERE we > bidtime GROUP BY p, we
"""

BIDS_WINDOW_TOP3_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
g AS (SELECT time_bucket(INTERVAL 10 MINUTE, bidtime) AS ws, s, sum(price) AS sp, count(*) AS n
      FROM b GROUP BY 1, 2 HAVING sum(price) IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY ws ORDER BY sp DESC, s) AS rk FROM g)
SELECT ws AS window_start, ws + INTERVAL 10 MINUTE AS window_end, rk::INTEGER AS rank, s AS supplier_id,
       sp::DECIMAL(20,2) AS sum_price, n::BIGINT AS n_bids
FROM r WHERE rk <= 3
"""

BIDS_CASCADE_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
f AS (SELECT time_bucket(INTERVAL 10 MINUTE, bidtime) AS ws, s, sum(price) AS sp, count(*) AS n FROM b GROUP BY 1, 2)
SELECT time_bucket(INTERVAL 1 HOUR, ws) AS hour_start, s AS supplier_id, sum(sp)::DECIMAL(20,2) AS sum_price,
       sum(n)::BIGINT AS n_bids, count(*)::BIGINT AS n_windows
FROM f GROUP BY 1, 2
"""

BIDS_DAILY_RANK_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s, CAST(timezone('UTC', bidtime) AS DATE) AS day
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL)
SELECT bid_id, s AS supplier_id, day,
       rank() OVER (PARTITION BY s, day ORDER BY price DESC NULLS LAST)::INTEGER AS price_rank,
       dense_rank() OVER (PARTITION BY s, day ORDER BY price DESC NULLS LAST)::INTEGER AS dense,
       row_number() OVER (PARTITION BY s, day ORDER BY price DESC NULLS LAST, bid_id)::INTEGER AS row_no,
       lag(price) OVER (PARTITION BY s, day ORDER BY bidtime, bid_id) AS prev_price
FROM b
"""

BIDS_WINDOW_EVICT_SQL = """
WITH b AS (SELECT bid_id, bidtime, price, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
r AS (SELECT *, time_bucket(INTERVAL 1 HOUR, bidtime) AS ws,
             row_number() OVER (PARTITION BY time_bucket(INTERVAL 1 HOUR, bidtime), s
                                ORDER BY bidtime DESC, bid_id DESC) AS rn FROM b)
SELECT ws AS window_start, s AS supplier_id, count(*)::BIGINT AS n_kept, avg(price::DOUBLE) AS avg_price
FROM r WHERE rn <= 10 GROUP BY ws, s
"""

BIDS_FEATURE_SCALE_SQL = """
WITH b AS (SELECT bid_id, price::DOUBLE AS p, upper(trim(supplier_id)) AS s
           FROM (SELECT DISTINCT ON (bid_id) * FROM bids) WHERE supplier_id IS NOT NULL),
st AS (SELECT s, avg(p) AS mean, stddev_samp(p) AS sd, min(p) AS mn, max(p) AS mx, max(abs(p)) AS ma
       FROM b GROUP BY s)
SELECT bid_id, b.s AS supplier_id,
       CASE WHEN p IS NULL OR sd IS NULL OR sd = 0 THEN NULL ELSE (p - mean) / sd END AS z,
       CASE WHEN p IS NULL OR mx - mn IS NULL OR mx = mn THEN NULL ELSE (p - mn) / (mx - mn) END AS minmax,
       CASE WHEN p IS NULL OR ma IS NULL OR ma = 0 THEN NULL ELSE p / ma END AS maxabs_scaled
FROM b JOIN st USING (s)
"""
