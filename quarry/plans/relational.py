"""Relational jobs over the star schema (lineitem, orders, customer,
supplier, nation, region) and the ``events`` table: joins of every kind,
set operations, cubes, ranking, pivots, unpivots, range and interval joins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.operators import sequence as seq
from quarry.operators.ordering import zip_with_index
from quarry.functions.trends import trend
from quarry.session import ship_package
from quarry.sources.tables import read_table


def _t(spark, base_dir, name):
    return read_table(spark, base_dir, name)


def revenue_by_nation_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Discounted revenue per region, nation and order year.

    The fact table joins orders on its key; customers, nations and regions
    are dimension joins that Spark may broadcast when their measured size
    is under the broadcast threshold."""
    li = _t(spark, base_dir, "lineitem").select("l_orderkey", "l_extendedprice", "l_discount")
    o = _t(spark, base_dir, "orders").select("o_orderkey", "o_custkey", "o_orderdate") \
        .where(F.col("o_orderdate").isNotNull())
    c = _t(spark, base_dir, "customer").select("c_custkey", "c_nationkey")
    n = _t(spark, base_dir, "nation").select("n_nationkey", "n_name", "n_regionkey")
    r = _t(spark, base_dir, "region").select("r_regionkey", "r_name")
    j = (li.join(o, li.l_orderkey == o.o_orderkey)
           .join(c, o.o_custkey == c.c_custkey)
           .join(n, c.c_nationkey == n.n_nationkey)
           .join(r, n.n_regionkey == r.r_regionkey))
    amount = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return j.groupBy("r_name", "n_name", F.year("o_orderdate").alias("year")).agg(
        F.sum(amount).cast("double").alias("revenue"), F.count(F.lit(1)).alias("n_lines"))


def customer_spend_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """How a customer's orders grow or shrink, in price per day, whatever single large orders do."""
    ship_package(spark)
    price = F.col("o_totalprice").cast("double")
    orders = read_table(spark, base_dir, "orders").where(
        F.col("o_custkey").isNotNull() & F.col("o_orderdate").isNotNull() & (F.abs(price) < F.lit(float("inf"))))
    day = F.unix_micros(F.col("o_orderdate").cast("timestamp")) / 86_400_000_000
    rows = orders.select("o_custkey", day.alias("day"), price.alias("price"))
    # Pandas aggregates don't mix with built-in ones.
    counts = rows.groupBy("o_custkey").agg(F.count(F.lit(1)).alias("n_orders"))
    return counts.join(rows.groupBy("o_custkey").agg(trend("day", "price").alias("trend")), "o_custkey").where("trend is not null")


def customers_without_orders(spark: SparkSession, base_dir: str) -> DataFrame:
    """NOT EXISTS semantics: an anti join, so null order keys hide nobody."""
    c = _t(spark, base_dir, "customer")
    o = _t(spark, base_dir, "orders").select("o_custkey").where(F.col("o_custkey").isNotNull())
    return c.join(o, c.c_custkey == o.o_custkey, "left_anti").select("c_custkey", "c_name", "c_mktsegment")


def nation_set_ops(spark: SparkSession, base_dir: str) -> DataFrame:
    """Set and bag union, intersection and difference of nation names.

    Both bags are reduced to (name, multiplicity) first, so every operation
    is a join of two small tables instead of a comparison of raw rows."""
    n = _t(spark, base_dir, "nation").select("n_nationkey", "n_name")
    a = (_t(spark, base_dir, "customer").select("c_nationkey")
         .join(n, F.col("c_nationkey") == F.col("n_nationkey"), "left")
         .groupBy(F.col("n_name").alias("na")).agg(F.count(F.lit(1)).alias("a")))
    b = (_t(spark, base_dir, "supplier").select("s_nationkey")
         .join(n, F.col("s_nationkey") == F.col("n_nationkey"), "left")
         .groupBy(F.col("n_name").alias("nb")).agg(F.count(F.lit(1)).alias("b")))
    m = a.join(b, F.col("na").eqNullSafe(F.col("nb")), "full").select(
        F.when(F.col("a").isNotNull(), F.col("na")).otherwise(F.col("nb")).alias("n_name"),
        F.coalesce("a", F.lit(0)).alias("a"), F.coalesce("b", F.lit(0)).alias("b"))
    a_, b_ = F.col("a"), F.col("b")
    ops = F.array(
        F.struct(F.lit("union").alias("op"), F.when((a_ + b_) > 0, 1).otherwise(0).alias("n")),
        F.struct(F.lit("union_all").alias("op"), (a_ + b_).alias("n")),
        F.struct(F.lit("intersect").alias("op"), F.when((a_ > 0) & (b_ > 0), 1).otherwise(0).alias("n")),
        F.struct(F.lit("intersect_all").alias("op"), F.least(a_, b_).alias("n")),
        F.struct(F.lit("except").alias("op"), F.when((a_ > 0) & (b_ == 0), 1).otherwise(0).alias("n")),
        F.struct(F.lit("except_all").alias("op"), F.greatest(a_ - b_, F.lit(0)).alias("n")))
    out = m.select("n_name", F.explode(ops).alias("o"))
    return out.select(F.col("o.op").alias("op"), "n_name", F.col("o.n").cast("long").alias("n")) \
              .where(F.col("n") >= 1)


def orders_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and totals for all eight groupings of status, priority and year.

    Written in Spark SQL; the orders DataFrame is passed to ``spark.sql`` as
    a named argument, so no session-wide view is registered."""
    o = _t(spark, base_dir, "orders")
    return spark.sql("""
        SELECT o_orderstatus, o_orderpriority, CAST(year AS INT) AS year, CAST(grouping_id() AS INT) AS gid,
               count(*) AS n_orders, CAST(sum(o_totalprice) AS DOUBLE) AS total
        FROM (SELECT o_orderstatus, o_orderpriority, year(o_orderdate) AS year, o_totalprice FROM {orders})
        GROUP BY CUBE (o_orderstatus, o_orderpriority, year)
    """, orders=o)


def top_orders_per_customer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Three largest orders per customer (Spark plans a per-group limit)."""
    o = _t(spark, base_dir, "orders").where(F.col("o_custkey").isNotNull())
    w = Window.partitionBy("o_custkey").orderBy(F.col("o_totalprice").desc_nulls_last(), F.col("o_orderkey"))
    r = o.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= 3)
    return r.select("o_custkey", F.col("rank").cast("int"), "o_orderkey", "o_totalprice", "o_orderdate")


def orders_dense_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dense 0-based position in order-date order (nulls first, then key)."""
    o = _t(spark, base_dir, "orders").select("o_orderkey", "o_orderdate")
    idx = zip_with_index(o, [F.col("o_orderdate").asc_nulls_first(), F.col("o_orderkey").asc()], out="idx")
    return idx.select("o_orderkey", "idx")


def order_line_reconcile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each order's stated total against the sum of its lines."""
    li = _t(spark, base_dir, "lineitem")
    amount = F.col("l_extendedprice") * (1 + F.col("l_tax")) * (1 - F.col("l_discount"))
    lines = li.groupBy(F.col("l_orderkey").alias("orderkey")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum(amount).alias("lines_total"))
    o = _t(spark, base_dir, "orders").select(F.col("o_orderkey").alias("orderkey"), "o_totalprice",
                                             F.lit(True).alias("_has_order"))
    j = lines.join(o, "orderkey", "full")
    status = (F.when(F.col("n_lines").isNull(), "no_lines")
              .when(F.col("_has_order").isNull(), "no_order")
              .when(F.abs(F.col("lines_total") - F.col("o_totalprice")) <= 0.01, "match")
              .otherwise("mismatch"))
    return j.select("orderkey", F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
                    F.col("lines_total").cast("double"), "o_totalprice", status.alias("status"))


BANDS = [("none", 0.0, 0.01), ("low", 0.01, 0.04), ("mid", 0.04, 0.07), ("high", 0.07, 0.11)]


def lineitem_discount_band(spark: SparkSession, base_dir: str) -> DataFrame:
    """Revenue per discount band: a range join against a four-row band table.

    The band table is generated and fixed at four rows, so broadcasting it
    is safe; each line finds its band by a range predicate."""
    bands = spark.createDataFrame(BANDS, "band string, lo double, hi double")
    li = _t(spark, base_dir, "lineitem").select("l_discount", "l_extendedprice")
    j = F.broadcast(bands).join(li, (li.l_discount >= bands.lo) & (li.l_discount < bands.hi), "left")
    amount = F.col("l_extendedprice") * (1 - F.col("l_discount"))
    return j.groupBy("band", "lo", "hi").agg(
        F.count("l_discount").alias("n_lines"),
        F.coalesce(F.sum(amount), F.lit(0.0)).cast("double").alias("revenue"))


def _with_avg_rank(df: DataFrame, keys: list[str], col: str, out: str) -> DataFrame:
    """Rank of ``col`` within ``keys``, tied values getting their average rank.

    Values are first reduced to (group, value, count); the cumulative count
    before each value comes from a range-partitioned running sum, so a large
    group is still ranked by many tasks."""
    per_val = df.groupBy(*keys, col).agg(F.count(F.lit(1)).alias("_c"))
    cum = seq.running_aggregates(per_val.withColumn("c_", F.col("_c")), keys, [F.col(col)],
                                 {"cum_": "c_"}, count_out=None)
    cum = cum.select(*keys, col, (F.col("cum_") - F.col("c_") + (F.col("c_") + 1) / 2.0).alias(out))
    return seq.join_null_safe(df, cum, keys + [col])


def lineitem_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics, Pearson and Spearman correlation per flag and status."""
    li = _t(spark, base_dir, "lineitem").select("l_returnflag", "l_linestatus", "l_quantity", "l_extendedprice")
    keys = ["l_returnflag", "l_linestatus"]
    both = li.where(F.col("l_quantity").isNotNull() & F.col("l_extendedprice").isNotNull())
    ranked = _with_avg_rank(_with_avg_rank(both, keys, "l_quantity", "_rq"), keys, "l_extendedprice", "_rp")
    sp = ranked.groupBy(*keys).agg(F.corr("_rq", "_rp").alias("spearman"))
    stats = li.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.count("l_quantity").alias("n_qty"),
        F.avg("l_quantity").alias("avg_qty"), F.stddev_samp("l_quantity").alias("sd_qty"),
        F.min("l_quantity").alias("min_qty"), F.max("l_quantity").alias("max_qty"),
        F.corr("l_quantity", "l_extendedprice").alias("pearson"))
    j = seq.join_null_safe(stats, sp, keys, "left")
    return j.select(*keys, "n", "n_qty", "avg_qty", "sd_qty", "min_qty", "max_qty",
                    F.when(F.isnan("pearson"), None).otherwise(F.col("pearson")).alias("pearson"),
                    F.when(F.isnan("spearman"), None).otherwise(F.col("spearman")).alias("spearman"))


def lineitem_unpivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four measure rows per order line; null values stay as rows."""
    li = _t(spark, base_dir, "lineitem")
    return li.select("l_orderkey", "l_linenumber",
                     F.col("l_quantity").alias("quantity"), F.col("l_extendedprice").alias("extendedprice"),
                     F.col("l_discount").alias("discount"), F.col("l_tax").alias("tax")) \
             .unpivot(["l_orderkey", "l_linenumber"], ["quantity", "extendedprice", "discount", "tax"],
                      "measure", "value")


EVENT_TYPES = ["view", "click", "signup", "purchase", "error"]


def events_pivot_by_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily counts per user with one column per event type."""
    e = _t(spark, base_dir, "events").where(F.col("ts").isNotNull()).withColumn("day", F.to_date("ts"))
    aggs = [F.count(F.when(F.col("event_type") == t, 1)).alias(f"n_{t}") for t in EVENT_TYPES]
    aggs.append(F.count(F.when(~F.col("event_type").isin(*EVENT_TYPES) | F.col("event_type").isNull(), 1))
                .alias("n_other"))
    return e.groupBy("user_id", "day").agg(*aggs)


def events_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact distinct users, days and user-days per event type."""
    e = _t(spark, base_dir, "events").withColumn("d", F.to_date("ts"))
    return e.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("d").alias("n_days"), F.count_distinct("user_id", "d").alias("n_user_days"))


def events_hourly_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts for every hour and type of the covered period, zero-filled.

    The hour range is generated from the min and max timestamps; the grid
    is hours x five types and is joined to the hourly counts."""
    e = _t(spark, base_dir, "events").where(F.col("ts").isNotNull())
    counts = e.groupBy(F.date_trunc("hour", "ts").alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("n"))
    span = e.agg(F.date_trunc("hour", F.min("ts")).alias("lo"), F.date_trunc("hour", F.max("ts")).alias("hi"))
    hours = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    types = spark.createDataFrame([(t,) for t in EVENT_TYPES], "event_type string")
    grid = hours.join(F.broadcast(types), how="cross")
    return grid.join(counts, ["hour_start", "event_type"], "left").select(
        F.col("hour_start").cast("timestamp_ntz"), "event_type",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def events_latest_per_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Most recent event per user as one aggregate (max_by), no sort."""
    e = _t(spark, base_dir, "events").where(F.col("user_id").isNotNull())
    order = F.struct(F.col("ts").isNotNull(), F.col("ts"), F.col("event_id"), F.col("value").isNotNull(),
                     F.col("value"))
    best = e.groupBy("user_id").agg(F.max_by(F.struct("event_id", "ts", "event_type", "value"), order).alias("r"))
    return best.select("user_id", "r.event_id", "r.ts", "r.event_type", "r.value")


def events_props_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Integer property k from the JSON props, summarized per event type."""
    e = _t(spark, base_dir, "events")
    member = "variant_get(try_parse_json(props), '$.k')"  # text such as "5" is no number
    k = F.expr(f"CASE WHEN schema_of_variant({member}) = 'BIGINT' THEN try_cast(get_json_object(props, '$.k') AS BIGINT) END")
    e = e.withColumn("k", k)
    return e.groupBy("event_type").agg(
        F.count(F.lit(1)).alias("n"), F.count("k").alias("n_k"), F.min("k").alias("min_k"),
        F.max("k").alias("max_k"), F.avg("k").cast("double").alias("avg_k"))


def signup_to_purchase(spark: SparkSession, base_dir: str) -> DataFrame:
    """Interval join: purchases within 24 hours after each signup of the same user."""
    e = _t(spark, base_dir, "events").where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    s = e.where(F.col("event_type") == "signup").select("user_id", F.col("event_id").alias("signup_id"),
                                                       F.col("ts").alias("sts"))
    p = e.where(F.col("event_type") == "purchase").select(F.col("user_id").alias("pu"),
                                                         F.col("event_id").alias("purchase_id"),
                                                         F.col("ts").alias("pts"), "value")
    j = s.join(p, (s.user_id == p.pu) & (p.pts > s.sts) & (p.pts <= s.sts + F.expr("INTERVAL 24 HOURS")))
    delay = (F.unix_micros(F.col("pts").cast("timestamp")) - F.unix_micros(F.col("sts").cast("timestamp"))) / 1e6
    return j.select("user_id", "signup_id", "purchase_id", delay.cast("double").alias("delay_s"), "value")


REVENUE_BY_NATION_YEAR_SQL = """
SELECT r_name, n_name, year(o_orderdate)::INTEGER AS year,
       sum(l_extendedprice * (1 - l_discount))::DOUBLE AS revenue, count(*)::BIGINT AS n_lines
FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN customer ON o_custkey = c_custkey
     JOIN nation ON c_nationkey = n_nationkey JOIN region ON n_regionkey = r_regionkey
WHERE o_orderdate IS NOT NULL GROUP BY 1, 2, 3
"""

CUSTOMERS_WITHOUT_ORDERS_SQL = """
SELECT c_custkey, c_name, c_mktsegment FROM customer c
WHERE NOT EXISTS (SELECT 1 FROM orders o WHERE o.o_custkey = c.c_custkey)
"""

NATION_SET_OPS_SQL = """
WITH a AS (SELECT n_name FROM customer LEFT JOIN nation ON c_nationkey = n_nationkey),
b AS (SELECT n_name FROM supplier LEFT JOIN nation ON s_nationkey = n_nationkey),
u AS (SELECT 'union' AS op, n_name FROM (SELECT n_name FROM a UNION SELECT n_name FROM b)
      UNION ALL SELECT 'union_all', n_name FROM (SELECT n_name FROM a UNION ALL SELECT n_name FROM b)
      UNION ALL SELECT 'intersect', n_name FROM (SELECT n_name FROM a INTERSECT SELECT n_name FROM b)
      UNION ALL SELECT 'intersect_all', n_name FROM (SELECT n_name FROM a INTERSECT ALL SELECT n_name FROM b)
      UNION ALL SELECT 'except', n_name FROM (SELECT n_name FROM a EXCEPT SELECT n_name FROM b)
      UNION ALL SELECT 'except_all', n_name FROM (SELECT n_name FROM a EXCEPT ALL SELECT n_name FROM b))
SELECT op, n_name, count(*)::BIGINT AS n FROM u GROUP BY op, n_name
"""

ORDERS_CUBE_SQL = """
SELECT o_orderstatus, o_orderpriority, year(o_orderdate)::INTEGER AS year,
       grouping(o_orderstatus, o_orderpriority, year(o_orderdate))::INTEGER AS gid,
       count(*)::BIGINT AS n_orders, sum(o_totalprice)::DOUBLE AS total
FROM orders GROUP BY CUBE (o_orderstatus, o_orderpriority, year(o_orderdate))
"""

TOP_ORDERS_PER_CUSTOMER_SQL = """
SELECT o_custkey, rank::INTEGER AS rank, o_orderkey, o_totalprice, o_orderdate FROM (
  SELECT *, row_number() OVER (PARTITION BY o_custkey ORDER BY o_totalprice DESC NULLS LAST, o_orderkey) AS rank
  FROM orders WHERE o_custkey IS NOT NULL) WHERE rank <= 3
"""

ORDERS_DENSE_INDEX_SQL = """
SELECT o_orderkey, (row_number() OVER (ORDER BY o_orderdate ASC NULLS FIRST, o_orderkey) - 1)::BIGINT AS idx
FROM orders
"""

ORDER_LINE_RECONCILE_SQL = """
WITH l AS (SELECT l_orderkey AS orderkey, count(*) AS n_lines,
                  sum(l_extendedprice * (1 + l_tax) * (1 - l_discount)) AS lines_total
           FROM lineitem GROUP BY l_orderkey),
o AS (SELECT o_orderkey AS orderkey, o_totalprice FROM orders)
SELECT coalesce(l.orderkey, o.orderkey) AS orderkey, coalesce(n_lines, 0)::BIGINT AS n_lines,
       lines_total::DOUBLE AS lines_total, o_totalprice,
       CASE WHEN l.n_lines IS NULL THEN 'no_lines' WHEN o.orderkey IS NULL THEN 'no_order'
            WHEN abs(lines_total - o_totalprice) <= 0.01 THEN 'match' ELSE 'mismatch' END AS status
FROM l FULL JOIN o ON l.orderkey = o.orderkey
"""

LINEITEM_DISCOUNT_BAND_SQL = """
WITH b(band, lo, hi) AS (VALUES ('none', 0.0::DOUBLE, 0.01::DOUBLE), ('low', 0.01, 0.04), ('mid', 0.04, 0.07),
                                ('high', 0.07, 0.11))
SELECT band, lo, hi, count(l_discount)::BIGINT AS n_lines,
       coalesce(sum(l_extendedprice * (1 - l_discount)), 0)::DOUBLE AS revenue
FROM b LEFT JOIN lineitem ON l_discount >= lo AND l_discount < hi GROUP BY band, lo, hi
"""

LINEITEM_STATS_SQL = """
WITH both_ AS (SELECT * FROM lineitem WHERE l_quantity IS NOT NULL AND l_extendedprice IS NOT NULL),
r AS (SELECT l_returnflag, l_linestatus,
             rank() OVER (PARTITION BY l_returnflag, l_linestatus ORDER BY l_quantity)
               + (count(*) OVER (PARTITION BY l_returnflag, l_linestatus, l_quantity) - 1) / 2.0 AS rq,
             rank() OVER (PARTITION BY l_returnflag, l_linestatus ORDER BY l_extendedprice)
               + (count(*) OVER (PARTITION BY l_returnflag, l_linestatus, l_extendedprice) - 1) / 2.0 AS rp
      FROM both_),
s AS (SELECT l_returnflag, l_linestatus, corr(rq, rp) AS spearman FROM r GROUP BY ALL),
t AS (SELECT l_returnflag, l_linestatus, count(*)::BIGINT AS n, count(l_quantity)::BIGINT AS n_qty,
             avg(l_quantity) AS avg_qty, stddev_samp(l_quantity) AS sd_qty, min(l_quantity) AS min_qty,
             max(l_quantity) AS max_qty, corr(l_quantity, l_extendedprice) AS pearson
      FROM lineitem GROUP BY ALL)
SELECT t.*, CASE WHEN isnan(spearman) THEN NULL ELSE spearman END AS spearman
FROM t LEFT JOIN s ON t.l_returnflag IS NOT DISTINCT FROM s.l_returnflag
                  AND t.l_linestatus IS NOT DISTINCT FROM s.l_linestatus
"""

LINEITEM_UNPIVOT_SQL = """
SELECT l_orderkey, l_linenumber, 'quantity' AS measure, l_quantity AS value FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'extendedprice', l_extendedprice FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'discount', l_discount FROM lineitem
UNION ALL SELECT l_orderkey, l_linenumber, 'tax', l_tax FROM lineitem
"""

EVENTS_PIVOT_BY_TYPE_SQL = """
SELECT user_id, CAST(ts AS DATE) AS day,
       count(*) FILTER (WHERE event_type = 'view')::BIGINT AS n_view,
       count(*) FILTER (WHERE event_type = 'click')::BIGINT AS n_click,
       count(*) FILTER (WHERE event_type = 'signup')::BIGINT AS n_signup,
       count(*) FILTER (WHERE event_type = 'purchase')::BIGINT AS n_purchase,
       count(*) FILTER (WHERE event_type = 'error')::BIGINT AS n_error,
       count(*) FILTER (WHERE event_type IS NULL
                        OR event_type NOT IN ('view', 'click', 'signup', 'purchase', 'error'))::BIGINT AS n_other
FROM events WHERE ts IS NOT NULL GROUP BY 1, 2
"""

EVENTS_DISTINCT_USERS_SQL = """
SELECT event_type, count(*)::BIGINT AS n_events, count(DISTINCT user_id)::BIGINT AS n_users,
       count(DISTINCT CAST(ts AS DATE))::BIGINT AS n_days,
       count(DISTINCT CASE WHEN user_id IS NOT NULL AND ts IS NOT NULL
                           THEN (user_id, CAST(ts AS DATE)) END)::BIGINT AS n_user_days
FROM events GROUP BY event_type
"""

EVENTS_HOURLY_GRID_SQL = """
WITH h AS (SELECT unnest(range(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)) + INTERVAL 1 HOUR,
                               INTERVAL 1 HOUR)) AS hour_start FROM events WHERE ts IS NOT NULL),
t(event_type) AS (VALUES ('view'), ('click'), ('signup'), ('purchase'), ('error')),
c AS (SELECT date_trunc('hour', ts) AS hour_start, event_type, count(*) AS n FROM events
      WHERE ts IS NOT NULL GROUP BY ALL)
SELECT h.hour_start, t.event_type, coalesce(c.n, 0)::BIGINT AS n
FROM h CROSS JOIN t LEFT JOIN c ON c.hour_start = h.hour_start AND c.event_type = t.event_type
"""

EVENTS_PROPS_PARSE_SQL = """
WITH e AS (SELECT event_type,
                  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
                            AND json_type(props, '$.k') IN ('UBIGINT', 'BIGINT')
                       THEN json_extract(props, '$.k')::BIGINT END AS k FROM events)
SELECT event_type, count(*)::BIGINT AS n, count(k)::BIGINT AS n_k, min(k) AS min_k, max(k) AS max_k,
       avg(k)::DOUBLE AS avg_k FROM e GROUP BY event_type
"""

EVENTS_LATEST_PER_USER_SQL = """
SELECT user_id, event_id, ts, event_type, value FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY ts DESC NULLS LAST, event_id DESC,
                                                          value DESC NULLS LAST) AS rn
  FROM events WHERE user_id IS NOT NULL) WHERE rn = 1
"""

SIGNUP_TO_PURCHASE_SQL = """
SELECT s.user_id, s.event_id AS signup_id, p.event_id AS purchase_id,
       (epoch_us(p.ts) - epoch_us(s.ts)) / 1e6 AS delay_s, p.value
FROM events s JOIN events p ON s.user_id = p.user_id AND p.ts > s.ts AND p.ts <= s.ts + INTERVAL 24 HOUR
WHERE s.event_type = 'signup' AND p.event_type = 'purchase' AND s.ts IS NOT NULL AND p.ts IS NOT NULL
"""

CUSTOMER_SPEND_TREND_SQL = """
WITH o AS (SELECT row_number() OVER () AS r, o_custkey, o_orderdate::TIMESTAMP AS d, o_totalprice::DOUBLE AS p FROM orders
           WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND isfinite(o_totalprice::DOUBLE)),
n AS (SELECT o_custkey, count(*)::BIGINT AS n_orders FROM o GROUP BY 1)
SELECT a.o_custkey, any_value(n_orders) AS n_orders, median((b.p - a.p) / (epoch(b.d - a.d) / 86400)) AS trend
FROM o a JOIN o b ON a.o_custkey = b.o_custkey AND a.d < b.d JOIN n ON n.o_custkey = a.o_custkey GROUP BY 1
"""
