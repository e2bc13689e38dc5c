"""Jobs over the product change feed: normalized changes, the current
product table, retract encoding, validity periods, point-in-time snapshots
and the as-of enrichment of bids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators import changelog as cl
from quarry.operators.stored_table import StoredTable
from quarry.plans.bids import bids_unique
from quarry.session import scratch
from quarry.sources.tables import read_table

SNAPSHOT_AT = "2026-03-15 00:00:00"


def changes(spark: SparkSession, base_dir: str) -> DataFrame:
    good, _ = cl.normalize(read_table(spark, base_dir, "product_changes"))
    return good


def _stored_messages(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    return cl.store_messages(read_table(spark, base_dir, "product_changes"), scratch(spark, "product-messages"))


def cdc_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """The quarantine table: unreadable messages with partition, offset and reason."""
    return _stored_messages(spark, base_dir)[1]


def cdc_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """One typed change per readable message; the others go to a quarantine table."""
    return _stored_messages(spark, base_dir)[0].drop("week")


def products_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored products table after merging the feed week by week."""
    good, _ = _stored_messages(spark, base_dir)
    table = StoredTable(spark, scratch(spark, "products"))
    for (week,) in good.select("week").distinct().orderBy("week").collect():
        table.merge(good.where(F.col("week").eqNullSafe(F.lit(week))).drop("week"), "id", cl.CHANGE_ORDER)
    state = table.read()
    return cl.present_products(good if state is None else state)


def current_products(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current products, computed from the whole feed at once."""
    return cl.present_products(cl.apply_changes(None, changes(spark, base_dir)))


def cdc_retract_emit(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.retract_rows(changes(spark, base_dir))


def product_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    return cl.versions(changes(spark, base_dir)).select("id", "valid_from", "valid_to", "lsn", "name", "price")


def product_snapshot_at(spark: SparkSession, base_dir: str) -> DataFrame:
    snap = cl.snapshot_at(cl.versions(changes(spark, base_dir)), SNAPSHOT_AT)
    return snap.select("id", "name", "description", "weight", "price", "valid_from")


def bids_price_asof(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every bid with the product version valid at its event time, the largest lsn if several are.

    Versions are laid out by the days they cover within the bids' time span and
    joined on product and day, so that a product with very many bids spreads
    over its days."""
    is_id = F.col("item").rlike("^[0-9]+$")
    b = bids_unique(spark, base_dir).select(
        "bid_id", "item", "bidtime", F.to_date("bidtime").alias("day"),
        F.when(is_id, F.expr("try_cast(item AS BIGINT)")).alias("id"))
    span = read_table(spark, base_dir, "bids").agg(
        F.to_date(F.min("bidtime")).alias("lo"), F.to_date(F.max("bidtime")).alias("hi"))
    v = cl.versions(changes(spark, base_dir)).select("id", "valid_from", "valid_to", F.struct("lsn", "price", "name").alias("ver"))
    v = v.crossJoin(F.broadcast(span)) \
        .withColumn("first", F.greatest(F.to_date("valid_from"), "lo")) \
        .withColumn("last", F.least(F.to_date("valid_to"), "hi")) \
        .where("first <= last") \
        .select("id", "valid_from", "valid_to", "ver", F.explode(F.sequence("first", "last")).alias("day"))
    b, v = b.alias("b"), v.alias("v")
    valid = F.expr("b.id = v.id and b.day = v.day and valid_from <= bidtime and (valid_to is null or bidtime < valid_to)")
    out = b.join(v, valid, "left").groupBy("bid_id").agg(F.first("item").alias("item"), F.max_by("ver", "ver.lsn").alias("ver"))
    return out.select("bid_id", "item", F.col("ver.lsn").alias("version_lsn"),
                      F.col("ver.price").alias("list_price"), F.col("ver.name").alias("product_name"))


_CHANGES_SQL = """
WITH f AS (SELECT DISTINCT ON (partition, "offset") * FROM product_changes WHERE payload IS NOT NULL),
p AS (SELECT partition, "offset", payload,
             json_valid(payload) AND json_type(payload) = 'OBJECT' AS ok_json,
             json_extract_string(payload, '$.op') AS op,
             TRY_CAST(json_extract(payload, '$.ts_ms') AS BIGINT) AS ts_ms,
             json_type(payload, '$.ts_ms') IN ('UBIGINT', 'BIGINT') AS ts_num,
             TRY_CAST(json_extract(payload, '$.source.lsn') AS BIGINT) AS lsn,
             json_type(payload, '$.source.lsn') IN ('UBIGINT', 'BIGINT') AS lsn_num,
             json_type(payload, '$.after') = 'OBJECT' AS has_after,
             TRY_CAST(json_extract(payload, '$.before.id') AS BIGINT) AS before_id
      FROM f),
c AS (SELECT * FROM p WHERE ok_json AND op IN ('r', 'c', 'u', 'd') AND ts_num AND lsn_num
        AND (op = 'd' AND before_id IS NOT NULL OR op <> 'd' AND has_after))
SELECT partition, "offset", lsn, make_timestamp(ts_ms * 1000) AS ts, op,
       CASE WHEN op = 'd' THEN before_id ELSE TRY_CAST(json_extract(payload, '$.after.id') AS BIGINT) END AS id,
       CASE WHEN op <> 'd' THEN json_extract_string(payload, '$.after.name') END AS name,
       CASE WHEN op <> 'd' THEN json_extract_string(payload, '$.after.description') END AS description,
       CASE WHEN op <> 'd' THEN TRY_CAST(json_extract(payload, '$.after.weight') AS DOUBLE) END AS weight,
       CASE WHEN op <> 'd' THEN TRY_CAST(json_extract_string(payload, '$.after.price') AS DECIMAL(10,2)) END AS price
FROM c
"""

CDC_NORMALIZE_SQL = _CHANGES_SQL

PRODUCTS_UPSERT_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
l AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC, partition DESC, "offset" DESC) AS rn FROM ch)
SELECT id, name, description, weight, price, ts AS updated_at, lsn FROM l WHERE rn = 1 AND op <> 'd'
"""

_VERSIONS_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
n AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY lsn, partition, "offset") AS nts FROM ch)
SELECT id, ts AS valid_from, nts AS valid_to, lsn, name, description, weight, price FROM n WHERE op <> 'd'
"""

PRODUCT_VERSIONS_SQL = f"SELECT id, valid_from, valid_to, lsn, name, price FROM ({_VERSIONS_SQL})"

PRODUCT_SNAPSHOT_AT_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
q AS (SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn DESC) AS rn FROM v
      WHERE valid_from <= TIMESTAMPTZ '2026-03-15 00:00:00+00'
        AND (valid_to IS NULL OR TIMESTAMPTZ '2026-03-15 00:00:00+00' < valid_to))
SELECT id, name, description, weight, price, valid_from FROM q WHERE rn = 1
"""

CDC_RETRACT_EMIT_SQL = f"""
WITH ch AS ({_CHANGES_SQL}),
n AS (SELECT *, lag(op) OVER w AS pop, lag(name) OVER w AS pname, lag(price) OVER w AS pprice
      FROM ch WINDOW w AS (PARTITION BY id ORDER BY lsn, partition, "offset")),
k AS (SELECT *, pop IS NOT NULL AND pop <> 'd' AS hp FROM n)
SELECT id, lsn, 1 AS sub, '+I' AS kind, name, price FROM k WHERE op IN ('r', 'c') OR (op = 'u' AND NOT hp)
UNION ALL SELECT id, lsn, 0, '-U', pname, pprice FROM k WHERE op = 'u' AND hp
UNION ALL SELECT id, lsn, 1, '+U', name, price FROM k WHERE op = 'u' AND hp
UNION ALL SELECT id, lsn, 0, '-D', pname, pprice FROM k WHERE op = 'd' AND hp
"""

BIDS_PRICE_ASOF_SQL = f"""
WITH v AS ({_VERSIONS_SQL}),
b AS (SELECT DISTINCT ON (bid_id) bid_id, item, bidtime FROM bids),
m AS (SELECT b.bid_id, v.lsn, v.price, v.name,
             row_number() OVER (PARTITION BY b.bid_id ORDER BY v.lsn DESC) AS rn
      FROM b JOIN v ON regexp_full_match(b.item, '[0-9]+') AND TRY_CAST(b.item AS BIGINT) = v.id
        AND v.valid_from <= b.bidtime AND (v.valid_to IS NULL OR b.bidtime < v.valid_to))
SELECT b.bid_id, b.item, m.lsn AS version_lsn, m.price AS list_price, m.name AS product_name
FROM b LEFT JOIN (SELECT * FROM m WHERE rn = 1) m USING (bid_id)
"""
