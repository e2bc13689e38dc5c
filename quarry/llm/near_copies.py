"""Groups near-copies among documents by HyperMinHash.

The word shingles of a text are hashed into 128 buckets.  A bucket's register is
the leading-zero count of its smallest hash and the ten bits after it; an empty
bucket borrows another's.  Four registers make a band, and texts that share a band
are compared: first by their registers, corrected for chance collisions, then on
their full shingle sets.

Equal sets count as one.  The leader of a band is the text that shares its bands with
most others: among many variants of one text, that is the original or close to it.
Every text first meets one leader, and groups are joined up.  Then only texts outside
their leader's group are compared with the other members of their bands.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.text_features import as_bytes
from quarry.operators.graph import component_stars
from quarry.session import free_unused, scratch, setting, ship_package
from quarry.sources.tables import read_table

BUCKETS, BAND, MANTISSA = 128, 4, 10
#: Registers may understate the similarity by so much; the full sets decide.
SLACK = 0.2
#: One bit of each register; similar texts differ in fewer bits than this, by almost six standard deviations.
MOST_BITS = 33
#: Below so many shingles borrowed registers say too little.
FEW_SHINGLES = 256
#: Bits of the wide odd sketch; it tells texts of up to about as many shingles apart near the limit.
ODD_BITS = 1024
#: What tells most pairs apart without their sets.
MARKS = ["n", "bits_high", "bits_low", "odd"]
#: Text that a worker holds at a time, so that long texts don't add up to large batches.
BATCH_BYTES = "4m"
LOWER = bytes(c + 32 if 65 <= c <= 90 else c for c in range(256))
#: Column ``j`` lists the buckets that bucket ``j`` may borrow from, itself first.
BORROW = np.stack([np.concatenate([[j], np.random.default_rng(j).permutation(BUCKETS)]) for j in range(BUCKETS)], 1)
SKETCH = "n_shingles long, set_high long, set_low long, bits_high long, bits_low long, odd array<long>, bands array<long>, shingles array<int>"


class WordHashes(dict):
    """64-bit hashes of words, with bounded memory."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 100_000:
            self.clear()
        value = self[word] = zlib.crc32(word) << 32 | zlib.crc32(word, 0x5bd1e995)
        return value


_hashes = WordHashes()


def forget_words() -> None:
    """Empty the cache of this process.  A worker lives on after its task, and later jobs need its memory."""
    _hashes.clear()


def shingle_hashes(text: str | None, words: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of all runs of ``words`` words; a shorter text is one shingle."""
    found = as_bytes(text).translate(LOWER).split()
    h = np.fromiter(map(_hashes.__getitem__, found), np.uint64, len(found))
    if not len(h):
        return h
    width = min(words, len(h))
    mixed = np.zeros(len(h) - width + 1, np.uint64)
    for i in range(width):
        mixed = (mixed ^ h[i:i + len(mixed)]) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return np.unique((mixed * np.uint64(0xBF58476D1CE4E5B9)) ^ (mixed >> np.uint64(32)))


def registers(hashes: np.ndarray) -> np.ndarray:
    """128 registers of sorted hashes: leading zeros of each bucket's smallest hash, then its mantissa."""
    edges = np.arange(BUCKETS, dtype=np.uint64) << np.uint64(57)
    first = np.searchsorted(hashes, edges)
    ends = np.append(first[1:], len(hashes))
    rest = (hashes[np.minimum(first, len(hashes) - 1)] & np.uint64((1 << 57) - 1)) | np.uint64(1)
    top = np.floor(np.log2((rest >> np.uint64(5)).astype(np.float64) + 0.5)).astype(np.int64).clip(0)
    shift = np.maximum(top + 5 - MANTISSA, 0).astype(np.uint64)
    mantissa = (rest >> shift) & np.uint64((1 << MANTISSA) - 1)
    packed = ((57 - top).astype(np.uint64) << np.uint64(MANTISSA)) | mantissa
    source = BORROW[(ends > first)[BORROW].argmax(0), np.arange(BUCKETS)]
    return packed[source]


def sketch(text: str | None, words: int) -> tuple:
    hashes = shingle_hashes(text, words)
    if not len(hashes):
        return 0, 0, 0, 0, 0, None, None, None
    high, low = np.frombuffer(hashlib.blake2b(hashes.tobytes(), digest_size=16).digest(), np.int64).tolist()
    r = registers(hashes)
    bits = np.packbits((r & np.uint64(1)).astype(bool)).view(np.int64).tolist()
    odd = np.packbits((np.bincount(hashes.astype(np.int64) & ODD_BITS - 1, minlength=ODD_BITS) & 1).astype(bool)).view(np.int64)
    r = r.reshape(-1, BAND)
    bands = r[:, 0] << np.uint64(48) | r[:, 1] << np.uint64(32) | r[:, 2] << np.uint64(16) | r[:, 3]
    return len(hashes), high, low, *bits, odd, bands.view(np.int64), hashes.astype(np.uint32).view(np.int32)


def register_similarity(a, b):
    """Share of equal registers, less what chance makes equal: two random registers agree once in about 2**11.6."""
    chance = 1 / (3 * 2 ** MANTISSA)
    same = lambda x, y: sum(F.when(F.shiftrightunsigned(x.bitwiseXOR(y), 16 * i).bitwiseAND(F.lit(0xFFFF)) == 0, 1).otherwise(0)
                            for i in range(BAND))
    equal = F.aggregate(F.zip_with(a, b, same), F.lit(0), lambda t, x: t + x) / BUCKETS
    return (equal - chance) / (1 - chance)


def odd_sketches_fit(a: str, b: str, n_a: str, n_b: str, percent: int):
    """Whether the wide odd sketches in columns ``a`` and ``b`` allow similar texts of those sizes; loses no similar pair."""
    differ = sum(F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i])) for i in range(ODD_BITS // 64))
    return differ * (100 + percent) <= (F.col(n_a) + F.col(n_b)) * (100 - percent)


def may_be_similar(percent: int):
    """Whether a text and another one (columns ending in ``_a`` and ``_b``) can be similar, from their sizes,
    wide odd sketches and one bit of each register."""
    differ = sum(F.bit_count(F.col(f"bits_{half}_a").bitwiseXOR(F.col(f"bits_{half}_b"))) for half in ("high", "low"))
    return (F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * percent) \
        & odd_sketches_fit("odd_a", "odd_b", "n_a", "n_b", percent) \
        & ((differ <= MOST_BITS) | (F.least("n_a", "n_b") < FEW_SHINGLES))


def in_first_shared_band():
    """Whether ``band`` is the first one that two texts share: similar texts share many, and are to meet once."""
    return F.array_position(F.zip_with("bands_a", "bands_b", lambda x, y: x == y), True) == F.col("band") + 1


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared work folder; Spark then knows its size when it picks a join."""
    path = scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_both(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the columns of both texts; only texts that are in a pair are moved."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    met = texts.join(ids, "id", "left_semi")
    side = lambda x: met.select(*[F.col(c).alias(f"{c}_{x}" if c != "id" else x) for c in met.columns])
    return pairs.join(side("a"), "a").join(side("b"), "b")


def _confirmed(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose shingle sets are similar enough."""
    alike = register_similarity(F.col("bands_a"), F.col("bands_b")) >= percent / 100 - SLACK
    close = _with_both(_stored(pairs, "near-copy-pairs"), texts.select("id", *MARKS, "bands")) \
        .where(may_be_similar(percent) & (alike | (F.least("n_a", "n_b") < FEW_SHINGLES))).select("a", "b", "n_a", "n_b")
    common = F.size(F.array_intersect("shingles_a", "shingles_b"))
    return _with_both(_stored(close, "near-copy-pairs"), texts.select("id", "shingles")).withColumn("common", common).where(
        F.col("common") * 100 >= (F.col("n_a") + F.col("n_b") - F.col("common")) * percent).select("a", "b")


def near_copy_groups(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """For each row ``doc_id, row_key, n_shingles, component_id, stays``.

    Rows whose sets of ``words``-word shingles are similar by at least ``percent``
    of a hundred are linked; ``component_id`` is the smallest id that links lead to,
    and exactly one row of a group ``stays``.  Texts without words are linked with
    nothing.  ``row_key`` hashes id and text, to find the row again."""
    spark = docs.sparkSession
    ship_package(spark)

    @F.pandas_udf(SKETCH)
    def sketches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([sketch(t, words) for t in texts],
                               columns=["n_shingles", "set_high", "set_low", "bits_high", "bits_low", "odd", "bands", "shingles"])
        forget_words()

    sketched = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), sketches("text").alias("s")) \
        .select("doc_id", "row_key", "s.*", F.monotonically_increasing_id().alias("id"))
    with setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES):
        rows = _stored(sketched, "near-copies")
    alike = _stored(rows.where(F.col("n_shingles") > 0).groupBy("set_high", "set_low").agg(F.min("id").alias("id")), "near-copy-sets")
    texts = rows.withColumnRenamed("n_shingles", "n")
    bands = texts.join(alike.select("id"), "id").select("id", F.posexplode("bands").alias("band", "value"))
    shared = bands.groupBy("band", "value").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") > 1)
    # A text has at most one entry for each band.
    entries = _stored(bands.join(shared, ["band", "value"]).groupBy("id").agg(
        F.sum("size").alias("company"), F.collect_list(F.struct("band", "value")).alias("bands")), "near-copy-bands") \
        .select("id", "company", F.inline("bands"))
    free_unused(spark)

    leaders = entries.groupBy("band", "value").agg(F.max(F.struct("company", "id")).alias("leader"))
    led = entries.join(leaders, ["band", "value"]).where(F.col("id") != F.col("leader.id")) \
        .groupBy("id", "leader").agg(F.count(F.lit(1)).alias("times")) \
        .groupBy(F.col("id").alias("a")).agg(F.max(F.struct("times", "leader")).alias("best")).select("a", F.col("best.leader.id").alias("b"))
    links = _stored(_confirmed(led, texts, percent), "near-copy-links")
    roots = _stored(component_stars(links.toDF("src", "dst")), "near-copy-roots")
    free_unused(spark)

    named = entries.join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    still_open = named.groupBy("band", "value").agg(
        F.min("root").alias("least"), F.max("root").alias("most"), F.max(F.struct("company", "id", "root")).alias("leader")) \
        .where("least < most").select("band", "value", F.col("leader.root").alias("main"))
    # A band's members outside its leader's group meet all others; those inside are joined already.
    here = named.join(still_open, ["band", "value"]).select("id", "band", "value", "root", "main").join(texts.select("id", "bands", *MARKS), "id")
    side = lambda x: here.select("band", "value", "main", *[F.col(c).alias(f"{c}_{x}") for c in ["id", "root", "bands", *MARKS]])
    apart = F.expr("root_a <> root_b and (root_b = main or id_a < id_b)")
    pairs = side("a").where("root_a <> main").join(side("b").drop("main"), ["band", "value"]) \
        .where(apart & may_be_similar(percent) & in_first_shared_band()).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b"))
    more = _confirmed(pairs, texts, percent)
    # Groups joined so far are stars already.
    roots = component_stars(roots.toDF("src", "dst").union(more))
    free_unused(spark)
    groups = alike.join(roots, "id", "left").select("set_high", "set_low", F.coalesce("root", "id").alias("root"))
    placed = rows.select("id", "doc_id", "row_key", "n_shingles", "set_high", "set_low").join(groups, ["set_high", "set_low"], "left") \
        .withColumn("root", F.when(F.col("n_shingles") > 0, F.col("root")).otherwise(-1 - F.col("id")))
    first = placed.groupBy("root").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "id")).alias("first"))
    return placed.join(first, "root").select("doc_id", "row_key", "n_shingles", F.col("first.doc_id").alias("component_id"),
                                             (F.col("id") == F.col("first.id")).alias("stays"))


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near-copies."""
    stay = near_copy_groups(docs, words, percent).where("stays").select(F.col("row_key").alias("_row_key"))
    return docs.withColumn("_row_key", F.xxhash64("doc_id", "text")).join(stay, "_row_key", "left_semi") \
        .dropDuplicates(["_row_key"]).drop("_row_key")


def document_near_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-copy group of every document: three-word shingles, 85 of 100 in common."""
    found = near_copy_groups(read_table(spark, base_dir, "documents"), 3, 85)
    return found.select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
