"""Word-count operators: tokenizing, pairing, counting, rolling updates.

Counting relies on Spark's partial plus final hash aggregation, so even the
most frequent word is combined map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.functions.tokens import PROFILES, tokens

# Upper bound on the counts one output row expands to in a single array,
# which keeps a hot word's running counts spread over many tasks.
EXPAND_CHUNK = 4096


def tokenize(lines: DataFrame, profile: str, col: str = "value", out: str = "value") -> DataFrame:
    """Flat-map every line to its tokens under ``profile`` (one row per token)."""
    return lines.select(F.explode(tokens(F.col(col), profile)).alias(out))


def filter_nonempty(df: DataFrame, col: str = "value") -> DataFrame:
    """Drop empty tokens."""
    return df.where(F.col(col) != "")


def lowercase(col: Column) -> Column:
    return F.lower(col)


def pair_with_one(df: DataFrame, col: str = "value") -> DataFrame:
    """Project each word to the pair (word, 1)."""
    return df.select(F.col(col), F.lit(1).cast("long").alias("one"))


def group_count(df: DataFrame, key: str = "value") -> DataFrame:
    """One final count per key."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("count"))


def group_sum(df: DataFrame, key: str = "value", value: str = "one") -> DataFrame:
    """One final sum per key."""
    return df.groupBy(key).agg(F.sum(value).cast("long").alias("count"))


def word_count(lines: DataFrame, profile: str, col: str = "value") -> DataFrame:
    """Final ``(value, count)`` of the tokens of every line under ``profile``."""
    toks = tokenize(lines, profile, col)
    if profile == "nonword":
        return group_sum(pair_with_one(filter_nonempty(toks)))
    return group_count(toks)


def expand_running_counts(counts: DataFrame, key: str = "value", count: str = "count",
                          chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Turn final counts into the rolling-update bag: a key counted n times
    yields the rows 1, 2, ..., n.

    The expansion is done in chunks of ``chunk`` values, and the chunks are
    redistributed before the second expansion so the most frequent key does
    not land in one task.
    """
    n = F.col(count)
    chunks = counts.select(
        F.col(key), n,
        F.explode(F.sequence(F.lit(0).cast("long"), F.floor((n - 1) / chunk).cast("long"))).alias("_chunk"))
    chunks = chunks.repartition(F.col(key), F.col("_chunk"))
    lo = F.col("_chunk") * chunk + 1
    hi = F.least(n, (F.col("_chunk") + 1) * chunk)
    return chunks.select(F.col(key), F.explode(F.sequence(lo, hi)).alias(count))


def rolling_counts(lines: DataFrame, profile: str, col: str = "value") -> DataFrame:
    """Every token occurrence as one update ``(value, count so far)``.

    The bag of updates does not depend on arrival order, so it is produced
    from the final counts instead of a per-key sort of all occurrences.
    """
    return expand_running_counts(word_count(lines, profile, col))


def rolling_sum(df: DataFrame, key: str, order: list, value: str, out: str = "running") -> DataFrame:
    """Running sum of ``value`` per key in ``order``: one output per input row."""
    from pyspark.sql import Window
    w = Window.partitionBy(key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.withColumn(out, F.sum(value).over(w))


def all_profile_counts(lines: DataFrame, profiles=PROFILES, col: str = "value") -> DataFrame:
    """Final counts of several profiles in one table ``(profile, value, count)``."""
    parts = [word_count(lines, p, col).select(F.lit(p).alias("profile"), "value", "count") for p in profiles]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def compare_results(a: DataFrame, b: DataFrame, key: str = "value", value: str = "count") -> DataFrame:
    """Label every key of two results equal, changed, missing (only in a) or extra (only in b)."""
    left = a.select(F.col(key).alias("_ka"), F.col(value).alias("count_a"), F.lit(True).alias("_in_a"))
    right = b.select(F.col(key).alias("_kb"), F.col(value).alias("count_b"), F.lit(True).alias("_in_b"))
    joined = left.join(right, left["_ka"].eqNullSafe(right["_kb"]), "full")
    status = (F.when(F.col("_in_a").isNull(), "extra")
              .when(F.col("_in_b").isNull(), "missing")
              .when(F.col("count_a").eqNullSafe(F.col("count_b")), "equal")
              .otherwise("changed"))
    return joined.select(
        F.when(F.col("_in_a").isNotNull(), F.col("_ka")).otherwise(F.col("_kb")).alias(key),
        F.col("count_a").cast("long").alias("count_a"),
        F.col("count_b").cast("long").alias("count_b"),
        status.alias("status"))


def validate_counts(lines: DataFrame, counts: DataFrame, profile: str, col: str = "value") -> DataFrame:
    """Check one count table against its input lines: unique words, positive
    counts and the token total conserved.  Returns one row.

    The three inputs are tagged, unioned and folded by one global aggregate.
    """
    none = F.lit(None).cast("long")
    zero = F.lit(0).cast("long")
    from_lines = lines.select(F.size(tokens(F.col(col), profile)).cast("long").alias("te"),
                              none.alias("tc"), zero.alias("nw"), zero.alias("nb"), zero.alias("nd"))
    from_counts = counts.select(
        none.alias("te"), F.col("count").cast("long").alias("tc"), F.lit(1).cast("long").alias("nw"),
        F.when(F.col("count").isNull() | (F.col("count") < 1), 1).otherwise(0).cast("long").alias("nb"),
        zero.alias("nd"))
    dup_words = (counts.groupBy("value").agg(F.count(F.lit(1)).alias("_rows"))
                 .where(F.col("_rows") > 1)
                 .select(none.alias("te"), none.alias("tc"), zero.alias("nw"), zero.alias("nb"),
                         F.lit(1).cast("long").alias("nd")))
    row = from_lines.unionByName(from_counts).unionByName(dup_words).agg(
        F.sum("nw").alias("n_words"), F.sum("nd").alias("n_dup_words"), F.sum("nb").alias("n_bad_counts"),
        F.sum("te").alias("tokens_expected"), F.sum("tc").alias("tokens_counted"))
    return row.select(
        F.lit(profile).alias("profile"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ("n_words", "n_dup_words", "n_bad_counts", "tokens_expected", "tokens_counted")],
    ).withColumn("ok", (F.col("n_dup_words") == 0) & (F.col("n_bad_counts") == 0)
                 & (F.col("tokens_expected") == F.col("tokens_counted")))


def profile_agreement(counts: DataFrame, profiles=PROFILES) -> DataFrame:
    """Pairwise vocabulary overlap and L1 count distance between profiles.

    ``counts`` is ``(profile, value, count)``.  One shuffle groups by word;
    all pairs are then folded into a single global aggregate.
    """
    profiles = sorted(profiles)
    wide = counts.groupBy("value").pivot("profile", profiles).agg(F.first("count"))
    aggs = []
    pairs = [(a, b) for i, a in enumerate(profiles) for b in profiles[i + 1:]]
    for p in profiles:
        aggs.append(F.count(F.col(f"`{p}`")).alias(f"w_{p}"))
    for a, b in pairs:
        ca, cb = F.col(f"`{a}`"), F.col(f"`{b}`")
        aggs.append(F.count(F.when(ca.isNotNull() & cb.isNotNull(), 1)).alias(f"s_{a}_{b}"))
        aggs.append(F.sum(F.when(ca.isNotNull() | cb.isNotNull(),
                                 F.abs(F.coalesce(ca, F.lit(0)) - F.coalesce(cb, F.lit(0)))))
                    .alias(f"l_{a}_{b}"))
    totals = wide.agg(*aggs)
    rows = F.array(*[F.struct(
        F.lit(a).alias("profile_a"), F.lit(b).alias("profile_b"),
        F.col(f"w_{a}").cast("long").alias("words_a"), F.col(f"w_{b}").cast("long").alias("words_b"),
        F.col(f"s_{a}_{b}").cast("long").alias("shared"),
        F.coalesce(F.col(f"l_{a}_{b}"), F.lit(0)).cast("long").alias("l1")) for a, b in pairs])
    out = totals.select(F.inline(rows))
    denom = F.col("words_a") + F.col("words_b") - F.col("shared")
    return out.select("profile_a", "profile_b", "words_a", "words_b", "shared",
                      F.when(denom > 0, F.col("shared") / denom).cast("double").alias("jaccard"), "l1")
