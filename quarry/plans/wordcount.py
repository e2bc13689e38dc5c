"""Word-count jobs over the ``text_lines`` table, one per token profile,
plus token tables, validation, comparison and a global frequency ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.operators import wordcount as wc
from quarry.operators.ordering import zip_with_index
from quarry.sources.tables import read_table


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "text_lines").select("value")


def wordcount_space(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words between single spaces, case kept; the empty string is a word."""
    return wc.word_count(_lines(spark, base_dir), "space")


def wordcount_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words split on runs of ASCII whitespace, case kept."""
    return wc.word_count(_lines(spark, base_dir), "whitespace")


def wordcount_lower_whitespace(spark: SparkSession, base_dir: str) -> DataFrame:
    """Final counts of lower-cased words split on ASCII whitespace."""
    return wc.word_count(_lines(spark, base_dir), "lower_whitespace")


def wordcount_nonword(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased runs of ASCII letters, digits and underscore."""
    return wc.word_count(_lines(spark, base_dir), "nonword")


def wordcount_lower_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """One update per token occurrence: counts 1..n for a word seen n times."""
    return wc.rolling_counts(_lines(spark, base_dir), "lower_whitespace")


def wordcount_nonword_rolling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rolling updates of the lower-case word-character profile."""
    return wc.rolling_counts(_lines(spark, base_dir), "nonword")


def line_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positioned tokens of every stored line under each of the four rules."""
    lines = read_table(spark, base_dir, "text_lines").select("file_path", "line_no", "value")
    rules = F.array(*[F.struct(F.lit(p).alias("profile"), tokens(F.col("value"), p).alias("tokens"))
                      for p in ("space", "whitespace", "lower_whitespace", "nonword")])
    return lines.select("file_path", "line_no", F.explode(rules).alias("rule")) \
        .select("file_path", "line_no", "rule.profile", F.posexplode("rule.tokens").alias("pos", "token"))


def wordcount_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Validate the space, whitespace and nonword count tables against the lines."""
    lines = _lines(spark, base_dir)
    out = None
    for profile in ("space", "whitespace", "nonword"):
        row = wc.validate_counts(lines, wc.word_count(lines, profile), profile)
        out = row if out is None else out.unionByName(row)
    return out


def wordcount_compare(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whitespace counts (a) against lower-cased whitespace counts (b)."""
    lines = _lines(spark, base_dir)
    return wc.compare_results(wc.word_count(lines, "whitespace"), wc.word_count(lines, "lower_whitespace"))


def wordcount_profile_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Shared vocabulary and L1 distance for each pair of the four profiles."""
    lines = _lines(spark, base_dir)
    profiles = ("space", "whitespace", "lower_whitespace", "nonword")
    return wc.profile_agreement(wc.all_profile_counts(lines, profiles), profiles)


def word_frequency_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every whitespace word in one total order: count descending, then value."""
    counts = wc.word_count(_lines(spark, base_dir), "whitespace")
    ranked = zip_with_index(counts, [F.col("count").desc(), F.col("value").asc()], out="position", start=1)
    return ranked.select("position", "value", "count")


# Reference SQL (DuckDB dialect) for the case-keeping profiles.
WORDCOUNT_SPACE_SQL = r"""
WITH toks AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ' '), ' ') END) AS value
  FROM text_lines)
SELECT value, count(*)::BIGINT AS count FROM toks GROUP BY value
"""

WORDCOUNT_WHITESPACE_SQL = r"""
WITH l AS (
  SELECT value AS v, regexp_replace(value, '[ \t\n\v\f\r]+$', '') AS s FROM text_lines),
toks AS (
  SELECT unnest(CASE WHEN v = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(s, '[ \t\n\v\f\r]+') END) AS value
  FROM l)
SELECT value, count(*)::BIGINT AS count FROM toks GROUP BY value
"""

WORDCOUNT_NONWORD_SQL = r"""
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(replace(value, chr(304), 'i' || chr(775))), '[a-z0-9_]+')) AS value
  FROM text_lines)
SELECT value, count(*)::BIGINT AS count FROM toks GROUP BY value
"""

WORDCOUNT_NONWORD_ROLLING_SQL = r"""
WITH toks AS (
  SELECT unnest(regexp_extract_all(lower(replace(value, chr(304), 'i' || chr(775))), '[a-z0-9_]+')) AS value
  FROM text_lines),
c AS (SELECT value, count(*)::BIGINT AS n FROM toks GROUP BY value)
SELECT value, unnest(range(1, n + 1))::BIGINT AS count FROM c
"""

WORD_FREQUENCY_RANKING_SQL = r"""
WITH l AS (
  SELECT value AS v, regexp_replace(value, '[ \t\n\v\f\r]+$', '') AS s FROM text_lines),
toks AS (
  SELECT unnest(CASE WHEN v = '' THEN [''] WHEN s = '' THEN []::VARCHAR[]
                     ELSE regexp_split_to_array(s, '[ \t\n\v\f\r]+') END) AS value
  FROM l),
c AS (SELECT value, count(*)::BIGINT AS count FROM toks GROUP BY value)
SELECT row_number() OVER (ORDER BY count DESC, value ASC)::BIGINT AS position, value, count FROM c
"""

# Token lists of each rule (DuckDB); the dotted capital I is mapped to its
# full lower-case form, i followed by U+0307, before lower-casing.
_SPACE_LIST = ("CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[] "
               "ELSE string_split(rtrim(value, ' '), ' ') END")
_WS_LIST = ("CASE WHEN {v} = '' THEN [''] WHEN regexp_replace({v}, '[ \\t\\n\\v\\f\\r]+$', '') = '' THEN []::VARCHAR[] "
            "ELSE regexp_split_to_array(regexp_replace({v}, '[ \\t\\n\\v\\f\\r]+$', ''), '[ \\t\\n\\v\\f\\r]+') END")
_LOWER = "lower(replace(value, chr(304), 'i' || chr(775)))"
_NONWORD_LIST = f"regexp_extract_all({_LOWER}, '[a-z0-9_]+')"
_LISTS = {"space": _SPACE_LIST, "whitespace": _WS_LIST.format(v="value"),
          "lower_whitespace": _WS_LIST.format(v=_LOWER), "nonword": _NONWORD_LIST}


def _counts_sql(profile: str) -> str:
    return (f"SELECT value, count(*)::BIGINT AS count FROM "
            f"(SELECT unnest({_LISTS[profile]}) AS value FROM text_lines) GROUP BY value")


WORDCOUNT_LOWER_ROLLING_SQL = f"""
WITH c AS ({_counts_sql("lower_whitespace")})
SELECT value, unnest(range(1, count + 1))::BIGINT AS count FROM c
"""

WORDCOUNT_COMPARE_SQL = f"""
WITH a AS ({_counts_sql("whitespace")}), b AS ({_counts_sql("lower_whitespace")})
SELECT coalesce(a.value, b.value) AS value, a.count AS count_a, b.count AS count_b,
       CASE WHEN a.value IS NULL THEN 'extra' WHEN b.value IS NULL THEN 'missing'
            WHEN a.count = b.count THEN 'equal' ELSE 'changed' END AS status
FROM a FULL JOIN b ON a.value IS NOT DISTINCT FROM b.value
"""

WORDCOUNT_VALIDATE_SQL = " UNION ALL ".join(f"""
SELECT '{p}' AS profile, (SELECT count(*) FROM ({_counts_sql(p)}))::BIGINT AS n_words, 0::BIGINT AS n_dup_words,
       0::BIGINT AS n_bad_counts, (SELECT sum(len({_LISTS[p]})) FROM text_lines)::BIGINT AS tokens_expected,
       (SELECT sum(count) FROM ({_counts_sql(p)}))::BIGINT AS tokens_counted, true AS ok
""" for p in ("space", "whitespace", "nonword"))

_PAIRS = [("lower_whitespace", "nonword"), ("lower_whitespace", "space"), ("lower_whitespace", "whitespace"),
          ("nonword", "space"), ("nonword", "whitespace"), ("space", "whitespace")]

WORDCOUNT_PROFILE_AGREEMENT_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS profile_a, '{b}' AS profile_b, count(x.value)::BIGINT AS words_a, count(y.value)::BIGINT AS words_b,
       count(x.value IS NOT NULL AND y.value IS NOT NULL OR NULL)::BIGINT AS shared,
       count(x.value IS NOT NULL AND y.value IS NOT NULL OR NULL)
         / (count(x.value) + count(y.value) - count(x.value IS NOT NULL AND y.value IS NOT NULL OR NULL)) AS jaccard,
       sum(abs(coalesce(x.count, 0) - coalesce(y.count, 0)))::BIGINT AS l1
FROM ({_counts_sql(a)}) x FULL JOIN ({_counts_sql(b)}) y ON x.value = y.value
""" for a, b in _PAIRS)

LINE_TOKENS_SQL = " UNION ALL ".join(f"""
SELECT file_path, line_no, '{p}' AS profile, unnest(range(len(t)))::INTEGER AS pos, unnest(t) AS token
FROM (SELECT file_path, line_no, {_LISTS[p]} AS t FROM text_lines)
""" for p in ("space", "whitespace", "lower_whitespace", "nonword"))
