"""Jobs over the product manual: ingestion, passages, BM25 search and its
evaluation, term weights, near-duplicate pages, links, question grouping,
judgment consensus and exact nearest-neighbour vector search."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from quarry.functions.tokens import tokens
from quarry.operators import corpus as co
from quarry.session import cut_lineage, ship_package
from quarry.sources.tables import read_table


def pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.ingest_pages(read_table(spark, base_dir, "manual_pages"))


def corpus_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    return pages(spark, base_dir).select("path", "product", "version", "section", "title", "body", "n_words")


def corpus_chunk(spark: SparkSession, base_dir: str) -> DataFrame:
    return co.chunk_passages(pages(spark, base_dir))


def corpus_search(spark: SparkSession, base_dir: str) -> DataFrame:
    q = read_table(spark, base_dir, "questions")
    return co.bm25_top_k(pages(spark, base_dir), q, 10)


PROMPT_PASSAGES = 5


def question_prompts(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every question, the manual passages that answer it best, followed by the question itself.

    Questions of equal text and product are searched for once.  The passages are cut anew for the
    prompts: they overlap, so keeping them would take more disk than the manual itself."""
    passages = co.chunk_passages(pages(spark, base_dir), keep=["product"]).select("path", "chunk_no", "product", F.col("text").alias("body"))
    asked = read_table(spark, base_dir, "questions").select("question_id", "text", "product") \
        .withColumn("asked", F.sha2(F.to_json(F.struct("text", "product")), 256))
    searched = asked.select(F.col("asked").alias("question_id"), "text", "product").dropDuplicates(["question_id"])
    top = co.bm25_top_k(passages, searched, PROMPT_PASSAGES, key=["path", "chunk_no"], digits=6)
    kept = top.join(passages.select("path", "chunk_no", "body"), ["path", "chunk_no"]).groupBy(F.col("question_id").alias("asked")) \
        .agg(F.array_sort(F.collect_list(F.struct("rank", "path", "body"))).alias("kept"))
    texts = F.concat(F.coalesce("kept.body", F.array().cast("array<string>")), F.array("text"))
    return asked.join(kept, "asked", "left").select(
        "question_id", F.when(F.col("kept").isNull(), 0).otherwise(F.size("kept")).alias("n_passages"),
        F.coalesce("kept.path", F.array().cast("array<string>")).alias("sources"),
        F.array_join(texts, "\n\n").alias("prompt"))


def search_evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """nDCG@10 and precision@10 of the BM25 ranking against graded judgments."""
    ranked = corpus_search(spark, base_dir)
    grades = read_table(spark, base_dir, "judgments").groupBy("question_id", "path").agg(
        F.max("relevance").alias("grade"))
    r = ranked.join(grades, ["question_id", "path"], "left").withColumn("g", F.coalesce("grade", F.lit(0)))
    gain = (F.pow(F.lit(2.0), F.col("g")) - 1) / F.log2(F.col("rank") + 1)
    dcg = r.groupBy("question_id").agg(F.sum(gain).alias("dcg"), F.count(F.when(F.col("g") >= 1, 1)).alias("hits"),
                                       F.count(F.lit(1)).alias("n_ranked"))
    w = Window.partitionBy("question_id").orderBy(F.col("grade").desc(), F.col("path"))
    ideal = grades.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= 10) \
        .groupBy("question_id").agg(F.sum((F.pow(F.lit(2.0), F.col("grade")) - 1) / F.log2(F.col("_r") + 1))
                                    .alias("idcg"))
    j = ideal.join(dcg, "question_id", "left")
    return j.select("question_id",
                    F.when(F.col("idcg") > 0, F.coalesce("dcg", F.lit(0.0)) / F.col("idcg")).alias("ndcg10"),
                    (F.coalesce("hits", F.lit(0)) / 10.0).alias("precision10"),
                    F.coalesce("n_ranked", F.lit(0)).cast("int").alias("n_ranked"))


def page_tf_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    p = pages(spark, base_dir)
    tf = co.term_frequencies(p)
    n = p.select(F.count(F.lit(1))).scalar()
    df = tf.groupBy("term").agg(F.count(F.lit(1)).alias("df")).where(F.col("df") >= 2)
    j = tf.join(df, "term")
    return j.select("path", "term", F.col("tf").cast("long"), F.col("df").cast("long"),
                    (F.col("tf") * F.log((n + 1) / (F.col("df") + 1))).alias("tfidf"))


# MinHash banding for near-duplicate search: 20 bands of 5 rows find pairs
# at Jaccard 0.8 with probability 1 - (1 - 0.8**5)**20, above 0.999.
MINHASH_BANDS = 20
MINHASH_ROWS = 5
MINHASH_PRIME = (1 << 31) - 1


def shingle_set(terms: str, n: int = 5) -> F.Column:
    """The set of runs of ``n`` consecutive terms of an array column; fewer terms make one run.

    Terms are picked by position: ``slice`` would copy the whole array for every run."""
    starts = F.sequence(F.lit(0), F.greatest(F.size(terms) - n, F.lit(0)))
    return F.array_distinct(F.transform(starts, lambda i: F.concat_ws(" ", *[F.get(terms, i + j) for j in range(n)])))


def min_hashes(hashes: pd.Series) -> pd.Series:
    """The least value of every one of the MinHash functions over each row's shingle hashes."""
    rng = np.random.default_rng(20240607)
    n_hash = MINHASH_BANDS * MINHASH_ROWS
    a, b = (rng.integers(low, 1 << 31, n_hash)[:, None] for low in (1, 0))

    def least(h: np.ndarray) -> np.ndarray:
        parts = [((a * h[i:i + 4096] + b) % MINHASH_PRIME).min(axis=1) for i in range(0, len(h), 4096)]
        return np.min(parts, axis=0)
    return hashes.map(least)


def near_duplicates(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs with shingle-set Jaccard >= ``threshold``: MinHash bands propose
    candidates, exact set intersections confirm them."""
    ship_package(docs.sparkSession)
    terms = docs.select("path", tokens(F.col("body"), "nonword").alias("t")).where(F.size("t") > 0)
    hashed = terms.select("path", shingle_set("t").alias("s")).select(
        "path", F.transform("s", lambda x: F.pmod(F.xxhash64(x), F.lit(MINHASH_PRIME))).alias("h"))
    least = hashed.select("path", F.pandas_udf(min_hashes, "array<long>")("h").alias("m"))
    bands = cut_lineage(least.select("path", F.array(*[
        F.xxhash64(F.lit(band), *[F.get("m", F.lit(band * MINHASH_ROWS + r)) for r in range(MINHASH_ROWS)])
        for band in range(MINHASH_BANDS)]).alias("buckets")))
    side = lambda name: bands.select(F.col("path").alias(name), F.explode("buckets").alias("bucket"))
    found = cut_lineage(side("path_a").join(side("path_b"), "bucket").where("path_a < path_b").select("path_a", "path_b").distinct())
    of = lambda name: terms.select(F.col("path").alias(f"path_{name}"), F.col("t").alias(f"t{name}"))
    sets = found.join(of("a"), "path_a").join(of("b"), "path_b").select(
        "path_a", "path_b", shingle_set("ta").alias("a"), shingle_set("tb").alias("b"))
    # Held before the filter, which would otherwise build every set once more.
    counted = cut_lineage(sets.select("path_a", "path_b", F.size(F.array_intersect("a", "b")).alias("i"),
                                      (F.size("a") + F.size("b")).alias("n")))
    return counted.select("path_a", "path_b", (F.col("i") / (F.col("n") - F.col("i"))).alias("jaccard")) \
        .where(F.col("jaccard") >= threshold)


def near_duplicate_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    return near_duplicates(pages(spark, base_dir))


def links(raw_pages: DataFrame) -> DataFrame:
    """Every page-to-target link: Markdown links and ref shortcodes."""
    md = raw_pages.select(F.col("path").alias("src"),
                          F.explode(F.regexp_extract_all("content", F.lit(co.MD_LINK), 1)).alias("dst"))
    ref = raw_pages.select(F.col("path").alias("src"),
                           F.explode(F.regexp_extract_all("content", F.lit(co.REF_LINK), 1)).alias("dst"))
    counted = md.unionByName(ref).groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_links"))
    known = raw_pages.select(F.col("path").alias("dst"), F.lit(True).alias("_known"))
    external = F.col("dst").startswith("http://") | F.col("dst").startswith("https://")
    j = counted.join(known, "dst", "left")
    return j.select("src", "dst", "n_links", external.alias("external"),
                    (~external & F.col("_known").isNotNull()).alias("exists"))


def page_links(spark: SparkSession, base_dir: str) -> DataFrame:
    return links(read_table(spark, base_dir, "manual_pages"))


@F.udtf(returnType="example_no int, language string, heading string, code string")
class FencedCode:
    """The code blocks between lines of three backticks, with the nearest heading before each."""

    def eval(self, content: str):
        heading = language = code = None
        number = 0
        for line in (content or "").replace("\r\n", "\n").replace("\r", "\n").split("\n"):
            if code is not None:
                if line.rstrip() == "```":
                    yield number, language, heading, "\n".join(code)
                    code = None
                else:
                    code.append(line)
            elif line.startswith("```"):
                number, language, code = number + 1, line[3:].strip().lower() or None, []
            elif line.startswith("#") and line.lstrip("#").startswith(" "):
                heading = line.lstrip("#").strip()
        if code is not None:
            yield number, language, heading, "\n".join(code)


def page_code_examples(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every code example of the manual with its language and heading."""
    ship_package(spark)
    pages = read_table(spark, base_dir, "manual_pages").select("path", "content")
    return pages.lateralJoin(FencedCode(F.col("content").outer())).select("path", "example_no", "language", "heading", "code")


def external_link_hosts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Outside links broken into host and path, counted per (host, path)."""
    ext = page_links(spark, base_dir).where("external")
    host = F.lower(F.expr("try_parse_url(dst, 'HOST')"))
    raw_path = F.expr("try_parse_url(dst, 'PATH')")
    parsed = F.expr("try_parse_url(dst, 'PROTOCOL')").isNotNull()
    path = F.when(parsed, F.when(F.coalesce(raw_path, F.lit("")) == "", "/").otherwise(raw_path))
    e = ext.select("src", "n_links", host.alias("host"), path.alias("path"))
    return e.groupBy("host", "path").agg(F.sum("n_links").cast("long").alias("n_links"),
                                         F.count_distinct("src").alias("n_pages"))


def _nfkc(s: pd.Series) -> pd.Series:
    import unicodedata
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFKC", v))


def question_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Questions grouped by normalized text (NFKC, case, spacing, trailing '?')."""
    ship_package(spark)
    nfkc = F.pandas_udf(_nfkc, StringType())
    q = read_table(spark, base_dir, "questions")
    t = F.regexp_replace(F.lower(nfkc(F.col("text"))), "(?U)\\s+", " ")
    t = co.utrim(F.regexp_replace(t, "[ ?]+$", ""))
    q = q.withColumn("norm_text", t).where(F.col("norm_text") != "")
    return q.groupBy("norm_text").agg(
        F.count(F.lit(1)).alias("n_questions"),
        F.min_by("question_id", F.struct("asked_at", "question_id")).alias("first_question_id"),
        F.array_sort(F.collect_list("question_id")).alias("question_ids"))


def judgment_consensus(spark: SparkSession, base_dir: str) -> DataFrame:
    """One consensus grade per (question, page) from repeated judgments.

    Grades are 0 to 3, so the lower median comes from four per-grade counts
    instead of a sorted list of all grades."""
    j = read_table(spark, base_dir, "judgments").distinct()
    cnt = [F.count(F.when(F.col("relevance") == g, 1)).alias(f"c{g}") for g in range(4)]
    g = j.groupBy("question_id", "path").agg(
        F.count(F.lit(1)).alias("n_judgments"), F.max("relevance").alias("grade_max"),
        F.min("relevance").alias("grade_min"), *cnt,
        F.max_by("relevance", F.struct("judged_at", "relevance")).alias("latest_grade"))
    target = F.floor((F.col("n_judgments") - 1) / 2) + 1
    med = (F.when(F.col("c0") >= target, 0).when(F.col("c0") + F.col("c1") >= target, 1)
           .when(F.col("c0") + F.col("c1") + F.col("c2") >= target, 2).otherwise(3))
    return g.select("question_id", "path", "n_judgments", F.col("grade_max").cast("int"),
                    F.col("grade_min").cast("int"), med.cast("int").alias("grade_median"),
                    F.col("latest_grade").cast("int"),
                    ((F.col("grade_max") - F.col("grade_min")) >= 2).alias("disagree"))


def usable_vectors(emb: DataFrame) -> DataFrame:
    """Embeddings of the most common length with no null or NaN element and non-zero norm.

    ``v`` holds the elements of ``embedding`` in double precision."""
    e = emb.where(F.col("embedding").isNotNull()).withColumn("_len", F.size("embedding"))
    common = e.groupBy("_len").agg(F.count(F.lit(1)).alias("_n")) \
              .select(F.max_by("_len", F.struct("_n", "_len"))).scalar()
    v = e.where(F.col("_len") == common).withColumn("v", F.col("embedding").cast("array<double>"))
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x))
    norm = F.sqrt(F.aggregate("v", F.lit(0.0), lambda acc, x: acc + x * x))
    return v.where(~bad).withColumn("norm", norm).where(F.col("norm") > 0).select("vec_id", "embedding", "v", "norm")


VECTOR_BLOCK_ROWS = 16384
# Rows of a block multiplied at a time, which bounds a task's memory.
VECTOR_STRIP_ROWS = 256


def _reached(sims: np.ndarray, k: int) -> np.ndarray:
    """For each row a value that at least ``k`` of its columns reach, close to the ``k``-th highest.

    It is the ``k``-th highest among the maxima of groups of columns, which is found far sooner."""
    groups = max(k, sims.shape[1] // 16)
    size = sims.shape[1] // groups
    tops = sims[:, :groups * size].reshape(len(sims), size, groups).max(axis=1)
    if np.isnan(tops).any():  # vectors with infinite elements, which must not hide the others of a group
        tops = sims
    return np.partition(tops, tops.shape[1] - k, axis=1)[:, tops.shape[1] - k]


def _block_top_k(k: int):
    def best(queries: tuple, candidates: tuple) -> list[tuple]:
        found = []
        (qi, qm), (ci, cm) = queries, candidates
        kk = min(k, len(ci))
        for at in range(0, len(qi), VECTOR_STRIP_ROWS):
            ids = qi[at:at + VECTOR_STRIP_ROWS]
            sims = qm[at:at + VECTOR_STRIP_ROWS] @ cm.T
            if queries is candidates:  # else no id is on both sides
                sims[ids[:, None] == ci[None, :]] = -np.inf
            for row, vec_id, low in zip(sims, ids, _reached(sims, kk)):
                near = np.flatnonzero(row >= low)
                near = near[np.argsort(-row[near], kind="stable")][:kk]
                near = near[np.isfinite(row[near])]
                found.append((np.full(len(near), vec_id), ci[near], row[near]))
        return found

    def fn(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for block in sorted(set(key)):
            side = pdf[pdf["block"] == block].sort_values("vec_id")  # equal cosines then follow the smaller id
            if len(side):
                sides.append((side["vec_id"].to_numpy(), np.vstack(side["v"].to_numpy()) / side["norm"].to_numpy()[:, None]))
        found = [(np.zeros(0, int), np.zeros(0, int), np.zeros(0))]
        if key[0] == key[1]:
            found += best(sides[0], sides[0])
        elif len(sides) == 2:
            found += best(*sides) + best(*reversed(sides))
        return pd.DataFrame(dict(zip(("vec_id", "neighbor_id", "cosine"), map(np.concatenate, zip(*found)))))
    return fn


def nearest_neighbours(vecs: DataFrame, k: int = 5, block_rows: int = VECTOR_BLOCK_ROWS) -> DataFrame:
    """Exact top-``k`` cosine neighbours by tiled matrix products.

    Vectors are split into blocks.  Every two blocks, and every block with
    itself, meet once in a tile, where each vector of one block looks for its
    best ``k`` in the other.  A final per-vector top-k merges the tiles.
    No pair is ever materialised as a row."""
    spark = vecs.sparkSession
    ship_package(spark)
    n = vecs.select(F.count(F.lit(1))).first()[0]
    n_blocks = max(1, -(-n // block_rows))
    v = vecs.select("vec_id", "v", "norm", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int").alias("block"))
    tiles = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda other: F.struct(
        F.least("block", other).alias("low"), F.greatest("block", other).alias("high")))
    found = v.select("*", F.inline(tiles)).groupBy("low", "high").applyInPandas(
        _block_top_k(k), "vec_id long, neighbor_id long, cosine double")
    w = Window.partitionBy("vec_id").orderBy(F.col("cosine").desc(), F.col("neighbor_id").asc())
    best = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return best.select("vec_id", F.col("rank").cast("int"), "neighbor_id", "cosine")


def vector_search(spark: SparkSession, base_dir: str) -> DataFrame:
    vectors = usable_vectors(read_table(spark, base_dir, "embeddings"))
    # The stored elements are half as wide as those of ``v``.
    return nearest_neighbours(vectors.select("vec_id", F.col("embedding").alias("v"), "norm"), 5)


PAGE_LINKS_SQL = r"""
WITH l AS (SELECT path AS src, unnest(regexp_extract_all(content, '\[[^\]]*\]\(([^)\s]+)\)', 1)) AS dst
           FROM manual_pages
           UNION ALL
           SELECT path, unnest(regexp_extract_all(content, '\{\{< ref "([^"]*)" >\}\}', 1)) FROM manual_pages),
c AS (SELECT src, dst, count(*)::BIGINT AS n_links FROM l GROUP BY ALL)
SELECT src, dst, n_links, starts_with(dst, 'http://') OR starts_with(dst, 'https://') AS external,
       NOT (starts_with(dst, 'http://') OR starts_with(dst, 'https://'))
         AND dst IN (SELECT path FROM manual_pages) AS exists
FROM c
"""

JUDGMENT_CONSENSUS_SQL = """
WITH j AS (SELECT DISTINCT * FROM judgments)
SELECT question_id, path, count(*)::BIGINT AS n_judgments, max(relevance)::INTEGER AS grade_max,
       min(relevance)::INTEGER AS grade_min,
       list_sort(list(relevance))[((count(*) - 1) // 2) + 1]::INTEGER AS grade_median,
       arg_max(relevance, (judged_at, relevance))::INTEGER AS latest_grade,
       max(relevance) - min(relevance) >= 2 AS disagree
FROM j GROUP BY question_id, path
"""

VECTOR_SEARCH_SQL = """
WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL),
c AS (SELECT len(v) AS l FROM e GROUP BY l ORDER BY count(*) DESC, l DESC LIMIT 1),
u AS (SELECT vec_id, v FROM e WHERE len(v) = (SELECT l FROM c)
        AND NOT list_bool_or(list_transform(v, lambda x: x IS NULL OR isnan(x)))
        AND list_sum(list_transform(v, lambda x: x * x)) > 0),
p AS (SELECT a.vec_id, b.vec_id AS neighbor_id,
             list_dot_product(a.v, b.v) / (sqrt(list_sum(list_transform(a.v, lambda x: x * x)))
                                          * sqrt(list_sum(list_transform(b.v, lambda x: x * x)))) AS cosine
      FROM u a JOIN u b ON a.vec_id <> b.vec_id),
r AS (SELECT *, row_number() OVER (PARTITION BY vec_id ORDER BY cosine DESC, neighbor_id) AS rank FROM p)
SELECT vec_id, rank::INTEGER AS rank, neighbor_id, cosine FROM r WHERE rank <= 5
"""
