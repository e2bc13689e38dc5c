"""Corpus operators: Markdown page ingestion, passage chunking, term
statistics and BM25 ranking."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.session import scratch, ship_package

# Unicode-aware whitespace, as in the JVM's UNICODE_CHARACTER_CLASS mode.
UWS_TRIM = "(?U)^\\s+|\\s+$"
UWORD = "(?U)\\S+"
FRONT_MATTER = "(?s)^---\\n(?:.*?\\n)?---(?:\\n|\\z)"
HTML_COMMENT = "(?s)<!--.*?-->"
MD_LINK = "\\[[^\\]]*\\]\\(([^)\\s]+)\\)"
REF_LINK = "\\{\\{< ref \"([^\"]*)\" >\\}\\}"


def utrim(col: Column) -> Column:
    return F.regexp_replace(col, UWS_TRIM, "")


def ingest_pages(pages: DataFrame) -> DataFrame:
    """One clean record per Markdown page: product, version, section, title, body."""
    text = F.regexp_replace(F.regexp_replace(F.col("content"), "\\r\\n?", "\n"), "^\\uFEFF", "")
    df = pages.withColumn("_t", text).withColumn("_seg", F.split("path", "/"))
    seg = F.col("_seg")
    n = F.size(seg)
    is_page = (n == 5) & (F.get(seg, 0) == "manuals") & F.coalesce(F.get(seg, 4).endswith(".md"), F.lit(False))
    is_index = (n == 4) & (F.get(seg, 0) == "manuals") & F.coalesce(F.get(seg, 3) == "index.md", F.lit(False))
    fm = F.regexp_extract(F.col("_t"), FRONT_MATTER, 0)
    has_fm = fm != ""
    fm_title = F.regexp_extract(fm, "(?m)^title:(.*)$", 1)
    fm_title_t = utrim(fm_title)
    heading = F.regexp_extract(F.col("_t"), "(?m)^# (.*)$", 1)
    has_heading = F.col("_t").rlike("(?m)^# ")
    df = df.withColumn("_fm_title_t", fm_title_t)
    unq = F.when((F.length("_fm_title_t") >= 2) & F.col("_fm_title_t").startswith('"')
                 & F.col("_fm_title_t").endswith('"'),
                 F.expr("substring(_fm_title_t, 2, char_length(_fm_title_t) - 2)")).otherwise(F.col("_fm_title_t"))
    has_title_line = fm.rlike("(?m)^title:")
    title = (F.when(has_fm, F.when(has_title_line, unq))
             .when(has_heading, utrim(heading)))
    body = utrim(F.regexp_replace(F.regexp_replace(F.col("_t"), FRONT_MATTER, ""), HTML_COMMENT, ""))
    out = df.select(
        "path",
        F.when(is_page | is_index, F.get(seg, 1)).alias("product"),
        F.when(is_page | is_index, F.get(seg, 2)).alias("version"),
        F.when(is_page, F.get(seg, 3)).alias("section"),
        title.alias("title"), body.alias("body"),
        F.col("length"), F.octet_length("content").alias("_bytes"))
    return out.withColumn("n_words", F.size(F.regexp_extract_all("body", F.lit(UWORD), 0)).cast("long")) \
              .withColumn("length_mismatch", F.col("length") != F.col("_bytes")).drop("_bytes")


def chunk_passages(docs: DataFrame, size: int = 200, overlap: int = 50, keep: list[str] = []) -> DataFrame:
    """Overlapping passages of ``size`` words advancing by ``size - overlap``, with the columns in ``keep``.

    A page is cut where it is read, so no words are moved between tasks.  Words are
    picked by position, so the work grows with the page's length, not its square."""
    stride = size - overlap
    w = docs.select("path", *keep, F.regexp_extract_all("body", F.lit(UWORD), 0).alias("ws")).where(F.size("ws") > 0)
    last = F.greatest(F.ceil((F.size("ws") - size) / stride), F.lit(0)).cast("int")

    def passage(i):
        end = F.least(i * stride + size, F.size("ws"))
        words = F.transform(F.sequence(i * stride, end - 1), lambda j: F.get("ws", j))
        return F.struct(i.alias("chunk_no"), (i * stride).alias("start_word"), (end - i * stride).alias("n_words"),
                        F.array_join(words, " ").alias("text"))
    return w.select("path", *keep, F.inline(F.transform(F.sequence(F.lit(0), last), passage))) \
        .select("path", "chunk_no", "start_word", "n_words", "text", *keep)


def term_frequencies(docs: DataFrame, key: str = "path", text: str = "body") -> DataFrame:
    """(key, term, tf) for the lower-case word-character terms of each text."""
    t = docs.select(key, F.explode(tokens(F.col(text), "nonword")).alias("term"))
    return t.groupBy(key, "term").agg(F.count(F.lit(1)).alias("tf"))


# Pages and questions scored by one task at a time.
PAGE_BLOCK = 16384
QUESTION_BLOCK = 8192


# Terms are looked up in a table of so many bits, which also lets a few others through.
ASKED_BITS = 1 << 20


def _asked_bits(asked: DataFrame) -> np.ndarray:
    """Which of ``ASKED_BITS`` places the hashes in column ``word`` fall on."""
    bits = np.zeros(ASKED_BITS, bool)
    bits[asked.select(F.pmod("word", F.lit(ASKED_BITS)).cast("int").alias("bit")).distinct().toPandas()["bit"].to_numpy(dtype=int)] = True
    return bits


def _page_terms(pages: DataFrame, key: list[str], asked: DataFrame | None = None) -> DataFrame:
    """Every page that has terms, with its length ``dl``, 64-bit hashes of its distinct terms and their counts.

    Terms are counted where the page is read, so none is moved between tasks.  The length counts
    all terms; with ``asked``, only those are listed that may be in its column ``word``."""
    bits = pages.sparkSession.sparkContext.broadcast(np.ones(ASKED_BITS, bool) if asked is None else _asked_bits(asked))

    def count(terms: pd.Series) -> pd.DataFrame:
        found = [np.unique(t[bits.value[t % ASKED_BITS]], return_counts=True) for t in terms]
        return pd.DataFrame({"dl": terms.map(len), "words": [f[0] for f in found], "tfs": [f[1] for f in found]})

    hashes = F.coalesce(F.transform(tokens(F.col("body"), "nonword"), lambda t: F.xxhash64(t)), F.array().cast("array<long>"))
    counted = F.pandas_udf(count, "dl int, words array<long>, tfs array<int>")(hashes)
    return pages.select(*key, "product", counted.alias("p")).select(*key, "product", "p.*").where("dl > 0")


def _best_pages(k: int, key: list[str], avgdl: float, digits: int | None, k1: float, b: float):
    """Scores a block of questions on a block of pages and keeps the best ``k`` pages of every question."""
    def fn(questions: pd.DataFrame, pages: pd.DataFrame) -> pd.DataFrame:
        pages = pages.sort_values(key, ignore_index=True)  # equal scores then follow the order of the keys
        n = pages["words"].map(len).to_numpy(dtype=int)
        found, asked = [(np.zeros(0, int), np.zeros(0), np.zeros(0))], []
        if len(pages) and len(questions):
            word, tf, page = np.concatenate(pages["words"]), np.concatenate(pages["tfs"]).astype(float), np.repeat(np.arange(len(n)), n)
            dl = np.repeat(pages["dl"].to_numpy(dtype=float), n)
            order = np.flatnonzero(np.isin(word, np.concatenate(questions["words"])))
            order = order[np.argsort(word[order], kind="stable")]
            word, tf, page, dl = word[order], tf[order], page[order], dl[order]
            below = tf + k1 * (1 - b + b * dl / avgdl)
            of_product = {p: (pages["product"] == p).to_numpy() for p in questions["product"].dropna().unique()}
            for question, product, words, idfs in zip(*(questions[c] for c in ("question_id", "product", "words", "idfs"))):
                score = np.zeros(len(pages))
                for lo, hi, idf in zip(np.searchsorted(word, words), np.searchsorted(word, words, "right"), idfs):
                    score[page[lo:hi]] += idf * tf[lo:hi] * (k1 + 1) / below[lo:hi]
                if product in of_product:
                    score[~of_product[product]] = 0
                ranked = score if digits is None else np.floor(score * 10 ** digits + 0.5)
                hit = np.flatnonzero(score > 0)
                if len(hit) > k:
                    least = np.partition(ranked[hit], len(hit) - k)[len(hit) - k]
                    above = hit[ranked[hit] > least]
                    hit = np.concatenate([above, hit[ranked[hit] == least][:k - len(above)]])
                found.append((hit, score[hit], ranked[hit]))
                asked += [question] * len(hit)
        at, score, ranked = map(np.concatenate, zip(*found))
        return pages[key].iloc[at].reset_index(drop=True).assign(question_id=asked, score=score, ranked=ranked)
    return fn


def bm25_top_k(pages: DataFrame, questions: DataFrame, k: int = 10, key: list[str] = ["path"], digits: int | None = None,
               k1: float = 1.2, b: float = 0.75) -> DataFrame:
    """BM25 ranking of pages for every question, best ``k`` per question.

    ``pages`` has product, body and the columns of ``key``, which identify a page and order pages of
    equal score; ``questions`` has (question_id, text, product).  With ``digits``, scores are compared
    rounded to so many decimals.

    Every page is scored that shares a term, but a task scores a block of questions on a block
    of pages and passes on the best ``k`` only, so no pair of question and page is ever a row."""
    spark = pages.sparkSession
    ship_package(spark)
    asked = questions.select("question_id", F.col("product").alias("product"),
                             F.explode(F.array_distinct(tokens(F.col("text"), "nonword"))).alias("term")) \
        .withColumn("word", F.xxhash64("term"))
    n_pages, n_questions = pages.count(), questions.count()
    path = scratch(spark, "page-terms")
    _page_terms(pages, key, asked).write.parquet(path)
    held = spark.read.parquet(path)
    n_terms = held.agg(F.sum("dl")).first()[0]
    df = held.select(F.explode("words").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("df"))
    idf = F.log(1 + (n_pages - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighed = asked.select("question_id", "product", "word").join(df.select("word", idf.alias("idf")), "word") \
        .groupBy("question_id", "product").agg(F.array_sort(F.collect_list(F.struct("word", "idf"))).alias("q")) \
        .select("question_id", "product", F.col("q.word").alias("words"), F.col("q.idf").alias("idfs"))
    n_p, n_q = -(-n_pages // PAGE_BLOCK) or 1, -(-n_questions // QUESTION_BLOCK) or 1
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda cols, n: F.pmod(F.xxhash64(*cols), F.lit(n)).cast("int")
    q = weighed.withColumn("qb", block(["question_id"], n_q)).withColumn("pb", every(n_p))
    p = held.where(F.size("words") > 0).withColumn("pb", block(key, n_p)).withColumn("qb", every(n_q))
    fields = [pages.select(*key).schema[c] for c in key] + [questions.schema["question_id"]]
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in fields) + ", score double, ranked double"
    best = q.groupBy("qb", "pb").cogroup(p.groupBy("qb", "pb")).applyInPandas(
        _best_pages(k, key, (n_terms or 0) / (n_pages or 1), digits, k1, b), schema)
    w = Window.partitionBy("question_id").orderBy(F.col("ranked").desc(), *key)
    ranked = best.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("question_id", F.col("rank").cast("int"), *key, "score")
