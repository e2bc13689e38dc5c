"""Feature and model jobs on Spark ML: feature assembly and encoding,
success and duration models with their evaluation, word vectors,
principal components, variance selection, a chi-square test, frequent
itemsets, topic clusters, a factor model of relevance grades and a
cross-validated text classifier."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.ml.feature import (IDF, HashingTF, OneHotEncoder, RegexTokenizer, StringIndexer,
                                VectorAssembler, Word2Vec)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.ml.regression import RandomForestRegressor
from pyspark.ml.stat import ChiSquareTest
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.tokens import tokens
from quarry.operators import sequence as seq
from quarry.operators.itemsets import frequent_itemsets
from quarry.operators.ordering import zip_with_index
from quarry.plans.corpus import pages, usable_vectors
from quarry.plans.relational import _with_avg_rank
from quarry.session import cut_lineage, ship_package
from quarry.sources.tables import read_table

SPLIT_AT = "2026-03-22 00:00:00"
SEED = 7


def _runs(spark, base_dir) -> DataFrame:
    r = read_table(spark, base_dir, "runs")
    return r.withColumn("framework", F.lower(F.trim("framework")))


def run_feature_assemble(spark: SparkSession, base_dir: str) -> DataFrame:
    """Numeric run features with a square and an interaction term."""
    r = read_table(spark, base_dir, "runs")
    a = F.col("attempt").cast("double")
    c = F.col("compiled").cast("double")
    h = F.col("hand_fixed").cast("double")
    return r.select("run_id", F.array(a, a * a, c, h, c * h).alias("features"))


def _frequency_index(df: DataFrame, col: str) -> DataFrame:
    """(value, index) ordered by frequency descending, then value."""
    from pyspark.sql import Window
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(F.col("_n").desc(), F.col(col).asc())
    return counts.select(col, (F.row_number().over(w) - 1).cast("int").alias(f"{col}_idx"))


def run_feature_encode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency-ordered indexes and a one-hot task vector (last index dropped).

    Each index table has one row per distinct category, so it is small."""
    r = _runs(spark, base_dir)
    out = r.select("run_id", "framework", "model", "task")
    for c in ("framework", "model", "task"):
        out = seq.join_null_safe(out, _frequency_index(r, c), [c], "left")
    n_tasks = r.select(F.count_distinct("task") + F.max(F.col("task").isNull().cast("int"))).first()[0]
    onehot = F.transform(F.sequence(F.lit(0), F.lit(max(n_tasks - 2, 0))),
                         lambda i: F.when(i == F.col("task_idx"), 1).otherwise(0))
    onehot = onehot if n_tasks >= 2 else F.array().cast("array<int>")
    return out.select("run_id", "framework_idx", "model_idx", "task_idx", onehot.alias("task_onehot"))


def _run_features(spark, base_dir):
    r = _runs(spark, base_dir).withColumn("label", F.col("ran").cast("double")) \
        .withColumn("compiled_d", F.col("compiled").cast("double")) \
        .withColumn("hand_fixed_d", F.col("hand_fixed").cast("double")) \
        .withColumn("attempt_d", F.col("attempt").cast("double"))
    cats = ["framework", "model", "task"]
    stages = [StringIndexer(inputCols=cats, outputCols=[f"{c}_i" for c in cats], handleInvalid="keep"),
              OneHotEncoder(inputCols=[f"{c}_i" for c in cats], outputCols=[f"{c}_v" for c in cats],
                            handleInvalid="keep"),
              VectorAssembler(inputCols=[f"{c}_v" for c in cats] + ["attempt_d", "compiled_d", "hand_fixed_d"],
                              outputCol="features")]
    before = F.col("started_at") < F.lit(SPLIT_AT).cast("timestamp")
    return r, stages, before


def predict_run_success(spark: SparkSession, base_dir: str) -> DataFrame:
    """Logistic regression of ``ran`` on run attributes; scores later runs."""
    r, stages, before = _run_features(spark, base_dir)
    model = Pipeline(stages=stages + [LogisticRegression(labelCol="label", regParam=0.1)]).fit(
        r.where(before & F.col("label").isNotNull()))
    scored = model.transform(r.where(~before))
    return scored.select("run_id", vector_to_array("probability")[1].alias("p_ran"))


def predict_run_duration(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest regression of run duration in seconds (shallow trees,
    at least five runs per leaf, so it stays close to the mean where the
    attributes carry little signal)."""
    r, stages, before = _run_features(spark, base_dir)
    r = r.where(F.col("finished_at").isNotNull()).withColumn(
        "duration_s", (F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1e6)
    rf = RandomForestRegressor(labelCol="duration_s", numTrees=50, maxDepth=3, minInstancesPerNode=5, seed=SEED)
    model = Pipeline(stages=stages + [rf]).fit(r.where(before))
    scored = model.transform(r.where(~before))
    return scored.select("run_id", "duration_s", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_s"))


def exact_auc(df: DataFrame, score: str, label: str) -> "F.Column":
    """Rank-sum AUC with ties counting one half (scores ranked with averages)."""
    r = _with_avg_rank(df.select(F.lit(1).alias("g_"), score, label), ["g_"], score, "rank_")
    s = r.agg(F.sum(F.when(F.col(label), F.col("rank_"))).alias("rs"),
              F.count(F.when(F.col(label), 1)).alias("np"), F.count(F.when(~F.col(label), 1)).alias("nn"))
    return s.select(F.when((F.col("np") > 0) & (F.col("nn") > 0),
                           (F.col("rs") - F.col("np") * (F.col("np") + 1) / 2) / (F.col("np") * F.col("nn")))
                    .alias("auc"))


def run_success_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Confusion counts, precision, recall and exact AUC of the success model."""
    p = predict_run_success(spark, base_dir).join(read_table(spark, base_dir, "runs").select("run_id", "ran"),
                                                   "run_id").where(F.col("ran").isNotNull())
    p = cut_lineage(p)
    pos = F.col("p_ran") >= 0.5
    c = p.agg(F.count(F.lit(1)).alias("n"), F.count(F.when(pos & F.col("ran"), 1)).alias("tp"),
              F.count(F.when(pos & ~F.col("ran"), 1)).alias("fp"),
              F.count(F.when(~pos & ~F.col("ran"), 1)).alias("tn"),
              F.count(F.when(~pos & F.col("ran"), 1)).alias("fn"))
    auc = exact_auc(p, "p_ran", "ran").scalar()
    return c.select("n", "tp", "fp", "tn", "fn",
                    F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                    F.when(F.col("tp") + F.col("fn") > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).alias("recall"),
                    auc.cast("double").alias("auc"))


def word_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word2Vec embeddings of the lower-case word tokens of every line."""
    lines = read_table(spark, base_dir, "text_lines").select(tokens(F.col("value"), "nonword").alias("words"))
    lines = lines.where(F.size("words") > 0)
    w2v = Word2Vec(vectorSize=32, minCount=1, windowSize=5, maxIter=1, seed=SEED, inputCol="words",
                   numPartitions=int(spark.conf.get("spark.sql.shuffle.partitions")))
    vecs = w2v.fit(lines).getVectors()
    return vecs.select(F.col("word"), vector_to_array("vector").alias("vector"))


def _partial_moments(batches):
    d = None
    xtx = s = None
    n = 0
    for pdf in batches:
        if pdf.empty:
            continue
        x = np.vstack(pdf["v"].to_numpy())
        if xtx is None:
            d = x.shape[1]
            xtx, s = np.zeros((d, d)), np.zeros(d)
        xtx += x.T @ x
        s += x.sum(axis=0)
        n += len(x)
    if n:
        yield pd.DataFrame({"n": [n], "s": [s.tolist()], "xtx": [xtx.ravel().tolist()]})


def covariance(vecs: DataFrame) -> tuple[np.ndarray, int]:
    """Sample covariance of the ``v`` vectors: per-partition moment sums,
    added element-wise by Spark; only the d x d result reaches the driver."""
    ship_package(vecs.sparkSession)
    parts = vecs.select("v").mapInPandas(_partial_moments, "n long, s array<double>, xtx array<double>")
    tot = parts.select("n", F.posexplode("xtx").alias("i", "x"), "s")
    m = parts.agg(F.sum("n").alias("n"))
    n = m.first()[0]
    xtx = tot.groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()
    sums = parts.select(F.posexplode("s").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).orderBy("i").collect()
    d = len(sums)
    s = np.array([r["x"] for r in sums])
    g = np.array([r["x"] for r in xtx]).reshape(d, d)
    cov = (g - np.outer(s, s) / n) / (n - 1)
    return cov, n


def embedding_pca(spark: SparkSession, base_dir: str) -> DataFrame:
    """Variance explained by the first three principal components."""
    cov, _ = covariance(usable_vectors(read_table(spark, base_dir, "embeddings")))
    ev = np.sort(np.linalg.eigvalsh(cov))[::-1]
    total = ev.sum()
    rows = [(k + 1, float(ev[k]), float(ev[k] / total), float(ev[:k + 1].sum() / total)) for k in range(min(3, len(ev)))]
    return spark.createDataFrame(rows, "component int, variance double, ratio double, cumulative double")


def embedding_variance_select(spark: SparkSession, base_dir: str) -> DataFrame:
    v = usable_vectors(read_table(spark, base_dir, "embeddings"))
    e = v.select(F.posexplode("v").alias("dim", "x"))
    return e.groupBy(F.col("dim").cast("int").alias("dim")).agg(F.var_samp("x").alias("var")) \
            .where(F.col("var") >= 0.01)


def doc_lang_quality_chi_square(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson chi-square test of independence of language and quality."""
    d = read_table(spark, base_dir, "labels").join(read_table(spark, base_dir, "documents").select("doc_id", "lang"),
                                                     "doc_id").where(F.col("lang").isNotNull() & F.col("quality").isNotNull())
    d = StringIndexer(inputCol="lang", outputCol="lang_i").fit(d).transform(d)
    d = VectorAssembler(inputCols=["lang_i"], outputCol="features").transform(d) \
        .withColumn("label", F.col("quality").cast("double"))
    n = d.count()
    n_lang = d.select(F.count_distinct("lang")).first()[0]
    n_q = d.select(F.count_distinct("quality")).first()[0]
    dof = (n_lang - 1) * (n_q - 1)
    if dof == 0:
        stat = 0.0
        return spark.createDataFrame([(n, stat, 0, None)], "n long, statistic double, dof int, p_value double")
    t = ChiSquareTest.test(d, "features", "label", flatten=True).first()
    return spark.createDataFrame([(n, float(t["statistic"]), int(t["degreesOfFreedom"]), float(t["pValue"]))],
                                 "n long, statistic double, dof int, p_value double")


def line_word_itemsets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Word sets on at least 2% of lines."""
    t = read_table(spark, base_dir, "text_lines").dropDuplicates(["file_path", "line_no"]).select(
        F.array_distinct(tokens(F.col("value"), "nonword")).alias("items"))
    return frequent_itemsets(cut_lineage(t), 0.02)


def page_topic_clusters(spark: SparkSession, base_dir: str) -> DataFrame:
    """K-means clusters of pages over their tf-idf vectors, with top terms per cluster."""
    p = pages(spark, base_dir).select("path", tokens(F.col("body"), "nonword").alias("terms"))
    tf = HashingTF(inputCol="terms", outputCol="tf", numFeatures=1 << 18)
    pipe = Pipeline(stages=[tf, IDF(inputCol="tf", outputCol="features", minDocFreq=2),
                            KMeans(k=8, seed=SEED, featuresCol="features", predictionCol="cluster")])
    model = pipe.fit(p)
    return model.transform(p).select("path", F.col("cluster").cast("int"))


def _holdout(question_id, path):
    key = F.concat(question_id.cast("string"), F.lit("|"), path)
    first_byte = F.conv(F.substring(F.sha2(key, 256), 1, 2), 16, 10).cast("int")
    return first_byte < 51


def _with_small_ids(rows: DataFrame, key: str, out: str) -> DataFrame:
    """Add ``out``: ``key`` as an ``int``, or its place among all keys where some are too large for one."""
    if rows.where(~F.col(key).between(-2 ** 31, 2 ** 31 - 1)).isEmpty():
        return rows.withColumn(out, F.col(key).cast("int"))
    numbers = zip_with_index(rows.select(key).distinct(), [F.col(key)], out)
    return rows.join(numbers.withColumn(out, F.col(out).cast("int")), key, "left")


def question_page_recommend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Biased matrix factorization of graded relevance, scored on held-out pairs.

    Grades are centred by the training mean and per-question and per-page
    biases; ALS learns the residual."""
    g = read_table(spark, base_dir, "judgments").groupBy("question_id", "path").agg(
        F.avg("relevance").alias("grade"))
    g = g.withColumn("held", _holdout(F.col("question_id"), F.col("path")))
    idx = StringIndexer(inputCol="path", outputCol="page_i").fit(g)
    g = _with_small_ids(idx.transform(g), "question_id", "q_i")
    train = g.where(~F.col("held"))
    mu = train.select(F.avg("grade")).first()[0]
    bq = train.groupBy("question_id").agg((F.sum(F.col("grade") - mu) / (F.count(F.lit(1)) + 5)).alias("bq"))
    tb = train.join(bq, "question_id")
    bp = tb.groupBy("path").agg((F.sum(F.col("grade") - mu - F.col("bq")) / (F.count(F.lit(1)) + 5)).alias("bp"))
    resid = tb.join(bp, "path").withColumn("r", F.col("grade") - mu - F.col("bq") - F.col("bp"))
    als = ALS(userCol="q_i", itemCol="page_i", ratingCol="r", rank=4, regParam=0.5, maxIter=10, seed=SEED,
              coldStartStrategy="nan")
    model = als.fit(resid)
    test = g.where("held").join(bq, "question_id", "left").join(bp, "path", "left")
    pred = model.transform(test)
    known = F.col("bq").isNotNull() & F.col("bp").isNotNull()
    p = F.when(known, F.lit(mu) + F.col("bq") + F.col("bp")
               + F.when(F.isnan("prediction"), 0.0).otherwise(F.col("prediction")))
    p = F.coalesce(p, F.lit(mu))
    return pred.select("question_id", "path", "grade", p.cast("double").alias("predicted"))


def doc_quality_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed tf-idf logistic regression; the regularisation strength is
    chosen by 3-fold cross-validation on log loss over the training rows."""
    d = read_table(spark, base_dir, "labels").where(F.col("quality").isNotNull()).join(
        read_table(spark, base_dir, "documents").select("doc_id", "text"), "doc_id")
    d = d.withColumn("text", F.coalesce("text", F.lit(""))).withColumn("label", F.col("quality").cast("double"))
    held = F.pmod(F.col("doc_id"), F.lit(5)) == 0
    train, test = d.where(~held), d.where(held)
    lr = LogisticRegression(labelCol="label", maxIter=50)
    pipe = Pipeline(stages=[RegexTokenizer(inputCol="text", outputCol="words", pattern="\\W+"),
                            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
                            IDF(inputCol="tf", outputCol="features"), lr])
    grid = ParamGridBuilder().addGrid(lr.regParam, [0.1, 1.0, 10.0, 100.0, 1000.0]).build()
    logloss = MulticlassClassificationEvaluator(labelCol="label", metricName="logLoss")
    cv = CrossValidator(estimator=pipe, estimatorParamMaps=grid, numFolds=3, seed=SEED, evaluator=logloss)
    model = cv.fit(train)
    out = model.transform(test)
    return out.select("doc_id", F.col("quality").cast("int"), vector_to_array("probability")[1].alias("p_quality"))


RUN_FEATURE_ASSEMBLE_SQL = """
SELECT run_id, [attempt::DOUBLE, (attempt * attempt)::DOUBLE, compiled::INT::DOUBLE, hand_fixed::INT::DOUBLE,
                (compiled::INT * hand_fixed::INT)::DOUBLE] AS features
FROM runs
"""

RUN_FEATURE_ENCODE_SQL = """
WITH r AS (SELECT run_id, lower(trim(framework)) AS framework, model, task FROM runs),
f AS (SELECT framework, (row_number() OVER (ORDER BY count(*) DESC, framework) - 1)::INTEGER AS i FROM r GROUP BY 1),
m AS (SELECT model, (row_number() OVER (ORDER BY count(*) DESC, model) - 1)::INTEGER AS i FROM r GROUP BY 1),
t AS (SELECT task, (row_number() OVER (ORDER BY count(*) DESC, task) - 1)::INTEGER AS i FROM r GROUP BY 1),
n AS (SELECT count(*) AS n FROM t)
SELECT r.run_id, f.i AS framework_idx, m.i AS model_idx, t.i AS task_idx,
       list_transform(range((SELECT n FROM n) - 1), lambda k: CASE WHEN k = t.i THEN 1 ELSE 0 END)::INTEGER[]
         AS task_onehot
FROM r LEFT JOIN f ON r.framework IS NOT DISTINCT FROM f.framework
       LEFT JOIN m ON r.model IS NOT DISTINCT FROM m.model LEFT JOIN t ON r.task IS NOT DISTINCT FROM t.task
"""

EMBEDDING_VARIANCE_SELECT_SQL = """
WITH e AS (SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings WHERE embedding IS NOT NULL),
c AS (SELECT len(v) AS l FROM e GROUP BY l ORDER BY count(*) DESC, l DESC LIMIT 1),
u AS (SELECT vec_id, v FROM e WHERE len(v) = (SELECT l FROM c)
        AND NOT list_bool_or(list_transform(v, lambda x: x IS NULL OR isnan(x)))
        AND list_sum(list_transform(v, lambda x: x * x)) > 0),
d AS (SELECT unnest(range(len(v)))::INTEGER AS dim, unnest(v) AS x FROM u)
SELECT dim, var_samp(x) AS var FROM d GROUP BY dim HAVING var_samp(x) >= 0.01
"""
