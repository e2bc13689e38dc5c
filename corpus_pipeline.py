"""Cleans a corpus of documents and encodes what is left for training.

Each stage takes the documents that the one before kept and decides on whole texts:
toxic documents go, one document of each group of near-copies stays, passages that
repeat and passages of benchmark items are cut out, and the rest is encoded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.benchmark_leaks import find_leaks
from quarry.llm.near_copies import without_near_copies
from quarry.llm.piece_codec import encoded_documents
from quarry.llm.repeated_passages import without_repeats
from quarry.llm.toxicity import category_probabilities, junk_and_toxic, train
from quarry.session import scratch
from quarry.sources.tables import read_table

TOXIC_FROM = 0.5
#: The shortest repeated passage that is cut out.
REPEATED_WORDS = 51


def _measured(docs: DataFrame) -> DataFrame:
    """``n_chars``, where there is one, follows the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def _packed(docs: DataFrame) -> DataFrame:
    """The text, and all columns in a struct, where what a stage adds can't clash with them."""
    return docs.select("text", F.struct(*docs.columns).alias("doc"))


def drop_toxic(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents that the classifier chain, trained on the label table, does not find toxic."""
    chain = train(docs, junk_and_toxic(read_table(spark, base_dir, "labels")), ["junk", "toxic"])
    return category_probabilities(_packed(docs), chain).where(F.col("toxicity.toxic") < TOXIC_FROM).select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """One document of each group that shares four fifths of its five-word shingles."""
    return without_near_copies(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without the passages of over 50 words that stand elsewhere too.

    Passages of 400 bytes go as well: words may be long, or not be set apart by spaces."""
    return _measured(without_repeats(docs, REPEATED_WORDS))


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Documents without runs of ten words that stand in a benchmark item."""
    found = find_leaks(_packed(docs), read_table(spark, base_dir, "benchmark"))
    kept = F.coalesce("leak.kept_text", "text").alias("text")
    return _measured(found.select(*[kept if c == "text" else F.col("doc")[c].alias(c) for c in docs.columns]))


def encode_pieces(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The piece ids of every document."""
    return encoded_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-copies", drop_near_copies),
    ("repeated passages", cut_repeats),
    ("benchmark passages", cut_benchmark_passages),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the documents of a folder; each stage's result is written to the shared work folder."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = scratch(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
