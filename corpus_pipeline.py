"""From raw documents to training tokens.

The stages in order: drop poor text, drop exact copies, keep one document of each group of near copies, drop documents
that hold benchmark passages, and encode the rest.  Each stage's result is written as Parquet in the shared folder and
read again, so a lost executor costs one stage's tasks at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestream import session
from lodestream.llm import bpe, common, exact_dedup, leaks, quality, simhash

#: Least probability of being good text.
GOOD = 0.7


def good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    model = quality.fit(docs, common.table(spark, sf_dir, "labels"), lambda doc_id: common.held_out(doc_id, 4, 2))
    return docs.filter(quality.score(F.col("text"), model) >= GOOD) if model else docs


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return common.keep_rows(docs, exact_dedup.exact_duplicates(docs).filter("kept"))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A document without an id goes only if its group has one with an id."""
    groups = simhash.near_duplicates(docs)
    return common.keep_rows(docs, groups.filter(F.col("doc_id").eqNullSafe(F.col("component_id"))))


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return common.drop_rows(docs, leaks.leaked_passages(docs, common.table(spark, sf_dir, "benchmark")))


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, token ids (little-endian unsigned 32-bit integers), their number, and the text they decode to."""
    words = bpe.Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return bpe.tokens(docs, words).select("doc_id", "ids", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "decoded")


STAGES = [
    ("quality", good_text),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("benchmark passages", without_benchmarks),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``."""
    docs, folder = common.table(spark, sf_dir, "documents"), session.run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
