"""The corpus jobs: each reads its whole tables below ``root`` and returns one row per document or page."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentencepiece import SentencePieceProcessor

from . import (alignment, bpe, common, exact_dedup, language, leaks, packing, page_text, perplexity, phrases, quality,
               secrets, simhash, toxicity)
from .byte_tokens import ByteTokens


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by known format, and all spans."""
    found = secrets.scan(common.table(spark, root, "documents"))
    return found.select(
        "doc_id", *[secrets.n_of(F.col("found"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(F.encode(secrets.joined(F.col("found"), base_only=True), "UTF-8"), 256).alias("base_sha256"),
        secrets.joined(F.col("found")).alias("spans"))


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Which document each document is an exact copy of, white space aside."""
    return exact_dedup.exact_duplicates(common.table(spark, root, "documents")).drop("digest")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints are two or fewer bits apart."""
    return simhash.near_duplicates(common.table(spark, root, "documents")).drop("digest")


def _scored(docs: DataFrame, score, threshold: float) -> DataFrame:
    rows = docs.select("doc_id", _test_quarter(F.col("doc_id")).alias("held_out"), score.alias("score"))
    return rows.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _test_quarter(doc_id):
    return common.held_out(doc_id, 4, 2)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being toxic."""
    docs, labels = common.table(spark, root, "documents"), common.table(spark, root, "labels")
    model = toxicity.fit(docs, labels, _test_quarter)
    return _scored(docs, toxicity.score(F.col("text"), model), 0.3)


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Every document's probability of being good text."""
    docs, labels = common.table(spark, root, "documents"), common.table(spark, root, "labels")
    model = quality.fit(docs, labels, _test_quarter)
    return _scored(docs, quality.score(F.col("text"), model), 0.7)


def token_round_trip(spark: SparkSession, root: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again.

    ``vocabulary`` is the vocabulary file; by default word_bpe_49k.json in the folder that TOKENIZER_DIR names.
    """
    return bpe.tokens(common.table(spark, root, "documents"), _word_vocabulary(vocabulary)).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from two thirds of them."""
    docs, test = common.table(spark, root, "documents"), lambda doc_id: common.held_out(doc_id, 3, 1)
    found = language.guess(F.col("text"), language.fit(docs, test))
    return (docs.select("doc_id", test(F.col("doc_id")).alias("held_out"), found.alias("g"))
            .select("doc_id", "held_out", F.col("g.lang").alias("lang_pred"), F.col("g.score").alias("score")))


def text_likelihood(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Every document's log10 probability under word counts and under an attention model, learned from six sevenths.

    ``folder`` holds the vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    return perplexity.score(common.table(spark, root, "documents"), lambda doc_id: common.held_out(doc_id, 7, 2),
                            ByteTokens(_tokenizer("byte_bpe_50k.json", folder), specials=False))


def _word_vocabulary(path: str | None) -> bpe.Vocabulary:
    return bpe.Vocabulary(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold a benchmark passage, as it is or with other numbers, names or units."""
    return leaks.leaked_passages(common.table(spark, root, "documents"), common.table(spark, root, "benchmark")).drop("digest")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return page_text.extract(common.table(spark, root, "pages"))


def _tokenizer(name: str, folder: str | None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def vocabulary_alignment(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """How a byte-level vocabulary and one of word pieces cut every document.

    ``folder`` holds the vocabulary files; by default the one that TOKENIZER_DIR names.
    """
    both = alignment.Aligner(ByteTokens(_tokenizer("byte_bpe_50k.json", folder), specials=False),
                             SentencePieceProcessor(model_file=_tokenizer("piece_bpe_32k.model", folder)))
    digest = lambda groups: F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))
    return alignment.align(common.table(spark, root, "documents"), both, digest).withColumnRenamed("groups", "groups_sha256")


def collocations(spark: SparkSession, root: str) -> DataFrame:
    """Each language's phrases whose words belong together most."""
    return phrases.collocations(common.table(spark, root, "documents"))


def training_sequences(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """All documents' tokens packed into training sequences: where each piece lies, and a checksum of its ids."""
    tokens = ByteTokens(_tokenizer("byte_bpe_50k.json", folder))
    return packing.pack(common.table(spark, root, "documents"), tokens).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
