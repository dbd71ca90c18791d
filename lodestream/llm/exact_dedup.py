"""Exact duplicates by content-defined chunk recipes.

A text, with its white space removed, is cut into chunks where its own characters say so, so that equal texts are cut
alike.  Each distinct chunk gets a short identifier, verified against the chunk's full characters; a document then
becomes the ordered list of its chunk identifiers, and documents are compared by these lists.  Long texts cross the
network once, chunk by chunk, and a chunk that many documents share is combined before it does.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from . import common

#: Fewest and most characters of a chunk; a chunk ends at the first cut after the fewest.
SHORTEST, LONGEST = 512, 8192
#: A chunk may end after any of these pairs: one character of each set.
CUT = "[aeiouy0-4\\x{80}-\\x{10FFFF}][b-dk-np-t5-9]"


def normalised(text: Column) -> Column:
    """Text without ASCII white space; null counts as empty."""
    text = F.coalesce(text, F.lit(""))
    for c in common.WHITE:
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def chunks(text: Column, shortest: int = SHORTEST, longest: int = LONGEST) -> Column:
    """The chunks of a text in order; joined, they give the text.  An empty text has none."""
    pattern = f"(?s).{{{shortest},{longest - 2}}}?{CUT}|.{{1,{longest}}}"
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(0))


def _digest(chunk: Column) -> Column:
    return F.xxhash64(chunk)


def recipes(docs: DataFrame, digest=_digest, shortest: int = SHORTEST, longest: int = LONGEST) -> DataFrame:
    """One row per document: doc_id, digest (of the raw text), n_chars, text_sha256 and its recipe.

    A recipe lists (identifier, variant) per chunk.  The variant is 0 unless different chunks were found to share a
    digest; these are then numbered by their characters, so equal recipes always mean equal texts.
    """
    base = docs.select("doc_id", "text").withColumn("norm", normalised(F.col("text")))
    parts = base.select("doc_id", common.text_digest(F.col("text")).alias("digest"), "norm",
                        F.length(F.coalesce("text", F.lit(""))).cast("long").alias("n_chars"),
                        chunks(F.col("norm"), shortest, longest).alias("chunks"))
    store = (parts.select(F.explode("chunks").alias("chunk")).groupBy("chunk").agg(F.count(F.lit(1)).alias("n"))
             .select(digest(F.col("chunk")).alias("id"), "chunk"))
    shared = common.saved(store.groupBy("id").agg(F.count(F.lit(1)).alias("texts")).filter("texts > 1").select("id"))
    plain = F.transform("chunks", lambda c: F.struct(digest(c).alias("id"), F.lit(0).alias("variant")))
    out = parts.select("doc_id", "digest", "n_chars", F.sha2(F.encode("norm", "UTF-8"), 256).alias("text_sha256"),
                       plain.alias("recipe"), "chunks")
    if shared.isEmpty():
        return out.drop("chunks")
    # Different chunks with one digest: number them, and write the numbers into the recipes that hold such a chunk.
    clashing = store.join(shared, "id", "left_semi")
    variants = clashing.select("id", "chunk", F.row_number().over(Window.partitionBy("id").orderBy("chunk")).alias("v"))
    out = common.saved(out.withColumn("row", F.monotonically_increasing_id()))
    found = (out.select("row", F.posexplode("chunks").alias("pos", "chunk")).join(variants, "chunk")
             .groupBy("row").agg(F.map_from_entries(F.collect_list(F.struct("pos", "v"))).alias("v")))
    numbered = F.transform("recipe", lambda r, i: F.struct(r["id"].alias("id"),
                                                          F.coalesce(F.col("v")[i], F.lit(0)).alias("variant")))
    return out.join(found, "row", "left").select(
        "doc_id", "digest", "n_chars", "text_sha256",
        F.when(F.col("v").isNull(), F.col("recipe")).otherwise(numbered).alias("recipe"))


def exact_duplicates(docs: DataFrame, **settings) -> DataFrame:
    """Group documents whose texts are equal once ASCII white space is removed, and name the one that stays.

    Needs the columns doc_id and text; others are ignored.  Of a group, the longest original text stays, then the
    smallest doc_id (null last).  Returns one row per input row: doc_id, keep_id, group_size, kept, text_sha256,
    digest.  Null and empty texts form one group.  Rows with the same doc_id are one document: all are marked alike.
    An empty table gives an empty result.
    """
    rows = common.saved(recipes(docs, **settings))
    best = F.min(F.struct((-F.col("n_chars")).alias("n"), F.col("doc_id").isNull().alias("no_id"), "doc_id"))
    groups = rows.groupBy("recipe").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
    groups = groups.select(F.col("recipe").alias("of"), F.col("best.doc_id").alias("keep_id"),
                           (-F.col("best.n")).alias("longest"), "group_size")
    return rows.join(groups, rows.recipe == groups.of).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("n_chars") == F.col("longest"))).alias("kept"),
        "text_sha256", "digest")
