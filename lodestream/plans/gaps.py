"""Filling the gaps of document collections from the messages that are still in the stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import session
from ..functions import documents as D
from ..functions import payloads
from ..operators.ordered import equal_stretches
from ..sources import hub
from ..streaming import sinks
from .collections import payload_text, stored_documents
from .common import RUN_CLOCK, hub_messages
from .messages import feed_config

#: Tasks that the messages with one and the same payload are dealt to.
SPREAD = 16


def _documents(spark: SparkSession, root: str, feeds: DataFrame) -> DataFrame:
    """Every document that a good message holds for a feed: feed, collection, position, element_pos, document, digest."""
    rows = hub_messages(spark, root, columns=[*hub.POSITION, "body"]).join(F.broadcast(feeds), "hub")
    good = payloads.keep_good(payloads.with_classification(rows, shape=F.col("body_shape")))
    items = F.when(F.col("body_shape") == payloads.ARRAY, F.col("doc").try_cast("array<variant>")).otherwise(F.array("doc"))
    docs = good.select("feed", "collection", *hub.POSITION, F.posexplode(items).alias("element_pos", "document"))
    return docs.withColumn("digest", F.sha2(payload_text(F.col("document")), 256))


def backfill_collection_gaps(spark: SparkSession, root: str, stored: DataFrame | None = None, folder: str | None = None,
                             clock: str = RUN_CLOCK) -> DataFrame:
    """Store what each feed's collection lacks, and report the stretches of messages that never reached it.

    A document is lacking if no stored one has an equal payload.  ``stored`` has the collections as they are (by default
    the exported ones).  They are written to ``folder`` with the lacking documents added; existing ones keep their keys, and
    the input stays as it is.  Bad messages are passed over and don't end a stretch.
    """
    session.prepare(spark)
    stored = stored_documents(spark, root) if stored is None else stored
    feeds = feed_config(spark, root).filter(
        F.col("hub").isNotNull() & (F.col("target_kind") == "collection") & F.col("body_shape").isin(payloads.OBJECT, payloads.ARRAY))
    feeds = feeds.select("feed", "hub", F.col("target_name").alias("collection"), "body_shape")
    place = ["feed", "collection", *hub.POSITION, "element_pos", "digest"]
    session.workspace(spark)
    found = _documents(spark, root, feeds).select(*place).distinct().checkpoint()
    held = stored.select("collection", F.sha2(payload_text(F.try_parse_json("document")), 256).alias("digest")).distinct()
    lacking = found.select("collection", "digest").distinct().join(held, ["collection", "digest"], "left_anti")
    # A payload may be that of very many messages, so its one row is repeated and they are dealt out.
    lacking = lacking.withColumn("turn", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1)))).withColumn("lacks", F.lit(1)).checkpoint()
    turn = F.pmod("sequence_number", F.lit(SPREAD)).cast("int")
    key = ["collection", "digest", "turn"]

    added = _documents(spark, root, feeds).withColumn("turn", turn).join(lacking, key, "left_semi")
    doc_key = D.position_key("hub", "partition", "sequence_number", "element_pos")
    added = added.select(doc_key.alias("doc_key"), "collection", F.lit(None).cast("string").alias("rev"),
                         D.stamp(F.col("document"), doc_key, clock).alias("document")).distinct()
    sinks.write_table(stored.select(*added.columns).unionByName(added), folder or session.run_folder(spark, "filled-collections"))

    messages = found.withColumn("turn", turn).join(lacking, key, "left").groupBy("feed", "partition", "sequence_number").agg(
        F.count("lacks").alias("documents"))
    stretches = equal_stretches(messages.withColumn("lacks", F.col("documents") > 0), ["feed", "partition"], "sequence_number", "lacks", "documents")
    return stretches.filter("lacks").select("feed", "partition", F.col("first").alias("from_sequence"), F.col("last").alias("to_sequence"),
                                            F.col("rows").alias("messages"), "documents")
