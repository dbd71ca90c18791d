"""Live event-hub streams: reader options and the envelope projection.

An event hub exposes a Kafka endpoint, so the stock Kafka source reads it:
the topic is the hub, Kafka partitions are hub partitions and the Kafka offset
is the hub's sequence number.  A deployment that ships an Event Hubs connector
can use its format instead; both are projected to the same envelope as the
landed tables (``hub.ENVELOPE_SCHEMA``), so every job runs unchanged on either.

The connection string is a secret.  It is passed in by the caller (read it
from the environment or a secret store), placed only in the reader options and
never logged; :func:`redacted` gives options that are safe to print.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .hub import BEGINNING, ENVELOPE_SCHEMA

KAFKA_PORT = 9093
# The consumer group an event hub creates for every hub.
DEFAULT_GROUP = "$Default"
# Option keys whose values are secrets.
SECRET_KEYS = ("kafka.sasl.jaas.config", "eventhubs.connectionString")
# Resume positions are one per hub partition; refuse to build options beyond this.
MAX_PARTITIONS = 100_000


def kafka_options(namespace: str, hub: str, connection_string: str, consumer_group: str | None = None,
                  starting_offsets: str = "earliest", max_offsets_per_trigger: int | None = None,
                  fail_on_data_loss: bool = True) -> dict:
    """Kafka source options for an event hub's Kafka endpoint.

    ``starting_offsets`` is ``earliest``, ``latest`` or the JSON built by
    :func:`starting_offsets_json`.  A bound on offsets per trigger keeps
    micro-batches, and the state each one touches, of a predictable size.
    A stream whose next offsets have expired stops, unless ``fail_on_data_loss``
    is false: it then goes on with the oldest ones left.
    Progress lives in the stream checkpoint, not in the hub's consumer group;
    name ``consumer_group`` (for example ``$Default``) only where the hub's
    access rules require one, and never share it between running queries.
    """
    if not (namespace and hub and connection_string):
        raise ValueError("an event hub stream needs a namespace, a hub name and a connection string")
    jaas = ('org.apache.kafka.common.security.plain.PlainLoginModule required '
            f'username="$ConnectionString" password="{connection_string}";')
    opts = {
        "kafka.bootstrap.servers": f"{namespace}.servicebus.windows.net:{KAFKA_PORT}",
        "subscribe": hub,
        "kafka.security.protocol": "SASL_SSL",
        "kafka.sasl.mechanism": "PLAIN",
        "kafka.sasl.jaas.config": jaas,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": str(fail_on_data_loss).lower(),
    }
    if consumer_group:
        opts["kafka.group.id"] = consumer_group
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    return opts


def redacted(options: dict) -> dict:
    """The options with secret values masked, for logs and error messages."""
    return {k: ("***" if k in SECRET_KEYS else v) for k, v in options.items()}


def starting_offsets_json(starts: DataFrame, hub_name: str) -> str:
    """Kafka ``startingOffsets`` that resume each partition after its saved position.

    ``starts`` has (hub, partition, start_sequence), one row per stream
    partition, as from the consumer checkpoint log.  A partition whose start is
    the beginning (-1) reads from the earliest offset (-2 in Kafka's notation).
    The rows are brought to the driver because the source takes its start as
    an option; their number is bounded by the hub's partition count and
    checked against ``MAX_PARTITIONS``.
    """
    rows = (starts.filter(F.col("hub") == F.lit(hub_name)).select("partition", "start_sequence")
                  .limit(MAX_PARTITIONS + 1).collect())
    if len(rows) > MAX_PARTITIONS:
        raise ValueError(f"more than {MAX_PARTITIONS} start positions for hub {hub_name!r}")
    offsets = {}
    for r in rows:
        seq = r["start_sequence"]
        offsets[str(int(r["partition"]))] = -2 if seq is None or seq <= BEGINNING else int(seq) + 1
    return json.dumps({hub_name: offsets}, sort_keys=True) if offsets else "earliest"


def envelopes_from_kafka(df: DataFrame) -> DataFrame:
    """Kafka source rows as envelopes: topic is the hub, the offset its sequence number."""
    return df.select(
        F.col("topic").alias("hub"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        F.col("offset").cast("bigint").alias("sequence_number"),
        F.col("timestamp").alias("enqueued_time"),
        F.col("value").alias("body"),
    )


def envelopes_from_eventhubs(df: DataFrame, hub_name: str) -> DataFrame:
    """Rows of an Event Hubs connector source as envelopes."""
    return df.select(
        F.lit(hub_name).alias("hub"),
        F.col("partition").cast("string").alias("partition"),
        F.col("offset").cast("string").alias("offset"),
        F.col("sequenceNumber").cast("bigint").alias("sequence_number"),
        F.col("enqueuedTime").cast("timestamp").alias("enqueued_time"),
        F.col("body").alias("body"),
    )


def event_stream(spark: SparkSession, options: dict, fmt: str = "kafka", hub_name: str | None = None) -> DataFrame:
    """A live hub as a stream of envelopes with ``hub.ENVELOPE_SCHEMA``.

    ``fmt`` is ``kafka`` (options from :func:`kafka_options`) or ``eventhubs``
    (the connector's own options; ``hub_name`` names the hub).
    """
    if fmt not in ("kafka", "eventhubs"):
        raise ValueError(f"unsupported event stream format {fmt!r}")
    if fmt == "eventhubs" and not hub_name:
        raise ValueError("the eventhubs format needs the hub name")
    raw = spark.readStream.format(fmt).options(**options).load()
    out = envelopes_from_kafka(raw) if fmt == "kafka" else envelopes_from_eventhubs(raw, hub_name)
    return out.select(*[F.col(f.name).cast(f.dataType) for f in ENVELOPE_SCHEMA.fields])
