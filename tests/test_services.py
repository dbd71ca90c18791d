"""Live-service adapters: reader and writer options, envelope mapping and store requests.

No service is contacted: options are checked as values, and the document
store is driven through a transport that records requests.
"""

import json
import os
import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from lodestream.functions import payloads
from lodestream.sources import eventhub, hub
from lodestream.sources import search_service as SS
from lodestream.streaming import ingest
from lodestream.streaming import services as SV

# Made up for the test: not a real namespace or key.
FAKE_CONNECTION = "Endpoint=sb://example.invalid/;SharedAccessKeyName=test;SharedAccessKey=not-a-key"


def test_kafka_options_reach_the_hub_endpoint_and_hide_the_secret():
    opts = eventhub.kafka_options("example", "wad", FAKE_CONNECTION, max_offsets_per_trigger=5000)
    assert opts["kafka.bootstrap.servers"] == "example.servicebus.windows.net:9093"
    assert opts["subscribe"] == "wad" and opts["startingOffsets"] == "earliest"
    assert opts["kafka.security.protocol"] == "SASL_SSL" and opts["maxOffsetsPerTrigger"] == "5000"
    assert FAKE_CONNECTION in opts["kafka.sasl.jaas.config"] and "kafka.group.id" not in opts
    assert eventhub.kafka_options("example", "wad", FAKE_CONNECTION, "$Default")["kafka.group.id"] == "$Default"
    assert FAKE_CONNECTION not in json.dumps(eventhub.redacted(opts))
    with pytest.raises(ValueError):
        eventhub.kafka_options("example", "", FAKE_CONNECTION)


def test_starting_offsets_resume_after_saved_positions(spark):
    starts = spark.createDataFrame(
        [("wad", "0", 41), ("wad", "1", -1), ("wad", "2", None), ("lad", "0", 7)],
        "hub string, partition string, start_sequence bigint")
    got = json.loads(eventhub.starting_offsets_json(starts, "wad"))
    assert got == {"wad": {"0": 42, "1": -2, "2": -2}}
    assert eventhub.starting_offsets_json(starts, "nw") == "earliest"


def test_unknown_stream_format_is_refused(spark):
    with pytest.raises(ValueError):
        eventhub.event_stream(spark, {}, fmt="bogus")
    with pytest.raises(ValueError):
        eventhub.event_stream(spark, {}, fmt="eventhubs")


def test_kafka_rows_map_to_the_landed_envelope(spark, small):
    landed = hub.messages(spark, small, hub.ENVELOPE_SCHEMA)
    as_kafka = landed.select(F.lit(None).cast("binary").alias("key"), F.col("body").alias("value"),
                             F.col("hub").alias("topic"), F.col("partition").cast("int").alias("partition"),
                             F.col("sequence_number").alias("offset"), F.col("enqueued_time").alias("timestamp"),
                             F.lit(0).alias("timestampType"))
    env = eventhub.envelopes_from_kafka(as_kafka)
    assert [f.name for f in env.schema.fields] == [f.name for f in hub.ENVELOPE_SCHEMA.fields]
    feed = ingest.Feed("wad", "wad", payloads.OBJECT, "wad_docs", clock="2026-04-01 00:00:00")
    cols = ["partition", "sequence_number", "_key", "document"]
    from_kafka = ingest.ingest_batch(env, feed).select(*cols)
    from_landed = ingest.ingest_batch(landed, feed).select(*cols)
    assert from_kafka.count() > 0
    assert from_kafka.exceptAll(from_landed).count() == 0 and from_landed.exceptAll(from_kafka).count() == 0


def test_index_read_options_and_hit_rows(spark):
    conn = SS.connection_options("search.example.invalid", user="reader", password="made-up")
    opts = SS.index_read_options(conn, "wad-typed")
    assert json.loads(opts["es.query"]) == {"query": {"match_all": {}}}
    assert opts["es.resource"] == "wad-typed" and opts["es.read.metadata"] == "true"
    assert "made-up" not in json.dumps(SS.redacted(opts))
    rows = spark.createDataFrame(
        [({"_id": "a1", "_version": "3"}, "x", None), ({"_id": "b2", "_version": "1"}, "y", 5)],
        "_metadata map<string,string>, test string, n int")
    got = {(r.doc_id, r.version, r.index_name): json.loads(r.source) for r in SS.hits_from_rows(rows, "seed").collect()}
    assert got == {("a1", 3, "seed"): {"test": "x", "n": None}, ("b2", 1, "seed"): {"test": "y", "n": 5}}


def test_index_write_options_append_or_upsert():
    conn = SS.connection_options("search.example.invalid")
    plain = SV.index_write_options(conn, "diag-raw")
    assert plain["es.write.operation"] == "index" and "es.mapping.id" not in plain
    assert plain["es.index.auto.create"] == "false"
    up = SV.index_write_options(conn, "aclog-ops", id_field="correlationId", auto_create=True)
    assert up["es.write.operation"] == "upsert" and up["es.mapping.id"] == "correlationId"
    with pytest.raises(ValueError):
        SV.index_write_options(conn, "x", operation="update")


class Recorder:
    """A transport that answers like a document store and remembers requests."""

    def __init__(self, status=202, reject=False):
        self.status, self.reject, self.calls = status, reject, []

    def __call__(self, method, url, headers, body):
        self.calls.append((method, url, headers, body))
        docs = json.loads(body)
        answers = [{"error": True, "errorNum": 1210} if self.reject else {"_key": d.get("_key")} for d in docs]
        return self.status, json.dumps(answers).encode()


def test_post_documents_sends_bounded_chunks():
    store = SV.DocumentStore("http://store.example.invalid:8529", "telemetry", "writer", "made-up")
    rec = Recorder()
    texts = [json.dumps({"_key": f"k{i}", "v": i}) for i in range(5)] + [None]
    assert SV.post_documents(texts, store, "wad_docs", transport=rec, chunk=2) == 5
    assert [len(json.loads(c[3])) for c in rec.calls] == [2, 2, 1]
    method, url, headers, _ = rec.calls[0]
    assert method == "POST"
    assert url.startswith("http://store.example.invalid:8529/_db/telemetry/_api/document/wad_docs?")
    assert "overwriteMode=replace" in url and headers["Authorization"].startswith("Basic ")
    assert "made-up" not in repr(store)
    with pytest.raises(RuntimeError):
        SV.post_documents(texts, store, "wad_docs", transport=Recorder(reject=True))
    with pytest.raises(RuntimeError):
        SV.post_documents(texts, store, "wad_docs", transport=Recorder(status=500))


def test_ensure_store_collection_accepts_existing():
    calls = []

    def exists(method, url, headers, body):
        calls.append(url)
        return 409, b'{"error":true,"errorNum":1207}'

    store = SV.DocumentStore("http://store.example.invalid:8529", "telemetry")
    SV.ensure_store_collection(store, "wad_docs", transport=exists)
    assert calls[0].endswith("/_db/_system/_api/database") and calls[1].endswith("/_db/telemetry/_api/collection")
    with pytest.raises(RuntimeError):
        SV.ensure_store_collection(store, "wad_docs", transport=lambda *a: (500, b"down"))


def _file_transport(folder):
    """A transport that stores each request body as a file (workers cannot share memory)."""
    def send(method, url, headers, body):
        with open(os.path.join(folder, uuid.uuid4().hex + ".json"), "wb") as f:
            f.write(body)
        return 202, json.dumps([{"_key": d.get("_key")} for d in json.loads(body)]).encode()
    return send


def test_write_documents_from_every_partition_is_replay_safe(spark, small):
    feed = ingest.Feed("nw", "nw", payloads.ARRAY, "nw_docs", clock="2026-04-01 00:00:00")
    docs = ingest.ingest_batch(hub.messages(spark, small, hub.ENVELOPE_SCHEMA), feed).repartition(4)
    folder = tempfile.mkdtemp(prefix="store-requests-")
    store = SV.DocumentStore("http://store.example.invalid:8529", "telemetry")
    for _ in range(2):
        SV.write_documents(docs, store, "nw_docs", transport=_file_transport(folder), chunk=50)
    held = {}
    sent = 0
    for name in os.listdir(folder):
        with open(os.path.join(folder, name)) as f:
            chunk = json.load(f)
        assert len(chunk) <= 50
        sent += len(chunk)
        for d in chunk:
            held[d["_key"]] = d
    n = docs.count()
    assert sent == 2 * n and len(held) == n
