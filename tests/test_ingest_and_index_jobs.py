"""Ingestion, index and stream jobs agree with plain-Python statements of their rules."""

import collections
import datetime as dt
import json
import tempfile

import pyarrow.parquet as pq
import pytest

import model
from lodestream.plans import checkpoints, ingest_jobs, search, streams

STAMPS = ("_key", "processor", "date_processed")
CLOCK = "2026-04-01 00:00:00"


@pytest.fixture(params=["small", "odd"])
def root(request):
    return request.getfixturevalue(request.param)


def _positions(root):
    return model.positions(pq.read_table(f"{root}/hub_messages.parquet").to_pylist())


def _unstamped(doc):
    return model.numbers_as_float({k: v for k, v in doc.items() if k not in STAMPS})


def _check_stamped(rows, want, key_cols):
    got = {}
    for r in rows:
        doc = json.loads(r.document)
        assert doc["_key"] == r._key and doc["processor"] == r.processor == "Processed By Pyspark"
        assert doc["date_processed"] == r.date_processed == CLOCK
        got[tuple(getattr(r, c) for c in key_cols)] = _unstamped(doc)
    assert len({r._key for r in rows}) == len(rows)
    assert got == {k: _unstamped(v) for k, v in want.items()}


@pytest.mark.parametrize("job,hub", [("activity_log_ingest", "aclog"), ("linux_diag_ingest", "lad"),
                                     ("windows_diag_ingest", "wad")])
def test_object_feed_ingest(spark, root, job, hub):
    want = {}
    for (h, p, s), r in _positions(root).items():
        if h == hub:
            why, v = model.classify(r["body"], "object")
            if why is None:
                want[(p, s)] = v
    rows = getattr(ingest_jobs, job)(spark, root).collect()
    _check_stamped(rows, want, ("partition", "sequence_number"))
    if job == "windows_diag_ingest":
        for r in rows:
            recs = want[(r.partition, r.sequence_number)].get("records")
            assert r.record_count == (len(recs) if isinstance(recs, list) else None)


@pytest.mark.parametrize("job", ["flow_log_ingest", "collection_write_replay"])
def test_array_feed_ingest_and_replayed_write(spark, root, job):
    want = {}
    for (h, p, s), r in _positions(root).items():
        if h == "nw":
            why, v = model.classify(r["body"], "array")
            for i, e in enumerate(v if why is None else []):
                want[(p, s, i)] = e
    rows = getattr(ingest_jobs, job)(spark, root).collect()
    got = {}
    for r in rows:
        doc = json.loads(r.document)
        assert doc["_key"] == r._key
        got[(r.partition, r.sequence_number, r.element_pos)] = _unstamped(doc)
    assert len(rows) == len(got) == len({r._key for r in rows})
    assert got == {k: _unstamped(v) for k, v in want.items()}


def test_raw_stream_to_index(spark, root):
    want = {}
    for (h, p, s), r in _positions(root).items():
        if h == "wad" and r["body"] is not None:
            try:
                want[(p, s)] = r["body"].decode("utf-8")
            except UnicodeDecodeError:
                pass
    rows = ingest_jobs.raw_stream_to_index(spark, root).collect()
    got = {(r.partition, r.sequence_number): r.decoded_field for r in rows}
    assert got == want


def _decoded_field(source):
    try:
        v = json.loads(source)
    except ValueError:
        return None
    return v.get("decoded_field") if isinstance(v, dict) and isinstance(v.get("decoded_field"), str) else None


def test_index_stream_read(spark, root):
    want = {r["doc_id"]: _decoded_field(r["source"]) for r in pq.read_table(f"{root}/index_hits.parquet").to_pylist()
            if r["index_name"] == "diag-raw"}
    rows = streams.index_stream_read(spark, root).collect()
    assert len(rows) == len(want) and {r.doc_id: r.decoded_field for r in rows} == want


def test_hit_source_projection(spark, root):
    want = collections.Counter()
    for r in pq.read_table(f"{root}/index_hits.parquet").to_pylist():
        if r["index_name"] in ("seed-docs", "wad-typed"):
            want[(r["index_name"], model.canonical(model.numbers_as_float(json.loads(r["source"]))))] += 1
    got = collections.Counter((r.index_name, model.canonical(model.numbers_as_float(json.loads(r.document))))
                              for r in search.hit_source_projection(spark, root).collect())
    assert got == want


def test_resume_from_consumer_checkpoints(spark, root):
    latest = {}
    for c in pq.read_table(f"{root}/consumer_checkpoints.parquet").to_pylist():
        if c["hub"] == "wad" and c["consumer_group"] == "$Default":
            k = c["partition"]
            order = (c["updated_time"], c["sequence_number"])
            if k not in latest or order > latest[k][0]:
                latest[k] = (order, c["sequence_number"])
    want = {}
    for (h, p, s), r in _positions(root).items():
        start = latest.get(p, (None, -1))[1]
        if h == "wad" and (start <= -1 or s > start):
            want[(p, s)] = r["body"]
    got = {(r.partition, r.sequence_number): r.body
           for r in checkpoints.resume_from_consumer_checkpoints(spark, root).collect()}
    assert got == want


def test_windowed_record_counts_stream(spark, root):
    epoch = dt.datetime(1970, 1, 1)
    want = collections.Counter()
    for (h, p, s), r in _positions(root).items():
        if h != "wad":
            continue
        why, v = model.classify(r["body"], "object")
        recs = v.get("records") if why is None else None
        for rec in recs if isinstance(recs, list) else []:
            rec = rec if isinstance(rec, dict) else {}
            t = model.any_time(rec.get("time"))
            if t is not None:
                start = epoch + dt.timedelta(seconds=int((t - epoch).total_seconds()) // 300 * 300)
                want[(start, model.as_str(rec.get("level")))] += 1
    got = {(r.window_start, r.level): r.records for r in streams.windowed_record_counts_stream(spark, root).collect()}
    assert got == dict(want)


def test_batch_counts_snapshot_and_throughput(spark, root):
    nw = {"messages": 0, "documents": 0, "bad": 0}
    aclog_text = {}
    for (h, p, s), r in _positions(root).items():
        if h == "nw":
            why, v = model.classify(r["body"], "array")
            nw["messages"] += 1
            nw["bad" if why else "documents"] += 1 if why else len(v)
        if h == "aclog" and r["body"] is not None:
            try:
                aclog_text[(p, s)] = r["body"].decode("utf-8")
            except UnicodeDecodeError:
                pass
    log = ingest_jobs.batch_message_counts(spark, root).collect()
    assert {k: sum(getattr(r, k) for r in log) for k in nw} == nw
    # The landed table is one file, so the feed runs as one micro-batch and the snapshot holds all of it.
    snap = {(r.partition, r.sequence_number): r.payload for r in ingest_jobs.last_batch_snapshot(spark, root).collect()}
    assert len(log) == 1 and snap == aclog_text
    per_batch = ingest_jobs.feed_throughput_by_batch(spark, root).collect()
    totals = {r.feed: (r.messages, r.bad, r.documents) for r in ingest_jobs.run_all_feeds(spark, root).collect()}
    summed = collections.defaultdict(lambda: [0, 0, 0])
    for r in per_batch:
        assert r.first_enqueued <= r.last_enqueued
        summed[r.feed][0] += r.messages
        summed[r.feed][1] += r.bad
        summed[r.feed][2] += r.documents
    assert {k: tuple(v) for k, v in summed.items()} == totals


def test_seed_documents_match_the_seeded_index(spark, small):
    from lodestream.sources import seed
    want = {tuple(json.loads(r["source"]).values()) for r in pq.read_table(f"{small}/index_hits.parquet").to_pylist()
            if r["index_name"] == "seed-docs"}
    assert {tuple(r) for r in seed.seed_documents(spark).collect()} == want
    folder = tempfile.mkdtemp(prefix="seed-")
    for _ in range(2):
        rows = seed.seed_index(spark, folder, n=25).collect()
    assert len(rows) == 25 and len({r.doc_id for r in rows}) == 25
    assert {json.loads(r.source)["test"] for r in rows} == {f"test{k}" for k in range(1, 26)}
