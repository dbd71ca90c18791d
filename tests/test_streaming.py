"""Feed ingestion: replay safety, restarts, batch counts and snapshots."""

import datetime as dt
import json
import tempfile

import pytest
from pyspark.sql.utils import StreamingQueryException

from lodestream import session
from lodestream.functions import payloads
from lodestream.sources import hub
from lodestream.streaming import ingest, sinks

T0 = dt.datetime(2026, 3, 1)


def _envelopes(hub_name, bodies, first_seq=0):
    """Made-up envelopes: one per body, partition by parity, one second apart."""
    return [(hub_name, str(i % 2), str(1000 + i), first_seq + i, T0 + dt.timedelta(seconds=first_seq + i), b)
            for i, b in enumerate(bodies)]


def _write_files(spark, rows_per_file):
    folder = tempfile.mkdtemp(prefix="stream-in-")
    for i, rows in enumerate(rows_per_file):
        spark.createDataFrame(rows, hub.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    return folder


def _stream(spark, folder):
    return spark.readStream.schema(hub.ENVELOPE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


OBJECT_BODIES = [b'{"a":1}', b'{"a":1}', b'{"processor":"x","n":null}', b'nope', None, b'{"a":1}{"b":2}',
                 b'{"records":[{"level":"Error"}]}', b'[1]', b'\xff']


@pytest.fixture
def wad_files(spark):
    rows = _envelopes("wad", OBJECT_BODIES)
    # A replayed copy of position 0 arrives again with the second file.
    return _write_files(spark, [rows[:3], rows[3:6] + rows[:1], rows[6:]])


def _run(spark, folder, feed, folders, after_write=None):
    return ingest.run(spark, _stream(spark, folder), feed, folders, after_write)


def test_restart_after_failure_writes_each_position_once(spark, wad_files):
    session.prepare(spark)
    feed = ingest.Feed("wad", "wad", payloads.OBJECT, "wad_docs", clock="2026-04-01 00:00:00")
    clean = ingest.FeedFolders(tempfile.mkdtemp(prefix="clean-"))
    _run(spark, wad_files, feed, clean)
    crashed = ingest.FeedFolders(tempfile.mkdtemp(prefix="crash-"))
    state = {"fired": False}

    def crash_once(batch_id):
        if batch_id == 1 and not state["fired"]:
            state["fired"] = True
            raise RuntimeError("crash after write, before commit")

    with pytest.raises(StreamingQueryException):
        _run(spark, wad_files, feed, crashed, crash_once)
    _run(spark, wad_files, feed, crashed)
    a = sorted((r.partition, r.sequence_number, r._key, r.document)
               for r in ingest.read_collection(spark, clean).collect())
    b = sorted((r.partition, r.sequence_number, r._key, r.document)
               for r in ingest.read_collection(spark, crashed).collect())
    assert a == b
    good = [i for i, body in enumerate(OBJECT_BODIES) if body and _is_object(body)]
    assert sorted(s for _, s, _, _ in a) == sorted(good)


def _is_object(body):
    try:
        return isinstance(json.loads(body.decode()), dict)
    except (ValueError, UnicodeDecodeError):
        return False


def test_bad_messages_are_quarantined_not_dropped(spark, wad_files):
    feed = ingest.Feed("wad", "wad", payloads.OBJECT, "wad_docs")
    folders = ingest.FeedFolders(tempfile.mkdtemp(prefix="q-"))
    _run(spark, wad_files, feed, folders)
    reasons = {r.sequence_number: r.reason for r in ingest.read_quarantine(spark, folders).collect()}
    assert reasons == {3: "malformed_json", 4: "null_body", 5: "malformed_json", 7: "wrong_shape",
                       8: "invalid_utf8"}
    log = ingest.read_batch_log(spark, folders).collect()
    assert sum(r.messages for r in log) == len(OBJECT_BODIES)
    assert sum(r.documents for r in log) + sum(r.bad for r in log) == len(OBJECT_BODIES)


def test_array_feed_counts_messages_before_split(spark):
    bodies = [b'[{"a":1},{"a":2},{"a":3}]', b'[]', b'[{"a":1},2]', b'{"a":1}']
    folder = _write_files(spark, [_envelopes("nw", bodies)])
    feed = ingest.Feed("nw", "nw", payloads.ARRAY, "nw_docs")
    folders = ingest.FeedFolders(tempfile.mkdtemp(prefix="nw-"))
    _run(spark, folder, feed, folders)
    log = ingest.read_batch_log(spark, folders).collect()
    assert [(r.messages, r.documents, r.bad) for r in log] == [(4, 3, 2)]
    docs = ingest.read_collection(spark, folders).collect()
    assert sorted(r.element_pos for r in docs) == [0, 1, 2]
    assert len({r._key for r in docs}) == 3
    snap = spark.read.json(folders.snapshot).count()
    assert snap == 3


def test_writing_a_batch_twice_keeps_one_copy(spark):
    df = spark.createDataFrame([("k1", "{}"), ("k2", "{}")], "_key string, document string")
    folder = tempfile.mkdtemp(prefix="coll-")
    sinks.write_batch_partition(df, folder, "w", 0)
    sinks.write_batch_partition(df, folder, "w", 0)
    sinks.write_batch_partition(df.limit(1), folder, "w", 1)
    assert spark.read.parquet(folder).count() == 3


def test_ensure_collection_keeps_existing_rows(spark):
    folder = tempfile.mkdtemp(prefix="existing-")
    spark.createDataFrame([("k", "r", "{}")], "doc_key string, rev string, document string") \
        .write.mode("overwrite").parquet(folder)
    for _ in range(2):
        name = sinks.ensure_collection(spark, "testdb", "kept", folder,
                                       "doc_key STRING, rev STRING, document STRING", partitioned_by=())
    assert [tuple(r) for r in spark.table(name).collect()] == [("k", "r", "{}")]


def test_feed_settings_are_validated():
    with pytest.raises(ValueError):
        ingest.Feed("x", "", payloads.OBJECT, "t").validate()
    with pytest.raises(ValueError):
        ingest.Feed("x", "h", "csv", "t").validate()


def test_extra_sinks_receive_each_written_batch(spark, small):
    got = []
    feed = ingest.Feed("aclog", "aclog", payloads.OBJECT, "aclog_docs", clock="2026-04-01 00:00:00",
                       extra_sinks=(lambda df, bid: got.append((bid, df.count(), sorted(df.columns))),))
    folders = ingest.FeedFolders(session.run_folder(spark, "feed-extra"))
    ingest.run(spark, hub.message_stream(spark, small), feed, folders)
    written = ingest.read_collection(spark, folders).count()
    assert got and sum(n for _, n, _ in got) == written
    assert "document" in got[0][2] and "writer" not in got[0][2]


def test_run_all_feeds_counts_match_the_rules(spark, data_root):
    import collections as C

    import pyarrow.parquet as pq

    import model
    from lodestream.plans import ingest_jobs

    root = f"{data_root}/sf0.001"
    cfg = [r for r in pq.read_table(f"{root}/feed_config.parquet").to_pylist() if r["hub"] is not None]
    positions = model.positions(pq.read_table(f"{root}/hub_messages.parquet").to_pylist())
    want = {}
    for r in cfg:
        counts = C.Counter()
        for (h, _, _), m in positions.items():
            if h != r["hub"]:
                continue
            why, v = model.classify(m["body"], r["body_shape"])
            counts["messages"] += 1
            if why is not None:
                counts["bad"] += 1
            else:
                counts["documents"] += len(v) if r["body_shape"] == "array" else 1
        want[r["feed"]] = (r["target_kind"], r["target_name"], counts["messages"], counts["bad"], counts["documents"])
    got = {r.feed: (r.target_kind, r.target_name, r.messages, r.bad, r.documents)
           for r in ingest_jobs.run_all_feeds(spark, root).collect()}
    assert got == want


def test_late_files_are_picked_up_once_on_the_same_checkpoint(spark):
    bodies = [b'{"a":%d}' % i for i in range(6)]
    rows = _envelopes("lad", bodies)
    folder = _write_files(spark, [rows[:2], rows[2:4]])
    feed = ingest.Feed("lad", "lad", payloads.OBJECT, "lad_docs", clock="2026-04-01 00:00:00")
    folders = ingest.FeedFolders(tempfile.mkdtemp(prefix="late-"))
    _run(spark, folder, feed, folders)
    assert ingest.read_collection(spark, folders).count() == 4
    spark.createDataFrame(rows[4:], hub.ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
    _run(spark, folder, feed, folders)
    docs = ingest.read_collection(spark, folders).collect()
    assert sorted(r.sequence_number for r in docs) == list(range(6))
    log = sorted((r.batch_id, r.messages) for r in ingest.read_batch_log(spark, folders).collect())
    assert [m for _, m in log] == [2, 2, 2]
    snapshot = spark.read.schema("sequence_number bigint").json(folders.snapshot).collect()
    assert sorted(r.sequence_number for r in snapshot) == [4, 5]


def test_empty_batch_empties_the_snapshot(spark):
    folder = tempfile.mkdtemp(prefix="snap-")
    df = spark.createDataFrame([("k1", "{}")], "_key string, document string")
    sinks.overwrite_snapshot(df, folder)
    assert spark.read.schema("_key string").json(folder).count() == 1
    sinks.overwrite_snapshot(df.limit(0), folder)
    assert spark.read.schema("_key string").json(folder).count() == 0


def test_random_keys_and_the_wall_clock(spark):
    import re

    from lodestream.functions import documents as D
    session.prepare(spark)
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)
    rows = spark.range(200).select(D.random_key().alias("k"), D.processed_at().alias("t")).collect()
    after = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    keys = [r.k for r in rows]
    assert len(set(keys)) == 200
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", k) for k in keys)
    stamps = {dt.datetime.strptime(r.t, "%Y-%m-%d %H:%M:%S") for r in rows}
    assert len(stamps) == 1 and before <= stamps.pop() <= after


def test_fail_mode_stops_before_writing(spark, wad_files):
    feed = ingest.Feed("wad", "wad", payloads.OBJECT, "wad_docs", on_error="fail")
    folders = ingest.FeedFolders(tempfile.mkdtemp(prefix="fail-"))
    with pytest.raises(StreamingQueryException) as err:
        _run(spark, wad_files, feed, folders)
    assert "is bad (malformed_json)" in str(err.value)
    batches = sorted(r.batch_id for r in ingest.read_batch_log(spark, folders).collect())
    assert batches == [0]
    with pytest.raises(ValueError):
        ingest.Feed("x", "h", payloads.OBJECT, "t", on_error="ignore").validate()


def test_batch_log_spans_enqueue_times(spark, wad_files):
    feed = ingest.Feed("wad", "wad", payloads.OBJECT, "wad_docs")
    folders = ingest.FeedFolders(tempfile.mkdtemp(prefix="span-"))
    _run(spark, wad_files, feed, folders)
    log = sorted(ingest.read_batch_log(spark, folders).collect(), key=lambda r: r.batch_id)
    spans = [(r.first_enqueued, r.last_enqueued, r.messages) for r in log]
    second = dt.timedelta(seconds=1)
    assert spans == [(T0 + i * second, T0 + (i + 2) * second, 3) for i in (0, 3, 6)]


def test_random_keys_agree_with_their_documents(spark, wad_files):
    import re

    feed = ingest.Feed("wad", "wad", payloads.OBJECT, "wad_docs", key_mode="random")
    runs = []
    for _ in range(2):
        folders = ingest.FeedFolders(tempfile.mkdtemp(prefix="random-"))
        _run(spark, wad_files, feed, folders)
        runs.append(ingest.read_collection(spark, folders).collect())
    for rows in runs:
        assert all(json.loads(r.document)["_key"] == r._key for r in rows)
        assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}", r._key)
                   for r in rows)
        assert len({r._key for r in rows}) == len(rows)
    assert len(runs[0]) == len(runs[1]) and not {r._key for r in runs[0]} & {r._key for r in runs[1]}
    with pytest.raises(ValueError):
        ingest.Feed("x", "h", payloads.OBJECT, "t", key_mode="hash").validate()
