"""Late messages, named targets, resumed runs and values out of range.  All messages are made up for the tests."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lodestream.functions import values as V
from lodestream.operators import flows
from lodestream.plans import ingest_jobs, streams
from lodestream.plans import landing as landing_jobs
from lodestream.sources import eventhub, hub, landing
from lodestream.streaming import ingest, sinks


def _stream(spark, days):
    """One file, and so one micro-batch, for each day of March 2026."""
    folder = tempfile.mkdtemp(prefix="late-")
    for n, day in enumerate(days):
        row = ("aclog", "0", str(day), day, dt.datetime(2026, 3, day), bytearray(b'{"day":%d}' % day))
        part = spark.createDataFrame([row], "hub string, partition string, offset string, sequence_number bigint, "
                                            "enqueued_time timestamp, body binary")
        part.coalesce(1).write.mode("append").parquet(folder)
        for f in os.listdir(folder):  # the file source takes files by modification time
            if f.startswith("part-") and f.endswith(".parquet") and f not in _seen:
                _seen.add(f)
                os.utime(os.path.join(folder, f), (1_800_000_000 + n * 10,) * 2)
    return spark.readStream.schema(hub.ENVELOPE_SCHEMA).option("maxFilesPerTrigger", "1").parquet(folder)


_seen: set = set()


def test_late_messages_are_stored_and_late_replays_are_not(spark):
    folders = ingest.FeedFolders(tempfile.mkdtemp(prefix="feed-"))
    feed = ingest.Feed("late", "aclog", "object", "late_docs")
    ingest.run(spark, _stream(spark, [20, 21, 2, 3, 20]), feed, folders)
    assert sorted(r.sequence_number for r in ingest.read_collection(spark, folders).collect()) == [2, 3, 20, 21]
    assert spark.table("telemetry.late_docs").count() == 4
    again = ingest.FeedFolders(tempfile.mkdtemp(prefix="feed-"))
    ingest.run(spark, _stream(spark, [5]), feed, again)
    assert ingest.read_collection(spark, again).count() == 1
    assert spark.table("telemetry.late_docs").count() == 5


def test_a_job_goes_on_in_its_folder(spark, small):
    folder = tempfile.mkdtemp(prefix="resume-")
    for job in (ingest_jobs.linux_diag_ingest, streams.event_tail):
        first = job(spark, small, folder=f"{folder}/{job.__name__}").count()
        assert first and job(spark, small, folder=f"{folder}/{job.__name__}").count() == first


@pytest.mark.parametrize("job, table, key", [
    (ingest_jobs.linux_diag_ingest, "telemetry.lad_docs", "_key"), (ingest_jobs.flow_log_ingest, "telemetry.nw_docs", "_key"),
    (ingest_jobs.raw_stream_to_index, "telemetry.diag_raw", "concat(partition, '-', sequence_number)"),
    (landing_jobs.landing_files_ingest, "telemetry.file_docs", "concat(path, modification_time, line_no)"),
    ])
def test_a_second_run_stores_nothing_twice(spark, small, job, table, key):
    own = tempfile.mkdtemp(prefix="source-")  # a name of its own for the source, so that other tests' runs don't count
    link = os.path.join(own, "tables")
    os.symlink(small, link)
    held = spark.table(table).count() if spark.catalog.tableExists(table) else 0
    first, second = (sorted(map(str, job(spark, link).collect())) for _ in range(2))
    assert first and first == second
    stored = spark.table(table)
    writer = stored.filter(F.col("writer").startswith(sinks.writer_id(link, "").split("-")[0])
                           | F.col("writer").startswith(sinks.writer_id(f"{link} wad-typed", "").split("-")[0]))
    assert writer.count() == stored.count() - held == writer.select(F.expr(key)).distinct().count()


def test_values_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("99999999999999999",), ("1700000000000",), ('"12\\n"',)], "j string")
    got = rows.select(V.as_time(F.parse_json("j")).isNotNull().alias("t"), V.as_int(F.parse_json("j")).alias("i")).collect()
    assert [tuple(r) for r in got] == [(False, None), (True, None), (False, None)]
    tuples = spark.createDataFrame([("99999999999999999,a,b,1,2,T,I,A,B,,,,",)], "tuple string")
    assert [r.flow_time for r in flows.typed_tuples(tuples).collect()] == [None]


def test_one_carriage_return_before_a_line_feed_is_removed(spark):
    df = spark.createDataFrame([(bytearray(b"a\r\r\nb\r\nc\r"),)], "content binary")
    assert df.select(landing.pieces().alias("p")).first().p == ["a\r", "b", "c\r"]


def test_expired_offsets_stop_a_live_stream_by_default():
    options = eventhub.kafka_options("ns", "h", "made-up")
    assert options["failOnDataLoss"] == "true"
    assert eventhub.kafka_options("ns", "h", "made-up", fail_on_data_loss=False)["failOnDataLoss"] == "false"
