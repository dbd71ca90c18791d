"""Queries with reference SQL agree with it, run by DuckDB over the same files."""

import collections
import datetime as dt

import duckdb
import pytest

from lodestream.plans import checkpoints, messages, search, streams

CASES = [
    (checkpoints.latest_checkpoint_per_partition, checkpoints.LATEST_CHECKPOINT_PER_PARTITION_SQL),
    (checkpoints.checkpoint_regressions, checkpoints.CHECKPOINT_REGRESSIONS_SQL),
    (checkpoints.consumer_lag_by_partition, checkpoints.CONSUMER_LAG_BY_PARTITION_SQL),
    (checkpoints.start_position_filter, checkpoints.START_POSITION_FILTER_SQL),
    (messages.dedupe_replayed_messages, messages.DEDUPE_REPLAYED_MESSAGES_SQL),
    (messages.message_counts_by_partition, messages.MESSAGE_COUNTS_BY_PARTITION_SQL),
    (messages.top_partition_keys, messages.TOP_PARTITION_KEYS_SQL),
    (search.match_all_filter, search.MATCH_ALL_FILTER_SQL),
    (search.index_scan, search.INDEX_SCAN_SQL),
    (search.search_limit, search.SEARCH_LIMIT_SQL),
    (messages.decode_body, messages.DECODE_BODY_SQL),
    (messages.duplicate_body_report, messages.DUPLICATE_BODY_REPORT_SQL),
    (streams.envelope_read, streams.ENVELOPE_READ_SQL),
]


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small, query, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("hub_messages", "consumer_checkpoints", "index_hits"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{small}/{t}.parquet')")
    want = collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    got = collections.Counter(tuple(_norm(v) for v in r) for r in query(spark, small).collect())
    assert got == want


def test_search_limit_below_the_row_count(spark, small):
    con = duckdb.connect()
    con.execute(f"CREATE VIEW index_hits AS SELECT * FROM read_parquet('{small}/index_hits.parquet')")
    sql = search.SEARCH_LIMIT_SQL.replace("LIMIT 10000", "LIMIT 7")
    want = con.execute(sql).fetchall()
    got = [tuple(r) for r in search.search_limit(spark, small, size=7).collect()]
    assert len(want) == 7 and sorted(got) == sorted(want)
