"""Stamping, field setting, keys and row documents."""

import json

from pyspark.sql import functions as F

from lodestream import session
from lodestream.functions import documents as D


def test_stamp_replaces_top_level_fields_only(spark):
    session.prepare(spark)
    body = '{"processor": "old", "Processor": "kept", "n": {"processor": 1}, "z": null, "_key": "x"}'
    df = spark.createDataFrame([(body,)], "t string")
    out = df.select(D.stamp(F.parse_json("t"), F.lit("k1"), "2026-04-01 00:00:00").alias("d")).first().d
    doc = json.loads(out)
    assert doc == {"processor": "Processed By Pyspark", "Processor": "kept", "n": {"processor": 1}, "z": None,
                   "_key": "k1", "date_processed": "2026-04-01 00:00:00"}


def test_position_keys_are_stable_and_distinct(spark):
    df = spark.createDataFrame([("wad", "0", 1, 0), ("wad", "0", 1, 1), ("wad", "0", 10, 0), ("wad", "01", 0, 0)],
                               "h string, p string, s bigint, e int")
    keys = [r[0] for r in df.select(D.position_key("h", "p", "s", "e")).collect()]
    again = [r[0] for r in df.select(D.position_key("h", "p", "s", "e")).collect()]
    assert keys == again and len(set(keys)) == 4


def test_row_document_keeps_nulls_and_formats_time(spark):
    session.prepare(spark)
    df = spark.createDataFrame([("a", None)], "x string, y string").withColumn(
        "t", F.lit("2026-03-01 00:00:43.270763").cast("timestamp"))
    doc = json.loads(df.select(D.row_document("x", "y", "t")).first()[0])
    assert doc == {"x": "a", "y": None, "t": "2026-03-01T00:00:43.270763Z"}


def test_payload_text_is_canonical(spark):
    session.prepare(spark)
    df = spark.createDataFrame([('{"b":1,"a":{"d":2,"c":3},"_key":"k"}',), ('{"a":{"c":3,"d":2},"b":1.0}',)],
                               "t string")
    texts = [r[0] for r in df.select(D.to_json_text(D.without_fields(F.parse_json("t")))).collect()]
    assert texts[0] == texts[1]
