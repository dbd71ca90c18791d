"""Strict JSON validation agrees with Python's json module on edge cases and mutations."""

import random

from pyspark.sql import functions as F

import model
from lodestream import session
from lodestream.functions import payloads

# Made-up bodies covering each rule: white space, trailing content, NaN,
# byte-order marks, truncation, invalid UTF-8, wrong shapes, repeated keys.
EDGE_BODIES = [
    b'{"a":1}', b'  {"a":1}\r\n', b'{"a":1}{"a":2}', b'{"a":1} x', '\ufeff{"a":1}'.encode(), b'{"a":NaN}',
    b'NaN', b'', b'   ', b'null', b'42', b'[1,2]', b'[]', b'{}', b'{"a":1,"a":2}', b'{"a":"x\ny"}',
    b'{"a":01}', b'1,2', b'1],[2', b'{"a":1', b'"s"', b'[{"a":1},2]', b'[{"a":1},{"b":null}]',
    b'\xff\xfe{}', b'{"a":"\xc3\xa9"}', b'[{"a":1}] [', b'[{"a":1},null]', b'{"Processor":1}', None,
]


def _classified(spark, bodies, shape):
    session.prepare(spark)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(bodies)], "i int, body binary")
    out = payloads.with_classification(df, shape=shape).select("i", "reason").collect()
    return {r.i: r.reason for r in out}


def test_edge_cases_match_model(spark):
    for shape in ("object", "array", "raw"):
        got = _classified(spark, EDGE_BODIES, shape)
        for i, body in enumerate(EDGE_BODIES):
            assert got[i] == model.classify(body, shape)[0], (shape, body)


def test_random_mutations_match_model(spark):
    rng = random.Random(7)
    seeds = ['{"a": [1, 2, {"b": "c"}], "d": null}', '[{"x": 1}, {"y": "z"}]', '{"k": "v"}', '[]', '{}']
    noise = ['', ' ', '}', ']', '{', '[', ',', '"', 'NaN', '\ufeff', 'x', '1', ':', '\\', '\n']
    bodies = []
    for _ in range(1500):
        s = list(rng.choice(seeds))
        for _ in range(rng.randint(0, 3)):
            pos = rng.randint(0, len(s))
            if rng.random() < 0.5 and s:
                del s[min(pos, len(s) - 1)]
            else:
                s.insert(pos, rng.choice(noise))
        bodies.append("".join(s).encode())
    for shape in ("object", "array"):
        got = _classified(spark, bodies, shape)
        bad = [(b, got[i], model.classify(b, shape)[0]) for i, b in enumerate(bodies)
               if got[i] != model.classify(b, shape)[0]]
        assert not bad, bad[:5]


def test_decode_keeps_bytes_exact(spark):
    df = spark.createDataFrame([(b' a\tb \r\n',), (b'\xff',), (b'',), (None,)], "body binary")
    got = [r[0] for r in df.select(payloads.decode_utf8("body")).collect()]
    assert got == [' a\tb \r\n', None, '', None]


def test_parse_exact_rejects_trailing_content(spark):
    df = spark.createDataFrame([('{"a":1}  ',), ('{"a":1} {"b":2}',), ('[1] ]',)], "t string")
    got = [r[0] for r in df.select(payloads.parse_exact(F.col("t")).isNotNull()).collect()]
    assert got == [True, False, False]
