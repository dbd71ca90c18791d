"""Property checks against Python's json module: strict validation and field setting."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

import model
from lodestream import session
from lodestream.functions import documents as D
from lodestream.functions import payloads

SCALARS = st.one_of(st.none(), st.booleans(), st.integers(-(2 ** 62), 2 ** 62),
                    st.floats(allow_nan=False, allow_infinity=False, width=32), st.text(max_size=8))
VALUES = st.recursive(SCALARS, lambda inner: st.one_of(st.lists(inner, max_size=4),
                                                       st.dictionaries(st.text(max_size=5), inner, max_size=4)),
                      max_leaves=12)
SPACING = st.sampled_from(["", " ", "\n", "\t", "\r\n  "])
TAILS = st.sampled_from(["", "", "", " x", "}", "]", ",1", " {}", "\u0000"])


@st.composite
def bodies(draw):
    """Made-up bodies: a JSON value with random padding, sometimes with trailing junk."""
    value = draw(VALUES)
    text = json.dumps(value, indent=draw(st.sampled_from([None, 1])), ensure_ascii=draw(st.booleans()))
    return (draw(SPACING) + text + draw(SPACING) + draw(TAILS)).encode()


SLOW = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))


@SLOW
@given(st.lists(bodies(), min_size=40, max_size=40))
def test_validation_matches_python_json(spark, batch):
    session.prepare(spark)
    df = spark.createDataFrame([(i, b) for i, b in enumerate(batch)], "i int, body binary")
    for shape in ("object", "array"):
        got = {r.i: r.reason for r in payloads.with_classification(df, shape=shape).select("i", "reason").collect()}
        for i, b in enumerate(batch):
            assert got[i] == model.classify(b, shape)[0], (shape, b)


@st.composite
def field_cases(draw):
    """Made-up documents and one set of fields to set on all of them, with per-row values."""
    names = sorted(draw(st.sets(st.sampled_from(["a", "processor", "_key", "new"]), min_size=1)))
    docs = draw(st.lists(st.dictionaries(st.sampled_from(["a", "b", "processor", "_key", "Processor", "z"]),
                                         VALUES, max_size=5), min_size=20, max_size=20))
    values = draw(st.lists(st.lists(st.text(max_size=4), min_size=len(names), max_size=len(names)),
                           min_size=20, max_size=20))
    return names, docs, values


@SLOW
@given(field_cases())
def test_set_fields_matches_dict_update(spark, case):
    names, docs, values = case
    session.prepare(spark)
    rows = [(i, json.dumps(d), *v) for i, (d, v) in enumerate(zip(docs, values))]
    df = spark.createDataFrame(rows, "i int, doc string, " + ", ".join(f"`f{j}` string" for j in range(len(names))))
    chosen = {n: F.col(f"f{j}") for j, n in enumerate(names)}
    out = df.select("i", D.to_json_text(D.set_fields(F.parse_json("doc"), chosen)).alias("d")).collect()
    for r in out:
        want = dict(docs[r.i])
        want.update(dict(zip(names, values[r.i])))
        assert model.numbers_as_float(json.loads(r.d)) == model.numbers_as_float(want)
