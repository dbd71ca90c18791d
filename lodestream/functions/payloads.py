"""Decoding and strict JSON validation of message payloads, as Column expressions.

A payload is good for its feed when it is valid UTF-8 holding exactly one JSON
value after trimming JSON white space (space, tab, CR, LF), with no byte-order
mark, NaN or trailing content, and of the feed's declared shape.  Everything
here is a built-in Spark expression, so it runs inside whole-stage codegen on
the executors.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column
from pyspark.sql import functions as F

# Body shapes a feed may declare.
OBJECT = "object"
ARRAY = "array"
RAW = "raw"

# Reasons for a bad message, in the order they are tested.
NULL_BODY = "null_body"
INVALID_UTF8 = "invalid_utf8"
MALFORMED_JSON = "malformed_json"
WRONG_SHAPE = "wrong_shape"
MISSING_ID = "missing_id"

# Closes a text that is being parsed; new in every process.
_MARK = uuid.uuid4().hex
JSON_WHITESPACE = " \t\r\n"
# The UTF-8 byte-order mark, as hex.
UTF8_BOM_HEX = "EFBBBF"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(body) -> Column:
    """The body as text, or null when it is null or not valid UTF-8.

    Bytes are never replaced: invalid input gives null rather than U+FFFD.
    """
    text = _col(body).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def strip_leading_bom(body) -> Column:
    """Body bytes without one leading UTF-8 byte-order mark (others untouched)."""
    b = _col(body)
    return F.when(F.substring(b, 1, 3) == F.unhex(F.lit(UTF8_BOM_HEX)), F.substring(b, F.lit(4), F.length(b))).otherwise(b)


def parse_exact(text) -> Column:
    """Parse text that must hold exactly one JSON value; null otherwise.

    ``try_parse_json`` stops after the first value and ignores what follows, so
    the text is parsed as ``[text,"<mark>"]`` with a mark that no text can know.
    Exactly two elements, the mark last, mean that the text is one value.
    Leading byte-order marks and NaN fail.  The parse is bound to a lambda
    variable, so it runs once however often its result is read.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), _col(text), F.lit(f',"{_MARK}"]')))
    closed = lambda items: (F.array_size(items) == 2) & (F.try_variant_get(F.get(items, 1), "$", "string") == _MARK)
    return F.get(F.transform(F.array(wrapped.try_cast("array<variant>")), lambda i: F.when(closed(i), F.get(i, 0))), 0)


def leading_char(text) -> Column:
    """First character after JSON white space; tells an object from an array."""
    return F.substring(F.ltrim(_col(text), F.lit(JSON_WHITESPACE)), 1, 1)


def is_object_value(value) -> Column:
    """True when a VARIANT holds a JSON object (JSON null is not one)."""
    return _col(value).try_cast("map<string,variant>").isNotNull()


def object_elements_only(array_value) -> Column:
    """True when a VARIANT array holds only JSON objects ('[]' included)."""
    items = _col(array_value).try_cast("array<variant>")
    return F.forall(items, lambda e: e.try_cast("map<string,variant>").isNotNull())


def with_classification(df, body="body", shape=OBJECT, text="text", value="doc", reason="reason"):
    """Add decoded text, parsed value and bad-record reason columns to ``df``.

    The parse is evaluated once per row: the value is computed in one
    projection and the shape test reads it from there.
    """
    shape_col = F.lit(shape) if isinstance(shape, str) else _col(shape)
    staged = df.withColumn("__shape", shape_col).withColumn(text, decode_utf8(body))
    staged = staged.withColumn("__value", parse_exact(F.col(text)))
    first = leading_char(F.col(text))
    shape_ok = (
        F.when(F.col("__shape") == F.lit(OBJECT), first == F.lit("{"))
        .when(F.col("__shape") == F.lit(ARRAY),
              (first == F.lit("[")) & object_elements_only(F.col("__value")))
        .otherwise(F.lit(True))
    )
    why = (
        F.when(_col(body).isNull(), F.lit(NULL_BODY))
        .when(F.col(text).isNull(), F.lit(INVALID_UTF8))
        .when(F.col("__shape") == F.lit(RAW), F.lit(None).cast("string"))
        .when(F.col("__value").isNull(), F.lit(MALFORMED_JSON))
        .when(~shape_ok, F.lit(WRONG_SHAPE))
    )
    staged = staged.withColumn(reason, why)
    staged = staged.withColumn(
        value, F.when(F.col(reason).isNull() & (F.col("__shape") != F.lit(RAW)), F.col("__value"))
    )
    return staged.drop("__shape", "__value")


def keep_good(df, value="doc", reason="reason"):
    """Rows of a classified frame that have no bad-record reason.

    A plain filter on the reason would be pushed by the optimizer below the
    projection that parses the payload, and each body would then be parsed
    twice: once for the filter and once for the value.  Emitting the value
    through a generator (one element for a good row, none for a bad one)
    keeps the test after the parse.
    """
    others = [c for c in df.columns if c != value]
    keep = F.when(F.col(reason).isNull(), F.array(F.col(value)))
    return df.select(*others, F.explode(keep).alias(value))


def keep_bad(df, reason="reason"):
    """Rows of a classified frame that have a bad-record reason (see :func:`keep_good`)."""
    others = [c for c in df.columns if c != reason]
    keep = F.when(F.col(reason).isNotNull(), F.array(F.col(reason)))
    return df.select(*others, F.explode(keep).alias(reason))
