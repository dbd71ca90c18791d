"""Typed reads of JSON values held in VARIANT columns.

JSON carries types loosely: integers arrive as numbers or digit strings, times
as ISO-8601 text or epoch milliseconds.  These helpers turn such values into
Spark types with one rule each, returning null for values that do not fit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# schema_of_variant names of the JSON integer types.
_INTEGER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
# ISO-8601 date-time with a zone designator; fractions of any length.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|z|[+-]\d{2}(:?\d{2})?)\z"
DIGITS = r"^[+-]?\d+\z"
# Epoch seconds of the years 1 to 9999; other numbers are no times.
FIRST_SECOND, LAST_SECOND = -62135596800, 253402300799


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def field(value, path: str) -> Column:
    """The VARIANT at a JSON path such as ``$.properties.Level`` (null if missing)."""
    return F.try_variant_get(_col(value), path, "variant")


def top_field(value, name: str) -> Column:
    """The VARIANT of a top-level field, whatever characters its name has."""
    return field(value, _path_of(name))


def json_type(value) -> Column:
    """JSON type of a VARIANT: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(_col(value))
    return (
        F.when(_col(value).isNull(), F.lit(None).cast("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == F.lit("STRING"), F.lit("string"))
        .when(schema == F.lit("BOOLEAN"), F.lit("boolean"))
        .when(schema == F.lit("VOID"), F.lit("null"))
        .otherwise(F.lit("number"))
    )


def scalar_schema(value) -> Column:
    """schema_of_variant for values expected to be scalars."""
    return F.schema_of_variant(_col(value))


def as_string(value) -> Column:
    """The value when it is a JSON string, else null."""
    v = _col(value)
    return F.when(F.schema_of_variant(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def as_keyword(value) -> Column:
    """Keyword/text mapping: strings as they are, numbers and booleans as JSON text."""
    v = _col(value)
    schema = F.schema_of_variant(v)
    scalar_text = F.to_json(v)
    return (
        F.when(schema == F.lit("STRING"), F.try_variant_get(v, "$", "string"))
        .when(schema.isin("BOOLEAN", "BIGINT", "DOUBLE", "FLOAT") | schema.startswith("DECIMAL"),
              scalar_text)
    )


def _int_from(value, target: str) -> Column:
    v = _col(value)
    schema = F.schema_of_variant(v)
    text = F.try_variant_get(v, "$", "string")
    return (
        F.when(schema.isin(*_INTEGER_SCHEMAS), F.try_variant_get(v, "$", target))
        .when((schema == F.lit("STRING")) & text.rlike(DIGITS), text.try_cast(target))
    )


def as_int(value) -> Column:
    """INT from a JSON integer or a string of optional sign and digits, within range."""
    return _int_from(value, "int")


def as_long(value) -> Column:
    """BIGINT from a JSON integer or a digit string."""
    return _int_from(value, "bigint")


def is_integer(value) -> Column:
    return F.schema_of_variant(_col(value)).isin(*_INTEGER_SCHEMAS)


def iso_time(text) -> Column:
    """TIMESTAMP from ISO-8601 text with a zone; fractions beyond microseconds are cut."""
    t = _col(text)
    return F.when(t.rlike(ISO_WITH_ZONE), t.try_cast("timestamp"))


def as_iso_time(value) -> Column:
    """TIMESTAMP from a VARIANT holding ISO-8601 text with a zone."""
    return iso_time(as_string(value))


def epoch_seconds(number: Column) -> Column:
    """TIMESTAMP from whole epoch seconds; null outside the years 1 to 9999."""
    return F.when(number.between(FIRST_SECOND, LAST_SECOND), F.timestamp_seconds(number))


def epoch_millis(number: Column) -> Column:
    """TIMESTAMP from whole epoch milliseconds; null outside the years 1 to 9999."""
    return F.when(number.between(FIRST_SECOND * 1000, LAST_SECOND * 1000 + 999), F.timestamp_millis(number))


def as_time(value) -> Column:
    """TIMESTAMP from ISO-8601 text with a zone or an integer of epoch milliseconds."""
    v = _col(value)
    schema = F.schema_of_variant(v)
    return (
        F.when(schema == F.lit("STRING"), iso_time(F.try_variant_get(v, "$", "string")))
        .when(schema.isin(*_INTEGER_SCHEMAS), epoch_millis(F.try_variant_get(v, "$", "bigint")))
    )


def _path_of(name: str) -> str:
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def typed_fields(value, schema) -> list:
    """Top-level fields of a VARIANT object read against a declared StructType.

    A field keeps its value only when the JSON type fits the declared type
    (strings for STRING, integers for INT/BIGINT); anything else is null.
    Undeclared fields are dropped.
    """
    from pyspark.sql.types import IntegerType, LongType, StringType, TimestampType
    v = _col(value)
    out = []
    for f in schema.fields:
        item = field(v, _path_of(f.name))
        if isinstance(f.dataType, StringType):
            c = as_string(item)
        elif isinstance(f.dataType, IntegerType):
            c = as_int(item)
        elif isinstance(f.dataType, LongType):
            c = as_long(item)
        elif isinstance(f.dataType, TimestampType):
            c = as_time(item)
        else:
            c = F.try_variant_get(item, "$", f.dataType.simpleString())
        out.append(c.alias(f.name))
    return out
