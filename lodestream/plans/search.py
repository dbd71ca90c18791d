"""Search-index jobs: scans, match_all, hit projection, limits and typed records.

An index export holds one row per hit: index name, document id, version and
the stored ``_source`` JSON.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .. import session
from ..functions import payloads
from ..functions import values as V
from ..functions.rows import filter_computed
from ..operators import mapping as MP
from ..sources import hub
from ..sources.tables import read_table, table_path
from ..streaming import sinks
from .common import object_documents

HIT_SCHEMA = StructType([
    StructField("index_name", StringType()), StructField("doc_id", StringType()),
    StructField("version", LongType()), StructField("source", StringType()),
])

MATCH_ALL = "match_all"
RECORDS_PATH = MP.RECORDS_PATH
DEFAULT_SIZE = 10_000


def hits(spark: SparkSession, root: str, index: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, table_path(root, "index_hits"), HIT_SCHEMA).filter(F.col("index_name") == index)


def query_predicate(query) -> Column:
    """The row predicate of an index query: ``match_all`` keeps every document.

    A Column is applied as given; other query text belongs to the search
    service and is not evaluated here.
    """
    if query is None or query == MATCH_ALL or query == {"match_all": {}}:
        return F.lit(True)
    if isinstance(query, Column):
        return query
    raise ValueError(f"unsupported index query: {query!r}")


def source_value(source: str = "source") -> Column:
    return F.try_parse_json(F.col(source))


def decoded_field(source: str = "source") -> Column:
    """The source's top-level decoded_field when it is a string."""
    return V.as_string(V.field(source_value(source), "$.decoded_field"))


def match_all_filter(spark: SparkSession, root: str, index: str = "wad-typed", query=MATCH_ALL) -> DataFrame:
    """Apply an index query to the index rows; match_all keeps every document."""
    return hits(spark, root, index).filter(query_predicate(query)).select("doc_id", "version", "source")


# Reference result of match_all_filter, as DuckDB SQL over the exported hits.
MATCH_ALL_FILTER_SQL = """
SELECT doc_id, version, source FROM index_hits WHERE index_name = 'wad-typed'
"""


def hit_source_projection(spark: SparkSession, root: str, indexes=("seed-docs", "wad-typed")) -> DataFrame:
    """Each hit's stored document, without hit metadata."""
    parts = [hits(spark, root, i).select("index_name", F.col("source").alias("document")) for i in indexes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def index_scan(spark: SparkSession, root: str, index: str = "diag-raw", query=MATCH_ALL) -> DataFrame:
    """A whole index as rows of doc_id and the stored decoded_field text."""
    return hits(spark, root, index).filter(query_predicate(query)) \
        .select("doc_id", decoded_field().alias("decoded_field"))


def search_limit(spark: SparkSession, root: str, index: str = "diag-raw", size: int = DEFAULT_SIZE) -> DataFrame:
    """At most ``size`` hits: those with the smallest doc_id, a repeatable order."""
    top = hits(spark, root, index).select("doc_id", "source").orderBy("doc_id").limit(size)
    return top.select("doc_id", decoded_field().alias("decoded_field"))


def apply_mapping(spark: SparkSession, root: str, index: str = "wad-typed") -> DataFrame:
    """The records stored in an index, one typed row per record by the declared mapping."""
    fields = MP.declared(spark, root, index)
    recs = V.field(source_value(), "$.decoded_field.records")
    as_list = recs.try_cast("array<variant>")
    is_obj = recs.try_cast("map<string,variant>").isNotNull()
    items = F.when(as_list.isNotNull(), as_list).when(is_obj, F.array(recs))
    rows = hits(spark, root, index).select("doc_id", F.posexplode(items).alias("record_pos", "rec")) \
        .withColumn("record_pos", F.col("record_pos").cast("int"))
    typed = MP.typed_records(rows, fields, MP.wad_record_columns())
    order = ["doc_id", "record_pos", "record_time", "category", "level", "role_instance", "provider_name",
             "event_id", "prop_level", "pid", "tid", "channel"]
    return typed.select(*order)


def raw_hits_parsed(spark: SparkSession, root: str, index: str = "diag-raw") -> DataFrame:
    """Hits of a raw-text index with the text parsed (``doc`` null when it is not one object)."""
    h = hits(spark, root, index).select("doc_id", decoded_field().alias("text"))
    value = payloads.parse_exact(F.col("text"))
    is_object = payloads.leading_char(F.col("text")) == F.lit("{")
    return h.select("doc_id", F.when(is_object, value).alias("doc"))


def unparsed_hits(spark: SparkSession, root: str, index: str = "diag-raw") -> DataFrame:
    """Hits of a raw-text index whose text is not exactly one JSON object."""
    return raw_hits_parsed(spark, root, index).filter(F.col("doc").isNull()).select(
        "doc_id", F.lit(payloads.MALFORMED_JSON).alias("reason"))


def raw_index_to_records(spark: SparkSession, root: str, index: str = "diag-raw",
                         mapping_index: str = "wad-typed") -> DataFrame:
    """Typed records recovered from an index that stored raw message text.

    Hits whose text does not parse are written to a report table beside the run.
    """
    sinks.write_table(unparsed_hits(spark, root, index), session.run_folder(spark, "unparsed-hits"))
    fields = MP.declared(spark, root, mapping_index)
    parsed = filter_computed(raw_hits_parsed(spark, root, index), F.col("doc").isNotNull())
    rows = parsed.select("doc_id", F.posexplode(V.field(F.col("doc"), "$.records").try_cast("array<variant>"))
                         .alias("record_pos", "rec")).withColumn("record_pos", F.col("record_pos").cast("int"))
    typed = MP.typed_records(rows, fields, MP.wad_record_columns(("record_time", "level", "role_instance", "event_id")))
    return typed.select("doc_id", "record_pos", "record_time", "level", "role_instance", "event_id")


def mapping_violations(spark: SparkSession, root: str, index: str = "wad-typed") -> DataFrame:
    """Record fields whose values do not fit the integer or date type the mapping declares."""
    fields = [(p, k) for p, k in MP.declared(spark, root, index)
              if k in ("integer", "date") and p.startswith(RECORDS_PATH + ".")]
    docs = object_documents(spark, root, ["wad"], keep=())
    recs = docs.select(*hub.POSITION, F.posexplode(V.field(F.col("doc"), "$.records").try_cast("array<variant>"))
                       .alias("record_pos", "rec"))
    checks = []
    for path, kind in fields:
        v = V.field(F.col("rec"), MP.relative_path(path, RECORDS_PATH))
        bad = v.isNotNull() & ~F.is_variant_null(v) & ~MP.fits(v, kind)
        checks.append(F.when(bad, F.struct(F.lit(path).alias("field_path"), F.to_json(v).alias("raw_value"))))
    found = recs.select(*hub.POSITION, F.col("record_pos").cast("int").alias("record_pos"),
                        F.explode(F.filter(F.array(*checks), lambda x: x.isNotNull())).alias("v"))
    out = found.select(*hub.POSITION, "record_pos", "v.field_path", "v.raw_value")
    return hub.distinct_positions(out, ["record_pos", "field_path"]).drop("hub")


def create_index_from_mapping(spark: SparkSession, root: str, index: str = "wad-typed") -> DataFrame:
    """Create the typed, empty target of an index mapping (only if missing) and list its leaves."""
    session.prepare(spark)
    schema = MP.to_struct_type(MP.declared(spark, root, index))
    folder = session.run_folder(spark, f"index-{sinks.catalog_name(index)}")
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    sinks.ensure_collection(spark, "search", index, folder, ddl, partitioned_by=())
    return MP.leaf_rows(MP.mapping_fields(spark, root, index)).select(
        "field_path", "mapping_type", "spark_type", "nested_depth")

# Reference SQL: the decoded_field text of every hit of the diag-raw index.
INDEX_SCAN_SQL = """
SELECT doc_id,
       CASE WHEN json_type(source, '$.decoded_field') = 'VARCHAR'
            THEN json_extract_string(source, '$.decoded_field') END AS decoded_field
FROM index_hits WHERE index_name = 'diag-raw'
"""

# Reference SQL: the 10,000 diag-raw hits with the smallest doc_id.
SEARCH_LIMIT_SQL = """
SELECT doc_id,
       CASE WHEN json_type(source, '$.decoded_field') = 'VARCHAR'
            THEN json_extract_string(source, '$.decoded_field') END AS decoded_field
FROM index_hits WHERE index_name = 'diag-raw'
ORDER BY doc_id::BLOB LIMIT 10000
"""
