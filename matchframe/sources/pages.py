"""Parse raw responses from the paginated JSON feeds.

A response is valid (`is_good`) if its body is one complete JSON object whose `data` is an array,
regardless of HTTP status. Each array element is a record, and `pos` is its index in the array.
`NaN`, `Infinity` and `-Infinity` are accepted as numbers because Python's JSON encoder emits them.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    NullType,
    StructType,
    VariantType,
)

from matchframe import settings
from matchframe.functions.dates import parse_timestamp
from matchframe.functions.sql import quoted, string
from matchframe.operators.columns import derive, flatten, union_sources
from matchframe.operators.grouping import get_latest_rows
from matchframe.schemas import (
    BOX_SCORE_SCHEMA,
    FEED_TABLES,
    GAME_SCHEMA,
    RESPONSE_SCHEMA,
    STAT_RECORD_SCHEMA,
    Schema,
    to_ddl,
    to_struct_ddl,
)
from matchframe.sources.tables import materialize, read_table, write_table

# Among records with the same id, the latest is the one that sorts last by these columns.
ARRIVAL_COLUMNS = ("fetched_at", "fetch_id")
ARRIVAL_ORDER = (*ARRIVAL_COLUMNS, "pos")

_ID_ONLY_SCHEMA = {"id": "bigint"}
_PARTITION_SCHEMAS = {
    "box_scores": {
        "fetch_id": "bigint",
        "pos": "int",
        "crawl_id": "bigint",
        "page": "bigint",
        **BOX_SCORE_SCHEMA,
    },
    "bad_responses": RESPONSE_SCHEMA,
}
_META_TYPE = to_struct_ddl({"total_pages": "bigint"})
_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
# JSON keys are case-sensitive, and an object may contain duplicate keys.
_PRESERVE_JSON_KEYS_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'columnNameOfCorruptRecord', 'flaw')"
)


def read_all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the responses of all three feeds, tagging each with its `feed` name."""
    return union_sources(
        read_table(spark, data_dir, table).selectExpr(f"'{feed}' AS feed", "*")
        for feed, table in FEED_TABLES.items()
    )


def _parse_body(fields_ddl: str) -> str:
    """Build SQL that parses the body in an array between two sentinel objects containing `_seal`.

    Without this envelope, `from_json` would ignore trailing content after the first object.
    `_seal` is a digest of the body, so a body cannot spoof the sentinels.
    """
    envelope_expr = """concat('{"pages":[{"seal":"', _seal, '"},', body, ',{"seal":"', _seal, '"}]}')"""
    envelope_ddl = f"pages array<struct<{fields_ddl}, seal string>>, flaw string"
    return f"from_json({envelope_expr}, {string(envelope_ddl)}, {_STRICT_JSON_OPTIONS})"


def _extract_single_page(envelope: str) -> str:
    """Build SQL that unwraps a `_parse_body` result, or yields null unless the body was exactly one valid page."""
    sentinels_match = " AND ".join(
        f"get({envelope}.pages, {index}).seal = _seal" for index in (0, 2)
    )
    return f"IF({envelope}.flaw IS NULL AND size({envelope}.pages) = 3 AND {sentinels_match}, get({envelope}.pages, 1), NULL)"


def _body_digest_expr() -> str:
    """Build SQL for the body's digest, which is null if the body has an infinity literal only Spark accepts."""
    without_strings = f"regexp_replace(body, r'{_JSON_STRING_PATTERN}', '')"
    contains_inf = "contains(body, 'INF') OR contains(body, '+Inf')"
    return f"IF(({contains_inf}) AND {without_strings} RLIKE 'INF|[+]Inf', NULL, md5(body))"


def sanitize_json(body: str) -> str:
    """Build SQL that replaces `NaN` and `Infinity` with 0.0 in a valid body, for parsers that reject them."""
    sanitized = _replace_outside_strings(body, "NaN|Infinity", "NI", "0.0")
    return f"IF(contains({body}, 'NaN') OR contains({body}, 'Infinity'), {sanitized}, {body})"


def _replace_outside_strings(
    json: str, pattern: str, first_chars: str, replacement: str
) -> str:
    """Build SQL that replaces `pattern` outside JSON strings, which are captured and written back unchanged."""
    prefix_pattern = f'(?:{_JSON_STRING_PATTERN}|[^"{first_chars}]++)*+'
    return rf"regexp_replace({json}, r'\G({prefix_pattern})(?:{pattern})', r'$1\{replacement}')"


def parse_responses(
    responses: DataFrame, record_schema: Schema = _ID_ONLY_SCHEMA
) -> DataFrame:
    """Add `is_good`, `records` and `total_pages`. The last two are null for invalid responses.

    A page with a type mismatch is reparsed record by record, so the mismatched value becomes null
    and the page's other records are preserved.
    """
    record_type = to_struct_ddl(record_schema)
    typed_expr = _parse_body(f"data array<{record_type}>, meta {_META_TYPE}")
    fallback_expr = _parse_body("data array<string>, meta string")
    typed_page = _extract_single_page("_typed")
    fallback_page = _extract_single_page("_texts")
    fallback_records = f"transform({fallback_page}.data, text -> from_json(text, {string(record_type)}))"
    meta_expr = f"coalesce({typed_page}.meta, from_json({fallback_page}.meta, {string(_META_TYPE)}))"
    return (
        responses.selectExpr("*", f"{_body_digest_expr()} AS _seal")
        .selectExpr("*", f"{typed_expr} AS _typed")
        .selectExpr("*", f"IF(_typed.flaw IS NULL, NULL, {fallback_expr}) AS _texts")
        .selectExpr(
            "*",
            f"coalesce({typed_page}.data, {fallback_records}) AS records",
            f"{meta_expr} AS _meta",
        )
        .selectExpr(
            *map(quoted, responses.columns),
            "records IS NOT NULL AS is_good",
            "records",
            "IF(records IS NULL, NULL, _meta.total_pages) AS total_pages",
        )
    )


def read_records(
    responses: DataFrame, record_schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Explode valid responses into one row per record, with the `keep` columns, `pos` and the record fields.

    Duplicates are preserved. Supports streaming DataFrames.
    """
    return read_nested_records(responses, record_schema, keep).select(
        *keep, "pos", "record.*"
    )


def read_nested_records(
    responses: DataFrame, record_schema: Schema, keep: Sequence[str] = ()
) -> DataFrame:
    """Like `read_records`, but nest the fields in a `record` struct to avoid column name collisions."""
    # The slice stops Spark from inferring a filter on the array, which would parse each body again.
    explode_expr = "posexplode(slice(records, 1, size(records))) AS (pos, record)"
    return parse_responses(responses, record_schema).selectExpr(*keep, explode_expr)


def infer_record_schema(responses: DataFrame) -> Schema:
    """Infer a schema for `read_records` that covers every field found in a valid response.

    A single aggregation merges all record schemas, so each task emits one schema and nothing is
    written. Integers become bigint (decimal if too large) and other numbers become double. Mixed-type
    and all-null fields become strings, and fields containing only empty objects are omitted.
    """
    valid_bodies = parse_responses(responses).selectExpr(
        f"IF(is_good, {sanitize_json('body')}, NULL) AS body"
    )
    json_strings = valid_bodies.selectExpr(
        "explode(from_json(body, 'data array<string>').data) AS text"
    )
    records = settings.with_isolated_conf(
        json_strings.filter("startswith(text, '{')"), _PRESERVE_JSON_KEYS_CONF
    )
    # Variant inference treats 12.0 as an integer, so insert a nonzero digit after every decimal point.
    with_fractions = _replace_outside_strings("text", r"\.", ".", ".5")
    (variant_ddl,) = records.selectExpr(
        f"schema_of_variant_agg(try_parse_json({with_fractions}))"
    ).first()
    struct_ddl = re.sub(
        r"(`[^`]*`)|\bOBJECT<", lambda match: match[1] or "STRUCT<", variant_ddl
    )
    return (
        variant_ddl != "VOID" and _fields_to_schema(DataType.fromDDL(struct_ddl))
    ) or _ID_ONLY_SCHEMA


def _fields_to_schema(fields: StructType) -> Schema:
    return {
        field.name: dtype
        for field in fields
        if (dtype := _to_type_string(field.dataType))
    }


def _to_type_string(data_type: DataType) -> str | None:
    """Return the DDL type to read an inferred field as, or None if it has nothing to read."""
    if isinstance(data_type, StructType):
        return (
            to_struct_ddl(schema) if (schema := _fields_to_schema(data_type)) else None
        )
    if isinstance(data_type, ArrayType):
        return (
            element_type := _to_type_string(data_type.elementType)
        ) and f"array<{element_type}>"
    if isinstance(data_type, DecimalType) and data_type.scale:
        return "double"
    return (
        "string"
        if isinstance(data_type, NullType | VariantType)
        else data_type.simpleString()
    )


def box_score_records(responses: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the box-score feed's records as flat rows, with their values unchanged."""
    return flatten(read_records(responses, STAT_RECORD_SCHEMA, keep))


def flatten_games(records: DataFrame) -> DataFrame:
    """Flatten game records to the `ARRIVAL_ORDER` and games table columns, parsing `date` as a timestamp."""
    return derive(
        flatten(records).select(*ARRIVAL_ORDER, *GAME_SCHEMA),
        {"date": parse_timestamp("date")},
    )


def get_latest_records(records: DataFrame, count_as: str | None = None) -> DataFrame:
    """Return the latest record for each id, dropping records with a null id."""
    return get_latest_rows(
        records.filter("id IS NOT NULL"), ["id"], ARRIVAL_ORDER, count_as
    )


def bad_responses(responses: DataFrame) -> DataFrame:
    """Return the invalid responses unchanged. Supports streaming DataFrames."""
    # Use a generator because Spark would push a filter down and parse the body once per referenced field.
    explode_if_invalid = "explode(IF(is_good, NULL, array(true))) AS _is_bad"
    columns = list(map(quoted, responses.columns))
    return (
        parse_responses(responses)
        .selectExpr(*columns, explode_if_invalid)
        .drop("_is_bad")
    )


def box_scores_and_failures(responses: DataFrame) -> DataFrame:
    """Parse each body once, returning one flat row per record and one row per invalid response.

    `part` is 'box_scores' or 'bad_responses'. Partition the output by it to store both in a single
    write. Supports streaming DataFrames.
    """
    parsed = derive(
        parse_responses(responses, STAT_RECORD_SCHEMA),
        {"body": "IF(is_good, NULL, body)"},
    )
    partition_expr = "IF(is_good, 'box_scores', 'bad_responses') AS part"
    exploded = parsed.selectExpr(
        *RESPONSE_SCHEMA,
        partition_expr,
        "posexplode(coalesce(records, array(NULL))) AS (pos, record)",
    )
    return flatten(exploded.select(*RESPONSE_SCHEMA, "part", "pos", "record.*"))


def read_partition(
    spark: SparkSession, folder: str, partition: Literal["box_scores", "bad_responses"]
) -> DataFrame:
    """Read one partition of stored `box_scores_and_failures` output, selecting only its own columns."""
    schema = {
        **_PARTITION_SCHEMAS["box_scores"],
        **_PARTITION_SCHEMAS["bad_responses"],
        "part": "string",
    }
    return (
        spark.read.schema(to_ddl(schema))
        .parquet(folder)
        .filter(f"part = '{partition}'")
        .select(*_PARTITION_SCHEMAS[partition])
    )


@dataclass(frozen=True)
class ParsedPages:
    """Parsed responses, for jobs that make multiple passes over them."""

    rows: DataFrame

    def responses(self) -> DataFrame:
        """Return one row per response, with `is_good` and `total_pages`."""
        return self.rows.filter("pos IS NULL OR pos = 0").drop("pos", "record")

    def records(self, keep: Sequence[str] = ()) -> DataFrame:
        """Return one row per record, matching the output of `read_records`."""
        return self.rows.filter("pos IS NOT NULL").select(*keep, "pos", "record.*")


def parse_and_quarantine(
    responses: DataFrame, record_schema: Schema, output_dir: str
) -> ParsedPages:
    """Parse each body once and quarantine invalid responses in the `bad_responses` table."""
    parsed = derive(
        parse_responses(responses, record_schema), {"body": "IF(is_good, NULL, body)"}
    )
    exploded = materialize(
        parsed.selectExpr(
            "* EXCEPT (records)", "posexplode_outer(records) AS (pos, record)"
        )
    )
    write_table(
        exploded.filter("NOT is_good").select(*RESPONSE_SCHEMA),
        f"{output_dir}/bad_responses",
    )
    return ParsedPages(exploded)
