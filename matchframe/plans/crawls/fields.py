"""Schema inference for raw feed responses."""

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.operators.columns import union_sources
from matchframe.operators.grouping import aggregate
from matchframe.sources.pages import read_all_responses, parse_responses, sanitize_json
from matchframe.sources.tables import materialize

_IS_OBJECT = "startswith(type, 'OBJECT')"
_JSON_TYPE_EXPR = """
    CASE WHEN type IN ('STRING', 'BOOLEAN') THEN IF(type = 'STRING', 'string', 'boolean')
         WHEN startswith(type, 'ARRAY') THEN 'list' ELSE 'number' END"""


def infer_page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records containing each field, per feed, to detect schema drift.

    No schema is assumed. Nested objects are flattened at any depth into a dotted `path`, and `kind`
    is the field's JSON type. Records are counted by inferred schema in a single pass, and only one
    sample record per schema is flattened, level by level.
    """
    with settings.overridden(spark, "spark.sql.variant.allowDuplicateKeys", "true"):
        levels = [
            _explode_objects(
                _summarize_record_schemas(read_all_responses(spark, data_dir))
            )
        ]
    while not levels[-1].filter(_IS_OBJECT).isEmpty():
        levels.append(_explode_objects(levels[-1].filter(_IS_OBJECT).drop("type")))
    leaf_values_df = union_sources(levels).filter(
        f"NOT {_IS_OBJECT} AND type <> 'VOID'"
    )
    fields_df = leaf_values_df.selectExpr(
        "feed", "shape", "records", "path", f"{_JSON_TYPE_EXPR} AS kind"
    ).distinct()
    return aggregate(fields_df, ["feed", "path", "kind"], {"records": "sum(records)"})


def _summarize_record_schemas(responses_df: DataFrame) -> DataFrame:
    """Return the record count (`records`) and a sample record (`value`) per feed and schema hash (`shape`)."""
    records_expr = f"try_variant_get(try_parse_json(IF(is_good, {sanitize_json('body')}, NULL)), '$.data', 'array<variant>')"
    records_df = parse_responses(responses_df).selectExpr(
        "feed", f"explode({records_expr}) AS value"
    )
    hashed_df = records_df.selectExpr(
        "*", "xxhash64(schema_of_variant(value)) AS shape", "string(NULL) AS path"
    )
    return aggregate(
        hashed_df,
        ["feed", "shape", "path"],
        {"records": "count(*)", "value": "any_value(value)"},
    )


def _explode_objects(objects_df: DataFrame) -> DataFrame:
    """Explode each object in `value` into one row per field, with the field's `path`, `value` and `type`."""
    fields_df = objects_df.selectExpr(
        "* EXCEPT (value)",
        "explode(try_cast(value AS map<string, variant>)) AS (key, value)",
    )
    path_expr = "concat_ws('.', path, key) AS path"
    return materialize(
        fields_df.selectExpr(
            "* EXCEPT (path, key)", path_expr, "schema_of_variant(value) AS type"
        )
    )
