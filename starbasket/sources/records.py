"""Parse raw lines into typed records. Malformed lines are flagged instead of failing the job or being silently dropped."""

import logging
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.sources.lines import read_lines
from starbasket.sources.scratch import materialize_with_metrics

log = logging.getLogger(__name__)

# The declared fields of the JSON inputs and their Spark types.
REVIEW_FIELDS = {
    "review_id": "string",
    "user_id": "string",
    "business_id": "string",
    "stars": "double",
    "date": "string",
    "text": "string",
}
BUSINESS_FIELDS = {"business_id": "string", "categories": "string", "state": "string"}

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "broken",
}
# Randomized per run so that these names cannot collide with keys in the input.
_FOUND, _END = (f"{name}_{uuid.uuid4().hex}" for name in ("found", "end"))


def review_fields(*names: str) -> dict[str, str]:
    return {name: REVIEW_FIELDS[name] for name in names}


def business_fields(*names: str) -> dict[str, str]:
    return {name: BUSINESS_FIELDS[name] for name in names}


def _evaluate_once(column: Column) -> Column:
    """Wrap an expensive expression in a generator so that it is not inlined into every downstream filter."""
    return F.explode(F.array(column))


def _parse_line_sql(field_types: Mapping[str, str]) -> str:
    """Build SQL that parses fields from ``line``, yielding null unless it is one JSON object and all fields parse.

    Spark ignores anything after the first JSON value, so the line is wrapped in an array that ends with a
    sentinel. The sentinel is the second of two elements only if the line contains exactly one value.
    """
    fields_ddl = "".join(
        f"`{name}`: {data_type}, " for name, data_type in field_types.items()
    )
    schema = f"{_FOUND} array<struct<{fields_ddl}{_END}: boolean>>, broken string"
    options = ", ".join(
        f"'{name}', '{value}'" for name, value in _STRICT_JSON_OPTIONS.items()
    )
    parse_sql = f"""from_json('{{"{_FOUND}":[' || line || ',{{"{_END}":true}}]}}', '{schema}', map({options}))"""
    is_single_value = f"parsed.broken IS NULL AND size(parsed.{_FOUND}) = 2 AND get(parsed.{_FOUND}, 1).{_END}"
    return f"transform(array({parse_sql}), parsed -> if({is_single_value}, parsed.{_FOUND}[0], NULL))[0]"


def with_raw_record(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add a ``record`` struct of the declared fields as variants, null unless the line is one JSON object.

    Variants preserve each value's JSON type, whereas a typed schema would coerce 5 to "5". They cannot represent
    an object with duplicate keys, so a valid line that fails variant parsing is reparsed field by field, and
    any such value becomes an empty object.
    """
    per_field_sql = "".join(
        f"'{name}', transform(array({_parse_line_sql({name: 'variant'})}), "
        f"own -> if(own IS NULL, parse_json('{{}}'), own.`{name}`))[0], "
        for name in fields
    )
    fallback_sql = f"if({_parse_line_sql({})} IS NULL, NULL, named_struct({per_field_sql}'{_END}', true))"
    record_sql = (
        f"coalesce({_parse_line_sql(dict.fromkeys(fields, 'variant'))}, {fallback_sql})"
    )
    return lines.withColumn("record", _evaluate_once(F.expr(record_sql)))


def typed_field(name: str, data_type: str) -> Column:
    """Cast a field of ``record`` to ``data_type``, yielding null if it is missing, null or of another JSON type."""
    field_sql = f"record.`{name}`"
    if data_type == "string":
        # Any JSON value can be cast to string, but only a JSON string can be cast to binary.
        return F.expr(f"CAST(try_cast({field_sql} AS binary) AS string)")
    is_string_or_boolean = f"schema_of_variant({field_sql}) IN ('STRING', 'BOOLEAN')"
    return F.expr(
        f"if({is_string_or_boolean}, NULL, try_cast({field_sql} AS {data_type}))"
    )


def parse_json_lines(lines: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Add ``is_record`` and one typed column per declared field."""
    typed_columns = {
        name: typed_field(name, data_type) for name, data_type in fields.items()
    }
    return (
        with_raw_record(lines, fields)
        .withColumns({"is_record": F.isnotnull("record"), **typed_columns})
        .drop("record")
    )


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Add ``status``, ``user_id`` and ``business_id`` to CSV lines of the form ``user,business``.

    IDs are kept verbatim, including spaces, quotes and leading zeros. Inputs are often concatenated
    files, so a header is recognized on any line.
    """
    status_sql = """
        CASE WHEN trim(line) = '' THEN 'blank'
             WHEN _cells[0] = 'user_id' THEN 'header'
             WHEN size(_cells) = 2 AND NOT array_contains(_cells, '') THEN 'ok'
             ELSE 'malformed' END
    """
    return (
        lines.withColumn("_cells", _evaluate_once(F.split("line", ",")))
        .withColumn("status", F.expr(status_sql))
        .selectExpr(
            "* EXCEPT (_cells)",
            "if(status = 'ok', _cells[0], NULL) AS user_id",
            "if(status = 'ok', _cells[1], NULL) AS business_id",
        )
    )


def read_pairs(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user_id`` and ``business_id`` from every valid line of a CSV input."""
    parsed_df = parse_pair_lines(read_lines(spark, path, costly_to_parse=False))
    return parsed_df.filter("status = 'ok'").select("user_id", "business_id")


def materialize_valid_records(
    parsed_df: DataFrame, path: str, n_lines: str = "1"
) -> tuple[DataFrame, int]:
    """Materialize the parsed rows and return the valid records and the number of skipped lines.

    For aggregated input, ``n_lines`` names the column holding the number of source lines per row.
    """
    materialized_df, metrics = materialize_with_metrics(
        parsed_df, skipped=F.expr(f"sum(if(is_record, 0, {n_lines}))")
    )
    n_skipped = metrics["skipped"] or 0
    if n_skipped:
        log.warning(
            "skipped %d lines of %s that are not one JSON object", n_skipped, path
        )
    return materialized_df.filter("is_record").drop("is_record"), n_skipped


def read_records(
    spark: SparkSession, path: str, fields: Mapping[str, str]
) -> tuple[DataFrame, int]:
    """Parse a JSON Lines input once and return the declared fields and the number of skipped lines."""
    parsed_df = parse_json_lines(read_lines(spark, path), fields)
    return materialize_valid_records(parsed_df.select("is_record", *fields), path)
