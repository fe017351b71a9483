"""Read and write job reports as single JSON documents with arbitrarily large lists.

Large lists are never collected to the driver. Tasks sort and serialize them, including delimiters, into part
files that form the document in file name order. The parts are then concatenated into one file (see ``joining``).
"""

import json
from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starbasket.limits import REPORT_PART_BYTES
from starbasket.sources.files import Location
from starbasket.sources.joining import concat_part_files
from starbasket.sources.lines import read_lines
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import literal_struct_array, literal_table

# Sort key for the document's lines. Nulls sort first, which puts brackets before their elements.
_SORT_KEY_SCHEMA = "list int, group int, position array<string>"


@dataclass(frozen=True)
class JsonList:
    """A JSON list with one element per row. ``rows`` is scanned several times, so it should be materialized.

    ``element`` is the row's JSON text and ``position`` is a string array used as a unique sort key.
    If an integer ``group`` column is given, the list contains one nested list per group.
    """

    rows: DataFrame
    element: Column
    position: Column
    group: Column | None = None


def write_report(spark: SparkSession, path: str, fields: Mapping[str, Any]) -> None:
    """Write a JSON object of plain values and ``JsonList``s to a single file, overwriting any existing report."""
    report = Location(spark, path)
    fragments, json_lists = _split_at_lists(fields)
    if not json_lists:
        report.write_text(fragments[0] + "\n")
        return
    with report.draft_beside() as staging_dir:
        _build_document_lines(fragments, json_lists).write.text(staging_dir.path)
        report.take_over(concat_part_files(staging_dir))


def read_grouped_sets(spark: SparkSession, path: str, field: str) -> DataFrame:
    """Read one ``items`` row per itemset from a report's last large list, whose groups are lists of string lists.

    Reports written by this library have one itemset per line and are read in parallel. The same JSON in any
    other layout is parsed as a single document.
    """
    lines = materialize(read_lines(spark, path).select("line", "arrival"))
    opening_line = lines.filter(
        F.col("line").isin(
            *(f"{prefix}{json.dumps(field)}: [" for prefix in ("{", "], "))
        )
    )
    if not opening_line.count():
        reader = spark.read.schema(f"`{field}` array<array<array<string>>>")
        groups = F.ifnull(
            f"`{field}`", F.raise_error(F.lit(f"{path} has no list {field}"))
        )
        return reader.json(path, multiLine=True, mode="FAILFAST").select(
            F.explode(F.flatten(groups)).alias("items")
        )
    itemset_lines = lines.filter(
        F.col("line").rlike(r'^,?\["')
        & (F.col("arrival") > opening_line.select("arrival").scalar())
    )
    return itemset_lines.selectExpr(
        "from_json(trim(LEADING ',' FROM line), 'array<string>') AS items"
    )


def _split_at_lists(fields: Mapping[str, Any]) -> tuple[list[str], list[JsonList]]:
    """Split the fields into static JSON fragments and the ``JsonList``s that go between them."""
    fragments, json_lists = ["{"], []
    for index, (name, value) in enumerate(fields.items()):
        fragments[-1] += f"{', ' if index else ''}{json.dumps(name)}: "
        if isinstance(value, JsonList):
            fragments[-1] += "["
            fragments.append("]")
            json_lists.append(value)
        else:
            fragments[-1] += json.dumps(value)
    fragments[-1] += "}"
    return fragments, json_lists


def _build_document_lines(
    fragments: list[str], json_lists: list[JsonList]
) -> DataFrame:
    """Return the document's lines in output order."""
    elements = reduce(
        DataFrame.union, map(_build_element_lines, range(len(json_lists)), json_lists)
    )
    # Collect one row per nested list to place its brackets and commas. An element is about as long as its
    # position array, so partition sizes can be estimated without serializing the elements.
    n_bytes = F.expr(
        "sum(octet_length(array_join(position, '')) + 4 * size(position)) AS n_bytes"
    )
    group_stats = (
        elements.groupBy("list", "group")
        .agg(F.min("position").alias("first"), n_bytes)
        .collect()
    )
    sort_cols = ["list", "group", "position"]
    is_first = F.array_contains(
        literal_struct_array([row[:3] for row in group_stats], _SORT_KEY_SCHEMA),
        F.struct(*sort_cols),
    )
    delimited_elements = elements.withColumn(
        "text", F.concat(F.when(is_first, "").otherwise(","), "text")
    )
    structural_lines = literal_table(
        elements.sparkSession,
        _build_structural_lines(fragments, json_lists, group_stats),
        f"{_SORT_KEY_SCHEMA}, text string",
    )

    n_partitions = 1 + sum(row.n_bytes for row in group_stats) // REPORT_PART_BYTES.of(
        elements.sparkSession
    )
    lines = delimited_elements.union(structural_lines).repartitionByRange(
        n_partitions, *sort_cols
    )
    return lines.sortWithinPartitions(*sort_cols).select("text")


def _build_structural_lines(
    fragments: list[str], json_lists: list[JsonList], group_stats: list[Row]
) -> list[tuple]:
    """Return the sort key and text of each non-element line: static fragments and nested list brackets."""
    lines = [(index, None, None, text) for index, text in enumerate(fragments)]
    for index, source in enumerate(json_lists):
        groups = sorted(row.group for row in group_stats if row.list == index)
        if groups and source.group is not None:
            lines += [
                (index, group, None, "],[" if group > groups[0] else "[")
                for group in groups
            ]
            lines.append((index, groups[-1] + 1, None, "]"))
    return lines


def _build_element_lines(index: int, source: JsonList) -> DataFrame:
    return source.rows.select(
        F.lit(index).alias("list"),
        (F.lit(0) if source.group is None else source.group).alias("group"),
        source.position.alias("position"),
        source.element.alias("text"),
    )
