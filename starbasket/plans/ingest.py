"""Ingest raw files into typed tables and quarantine invalid lines.

A file stream tracks which files have been processed, and each batch commits its valid and quarantined
rows atomically. A load can therefore be stopped and restarted at any time, or rerun when new files
arrive: every file is loaded exactly once.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.plans.outputs import resolve_output_folder
from starbasket.sources.records import (
    BUSINESS_FIELDS,
    REVIEW_FIELDS,
    parse_json_lines,
    parse_pair_lines,
)
from starbasket.sources.store import Store
from starbasket.sources.tables import table_path
from starbasket.streaming.batches import publish_batches, stream_lines


class BadLineError(ValueError):
    """Raised in strict mode for a line that would otherwise be quarantined."""


@dataclass(frozen=True)
class Feed:
    """Configuration of an input feed. ``validate`` adds ``status`` and the parsed ``columns`` to the raw lines.

    Lines with a status in ``harmless`` contain no data and are not errors; they go to the ``dropped`` table.
    """

    table: str
    columns: Sequence[str]
    validate: Callable[[DataFrame], DataFrame]
    harmless: Sequence[str] = ()


def _make_json_feed(
    table: str, fields: Mapping[str, str], required: Sequence[str]
) -> Feed:
    missing_required_sql = " OR ".join(f"{name} IS NULL" for name in required)
    status_sql = f"""
        CASE WHEN trim(line) = '' THEN 'blank'
             WHEN NOT is_record THEN 'malformed'
             WHEN {missing_required_sql} THEN 'incomplete'
             ELSE 'ok' END
    """

    def validate(lines: DataFrame) -> DataFrame:
        return parse_json_lines(lines, fields).withColumn("status", F.expr(status_sql))

    return Feed(table, list(fields), validate)


REVIEWS = _make_json_feed(
    "reviews", REVIEW_FIELDS, ["user_id", "business_id", "stars", "date", "text"]
)
BUSINESSES = _make_json_feed("businesses", BUSINESS_FIELDS, ["business_id"])
INTERACTIONS = Feed(
    "interactions", ["user_id", "business_id"], parse_pair_lines, ["blank", "header"]
)
FEEDS = {feed.table: feed for feed in (REVIEWS, BUSINESSES, INTERACTIONS)}


def run_ingest(
    spark: SparkSession,
    table: str,
    input_path: str,
    output_path: str,
    strict: bool = False,
) -> DataFrame:
    """Incrementally load new input files into the reviews, businesses or interactions table.

    Returns every line loaded so far with its ``status``. Strict mode processes all new files as one
    batch and raises ``BadLineError`` on an invalid line without committing any of them.
    """
    if table not in FEEDS:
        raise ValueError(f"table must be one of {sorted(FEEDS)}, got {table!r}")
    feed = FEEDS[table]
    store = Store(spark, output_path)
    lines = feed.validate(stream_lines(spark, input_path, one_batch=strict)).selectExpr(
        "line_id",
        "status",
        *feed.columns,
        "file_name",
        "if(status = 'ok', NULL, line) AS line",
    )
    publish_batches(lines, store, partial(_route_lines, feed, store, strict))

    valid_lines = store.read(feed.table, if_absent=lines.schema).withColumn(
        "status", F.lit("ok")
    )
    outputs = [
        valid_lines,
        *(store.read(name) for name in ("quarantine", "dropped") if name in store),
    ]
    return reduce(
        DataFrame.union,
        (df.select("line_id", "status", *feed.columns) for df in outputs),
    )


def _route_lines(feed: Feed, store: Store, strict: bool, lines: DataFrame) -> None:
    lines.persist()
    try:
        invalid_lines = lines.filter(~F.col("status").isin("ok", *feed.harmless))
        if strict and (first_invalid := invalid_lines.first()):
            raise BadLineError(
                f"{first_invalid.status} line in {first_invalid.file_name}: {first_invalid.line!r}"
            )
        store.append(
            feed.table,
            lines.filter("status = 'ok'").select(*feed.columns, "file_name", "line_id"),
        )
        store.append("quarantine", invalid_lines)
        if feed.harmless:
            store.append("dropped", lines.filter(F.col("status").isin(*feed.harmless)))
    finally:
        lines.unpersist()


def review_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw reviews, requiring ``user_id``, ``business_id``, ``stars``, ``date`` and ``text``."""
    input_path = table_path(data_dir, "review_lines")
    return run_ingest(
        spark, REVIEWS.table, input_path, resolve_output_folder(spark, output_dir)
    )


def business_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw businesses, requiring only ``business_id``."""
    input_path = table_path(data_dir, "business_lines")
    return run_ingest(
        spark, BUSINESSES.table, input_path, resolve_output_folder(spark, output_dir)
    )


def interaction_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw user-business pairs, dropping header rows at any position."""
    input_path = table_path(data_dir, "interaction_lines")
    return run_ingest(
        spark, INTERACTIONS.table, input_path, resolve_output_folder(spark, output_dir)
    )
