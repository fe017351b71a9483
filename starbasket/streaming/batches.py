"""Read files as they arrive and commit each micro-batch exactly once.

A streaming job processes the available files and returns, so it can run on a schedule. With ``POLL_SECONDS``
set, it keeps running instead. Its offsets and state are stored in ``_checkpoint`` inside its output folder,
next to the corresponding tables.
"""

import posixpath
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from starbasket.limits import FILES_PER_BATCH, POLL_SECONDS
from starbasket.sources.files import Location
from starbasket.sources.lines import is_landing_table
from starbasket.sources.scratch import short_lived_scratch
from starbasket.sources.store import Store
from starbasket.sources.tables import (
    LINE_SCHEMA,
    SCHEMAS,
    repartition_if_few_row_groups,
    table_path,
)


def _read_file_stream(
    spark: SparkSession,
    path: str,
    file_format: str,
    schema: str,
    one_batch: bool = False,
) -> DataFrame:
    if Location(spark, path).is_file():
        # The file source accepts only folders and glob patterns, so match a single file with a glob.
        folder, name = posixpath.split(path)
        path = posixpath.join(folder, f"{{{name}}}")
    # By default, Spark ignores files whose modification time is over a week older than the newest file's.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if not one_batch:
        reader = reader.option("maxFilesPerTrigger", FILES_PER_BATCH.of(spark))
    return reader.load(path, file_format, schema)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored table as a file stream."""
    return _read_file_stream(
        spark, table_path(data_dir, name), "parquet", SCHEMAS[name]
    )


def stream_lines(spark: SparkSession, path: str, one_batch: bool = False) -> DataFrame:
    """Stream ``file_name`` and ``line`` from a raw input. ``line_id`` is null unless it is a landing table."""
    if is_landing_table(path):
        return repartition_if_few_row_groups(
            _read_file_stream(spark, path, "parquet", LINE_SCHEMA, one_batch), path
        )
    return _read_file_stream(spark, path, "text", "line string", one_batch).selectExpr(
        "CAST(NULL AS bigint) AS line_id", "_metadata.file_path AS file_name", "line"
    )


def run_stream(spark: SparkSession, writer: DataStreamWriter, output_dir: str) -> None:
    """Run the streaming query until it terminates, resuming from the checkpoint in the output folder."""
    poll_seconds = POLL_SECONDS.of(spark)
    trigger = (
        {"processingTime": f"{poll_seconds} seconds"}
        if poll_seconds
        else {"availableNow": True}
    )
    query = (
        writer.option("checkpointLocation", f"{output_dir}/_checkpoint")
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def publish_batches(
    stream_df: DataFrame,
    store: Store,
    process_batch: Callable[[DataFrame], object],
    output_mode: str = "append",
) -> None:
    """Call ``process_batch`` on each micro-batch and commit its writes to the store with the batch ID.

    Spark replays the last batch after an interruption. If that ID is already committed, the batch goes to a
    no-op sink to rebuild the streaming state. Exceptions from ``process_batch`` are re-raised unwrapped.
    """
    errors = []

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.facts.get("batch", -1)
        if batch_id == last_committed_id:
            batch_df.write.format("noop").mode("append").save()
        elif batch_id == last_committed_id + 1:
            with short_lived_scratch(store.spark), store.publishing(batch=batch_id):
                process_batch(batch_df)
        else:
            raise RuntimeError(
                f"{store.root} is at batch {last_committed_id}, but its checkpoint at {batch_id}"
            )

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            commit_batch(batch_df, batch_id)
        except Exception as error:
            errors.append(error)
            raise

    try:
        run_stream(
            store.spark,
            stream_df.writeStream.outputMode(output_mode).foreachBatch(on_batch),
            store.root,
        )
    except StreamingQueryException:
        if errors:
            raise errors[0] from None
        raise
