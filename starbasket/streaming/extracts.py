"""Incrementally append to a state's review extract as reviews arrive."""

from pyspark.sql import DataFrame, SparkSession

from starbasket.operators.listings import reviews_by_state
from starbasket.plans.defaults import DEFAULT_STATE
from starbasket.plans.outputs import open_store
from starbasket.sources.extracts import EXTRACT, read_extract, write_csv_file
from starbasket.sources.tables import SCHEMAS, literal_table, read_table
from starbasket.streaming.batches import publish_batches, stream_table


def stream_state_extract(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Append the user and business IDs of each new review in ``state`` to the CSV folder ``extract``.

    Each batch is committed by one rename to a file named after its batch ID. A replayed batch overwrites its
    own file, so readers see no duplicates. Each batch is joined independently, salting its own skewed keys.
    """
    businesses_df = read_table(spark, data_dir, "businesses")
    store = open_store(spark, output_dir)
    folder = f"{store.root}/{EXTRACT}"

    def process_batch(batch_df: DataFrame) -> None:
        write_csv_file(
            reviews_by_state(batch_df, businesses_df, state),
            f"{folder}/part-{store.facts['batch']:07d}.csv",
        )

    publish_batches(
        stream_table(spark, data_dir, "reviews").select("user_id", "business_id"),
        store,
        process_batch,
    )
    return (
        read_extract(spark, folder)
        if store.version
        else literal_table(spark, [], SCHEMAS["interactions"])
    )
