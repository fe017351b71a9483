"""Per-state CSV extracts of user-business pairs, used as input to the itemset reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.operators.listings import reviews_by_state
from starbasket.plans.defaults import (
    BASKET_SIZE_THRESHOLD,
    QUALIFIED_SUPPORT,
    DEFAULT_STATE,
)
from starbasket.plans.itemset_reports import CANDIDATES_DIR, run_qualified_itemsets
from starbasket.plans.outputs import (
    JobResult,
    resolve_output_folder,
    resolve_report_path,
)
from starbasket.sources.extracts import (
    EXTRACT,
    open_extract,
    read_extract,
    write_extract,
    write_state_extracts,
)
from starbasket.sources.records import business_fields, read_records, review_fields
from starbasket.sources.scratch import materialize
from starbasket.sources.tables import (
    literal_table,
    read_table,
    table_path,
    get_table_versions,
)


def run_state_extract(
    spark: SparkSession,
    review_path: str,
    business_path: str,
    output_path: str,
    state: str = DEFAULT_STATE,
) -> JobResult:
    """Write a CSV with the user-business pair of every raw review of a business in one state.

    An output path ending in ``.csv`` is written as a single file. Any other path is a directory containing that file.
    """
    reviews, bad_reviews = read_records(
        spark, review_path, review_fields("user_id", "business_id")
    )
    businesses, bad_businesses = read_records(
        spark, business_path, business_fields("business_id", "state")
    )
    write_extract(reviews_by_state(reviews, businesses, state), output_path)
    return JobResult(read_extract(spark, output_path), bad_reviews + bad_businesses)


def state_extract_csv(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
) -> DataFrame:
    """Extract one state from the raw reviews and return the rows read back from the CSV."""
    input_paths = table_path(data_dir, "review_lines"), table_path(
        data_dir, "business_lines"
    )
    return run_state_extract(
        spark, *input_paths, resolve_output_folder(spark, output_dir), state
    ).rows


def state_extract_to_itemsets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str = DEFAULT_STATE,
    k: int = BASKET_SIZE_THRESHOLD,
    support: int = QUALIFIED_SUPPORT,
) -> DataFrame:
    """Extract one state from the reviews table, then mine the CSV and write an itemset report.

    Writes ``extract`` and ``report.json`` to the output directory. A restart reuses a complete extract
    if the state and the input table versions are unchanged.
    """
    root = resolve_output_folder(spark, output_dir)
    extract_path = f"{root}/{EXTRACT}"
    expected_metadata = {
        "source": get_table_versions(spark, data_dir, "reviews", "businesses"),
        "state": state,
    }
    if open_extract(spark, extract_path).facts != expected_metadata:
        write_extract(
            _read_state_pairs(spark, data_dir, state), extract_path, **expected_metadata
        )
    report_path = resolve_report_path(spark, root)
    return run_qualified_itemsets(
        spark,
        extract_path,
        report_path,
        k,
        support,
        work_path=f"{root}/{CANDIDATES_DIR}",
    )


def all_state_extracts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state: str | None = None,
    k: int = BASKET_SIZE_THRESHOLD,
) -> DataFrame:
    """Write one ``state=CODE`` CSV partition per state in a single pass, and return a manifest of all partitions.

    If ``state`` is given, only that partition is overwritten. Manifest counts are computed from the written files.
    """
    root = resolve_output_folder(spark, output_dir)
    partition_dir = ""
    if state is not None:
        (encoded_state,) = (
            literal_table(spark, [[state]], "state string")
            .select(_encode_state_folder("state"))
            .first()
        )
        partition_dir = f"state={encoded_state}/"
    pairs = _read_state_pairs(spark, data_dir, state).withColumn(
        "state", _encode_state_folder("state")
    )
    write_state_extracts(pairs, root, partition_dir)
    manifest = _compute_extract_stats(
        read_extract(spark, root, partitioned_by="state"), k
    )
    return materialize(manifest.withColumn("state", _decode_state_folder("state")))


def _read_state_pairs(
    spark: SparkSession, data_dir: str, state: str | None
) -> DataFrame:
    reviews, businesses = (
        read_table(spark, data_dir, name) for name in ("reviews", "businesses")
    )
    return reviews_by_state(reviews, businesses, state)


def _encode_state_folder(state: str) -> Column:
    """Hex-encode state codes that are not all uppercase letters, so the "nv" and "NV" directories never collide."""
    return F.expr(
        rf"if({state} RLIKE r'\A[A-Z]+\z', {state}, concat('hex-', hex({state})))"
    )


def _decode_state_folder(name: str) -> Column:
    return F.expr(
        f"if(startswith({name}, 'hex-'), string(unhex(substring({name}, 5))), {name})"
    )


def _compute_extract_stats(pairs: DataFrame, k: int) -> DataFrame:
    counts_by_id = (
        pairs.groupBy("state", "user_id", "business_id")
        .agg(F.count("*").alias("n_rows"))
        .selectExpr(
            "state",
            "n_rows",
            "stack(2, true, user_id, false, business_id) AS (is_user, id)",
        )
        .groupBy("state", "is_user", "id")
        .agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_partners"))
    )
    return counts_by_id.groupBy("state").agg(
        F.expr("sum(if(is_user, n_rows, 0))").alias("n_rows"),
        F.expr("count_if(is_user)").alias("n_users"),
        F.expr("count_if(NOT is_user)").alias("n_businesses"),
        F.expr(f"count_if(is_user AND n_partners > {k})").alias("n_qualified"),
    )
