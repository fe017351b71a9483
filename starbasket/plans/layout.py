"""Key skew profiling and balanced partitioning for reviews."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starbasket.operators.partitions import assign_balanced_partitions
from starbasket.operators.skew import lookup_join
from starbasket.plans.defaults import N_PARTITIONS
from starbasket.plans.outputs import open_store
from starbasket.sources.tables import read_table


def review_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users and businesses into power-of-two buckets by review count, and report each bucket's top key."""
    histogram = (
        read_table(spark, data_dir, "reviews")
        .unpivot([], ["user_id", "business_id"], "key_column", "key")
        .groupBy("key_column", "key")
        .agg(F.count("*").alias("n"))
        .groupBy(
            "key_column",
            F.expr("shiftleft(1L, length(bin(n)) - 1)").alias("size_class"),
        )
        .agg(
            F.count("*").alias("n_keys"),
            F.sum("n").alias("n_reviews"),
            F.expr("min(struct(-n, key)).key").alias("top_key"),
            F.max("n").alias("top_reviews"),
        )
    )
    share = F.col("n_reviews") / F.sum("n_reviews").over(
        Window.partitionBy("key_column")
    )
    return histogram.select(
        "key_column",
        "size_class",
        "n_keys",
        "n_reviews",
        share.alias("share"),
        "top_key",
        "top_reviews",
    )


def balanced_business_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_partitions: int = N_PARTITIONS,
) -> DataFrame:
    """Write reviews into balanced partitions by business and return the partition assignments.

    Each partition is a ``partition_id=N`` directory of the ``reviews`` output. Multiple tasks write to each,
    so a hot business key never bottlenecks on one task. The ``loads`` table holds per-partition totals.
    """
    reviews = read_table(spark, data_dir, "reviews")
    review_counts = reviews.groupBy("business_id").agg(F.count("*").alias("n_reviews"))
    store = open_store(spark, output_dir)
    with store.publishing():
        assignments = assign_balanced_partitions(
            review_counts, "business_id", "n_reviews", n_partitions
        )
        assignments = store.replace("placement", assignments)
        # Null-safe join: arrays containing null compare equal, so reviews with a null business_id are assigned too.
        join_key = F.array("business_id").alias("key")
        assigned = lookup_join(
            reviews.select("*", join_key),
            assignments.select(join_key, "partition_id"),
            ["key"],
        )
        assigned.drop("key").write.partitionBy("partition_id").parquet(
            store.new_folder("reviews")
        )

        partition_totals = assignments.groupBy("partition_id").agg(
            F.count("*").alias("n_businesses"), F.sum("n_reviews").alias("n_reviews")
        )
        partitions = spark.range(n_partitions, numPartitions=1).selectExpr(
            "int(id) AS partition_id"
        )
        store.replace(
            "loads", partitions.join(partition_totals, "partition_id", "left").fillna(0)
        )
    return assignments
