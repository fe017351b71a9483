"""A content-addressed archive of WARC records.

The ``payloads`` table stores deduplicated payloads keyed by SHA-256 digest. The ``heads`` table stores each
record's exact header bytes and payload digest. Joining them reconstructs the records byte for byte.
Digests are verified on both write and read: writes compare payloads that share a digest, and reads rehash
every payload.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.llm.warc import assemble_record, split_records
from starbasket.operators.skew import lookup_join
from starbasket.sources.scratch import materialize_with_metrics
from starbasket.sources.store import Store


class DigestCollisionError(ValueError):
    """Raised when different payloads have the same digest."""


def _digest() -> Column:
    return F.unhex(F.sha2("payload", 256))


def add_to_archive(records: DataFrame, folder: str) -> None:
    """Atomically append records to a new or existing archive.

    Loads are identified by a hash of their records, so reruns are idempotent. Duplicate records within a load are
    preserved, nulls are skipped, and empty input creates an empty archive. Payloads are deduplicated map-side, so
    even one shared by a third of all records is shuffled only once per task.
    """
    store = Store(records.sparkSession, folder)
    parts = split_records(records.filter(F.isnotnull("record"))).withColumn(
        "digest", _digest()
    )
    # Summing the hashes makes the load ID sensitive to duplicate counts but independent of record order.
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), "head", "digest").cast("decimal(20)"))
        for seed in (0, 1)
    )
    heads, metrics = materialize_with_metrics(
        parts.select("head", "digest"), load=F.md5(F.concat_ws(" ", *hash_sums))
    )
    load_ids = store.facts.get("loads", [])
    if metrics["load"] in load_ids:
        return
    payloads = parts.select("digest", "payload").distinct()
    if "payloads" in store:
        payloads = payloads.join(
            store.read("payloads"), ["digest", "payload"], "left_anti"
        )
    with store.publishing(loads=[*load_ids, metrics["load"]]):
        store.append("heads", heads)
        store.append("payloads", payloads)
        # Payloads were deduplicated by content, so a duplicate digest indicates a hash collision.
        collision = (
            store.read("payloads").groupBy("digest").count().filter("count > 1").first()
        )
        if collision:
            raise DigestCollisionError(
                f"different payloads have the digest {collision.digest.hex()}"
            )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return the archived records in arbitrary order. Reading fails if a payload is missing or corrupted."""
    store = Store(spark, folder)
    payloads = store.read("payloads").withColumn("intact", _digest() == F.col("digest"))
    integrity_error = F.raise_error(
        F.concat(F.lit("missing or damaged payload "), F.lower(F.hex("digest")))
    )
    record = F.when(
        F.col("intact"), assemble_record(F.col("head"), F.col("payload"))
    ).otherwise(integrity_error)
    return lookup_join(store.read("heads"), payloads, ["digest"], "left").select(
        record.alias("record")
    )
