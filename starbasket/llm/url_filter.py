"""Allow or block URLs using host and path lists that may contain hundreds of millions of rules.

A rule matches a URL if its host is the URL's host or a parent domain, and its path is a prefix of the URL's path.
Rules are stored in a sorted digest array. Matching first looks up the URL's candidate domains to find which
path lengths have rules, then looks up only those prefixes. Spark builds and hashes the lookup keys, and Python only
searches the array, one batch at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starbasket.llm.digest_array import DigestArray, write_digest_array
from starbasket.llm.rows import unused_column_name, with_struct_fields
from starbasket.sources.files import Location
from starbasket.sources.scratch import materialize_with_metrics
from starbasket.sources.store import Store

ALLOW, BLOCK = "allow", "block"
UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
# Size of a shard entry, excluding its name.
ENTRY_BYTES = 32
ENTRIES_SCHEMA = (
    "array<struct<name: string, blocks: boolean, path_lengths: array<int>>>"
)


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, UPPER_CASE, UPPER_CASE.lower())


def url_host(url_col: str) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return _lower_ascii(
        F.ifnull(F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, 1), F.lit(""))
    )


def url_path(url_col: str) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return F.ifnull(F.regexp_extract(url_col, HOST_AND_PATH_PATTERN, 2), F.lit(""))


@dataclass(frozen=True)
class RuleIndex:
    """Shard locations and metadata for a compiled rule list."""

    folder: str
    files: list[str]
    longest_host: int


def open_rule_index(spark: SparkSession, folder: str) -> RuleIndex:
    store = Store(spark, folder)
    shards_uri = Location(spark, store.folders("shards")[0]).uri()
    return RuleIndex(shards_uri, store.facts["files"], store.facts["longest_host"])


def build_rule_index(
    rules: DataFrame, folder: str, shard_bytes: int = 2**26
) -> RuleIndex:
    """Compile ``host``, ``path`` and ``verdict`` rows into an index in ``folder``, reusable across applications.

    A null or empty path matches the whole host, and a path's leading slash is optional. Rules with no host, or
    with a verdict other than allow or block, are ignored. If duplicate rules conflict, block takes precedence.
    """
    rules = rules.filter(
        F.col("verdict").isin(ALLOW, BLOCK) & (F.col("host") != "")
    ).select(
        _lower_ascii(F.col("host")).alias("host"),
        F.regexp_replace(F.ifnull("path", F.lit("")), "^(?=[^/])", "/").alias("path"),
        (F.col("verdict") == BLOCK).alias("blocks"),
    )
    raw_entries = rules.selectExpr("host || path AS name", "blocks").unionByName(
        rules.selectExpr("host AS name", "length(path) AS path_length"),
        allowMissingColumns=True,
    )
    entries, metrics = materialize_with_metrics(
        raw_entries.groupBy("name").agg(
            F.bool_or("blocks").alias("blocks"),
            F.collect_set("path_length").alias("path_lengths"),
        ),
        n_bytes=F.zeroifnull(F.sum(F.octet_length("name") + ENTRY_BYTES)),
        longest_host=F.zeroifnull(
            F.max(F.when(F.size("path_lengths") > 0, F.length("name")))
        ),
    )
    store = Store(rules.sparkSession, folder)
    with store.publishing(longest_host=metrics["longest_host"]):
        shards_uri = Location(rules.sparkSession, store.new_folder("shards")).uri()
        shards = write_digest_array(
            entries, shards_uri, n_shards=1 + metrics["n_bytes"] // shard_bytes
        )
        store.facts["files"] = [shard.file for shard in shards]
    return open_rule_index(rules.sparkSession, folder)


def with_url_verdicts(
    pages: DataFrame, index: RuleIndex, default: str = ALLOW
) -> DataFrame:
    """Add or replace ``host``, ``path``, ``rule`` and ``verdict`` based on each row's ``url``.

    The longest matching rule applies, with ties broken by the longer host. If no rule matches, as for a null
    URL or one without ``://``, ``rule`` is null and the verdict is ``default``. Duplicate rows are preserved,
    and empty input returns no rows.
    """
    entries_col = unused_column_name(pages, "entries")
    parsed = pages.withColumns({"host": url_host("url"), "path": url_path("url")})
    with_hosts = _with_index_entries(
        parsed,
        entries_col,
        _candidate_domains(F.col("host"), index.longest_host),
        index,
    )
    with_rules = _with_index_entries(
        with_hosts,
        entries_col,
        _candidate_prefixes(F.col(entries_col), F.col("path")),
        index,
    )
    return with_struct_fields(
        with_rules, _resolve_verdict(F.col(entries_col), default), ["rule", "verdict"]
    ).drop(entries_col)


def _with_index_entries(
    df: DataFrame, output_col: str, names: Column, index: RuleIndex
) -> DataFrame:
    """Look up each row's ``names`` in the index and store the matching entries in ``output_col``, preserving order."""
    if not index.files:
        return df.withColumn(output_col, F.array().cast(ENTRIES_SCHEMA))
    sc = df.sparkSession.sparkContext
    for file in set(index.files) - {added.rpartition("/")[2] for added in sc.listFiles}:
        sc.addFile(f"{index.folder}/{file}")

    @F.arrow_udf(ENTRIES_SCHEMA)
    def probe(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        digest_array = DigestArray([SparkFiles.get(file) for file in index.files])
        for name_lists, key_lists in batches:
            yield digest_array.find_in_lists(name_lists, key_lists)

    lookup_keys = F.transform(
        names, lambda name: F.struct(name.alias("name"), F.xxhash64(name).alias("key"))
    )
    # Spark cannot plan a Python UDF with these lambdas in its arguments. The explode prevents them from being inlined.
    df = df.withColumn(output_col, F.explode(F.array(lookup_keys)))
    return df.withColumn(
        output_col, probe(F.col(output_col)["name"], F.col(output_col)["key"])
    )


def _candidate_domains(host: Column, max_length: int) -> Column:
    """Return the host and its parent domains, longest first, excluding any too long to have a rule."""
    suffix = F.right(host, F.lit(max_length + 1))
    n_labels = F.sequence(F.size(F.split(suffix, r"\.")), F.lit(1))
    domains = F.transform(
        n_labels, lambda n: F.call_function("substring_index", suffix, F.lit("."), -n)
    )
    return F.filter(domains, lambda domain: F.length(domain) <= max_length)


def _candidate_prefixes(host_entries: Column, path: Column) -> Column:
    """Concatenate each matched domain with every prefix of ``path`` that has the length of one of its rule paths."""

    def build_prefixes(entry: Column) -> Column:
        lengths = F.filter(entry["path_lengths"], lambda n: n <= F.length(path))
        return F.transform(lengths, lambda n: F.concat(entry["name"], F.left(path, n)))

    return F.flatten(F.transform(host_entries, build_prefixes))


def _resolve_verdict(entries: Column, default: str) -> Column:
    """Return ``rule`` and ``verdict`` for the longest rule in ``entries``, breaking ties by earliest position."""

    def with_sort_keys(rule: Column, position: Column) -> Column:
        verdict = F.when(rule["blocks"], BLOCK).otherwise(ALLOW)
        return F.struct(
            F.length(rule["name"]),
            -position,
            rule["name"].alias("rule"),
            verdict.alias("verdict"),
        )

    best_match = F.array_max(
        F.transform(
            F.filter(entries, lambda entry: entry["blocks"].isNotNull()), with_sort_keys
        )
    )
    return F.struct(
        best_match["rule"].alias("rule"),
        F.ifnull(best_match["verdict"], F.lit(default)).alias("verdict"),
    )
