"""Versioned output tables with atomic commits.

A store is a folder of named tables. A job writes its data to new subfolders and then commits them
with a small versioned manifest that lists the current folders of every table. Readers use the
latest manifest, so an interrupted run leaves the previous tables intact, and a rerun replaces
them without deleting files that a reader may still have open.

A table may be *bucketed*: each of its folders is then partitioned by a hash of the bucket columns, and a lookup
reads only the buckets for its keys. The bucket count is a power of two that scales with the folder's row count, so
buckets stay small as the table grows, and a small write creates few files.
"""

import copy
import json
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starbasket.limits import BUCKET_ROWS
from starbasket.sources.files import Location
from starbasket.sources.scratch import materialize_if_needed, write_table

# Tiered compaction: this many appended or upserted folders in one tier are merged into one folder in the next.
# This keeps the folder count low as a table grows, while each row is rewritten only a few times.
FOLDERS_PER_MERGE = 16

MIN_BUCKETS = 16
MAX_BUCKETS = 2**16
_BUCKET = "key_bucket"


class Store:
    """The committed tables and metadata of an output folder. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._load()

    def _load(self) -> None:
        latest_path = Location(
            self.spark, f"{self.root}/_published/*.json"
        ).last_match()
        manifest = (
            json.loads(Location(self.spark, latest_path).read_text())
            if latest_path
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.facts: dict[str, Any] = manifest.get("facts", {})
        self._tables: dict[str, dict[str, Any]] = manifest.get("tables", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def has_facts(self, **facts: Any) -> bool:
        """Return whether the commit metadata matches ``facts``, meaning the stored tables can be reused."""
        return all(self.facts.get(name) == value for name, value in facts.items())

    def folders(self, name: str) -> list[str]:
        """Return a table's data folders, oldest first."""
        if name not in self:
            raise FileNotFoundError(
                f"no table {name!r} has been published in {self.root}"
            )
        return [f"{self.root}/{folder}" for folder in self._tables[name]["folders"]]

    def unused_folders(self) -> list[str]:
        """Return orphaned folders from old versions and interrupted runs, which can be deleted when no job is writing."""
        active_suffixes = tuple(
            f"/{folder}"
            for table in self._tables.values()
            for folder in table["folders"]
        )
        all_folders = Location(self.spark, f"{self.root}/*/{'[0-9]' * 10}-*").matches()
        return [
            folder for folder in all_folders if not folder.endswith(active_suffixes)
        ]

    def read(self, name: str, if_absent: StructType | str | None = None) -> DataFrame:
        """Read a Parquet table. If it is missing, return an empty DataFrame with the ``if_absent`` schema, if given.

        Underscore-prefixed columns are the writing job's internal metadata and are dropped.
        """
        if name not in self and if_absent is not None:
            return self.spark.createDataFrame([], if_absent).limit(0)
        return _drop_metadata_columns(self._scan(name, self.folders(name)))

    def n_rows(self, name: str) -> int:
        """Return the number of rows stored across a bucketed table's folders."""
        return sum(n_rows for n_rows, _ in self._layout(name))

    def _layout(self, name: str) -> list[list[int]]:
        """Return the row count and bucket count of each folder."""
        if len(self.folders(name)) != len(self._tables[name].get("layout", [])):
            raise ValueError(
                f"the table {name!r} in {self.root} is not bucketed; start from a new output folder"
            )
        return self._tables[name]["layout"]

    def read_buckets(
        self, name: str, keys_df: DataFrame, keep: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Read only the buckets that the keys in ``keys_df`` hash to, and apply the key filter ``keep``."""
        bucket_counts = [n_buckets for _, n_buckets in self._layout(name)]
        bucket_ids = (
            keys_df.select(
                _bucket_id(self._tables[name]["bucket_by"], max(bucket_counts))
            )
            .distinct()
            .collect()
        )
        paths = []
        for folder, n_buckets in zip(self.folders(name), bucket_counts, strict=True):
            bucket_pattern = ",".join(
                {str(bucket_id % n_buckets) for (bucket_id,) in bucket_ids}
            )
            paths += Location(
                self.spark, f"{folder}/{_BUCKET}={{{bucket_pattern}}}"
            ).matches()
        return _drop_metadata_columns(self._scan(name, paths, keep))

    def _scan(
        self,
        name: str,
        folders: Sequence[str],
        keep: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the given folders of a table, deduplicating an upserted table to the latest row per key."""
        table = self._tables[name]
        reader = self.spark.read.schema(StructType.fromJson(table["schema"]))
        df = keep(reader.parquet(*folders, recursiveFileLookup=True))
        if not table["keys"] or min(len(folders), len(table["folders"])) == 1:
            return df
        values = F.struct(
            *(column for column in df.columns if column not in table["keys"])
        )
        latest_df = df.groupBy(*table["keys"]).agg(
            F.max_by(values, F.zeroifnull("_version")).alias("newest")
        )
        return latest_df.select(*table["keys"], "newest.*").select(*df.columns)

    @contextmanager
    def publishing(self, **facts: Any) -> Iterator[None]:
        """Atomically commit the block's writes with ``facts`` as metadata, or roll back if the block fails."""
        self.version += 1
        self.facts.update(facts)
        try:
            yield
            manifest = {
                "version": self.version,
                "facts": self.facts,
                "tables": self._tables,
            }
            manifest_file = Location(
                self.spark, f"{self.root}/_published/{self.version:010d}.json"
            )
            manifest_file.write_text(json.dumps(manifest), replace=False)
        except BaseException:
            self._load()
            raise

    def withdraw_tables(self) -> None:
        """Remove all existing tables from the manifest."""
        self._tables = {}

    def withdraw(self, name: str) -> None:
        """Remove a table from the manifest so that the next write to that name recreates it."""
        self._tables.pop(name, None)

    def keep_as(self, name: str, snapshot_name: str) -> None:
        """Snapshot a table's current contents under another name without copying files."""
        self._tables[snapshot_name] = copy.deepcopy(self._tables[name])

    def new_folder(self, name: str, keep_earlier: bool = False) -> str:
        """Register a new data folder for a table and return its path, which the caller can write in any format."""
        if not keep_earlier or name not in self:
            self._tables[name] = {"folders": [], "n_additions": 0}
        folder = f"{name}/{self.version:010d}-{uuid.uuid4().hex[:8]}"
        self._tables[name]["folders"].append(folder)
        return f"{self.root}/{folder}"

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table and, like the other write methods, return the written rows."""
        return self._write(name, df, keep_earlier=False)

    def append(
        self, name: str, df: DataFrame, bucket_by: Sequence[str] = ()
    ) -> DataFrame:
        return self._add(name, df, (), bucket_by)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        keys: Sequence[str],
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        """Insert or replace one row per key. Only the changed rows are written."""
        return self._add(
            name, df.withColumn("_version", F.lit(self.version)), keys, bucket_by
        ).drop("_version")

    def _add(
        self, name: str, df: DataFrame, keys: Sequence[str], bucket_by: Sequence[str]
    ) -> DataFrame:
        written_df = self._write(name, df, True, keys, bucket_by)
        table = self._tables[name]
        count = table["n_additions"] = table["n_additions"] + 1
        while count % FOLDERS_PER_MERGE == 0:
            compacted_df = self._scan(name, self.folders(name)[-FOLDERS_PER_MERGE:])
            del (
                table["folders"][-FOLDERS_PER_MERGE:],
                table.get("layout", [])[-FOLDERS_PER_MERGE:],
            )
            self._write(name, compacted_df, True, keys, bucket_by)
            count //= FOLDERS_PER_MERGE
        return written_df

    def _write(
        self,
        name: str,
        df: DataFrame,
        keep_earlier: bool,
        keys: Sequence[str] = (),
        bucket_by: Sequence[str] = (),
    ) -> DataFrame:
        folder = self.new_folder(name, keep_earlier)
        table = self._tables[name]
        table.update(
            schema=df.schema.jsonValue(), keys=list(keys), bucket_by=list(bucket_by)
        )
        if bucket_by:
            table.setdefault("layout", []).append(_write_buckets(df, bucket_by, folder))
        else:
            write_table(df, folder)
        return self._scan(name, [folder])


def _drop_metadata_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(column for column in df.columns if column.startswith("_")))


def _bucket_id(columns: Sequence[str], n_buckets: int) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(n_buckets))


def _write_buckets(df: DataFrame, bucket_by: Sequence[str], folder: str) -> list[int]:
    """Write bucketed Parquet and return the row and bucket counts. Rebalancing splits skewed buckets across tasks."""
    df = materialize_if_needed(df)
    n_rows = df.count()
    n_buckets = min(
        MAX_BUCKETS,
        max(MIN_BUCKETS, 2 ** (n_rows // BUCKET_ROWS.of(df.sparkSession)).bit_length()),
    )
    bucketed_df = df.withColumn(_BUCKET, _bucket_id(bucket_by, n_buckets)).hint(
        "rebalance", _BUCKET
    )
    bucketed_df.sortWithinPartitions(_BUCKET, *bucket_by).write.partitionBy(
        _BUCKET
    ).parquet(folder)
    return [n_rows, n_buckets]
