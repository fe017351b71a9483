"""Outputs at a fixed path that any tool can read: a single file or a folder of part files, overwritten on rerun.

Each run first writes all its part files to a hidden staging folder, so an interrupted write leaves the previous
output intact. Each part is then renamed to its stable name, so a single-part output is replaced atomically.
Nothing is ever deleted from the folder. Stale parts from a previous, larger output are emptied instead, and
files that no run wrote are never modified.
"""

import json
import posixpath
from collections import Counter
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from starbasket.sources.files import Location

# Lists the part files written by all runs. Readers ignore underscore-prefixed files and do not need the manifest.
MANIFEST_FILE = "_parts.json"


class PartFolder:
    """A single-writer folder of part files. ``facts`` is None until a run has committed all its parts.

    ``empty_content`` is the content of a part file with no rows.
    """

    def __init__(self, spark: SparkSession, path: str, empty_content: bytes = b""):
        self.spark = spark
        self.path = path.rstrip("/")
        self._no_rows = empty_content
        manifest = (
            json.loads(self._at(MANIFEST_FILE).read_text())
            if self.was_written()
            else {}
        )
        self.facts: dict[str, Any] | None = manifest.get("facts")
        self._parts: set[str] = set(manifest.get("parts", []))
        self._unfinished: set[str] = set(manifest.get("unfinished", []))

    def _at(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def was_written(self) -> bool:
        return self._at(MANIFEST_FILE).exists()

    def has_content(self) -> bool:
        """Return whether any run has committed all or part of its output."""
        return self.facts is not None or any(
            self._at(name).exists() for name in self._parts
        )

    def replace(
        self, write_fn: Callable[[str], None], partition_prefix: str = "", **facts: Any
    ) -> None:
        """Overwrite the output with the files that ``write_fn`` stages, partitioned by at most one column.

        If ``partition_prefix`` is given, parts outside that subfolder keep their rows.
        """
        with Location(self.spark, self.path).temporary_folder(
            prefix=".draft"
        ) as staging_folder:
            write_fn(f"{staging_folder}/parts")
            staged_output = Location(self.spark, f"{staging_folder}/parts")
            staged_parts = _assign_stable_part_names(
                staged_output.part_files() if staged_output.exists() else []
            )
            for name in staged_parts.keys() - self._parts:
                if self._at(name).exists():
                    raise FileExistsError(
                        f"{self.path}/{name} is in the way, and was not written by this job"
                    )
            self._unfinished.add(partition_prefix)
            self._record(self._parts | staged_parts.keys(), None)
            for name, staged_file in staged_parts.items():
                self._at(name).take_over(staged_output.child(staged_file))
            for name in self._parts - staged_parts.keys():
                if name.startswith(partition_prefix) and self._at(name).exists():
                    self._at(name).write_bytes(self._no_rows)
            # Overwriting one partition does not repair other partitions left incomplete by an interrupted run.
            self._unfinished = {
                prefix
                for prefix in self._unfinished
                if not prefix.startswith(partition_prefix)
            }
            self._record(self._parts, None if self._unfinished else facts)

    def _record(self, parts: set[str], facts: dict[str, Any] | None) -> None:
        manifest = {
            "parts": sorted(parts),
            "unfinished": sorted(self._unfinished),
            "facts": facts,
        }
        self._at(MANIFEST_FILE).write_text(json.dumps(manifest))
        self._parts, self.facts = parts, facts


class SingleFile:
    """Like ``PartFolder``, but writes a single file at ``path``, with its manifest in a sidecar file."""

    def __init__(self, spark: SparkSession, path: str):
        folder, name = posixpath.split(path)
        self._file = Location(spark, path)
        self._ledger = Location(
            spark, posixpath.join(folder, f"_{name}{MANIFEST_FILE}")
        )
        self.facts: dict[str, Any] | None = (
            json.loads(self._ledger.read_text()) if self.was_written() else None
        )

    def was_written(self) -> bool:
        return self._ledger.exists()

    def has_content(self) -> bool:
        return self._file.exists()

    def replace(self, write_fn: Callable[[str], None], **facts: Any) -> None:
        with self._file.draft_beside() as staging_folder:
            write_fn(staging_folder.path)
            (staged_file,) = staging_folder.part_files()
            self._ledger.write_text(json.dumps(None))
            self._file.take_over(staging_folder.child(staged_file))
            self._ledger.write_text(json.dumps(facts))
        self.facts = facts


def _assign_stable_part_names(staged_files: list[str]) -> dict[str, str]:
    """Map stable names to staged files, numbering from 0 in sorted order per subfolder to drop Spark's random job id."""
    part_counts, staged_parts = Counter(), {}
    for staged_file in sorted(staged_files):
        folder = posixpath.dirname(staged_file)
        extension = posixpath.splitext(staged_file)[1]
        staged_parts[
            posixpath.join(folder, f"part-{part_counts[folder]:07d}{extension}")
        ] = staged_file
        part_counts[folder] += 1
    return staged_parts
