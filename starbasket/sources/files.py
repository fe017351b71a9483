"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import os
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file, directory or glob pattern on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._conf = spark._jsc.hadoopConfiguration()
        self._path = self._hadoop("fs.Path")(path)
        self._fs = self._path.getFileSystem(self._conf)

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toString()

    def child(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def mounted_path(self) -> str | None:
        """Return the OS path if the file system is local or mounted, otherwise None."""
        return (
            self._fs.makeQualified(self._path).toUri().getPath()
            if self.uri().startswith("file:")
            else None
        )

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def usage(self) -> tuple[int, int]:
        """Return the recursive file count and total size in bytes for this path."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def matches(self) -> list[str]:
        return [
            match.getPath().toString()
            for match in self._fs.globStatus(self._path) or []
        ]

    def last_match(self) -> str | None:
        """Return the last path in sort order that matches this glob pattern, if any."""
        matches = self._fs.globStatus(self._path)
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def part_files(self) -> list[str]:
        """Recursively list the Spark part files in this directory as relative paths."""
        relative_paths = []
        for entry in self._fs.listStatus(self._path):
            name = entry.getPath().getName()
            if entry.isDirectory():
                relative_paths += [
                    f"{name}/{subpath}"
                    for subpath in Location(
                        self.spark, f"{self.path}/{name}"
                    ).part_files()
                ]
            elif name.startswith("part-"):
                relative_paths.append(name)
        return relative_paths

    def subfolders(self) -> list[str]:
        return [
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path)
            if entry.isDirectory()
        ]

    def filled_parts(self) -> list[tuple["Location", int]]:
        """List the non-empty part files directly in this directory, in partition order, with their sizes in bytes."""
        sizes = {
            entry.getPath().getName(): entry.getLen()
            for entry in self._fs.listStatus(self._path)
        }
        sorted_parts = sorted(
            (int(name.split("-")[1]), name)
            for name in sizes
            if name.startswith("part-") and sizes[name]
        )
        return [(self.child(name), sizes[name]) for _, name in sorted_parts]

    def make_temporary_folder(self) -> str:
        """Create a temporary subdirectory that is deleted when the application exits."""
        temp_dir = self._new_folder().toString()
        Location(self.spark, temp_dir).remove_at_exit()
        return temp_dir

    def remove_at_exit(self) -> None:
        """Delete this path on exit. Only use for a private, uniquely named directory that the caller just created."""
        self._fs.deleteOnExit(self._path)

    def make_releasable_folder(
        self, prefix: str = "starbasket"
    ) -> tuple[str, Callable[[], object]]:
        """Create a subdirectory and return its path and a cleanup callback that deletes it."""
        temp_dir = self._new_folder(prefix)
        return temp_dir.toString(), lambda: self._fs.delete(temp_dir, True)

    @contextmanager
    def temporary_folder(self, prefix: str = "starbasket") -> Iterator[str]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        temp_dir, cleanup = self.make_releasable_folder(prefix)
        try:
            yield temp_dir
        finally:
            cleanup()

    def _new_folder(self, prefix: str = "starbasket") -> JavaObject:
        subdir = self._hadoop("fs.Path")(self._path, f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(subdir)
        return subdir

    def read_text(self) -> str:
        with closing(self._fs.open(self._path)) as source:
            return bytes(
                self._hadoop("io.IOUtils").readFullyToByteArray(source)
            ).decode()

    def write_text(self, text: str, replace: bool = True) -> None:
        self.write_bytes(text.encode(), replace)

    def write_bytes(self, content: bytes, replace: bool = True) -> None:
        """Write to a hidden staging file and then rename it, so readers never see a partial file."""
        with self.draft_beside() as staging_file:
            with closing(self._fs.create(staging_file._path, False)) as target:
                target.write(bytearray(content))
            self.take_over(staging_file, replace)

    @contextmanager
    def draft_beside(self) -> Iterator["Location"]:
        """Yield a unique, hidden staging path on the same file system, and clean it up when the context exits."""
        if self._fs.isDirectory(self._path):
            raise IsADirectoryError(
                f"{self.path} is a folder, but a file is to be written there"
            )
        parent = Location(
            self.spark, self._fs.makeQualified(self._path).getParent().toString()
        )
        with parent.temporary_folder(prefix=".draft") as temp_dir:
            yield Location(self.spark, f"{temp_dir}/draft")

    def can_concat(self) -> bool:
        return self._fs.hasPathCapability(self._path, "fs.capability.paths.concat")

    def concat_from(self, parts: Sequence["Location"]) -> None:
        """Create this file by natively concatenating files in the same directory. The sources may be deleted."""
        self._fs.create(self._path, False).close()
        self._fs.concat(
            self._path, self._array("fs.Path", [part._path for part in parts])
        )

    def stream_from(self, parts: Sequence["Location"]) -> None:
        """Create this file by concatenating the parts with a buffered copy."""
        copy_bytes = self._hadoop("io.IOUtils").copyBytes
        with closing(self._fs.create(self._path, True)) as target:
            for part in parts:
                with closing(part._fs.open(part._path)) as source:
                    copy_bytes(source, target, self._conf, False)

    def take_over(self, staging_file: "Location", replace: bool = True) -> None:
        """Atomically rename a completed file to this path, overwriting any existing file if ``replace`` is set."""
        path = self._fs.makeQualified(self._path)
        self._fs.mkdirs(path.getParent())
        if replace and (local_path := self.mounted_path()):
            _replace_mounted_file(staging_file.mounted_path(), local_path)
            return
        rename_enum = self._hadoop("fs.Options$Rename")
        rename_options = self._array(
            "fs.Options$Rename",
            [rename_enum.OVERWRITE if replace else rename_enum.NONE],
        )
        context = self._hadoop("fs.FileContext").getFileContext(
            self._fs.getUri(), self._conf
        )
        context.rename(self._fs.makeQualified(staging_file._path), path, rename_options)

    def _array(self, class_name: str, values: Sequence[JavaObject]) -> JavaObject:
        array = self.spark.sparkContext._gateway.new_array(
            self._hadoop(class_name), len(values)
        )
        array[:] = values
        return array


def _replace_mounted_file(staging_path: str, path: str) -> None:
    """Atomically replace a file on a local or mounted file system.

    Hadoop deletes the old file first and moves the checksum last, so an interruption could leave no readable file.
    """
    parent_dir, name = os.path.split(path)
    # A stale checksum would not match the new file. Readers ignore an empty checksum file.
    if os.path.exists(checksum_path := os.path.join(parent_dir, f".{name}.crc")):
        os.truncate(checksum_path, 0)
    os.replace(staging_path, path)
