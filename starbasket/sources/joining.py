"""Concatenate Spark part files into a single file, avoiding a single-node copy where possible.

* File systems that support ``concat``, such as HDFS, relink the blocks without copying data.
* On a mounted file system, tasks copy large outputs in parallel, each to its own byte range of the target file.
* On other file systems, and for small outputs, the data is streamed through a buffer on the driver.
"""

import logging
import os
import shutil
from itertools import accumulate

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from starbasket.limits import REPORT_PART_BYTES
from starbasket.sources.files import Location
from starbasket.sources.tables import literal_table

log = logging.getLogger(__name__)


def concat_part_files(staging_dir: Location, header: str = "") -> Location:
    """Concatenate the header and part files, in order, into one file in ``staging_dir`` and return its location.

    The part files may be deleted, so this must be a staging directory that the caller has just written.
    """
    parts = staging_dir.filled_parts()
    if header:
        staging_dir.child("header").write_text(header)
        parts.insert(0, (staging_dir.child("header"), len(header.encode())))
    if len(parts) == 1:
        return parts[0][0]
    sources = [part for part, _ in parts]
    sizes = [size for _, size in parts]
    target = staging_dir.child("joined")
    if sources and target.can_concat() and _try_hdfs_concat(target, sources):
        return target
    if target.mounted_path() and sum(sizes) > REPORT_PART_BYTES.of(staging_dir.spark):
        _copy_parts_in_parallel(target, sources, sizes)
    else:
        target.stream_from(sources)
    return target


def _try_hdfs_concat(target: Location, sources: list[Location]) -> bool:
    """Attempt a native concat and return whether it succeeded.

    HDFS rejects concat in some locations, such as encryption zones, and leaves the source files intact.
    """
    try:
        target.concat_from(sources)
    except (Py4JJavaError, PySparkException) as error:
        log.warning(
            "copying the parts of %s, since they cannot be joined in storage: %s",
            target.path,
            error,
        )
        return False
    return True


def _copy_parts_in_parallel(
    target: Location, sources: list[Location], sizes: list[int]
) -> None:
    """Copy each part to its offset in the target. Writes are idempotent, so retried or duplicate tasks are safe."""
    target_path = target.mounted_path()
    with open(target_path, "wb") as target_file:
        target_file.truncate(sum(sizes))

    def copy_parts(batches):
        for batch in batches:
            for part in batch.to_pylist():
                with open(part["path"], "rb") as source_file, open(
                    target_path, "r+b"
                ) as target_file:
                    target_file.seek(part["start"])
                    shutil.copyfileobj(source_file, target_file)
                    target_file.flush()
                    os.fsync(target_file)
            yield batch

    part_offsets = zip(
        (source.mounted_path() for source in sources), accumulate([0, *sizes])
    )
    parts = literal_table(
        target.spark, part_offsets, "path string, start bigint"
    ).repartition(len(sources))
    parts.mapInArrow(copy_parts, parts.schema).write.format("noop").mode(
        "append"
    ).save()
