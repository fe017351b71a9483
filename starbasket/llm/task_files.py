"""Binary file I/O for Spark tasks on shared cluster storage.

Each task attempt writes to a unique filename and returns that name as a row. Spark keeps the output of only
one attempt, so files from failed or speculative attempts are never listed or read.
"""

import re
import uuid

import pyarrow as pa
from pyarrow import fs


def _resolve_uri(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a URI to a filesystem and path, handling Hadoop's unescaped ``file:/path`` form and ``s3a`` scheme."""
    if uri.startswith("file:"):
        return fs.LocalFileSystem(), re.sub("^file:/+", "/", uri)
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def make_attempt_filename(prefix: str, suffix: str) -> str:
    return f"{prefix}-{uuid.uuid4().hex[:16]}{suffix}"


def create(directory: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(directory)
    filesystem.create_dir(path)
    return filesystem.open_output_stream(f"{path}/{filename}")


def open_random_access(directory: str, filename: str) -> pa.NativeFile:
    filesystem, path = _resolve_uri(directory)
    return filesystem.open_input_file(f"{path}/{filename}")
