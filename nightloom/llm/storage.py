"""Direct binary file I/O from Spark tasks, with a manifest that lists the committed files.

Each task attempt writes to a unique file name and emits that name as a row. Spark commits only one
attempt's rows to the manifest, so orphaned files from failed or duplicate attempts are never read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext

from nightloom.sources.landing import resolve_filesystem

MANIFEST = "manifest"


def task_attempt_filename() -> str:
    """Return a file name that is unique to the current task attempt and sorts by partition id."""
    return f"part-{TaskContext.get().partitionId():06d}-{uuid4().hex}"


def create(path: str) -> pa.NativeFile:
    """Open a new file for buffered writing."""
    file_system, fs_path = resolve_filesystem(path)
    file_system.create_dir(fs_path.rpartition("/")[0])
    return file_system.open_output_stream(
        fs_path, compression=None, buffer_size=1 << 20
    )


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for random access, using a memory map for local paths and range requests otherwise."""
    file_system, fs_path = resolve_filesystem(path)
    if isinstance(file_system, fs.LocalFileSystem):
        return pa.memory_map(fs_path)
    return file_system.open_input_file(fs_path)


def read_range(file: pa.NativeFile, offset: int, length: int) -> pa.Buffer:
    """Read exactly ``length`` bytes starting at ``offset``. Zero-copy for memory-mapped files."""
    if min(offset, length) < 0 or offset + length > file.size():
        raise ValueError(
            f"bytes {offset} to {offset + length} lie outside a file of {file.size()}"
        )
    file.seek(offset)
    return file.read_buffer(length)
