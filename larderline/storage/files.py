"""Read and write files with exact names, which Spark's built-in writers do not support.

Writes are atomic and idempotent: each file is written to a hidden temporary path and then renamed.
Readers never see a partial file, and a retried task writes the same bytes to the same path.
"""

import errno
import os
import posixpath
import re
import sys
import uuid
from collections.abc import Iterable, Iterator
from contextlib import suppress

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, regexp_like, when

from larderline.session import is_local

# Pickle this module by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Hadoop cannot open a file with a colon in its name. Colons are replaced on write with the
# private-use character that Cygwin and WSL use, and restored on read.
COLON_PLACEHOLDER = chr(0xF03A)

SCHEME_AND_HOST = r"[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?+"
# Error codes that indicate an invalid or conflicting file name rather than an I/O failure.
_NAME_ERRORS = {
    errno.ENAMETOOLONG,
    errno.ENOTDIR,
    errno.EISDIR,
    errno.EEXIST,
    errno.EILSEQ,
}
_COPY_BUFFER_BYTES = 1024 * 1024
_ARROW_SCHEMES = {"s3a": "s3"}


def qualify_path(spark: SparkSession, folder: str) -> str:
    """Return a folder's fully qualified URI, so Spark and Python tasks use the same file system."""
    if uri_match := re.fullmatch(rf"({SCHEME_AND_HOST})(/.*)?", folder):
        return uri_match[1] + posixpath.normpath(
            "/" + (uri_match[2] or "").lstrip("/")
        ).rstrip("/")
    default_fs = spark.sparkContext._jsc.hadoopConfiguration().get("fs.defaultFS")
    if default_fs.startswith("file:"):
        if not is_local(spark):
            raise ValueError(
                f"Each executor would take {folder!r} for its own disk; give a URI"
            )
        return f"file:{os.path.abspath(folder)}"
    if not folder.startswith("/"):
        raise ValueError(f"Give an absolute path or a URI, not {folder!r}")
    return qualify_path(spark, default_fs + folder)


def make_folder(uri: str) -> None:
    """Create a folder and its parents if they are missing."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(path)


def remove_folder(uri: str) -> None:
    """Recursively delete a folder. Use only on folders that the caller created."""
    filesystem, path = _resolve_filesystem(uri)
    with suppress(FileNotFoundError):
        filesystem.delete_dir(path)


def list_names(uri: str) -> list[str]:
    """Return the sorted names of a folder's direct children, or an empty list if it is missing."""
    filesystem, path = _resolve_filesystem(uri)
    entries = filesystem.get_file_info(fs.FileSelector(path, allow_not_found=True))
    return sorted(entry.base_name for entry in entries)


def list_file_sizes(uri: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file directly in a folder, skipping non-UTF-8 names."""
    filesystem, path = _resolve_filesystem(uri)
    for entry in filesystem.get_file_info(fs.FileSelector(path)):
        if entry.is_file:
            with suppress(UnicodeDecodeError):
                yield entry.base_name, entry.size


def read_files(uri: str, names: Iterable[str]) -> Iterator[bytes]:
    """Yield the contents of each named file in a folder."""
    filesystem, path = _resolve_filesystem(uri)
    for name in names:
        with filesystem.open_input_file(f"{path}/{name}") as file:
            yield file.read()


def read_text(uri: str) -> str | None:
    """Return the contents of a small text file, or None if it is missing."""
    filesystem, path = _resolve_filesystem(uri)
    if not filesystem.get_file_info(path).is_file:
        return None
    with filesystem.open_input_stream(path) as stream:
        return stream.read().decode()


def write_text(uri: str, text: str) -> None:
    """Create or overwrite a small text file."""
    filesystem, path = _resolve_filesystem(uri)
    filesystem.create_dir(posixpath.dirname(path))
    _write_file(filesystem, path, [text.encode()])


def read_blocks(uri: str) -> Iterator[bytes]:
    """Stream a file of any size in 1 MiB blocks."""
    filesystem, path = _resolve_filesystem(uri)
    with filesystem.open_input_stream(path, compression=None) as stream:
        while block := stream.read(_COPY_BUFFER_BYTES):
            yield block


def write_blocks(uri: str, blocks: Iterable[bytes]) -> None:
    """Create or overwrite a file from a stream of blocks. The parent folder must exist."""
    _write_file(*_resolve_filesystem(uri), blocks)


def is_safe_relative_path(path_col: str) -> Column:
    """Check that a path has no empty, ``.`` or ``..`` segment or NUL, to prevent path traversal."""
    return ~regexp_like(path_col, lit(r"(?:\A|/)\.{0,2}(?:/|\z)|\x00"))


def write_files(files_df: DataFrame, folder: str) -> None:
    """Write each row's ``content`` to its relative ``path`` in a folder, from the executors.

    A rejected path fails the job; filter untrusted paths with ``is_safe_relative_path`` first.
    """
    results = write_files_lazily(files_df, folder)
    checked = results.selectExpr(
        "assert_true(refusal IS NULL, path || ': ' || refusal) IS NULL"
    )
    checked.write.format("noop").mode("append").save()


def write_files_lazily(files_df: DataFrame, folder: str) -> DataFrame:
    """Return a DataFrame of ``path`` and ``size_bytes`` that writes the files when evaluated.

    Files whose paths escape the folder or are rejected by the file system are skipped, with the
    reason in ``refusal``. Any other error fails the task.
    """
    uri = qualify_path(files_df.sparkSession, folder)
    make_folder(uri)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = _resolve_filesystem(uri)
        for batch in batches:
            errors = [
                (
                    _try_write_file(filesystem, root, path, content.as_buffer())
                    if path
                    else "leaves its folder"
                )
                for path, content in zip(batch["inside"].to_pylist(), batch["content"])
            ]
            file_info = batch.select(["path", "size_bytes"])
            yield file_info.append_column("refusal", pa.array(errors, pa.string()))

    checked = files_df.select(
        "path",
        when(is_safe_relative_path("path"), col("path")).alias("inside"),
        expr("bigint(octet_length(content)) AS size_bytes"),
        col("content").cast("binary"),
    )
    return checked.mapInArrow(
        write_partition, "path string, size_bytes bigint, refusal string"
    )


def _resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return fs.FileSystem.from_uri(f"{_ARROW_SCHEMES.get(scheme, scheme)}:{rest}")


def _try_write_file(
    filesystem: fs.FileSystem, root: str, path: str, content: pa.Buffer
) -> str | None:
    """Write a file under ``root``. Return an error message if its name is rejected, else None."""
    escaped_path = path.replace(":", COLON_PLACEHOLDER)
    try:
        if "/" in escaped_path:
            filesystem.create_dir(f"{root}/{posixpath.dirname(escaped_path)}")
        _write_file(filesystem, f"{root}/{escaped_path}", [content])
    except OSError as error:
        if error.errno not in _NAME_ERRORS:
            raise
        return os.strerror(error.errno)
    return None


def _write_file(
    filesystem: fs.FileSystem, path: str, blocks: Iterable[bytes | pa.Buffer]
) -> None:
    temp_path = f"{posixpath.dirname(path)}/.{uuid.uuid4().hex}.tmp"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        for block in blocks:
            stream.write(block)
    try:
        filesystem.move(temp_path, path)
    except OSError:
        filesystem.delete_file(temp_path)
        raise
