"""Small file utilities built on the Hadoop FileSystem API, for any storage that Spark can read."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from typing import NamedTuple

from pyspark.sql import SparkSession

from tillcast.session import new_scratch_path

# Marker, staging and checksum files that Spark and Hadoop write alongside the data.
_SPARK_MARKER_PATTERNS = (
    "_SUCCESS",
    "_temporary",
    "_spark_metadata",
    ".spark-staging-*",
    ".*.crc",
)


class ListedFile(NamedTuple):
    """A file listing entry. Hidden from Spark if it or a parent folder starts with _ or a dot."""

    uri: str
    size: int
    is_hidden: bool


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the pattern matches ``path`` literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def _glob_status(spark: SparkSession, folder: str, pattern: str):
    file_system, hadoop_path = _get_filesystem_and_path(
        spark, f"{escape_glob(folder)}/{pattern}"
    )
    return file_system.globStatus(hadoop_path) or []


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a single file."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.isFile(hadoop_path)


def to_stream_path(spark: SparkSession, path: str) -> str:
    """Convert ``path`` to a glob if it is a single file, which streaming sources do not accept."""
    if not is_file(spark, path):
        return path
    folder, name = posixpath.split(escape_glob(path))
    return posixpath.join(folder, "{" + name.replace(",", "\\,") + "}")


def find(spark: SparkSession, folder: str, pattern: str) -> Iterator[str]:
    """Return the paths in ``folder`` that match a glob pattern."""
    return (
        status.getPath().toString() for status in _glob_status(spark, folder, pattern)
    )


def count(spark: SparkSession, folder: str, pattern: str) -> int:
    """Count the paths in ``folder`` that match a glob pattern."""
    return len(_glob_status(spark, folder, pattern))


def walk(spark: SparkSession, path: str, *ignore_patterns: str) -> Iterator[ListedFile]:
    """Recursively list the files at a path or glob, excluding Spark markers and ignored names."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)

    def list_files(
        statuses, is_root: bool, is_parent_hidden: bool
    ) -> Iterator[ListedFile]:
        for status in statuses:
            entry = status.getPath()
            name = entry.getName()
            if any(
                fnmatchcase(name, pattern)
                for pattern in (*_SPARK_MARKER_PATTERNS, *ignore_patterns)
            ):
                continue
            is_hidden = (
                is_parent_hidden
                or name[0] == "."
                or (name[0] == "_" and "=" not in name)
            )
            if status.isFile():
                yield ListedFile(entry.toUri().toString(), status.getLen(), is_hidden)
            else:
                yield from list_files(
                    file_system.listStatus(entry), False, is_hidden and not is_root
                )

    return list_files(file_system.globStatus(hadoop_path) or [], True, False)


def get_latest_version(spark: SparkSession, folder: str, holding: str = "") -> int:
    """Return the highest n among the ``version=<n>`` folders, or 0 if there are none.

    If ``holding`` is given, only folders containing that file are considered.
    """
    paths = find(spark, folder, f"version=*/{holding}")
    return max(
        (int(path.rpartition("/version=")[2].split("/")[0]) for path in paths),
        default=0,
    )


def get_folder_depth(spark: SparkSession, path: str) -> int:
    """Return the depth of the folder ``path``, or of the enclosing folder for a file or glob."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    folder = file_system.makeQualified(hadoop_path)
    while not (folder.isRoot() or file_system.isDirectory(folder)):
        folder = folder.getParent()
    return folder.depth()


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a temporary folder on shared storage and delete it on exit."""
    folder = new_scratch_path(spark, purpose)
    file_system, hadoop_path = _get_filesystem_and_path(spark, folder)
    file_system.mkdirs(hadoop_path)
    try:
        yield folder
    finally:
        file_system.delete(hadoop_path, True)


def require_replaceable(spark: SparkSession, path: str, output_pattern: str) -> None:
    """Raise ``FileExistsError`` unless ``path`` is safe to overwrite.

    It must be absent or contain only Spark markers and entries matching ``output_pattern``.
    """
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return
    expected_patterns = ",".join([output_pattern, *_SPARK_MARKER_PATTERNS])
    unexpected_count = count(spark, path, "*") - count(
        spark, path, f"{{{expected_patterns}}}"
    )
    if unexpected_count or file_system.getFileStatus(hadoop_path).isFile():
        raise FileExistsError(
            f"{path} is not the output of an earlier run, and is not replaced"
        )


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = file_system.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text_atomically(spark: SparkSession, path: str, text: str) -> None:
    """Create a small UTF-8 file atomically by writing a temporary file and renaming it."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    temp_path = hadoop_path.suffix(f".{uuid.uuid4().hex}.draft")
    stream = file_system.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    if not file_system.rename(temp_path, hadoop_path):
        raise OSError(f"Could not create {path}")
