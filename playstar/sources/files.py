"""File system operations that Spark's readers and writers do not provide.

Locations are plain strings resolved through Hadoop's FileSystem API, so ``hdfs://`` and ``s3a://``
URIs work like local paths.
"""

from __future__ import annotations

import threading
import uuid

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

_PUBLISHING = threading.Lock()
_TEMPORARY_FOLDERS: set[str] = set()


def join_path(location: str, *segments: str) -> str:
    """Append path segments to a location. ``pathlib`` would collapse the double slash in a URI."""
    return "/".join([location.rstrip("/"), *segments])


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the location as a fully qualified URI, including the file system scheme."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def exists(spark: SparkSession, location: str) -> bool:
    """Return True if a file or directory exists at the location."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path)


def is_file(spark: SparkSession, location: str) -> bool:
    """Return True if the location exists and is a file."""
    file_system, path = _resolve_hadoop_path(spark, location)
    return file_system.exists(path) and file_system.getFileStatus(path).isFile()


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    file_system, path = _resolve_hadoop_path(spark, folder)
    if not file_system.exists(path):
        return []
    return sorted(entry.getPath().getName() for entry in file_system.listStatus(path))


def list_data_files(spark: SparkSession, location: str) -> dict[str, int]:
    """Recursively map file paths to sizes in bytes, skipping marker and checksum files."""
    file_system, path = _resolve_hadoop_path(spark, location)
    sizes = {}
    for entry in file_system.listStatus(path) if file_system.exists(path) else ():
        uri = entry.getPath().toString()
        if not uri.rpartition("/")[2].startswith(("_", ".")):
            sizes |= (
                list_data_files(spark, uri)
                if entry.isDirectory()
                else {uri: entry.getLen()}
            )
    return sizes


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small metadata file as text."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small metadata file. Concurrent readers may see a partial write."""
    file_system, path = _resolve_hadoop_path(spark, location)
    stream = file_system.create(path)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> bool:
    """Create a small file atomically. Return False if the location already exists.

    Safety across applications requires a rename that fails if the target exists, as on HDFS.
    """
    file_system, path = _resolve_hadoop_path(spark, location)
    temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
    write_text(spark, temp_path.toString(), text)
    with _PUBLISHING:
        if not file_system.exists(path) and file_system.rename(temp_path, path):
            return True
    file_system.delete(temp_path, False)
    if not file_system.exists(path):
        raise OSError(f"{location} could not be created.")
    return False


def make_temporary_folder(spark: SparkSession, parent: str, prefix: str) -> str:
    """Create a uniquely named directory under ``parent`` that is deleted on application exit."""
    location = join_path(parent, f"{prefix}-{uuid.uuid4().hex}")
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    _TEMPORARY_FOLDERS.add(file_system.makeQualified(path).toString())
    return location


def is_temporary(spark: SparkSession, location: str) -> bool:
    """Return True for paths at or under a :func:`make_temporary_folder` directory from this run."""
    parts = qualify_path(spark, location).split("/")
    return any(
        "/".join(parts[: depth + 1]) in _TEMPORARY_FOLDERS
        for depth in range(len(parts))
    )


def remove_temporary(spark: SparkSession, location: str) -> None:
    """Delete a temporary path immediately. Raise ValueError unless :func:`is_temporary` is True."""
    if not is_temporary(spark, location):
        raise ValueError(
            f"{location} is not in a temporary folder of this application."
        )
    file_system, path = _resolve_hadoop_path(spark, location)
    file_system.delete(path, True)
    file_system.cancelDeleteOnExit(path)
    _TEMPORARY_FOLDERS.discard(file_system.makeQualified(path).toString())


def _resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
