"""Folder utilities for any Hadoop-compatible file system."""

import json
import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import SparkSession

_COMMIT_MARKER = "_COMMITTED"
_NOTE = "_NOTE.json"
_GLOB_CHARACTERS = "*?[]{}"

_scoped_scratch_folders: ContextVar[list[str]] = ContextVar("scratch folders")


def get_shared_root(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a local session may leave it unset; a temporary folder then stands in.
    """
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    on_cluster = not spark.sparkContext.master.startswith("local")
    if on_cluster and not root:
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    if on_cluster and root.startswith("file:"):
        _warn_of_local_root(root)
    return root.rstrip("/") if root else _local_root()


@cache
def _warn_of_local_root(root: str) -> None:
    logging.getLogger(__name__).warning(
        "%s is a local path; every machine must mount the same storage there", root
    )


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="matchframe-")


def resolve_output_folder(spark: SparkSession, requested: str | None, job: str) -> str:
    """Return the job's output folder: `requested` if given, otherwise a unique path under the shared root."""
    folder = (
        requested.rstrip("/")
        if requested
        else f"{get_shared_root(spark)}/matchframe/{job}-{uuid.uuid4().hex}"
    )
    if set(folder) & set(_GLOB_CHARACTERS):
        raise ValueError(
            f"Spark would read {folder} as a pattern; choose a name without {_GLOB_CHARACTERS}"
        )
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a shared folder that is deleted when the enclosing `scratch_scope` or the application exits."""
    folder = resolve_output_folder(spark, None, "scratch")
    fs, path = _get_fs_and_path(spark, folder)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    _scoped_scratch_folders.get([]).append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created in the `with` block on exit. Write out any results before then."""
    created_folders = []
    token = _scoped_scratch_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in created_folders:
            _remove_scratch(spark, folder)


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Create a scratch folder that is deleted when the `with` block exits."""
    folder = create_scratch_folder(spark)
    try:
        yield folder
    finally:
        _remove_scratch(spark, folder)


def _remove_scratch(spark: SparkSession, folder: str) -> None:
    fs, path = _get_fs_and_path(spark, folder)
    fs.delete(path, True)
    fs.cancelDeleteOnExit(path)


def exists(spark: SparkSession, location: str) -> bool:
    fs, path = _get_fs_and_path(spark, location)
    return fs.exists(path)


def is_missing_or_empty(spark: SparkSession, location: str) -> bool:
    """Return whether `location` does not exist or is an empty folder."""
    fs, path = _get_fs_and_path(spark, location)
    return not fs.exists(path) or len(fs.listStatus(path)) == 0


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    fs, path = _get_fs_and_path(spark, location)
    return fs.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a glob pattern."""
    return sorted(
        status.getPath().toString() for status in _glob_status(spark, pattern)
    )


def rename(spark: SparkSession, location: str, free_location: str) -> None:
    """Move a folder, raising `OSError` if the destination exists or the move fails."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, location
    ), _get_fs_and_path(spark, free_location)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Could not move {location} to {free_location}")


def commit(spark: SparkSession, folder: str) -> None:
    """Mark a folder as committed. The marker is a single empty file, so the commit is atomic."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{_COMMIT_MARKER}")
    fs.createNewFile(path)


def is_committed(spark: SparkSession, folder: str) -> bool:
    return exists(spark, f"{folder}/{_COMMIT_MARKER}")


def list_committed_subfolders(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of the committed folders directly under `folder`."""
    markers = _glob_status(spark, f"{folder}/*/{_COMMIT_MARKER}")
    return sorted(marker.getPath().getParent().getName() for marker in markers)


def partition_name(spark: SparkSession, column: str, value: str) -> str:
    """Return Spark's partition folder name for a column value."""
    catalog_utils = getattr(
        spark._jvm, "org.apache.spark.sql.catalyst.catalog.ExternalCatalogUtils"
    )
    return catalog_utils.getPartitionPathString(column, value)


def list_partition_values(spark: SparkSession, folder: str, column: str) -> list[str]:
    """Return the partition values of `column`, parsed from the table's folder names."""
    return [
        status.getPath().getName().split("=")[1]
        for status in _glob_status(spark, f"{folder}/{column}=*")
    ]


def write_metadata(spark: SparkSession, folder: str, note: Any) -> None:
    """Write a small JSON value to a sidecar file in `folder` that Spark readers ignore."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{_NOTE}")
    with closing(fs.create(path)) as file:
        file.write(json.dumps(note).encode())


def read_metadata(spark: SparkSession, folder: str) -> Any:
    """Return the folder's JSON metadata, or None if it is missing or only partially written."""
    fs, path = _get_fs_and_path(spark, f"{folder}/{_NOTE}")
    if not fs.exists(path):
        return None
    with closing(fs.open(path)) as file:
        content = file.readAllBytes()
    try:
        return json.loads(content)
    except ValueError:
        return None


def _glob_status(spark: SparkSession, pattern: str) -> list:
    fs, path = _get_fs_and_path(spark, pattern)
    return list(fs.globStatus(path) or [])


def _get_fs_and_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    # Resolving the fully qualified class name takes one Py4J call instead of one per package.
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
