"""Crash-safe output replacement: a failure at any point leaves the old or new output readable.

The new output is staged alongside the old one and swapped in with two renames. The old output is
archived to `_replaced/<name>/<time>/old`, where a retention policy may expire it. Assumes a single
writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from matchframe.sources import folders


@contextmanager
def staged(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield an unused path to write to. The output is available at `folder` once the `with` block succeeds.

    Raises `FileExistsError` if `folder` contains anything other than a previous, possibly incomplete, output.
    """
    if (readable_path := resolve_readable_path(spark, folder)) != folder:
        folders.rename(spark, readable_path, folder)
    if folders.is_missing_or_empty(spark, folder):
        yield folder
        return
    if not folders.glob_paths(
        spark, f"{folder}/{{_SUCCESS,_temporary,part-00000*,*=*/part-*,_NOTE.json}}"
    ):
        raise FileExistsError(
            f"{folder} holds files that no job wrote; choose another output folder"
        )
    swap_dir = f"{_archive_path(folder)}/{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    yield f"{swap_dir}/new"
    folders.rename(spark, folder, f"{swap_dir}/old")
    folders.rename(spark, f"{swap_dir}/new", folder)


def resolve_readable_path(spark: SparkSession, folder: str) -> str:
    """Return `folder`, or the staging path if the last swap was interrupted between its two renames."""
    if not folders.exists(spark, folder) and (
        previous_versions := list_previous_versions(spark, folder)
    ):
        staging_path = f"{previous_versions[-1].removesuffix('/old')}/new"
        return staging_path if folders.exists(spark, staging_path) else folder
    return folder


def list_previous_versions(spark: SparkSession, folder: str) -> list[str]:
    """List the paths of an output's archived versions, oldest first."""
    return folders.glob_paths(spark, f"{_archive_path(folder)}/*/old")


def _archive_path(folder: str) -> str:
    parent, separator, name = folder.rstrip("/").rpartition("/")
    return f"{parent}{separator}_replaced/{name}"
