"""Append-only tables, committed atomically one run at a time."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from matchframe.schemas import Schema, to_ddl
from matchframe.sources import folders


@dataclass(frozen=True)
class RunLog:
    """A log with one folder per run, holding the rows that run appended to each table.

    A run is visible only after its folder is committed, so its tables appear atomically. Folders
    from earlier runs are never modified.
    """

    spark: SparkSession
    folder: str

    def finished_runs(self) -> list[str]:
        return folders.list_committed_subfolders(self.spark, self.folder)

    def table(self, name: str, schema: Schema) -> DataFrame:
        """Read one table's rows across all committed runs."""
        paths = [f"{self.folder}/{run}/{name}" for run in self.finished_runs()]
        return self.spark.read.schema(to_ddl(schema)).parquet(*paths)

    @contextmanager
    def new_run(self) -> Iterator[tuple[int, str]]:
        """Yield the next run's one-based number and folder, and commit it if the `with` block succeeds."""
        run_number = len(self.finished_runs()) + 1
        folder = f"{self.folder}/run-{run_number:06d}-{uuid.uuid4().hex[:8]}"
        yield run_number, folder
        folders.commit(self.spark, folder)
