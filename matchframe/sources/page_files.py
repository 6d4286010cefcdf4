"""Read crawler responses from a landing folder, one response body per file.

All response metadata is encoded in the file path:

    <feed>/crawl-<crawl_id>/fetch-<fetch_id>_page-<page>_at-<time>_status-<http_status>.json

The request time is in microseconds since the Unix epoch, and a missing HTTP status is `none`. A file
must be immutable once it has its final name, so crawlers write to a temporary name first.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.operators.columns import derive, union_sources
from matchframe.schemas import FEED_TABLES, RESPONSE_SCHEMA
from matchframe.sources import folders
from matchframe.sources.pages import parse_responses
from matchframe.sources.tables import materialize, create_small_dataframe

CRAWLS_PER_BATCH = 5000

# Schema of page table rows loaded from files.
LOADED_RESPONSE_SCHEMA = {
    **RESPONSE_SCHEMA,
    "size_bytes": "bigint",
    "good": "boolean",
    "record_count": "bigint",
    "path": "string",
}

# SQL expression for a response's path relative to the landing folder.
RELATIVE_PATH_EXPR = """format_string('%s/crawl-%d/fetch-%d_page-%d_at-%d_status-%s.json',
    feed, crawl_id, fetch_id, page, unix_micros(fetched_at), coalesce(string(http_status), 'none'))"""

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_NUMBER_PATTERN = r"(-?\d+)"
_PATH_PATTERN = rf"/({'|'.join(FEED_TABLES)})/crawl-{_NUMBER_PATTERN}/fetch-{_NUMBER_PATTERN}_page-{_NUMBER_PATTERN}_at-{_NUMBER_PATTERN}_status-(-?\w+)\.json$"


@dataclass(frozen=True)
class PageFiles:
    """A point-in-time listing of a batch of JSON files under a folder.

    `listing` contains each file's `path`, `size_bytes` and `modified`, plus the metadata parsed from
    its path. `is_named` is false for paths that do not follow the naming convention.
    """

    listing: DataFrame
    _scan: DataFrame

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, crawls_at_once: int = CRAWLS_PER_BATCH
    ) -> Iterator[Self]:
        """List files without opening them, yielding batches of crawls in path order.

        Spark holds all of a scan's file names on the driver. Each batch is therefore listed lazily and
        only once, and callers should release it before requesting the next.
        """
        if crawls_at_once < 1:
            raise ValueError("crawls_at_once must be at least 1")
        # Include files outside crawl folders. Like Spark, skip names starting with a dot or an underscore.
        root_files, crawl_paths = (
            folders.glob_paths(spark, f"{folder}/[!._]*{suffix}")
            for suffix in (".json", "/[!._]*")
        )
        paths = [
            *root_files,
            *(
                crawl_path
                for crawl_path in crawl_paths
                if not crawl_path.rpartition("/")[0].endswith(".json")
            ),
        ]
        paths.sort(key=lambda place: f"{place}/")
        batches = [
            paths[start : start + crawls_at_once]
            for start in range(0, len(paths), crawls_at_once)
        ]
        for batch in (
            [list(map(_escape_glob, batch)) for batch in batches]
            if len(batches) > 1
            else [[folder]]
        ):
            with settings.overridden(
                spark, _LISTING_PARALLELISM_KEY, str(settings.get_parallelism(spark))
            ):
                contents = _contents(spark, batch)
            yield cls(_materialize_scan(cls._listed(spark, contents)), contents)

    @staticmethod
    def _listed(spark: SparkSession, contents: DataFrame) -> DataFrame:
        # Spark lists empty files but returns no rows for them.
        paths_df = create_small_dataframe(
            spark, zip(contents.inputFiles()), {"path": "string"}
        ).selectExpr(_normalize_uri("path"))
        files_df = paths_df.join(
            contents.drop("content").hint("shuffle_hash"), "path", "left"
        ).fillna(0, ["size_bytes"])

        def extract_number(group: int, data_type: str = "bigint") -> str:
            return f"try_cast(regexp_extract(path, r'{_PATH_PATTERN}', {group}) AS {data_type})"

        metadata_df = files_df.selectExpr(
            "*",
            f"regexp_extract(path, r'{_PATH_PATTERN}', 1) AS feed",
            f"{extract_number(2)} AS crawl_id",
            f"{extract_number(3)} AS fetch_id",
            f"{extract_number(4)} AS page",
            f"timestamp_micros({extract_number(5)}) AS fetched_at",
            f"{extract_number(6, 'int')} AS http_status",
        )
        return metadata_df.selectExpr(
            "*", f"endswith(path, {RELATIVE_PATH_EXPR}) AS is_named"
        )

    def read(self, selected_files: DataFrame | None = None) -> DataFrame:
        """Return `feed` and the `LOADED_RESPONSE_SCHEMA` columns for the selected rows of the listing.

        `selected_files` defaults to all files that follow the naming convention. `body` is the unmodified
        file content, or null if the file is empty or not valid UTF-8. Files older than the oldest selected
        file are skipped. The result is materialized, so the remaining files are read only once.
        """
        selected_files = (
            self.listing.filter("is_named")
            if selected_files is None
            else selected_files
        )
        response_dfs = [
            selected_files.filter("size_bytes = 0").selectExpr(
                "*", "string(NULL) AS body"
            )
        ]
        (min_modified_micros,) = (
            selected_files.filter("size_bytes > 0")
            .selectExpr("min(unix_micros(modified))")
            .first()
        )
        if min_modified_micros is not None:
            recent_files = self._scan.filter(
                f"modified >= timestamp_micros({min_modified_micros}L)"
            )
            bodies_df = recent_files.selectExpr(
                "path", "try_validate_utf8(string(content)) AS body"
            )
            # A shuffle hash join also rebalances the tasks and avoids broadcasting the path list.
            response_dfs.append(
                bodies_df.join(selected_files.hint("shuffle_hash"), "path")
            )
        validation_columns = {
            "good": "is_good",
            "record_count": "coalesce(array_size(records), 0L)",
        }
        return _materialize_scan(
            derive(
                parse_responses(union_sources(response_dfs)), validation_columns
            ).select("feed", *LOADED_RESPONSE_SCHEMA)
        )


def _materialize_scan(rows: DataFrame) -> DataFrame:
    """Materialize a small-file scan with a lower file open cost. The default would launch one task per 32 files."""
    with settings.overridden(
        rows.sparkSession, "spark.sql.files.openCostInBytes", "256k"
    ):
        return materialize(rows)


def _contents(spark: SparkSession, places: Sequence[str]) -> DataFrame:
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.json"
    )
    return reader.load(list(places)).selectExpr(
        _normalize_uri("_metadata.file_path"),
        "length AS size_bytes",
        "modificationTime AS modified",
        "content",
    )


def _escape_glob(place: str) -> str:
    """Escape glob metacharacters, since Spark readers treat paths as patterns."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", place)


def _normalize_uri(uri: str) -> str:
    """Return a SQL expression that normalizes local URIs, which Spark reports with either one slash or three."""
    return f"replace({uri}, ':///', ':/') AS path"
