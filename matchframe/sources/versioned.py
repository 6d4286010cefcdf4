"""A keyed, versioned Parquet table with atomic commits."""

import uuid
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.sql import quoted
from matchframe.operators.columns import alias_exprs, union_sources
from matchframe.operators.grouping import aggregate, get_latest_rows
from matchframe.operators.joins import join_summary, join_lookup
from matchframe.operators.positions import POSITION_EXPRS, drop_positions
from matchframe.schemas import Schema, to_ddl
from matchframe.sources import folders
from matchframe.sources.tables import materialize, scratch_tables

# A bucket is a range of hashes that share the same leading bits.
_BUCKET = "key_bucket"
_HASH = "key_hash"
_HASH_BITS = 63
# Compaction includes an older segment only if its size is at most this multiple of all newer ones combined.
_SIZE_STEP = 2
_PAGE_ROWS = 512
# Small pages without dictionary encoding minimize read amplification for point lookups. In a bucket with a
# skewed key, small row groups also let the reader skip most of the page index.
_BUCKET_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.page.row.count.limit": str(_PAGE_ROWS),
    "parquet.block.row.count.limit": "65536",
    "parquet.enable.dictionary": "false",
}
# Maximum number of lookup keys to push down to the reader as a filter.
_MOST_PUSHED_KEYS = 512
# Maximum number of skewed hashes whose lower bounds are pushed down regardless of the lookup size.
_MAX_SKEWED_HASHES = 32
# Number of partition folders a task can write concurrently before it falls back to sorting by partition.
_CONCURRENT_WRITERS_CONF = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class _Segment(NamedTuple):
    """Metadata for one data folder: row count, bucket count (a power of two) and `empty`, unwritten buckets.

    In a sorted table, `crowded` lists the skewed hashes that span the most pages.
    """

    name: str
    rows: int
    buckets: int = 1
    empty: Sequence[int] = ()
    crowded: Sequence[int] = ()

    @property
    def shift(self) -> int:
        """The number of bits to right-shift a hash by to get its bucket id."""
        return _HASH_BITS - (self.buckets - 1).bit_length()


class _State(NamedTuple):
    """Metadata committed with each version. `live` lists the segments that make up the table, oldest first."""

    live: list[_Segment]
    progress: Any = None


@dataclass(frozen=True)
class VersionedTable:
    """A table of numbered segment folders, each holding a snapshot, one upsert's changes, or a compaction of these.

    Readers only see committed segments, so an interrupted write leaves the previous version current.
    Nothing is ever overwritten or deleted. Assumes a single writer at a time.

    Upsert cost scales with the number of changed rows rather than table size, as only the changes are
    written. Once there are more than `compact_after` segments, the newest are compacted with older ones
    of similar size. The base segment is rewritten only when the changes reach half its size.

    Likewise, the cost of `rows_for` scales with the rows requested. Each segment is hash-bucketed by
    `bucket_by`, which must be a subset of the keys, into enough buckets to stay within `settings.BUCKET_ROWS`.
    Buckets therefore split as the table grows, and each lookup key reads one bucket per segment. Buckets are
    sorted by hash, so small lookups read only the matching pages. Rows with the same hash are sorted by `sort_by`,
    an additional non-null integer key column, so `rows_since` can skip the early pages of a long history.
    """

    spark: SparkSession
    folder: str
    layout: Schema
    keys: Sequence[str] = ()
    partition_by: Sequence[str] = ()
    bucket_by: Sequence[str] = ()
    compact_after: int = 16
    sort_by: str | None = None

    def latest_version(self) -> int:
        """Return the latest committed version number (zero-based), or -1 if there is none."""
        return max(map(_parse_version, self._names()), default=-1)

    def progress(self) -> Any:
        """Return the `progress` value committed with the latest version."""
        return self._state().progress

    def replace(
        self, rows: DataFrame, version: int | None = None, progress: Any = None
    ) -> int:
        """Write `rows` as a full snapshot and return its version, which defaults to the next one.

        `progress` is any JSON value. It is committed with the rows to record what has been processed.
        """
        return self._write(rows, "snapshot", version, _State([], progress))

    def upsert(
        self,
        rows: DataFrame,
        version: int | None = None,
        progress: Any = None,
        buckets: int | None = None,
    ) -> int:
        """Upsert `rows`, replacing all stored rows with matching keys, and return the version.

        Keys in `rows` must be unique and are compared null-safely. If `rows` is already partitioned by
        `bucket_of(buckets)`, pass `buckets` to avoid another shuffle.
        """
        self._compact()
        live = self._state().live
        return self._write(
            rows,
            "changes" if live else "snapshot",
            version,
            _State(live, progress),
            buckets,
        )

    def bucket_count(self, row_count: int) -> int:
        """Return the number of buckets for a version with `row_count` rows."""
        return (
            1
            << (
                max(row_count - 1, 0) // settings.BUCKET_ROWS.value(self.spark)
            ).bit_length()
        )

    def bucket_of(self, buckets: int) -> str:
        """Build SQL for a row's bucket id, given a `bucket_count`."""
        return f"shiftright({self._hash()}, {_Segment('', 0, buckets).shift})"

    def read(
        self, version: int | None = None, version_as: str | None = None
    ) -> DataFrame:
        """Read the table as of `version`, by default the latest. The result is empty before the first commit.

        `version_as` names an extra column holding the version each row was read from.
        """
        live = self._state(version).live
        rows = (
            self._read_whole(live)
            if live
            else self._read_part(_Segment("0", 0), hashes=[], condition="false")
        )
        return (
            rows.withColumnRenamed("_version", version_as)
            if version_as
            else rows.drop("_version")
        )

    def rows_for(self, lookup_df: DataFrame, version: int | None = None) -> DataFrame:
        """Return the rows matching `lookup_df` on the `bucket_by` columns, pruning all other buckets."""
        live = self._state(version).live
        if not live:
            return self.read(version)
        keys = materialize(lookup_df.select(*self.bucket_by).distinct())
        candidates = self._near(keys.selectExpr("*", "bigint(NULL) AS _start"), live)
        return join_lookup(
            candidates, keys, self.bucket_by, "left_semi", _identity, nulls_match=True
        )

    def rows_since(self, lookup_df: DataFrame) -> DataFrame:
        """Like `rows_for`, but return only rows at or after each key's minimum `sort_by` value in `lookup_df`."""
        if not self.sort_by:
            raise ValueError("only a table with sort_by can be read from a place on")
        live = self._state().live
        sort_column = quoted(self.sort_by)
        if not live:
            return self.read()
        lower_bounds = materialize(
            aggregate(lookup_df, self.bucket_by, {"_start": f"min({sort_column})"})
        )
        joined = join_lookup(
            self._near(lower_bounds, live),
            lower_bounds,
            self.bucket_by,
            store=_identity,
            nulls_match=True,
        )
        return joined.filter(f"{sort_column} >= _start").drop("_start")

    def changes(self, version: int) -> DataFrame:
        """Return the rows written in the given version."""
        name = next(name for name in self._names() if _parse_version(name) == version)
        return self._read_part(self._noted_with(name).live[-1]).drop("_version")

    def superseded_folders(self) -> list[str]:
        """List the folders the latest version no longer references, for a retention policy to expire."""
        live_names = {part.name for part in self._state().live}
        return [
            f"{self.folder}/{name}" for name in self._names() if name not in live_names
        ]

    def _near(self, keys: DataFrame, live: Sequence[_Segment]) -> DataFrame:
        """Read candidate rows from the pages or buckets containing `keys`, using any `_start` as a lower bound."""
        lower_bounds = keys.selectExpr(f"{self._hash()} AS {_HASH}", "_start")
        collected_bounds = lower_bounds.take(_MOST_PUSHED_KEYS + 1)
        if len(collected_bounds) > _MOST_PUSHED_KEYS:
            segment_dfs = self._read_buckets(lower_bounds, live)
        else:
            # Parquet readers prune pages on each ORed comparison, but only on the min and max of an `IN` list.
            page_filter = " OR ".join(
                [
                    "false",
                    *(
                        f"{_HASH} = {key_hash}L AND {self._since(start)}"
                        for key_hash, start in collected_bounds
                    ),
                ]
            )
            segment_dfs = [
                self._read_part(
                    part, [key_hash for key_hash, _ in collected_bounds], page_filter
                )
                for part in live
            ]
        return self._merged(segment_dfs).drop("_version")

    def _read_buckets(
        self, lower_bounds: DataFrame, live: Sequence[_Segment]
    ) -> list[DataFrame]:
        """Read each segment's matching buckets from the minimum `_start`, with per-hash bounds for skewed hashes."""
        shift = min(part.shift for part in live)
        bucket_bounds = (
            lower_bounds.groupBy(F.shiftright(_HASH, shift)).min("_start").collect()
        )
        hashes = [bucket_id << shift for bucket_id, _ in bucket_bounds]
        min_start_filter = self._since(
            min(
                (start for _, start in bucket_bounds if start is not None), default=None
            )
        )
        skewed_hashes = {key_hash for part in live for key_hash in part.crowded}
        skewed_bounds = (
            lower_bounds.filter(F.col(_HASH).isin(skewed_hashes))
            .groupBy(_HASH)
            .min("_start")
            .collect()
            if skewed_hashes
            else []
        )

        def build_filter(part: _Segment) -> str:
            predicates = (
                f"({_HASH} != {key_hash}L OR {self._since(start)})"
                for key_hash, start in skewed_bounds
                if key_hash in part.crowded
            )
            return " AND ".join([min_start_filter, *predicates])

        return [self._read_part(part, hashes, build_filter(part)) for part in live]

    def _since(self, start: int | None) -> str:
        return "true" if start is None else f"{quoted(self.sort_by)} >= {start}L"

    def _compact(self) -> None:
        live, progress = self._state()
        if len(live) > max(self.compact_after, 1):
            merge_from = len(live) - 2
            while merge_from and live[merge_from - 1].rows <= _SIZE_STEP * sum(
                part.rows for part in live[merge_from:]
            ):
                merge_from -= 1
            rows = self._read_whole(live[merge_from:])
            self._write(
                rows,
                "merged",
                self.latest_version(),
                _State(live[:merge_from], progress),
            )

    def _write(
        self,
        rows: DataFrame,
        kind: str,
        version: int | None,
        base_state: _State,
        buckets: int | None = None,
    ) -> int:
        version = self.latest_version() + 1 if version is None else version
        # The random suffix prevents a retry from colliding with files left by a failed attempt.
        name = f"{version:08d}-{kind}-{uuid.uuid4().hex[:8]}"
        rows = rows.selectExpr(*map(quoted, self.layout))
        part = (
            self._write_buckets(rows, name, buckets)
            if self.bucket_by
            else self._write_whole(rows, name)
        )
        folders.write_metadata(
            self.spark,
            f"{self.folder}/{name}",
            base_state._replace(live=[*base_state.live, part])._asdict(),
        )
        folders.commit(self.spark, f"{self.folder}/{name}")
        return version

    def _write_whole(self, rows: DataFrame, name: str) -> _Segment:
        unsorted = (
            settings.with_isolated_conf(rows, _CONCURRENT_WRITERS_CONF)
            if self.partition_by
            else rows
        )
        unsorted.write.partitionBy(*self.partition_by).parquet(
            f"{self.folder}/{name}", compression="zstd"
        )
        # A table without keys is always replaced in full, so its row count is not needed.
        return _Segment(
            name, self._read_part(_Segment(name, 0)).count() if self.keys else 0
        )

    def _write_buckets(
        self, rows: DataFrame, name: str, buckets: int | None
    ) -> _Segment:
        folder = f"{self.folder}/{name}"
        if buckets:
            self._write_dealt(
                rows.selectExpr("*", f"{self.bucket_of(buckets)} AS {_BUCKET}"), folder
            )
            written = self.spark.read.schema(to_ddl(self.layout)).parquet(folder)
            return self._described(_Segment(name, written.count(), buckets), written)
        with scratch_tables(self.spark) as store:
            materialized = store(rows)
            row_count = materialized.count()
            buckets = self.bucket_count(row_count)
            bucketed = materialized.selectExpr(
                "*", f"{self.bucket_of(buckets)} AS {_BUCKET}"
            )
            self._write_dealt(bucketed.hint("rebalance", _BUCKET), folder)
            return self._described(_Segment(name, row_count, buckets), materialized)

    def _write_dealt(self, bucketed: DataFrame, folder: str) -> None:
        hashed = bucketed.selectExpr("*", f"{self._hash()} AS {_HASH}")
        partition_columns = [_BUCKET, *self.partition_by]
        sorted_df = hashed.sortWithinPartitions(
            *partition_columns, _HASH, *filter(None, [self.sort_by])
        )
        sorted_df.write.options(**_BUCKET_WRITE_OPTIONS).partitionBy(
            *partition_columns
        ).parquet(folder)

    def _described(self, part: _Segment, rows: DataFrame) -> _Segment:
        """Return a newly written segment's metadata with its empty buckets and skewed hashes filled in."""
        if self.sort_by and part.rows > _PAGE_ROWS:
            part = part._replace(
                crowded=_find_skewed_hashes(
                    rows.selectExpr(f"{self._hash()} AS {_HASH}")
                )
            )
        written_buckets = map(
            int,
            folders.list_partition_values(
                self.spark, f"{self.folder}/{part.name}", _BUCKET
            ),
        )
        return part._replace(
            empty=sorted(set(range(part.buckets)).difference(written_buckets))
        )

    def _read_whole(self, segments: Sequence[_Segment]) -> DataFrame:
        """Read and merge segments, using positional deletes on a large base once changed keys cost a bit per row."""
        base, *deltas = segments
        key_bits = 64 * len(self.keys) * sum(part.rows for part in deltas)
        use_positions = settings.BUCKET_ROWS.value(self.spark) < base.rows <= key_bits
        segment_dfs = [
            self._read_part(base, placed=use_positions),
            *map(self._read_part, deltas),
        ]
        return self._merged(segment_dfs, base.rows if use_positions else 0)

    def _merged(
        self, segment_dfs: Sequence[DataFrame], base_row_count: int = 0
    ) -> DataFrame:
        """Apply the changes from later segments to the base (oldest) segment.

        If `base_row_count` is nonzero, the base must have the `POSITION_EXPRS` columns, and only those
        and its keys are shuffled.
        """
        base, *deltas = segment_dfs
        if not deltas:
            return base
        updates = union_sources(deltas)
        if base_row_count:
            positions = base.select(*self.keys, *POSITION_EXPRS)
            replaced = join_summary(
                positions, updates.select(*self.keys), self.keys, "left_semi"
            )
            unchanged = drop_positions(base, replaced, base_row_count)
        else:
            unchanged = join_summary(
                base, updates.select(*self.keys), self.keys, "left_anti"
            )
        return unchanged.unionByName(
            get_latest_rows(updates, self.keys, ["_version"])
            if len(deltas) > 1
            else updates
        )

    def _read_part(
        self,
        part: _Segment,
        hashes: Collection[int] | None = None,
        condition: str = "true",
        placed: bool = False,
    ) -> DataFrame:
        """Read a whole segment, or only the buckets containing `hashes`. `placed` adds the `POSITION_EXPRS` columns."""
        folder = f"{self.folder}/{part.name}"
        bucket_ids = (
            set(range(part.buckets))
            if hashes is None
            else {key_hash >> part.shift for key_hash in hashes}
        )
        paths = [
            f"{folder}/{_BUCKET}={bucket_id}" if self.bucket_by else folder
            for bucket_id in sorted(bucket_ids - set(part.empty))
        ]
        reader = self.spark.read.schema(to_ddl({**self.layout, _HASH: "bigint"}))
        rows = (
            (reader.option("basePath", folder) if paths else reader)
            .parquet(*paths)
            .filter(condition)
        )
        position_exprs = alias_exprs(POSITION_EXPRS) if placed else []
        return rows.selectExpr(
            *map(quoted, self.layout),
            f"{_parse_version(part.name)} AS _version",
            *position_exprs,
        )

    def _hash(self) -> str:
        cast_exprs = ", ".join(
            f"CAST({quoted(name)} AS {self.layout[name]})" for name in self.bucket_by
        )
        return f"shiftrightunsigned(xxhash64({cast_exprs}), {64 - _HASH_BITS})"

    def _names(self) -> list[str]:
        return folders.list_committed_subfolders(self.spark, self.folder)

    def _state(self, version: int | None = None) -> _State:
        names = [
            name
            for name in self._names()
            if version is None or _parse_version(name) <= version
        ]
        return self._noted_with(names[-1]) if names else _State([])

    def _noted_with(self, name: str) -> _State:
        metadata = folders.read_metadata(self.spark, f"{self.folder}/{name}")
        return _State(
            [_Segment(*part) for part in metadata["live"]], metadata["progress"]
        )


def _find_skewed_hashes(hashed: DataFrame) -> list[int]:
    skewed_counts = hashed.groupBy(_HASH).count().filter(f"count > {_PAGE_ROWS}")
    return [
        key_hash
        for key_hash, _ in skewed_counts.orderBy(F.desc("count"), _HASH).take(
            _MAX_SKEWED_HASHES
        )
    ]


def _identity(rows: DataFrame) -> DataFrame:
    return rows


def _parse_version(name: str) -> int:
    return int(name.split("-")[0])
