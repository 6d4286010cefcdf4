"""Training data partitioned into shards that stay cached on the executors between passes."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchframe.functions.sql import quoted
from matchframe.models.matrices import packed, unpack_matrix
from matchframe.operators import splits

# Tree aggregation fan-in: shard results are summed in groups of this size until one group remains.
_FAN_IN = 64
_BLOCK_SCHEMA = "shard bigint, spoiled_rows bigint, row_hashes binary, matrix binary"
_RESULT_SCHEMA = "name string, part bigint, vector array<double>"


@dataclass(frozen=True)
class Shard:
    """A task's in-memory view of one shard: a matrix of its rows, sorted by row hash."""

    columns: Sequence[str]
    row_hashes: np.ndarray
    matrix: np.ndarray

    def batches(
        self, columns: Sequence[str], size: int, order: np.ndarray | None = None
    ) -> Iterator[np.ndarray]:
        """Yield the given columns in batches of `size` rows, following the row indices in `order` if provided."""
        column_indices = np.array([self.columns.index(name) for name in columns])
        row_indices = np.arange(len(self.matrix)) if order is None else order
        for start in range(0, len(row_indices), size):
            yield self.matrix.take(row_indices[start : start + size], axis=0).take(
                column_indices, axis=1
            )


@dataclass(frozen=True)
class ShardedRows:
    """One cached block per shard, serialized to avoid per-row conversion on each pass."""

    blocks: DataFrame
    columns: Sequence[str]
    row_count: int
    shard_count: int

    def sum_over_shards(
        self, func: Callable[[Shard], Mapping[str, np.ndarray]]
    ) -> dict[str, np.ndarray]:
        """Apply `func` to every shard and sum the returned vectors by name.

        Summation order is fixed by shard number, so results are bitwise reproducible on any cluster.
        """
        return self.sum_over_groups(partial(map, func), 1)

    def sum_over_groups(
        self,
        func: Callable[[Sequence[Shard]], Iterable[Mapping[str, np.ndarray]]],
        size: int,
    ) -> dict[str, np.ndarray]:
        """Like `sum_over_shards`, but `func` takes up to `size` of a task's shards and returns a result per shard."""
        columns = self.columns

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = (block for batch in batches for block in batch.to_struct_array())
            while group := list(islice(blocks, size)):
                yield pa.RecordBatch.from_pylist(
                    [
                        {"name": name, "part": block["shard"].as_py(), "vector": vector}
                        for block, vectors in zip(
                            group,
                            func(
                                [_deserialize_shard(block, columns) for block in group]
                            ),
                            strict=True,
                        )
                        for name, vector in vectors.items()
                    ]
                )

        results = self.blocks.mapInArrow(process_partition, _RESULT_SCHEMA)
        num_parts = self.shard_count
        while num_parts > _FAN_IN:
            grouped = results.selectExpr("*", f"part DIV {_FAN_IN} AS bundle").groupBy(
                "name", "bundle"
            )
            results = grouped.applyInArrow(_merge_partial_sums, _RESULT_SCHEMA)
            num_parts = math.ceil(num_parts / _FAN_IN)
        partial_sums = results.toArrow()
        names = partial_sums["name"].unique().to_pylist()
        return {
            name: _sum_in_order(partial_sums.filter(pc.field("name") == name))
            for name in names
        }


@contextmanager
def sharded(
    rows: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    seed: int,
    shard_rows: int,
) -> Iterator[ShardedRows]:
    """Shuffle the rows into balanced shards of bounded size and cache them until the context exits.

    `keys` identify a row. If an executor is lost, its shards are recomputed deterministically from lineage.
    Raises a `ValueError` if a value is missing, since a single NaN would propagate to every weight.
    """
    row_count = rows.count()
    num_shards = splits.shard_count(row_count, shard_rows)

    def serialize_shard(shard: pa.Table) -> pa.Table:
        order = pc.sort_indices(shard["row_hash"]).to_numpy()
        matrix = (
            pc.list_flatten(shard["numbers"])
            .to_numpy()
            .reshape(-1, len(columns))[order]
        )
        return pa.Table.from_pylist(
            [
                {
                    "shard": shard["shard"][0].as_py(),
                    "spoiled_rows": np.count_nonzero(~np.isfinite(matrix).all(axis=1)),
                    "row_hashes": shard["row_hash"].to_numpy()[order].tobytes(),
                    "matrix": packed(matrix),
                }
            ]
        )

    # A single array column transfers to Python much faster than separate columns.
    exprs = [
        f"array({', '.join(f'double({name})' for name in map(quoted, columns))}) AS numbers"
    ]
    blocks = (
        splits.assign_shards(rows, keys, exprs, num_shards, seed)
        .groupBy("shard")
        .applyInArrow(serialize_shard, _BLOCK_SCHEMA)
    )
    blocks.persist()
    try:
        if invalid_count := blocks.selectExpr("sum(spoiled_rows)").first()[0]:
            raise ValueError(
                f"{invalid_count} training rows have missing values; fill or drop them first"
            )
        yield ShardedRows(blocks, columns, row_count, num_shards)
    finally:
        blocks.unpersist()


def _deserialize_shard(block: pa.StructScalar, columns: Sequence[str]) -> Shard:
    row_hashes = np.frombuffer(block["row_hashes"].as_buffer(), np.int64)
    return Shard(columns, row_hashes, unpack_matrix(block["matrix"].as_buffer()))


def _sum_in_order(results: pa.Table) -> np.ndarray:
    return np.stack(results.sort_by("part")["vector"].to_numpy()).sum(axis=0)


def _merge_partial_sums(results: pa.Table) -> pa.Table:
    return pa.table(
        {
            "name": results["name"][:1],
            "part": results["bundle"][:1],
            "vector": [_sum_in_order(results)],
        }
    )
