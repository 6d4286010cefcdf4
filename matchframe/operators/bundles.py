"""Shuffling of wide numeric rows as compressed bundles.

Spark's shuffle is row-oriented, and a row of unrelated numbers compresses poorly. Here each task
bundles the rows that share a destination and applies lossless columnar compression. Spark then
shuffles the bundles as ordinary rows.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from matchframe import settings

_BUNDLE_SCHEMA = "group int, rows int, size long, content binary"
_WORD_BYTES = 8
# Above this many groups, a task has so few rows per group that a plain shuffle is cheaper.
_MAX_GROUPS = 8192
# A column may use delta encoding, byte stream split, or both; the choice is made by compressing a sample.
_STEPS, _BYTEWISE = 1, 2
_ENCODINGS = np.array([0, _STEPS, _BYTEWISE, _STEPS | _BYTEWISE], np.uint8)
_ENCODING_SAMPLE_ROWS = 2048


def estimate_group_count(df: DataFrame, row_count: int) -> int:
    """Estimate the number of `settings.BUNDLE_BYTES`-sized groups for `row_count` rows; 0 if not worth bundling."""
    spark = df.sparkSession
    num_groups = math.ceil(
        row_count * len(df.columns) * _WORD_BYTES / settings.BUNDLE_BYTES.value(spark)
    )
    return (
        max(num_groups, spark.sparkContext.defaultParallelism)
        if 1 < num_groups <= _MAX_GROUPS
        else 0
    )


def apply_to_groups(
    df: DataFrame,
    group_expr: str,
    func: Callable[[pa.Table], pa.Table],
    schema: StructType,
    alike_by: Sequence[str] = (),
) -> DataFrame:
    """Group by the integer expression `group_expr` and apply `func` to each group. A group must fit in memory.

    `alike_by` lists optional sort columns that cluster similar rows for better compression.
    """
    layout = to_arrow_schema(df.schema)

    def process_group(bundles: pa.Table) -> pa.Table:
        return func(_deserialize_bundles(bundles.to_pylist(), layout))

    return (
        _bundle_rows(df, group_expr, alike_by)
        .groupBy("group")
        .applyInArrow(process_group, schema)
    )


def repartition(
    df: DataFrame,
    num_partitions: int,
    partition_expr: str,
    alike_by: Sequence[str] = (),
) -> DataFrame:
    """Repartition the rows, using the integer expression `partition_expr` as the partition ID."""
    partitioned_df = _bundle_rows(df, partition_expr, alike_by).repartitionById(
        num_partitions, "group"
    )
    return partitioned_df.mapInArrow(
        partial(_unbundle_batches, to_arrow_schema(df.schema)), df.schema
    )


def find_run_boundaries(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys, plus the final end offset. Null is a distinct key."""
    codes = [
        table[key].combine_chunks().dictionary_encode("encode").indices.to_numpy()
        for key in keys
    ]
    return np.flatnonzero(np.diff(codes, prepend=-1, append=-1).any(axis=0))


def _bundle_rows(df: DataFrame, group_expr: str, alike_by: Sequence[str]) -> DataFrame:
    portion_bytes = settings.BUNDLE_BYTES.value(df.sparkSession)
    bundle_partition = partial(
        _bundle_batches, to_arrow_schema(df.schema), list(alike_by), portion_bytes
    )
    return df.selectExpr("*", f"int({group_expr}) AS _group").mapInArrow(
        bundle_partition, _BUNDLE_SCHEMA
    )


def _bundle_batches(
    layout: pa.Schema,
    alike_by: list[str],
    portion_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= portion_bytes:
            yield _serialize_bundles(pa.Table.from_batches(buffer), layout, alike_by)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield _serialize_bundles(pa.Table.from_batches(buffer), layout, alike_by)


def _serialize_bundles(
    table: pa.Table, layout: pa.Schema, alike_by: list[str]
) -> pa.RecordBatch:
    """Serialize one bundle per group: 64-bit words, other columns, then the words' null bitmap and encodings."""
    table = table.sort_by(
        [(name, "ascending") for name in ["_group", *alike_by]]
    ).combine_chunks()
    (word_fields, other_schema), codec = _split_fields_by_width(layout), pa.Codec(
        "zstd", 3
    )
    columns = [table[field.name].chunk(0).view(pa.int64()) for field in word_fields]
    words = np.array([column.fill_null(0) for column in columns], np.int64).reshape(
        -1, len(table)
    )
    nulls = np.array([column.is_null() for column in columns], bool).reshape(
        -1, len(table)
    )
    other_batch = (
        table.select(other_schema.names).cast(other_schema).to_batches()[0]
        if other_schema
        else None
    )
    bounds = find_run_boundaries(table, ["_group"])
    largest = np.diff(bounds).argmax()
    encodings = _choose_encodings(
        words[:, bounds[largest] : bounds[largest + 1]][:, :_ENCODING_SAMPLE_ROWS],
        codec,
    )
    sizes, payloads = [], []
    for start, end in pairwise(bounds.tolist()):
        other_bytes = other_batch[start:end].serialize() if other_schema else b""
        payload = b"".join(
            [
                _encode_words(words[:, start:end], encodings),
                other_bytes,
                np.packbits(nulls[:, start:end]),
                encodings,
            ]
        )
        sizes.append(len(payload))
        payloads.append(codec.compress(payload, asbytes=True))
    group_ids = table["_group"].chunk(0).take(bounds[:-1])
    row_counts = np.diff(bounds).astype(np.int32)
    return pa.record_batch(
        {"group": group_ids, "rows": row_counts, "size": sizes, "content": payloads}
    )


def _unbundle_batches(
    layout: pa.Schema, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for bundle in batch.to_pylist():
            yield from _deserialize_bundles([bundle], layout).to_batches()


def _deserialize_bundles(bundles: Sequence[dict], layout: pa.Schema) -> pa.Table:
    (word_fields, other_schema), codec = _split_fields_by_width(layout), pa.Codec(
        "zstd"
    )
    bounds = np.cumsum([0, *(bundle["rows"] for bundle in bundles)]).tolist()
    words = np.empty((len(word_fields), bounds[-1]), np.int64)
    nulls = np.empty((len(word_fields), bounds[-1]), bool)
    other_batches = []
    for bundle, (start, end) in zip(bundles, pairwise(bounds)):
        payload = np.frombuffer(
            codec.decompress(bundle["content"], bundle["size"]), np.uint8
        )
        num_words = len(word_fields) * (end - start)
        encodings_offset = len(payload) - len(word_fields)
        other_offset = num_words * _WORD_BYTES
        nulls_offset = encodings_offset - math.ceil(num_words / 8)
        words[:, start:end] = _decode_words(
            payload[:other_offset], payload[encodings_offset:], end - start
        )
        nulls[:, start:end] = np.unpackbits(
            payload[nulls_offset:encodings_offset], count=num_words
        ).reshape(-1, end - start)
        if other_schema:
            other_batches.append(
                pa.ipc.read_record_batch(
                    payload[other_offset:nulls_offset].tobytes(), other_schema
                )
            )
    columns = {
        field.name: pa.array(values, mask=mask).view(field.type)
        for field, values, mask in zip(word_fields, words, nulls)
    }
    return pa.table(
        columns
        | dict(
            zip(
                other_schema.names,
                pa.Table.from_batches(other_batches, other_schema).columns,
            )
        ),
        layout,
    )


def _split_fields_by_width(layout: pa.Schema) -> tuple[list[pa.Field], pa.Schema]:
    """Return the 64-bit fields and a schema of the remaining fields."""
    word_fields = [
        field
        for field in layout
        if field.type in (pa.int64(), pa.float64()) or pa.types.is_timestamp(field.type)
    ]
    return word_fields, pa.schema(
        [field for field in layout if field not in word_fields]
    )


def _choose_encodings(words: np.ndarray, codec: pa.Codec) -> np.ndarray:
    def choose_encoding(column: np.ndarray) -> int:
        return min(
            _ENCODINGS,
            key=lambda encoding: codec.compress(
                _encode_words(column[None], encoding[None])
            ).size,
        )

    return np.array(list(map(choose_encoding, words)), np.uint8)


def _encode_words(words: np.ndarray, encodings: np.ndarray) -> bytes:
    # Deltas are computed on raw bit patterns and wrap on overflow, so they are lossless for every type.
    encoded = words.copy()
    is_delta = encodings & _STEPS > 0
    is_byte_split = encodings & _BYTEWISE > 0
    encoded[is_delta, 1:] -= words[is_delta, :-1]
    byte_streams = (
        encoded[is_byte_split]
        .view(np.uint8)
        .reshape(-1, words.shape[1], _WORD_BYTES)
        .transpose(2, 0, 1)
    )
    return encoded[~is_byte_split].tobytes() + byte_streams.tobytes()


def _decode_words(
    payload: np.ndarray, encodings: np.ndarray, row_count: int
) -> np.ndarray:
    words = np.empty((len(encodings), row_count), np.int64)
    is_delta = encodings & _STEPS > 0
    is_byte_split = encodings & _BYTEWISE > 0
    streams_offset = np.count_nonzero(~is_byte_split) * row_count * _WORD_BYTES
    words[~is_byte_split] = (
        payload[:streams_offset].view(np.int64).reshape(-1, row_count)
    )
    words[is_byte_split] = (
        payload[streams_offset:]
        .reshape(_WORD_BYTES, -1)
        .T.ravel()
        .view(np.int64)
        .reshape(-1, row_count)
    )
    words[is_delta] = words[is_delta].cumsum(axis=1)
    return words
