"""Range partitioning of hot keys into contiguous slices of roughly equal size."""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from matchframe import settings
from matchframe.functions.dates import EXACT_TIMESTAMP_FORMATS
from matchframe.functions.sql import key_hash, quote_columns, lookup_or_default, quoted
from matchframe.operators.grouping import get_first_rows

MAX_BOUNDARIES = 8192

_SLICES_PER_TASK = 8
_SAMPLES_PER_SLICE = 16
_MIN_ROWS_WITHOUT_KEYS = 100
_MOST_SLICE_ROWS = 250_000


class SliceBoundary(NamedTuple):
    key_hash: int
    place_json: str


@dataclass(frozen=True)
class Slicing:
    """Up to `MAX_BOUNDARIES` boundaries that split keys along `order`, sorted by key hash and order values.

    Boundaries only affect how work is distributed. For any choice of boundaries, each row belongs
    to exactly one slice, and a key's slices follow the sort order. `row_count` is the size of the
    table the boundaries were sampled from.
    """

    keys: Sequence[str]
    order: Sequence[str]
    cuts: Sequence[SliceBoundary]
    row_count: int = 0

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        num_slices: int = 0,
    ) -> Self:
        """Sample slice boundaries in a single pass over the key and order columns.

        Rows are hashed into a fixed number of bins, and one row is sampled per bin. Evenly spaced
        samples of a key become its boundaries, so a key with few samples is not split. Set
        `num_slices` to sample enough rows for more slices than the cluster's parallelism requires.
        """
        spark = rows.sparkSession
        num_bins = (
            min(
                MAX_BOUNDARIES,
                max(num_slices, _SLICES_PER_TASK * settings.get_parallelism(spark)),
            )
            * _SAMPLES_PER_SLICE
        )
        binned_df = (
            rows.selectExpr(f"{key_hash(keys)} AS key_hash", *map(quoted, order))
            .selectExpr("*", "xxhash64(*) AS _draw")
            .selectExpr("*", f"pmod(_draw, {num_bins}) AS _bin")
        )
        sort_key_json = F.to_json(F.struct("key_hash", *order), EXACT_TIMESTAMP_FORMATS)
        samples = (
            get_first_rows(binned_df, ["_bin"], "_draw", count_as="bin_rows")
            .orderBy("key_hash", *order)
            .select("key_hash", "bin_rows", sort_key_json.alias("place_json"))
            .take(num_bins)
        )
        # Without keys, slices are the only source of parallelism, so even small ones pay off.
        min_rows = (
            settings.MIN_SLICE_ROWS.value(spark) if keys else _MIN_ROWS_WITHOUT_KEYS
        )
        row_count = max(1, sum(sample.bin_rows for sample in samples))
        step = max(_SAMPLES_PER_SLICE, math.ceil(min_rows * len(samples) / row_count))
        samples_by_key = (
            list(group) for _, group in groupby(samples, lambda sample: sample.key_hash)
        )
        boundaries = [
            SliceBoundary(sample.key_hash, sample.place_json)
            for group in samples_by_key
            for sample in group[step::step]
        ]
        return cls(keys, order, boundaries, row_count)

    @classmethod
    def find_short(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Like `find`, but resample with more slices if the default ones would be too large to fit in memory."""
        slicing = cls.find(rows, keys, order)
        num_slices = math.ceil(slicing.row_count / _MOST_SLICE_ROWS)
        fits_in_memory = num_slices <= _SLICES_PER_TASK * settings.get_parallelism(
            rows.sparkSession
        )
        return slicing if fits_in_memory else cls.find(rows, keys, order, num_slices)

    def is_cut(self) -> str:
        """Return a SQL predicate matching rows whose key is split into slices."""
        hashes = ", ".join(f"{value}L" for value in self._last_slices())
        return f"{key_hash(self.keys)} IN ({hashes})" if hashes else "false"

    def last_slice(self) -> str:
        """Return a SQL expression for the highest slice id of a row's key."""
        return lookup_or_default(key_hash(self.keys), self._last_slices(), default=0)

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a slice id column: the number of boundaries at or before the row, or 0 if its key is not split."""
        if not self.cuts:
            return rows.selectExpr("*", f"0 AS {name}")
        keyed_df = rows.selectExpr(
            "*",
            f"struct({key_hash(self.keys)} AS key_hash, {quote_columns(self.order)}) AS _place",
        )
        boundaries_json = F.lit(
            f"[{','.join(boundary.place_json for boundary in self.cuts)}]"
        )
        boundaries = F.from_json(
            boundaries_json,
            ArrayType(keyed_df.schema["_place"].dataType),
            EXACT_TIMESTAMP_FORMATS,
        )
        strides = ", ".join(
            str(2**bit) for bit in reversed(range(len(self.cuts).bit_length()))
        )
        binary_search = f"""aggregate(array({strides}), 0, (passed, stride) ->
            IF(get(_cuts, passed + stride - 1) <= _place, passed + stride, passed))"""
        return keyed_df.withColumn("_cuts", F.sort_array(boundaries)).selectExpr(
            "* EXCEPT (_place, _cuts)",
            f"IF({self.is_cut()}, {binary_search}, 0) AS {name}",
        )

    def _last_slices(self) -> dict[int, int]:
        return {
            boundary.key_hash: slice_id
            for slice_id, boundary in enumerate(self.cuts, start=1)
        }
