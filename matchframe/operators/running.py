"""Skew-resistant running totals and row numbers.

A window partitioned by key sorts all of that key's rows in a single task. To avoid this, hot keys
are first split into contiguous range slices. Each slice gets its own window, and the totals of the
preceding slices are added as an offset. Large timelines are shuffled as `bundles` instead and
aggregated as the bundles are unpacked.
"""

import re
from collections.abc import Mapping, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.sql import key_hash, quote_columns, quoted
from matchframe.operators import bundles
from matchframe.operators.columns import (
    alias_exprs,
    derive,
    derive_apart,
    union_sources,
)
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_summary
from matchframe.operators.slices import Slicing

_FRAME_INCLUDING_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_EXCLUDING_CURRENT = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_MAX_TIMESTAMP = 2**63 - 1
_SIMPLE_AGGREGATE_PATTERN = re.compile(r"(sum|count)\((\w+)\)")


class SlicedRows(NamedTuple):
    """Rows tagged with a `_slice` id, plus the offsets needed to compute their running totals.

    `carried` holds the offset for each slice of a split key, or None if no key is split.
    `row_count` is the estimated size of a timeline that has not been shuffled yet, and 0 otherwise.
    """

    rows: DataFrame
    carried: DataFrame | None
    keys: Sequence[str]
    order: Sequence[str]
    totals: Mapping[str, str]
    row_count: int = 0

    @classmethod
    def cut(
        cls,
        rows: DataFrame,
        contributing_df: DataFrame,
        slicing: Slicing,
        totals: Mapping[str, str],
    ) -> Self:
        """Assign `rows` to slices. `contributing_df` is the subset of rows that affects the totals."""
        offsets_df = (
            _compute_slice_offsets(contributing_df, slicing, totals)
            if slicing.cuts
            else None
        )
        return cls(
            slicing.assign(rows, "_slice"),
            offsets_df,
            slicing.keys,
            slicing.order,
            totals,
        )

    def totalled(self, frame: str = _FRAME_INCLUDING_CURRENT) -> DataFrame:
        """Return the rows with running totals. Input already partitioned by key and slice is not shuffled."""
        slice_keys = [*self.keys, "_slice"]
        slice_window = f"OVER (PARTITION BY {quote_columns(slice_keys)} ORDER BY {quote_columns(self.order)} {frame})"
        slice_totals_df = self.rows.selectExpr(
            "*",
            *alias_exprs(
                {
                    name: f"coalesce({expr} {slice_window}, 0)"
                    for name, expr in self.totals.items()
                }
            ),
        )
        return self.completed(slice_totals_df)

    def completed(self, slice_totals_df: DataFrame) -> DataFrame:
        """Add the `carried` offsets to the running totals computed within each slice."""
        if self.carried is None:
            return slice_totals_df.drop("_slice")
        # Safe to broadcast at any data size: one row per boundary, capped by `slices.MAX_BOUNDARIES`.
        joined_df = join_summary(
            slice_totals_df, F.broadcast(self.carried), [*self.keys, "_slice"], "left"
        )
        total_exprs = {
            name: f"{quoted(name)} + coalesce(_carried.{quoted(name)}, 0)"
            for name in self.totals
        }
        return derive_apart(joined_df, total_exprs).drop("_slice", "_carried")


def running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    totals: Mapping[str, str],
    include_current: bool = True,
    spread_like: DataFrame | None = None,
    dealt_by: tuple[str, int] | None = None,
) -> DataFrame:
    """Add running total columns for each key.

    `totals` maps output columns to additive aggregates (`sum`, `count`, `count_if`); an empty frame
    yields 0. `order` sorts ascending with nulls first and should be unique within a key. Null keys
    form their own group, and without keys the totals span the whole table.

    `spread_like` is an optional DataFrame to sample slice boundaries from. It should be cheaper to
    scan than `rows` and have a similar distribution of key and order values. `dealt_by` is an
    optional pair of one of the keys and a partition count: rows with the same value for that key
    are colocated in one partition, unless they are split into slices.
    """
    slicing = Slicing.find(rows if spread_like is None else spread_like, keys, order)
    sliced = SlicedRows.cut(rows, rows, slicing, totals)
    if dealt_by:
        key, num_partitions = dealt_by
        # Spark optimizes a constant `_slice` out of the window, so partitioning by it would add a second shuffle.
        sliced = sliced._replace(
            rows=sliced.rows.repartition(
                num_partitions, key, *(["_slice"] if slicing.cuts else [])
            )
        )
    return sliced.totalled(
        _FRAME_INCLUDING_CURRENT if include_current else _FRAME_EXCLUDING_CURRENT
    )


def add_row_numbers(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    output_col: str,
    spread_like: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive zero-based bigint row numbers per key, or globally if there are no keys."""
    return running_totals(
        rows,
        keys,
        order,
        {output_col: "count(*)"},
        include_current=False,
        spread_like=spread_like,
    )


def with_prior_totals(
    requests: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
    totals: Mapping[str, str],
) -> DataFrame:
    """Add point-in-time totals to each request, over strictly earlier events with the same key.

    Both DataFrames must contain `keys`, the timestamp `time_col` and `tiebreaker`, and share no
    other column. `tiebreaker` is any high-cardinality column; it allows a skewed timestamp to be
    split across slices. A null key or timestamp matches nothing. `totals` must refer to event
    columns, which are null on requests, so count with `count(column)`. The inputs are unioned into
    one timeline, which costs a single shuffle and avoids joining each request to each event.
    """
    totals_df = totals_at_requests(
        build_timeline(requests, events, keys, time_col, tiebreaker, totals),
        requests.columns,
    )
    return totals_df.selectExpr(*map(quoted, [*requests.columns, *totals]))


def build_timeline(
    requests: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tiebreaker: str,
    totals: Mapping[str, str],
) -> SlicedRows:
    """Union requests and events into a sliced timeline that can be persisted (step 1 of `with_prior_totals`)."""
    # A request sorts just before events with the same timestamp. With a null key or timestamp,
    # requests sort before all events and events sort after all requests, so they never match.
    keys_not_null = " AND ".join(
        ["true", *(f"{quoted(key)} IS NOT NULL" for key in keys)]
    )
    sort_key = f"IF({keys_not_null}, 2 * unix_micros({quoted(time_col)}), NULL)"
    requests_df = requests.selectExpr(
        "*", f"coalesce({sort_key}, -{_MAX_TIMESTAMP}) AS _tick", "true AS _is_request"
    )
    events_df = events.selectExpr(
        f"* EXCEPT ({quoted(time_col)})",
        f"coalesce({sort_key} + 1, {_MAX_TIMESTAMP}) AS _tick",
    )
    # Events have the same skew as requests and are cheaper to scan, so sample them, treating half as requests.
    request_sort_key = f"IF(_tick = {_MAX_TIMESTAMP}, -_tick, _tick - 1)"
    proxy_df = derive(
        events_df,
        {"_tick": f"IF(xxhash64({quoted(tiebreaker)}) < 0, {request_sort_key}, _tick)"},
    )
    slicing = Slicing.find_short(proxy_df, keys, ["_tick", tiebreaker])
    timeline = SlicedRows.cut(
        union_sources([requests_df, events_df]), events_df, slicing, totals
    )
    return timeline._replace(row_count=2 * slicing.row_count)


def totals_at_requests(timeline: SlicedRows, keep_cols: Sequence[str]) -> DataFrame:
    """Return a timeline's requests with their totals and at least `keep_cols` (step 2 of `with_prior_totals`)."""
    slice_keys = [*timeline.keys, "_slice"]
    terms = _parse_simple_aggregates(timeline.rows, timeline.totals)
    output_cols = list(dict.fromkeys([*keep_cols, *slice_keys]))
    required_cols = dict.fromkeys(
        [
            *output_cols,
            *timeline.order,
            "_is_request",
            *(column for _, column in terms.values()),
        ]
    )
    rows = timeline.rows.selectExpr(*map(quoted, required_cols))
    num_groups = bundles.estimate_group_count(rows, timeline.row_count)
    if not num_groups or not terms:
        return timeline.totalled().filter("_is_request")
    schema = aggregate(rows, list(map(quoted, output_cols)), timeline.totals).schema
    compute_totals = partial(
        _compute_slice_totals, slice_keys, list(timeline.order), output_cols, terms
    )
    group_expr = f"pmod({key_hash(slice_keys)}, {num_groups})"
    return timeline.completed(
        bundles.apply_to_groups(
            rows, group_expr, compute_totals, schema, [*slice_keys, *timeline.order]
        )
    )


def _parse_simple_aggregates(
    rows: DataFrame, totals: Mapping[str, str]
) -> dict[str, tuple[str, str]]:
    """Parse each total into (function, column). Return {} unless all are column counts or bigint/double sums."""
    dtypes, terms = dict(rows.dtypes), {}
    for name, expr in totals.items():
        match = _SIMPLE_AGGREGATE_PATTERN.fullmatch(expr)
        if (
            not match
            or match[2] not in dtypes
            or (match[1] == "sum" and dtypes[match[2]] not in ("bigint", "double"))
        ):
            return {}
        terms[name] = match.groups()
    return terms


def _compute_slice_totals(
    slice_keys: list[str],
    order: list[str],
    kept: list[str],
    terms: Mapping[str, tuple[str, str]],
    rows: pa.Table,
) -> pa.Table:
    """Return the request rows with their running totals within each slice. `rows` must hold complete slices."""
    rows = rows.sort_by(
        [(name, "ascending") for name in [*slice_keys, *order]],
        null_placement="at_start",
    )
    boundaries = bundles.find_run_boundaries(rows, slice_keys)
    request_indices = np.flatnonzero(rows["_is_request"].fill_null(False))
    slice_starts = boundaries[np.searchsorted(boundaries, request_indices, "right") - 1]
    sum_cols = [column for function, column in terms.values() if function == "sum"]
    # Restart the cumulative sum at each slice so floating-point error does not carry across slices.
    sums = np.zeros((len(sum_cols), len(rows)))
    for values, column in zip(sums, sum_cols):
        values += rows[column].fill_null(0).to_numpy()
    for start, end in pairwise(boundaries.tolist()):
        np.cumsum(sums[:, start:end], axis=1, out=sums[:, start:end])

    def compute_running_total(function: str, column: str) -> np.ndarray:
        if function == "sum" and rows[column].type == pa.float64():
            return sums[sum_cols.index(column), request_indices]
        if function == "sum" and np.abs(sums[sum_cols.index(column)]).max() >= 2**63:
            raise OverflowError(f"The running sum of {column} does not fit a bigint")
        values = (
            rows[column].fill_null(0) if function == "sum" else rows[column].is_valid()
        )
        prefix_sums = np.append(0, values.to_numpy().cumsum(dtype=np.int64))
        return prefix_sums[request_indices + 1] - prefix_sums[slice_starts]

    request_columns = dict(zip(kept, rows.select(kept).take(request_indices).columns))
    return pa.table(
        request_columns
        | {name: compute_running_total(*term) for name, term in terms.items()}
    )


def _compute_slice_offsets(
    rows: DataFrame, slicing: Slicing, totals: Mapping[str, str]
) -> DataFrame:
    """For each slice after a key's first, return a `_carried` struct with the totals of all preceding slices."""
    sliced_df = slicing.assign(rows.filter(slicing.is_cut()), "_slice")
    slice_totals_df = aggregate(
        sliced_df, [*slicing.keys, "_slice"], totals
    ).selectExpr(
        "*", f"{slicing.last_slice()} AS _last", "_slice < _last AS _is_followed"
    )
    key_window = (
        f"PARTITION BY {quote_columns([*slicing.keys, '_is_followed'])} ORDER BY _slice"
    )
    running_sums = ", ".join(
        alias_exprs(
            {
                name: f"sum({quoted(name)}) OVER ({key_window} {_FRAME_INCLUDING_CURRENT})"
                for name in totals
            }
        )
    )
    # Slices with no contributing rows are missing here, so forward-fill offsets through the next non-empty slice.
    return (
        slice_totals_df.selectExpr(
            "*",
            f"struct({running_sums}) AS _carried",
            f"lead(_slice) OVER ({key_window}) AS _next",
        )
        .filter("_is_followed")
        .selectExpr(
            *map(quoted, slicing.keys),
            "_carried",
            "explode(sequence(_slice + 1, coalesce(_next, _last))) AS _slice",
        )
    )
