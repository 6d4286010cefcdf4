"""Streaming updates of player averages and scaler statistics from box scores."""

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.operators import history
from matchframe.operators.cleaning import cast_box_scores
from matchframe.operators.columns import derive, union_sources, unpivot
from matchframe.operators.grouping import aggregate, get_first_rows
from matchframe.operators.running import running_totals
from matchframe.operators.scaling import STATISTICS
from matchframe.schemas import AVERAGED_COLUMNS, FEATURES, SCALED_COLUMNS
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.pages import box_score_records
from matchframe.sources.tables import scratch_tables, stream_table
from matchframe.sources.versioned import VersionedTable
from matchframe.streaming.sinks import update_table

_PLAYER_KEY = ("player_id",)
# `tick` is a timestamp in epoch microseconds. Unlike timestamps, integers let a Parquet reader skip pages.
_PLAYER_TICK_KEY = ("player_id", "tick")
_NEXT_GAME_TICK = 2**63 - 1
_PARTIAL_AGGREGATES = {
    "history_rows": "count(*)",
    **history.sum_and_count_exprs(FEATURES),
}
_PRIOR_AVERAGES_SCHEMA = {
    "player_id": "bigint",
    "as_of": "timestamp",
    "history_rows": "bigint",
    **dict.fromkeys(history.mean_column_names(FEATURES), "double"),
}
# The `own_` columns aggregate the rows at the tick itself, which count toward the history of later ticks.
_STATE_SCHEMA = {
    **_PRIOR_AVERAGES_SCHEMA,
    "tick": "bigint",
    **{
        f"{prefix}{name}": "double" if name.startswith("sum_") else "bigint"
        for prefix in ("", "own_")
        for name in _PARTIAL_AGGREGATES
    },
}


def _read_box_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_box_scores(
        box_score_records(stream_table(spark, data_dir, "stat_pages"))
    )


def stream_player_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each player's averages over all their records in `averages`, for use in their next game."""
    output_path = resolve_output_folder(spark, output_dir, "stream_player_averages")
    averages_df = aggregate(
        _read_box_score_stream(spark, data_dir).filter("player_id IS NOT NULL"),
        ["player_id"],
        {
            "row_count": "count(*)",
            "last_game_time": "max(game_date)",
            **{f"avg_{name}": f"avg({name})" for name in AVERAGED_COLUMNS},
        },
    )
    table = VersionedTable(
        spark,
        f"{output_path}/averages",
        dict(averages_df.dtypes),
        _PLAYER_KEY,
        bucket_by=_PLAYER_KEY,
    )
    return update_table(averages_df, table, output_path)


def stream_scaler_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the min, max, mean and standard deviation of each scaled column in `statistics`.

    Nulls are counted and then treated as 0, as in normalization.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_scaler_statistics")
    unpivoted_df = unpivot(
        _read_box_score_stream(spark, data_dir),
        [],
        "column_name",
        SCALED_COLUMNS,
        lambda name: {"value": name},
    )
    stat_by_alias = {
        "min_value": "min",
        "max_value": "max",
        "mean": "mean",
        "std": "std",
    }
    statistics_df = aggregate(
        unpivoted_df,
        ["column_name"],
        {
            "row_count": "count(*)",
            "missing_count": "count_if(value IS NULL)",
            **{
                alias: STATISTICS[stat].format("coalesce(value, 0D)")
                for alias, stat in stat_by_alias.items()
            },
        },
    )
    table = VersionedTable(
        spark, f"{output_path}/statistics", dict(statistics_df.dtypes), ["column_name"]
    )
    return update_table(statistics_df, table, output_path)


def stream_prior_averages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain each player's point-in-time averages before each of their game times in `prior_averages`.

    A late box score updates that player's later rows. The output table also serves as the state: along
    with its averages, each row holds the sums before and at its tick, and a player's last row, with a null
    `as_of`, holds the sums for the next game. A batch reads and rewrites a player's rows only from their
    earliest new tick onward, so in-order box scores need one stored row regardless of history length.
    """
    output_path = resolve_output_folder(spark, output_dir, "stream_prior_averages")
    table = VersionedTable(
        spark,
        f"{output_path}/prior_averages",
        _STATE_SCHEMA,
        _PLAYER_TICK_KEY,
        bucket_by=_PLAYER_KEY,
        sort_by="tick",
    )

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_tables(spark) as materialize:
            tick_totals_df = materialize(_moments(batch_df, table.rows_since(batch_df)))
            # Totals and averages make rows several times larger, so shuffle by bucket before adding them.
            num_buckets = table.bucket_count(tick_totals_df.count())
            bucketed_df = tick_totals_df.selectExpr(
                "*", f"{table.bucket_of(num_buckets)} AS bucket"
            )
            table.upsert(
                _compute_updated_averages(
                    bucketed_df, max(num_buckets, settings.get_parallelism(spark))
                ),
                batch_id,
                buckets=num_buckets,
            )

    box_scores_df = cast_box_scores(stream_table(spark, data_dir, "box_scores"))
    stream_df = box_scores_df.selectExpr(
        "player_id", "unix_micros(game_date) AS tick", *FEATURES
    ).dropna(subset=list(_PLAYER_TICK_KEY))
    return (
        update_table(stream_df, table, output_path, apply_batch)
        .filter(f"tick < {_NEXT_GAME_TICK}")
        .select(*_PRIOR_AVERAGES_SCHEMA)
    )


def _moments(batch_df: DataFrame, state_df: DataFrame) -> DataFrame:
    """Sum the `own_` columns and `arrivals` per player and tick, over new box scores and the affected state rows."""
    new_rows_df = batch_df.selectExpr(
        *_PLAYER_TICK_KEY,
        "1L AS arrivals",
        "1L AS own_history_rows",
        *(f"{name} AS own_sum_{name}" for name in FEATURES),
        *(f"bigint({name} IS NOT NULL) AS own_count_{name}" for name in FEATURES),
    )
    next_games_df = batch_df.selectExpr(
        *_PLAYER_KEY, f"{_NEXT_GAME_TICK} AS tick"
    ).distinct()
    # The prior sums on a player's first loaded state row summarize all earlier rows, which were not read.
    baseline_df = get_first_rows(state_df, _PLAYER_KEY, "tick").selectExpr(
        *_PLAYER_KEY,
        f"-{_NEXT_GAME_TICK} AS tick",
        *(f"{name} AS own_{name}" for name in _PARTIAL_AGGREGATES),
    )
    agg_exprs = {f"own_{name}": f"sum(own_{name})" for name in _PARTIAL_AGGREGATES} | {
        "arrivals": "sum(arrivals)"
    }
    return aggregate(
        union_sources([new_rows_df, state_df, baseline_df, next_games_df]),
        _PLAYER_TICK_KEY,
        agg_exprs,
    )


def _compute_updated_averages(
    tick_totals_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Compute the new and updated rows from the output of `_moments`, partitioned by `bucket`."""
    agg_exprs = {name: f"sum(own_{name})" for name in _PARTIAL_AGGREGATES} | {
        "earlier_arrivals": "sum(arrivals)"
    }
    prior_totals_df = running_totals(
        tick_totals_df,
        ["bucket", *_PLAYER_KEY],
        ["tick"],
        agg_exprs,
        False,
        dealt_by=("bucket", num_partitions),
    )
    as_of = {"as_of": f"timestamp_micros(nullif(tick, {_NEXT_GAME_TICK}))"}
    return derive(
        prior_totals_df.filter("arrivals > 0 OR earlier_arrivals > 0"),
        as_of | history.mean_exprs(FEATURES),
    )
