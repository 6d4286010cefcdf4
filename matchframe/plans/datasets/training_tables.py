"""Training tables that combine player statistics with team and game data."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions import seasons
from matchframe.functions.dates import wall_time
from matchframe.functions.results import compute_win_rate
from matchframe.functions.sql import to_int_flag
from matchframe.operators import history, splits
from matchframe.operators.cleaning import coerce_numeric, cast_box_scores
from matchframe.operators.columns import derive
from matchframe.operators.games import (
    RECORD_COLUMNS,
    FeatureRules,
    game_features,
    join_home_team,
    select_game_scores,
)
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_many_to_many, join_lookup
from matchframe.schemas import FEATURES
from matchframe.session import run_concurrently
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.tables import materialize, read_table, write_table

PAIR_KEYS = ("player_id", "team_id", "game_row_no")
PAIR_FEATURES = (*FEATURES, "home_team_score", "visitor_team_score")
# Columns from `game_features` that can also be included in player-game pairs.
GAME_FEATURES = (
    "season",
    "outcome",
    "home_seasonal_win_percentage",
    "visitor_seasonal_win_percentage",
    "home_in_playoff_hunt",
    "visitor_in_playoff_hunt",
    "is_playoff",
    "days_remaining",
    "late_season_weight",
    "team_win_percentage",
    "in_playoff_hunt",
    "late_playoff_weight",
)


class PairTables(NamedTuple):
    """Materialized inputs to the player-game join: mean stats per player and team, and each team's home games."""

    players: DataFrame
    home_games: DataFrame
    features: Sequence[str]
    target: str

    def paired(self, keep: Sequence[str] = ()) -> DataFrame:
        """Join each player to their team's home games.

        The result is much larger than its inputs, so it is not materialized. This also lets Spark
        prune the other columns from queries that only need the keys, such as finding a split threshold.
        """
        pairs_df = join_many_to_many(
            self.players, self.home_games, ["team_id"], multiplies=True
        )
        return pairs_df.selectExpr(
            *keep, *PAIR_KEYS, *self.features, f"double({self.target}) AS target"
        )


def build_pair_tables(
    spark: SparkSession,
    data_dir: str,
    target: str,
    features: Sequence[str],
    complete_only: bool = False,
) -> PairTables:
    """Aggregate box scores by player and team, and select the requested game columns.

    `features` and `target` must come from `PAIR_FEATURES` or `GAME_FEATURES`; the latter exist only for
    games returned by `game_features`. `complete_only` drops rows with a missing value in any selected column.
    """
    requested_cols = {*features, target}
    if unknown_cols := requested_cols - {*PAIR_FEATURES, *GAME_FEATURES}:
        raise ValueError(
            f"Pairs of players and games have no {', '.join(sorted(unknown_cols))}"
        )
    box_scores_df = coerce_numeric(
        read_table(spark, data_dir, "box_scores").dropna(
            subset=["player_id", "team_id"]
        ),
        FEATURES,
    )
    aggregates = {
        "lines": "count(*)",
        **{name: f"avg({name})" for name in FEATURES if name in requested_cols},
    }
    games_df = select_game_scores(read_table(spark, data_dir, "games"))
    teams_df = read_table(spark, data_dir, "teams")
    enriched_df = (
        game_features(games_df, teams_df)
        if requested_cols & set(GAME_FEATURES)
        else join_home_team(games_df, teams_df)
    )
    join_inputs = [
        aggregate(box_scores_df, ["player_id", "team_id"], aggregates),
        enriched_df.selectExpr(
            "home_team_id AS team_id",
            "row_no AS game_row_no",
            *sorted(requested_cols - set(FEATURES)),
        ),
    ]
    materialized_dfs = run_concurrently(
        spark, materialize, [df.dropna() if complete_only else df for df in join_inputs]
    )
    return PairTables(*materialized_dfs, features, target)


def player_game_pairs(
    spark: SparkSession,
    data_dir: str,
    target: str = "pts",
    features: Sequence[str] = PAIR_FEATURES,
) -> DataFrame:
    """Join each player's mean stats for a team to every home game of that team; see `build_pair_tables`."""
    return build_pair_tables(spark, data_dir, target, features).paired()


def prepare_training_set(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "pts",
    features: Sequence[str] = PAIR_FEATURES,
) -> DataFrame:
    """Join player means to all of their team's home games and apply an 80/20 train/test split.

    No scaling or imputation is applied. Writes the `training_set` table partitioned by `split`;
    use `read_training_set` to load each split's features and target separately.
    """
    output_path = resolve_output_folder(spark, output_dir, "prepare_training_set")
    pairs_df = splits.train_test_split(
        player_game_pairs(spark, data_dir, target, features), PAIR_KEYS
    )
    return write_table(pairs_df, f"{output_path}/training_set", partition_by=["split"])


def read_training_set(spark: SparkSession, output_dir: str) -> splits.TrainTestData:
    """Read the train and test features and targets written by `prepare_training_set`."""
    pairs_df = spark.read.parquet(f"{output_dir}/training_set")
    return splits.separate_train_test(
        pairs_df,
        PAIR_KEYS,
        pairs_df.drop(*PAIR_KEYS, "target", "split").columns,
        "target",
    )


def forecast_training_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    target: str = "pts",
) -> DataFrame:
    """Build training rows for a forecast model by pairing each box score's target with pre-game features.

    The features are the player's prior means (nulls filled with 0), a home game flag, the team's
    reported win rate and the late-season weight. Writes `forecast_training_rows`.
    """
    output_path = resolve_output_folder(spark, output_dir, "forecast_training_rows")
    box_scores_df = read_table(spark, data_dir, "box_scores")
    prior_means_df = history.box_scores_with_prior_means(
        cast_box_scores(derive(box_scores_df, {"wall_time": wall_time("game_date")})),
        target,
        line_facts=[
            "team_id",
            f"{to_int_flag('team_id = game_home_team_id')} AS at_home",
        ],
        facts={"wall_time": "wall_time"},
    )
    teams_df = read_table(spark, data_dir, "teams").select("team_id", *RECORD_COLUMNS)
    days_remaining = seasons.days_remaining(
        "wall_time", f"DATE'{FeatureRules.season_end}'"
    )
    filled_means = ", ".join(
        f"coalesce({name}, 0D)" for name in history.mean_column_names(FEATURES)
    )
    training_df = join_lookup(prior_means_df, teams_df, ["team_id"], "left").selectExpr(
        "row_no",
        "game_id",
        "player_id",
        f"array({filled_means}) AS prior_means",
        "at_home",
        f"{compute_win_rate(*RECORD_COLUMNS)} AS team_win_percentage",
        f"{seasons.late_season_weight(days_remaining)} AS late_season_weight",
        "target",
    )
    return write_table(training_df, f"{output_path}/forecast_training_rows")
