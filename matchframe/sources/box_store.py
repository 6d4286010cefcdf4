"""Storage for published box scores, laid out so that selective game or player queries scan few files.

The `box_scores` table is partitioned by source and year. Each partition is sorted by player and game,
so readers can use Parquet statistics to skip most of a file. Two narrow file indexes (*directories*
in the method names) map each game and player to the files that contain its rows.
"""

from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.dates import utc_year
from matchframe.operators.cleaning import cast_box_scores
from matchframe.operators.columns import derive
from matchframe.operators.grouping import aggregate, get_first_rows
from matchframe.operators.joins import narrow_down
from matchframe.schemas import INPUT_TABLE_SCHEMAS, to_ddl
from matchframe.sources import folders
from matchframe.sources.staging import staged
from matchframe.sources.tables import materialize, write_table

_PARTITION_COLUMNS = ["source", "game_year"]
_INDEX_KEYS = ["game_id", "player_id"]
# Maps each cast column to the column that preserves its raw string value.
_RAW_TEXT_COLUMNS = {"min": "min_text", "game_date": "game_date_text"}
_TYPED_SCHEMA = {
    **INPUT_TABLE_SCHEMAS["box_scores"],
    "min": "double",
    "game_date": "timestamp",
}
_STORAGE_SCHEMA = {
    **_TYPED_SCHEMA,
    **dict.fromkeys(_RAW_TEXT_COLUMNS.values(), "string"),
    "game_year": "int",
}
# Spark's default INT96 timestamps have no statistics, which prevents predicate pushdown.
_TIMESTAMP_MICROS_CONF = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Maximum number of lookup keys to push down as an IN filter.
_MOST_PUSHED_KEYS = 1000


@dataclass(frozen=True)
class PublishedBoxScores:
    """The box-score table and its file indexes in one folder. Reads return typed box scores unless noted.

    Every write marks the indexes as stale before modifying any file, so readers rebuild them instead
    of using stale entries. A reload invalidates only its own source, so its cost scales with that
    source and the narrow indexes rather than the whole table.
    """

    spark: SparkSession
    folder: str

    def write(self, box_scores: DataFrame) -> None:
        """Overwrite the whole table from raw box scores."""
        folders.write_metadata(self.spark, self.folder, None)
        write_table(
            _prepare_for_write(box_scores, _PARTITION_COLUMNS),
            self._table,
            partition_by=_PARTITION_COLUMNS,
        )

    def reload(self, box_scores: DataFrame, source: str) -> None:
        """Overwrite one source partition with its rows from the raw box scores."""
        stale_sources = self._stale_exports()
        folders.write_metadata(
            self.spark,
            self.folder,
            None if stale_sources is None else sorted({*stale_sources, source}),
        )
        reload_source(
            _prepare_for_write(
                box_scores.filter(box_scores.source == source), ["game_year"]
            ),
            self._table,
            source,
        )

    def build_directories(self) -> None:
        """Build the file indexes, recording each game's first row and each player's earliest date per file.

        Only sources that have changed since the last build are scanned.
        """
        if (stale_sources := self._stale_exports()) == []:
            return
        source_paths = [
            f"{self._table}/{folders.partition_name(self.spark, 'source', source)}"
            for source in stale_sources or []
        ]
        changed_df = self._scan(
            [path for path in source_paths if folders.exists(self.spark, path)]
            if stale_sources
            else [self._table]
        )
        file_columns = {
            "source": "coalesce(source, '')",
            "file": "substring_index(_metadata.file_path, '/', -3)",
        }
        df = derive(changed_df, file_columns)
        game_index = get_first_rows(
            df.select("game_id", *file_columns, "row_no", "game_date"),
            ["game_id", *file_columns],
            "row_no",
        )
        player_index = aggregate(
            df, ["player_id", *file_columns], {"first_date": "min(game_date)"}
        )
        for key, index_df in zip(_INDEX_KEYS, [game_index, player_index]):
            if stale_sources:
                existing_index = self.spark.read.parquet(self._directory_folder(key))
                index_df = index_df.unionByName(
                    existing_index.filter(~existing_index.source.isin(stale_sources))
                )
            write_table(
                index_df.filter(f"{key} IS NOT NULL").orderBy(key),
                self._directory_folder(key),
            )
        folders.write_metadata(self.spark, self.folder, [])

    def read(self) -> DataFrame:
        """Read all rows, including the `game_year` partition column."""
        return _typed(self._scan([self._table]), "game_year")

    def rows_of_games(self, games: DataFrame, as_loaded: bool = False) -> DataFrame:
        """Return the rows for each `game_id` in `games`. With `as_loaded`, minutes and dates are raw strings."""
        df = self._rows_of(games, "game_id")
        return _typed(derive(df, _RAW_TEXT_COLUMNS) if as_loaded else df)

    def rows_of_players(self, players: DataFrame) -> DataFrame:
        """Return the rows for each `player_id` in `players`."""
        return _typed(self._rows_of(players, "player_id"))

    def game_times(self) -> DataFrame:
        """Return `game_id` and `game_time` for every game, using only the game index."""
        games = get_first_rows(self._directory("game_id"), ["game_id"], "row_no")
        return games.selectExpr("game_id", "game_date AS game_time")

    def history_before_game(self, game_id: int | None) -> DataFrame:
        """Return all players' rows dated strictly before the game. Partitions for later years are pruned."""
        return _typed(
            self._scan([self._table]).filter(
                _before_time_predicate(self._time_of(game_id))
            )
        )

    def participant_history(self, game_id: int | None) -> DataFrame:
        """Return earlier rows for the game's players, scanning only the files that contain them."""
        time_expr = self._time_of(game_id)
        lineup = self._rows_of(
            self.game_times().filter(F.col("game_id") == game_id), "game_id"
        )
        return _typed(
            self._rows_of(lineup, "player_id", f"first_date < {time_expr}").filter(
                _before_time_predicate(time_expr)
            )
        )

    @property
    def _table(self) -> str:
        return f"{self.folder}/box_scores"

    def _time_of(self, game_id: int | None) -> str:
        game_df = self.game_times().filter(F.col("game_id") == game_id)
        (micros,) = game_df.selectExpr("max(unix_micros(game_time))").first()
        return "timestamp(NULL)" if micros is None else f"timestamp_micros({micros}L)"

    def _rows_of(
        self, lookup_df: DataFrame, key: str, file_predicate: str = "true"
    ) -> DataFrame:
        keys_df = materialize(lookup_df.select(key).dropna().distinct())
        key_values = [value for (value,) in keys_df.take(_MOST_PUSHED_KEYS + 1)]

        def filter_by_keys(df: DataFrame) -> DataFrame:
            return (
                df.filter(F.col(key).isin(key_values))
                if len(key_values) <= _MOST_PUSHED_KEYS
                else narrow_down(df, keys_df, [key])
            )

        # Safe to collect: the driver holds at least this many paths to plan any scan of the table.
        files = (
            filter_by_keys(self._directory(key).filter(file_predicate))
            .select("file")
            .distinct()
            .collect()
        )
        return filter_by_keys(
            self._scan([f"{self._table}/{unquote(file)}" for (file,) in sorted(files)])
        )

    def _directory(self, key: str) -> DataFrame:
        self.build_directories()
        return self.spark.read.parquet(self._directory_folder(key))

    def _directory_folder(self, key: str) -> str:
        return f"{self.folder}/files_by_{key}"

    def _stale_exports(self) -> list[str] | None:
        """Return the sources with stale index entries, or None if the indexes need a full rebuild."""
        metadata = folders.read_metadata(self.spark, self.folder)
        indexes_exist = all(
            folders.exists(self.spark, self._directory_folder(key))
            for key in _INDEX_KEYS
        )
        return metadata if indexes_exist and isinstance(metadata, list) else None

    def _scan(self, paths: list[str]) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(_STORAGE_SCHEMA))
        return (reader.option("basePath", self._table) if paths else reader).parquet(
            *paths
        )


def reload_source(typed_df: DataFrame, folder: str, source: str) -> DataFrame:
    """Overwrite one source partition with its rows from `typed_df` and return the updated table.

    The table is partitioned by source and year. A single folder swap replaces all years of the source,
    including those absent from the new data. Other sources' files are untouched.
    """
    spark = typed_df.sparkSession
    source_df = typed_df.filter(typed_df.source == source).drop("source")
    with staged(
        spark, f"{folder}/{folders.partition_name(spark, 'source', source)}"
    ) as staging_path:
        source_df.write.mode("append").partitionBy("game_year").parquet(staging_path)
    return spark.read.schema(typed_df.schema).parquet(folder)


def _prepare_for_write(
    box_scores: DataFrame, partition_columns: list[str]
) -> DataFrame:
    """Cast, range-partition and sort box scores. Ranges are balanced, so a skewed player spans many files."""
    typed_df = cast_box_scores(
        derive(
            box_scores,
            {raw_column: name for name, raw_column in _RAW_TEXT_COLUMNS.items()},
        )
    )
    df = settings.with_isolated_conf(
        derive(typed_df, {"game_year": utc_year("game_date")}), _TIMESTAMP_MICROS_CONF
    )
    sort_columns = [*partition_columns, "player_id", "game_id", "row_no"]
    return df.repartitionByRange(*sort_columns).sortWithinPartitions(*sort_columns)


def _before_time_predicate(time: str) -> str:
    return f"game_year <= {utc_year(time)} AND game_date < {time}"


def _typed(stored: DataFrame, *extra_columns: str) -> DataFrame:
    # Partition paths do not distinguish empty strings from nulls, and `source` is never null.
    return derive(stored, {"source": "coalesce(source, '')"}).select(
        *_TYPED_SCHEMA, *extra_columns
    )
