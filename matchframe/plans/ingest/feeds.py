"""Flatten landed API pages from the games, players and box-score feeds into tables."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from matchframe.functions.dates import parse_timestamp
from matchframe.functions.sql import text_or_empty
from matchframe.operators.columns import derive, flatten, flatten_with_unique_names
from matchframe.operators.crawls import (
    HTTP_TOO_MANY_REQUESTS,
    crawl_progress,
    failed_pages,
    page_status,
)
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import broadcast_if_small, join_summary
from matchframe.operators.scaling import MinMaxScaler
from matchframe.schemas import (
    BOX_SCORE_SCHEMA,
    FEED_RECORD_SCHEMAS,
    FEED_TABLES,
    GAME_RECORD_SCHEMA,
    PLAYER_RECORD_SCHEMA,
    STAT_RECORD_SCHEMA,
    to_ddl,
)
from matchframe.sources import pages
from matchframe.sources.csv_exports import write_csv, write_indexed_csv
from matchframe.sources.folders import resolve_output_folder
from matchframe.sources.page_store import PageStore
from matchframe.sources.tables import materialize, read_table, write_table

log = logging.getLogger(__name__)

_SCORE_COLUMNS = ("home_team_score", "visitor_team_score")


def build_games(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten the game pages into the games table, export it, and scale both score columns.

    Returns one row per record, including duplicates, indexed in crawl and page order. The `games_csv`
    export contains raw scores; the min-max scaled columns are added only to the returned DataFrame.
    Also writes `bad_responses` and `unreadable_dates`.
    """
    indexed_games = export_games(
        spark, data_dir, resolve_output_folder(spark, output_dir, "build_games")
    )
    scaler = MinMaxScaler.fit(indexed_games, _SCORE_COLUMNS)
    return derive(
        indexed_games,
        {f"{column}_scaled": scaler.scaled(column) for column in _SCORE_COLUMNS},
    )


def export_games(spark: SparkSession, data_dir: str, output_path: str) -> DataFrame:
    """Write the `build_games` tables to `output_path` and return the rows of `games_csv`."""
    parsed_pages = pages.parse_and_quarantine(
        read_table(spark, data_dir, "game_pages"), GAME_RECORD_SCHEMA, output_path
    )
    sort_keys = ["crawl_id", "page", "fetch_id", "pos"]
    records = flatten(parsed_pages.records(keep=sort_keys[:-1]))
    games = derive(records, {"date": parse_timestamp("date"), "date_text": "date"})

    invalid_dates = games.filter("date IS NULL").select(*sort_keys, "id", "date_text")
    if invalid_count := write_table(
        invalid_dates, f"{output_path}/unreadable_dates"
    ).count():
        log.warning("%d game records have an unreadable date", invalid_count)

    columns = [name for name in records.columns if name not in sort_keys]
    return write_indexed_csv(games, f"{output_path}/games_csv", sort_keys, columns)


def build_roster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the roster from the player pages, keeping only the id and abbreviation of each team.

    Returns one row per record, including duplicates. `team_id` is a string, and both team columns are
    empty strings rather than null for a player without a team. Writes `bad_responses`.
    """
    output_path = resolve_output_folder(spark, output_dir, "build_roster")
    players = pages.parse_and_quarantine(
        read_table(spark, data_dir, "player_pages"), PLAYER_RECORD_SCHEMA, output_path
    ).records(["fetch_id"])
    return derive(
        players,
        {
            "team": text_or_empty("team.abbreviation"),
            "team_id": text_or_empty("team.id"),
        },
    )


def ingest_box_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export each crawl's box scores up to its first failed page, and record that page.

    Pages are deduplicated to their first valid response. Pages after a gap are left for the next
    crawl, so an export always covers a contiguous page range. Writes `box_scores_csv`,
    `failed_pages` and `bad_responses`.
    """
    output_path = resolve_output_folder(spark, output_dir, "ingest_box_scores")
    parsed_pages = pages.parse_and_quarantine(
        read_table(spark, data_dir, "stat_pages"), STAT_RECORD_SCHEMA, output_path
    )
    status = page_status(parsed_pages.responses())
    progress = materialize(crawl_progress(status))
    write_table(
        failed_pages(progress).filter("failed_page IS NOT NULL"),
        f"{output_path}/failed_pages",
    )

    contiguous_pages = (
        join_summary(
            status.select("crawl_id", "page", "good_fetch_id"), progress, ["crawl_id"]
        )
        .filter("page >= 0 AND page < next_page AND page < total_pages")
        .selectExpr("good_fetch_id AS fetch_id")
    )
    all_records = flatten(parsed_pages.records(keep=["fetch_id", "crawl_id", "page"]))
    records = all_records.join(
        broadcast_if_small(contiguous_pages), "fetch_id", "left_semi"
    ).drop("fetch_id")
    write_csv(records.select(*BOX_SCORE_SCHEMA), f"{output_path}/box_scores_csv")
    return records


def flatten_all_fields(
    spark: SparkSession, data_dir: str, feed: str = "stats"
) -> DataFrame:
    """Flatten a feed's records, including fields that are not in the declared schema.

    Returns one row per record: `fetch_id`, `pos`, then the fields sorted by path, with nested names joined
    by underscores. Arrays are not exploded, and mixed-type fields become strings. On a case-insensitive
    name collision, the declared field keeps its name and the others are suffixed `_2`, `_3` and so on.
    """
    responses = read_table(spark, data_dir, FEED_TABLES[feed])
    records = pages.read_nested_records(
        responses, pages.infer_record_schema(responses), keep=["fetch_id"]
    )
    return flatten_with_unique_names(
        records, "record", StructType.fromDDL(to_ddl(FEED_RECORD_SCHEMAS[feed]))
    )


def resume_box_score_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest box-score pages up to each crawl's first failure, then resume and ingest the rest.

    The second run relies only on the state the first run persisted in the `box_scores` store, and
    appends the missing pages. The `run` column identifies the run that wrote each row.
    """
    store_path = f"{resolve_output_folder(spark, output_dir, 'resume_box_score_ingest')}/box_scores"
    responses = read_table(spark, data_dir, "stat_pages")
    store = PageStore(spark, store_path)
    if not store.finished_runs():
        store.ingest(before_first_failure(responses))
    store.ingest(responses)
    return store.read()


def before_first_failure(responses: DataFrame) -> DataFrame:
    """Return the responses received before each crawl's first failure. Rate limiting is not a failure."""
    failures = pages.bad_responses(
        responses.filter(f"NOT http_status <=> {HTTP_TOO_MANY_REQUESTS}")
    )
    cutoffs = broadcast_if_small(
        aggregate(failures, ["crawl_id"], {"stop": "min(fetch_id)"})
    )
    responses_with_cutoff = join_summary(responses, cutoffs, ["crawl_id"], "left")
    return responses_with_cutoff.filter("stop IS NULL OR fetch_id < stop").drop("stop")
