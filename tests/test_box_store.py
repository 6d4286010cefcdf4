"""Tests that published box scores and stored timelines match full-scan results while reading less data."""

import re

import pytest
from matchframe.operators import history
from matchframe.operators.cleaning import cast_box_scores
from matchframe.plans.history import lineups
from matchframe.plans.lookups import answers
from matchframe.plans.maintenance.exports import publish_box_scores
from matchframe.sources import box_store
from matchframe.sources.box_store import PublishedBoxScores
from matchframe.sources.tables import read_table
from tests.helpers import (
    SimulatedCrash,
    append_rows,
    assert_matches_definition,
    assert_same_table,
    get_physical_plan,
    plans_run,
    session_settings,
    stop,
    collect_sorted_tuples,
)

MANY_FILES_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    "spark.sql.shuffle.partitions": 24,
}


def get_partition_years(df):
    return {re.search(r"game_year=(\w+)", file)[1] for file in df.inputFiles()}


@pytest.fixture(scope="module")
def leagues(spark, tmp_path_factory):
    """Publish box scores for 20 leagues of four players. Game 10 * league + n is played in the year 2020 + n."""
    data_dir = tmp_path_factory.mktemp("leagues")
    records = [
        (player_id, player_id // 4 * 10 + year, year)
        for player_id in range(80)
        for year in range(4)
    ]
    append_rows(
        data_dir,
        "box_scores",
        [
            {
                "row_no": row_no,
                "source": "50% a.csv",
                "player_id": player_id,
                "game_id": game_id,
                "game_date": f"202{year}-06-01",
            }
            for row_no, (player_id, game_id, year) in enumerate(records)
        ],
    )
    with session_settings(spark, MANY_FILES_CONF):
        publish_box_scores(spark, str(data_dir), str(data_dir / "published"))
    return PublishedBoxScores(spark, str(data_dir / "published"))


@pytest.fixture(scope="module")
def published_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    publish_box_scores(spark, awkward_dir, output_dir)
    return output_dir


def test_game_lookup_reads_only_matching_files(spark, leagues):
    df = leagues.rows_of_games(spark.sql("SELECT 52L AS game_id"))
    assert collect_sorted_tuples(df.select("player_id")) == [(20,), (21,), (22,), (23,)]
    assert len(df.inputFiles()) <= 2 and len(leagues.read().inputFiles()) >= 24
    assert re.search(r"PushedFilters: .*EqualTo\(game_id,52\)", get_physical_plan(df))


def test_participant_history_prunes_files_by_player_and_date(leagues):
    df = leagues.participant_history(52)
    assert collect_sorted_tuples(df.select("game_id", "player_id")) == [
        (game_id, player_id) for game_id in (50, 51) for player_id in range(20, 24)
    ]
    assert len(df.inputFiles()) <= 4 and get_partition_years(df) == {"2020", "2021"}
    assert re.search(
        r"PushedFilters: .*In\(player_id.*LessThan\(game_date", get_physical_plan(df)
    )


def test_history_before_game_prunes_later_year_partitions(leagues):
    df = leagues.history_before_game(51)
    assert df.count() == 80
    assert re.search(
        r"PartitionFilters: .*game_year#\d+ <= 2021.*\n.*LessThan\(game_date",
        get_physical_plan(df),
    )


@pytest.mark.parametrize("game_id", [0, 1, 7, 999, None])
def test_history_queries_match_full_scan(spark, awkward_dir, published_dir, game_id):
    box_scores = cast_box_scores(read_table(spark, awkward_dir, "box_scores"))
    for query_name in ("history_before_game", "participant_history"):
        actual = getattr(PublishedBoxScores(spark, published_dir), query_name)(game_id)
        assert_same_table(
            actual.toArrow(),
            getattr(history, query_name)(box_scores, game_id).toArrow(),
        )


@pytest.mark.parametrize(
    ("job", "pushed_keys"),
    [
        (answers.rows_for_game, 1000),
        (answers.prior_averages, 0),
        (lineups.participant_history, 0),
    ],
)
def test_jobs_return_same_results_from_published_table(
    spark, awkward_dir, published_dir, monkeypatch, job, pushed_keys
):
    monkeypatch.setattr(box_store, "_MOST_PUSHED_KEYS", pushed_keys)
    with plans_run(spark) as plans:
        assert_matches_definition(
            job(spark, awkward_dir, published_dir=published_dir), job, awkward_dir
        )
    assert "box_scores.parquet" not in "".join(plans)


def test_reload_is_visible_to_next_query(spark, tmp_path):
    def append_and_read(*records):
        append_rows(
            tmp_path,
            "box_scores",
            [
                {"row_no": row_no, "source": source, "game_id": 1}
                for row_no, source in records
            ],
        )
        return read_table(spark, str(tmp_path), "box_scores")

    store = PublishedBoxScores(spark, str(tmp_path / "out"))
    game_ids_df = spark.sql("SELECT 1L AS game_id")
    store.write(append_and_read((1, "a"), (2, "b")))
    assert store.rows_of_games(game_ids_df).count() == 2
    store.reload(append_and_read((3, "a"), (4, "b")), "b")
    assert collect_sorted_tuples(store.rows_of_games(game_ids_df).select("row_no")) == [
        (1,),
        (2,),
        (4,),
    ]


def test_index_rebuild_reads_only_reloaded_exports_even_after_crash(
    spark, tmp_path, monkeypatch
):
    sources = ["kept", "50% [b].csv", "", "emptied", "50% [b].csv"]
    append_rows(
        tmp_path,
        "box_scores",
        [
            {"row_no": row_no, "source": source, "game_id": 1, "player_id": 2}
            for row_no, source in enumerate(sources)
        ],
    )
    box_scores = read_table(spark, str(tmp_path), "box_scores")
    store = PublishedBoxScores(spark, str(tmp_path / "out"))
    store.write(box_scores.filter("row_no < 4"))
    store.build_directories()
    for source in sources[1:4]:
        store.reload(box_scores.filter("row_no != 3"), source)
    original_write = box_store.write_table
    scanned_files = set()

    def write_and_record_inputs(df, path):
        scanned_files.update(file for file in df.inputFiles() if "/box_scores/" in file)
        return original_write(df, path)

    monkeypatch.setattr(
        box_store,
        "write_table",
        lambda *args: (stop if "player" in args[1] else original_write)(*args),
    )
    with pytest.raises(SimulatedCrash):
        store.build_directories()
    monkeypatch.setattr(box_store, "write_table", write_and_record_inputs)
    lookup_keys_df = spark.sql("SELECT 1L AS game_id, 2L AS player_id")
    for df in (
        store.rows_of_games(lookup_keys_df),
        store.rows_of_players(lookup_keys_df),
    ):
        assert collect_sorted_tuples(df.select("row_no", "source")) == [
            (row_no, sources[row_no]) for row_no in (0, 1, 2, 4)
        ]
    assert scanned_files and not any("source=kept" in file for file in scanned_files)
