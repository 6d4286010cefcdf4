"""Streams reach the batch result whatever the arrival order, and survive stops and replays."""

import json
import random
import re
from collections import Counter
from datetime import date, timedelta
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from matchframe import settings
from matchframe.models.checkpoints import Checkpoints
from matchframe.models.weights import network_from_table
from matchframe.schemas import FEATURES
from matchframe.sources import folders
from matchframe.sources.pages import read_partition
from matchframe.sources.versioned import VersionedTable
from matchframe.streaming import averages, games, ingest, networks
from tests.helpers import (
    append_rows,
    assert_matches_definition,
    assert_same_table,
    submit_selected_jobs,
    plans_run,
    run_sql,
    session_settings,
    stop,
    collect_sorted_tuples,
    write_tables,
)

STREAMED_TABLES = {
    ingest.incremental_ingest: "stat_pages",
    ingest.stream_crawl_progress: "stat_pages",
    games.stream_latest_games: "game_pages",
    games.stream_team_records: "game_pages",
    averages.stream_player_averages: "stat_pages",
    averages.stream_scaler_statistics: "stat_pages",
    averages.stream_prior_averages: "box_scores",
    networks.stream_score_pages: "stat_pages",
}


class IncrementalSource:
    """A data folder in which one table arrives in three shuffled parts."""

    def __init__(self, folder, tables, streamed):
        self.data_dir = write_tables(
            folder / "data", {name: tables[name] for name in tables.keys() - {streamed}}
        )
        self.output_dir = str(folder / "output")
        self.streamed = streamed
        rows = random.Random(1).sample(tables[streamed], len(tables[streamed]))
        self.waiting = [rows[start::3] for start in range(3)]

    def land(self):
        append_rows(self.data_dir, self.streamed, self.waiting.pop())

    def forget_last_batch(self):
        """Leave the checkpoint as a crash would, after the batch was stored but before it was logged."""
        for log in Path(self.output_dir).rglob("commits"):
            last = max(
                (entry for entry in log.iterdir() if entry.name.isdigit()),
                key=lambda entry: int(entry.name),
            )
            last.unlink()
            last.with_name(f".{last.name}.crc").unlink(missing_ok=True)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, awkward_tables, tmp_path_factory):
    """Each job's result after two batches, a crash, a replay of the second batch and a third one."""
    root = tmp_path_factory.mktemp("streams")

    def run(job):
        feed = IncrementalSource(
            root / job.__name__, awkward_tables, STREAMED_TABLES[job]
        )
        feed.land()
        feed.land()
        job(spark, feed.data_dir, feed.output_dir)
        feed.forget_last_batch()
        feed.land()
        return job(spark, feed.data_dir, feed.output_dir)

    with session_settings(spark, {settings.STREAM_BATCH_BYTES.key: 1}):
        return submit_selected_jobs(request, run)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_batches_restarts_and_a_replay_give_the_batch_result(
    interrupted_runs, awkward_dir, job
):
    assert_matches_definition(interrupted_runs[job].result(), job, awkward_dir)


@pytest.mark.parametrize(
    ("job", "second_table"),
    [
        (games.stream_team_records, "records"),
        (ingest.stream_crawl_progress, "progress"),
    ],
)
def test_a_stop_between_two_tables_loses_nothing(
    spark, awkward_tables, tmp_path, monkeypatch, job, second_table
):
    feed = IncrementalSource(tmp_path, awkward_tables, STREAMED_TABLES[job])
    feed.land()
    job(spark, feed.data_dir, feed.output_dir)
    feed.land()
    commit = folders.commit
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(
            folders,
            "commit",
            lambda *at: (stop if f"/{second_table}/" in at[1] else commit)(*at),
        )
        job(spark, feed.data_dir, feed.output_dir)
    assert_matches_definition(
        job(spark, feed.data_dir, feed.output_dir), job, feed.data_dir
    )


def make_row_for_key(table, key):
    """A row of a streamed table that concerns one player, one crawl, or one game of one team."""
    game = {
        "id": key,
        "status": "Final",
        "home_team": {"id": key},
        "home_team_score": 2,
        "visitor_team_score": 1,
    }
    if table == "box_scores":
        return {"row_no": key, "player_id": key, "game_date": "2021-01-01", "pts": 1}
    return {
        "fetch_id": key,
        "crawl_id": key,
        "page": 0,
        "body": json.dumps({"data": [game]}),
    }


@pytest.mark.parametrize(
    "job",
    [
        averages.stream_prior_averages,
        games.stream_team_records,
        ingest.stream_crawl_progress,
    ],
)
def test_a_batch_of_one_row_reads_one_bucket_of_each_stored_table(spark, tmp_path, job):
    table = STREAMED_TABLES[job]
    output = tmp_path / "out"
    append_rows(tmp_path, table, [make_row_for_key(table, key) for key in range(200)])
    with session_settings(spark, {settings.BUCKET_ROWS.key: 8}):
        job(spark, str(tmp_path), str(output))
    append_rows(tmp_path, table, [make_row_for_key(table, 7)])
    with plans_run(spark) as plans:
        job(spark, str(tmp_path), str(output))
    scanned = " ".join(re.findall(r"Location: .*", "\n".join(plans)))
    opened = Counter(
        name
        for name, _ in set(re.findall(r"out/(\w+)/00000000-\w+-\w+/?([\w=]*)", scanned))
    )
    assert set(opened.values()) == {1} and not re.search(
        r"00000000-\w+-\w+[],]", scanned
    )
    assert all(
        len(list(output.glob(f"{name}/00000000-*/key_bucket=*"))) > 20
        for name in opened
    )


@pytest.mark.parametrize(
    ("job", "stored", "reader"),
    [
        (averages.stream_prior_averages, "prior_averages", "rows_since"),
        (games.stream_team_records, "results", "rows_for"),
    ],
)
def test_a_batch_reads_no_more_from_a_table_ten_times_larger(
    spark, tmp_path, monkeypatch, job, stored, reader
):
    table = STREAMED_TABLES[job]
    opened = []
    read = getattr(VersionedTable, reader)

    def noting_files(*call):
        rows = read(*call)
        opened.extend(
            Path(urlparse(file).path)
            for file in rows.inputFiles()
            if f"/{stored}/" in file
        )
        return rows

    def bytes_of_a_batch(keys):
        folder = tmp_path / str(keys)
        for batch in (range(keys), range(5)):
            opened.clear()
            append_rows(folder, table, [make_row_for_key(table, key) for key in batch])
            job(spark, str(folder), str(folder / "out"))
        return sum(file.stat().st_size for file in opened)

    monkeypatch.setattr(VersionedTable, reader, noting_files)
    with session_settings(spark, {settings.BUCKET_ROWS.key: 100}):
        small = bytes_of_a_batch(1200)
        large = bytes_of_a_batch(12_000)
    whole = sum(
        file.stat().st_size
        for file in tmp_path.glob(f"12000/out/{stored}/00000000-*/*/*.parquet")
    )
    assert 0 < large < 2 * small and large < whole / 20


def test_a_batch_takes_up_a_career_only_from_its_earliest_box_score(
    spark, tmp_path, monkeypatch
):
    taken_up = []
    rows_since = VersionedTable.rows_since

    def counting(*call):
        rows = rows_since(*call)
        taken_up.append(dict(rows.groupBy("player_id").count().collect()))
        return rows

    def line(player_id, day):
        return {
            "player_id": player_id,
            "game_date": str(date(1969, 1, 1) + timedelta(day)),
            "pts": day % 31,
        }

    careers = [
        line(player_id, 2 * game) for player_id in (1, 2) for game in range(1000)
    ]
    in_order_late_and_new = [
        line(1, 2000),
        line(1, 2002),
        line(2, 1993),
        line(2, 1998),
        line(3, 5),
    ]
    monkeypatch.setattr(VersionedTable, "rows_since", counting)
    for first_row, batch in [(0, careers), (2000, in_order_late_and_new)]:
        append_rows(
            tmp_path,
            "box_scores",
            [row | {"row_no": at} for at, row in enumerate(batch, first_row)],
        )
        result = averages.stream_prior_averages(
            spark, str(tmp_path), str(tmp_path / "out")
        )
    assert taken_up == [{}, {1: 1, 2: 4}]
    expected = []
    for row in careers + in_order_late_and_new:
        own = (
            other
            for other in careers + in_order_late_and_new
            if other["player_id"] == row["player_id"]
        )
        points = [
            other["pts"] for other in own if other["game_date"] < row["game_date"]
        ]
        expected.append(
            (
                row["player_id"],
                len(points),
                sum(points) / len(points) if points else None,
            )
        )
    assert collect_sorted_tuples(
        result.select("player_id", "history_rows", "avg_pts")
    ) == sorted(set(expected))


@pytest.mark.parametrize("slice_rows", [1, 100_000])
def test_averages_reach_their_buckets_without_being_shuffled(
    spark, awkward_dir, tmp_path, slice_rows
):
    job = averages.stream_prior_averages
    sizes = {settings.BUCKET_ROWS.key: 20, settings.MIN_SLICE_ROWS.key: slice_rows}
    with session_settings(spark, sizes), plans_run(spark) as plans:
        result = job(spark, awkward_dir, str(tmp_path))
    shuffled = re.findall(r"\) Exchange\nInput .*", "\n".join(plans))
    assert shuffled and not any("avg_" in columns for columns in shuffled)
    assert_matches_definition(result, job, awkward_dir)


def test_one_stream_parses_each_body_once_and_quarantines_exactly_once(
    spark, awkward_tables, awkward_dir, tmp_path
):
    feed = IncrementalSource(tmp_path, awkward_tables, "stat_pages")
    feed.land()
    with plans_run(spark) as plans:
        ingest.incremental_ingest(spark, feed.data_dir, feed.output_dir)
    assert sum("stat_pages.parquet" in plan for plan in plans) == 1
    feed.forget_last_batch()
    feed.land()
    feed.land()
    ingest.incremental_ingest(spark, feed.data_dir, feed.output_dir)
    quarantine = read_partition(
        spark, f"{feed.output_dir}/landed", "bad_responses"
    ).select("fetch_id", "body")
    expected = run_sql(
        awkward_dir,
        "SELECT fetch_id, body FROM responses WHERE feed = 'stats' AND records IS NULL",
    )
    assert_same_table(quarantine.toArrow(), expected)


def test_the_batch_setting_does_not_change_the_trained_weights(spark, awkward_dir):
    with session_settings(spark, {settings.STREAM_BATCH_BYTES.key: 1}):
        in_small_batches = collect_sorted_tuples(
            networks.stream_train_regressor(spark, awkward_dir)
        )
    assert in_small_batches == collect_sorted_tuples(
        networks.stream_train_regressor(spark, awkward_dir)
    )


def test_no_batch_is_trained_on_twice(spark, awkward_tables, tmp_path):
    feed = IncrementalSource(tmp_path, awkward_tables, "stat_pages")

    def train():
        weights = collect_sorted_tuples(
            networks.stream_train_regressor(spark, feed.data_dir, feed.output_dir)
        )
        return weights, len(
            Checkpoints(spark, f"{feed.output_dir}/training").load()["pts"].losses
        )

    feed.land()
    first_weights, epochs = train()
    assert epochs == 10
    feed.forget_last_batch()
    assert train() == (first_weights, 10)
    feed.land()
    later_weights, epochs = train()
    assert epochs == 20 and later_weights != first_weights


def test_training_on_a_stream_learns_the_points(spark, sample_dir):
    weights = networks.stream_train_regressor(spark, sample_dir)
    records = run_sql(sample_dir, "FROM rescaled_records").to_pandas()
    predictions = network_from_table(weights, len(FEATURES)).predict(
        records[list(FEATURES)].to_numpy()
    )
    assert weights.count() == 1345
    assert ((predictions - records.pts) ** 2).mean() <= 0.5 * records.pts.var(ddof=0)
