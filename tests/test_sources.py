"""Tests for API pages, CSV files and folders. All test data is synthetic, and some is intentionally malformed."""

import csv
import json
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pandas as pd
import pytest
from pyspark.sql.types import StructType

from matchframe.plans.ingest.feeds import flatten_all_fields
from matchframe.plans.ingest.files import csv_scan, infer_csv_types
from matchframe.schemas import to_ddl
from matchframe.sources import folders
from matchframe.sources.csv_exports import read_csv, write_csv, write_indexed_csv
from matchframe.sources.pages import (
    box_score_records,
    infer_record_schema,
    parse_responses,
)
from matchframe.sources.tables import (
    read_table,
    scratch_tables,
    create_small_dataframe,
    stream_table,
    write_table,
)
from tests.helpers import (
    append_rows,
    plans_run,
    session_settings,
    collect_sorted_tuples,
)


def test_type_mismatch_does_not_drop_page(spark):
    body = '{"data":[{"id":1,"pts":"many"},{"id":"two","pts":4},7,{"id":4,"game":"home"}],"meta":[]}'
    records = box_score_records(
        create_small_dataframe(spark, [(body,)], {"body": "string"})
    )
    assert collect_sorted_tuples(records.select("pos", "id", "pts")) == [
        (0, 1, None),
        (1, None, 4),
        (2, None, None),
        (3, 4, None),
    ]


def test_page_with_malformed_records_is_valid_and_reports_total_pages(spark):
    json_arrays = [
        '[7,{"id":1}]',
        '[[1],{"id":1},{"id":2}]',
        '[{"id":{"a":1}},"text",{"id":[2]}]',
        '[{"id":1},true]',
    ]
    bodies = [
        (f'{{"data":{data},"meta":{{"total_pages":3}}}}',) for data in json_arrays
    ]
    parsed_df = parse_responses(
        create_small_dataframe(spark, bodies, {"body": "string"})
    )
    actual = parsed_df.selectExpr("is_good", "total_pages", "size(records)").collect()
    assert actual == [(True, 3, len(json.loads(data))) for data in json_arrays]


def test_flatten_all_fields_includes_undeclared_fields(spark, tmp_path):
    records = [
        {"id": 1, "it's": {"a `b`": True}, "flags": ["x"], "note": 5},
        {"id": 2, "note": "five"},
        None,
    ]
    bodies = [
        json.dumps({"data": records}, indent=1),
        '{"data":[{"lost":1}],"meta":',
        None,
    ]
    append_rows(
        tmp_path,
        "stat_pages",
        [{"fetch_id": i, "body": body} for i, body in enumerate(bodies)],
    )
    flat_df = flatten_all_fields(spark, str(tmp_path))
    assert flat_df.columns == ["fetch_id", "pos", "flags", "id", "it's_a `b`", "note"]
    assert collect_sorted_tuples(flat_df) == [
        (0, 0, ["x"], 1, True, "5"),
        (0, 1, None, 2, None, "five"),
        (0, 2, *[None] * 4),
    ]


def test_flatten_all_fields_resolves_column_name_collisions(spark, tmp_path):
    record = {
        "pos": "G",
        "fetch_id": 9,
        "pts": 1,
        "PTS": 2,
        "team": {"id": 3},
        "team_id": 4,
        "pos_2": 5,
    }
    body = json.dumps({"data": [record | {"x": [{"a": 6, "A": 7}]}]})
    append_rows(tmp_path, "stat_pages", [{"fetch_id": 0, "body": body}])
    flat_df = write_table(
        flatten_all_fields(spark, str(tmp_path)), str(tmp_path / "flat")
    )
    assert flat_df.first().asDict(recursive=True) == {
        "fetch_id": 0,
        "pos": 0,
        "PTS_2": 2,
        "fetch_id_2": 9,
        "pos_3": "G",
        "pos_2": 5,
        "pts": 1,
        "team_id": 3,
        "team_id_2": 4,
        "x": [{"A": 7, "a_2": 6}],
    }


def test_infer_record_schema_matches_json_reader_without_writing(spark, tmp_path):
    records = [
        '{"whole":1,"point":12.0,"either":1,"power":1e2,"nan":1,"huge":18446744073709551615,"OBJECT<a.b":"1.0"}',
        '{"either":2.5,"nan":NaN,"never":null,"bare":{},"lists":[],"deep":{"a":[{"b":-Infinity}]},"mixed":{"x":1}}',
        '{"WHOLE":true,"twice":1,"twice":2,"hollow":[{}],"deep":{"a":[{"c":"x"}],"d":{}},"mixed":[1]}',
    ]
    responses = create_small_dataframe(
        spark,
        [(f'{{"data":[{record}, 7]}}',) for record in records],
        {"body": "string"},
    )
    with plans_run(spark) as plans:
        schema = infer_record_schema(responses.repartition(3))
    (tmp_path / "records.json").write_text("\n".join(records).replace('"twice":1,', ""))
    with session_settings(spark, {"spark.sql.caseSensitive": True}):
        expected = spark.read.json(str(tmp_path / "records.json")).schema
    assert {field.simpleString() for field in StructType.fromDDL(to_ddl(schema))} == {
        f.simpleString() for f in expected
    }
    assert list(schema) == expected.names
    assert "InsertInto" not in "".join(plans)


def test_flatten_all_fields_matches_pandas_json_normalize(spark, tiny_dir):
    records = []
    for response in (
        read_table(spark, tiny_dir, "stat_pages").orderBy("fetch_id").collect()
    ):
        if (response.body or "").startswith('{"data":[') and response.body.endswith(
            "}}"
        ):
            records += json.loads(response.body)["data"]
    expected = pd.json_normalize(records, sep="_").dropna(axis="columns", how="all")
    flat_df = (
        flatten_all_fields(spark, tiny_dir)
        .orderBy("fetch_id", "pos")
        .select(*expected.columns)
    )
    expected_with_nulls = expected.astype(object).where(expected.notna(), None)
    assert [
        list(row) for row in flat_df.collect()
    ] == expected_with_nulls.values.tolist()


def test_csv_round_trip_preserves_strings(spark, tmp_path):
    texts = [
        " a ",
        "a,b",
        'say "hi"',
        '"',
        "é",
        "a\nb",
        "a\r\nb",
        "\\",
        '\\"',
        "#1",
        "null",
        None,
    ]
    schema = {"place": "int", "text": "string"}
    write_csv(
        create_small_dataframe(spark, enumerate(texts), schema),
        str(tmp_path / "export"),
    )
    assert collect_sorted_tuples(
        read_csv(spark, str(tmp_path / "export"), schema)
    ) == list(enumerate(texts))


def test_write_csv_does_not_overwrite_unmanaged_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    for path in (tmp_path, tmp_path / "notes.txt"):
        with pytest.raises(FileExistsError):
            write_csv(spark.range(1), str(path))
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_read_csv_infers_schema(spark, tmp_path):
    (tmp_path / "lines.csv").write_text("game.id,pts,min\n5,1.5,34:12x\n")
    df = read_csv(spark, str(tmp_path / "lines.csv"))
    assert df.dtypes == [("game_id", "int"), ("pts", "double"), ("min", "string")]


def test_indexed_csv_part_files_are_ordered_by_index(spark, tmp_path):
    df = spark.range(500).selectExpr("(id * 37) % 500 AS day")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        for _ in range(2):
            write_indexed_csv(df, str(tmp_path / "export"), ["day"], ["day"])
    files = sorted((tmp_path / "export").glob("*.csv"))
    lines = [
        line for file in files for line in csv.DictReader(file.read_text().splitlines())
    ]
    assert len(files) > 1
    assert lines == [{"row_index": str(day), "day": str(day)} for day in range(500)]


def test_csv_scan_parses_each_file_with_its_own_header(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'pts,game.id\r\n12.0,5\r\n\r\n"1,5",6\r\n3\r\n"4,7'
    )
    (tmp_path / "b.csv").write_bytes(b"game.id,note\n8,x\n")
    lines = csv_scan(
        spark, str(tmp_path), str(tmp_path / "out"), files_dir=str(tmp_path)
    )
    assert collect_sorted_tuples(
        lines.select("file_name", "line_no", "game_id", "pts")
    ) == [
        ("a.csv", 2, 5, 12.0),
        ("a.csv", 4, 6, None),
        ("b.csv", 2, 8, None),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out/broken_lines"))
    ) == [("a.csv", 5, "3"), ("a.csv", 6, '"4,7')]


def test_csv_scan_preserves_line_numbers_across_tasks_and_chunks(
    spark, as_if_huge, tmp_path
):
    (tmp_path / "long.csv").write_text(
        "id,pts\n" + "".join(f"{line},1.5\r\n" for line in range(2, 25_000))
    )
    (tmp_path / "bare.csv").write_text("reb")
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "30k",
            "spark.sql.files.openCostInBytes": "1k",
        },
    ):
        lines = csv_scan(spark, str(tmp_path), files_dir=str(tmp_path))
        types = infer_csv_types(spark, str(tmp_path), files_dir=str(tmp_path))
    assert collect_sorted_tuples(lines.select("line_no", "id", "pts")) == [
        (line, line, 1.5) for line in range(2, 25_000)
    ]
    assert [row[3:5] for row in collect_sorted_tuples(types)] == [
        ("empty", 0),
        ("bigint", 24_998),
        ("double", 24_998),
    ]


def test_read_table_raises_on_missing_columns(spark, tmp_path):
    spark.range(1).toDF("team_id").write.parquet(str(tmp_path / "teams.parquet"))
    with pytest.raises(ValueError, match="teams lacks the columns .*team_wins"):
        read_table(spark, str(tmp_path), "teams")


def test_stream_table_raises_on_missing_folder(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="stat_pages"):
        stream_table(spark, str(tmp_path / "typo"), "stat_pages")


def test_output_folder_with_glob_characters_is_rejected(spark):
    with pytest.raises(ValueError, match="pattern"):
        folders.resolve_output_folder(spark, "out [1]", "job")


def make_stub_session(master, conf):
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )


def test_default_output_folder_is_under_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///work/"})
    assert folders.resolve_output_folder(session, None, "job").startswith(
        "hdfs:///work/matchframe/job-"
    )


def test_shared_root_falls_back_to_temp_dir_only_in_local_mode():
    assert Path(folders.get_shared_root(make_stub_session("local[2]", {}))).is_dir()
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_root(make_stub_session("yarn", {}))


def test_local_path_on_cluster_logs_warning(caplog):
    folders.get_shared_root(
        make_stub_session("yarn", {"spark.checkpoint.dir": "file:///mnt/work"})
    )
    assert "every machine must mount" in caplog.text


def test_scratch_tables_are_deleted_on_context_exit(spark):
    with scratch_tables(spark) as write_scratch:
        scratch_df = write_scratch(spark.range(5))
        files = [Path(urlparse(file).path) for file in scratch_df.inputFiles()]
        assert scratch_df.count() == 5 and all(file.exists() for file in files)
    assert not any(file.exists() for file in files)
