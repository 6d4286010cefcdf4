"""Tests that the page and CSV readers agree with Python's json and csv modules.

All input is synthetic, and much of it is deliberately malformed.
"""

import csv
import io
import json
import random

from matchframe.plans.crawls.fields import infer_page_fields
from matchframe.schemas import STAT_RECORD_SCHEMA
from matchframe.sources.pages import parse_responses
from matchframe.sources.raw_csv import parse_files, files_to_chunks
from matchframe.sources.tables import create_small_dataframe
from tests.helpers import collect_sorted_tuples, write_tables

RECORD = {
    "id": 12,
    "pts": 1.5,
    "min": 'a"\\é',
    "game": {"id": 3, "venue": {"neutral": False}},
    "flags": ["x", None],
}
BODY = json.dumps({"data": [RECORD, {}], "meta": {"total_pages": 4}, "note": "n"})

# Bodies that would break out of a JSON wrapper, plus Infinity and NaN tokens inside and outside strings.
TRICKY_BODIES = [
    '{"data":[{"id":1}]}],"x":[1',
    '{"data":[{"id":2}]}],"whole":true} junk',
    '{"data":[{"id":3}]},{"seal":""}]}',
    '0],"pages":[{},{"data":[{"id":4}]}',
    '{"data":[{"id":5}]},{"data":[]}',
    '{"data":[{"id":6}],"seal":[1],"flaw":"none"}',
    *(
        f'{{"data":[{{"pts":{number}}}]}}'
        for number in ("+INF", "-INF", "+Infinity", "-Infinity", "NaN")
    ),
    r'{"data":[{"note":"\"+INF NaN", "NaN": Infinity}]}',
]


def record_count(body):
    try:
        page = json.loads(body)
    except ValueError:
        return None
    return (
        len(page["data"])
        if isinstance(page, dict) and isinstance(page.get("data"), list)
        else None
    )


def test_page_parser_matches_python_json_on_truncated_and_corrupt_bodies(spark):
    bodies = [*TRICKY_BODIES, *(BODY[:end] for end in range(len(BODY) + 1))]
    for i in range(len(BODY)):
        for char in ["", *'{}[]",:\\0x \n']:
            bodies += [
                BODY[:i] + char + BODY[i + 1 :],
                BODY[: i + 1] + char + BODY[i + 1 :],
            ]
    responses_df = create_small_dataframe(
        spark, enumerate(bodies), {"fetch_id": "bigint", "body": "string"}
    )
    parsed_df = parse_responses(responses_df, STAT_RECORD_SCHEMA).selectExpr(
        "body", "IF(is_good, size(records), NULL)"
    )
    assert [
        (body, count)
        for body, count in parsed_df.collect()
        if count != record_count(body)
    ] == []


def test_infer_page_fields_counts_only_valid_bodies(spark, tmp_path):
    edge_case_body = '{"data":[{"a":{"b":1},"a.b":2,"id":"x","id":7,"none":null,"hollow":{}},"{\\"id\\":1}",[3],null]}'
    stat_pages = [
        {"fetch_id": i, "body": body}
        for i, body in enumerate([*TRICKY_BODIES, edge_case_body])
    ]
    data_dir = write_tables(
        tmp_path, {"stat_pages": stat_pages, "game_pages": [], "player_pages": []}
    )
    assert [
        row[1:] for row in collect_sorted_tuples(infer_page_fields(spark, data_dir))
    ] == [
        ("NaN", "number", 1),
        ("a.b", "number", 1),
        ("id", "number", 2),
        ("note", "string", 1),
        ("pts", "number", 2),
    ]


def test_csv_parser_round_trips_python_csv_output(spark):
    rng = random.Random(1)
    rows = [
        ["".join(rng.choices('ab,"" \\é🏀', k=rng.randrange(6))) for _ in "xyz"]
        for _ in range(2000)
    ]
    rows.append(['say "hi", ' * 50_000, "x" * 500_000, ""])
    buffer = io.StringIO()
    csv.writer(buffer).writerows([["x", "y", "z"], *rows])
    files_df = create_small_dataframe(
        spark,
        [("a.csv", buffer.getvalue())],
        {"file_name": "string", "content": "string"},
    )
    parsed_df = parse_files(
        files_to_chunks(files_df), dict.fromkeys("xyz", "string")
    ).select("line_no", *"xyz")
    assert collect_sorted_tuples(parsed_df) == [
        (line_no, *(field or None for field in row))
        for line_no, row in enumerate(rows, 2)
    ]
