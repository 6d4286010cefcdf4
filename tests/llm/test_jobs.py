"""End-to-end tests of the text processing jobs on the sample tables."""

import re
import struct
import zlib

import duckdb
import pytest

from matchframe import cli
from matchframe.definitions import get_sql_definition
from matchframe.llm import jobs
from matchframe.llm.corpus import read_documents
from matchframe.llm.line_dedup import deduplicate_document_lines
from tests.helpers import assert_same_table, plans_run, collect_sorted_tuples
from tests.llm import test_secret_scan, test_simhash
from tests.llm.corpora import collect_by_id


def run_query(data_dir, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark", "conversations"):
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def checksum(token_ids):
    return zlib.crc32(struct.pack(f"<{len(token_ids)}I", *token_ids))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return {
        row["doc_id"]: row["text"]
        for row in run_query(sample_dir, "FROM documents ORDER BY doc_id").to_pylist()
    }


@pytest.mark.parametrize(
    "job", [job for job in jobs.JOBS.values() if get_sql_definition(job)]
)
def test_job_matches_sql_definition(spark, sample_dir, job):
    with plans_run(spark) as plans:
        result = job(spark, sample_dir).toArrow()
    assert_same_table(result, run_query(sample_dir, get_sql_definition(job)))
    assert not re.search("CartesianProduct|NestedLoopJoin", "".join(plans))


@pytest.mark.parametrize(
    "job",
    [
        jobs.exact_duplicates,
        jobs.benchmark_contamination,
        jobs.formatted_conversations,
        lambda spark, data_dir: deduplicate_document_lines(
            read_documents(spark, data_dir)
        ),
    ],
)
def test_native_spark_jobs_do_not_start_python_workers(spark, tiny_dir, job):
    with plans_run(spark) as plans:
        job(spark, tiny_dir).collect()
    assert not re.search("EvalPython|InArrow|InPandas|ExistingRDD", "".join(plans))


def test_language_id_is_accurate_on_held_out_documents(spark, sample_dir):
    labels = run_query(sample_dir, "SELECT doc_id, lang FROM documents").to_pandas()
    predictions = (
        jobs.document_languages(spark, sample_dir).toArrow().to_pandas().merge(labels)
    )
    assert list(predictions.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in predictions.doc_id
    ]
    assert (
        len(predictions) == len(labels)
        and (predictions.lang_pred == predictions.lang)[predictions.held_out].mean()
        >= 0.98
    )


def test_near_duplicates_match_brute_force(spark, sample_dir, texts):
    expected = [
        (doc_id, f"{fingerprint % 2**64:016x}", group_id)
        for doc_id, fingerprint, group_id in test_simhash.brute_force(texts)
    ]
    assert collect_sorted_tuples(jobs.near_duplicates(spark, sample_dir)) == expected


def test_secret_scan_reports_pattern_matches_and_ignores_prose(
    spark, sample_dir, texts
):
    for doc_id, row in collect_by_id(jobs.secret_spans(spark, sample_dir)).items():
        spans = [
            (kind, int(start), int(end))
            for kind, start, end in re.findall(r"(\w+):(\d+):(\d+)", row.spans)
        ]
        expected = test_secret_scan.brute_force(texts[doc_id], whole_matches=True)
        assert [span for span in spans if span[0] != "inferred"] == expected
        assert row.n_assign + row.n_access + row.n_hex == len(expected)
        assert all(
            re.search(r"\d", texts[doc_id][start:end])
            for kind, start, end in spans
            if kind == "inferred"
        )


def test_packed_chunks_cover_all_tokens_with_low_padding(
    spark, sample_dir, texts, ids_of
):
    ids_by_document = {doc_id: [*ids_of(text), 1] for doc_id, text in texts.items()}
    chunks = jobs.packed_pieces(spark, sample_dir).collect()
    assert all(
        row.ids_crc32
        == checksum(ids_by_document[row.doc_id][row.start : row.start + row.length])
        for row in chunks
    )
    total_capacity = 2048 * len({row.sequence_id for row in chunks})
    assert (
        sum(row.length for row in chunks)
        == sum(map(len, ids_by_document.values()))
        > 0.99 * total_capacity
    )


def test_stored_tokens_round_trip(spark, sample_dir, texts, ids_of):
    offset = 0
    for row, (doc_id, text) in zip(
        collect_sorted_tuples(jobs.stored_tokens(spark, sample_dir)),
        texts.items(),
        strict=True,
    ):
        token_ids = [*ids_of(text), 0]
        assert row == (doc_id, offset, len(token_ids), checksum(token_ids))
        offset += len(token_ids)


def test_cli_formats_conversations(spark, sample_dir, tmp_path):
    cli.main(
        [
            "formatted_conversations",
            "--data-dir",
            sample_dir,
            "--output-dir",
            str(tmp_path),
        ],
        jobs.JOBS,
    )
    turn_counts_df = spark.read.parquet(str(tmp_path / "result")).selectExpr(
        "conv_id", "bigint(n_turns) AS n_turns"
    )
    expected = run_query(
        sample_dir,
        "SELECT conv_id, count(*) AS n_turns FROM conversations GROUP BY conv_id",
    )
    assert_same_table(turn_counts_df.toArrow(), expected)
