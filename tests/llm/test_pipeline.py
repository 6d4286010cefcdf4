"""Tests for the five pipeline stages, using synthetic documents designed to exercise each stage."""

import re

import pytest

import corpus_pipeline
from tests.helpers import SimulatedCrash, plans_run, collect_sorted_tuples
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_edge_case_documents,
    table,
)
from tests.llm.test_language_id import generate_text

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
FOOTER = generate_text("es", "footer", 12)
QUESTION = generate_text("da", "question", 30)
LONG = generate_text("es", "long", 6000).split()
CLEAN_TEXTS = {n: generate_text(["es", "da"][n % 2], n) for n in range(40)}
DIRTY_TEXTS = {
    100: "12 + 30 = 42",
    101: None,
    102: "",
    110: f"{generate_text('es', 110)}\n{FOOTER}",
    112: f"{generate_text('es', 112)}\n{FOOTER} la",
    114: CLEAN_TEXTS[0],
    # Same words with different line breaks: a near-duplicate that line deduplication cannot detect.
    120: " ".join(LONG),
    122: "\n".join(
        " ".join(LONG[start : start + 100]) for start in range(0, 6000, 100)
    ),
    131: f"{generate_text('da', 131)} {QUESTION}",
}


def run(spark, data_dir, rows):
    extra_columns = [f"'{name}' AS {name}" for name in CONFLICTING_COLUMNS]
    table(spark, rows, DOCUMENT_SCHEMA).selectExpr("*", *extra_columns).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    table(spark, [(1, QUESTION)], "item_id long, text string").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir), f"{data_dir}/out")


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("pipeline")
    rows = [
        (n, text, ["es", "da"][n % 2], None, text and len(text) or None)
        for n, text in (CLEAN_TEXTS | DIRTY_TEXTS).items()
    ]
    run(
        spark,
        data_dir,
        [*rows, rows[5], (None, generate_text("es", "no id"), None, None, None)],
    )
    return [
        spark.read.parquet(f"{data_dir}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(stages):
    expected_ids = set(CLEAN_TEXTS | DIRTY_TEXTS)
    for stage_df, dropped_ids in zip(stages, [{100, 101, 102}, {114}, {122}, {131}]):
        expected_ids -= dropped_ids
        rows = collect_by_id(stage_df)
        assert rows.keys() == expected_ids and all(
            rows[n].text == text for n, text in CLEAN_TEXTS.items()
        )
        assert stage_df.columns == [
            "doc_id",
            "text",
            "lang",
            "source",
            "n_chars",
            *CONFLICTING_COLUMNS,
        ]


def test_packed_tokens_exclude_removed_lines(stages, ids_of):
    rows = collect_by_id(stages[3])
    assert (rows[110].text, rows[112].text) == (
        DIRTY_TEXTS[110],
        generate_text("es", 112),
    )
    assert all(row.n_chars == len(row.text) for row in rows.values())
    packed_lengths = dict(stages[4].groupBy("doc_id").sum("length").collect())
    assert packed_lengths == {n: len(ids_of(row.text)) + 1 for n, row in rows.items()}


def test_document_deduplication_does_not_broadcast_variants(spark, tmp_path):
    docs = table(
        spark,
        [(1, CLEAN_TEXTS[0]), (2, CLEAN_TEXTS[0]), (3, CLEAN_TEXTS[1])],
        "doc_id long, text string",
    )
    with plans_run(spark) as plans:
        deduplicated = collect_by_id(
            corpus_pipeline.deduplicate_documents(spark, docs, str(tmp_path))
        )
    join_strategies = re.findall(
        r"\) (\w+Join).*\nLeft keys \[1\]: \[variant#", "\n".join(plans)
    )
    assert deduplicated.keys() == {1, 3} and set(join_strategies) == {"SortMergeJoin"}


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert run(spark, tmp_path, []).count() == 0


@pytest.mark.parametrize(
    ("stage", "dropped"),
    list(
        zip(
            dict(corpus_pipeline.STAGES).values(),
            [{1, 2, 3}, {4}, {2, 3, 4}, {7}, set()],
        )
    ),
)
def test_each_stage_handles_edge_case_rows_in_isolation(
    spark, tmp_path, stage, dropped
):
    benchmark_df = table(
        spark, [(1, "Repeated row"), (None, None)], "item_id long, text string"
    )
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = make_edge_case_documents(spark).selectExpr(
        "*", "IF(doc_id > 5, 'en', NULL) AS lang", "bigint(NULL) AS n_chars"
    )
    result = stage(spark, docs, str(tmp_path))
    is_last_stage = stage is corpus_pipeline.pack_sequences
    assert (
        collect_by_id(result.filter("start = 0") if is_last_stage else result).keys()
        == EDGE_CASE_TEXTS.keys() - dropped
    )
    assert is_last_stage or result.dtypes == docs.dtypes


def test_run_resumes_after_any_stage_and_reruns_stages_affected_by_changed_input(
    spark, tmp_path, monkeypatch
):
    stage_names = [name for name, _ in corpus_pipeline.STAGES]
    executed = []
    pending_failures = set()

    def make_stub_stage(name):
        def stage(spark, docs, data_dir):
            if name in pending_failures:
                pending_failures.remove(name)
                raise SimulatedCrash
            executed.append(name)
            return docs.selectExpr("doc_id", f"text || ' {name}' AS text")

        return name, stage

    def append_row(name, doc_id):
        table(spark, [(doc_id, "by")], "doc_id long, text string").write.parquet(
            f"{tmp_path}/{name}.parquet", "append"
        )

    def resume():
        return collect_sorted_tuples(
            corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
        )

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", list(map(make_stub_stage, stage_names))
    )
    expected_text = " ".join(["by", *stage_names])
    append_row("documents", 1)
    append_row("benchmark", 1)
    pending_failures.update(stage_names)
    while pending_failures:
        with pytest.raises(SimulatedCrash):
            resume()
    assert resume() == resume() == [(1, expected_text)] and executed == stage_names
    append_row("benchmark", 2)
    assert resume() == [(1, expected_text)] and executed[5:] == [
        "decontamination",
        "packing",
    ]
    append_row("documents", 2)
    assert (
        resume() == [(1, expected_text), (2, expected_text)]
        and executed[7:] == stage_names
    )
