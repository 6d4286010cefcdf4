"""Check that every document operator processes a 5 MB text in full. The text and its credential are synthetic."""

import hashlib

import pytest

from matchframe.llm import chat
from matchframe.llm.decontamination import compute_benchmark_overlap
from matchframe.llm.exact_dedup import exact_duplicate_groups
from matchframe.llm.language_id import fit_language_model, identify_languages
from matchframe.llm.line_dedup import remove_similar_lines
from matchframe.llm.packing import split_documents, assign_to_sequences
from matchframe.llm.secret_scan import scan_secrets
from matchframe.llm.simhash import compute_fingerprints
from matchframe.llm.substring_dedup import remove_repeated_spans
from matchframe.llm.token_files import read_token_files, write_token_files
from matchframe.sources.folders import create_scratch_folder
from tests.helpers import submit_selected_jobs, collect_sorted_tuples
from tests.llm.corpora import make_documents, random_text, table
from tests.llm.test_language_id import make_labelled_documents, generate_text
from tests.llm.test_simhash import fingerprint

OPENING = random_text("opening", 25)
SECRET = "made-up-for-the-test"
WORDS = 650_051
TEXT = f"{OPENING}\n{random_text('middle', 650_000)}\n{OPENING} token={SECRET}"


def exact_dedup(spark, docs, ids_of):
    normalized = " ".join(TEXT.split()).encode()
    assert (
        exact_duplicate_groups(docs).first().text_sha256
        == hashlib.sha256(normalized).hexdigest()
    )


def substring_dedup(spark, docs, ids_of):
    assert collect_sorted_tuples(
        remove_repeated_spans(docs).select("n_words", "n_removed")
    ) == [(WORDS, 25)]


def line_dedup(spark, docs, ids_of):
    assert collect_sorted_tuples(
        remove_similar_lines(docs).select("removed_lines")
    ) == [([2],)]


def simhash(spark, docs, ids_of):
    assert collect_sorted_tuples(compute_fingerprints(docs)) == [(0, fingerprint(TEXT))]


def decontamination(spark, docs, ids_of):
    benchmark_df = table(spark, [(1, OPENING)], "item_id long, text string")
    # This tokenizer splits on punctuation, so the credential counts as six words.
    assert collect_sorted_tuples(compute_benchmark_overlap(docs, benchmark_df)) == [
        (0, WORDS + 5, 50, [1], False)
    ]


def secret_scan(spark, docs, ids_of):
    assert scan_secrets(docs).first().spans[-1][:3] == (
        "assign",
        len(TEXT) - len(SECRET),
        len(TEXT),
    )


def packing_and_token_files(spark, docs, ids_of):
    write_token_files(docs, output_dir := f"{create_scratch_folder(spark)}/tokens", 0)
    (stored,) = read_token_files(spark, output_dir).collect()
    chunks = collect_sorted_tuples(
        assign_to_sequences(split_documents(docs, 0)).select("start", "ids")
    )
    assert b"".join(ids for _, ids in chunks) == stored.ids
    assert memoryview(stored.ids).cast("I").tolist() == [*ids_of(TEXT), 0]


def language_id(spark, docs, ids_of):
    examples = [
        (lang, generate_text(lang, seed)) for lang in ("es", "da") for seed in range(20)
    ]
    model = fit_language_model(make_labelled_documents(spark, examples))
    mostly_danish = (
        f"{generate_text('es', 0, 20_000)} {generate_text('da', 0, 20_000) * 50}"
    )
    assert (
        identify_languages(make_documents(spark, [mostly_danish]), model)
        .first()
        .lang_pred
        == "da"
    )


def chat_formatting(spark, docs, ids_of):
    turns_df = docs.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'assistant' AS role", "text"
    )
    (row,) = chat.format_conversations(chat.turns_to_events(turns_df)).collect()
    assert [row.text[start:end] for start, end in row.loss_spans] == [TEXT]


@pytest.fixture(scope="module")
def checks(request, spark, ids_of):
    docs = make_documents(spark, [TEXT], partitions=1)
    return submit_selected_jobs(request, lambda job: job(spark, docs, ids_of))


@pytest.mark.parametrize(
    "job",
    [
        line_dedup,
        decontamination,
        packing_and_token_files,
        substring_dedup,
        language_id,
        exact_dedup,
        simhash,
        secret_scan,
        chat_formatting,
    ],
)
def test_processes_long_text_without_truncation(checks, job):
    assert len(TEXT) > 5_000_000
    checks[job].result()
