import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchframe.llm import jobs
from matchframe.llm.source_divergence import iter_contingency_tables, source_divergence
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import CONFLICTING_COLUMNS, random_text, table

DOCUMENT_SCHEMA = "doc_id long, lang string, source string, text string"


def brute_force(docs, min_documents, top_terms=50):
    term_counts = defaultdict(lambda: defaultdict(Counter))
    doc_frequencies = defaultdict(Counter)
    for _, lang, source, text in docs:
        terms = re.findall(rb"[a-z\x80-\xff]+", (text or "").encode().lower())
        term_counts[lang or ""][source or ""].update(terms)
        doc_frequencies[lang or ""].update(set(terms))

    def compute_smoothed_distribution(counts, vocabulary):
        total = sum(counts[term] + 5 for term in vocabulary)
        return {term: 1 + 10**9 * (counts[term] + 5) // total for term in vocabulary}

    rows = []
    for lang, source_counts in term_counts.items():
        vocabulary = [
            term
            for term, doc_frequency in doc_frequencies[lang].items()
            if doc_frequency >= min_documents
        ]
        q = compute_smoothed_distribution(
            sum(source_counts.values(), Counter()), vocabulary
        )
        distributions = {
            source: compute_smoothed_distribution(counts, vocabulary)
            for source, counts in source_counts.items()
        }
        for source, p in distributions.items():
            pairs = [
                (
                    -sum(abs(p[t] - distributions[other][t]) for t in vocabulary),
                    other.encode(),
                )
                for other in distributions
                if other != source
            ]
            terms = sorted(
                (q[t] - p[t], t)
                for t in vocabulary
                if source_counts[source][t] and p[t] > q[t]
            )[:top_terms]
            for part, items in [("pair", sorted(pairs)), ("term", terms)]:
                rows += [
                    (lang, source, part, item.decode(), -value, rank)
                    for rank, (value, item) in enumerate(items, 1)
                ]
    return sorted(rows)


def test_blocked_products_yield_all_contingency_tables():
    levels = np.random.default_rng(0).integers(6, size=(700, 5)) * 5 + np.arange(5)
    actual = Counter()
    for block in iter_contingency_tables(levels[:, :2], levels[:, 2:]):
        actual.update({(left, right): count for left, right, count in zip(*block)})
    assert actual == Counter(
        (left, right) for row in levels for left in row[:2] for right in row[2:]
    )


@pytest.mark.parametrize("shard_terms, panel_sources", [(4096, 24), (25, 3)])
def test_results_are_independent_of_block_size(
    spark, as_if_huge, shard_terms, panel_sources
):
    rng = random.Random(0)
    terms = ["".join(rng.choices("abcABéÉ🙂￮", k=3)) for _ in range(200)]
    sources = ["hot"] * 6 + ["a", "B", "é", "🙂", "￮", "", None, "x", "y", "z"]

    def make_document(doc_id):
        source = rng.choice(sources)
        weights = [1 / (1 + abs(i - 9 * sources.index(source))) for i in range(200)]
        sampled_terms = rng.choices(terms, weights, k=doc_id % 60)
        return (
            doc_id,
            rng.choice(["en", "en", "de", None]),
            source,
            rng.choice(" ,7_\n").join(sampled_terms),
        )

    docs = list(map(make_document, range(600)))
    result = source_divergence(
        table(spark, docs, DOCUMENT_SCHEMA), 8, 5, 10, shard_terms, panel_sources
    )
    assert collect_sorted_tuples(result) == brute_force(docs, 8, 10)


def test_handles_edge_case_rows(spark):
    docs = [
        (
            1,
            "en",
            "long",
            random_text(0, 700_000).translate(
                str.maketrans("0123456789", "ab cd ef g")
            ),
        ),
        (2, "en", "twin", "wa wb wa ab"),
        (3, "en", "other twin", "wa wb wa ab"),
        (4, "en", "silent", None),
        (5, "en", None, "12 34"),
        (6, "no terms kept", "a", "once"),
        (7, "no terms kept", "b", ""),
        (8, None, "alone", "x x"),
        (9, "", "alone", "x y"),
    ]
    duplicate_or_null_id_rows = [
        docs[1],
        (3, "en", "lesser text", "a"),
        (None, "en", "no id", "wa"),
    ]
    edge_case_df = table(
        spark, docs + duplicate_or_null_id_rows, DOCUMENT_SCHEMA
    ).selectExpr("*", *(f"1 AS {name}" for name in [*CONFLICTING_COLUMNS, "share"]))
    assert collect_sorted_tuples(
        source_divergence(edge_case_df, min_documents=2)
    ) == brute_force(docs, 2)
    assert source_divergence(edge_case_df.limit(0)).count() == 0


def test_incremental_refresh_counts_each_file_once_and_matches_full_recompute(
    spark, tmp_path
):
    first_batch = [
        (1, "en", "a", "x x y"),
        (2, "en", "b", "x z"),
        (3, "en", "silent", None),
        (4, "de", "a", "u"),
    ]
    # Terms y and u only reach min_documents with this batch, which also changes the earlier sources' distributions.
    second_batch = [
        (5, "en", "c", "y x"),
        (6, "en", "a", "y w"),
        (7, "de", None, "u u v"),
    ]
    for new_rows, corpus in [
        ([*first_batch, (None, "en", "no id", "x")], first_batch),
        (second_batch, first_batch + second_batch),
    ]:
        table(spark, new_rows, DOCUMENT_SCHEMA).write.mode("append").parquet(
            f"{tmp_path}/documents.parquet"
        )
        result = jobs.refreshed_divergence(
            spark, str(tmp_path), f"{tmp_path}/out", min_documents=2
        )
        assert collect_sorted_tuples(result) == brute_force(corpus, 2)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/out/term_counts").selectExpr("sum(count)")
    ) == [(13,)]
