import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from matchframe.llm.fm_index import FMIndex, WaveletTree, shannon_codes
from matchframe.llm.substring_dedup import remove_repeated_spans
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    random_words,
)

symbol_lists = st.lists(st.integers(0, 3), min_size=1, max_size=45)


def ascii_words(text):
    return [word.decode() for word in (text or "").encode().split()]


def assert_equals_brute_force(result, texts, window):
    rows, seen_ngrams = collect_by_id(result), set()
    assert rows.keys() == texts.keys()
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = ascii_words(text), set()
        for start in range(len(words) - window + 1):
            if (ngram := tuple(words[start : start + window])) in seen_ngrams:
                removed_positions.update(range(start, start + window))
            seen_ngrams.add(ngram)
        row = rows[doc_id]
        assert [position for span in row.spans for position in range(*span)] == sorted(
            removed_positions
        )
        assert ascii_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))


@given(st.lists(symbol_lists, min_size=1, max_size=6), symbol_lists, st.integers(0, 6))
@settings(deadline=None)
def test_matching_statistics_return_longest_match_lengths(
    sequences, query, sequence_limit
):
    sequence_limit = min(sequence_limit, len(sequences))
    index = FMIndex(
        np.concatenate(sequences),
        np.array([len(sequence) for sequence in sequences]),
        alphabet=4,
    )
    ends = np.arange(len(query) + 1)

    def get_longest_match_length(end):
        earlier_sequences = [bytes(sequence) for sequence in sequences[:sequence_limit]]
        return sum(
            any(bytes(query[start:end]) in sequence for sequence in earlier_sequences)
            for start in range(end)
        )

    actual = index.matching_statistics(
        np.array(query), ends, ends, np.full(len(ends), sequence_limit)
    )
    assert actual.tolist() == [get_longest_match_length(end) for end in ends]


def test_wavelet_tree_size_is_within_one_bit_per_entry_of_entropy():
    values = np.unique(np.random.default_rng(0).zipf(1.4, 50_000), return_inverse=True)[
        1
    ]
    counts = np.bincount(values)
    entropy = -(counts * np.log2(counts / len(values))).sum()
    assert (
        WaveletTree(values, shannon_codes(counts)).bits
        < entropy + len(values)
        < len(values) * np.log2(len(counts))
    )


@pytest.mark.parametrize(
    "window, vocabulary", [(20, 10**6), (20, 2), (7, 3), (1, 3000)]
)
def test_shared_passage_removal_matches_brute_force(spark, window, vocabulary):
    rng = random.Random(window)
    source_words = random_words(0, 300, vocabulary)

    def sample_passage():
        start = rng.randrange(300)
        return source_words[
            start : start + rng.choice([5, 19, 20, 21, 60])
        ] + random_words(rng.random(), 3, vocabulary)

    texts = {
        rng.randrange(10**9): " ".join(sum((sample_passage() for _ in range(4)), []))
        for _ in range(60)
    }
    assert_equals_brute_force(
        remove_repeated_spans(make_documents(spark, texts), window), texts, window
    )


def test_skewed_anchors_are_split_across_shards_and_batches(spark, as_if_huge):
    duplicates = [random_text(0, 45)] * 120
    partial_duplicates = [
        f"{random_text(n, 15)} {random_text(-1, 25)} {random_text(n % 7 + 1000, 15)}"
        for n in range(2, 80)
    ]
    texts = dict(
        enumerate([*partial_duplicates, *duplicates, "ab " * 300, "ab cd " * 100])
    )
    assert_equals_brute_force(
        remove_repeated_spans(make_documents(spark, texts), shard_passages=64),
        texts,
        20,
    )


def test_preserves_whitespace_in_remaining_text(spark):
    rows = collect_by_id(
        remove_repeated_spans(
            make_documents(spark, ["a b c", " x\n\ny a\tb c  z\n"]), window=3
        )
    )
    assert (rows[1].text, rows[1].spans) == (" x\n\ny z\n", [(2, 5)])


def test_handles_edge_case_rows(spark):
    assert_equals_brute_force(
        remove_repeated_spans(make_edge_case_documents(spark)), EDGE_CASE_TEXTS, 20
    )
    assert remove_repeated_spans(make_edge_case_documents(spark).limit(0)).count() == 0
