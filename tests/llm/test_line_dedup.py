import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from matchframe.llm import line_dedup
from matchframe.llm.line_dedup import remove_similar_lines, deduplicate_document_lines
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    random_words,
)


@pytest.fixture(params=["broadcast", "shuffled"])
def either_join(request):
    if request.param == "shuffled":
        request.getfixturevalue("as_if_huge")


def brute_force(texts, threshold="0.8"):
    (numerator, denominator), seen_word_sets, rows = (
        Fraction(threshold).as_integer_ratio(),
        [],
        [],
    )
    for doc_id, text in sorted(texts.items()):
        lines, removed = (text or "").split("\n"), []
        for line_number, line in enumerate(lines):
            if words := set(line.encode().split()):
                if any(
                    denominator * len(words & seen_words)
                    >= numerator * len(words | seen_words)
                    for seen_words in seen_word_sets
                ):
                    removed.append(line_number)
                seen_word_sets.append(words)
        deduplicated_text = "\n".join(
            line for line_number, line in enumerate(lines) if line_number not in removed
        )
        rows.append((doc_id, deduplicated_text, len(lines), len(removed), removed))
    return rows


@pytest.mark.parametrize("threshold", ["0.8", "0.5", "1"])
def test_matches_brute_force_near_threshold_for_varied_line_lengths(
    spark, threshold, either_join
):
    rng = random.Random(threshold)
    sizes = [1, 2, 4, 5, 9, 10, 30, 63, 64, 70, 130, 300]
    sources = [
        random_words(rng.random(), size, vocab_size)
        for size in sizes
        for vocab_size in (8, 400, 10**6)
    ]

    def make_variant():
        source = rng.choice(sources)
        mutation_rate = rng.random() * 1.2 * (1.05 - float(threshold))
        words = [word for word in source if rng.random() > mutation_rate]
        words += random_words(
            rng.random(), round(rng.random() * 2 * mutation_rate * len(source)), 600
        )
        return " ".join(rng.sample(words, len(words)))

    texts = {
        rng.randrange(10**9): "\n".join(make_variant() for _ in range(6))
        for _ in range(200)
    }
    result = remove_similar_lines(make_documents(spark, texts), float(threshold))
    assert collect_sorted_tuples(result) == brute_force(texts, threshold)


def test_removed_lines_still_match_later_lines_and_threshold_is_inclusive(spark):
    result = remove_similar_lines(
        make_documents(
            spark, ["a b c d\n\nd c b a e\n \nb c d e\r", "a b c\na a b b c"]
        )
    )
    assert collect_sorted_tuples(result) == [
        (0, "a b c d\n\n ", 5, 2, [2, 4]),
        (1, "a b c", 2, 1, [1]),
    ]


def test_hash_collisions_do_not_affect_matches(spark):
    grouped_by_hash = (
        spark.range(400_000)
        .selectExpr("md5(string(id)) AS word")
        .groupBy(F.hash("word"))
    )
    word_a, word_b = (
        grouped_by_hash.agg(F.min("word"), F.max("word"))
        .toDF("code", "one", "other")
        .filter("one < other")
        .first()[1:]
    )
    texts = [
        f"{word_a} a b c",
        f"{word_b} a b c",
        f"{word_a} {word_b} d e",
        f"{word_a} {word_b} d e f",
        word_a,
        word_b,
    ]
    assert [
        row[3]
        for row in collect_sorted_tuples(
            remove_similar_lines(make_documents(spark, texts))
        )
    ] == [0, 0, 0, 1, 0, 0]


def test_common_word_lines_match_across_size_buckets(spark, either_join):
    rng = random.Random(5)
    vocabulary = [f"w{n}" for n in range(44)]
    sources = [
        rng.sample(vocabulary, size)
        for size in (4, 5, 8, 9, 16, 17, 19, 32, 35)
        for _ in range(100)
    ]
    lines = [
        " ".join(rng.sample(source, len(source) - num_dropped))
        for source in sources
        for num_dropped in (0, 1, 3)
    ]
    texts = dict(enumerate(rng.sample(lines, len(lines))))
    # Repeat these words often enough for them to be treated as common words.
    texts[len(texts)] = "\n".join([" ".join(vocabulary[:36])] * 4000)
    assert collect_sorted_tuples(
        remove_similar_lines(make_documents(spark, texts))
    ) == brute_force(texts)


@pytest.fixture
def verified(monkeypatch):
    """Count the candidate pairs sent for verification, keyed by the document ID of each pair's later line."""
    original_verify = line_dedup._verified
    counts = Counter()

    def count_and_verify(pairs, *args):
        counts.update(dict(pairs.groupBy("later.doc_id").count().collect()))
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "_verified", count_and_verify)
    return counts


def make_duplicates_after_unrelated_lines(num_copies):
    shared_words = [f"core{n}" for n in range(20)]
    filler_words = [f"filler{n}" for n in range(60)]
    unrelated_lines = [
        " ".join([word, *random.Random(word).sample(filler_words, 20)])
        for word in shared_words
    ]
    lines = [
        *unrelated_lines,
        *(" ".join([*shared_words, f"own{n}"]) for n in range(num_copies)),
        *[" ".join(filler_words)] * 4 * num_copies,
    ]
    return lines, [*range(21), 20 + num_copies]


def make_interleaved_groups(num_groups, num_copies, shared, own, common=0):
    """Return interleaved groups of near-duplicate lines and the indices that deduplication should keep.

    Each line has `shared` words from its group, `own` unique words and `common` words found in every group.
    """
    group_texts = [
        random_text(f"core {group} of {num_groups}", shared)
        for group in range(num_groups)
    ]
    lines = [
        f"{random_text('all', common)} {group_text} {random_text(f'{n}/{num_groups}', own)}"
        for n, group_text in enumerate(group_texts * num_copies)
    ]
    # Repeat the group-specific words so they are more frequent than the words found in every group.
    repeated_lines = [" ".join(group_texts)] * 4 * len(lines) if common else []
    return lines + repeated_lines, [
        *range(num_groups),
        *([len(lines)] if common else []),
    ]


def make_near_duplicate_variants(num_copies):
    """Return a line followed by its variants, and the indices that deduplication should keep.

    Every variant is a near duplicate of the original, but variants rarely match each other.
    """
    rng = random.Random(0)
    original = random_words("original", 40)
    deletions = (rng.sample(original, rng.randint(1, 4)) for _ in range(num_copies))
    variants = (
        [
            *(w for w in original if w not in dropped_words),
            *random_words(n, len(dropped_words)),
        ]
        for n, dropped_words in enumerate(deletions)
    )
    return list(map(" ".join, [original, *variants])), [0]


def test_near_duplicate_clusters_need_few_verifications_per_line(spark, verified):
    scenarios = {
        "small groups": make_interleaved_groups(10, 300, shared=30, own=1),
        "unrelated leaders": make_duplicates_after_unrelated_lines(4000),
        "long lines that differ widely": make_interleaved_groups(
            2, 1500, shared=150, own=15
        ),
        "groups under the same words": make_interleaved_groups(
            5, 600, shared=20, own=2, common=8
        ),
        "variants": make_near_duplicate_variants(3000),
    }
    id_offsets = {name: 10**6 * index for index, name in enumerate(scenarios)}
    texts = {
        id_offsets[name] + n: line
        for name, (lines, _) in scenarios.items()
        for n, line in enumerate(lines)
    }
    retained_rows = collect_by_id(
        remove_similar_lines(make_documents(spark, texts)).filter("n_removed = 0")
    )
    assert sorted(retained_rows) == [
        id_offsets[name] + n
        for name, (_, expected_indices) in scenarios.items()
        for n in expected_indices
    ]
    for name, (lines, _) in scenarios.items():
        assert sum(verified[id_offsets[name] + n] for n in range(len(lines))) < 5 * len(
            set(lines)
        ), name


def test_large_near_duplicate_cluster_needs_few_verifications(
    spark, as_if_huge, verified
):
    texts = {
        n: f"{random_text(0, 20 + n % 3)} own{n}\n{random_text(1, 8)}\n{random_text(2, 6)} {random_text(n + 10, 3)}"
        for n in range(1500)
    }
    rows = collect_by_id(remove_similar_lines(make_documents(spark, texts)))
    assert [rows[n].removed_lines for n in range(1500)] == [[]] + [[0, 1]] * 1499
    assert verified.total() < 3 * 1500


def test_long_lines_with_colliding_bitmaps_are_pruned_before_verification(
    spark, verified
):
    grouped_by_bit = (
        spark.range(2000)
        .selectExpr("concat('own', id) AS word")
        .groupBy(F.expr("hash(word) & 127"))
    )
    word_by_bit = dict(grouped_by_bit.agg(F.min("word")).collect())
    # The two suffixes hash to the same bit positions, but in different 64-bit halves.
    # Repeating the suffixes makes the shared words the rarest.
    suffixes = [
        " ".join(word_by_bit[offset + bit] for bit in range(40)) for offset in (0, 64)
    ]
    texts = dict(
        enumerate(
            [
                *(f"{random_text('shared', 100)} {suffix}" for suffix in suffixes),
                "\n".join([" ".join(suffixes)] * 8),
            ]
        )
    )
    assert collect_sorted_tuples(
        remove_similar_lines(make_documents(spark, texts))
    ) == brute_force(texts)
    assert verified.total() == 0


def test_handles_edge_case_rows(spark, either_join):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_tuples(remove_similar_lines(docs)) == brute_force(
        EDGE_CASE_TEXTS
    )
    assert remove_similar_lines(docs.limit(0)).count() == 0


def test_drops_only_documents_emptied_by_deduplication(spark):
    docs = make_edge_case_documents(spark)
    deduplicated_df = deduplicate_document_lines(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    rows = collect_by_id(deduplicated_df)
    assert {doc_id: row.text for doc_id, row in rows.items()} == {
        n: text for n, text in EDGE_CASE_TEXTS.items() if n != 4
    }
    assert (rows[7].lines, rows[7].kept, rows[8].kept) == ("lines", "kept", None)
