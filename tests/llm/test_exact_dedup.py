import hashlib
import re
from collections import Counter

from matchframe.llm.exact_dedup import (
    drop_exact_duplicates,
    exact_duplicate_groups,
    find_heavy_hitters,
    misra_gries_summary,
)
from tests.helpers import get_physical_plan, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
)

HOT_KEY_TEXTS = ["hot  text", "hot\ttext", "hot \r\ntext"]
SKEWED_TEXTS = [
    HOT_KEY_TEXTS[n % 9 // 3] if n % 3 == 0 else f"text {n % 200}" for n in range(900)
]


def brute_force(texts):
    normalized = {
        doc_id: re.sub("[ \t-\r]+", " ", text or "") for doc_id, text in texts.items()
    }
    groups = {
        text: [doc_id for doc_id in sorted(normalized) if normalized[doc_id] == text]
        for text in set(normalized.values())
    }
    return sorted(
        (
            doc_id,
            ids[0],
            len(ids),
            ids[0] == doc_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in groups.items()
        for doc_id in ids
    )


def test_groups_do_not_depend_on_the_number_of_counters(spark):
    docs = make_documents(spark, SKEWED_TEXTS)
    for num_counters in (1, 4, 1000):
        assert collect_sorted_tuples(
            exact_duplicate_groups(docs, num_counters)
        ) == brute_force(dict(enumerate(SKEWED_TEXTS)))


def test_grouping_is_sensitive_to_leading_whitespace_and_case(spark):
    groups = exact_duplicate_groups(
        make_documents(spark, ["a b", " a b", "\n\ta b", "A b", "a b", "a\x0b\x0cb"])
    )
    assert [row[1] for row in collect_sorted_tuples(groups)] == [0, 1, 1, 3, 4, 0]


def test_misra_gries_summary_respects_size_and_error_bounds(spark):
    digests = make_documents(spark, SKEWED_TEXTS).withColumnRenamed("text", "digest")
    estimated_counts = dict(misra_gries_summary(digests, counters=9).collect())
    assert len(estimated_counts) <= 9
    assert all(
        count - 90 <= estimated_counts.get(digest, 0) <= count
        for digest, count in Counter(SKEWED_TEXTS).items()
    )
    assert collect_sorted_tuples(find_heavy_hitters(digests, 9)) == [
        ("hot\ttext", 3, 100),
        ("hot \r\ntext", 6, 100),
        ("hot  text", 0, 100),
    ]


def test_heavy_hitters_are_removed_before_texts_are_shuffled(spark, as_if_huge):
    deduplicated_df = drop_exact_duplicates(make_documents(spark, SKEWED_TEXTS))
    assert sorted(collect_by_id(deduplicated_df)) == [
        row[0] for row in brute_force(dict(enumerate(SKEWED_TEXTS))) if row[3]
    ]
    assert re.search(
        r"Exchange \(\d+\)\n[ :+-]*BroadcastHashJoin LeftAnti",
        get_physical_plan(deduplicated_df),
    )


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = brute_force(EDGE_CASE_TEXTS)
    assert collect_sorted_tuples(exact_duplicate_groups(docs)) == expected
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and sorted(
        collect_by_id(deduplicated_df)
    ) == [row[0] for row in expected if row[3]]
    assert exact_duplicate_groups(docs.limit(0)).count() == 0
