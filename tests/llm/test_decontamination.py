import random
import re

from matchframe.llm import jobs, phrase_index
from matchframe.llm.decontamination import (
    compute_benchmark_overlap,
    drop_contaminated,
    compute_overlap_from_index,
)
from matchframe.llm.phrase_index import PhraseIndex, find_phrases
from tests.helpers import plans_run, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
)


def make_benchmark(spark, items):
    return table(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())


def brute_force(texts, items):
    ngrams = [
        (item_id, words[start : start + 13])
        for item_id, text in items
        if (words := tokenize(text))
        for start in range(max(len(words) - 12, 1))
    ]
    rows = []
    for doc_id, text in sorted(texts.items()):
        words, matched_positions, matched_item_ids = tokenize(text), set(), set()
        for item_id, ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_item_ids.add(item_id)
        rows.append(
            (
                doc_id,
                len(words),
                len(matched_positions),
                sorted(matched_item_ids - {None}),
                0 < len(matched_positions) >= len(words) / 20,
            )
        )
    return rows


def test_overlap_matches_brute_force_for_varied_excerpt_lengths(spark, as_if_huge):
    rng = random.Random(0)
    items = list(
        enumerate(
            [
                random_text(1, 40, 50),
                random_text(2, 13, 50),
                random_text(3, 14, 2),
                "w1 w1 w0",
                "w49",
                random_text(1, 20, 50),
            ]
        )
    )

    def sample_excerpt():
        words = rng.choice(items)[1].split()[rng.choice([0, 0, 1, 5]) :][
            : rng.choice([12, 13, 14, 40])
        ]
        return rng.choice([" ", ", ", "_\n"]).join(words).upper()

    texts = {
        n: f"{random_text(n + 9, n, 50)} {sample_excerpt()} {random_text(-n - 200, 30, 2)}. {sample_excerpt()}"
        for n in range(80)
    }
    assert collect_sorted_tuples(
        compute_benchmark_overlap(
            make_documents(spark, texts), make_benchmark(spark, items)
        )
    ) == brute_force(texts, items)


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    docs = make_documents(
        spark,
        [
            f"{random_text(1, 13)} {random_text(2, 247)}",
            f"{random_text(1, 13)} {random_text(2, 248)}",
            random_text(1, 12),
        ],
    )
    assert sorted(
        collect_by_id(
            drop_contaminated(docs, make_benchmark(spark, [(1, random_text(1, 13))]))
        )
    ) == [1, 2]


def test_slop_allows_gaps_and_reordered_words(spark):
    texts = [
        "so the red fox ran",
        "the big red fox ran",
        "the fox red ran",
        "the very big red fox ran",
        "the red ran",
    ]
    index = PhraseIndex.of(make_documents(spark, texts))
    phrases = spark.sql(
        "SELECT 1 AS phrase_id, array('the', 'red', 'fox', 'ran') AS words"
    )
    assert collect_sorted_tuples(find_phrases(index, phrases)) == [(1, 0, 1, 4)]
    assert collect_sorted_tuples(find_phrases(index, phrases, slop=1)) == [
        (1, 0, 1, 4),
        (1, 1, 1, 4),
    ]
    assert sorted(collect_by_id(find_phrases(index, phrases, slop=2))) == [0, 1, 2, 3]


def test_common_word_benchmark_needs_few_candidates_and_two_index_scans(
    spark, monkeypatch
):
    items = [(n, random_text(-n - 1, 50, 300)) for n in range(2000)]
    index = PhraseIndex.of(
        make_documents(
            spark, [items[7][1], *(random_text(n, 500, 300) for n in range(3000, 3200))]
        )
    )
    original_intersect = phrase_index._intersect
    candidate_counts = []
    monkeypatch.setattr(
        phrase_index,
        "_intersect",
        lambda *args: candidate_counts.append(args[0].count())
        or original_intersect(*args),
    )
    with plans_run(spark) as plans:
        hits = collect_sorted_tuples(
            compute_overlap_from_index(index, make_benchmark(spark, items)).filter(
                "n_hit > 0"
            )
        )
    assert (
        hits == [(0, 50, 50, [7], True)]
        and candidate_counts[0] < index.postings.count()
    )
    postings_dir = (
        index.postings.inputFiles()[0].rpartition("/")[0].removeprefix("file://")
    )
    assert (
        sum(f"{postings_dir}]" in plan and "EqualTo(term" not in plan for plan in plans)
        == 2
    )


def test_persisted_index_is_reused_until_documents_change(spark, tmp_path):
    def append_item_and_run(item_text):
        make_benchmark(spark, [(1, item_text)]).write.mode("append").parquet(
            f"{tmp_path}/benchmark.parquet"
        )
        with plans_run(spark) as plans:
            overlap_df = jobs.benchmark_contamination(
                spark, str(tmp_path), index_dir=f"{tmp_path}/index"
            )
        return sorted(collect_by_id(overlap_df.filter("contaminated"))), any(
            "doc_id:bigint,text" in plan for plan in plans
        )

    make_documents(spark, ["red fox", "blue jay"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert append_item_and_run("red fox") == ([0], True)
    assert append_item_and_run("blue jay") == ([0, 1], False)
    make_documents(spark, {2: "a red fox"}).write.mode("append").parquet(
        f"{tmp_path}/documents.parquet"
    )
    assert append_item_and_run("grey owl") == ([0, 1, 2], True)


def test_handles_long_text_matching_at_every_position(spark):
    overlap_df = compute_benchmark_overlap(
        make_documents(spark, ["la " * 200_000]),
        make_benchmark(spark, [(1, "la " * 30)]),
    )
    assert collect_sorted_tuples(overlap_df) == [(0, 200_000, 200_000, [1], True)]


def test_handles_edge_case_rows(spark):
    items = [
        (1, None),
        (2, " ,"),
        (None, "Repeated row"),
        (3, "漢字 🙂"),
        (3, "漢字 🙂"),
        (4, "ünï"),
        (5, random_text(1, 15)),
    ]
    benchmark_df = make_benchmark(spark, items).selectExpr(
        "*", "1 AS words", "2 AS doc_id"
    )
    assert collect_sorted_tuples(
        compute_benchmark_overlap(make_edge_case_documents(spark), benchmark_df)
    ) == brute_force(EDGE_CASE_TEXTS, items)


def test_handles_empty_tables(spark):
    docs = make_edge_case_documents(spark)
    assert collect_sorted_tuples(
        compute_benchmark_overlap(docs, make_benchmark(spark, []))
    ) == brute_force(EDGE_CASE_TEXTS, [])
    empty_df = drop_contaminated(docs.limit(0), make_benchmark(spark, [(1, "a")]))
    assert empty_df.columns == docs.columns and empty_df.count() == 0
