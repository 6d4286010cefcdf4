import random
import re

import pytest
import xxhash

from matchframe.llm.components import connected_components
from matchframe.llm.simhash import (
    drop_near_duplicates,
    build_fingerprint_edges,
    compute_fingerprints,
    near_duplicate_groups,
)
from matchframe.sources.tables import materialize
from tests.helpers import plans_run, session_settings, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents,
    make_edge_case_documents,
    random_text,
    table,
)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def fingerprint(text, shingle_size=3):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[start : start + shingle_size]), seed=42)
        for start in starts
    ]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(digest >> bit & 1 for digest in hashes) > len(hashes)
        )
    )


def within_hamming_distance(left, right, radius):
    return ((left ^ right) % 2**64).bit_count() <= radius


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(components[node]) for node in nodes}


def brute_force(texts):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in texts.items()}
    groups = find_connected_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if within_hamming_distance(fingerprints[a], fingerprints[b], 3)
        ],
    )
    return [(doc_id, fingerprints[doc_id], groups[doc_id]) for doc_id in sorted(texts)]


def test_single_shingle_fingerprint_matches_spark_xxhash64(spark):
    docs = make_documents(spark, ["Ärger IM\tHaus", "one"])
    expected = spark.sql("SELECT xxhash64('Ärger im haus'), xxhash64('one')").first()
    assert collect_sorted_tuples(compute_fingerprints(docs)) == list(
        enumerate(expected)
    )


def test_groups_exact_and_near_duplicates(spark, as_if_huge):
    near_duplicates = [
        f"{random_text(n % 3, 400)} {random_text(n + 10, n % 5)}" for n in range(90)
    ]
    texts = dict(
        enumerate(
            [
                *near_duplicates,
                "One",
                "one",
                "one two",
                "ONE\ttwo",
                "É",
                "é",
                "a b c d",
                *[random_text(7, 9)] * 50,
            ]
        )
    )
    expected = brute_force(texts)
    assert len({row[2] for row in expected}) < len({row[1] for row in expected})
    assert (
        collect_sorted_tuples(near_duplicate_groups(make_documents(spark, texts)))
        == expected
    )


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_edges_match_all_pairs_comparison(spark, radius):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]:
        flipped_bits = rng.sample(
            range(64), rng.choice([radius, radius, radius + 1, max(radius - 1, 0)])
        )
        fingerprints |= {
            to_signed_int64(centre),
            to_signed_int64(centre ^ sum(1 << bit for bit in flipped_bits)),
        }
    edges = build_fingerprint_edges(
        table(spark, [(value,) for value in fingerprints], "fingerprint long"),
        radius,
        materialize,
    )
    assert set(collect_sorted_tuples(edges)) == {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and within_hamming_distance(a, b, radius)
    }


def get_variant_join_strategies(plans):
    return set(
        re.findall(r"\) (\w+Join).*\nLeft keys \[1\]: \[variant#", "\n".join(plans))
    )


def test_variant_join_uses_sort_merge_even_for_small_fingerprint_table(spark):
    with plans_run(spark) as plans:
        edges = collect_sorted_tuples(
            build_fingerprint_edges(
                table(spark, [(0,), (7,), (-1,)], "fingerprint long"), 3, materialize
            )
        )
    assert edges == [(0, 7)] and get_variant_join_strategies(plans) == {"SortMergeJoin"}


def test_dense_cluster_produces_far_fewer_edges_than_matching_pairs(spark):
    fingerprints = [value << 20 for value in range(1024)]
    edges = collect_sorted_tuples(
        build_fingerprint_edges(
            table(spark, [(value,) for value in fingerprints], "fingerprint long"),
            3,
            materialize,
        )
    )
    assert set(find_connected_components(fingerprints, edges).values()) == {0}
    assert 3 * len(edges) < sum(
        a < b and within_hamming_distance(a, b, 3)
        for a in fingerprints
        for b in fingerprints
    )


def test_connected_components_of_long_path_star_and_pair(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(-1, -n) for n in range(2, 200)]
        + [(900, 901)]
    )
    roots = dict(
        collect_sorted_tuples(
            connected_components(
                table(spark, edges, "node long, other long"), materialize
            )
        )
    )
    assert len(roots) == 402 and len(set(roots.values())) == 3
    assert all(roots[src] == roots[dst] for src, dst in edges)


def test_handles_edge_case_rows(spark):
    docs = make_edge_case_documents(spark)
    expected = brute_force(EDGE_CASE_TEXTS)
    assert collect_sorted_tuples(near_duplicate_groups(docs)) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and set(
        collect_by_id(deduplicated_df)
    ) == {row[2] for row in expected}
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_fingerprint_and_group_tables_are_not_broadcast(spark):
    words = [f"word{i}" for i in range(1000)]
    texts = {doc_id: " ".join(words[doc_id:]) for doc_id in range(6)}
    docs = table(spark, list(texts.items()), "doc_id long, text string")
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1g"}
    ), plans_run(spark) as plans:
        groups = collect_sorted_tuples(near_duplicate_groups(docs))
    assert groups == brute_force(texts) and len({row[2] for row in groups}) < len(
        {row[1] for row in groups}
    )
    assert not any("BroadcastExchange" in plan for plan in plans)
