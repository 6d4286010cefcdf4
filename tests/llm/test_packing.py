import random
from collections import defaultdict
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pytest

from matchframe.llm import jobs
from matchframe.llm.packing import (
    Limits,
    split_masked_examples,
    split_documents,
    pack_bins,
    pack_documents,
    assign_to_sequences,
)
from tests.helpers import collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_edge_case_documents,
    random_text,
    table,
)


def group_rows(rows, key_col, offset_col):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[offset_col]):
        groups[row[key_col]].append(row)
    for chunks in groups.values():
        assert [chunk[offset_col] for chunk in chunks] == [
            0,
            *accumulate(chunk.length for chunk in chunks[:-1]),
        ]
    return groups


def assert_valid_packing(packed_df, ids_by_document, limits):
    rows = packed_df.collect()
    reconstructed_ids = {
        doc_id: np.frombuffer(b"".join(chunk.ids for chunk in chunks), "<u4").tolist()
        for doc_id, chunks in group_rows(rows, "doc_id", "start").items()
    }
    assert reconstructed_ids == ids_by_document and all(
        row.doc_tokens == len(reconstructed_ids[row.doc_id]) for row in rows
    )
    for chunks in group_rows(rows, "sequence_id", "offset").values():
        assert (
            sum(chunk.length for chunk in chunks) <= limits.tokens
            and len(chunks) <= limits.segments
        )
        assert sum(chunk.loss_tokens for chunk in chunks) <= limits.loss_tokens
    return rows


def test_instruction_packing_respects_token_segment_and_loss_limits(spark, ids_of):
    examples = [
        (n, random_text(n, n % 40) if n % 9 else None, random_text(-n, n * 7 % 30))
        for n in range(150)
    ]
    docs = table(spark, examples, "doc_id long, prompt string, text string")
    limits = Limits(128, 3, 48)
    packed_df = assign_to_sequences(
        split_documents(docs, 1, limits, "prompt"), limits, pool_pieces=60
    )
    rows = assert_valid_packing(
        packed_df,
        {n: [*ids_of(prompt), *ids_of(text), 1] for n, prompt, text in examples},
        limits,
    )
    assert sum(row.loss_tokens for row in rows) == sum(
        len(ids_of(text)) + 1 for _, _, text in examples
    )


def test_chunks_with_complementary_demands_share_a_sequence():
    tokens = [50, 50, 50, 50]
    loss_tokens = [0, 0, 40, 40]
    assert pack_bins(
        np.array([tokens, [1] * 4, loss_tokens]), np.array([100, 8, 40])
    ) == [[2, 0], [3, 1]]
    with pytest.raises(ValueError, match="exceeds"):
        pack_bins(np.array([[101], [1], [0]]), np.array([100, 8, 40]))


def reference_dot_product_packing(items, capacity):
    demand = [
        sum(Fraction(item[dim], limit) for item in items)
        for dim, limit in enumerate(capacity)
    ]
    unassigned, bins = list(range(len(items))), []
    while unassigned:
        remaining_capacity, current_bin = capacity, []
        while candidates := [
            n
            for n in unassigned
            if all(
                size <= remaining
                for size, remaining in zip(items[n], remaining_capacity)
            )
        ]:
            coefficients = [
                weight * remaining / limit**2
                for weight, remaining, limit in zip(
                    demand, remaining_capacity, capacity
                )
            ]
            current_bin.append(
                max(
                    candidates,
                    key=lambda n: sum(
                        size * coefficient
                        for size, coefficient in zip(items[n], coefficients)
                    ),
                )
            )
            unassigned.remove(current_bin[-1])
            remaining_capacity = [
                remaining - size
                for remaining, size in zip(remaining_capacity, items[current_bin[-1]])
            ]
        bins.append(current_bin)
    return bins


@pytest.mark.parametrize("seed", range(10))
def test_bin_packing_matches_reference_dot_product_heuristic(seed):
    rng = random.Random(seed)
    capacity = [101, rng.randint(2, 6), rng.choice([31, 67, 97])]
    lengths = [rng.randint(1, 80) for _ in range(60)]
    items = [
        (length, 1, rng.randint(0, min(length, capacity[2]))) for length in lengths
    ]
    assert pack_bins(
        np.array(items).T, np.array(capacity)
    ) == reference_dot_product_packing(items, capacity)


def test_packed_chat_loss_mask_covers_exactly_the_assistant_tokens(
    spark, ids_of, tmp_path
):
    # Synthetic conversation turns.
    turns = [
        (n // 4, n % 4, ["user", "assistant"][n % 2], random_text(n, n % 13))
        for n in range(80)
    ]
    turns_df = table(spark, turns, "conv_id long, turn long, role string, text string")
    turns_df.write.parquet(f"{tmp_path}/conversations.parquet")
    sequences = jobs.packed_conversations(
        spark, str(tmp_path), tokens=96, segments=3, loss_tokens=30
    ).collect()
    loss_token_ids = [
        token
        for row in sequences
        for token, is_loss_token in zip(row.input_ids, row.loss_mask)
        if is_loss_token
    ]
    assert sorted(loss_token_ids) == sorted(
        token for turn in turns[1::2] for token in ids_of(turn[3])
    )
    assert (
        max(sum(row.loss_mask) for row in sequences) == 30
        and max(max(row.segment_ids) for row in sequences) <= 3
    )


def test_masked_chunks_preserve_token_and_loss_mask_order(spark, ids_of):
    examples = spark.sql(
        """SELECT * FROM VALUES (1, 'é one two three', array(struct(1 AS start, 9 AS end))),
        (2, NULL, NULL), (NULL, 'no id', NULL) AS examples(doc_id, text, loss_spans)"""
    )
    limits, (prefix_ids, loss_span_ids, suffix_ids) = Limits(8, 2, 1), map(
        ids_of, ["é", " one two", " three"]
    )
    packed_df = assign_to_sequences(split_masked_examples(examples, 1, limits), limits)
    chunks = group_rows(
        assert_valid_packing(
            packed_df,
            {1: [*prefix_ids, *loss_span_ids, *suffix_ids, 1], 2: [1]},
            limits,
        ),
        "doc_id",
        "start",
    )[1]
    assert [list(chunk.loss_mask) for chunk in chunks] == [
        [0] * len(prefix_ids) + [1],
        [1, 0, 0],
    ]


def test_packing_has_low_padding_and_is_independent_of_partitioning(spark):
    rng = random.Random(0)
    lengths = [min(2048, int(rng.lognormvariate(6, 1)) + 1) for _ in range(3000)]
    rows = [(n, 0, size, size) for n, size in enumerate(lengths)]
    base_schema = "doc_id long, start long, length long"
    single_partition_rows, multi_partition_rows = (
        collect_sorted_tuples(
            assign_to_sequences(
                table(spark, rows, f"{base_schema}, loss_tokens long", num_partitions)
            )
        )
        for num_partitions in (1, 5)
    )
    assert single_partition_rows == multi_partition_rows and sum(
        lengths
    ) > 0.995 * 2048 * len({row[4] for row in single_partition_rows})


def test_packed_sequence_has_segment_ids_loss_mask_and_padding(spark, ids_of):
    docs = table(
        spark,
        [(1, "one two", " three four"), (2, "five", None)],
        "doc_id long, prompt string, text string",
    )
    (sequence,) = pack_documents(docs, 1, Limits(8, 2, 8), "prompt").collect()
    assert sequence.input_ids == [
        *ids_of("one two three four"),
        1,
        *ids_of("five"),
        1,
        1,
    ]
    assert sequence.segment_ids == [1, 1, 1, 1, 1, 2, 2, 0]
    assert sequence.loss_mask == [False, False, True, True, True, False, True, False]


def test_handles_edge_case_rows(spark, ids_of):
    expected = {doc_id: [*ids_of(text), 1] for doc_id, text in EDGE_CASE_TEXTS.items()}
    assert_valid_packing(
        assign_to_sequences(split_documents(make_edge_case_documents(spark), 1)),
        expected,
        Limits(),
    )
    assert pack_documents(make_edge_case_documents(spark).limit(0), 1).count() == 0
