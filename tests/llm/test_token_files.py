import struct
import zlib

import numpy as np
import pytest

from matchframe.llm import token_files
from matchframe.llm.rans import (
    CorruptBlockError,
    FrequencyTable,
    decode_block,
    encode_block,
)
from matchframe.llm.token_files import read_token_files, write_token_files
from tests.helpers import session_settings, collect_sorted_tuples
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    make_edge_case_documents,
    random_text,
)


def make_encoded_block(count):
    ids = np.random.default_rng(count).zipf(1.3, count) % 70_000
    freq_table = FrequencyTable.from_counts(np.bincount(ids, minlength=1))
    return ids, freq_table, encode_block(ids, freq_table)


def expected_rows(texts, tokenize):
    rows, offset = [], 0
    for doc_id, text in sorted(texts.items()):
        ids = [*tokenize(text), 0]
        rows.append((doc_id, offset, len(ids), struct.pack(f"<{len(ids)}I", *ids)))
        offset += len(ids)
    return rows


@pytest.mark.parametrize(
    "count", [0, 1, 255, 256, 257, 10_001, 2048 * 256, 2048 * 256 + 1]
)
def test_block_encoding_round_trips(count):
    ids, freq_table, block = make_encoded_block(count)
    assert np.array_equal(
        decode_block(block, FrequencyTable.from_bytes(freq_table.to_bytes())), ids
    )


def test_encodes_single_and_rare_ids_and_rejects_missing_ids():
    for counts, ids in [([0, 9], [1] * 700), ([10**15, 1], [1, 0, 1, 1] * 200)]:
        freq_table = FrequencyTable.from_counts(np.array(counts))
        assert (
            decode_block(encode_block(np.array(ids), freq_table), freq_table).tolist()
            == ids
        )
    with pytest.raises(ValueError, match="missing"):
        encode_block(np.array([0]), FrequencyTable.from_counts(np.array([0, 9])))


def test_block_compresses_close_to_entropy_and_decodes_from_any_checkpoint():
    ids, freq_table, block = make_encoded_block(1_500_000)
    counts = np.unique(ids, return_counts=True)[1]
    assert 8 * len(block) < -1.06 * (counts * np.log2(counts / len(ids))).sum()
    for start, end in [
        (0, 5),
        (524_287, 524_290),
        (524_288, 524_288),
        (1_100_000, 1_500_000),
    ]:
        assert np.array_equal(
            decode_block(block, freq_table, start, end), ids[start:end]
        )


def test_detects_corruption_and_mismatched_frequency_table():
    _, freq_table, block = make_encoded_block(5000)
    # Simulate corruption. The last case recomputes the outer checksum so that it still passes.
    bit_flipped = block[:40] + bytes([block[40] ^ 1]) + block[41:]
    tampered = block[:24] + b"\0\0\0\0" + block[28:-4]
    for corrupt_block in (
        bit_flipped,
        block[:-9],
        b"",
        tampered + struct.pack("<I", zlib.crc32(tampered)),
    ):
        with pytest.raises(CorruptBlockError):
            decode_block(corrupt_block, freq_table)
    with pytest.raises(CorruptBlockError, match="another"):
        decode_block(block, make_encoded_block(6000)[1])


def test_documents_round_trip_in_order_across_blocks(
    spark, as_if_huge, tmp_path, ids_of, monkeypatch
):
    monkeypatch.setattr(token_files, "PORTION_BYTES", 6000)
    texts = {(n * 37) % 101 - 20: random_text(n, 5 * n) for n in range(101)}
    output_dir = str(tmp_path / "tokens")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(make_documents(spark, texts), output_dir, end_id=0)
    expected = expected_rows(texts, ids_of)
    shards = [
        row.shard
        for row in spark.read.parquet(f"{output_dir}/blocks")
        .orderBy("start")
        .select("shard")
        .collect()
    ]
    assert shards == sorted(shards) and 3 < len(set(shards)) < len(shards)
    assert collect_sorted_tuples(read_token_files(spark, output_dir)) == expected
    assert collect_sorted_tuples(read_token_files(spark, output_dir, 3, 40)) == [
        row for row in expected if 3 <= row[0] <= 40
    ]


def test_write_rejects_existing_directory_and_read_rejects_incomplete_output(
    spark, tmp_path
):
    with pytest.raises(FileExistsError):
        write_token_files(make_documents(spark, ["a"]), str(tmp_path), end_id=0)
    with pytest.raises(FileNotFoundError):
        read_token_files(spark, str(tmp_path))


def test_handles_edge_case_rows(spark, tmp_path, ids_of):
    for name, docs, texts in [
        ("odd", make_edge_case_documents(spark), EDGE_CASE_TEXTS),
        ("empty", make_documents(spark, []), {}),
    ]:
        write_token_files(docs, str(tmp_path / name), end_id=0)
        assert collect_sorted_tuples(
            read_token_files(spark, str(tmp_path / name))
        ) == expected_rows(texts, ids_of)
