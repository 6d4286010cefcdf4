"""Store a corpus as entropy-coded token ids, ordered by `doc_id`.

A token folder contains two tables and a commit marker, which is written last. `frequencies` holds the
corpus-wide frequency table used to encode every block. `blocks` has one row per run of consecutive
documents: its offset in the corpus, the document ids and lengths, and the tokens encoded with `rans`.
Its `shard` partitions follow document order. Parquet is only a container for the blocks, so that
Spark can commit them safely to any file system and read them in parallel.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchframe.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from matchframe.llm.corpus import limit_arrow_batch_size, select_texts
from matchframe.llm.rans import FrequencyTable, decode_block, encode_block
from matchframe.llm.tokens import PORTION_BYTES, SharedEncoder
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup
from matchframe.operators.running import running_totals
from matchframe.sources.folders import commit, exists, is_committed
from matchframe.sources.tables import scratch_tables, create_small_dataframe

_DOCUMENT_FIELDS = (
    "first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>"
)
_RAW_BLOCK_SCHEMA = f"{_DOCUMENT_FIELDS}, offset long, seen array<long>, counts array<long>, id_type string, ids binary"
_ENCODED_BLOCK_SCHEMA = f"{_DOCUMENT_FIELDS}, offset long, shard string, block binary"
_MAX_DOC_ID = 2**63 - 1


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None
) -> None:
    """Tokenize each document, append `end_id`, and write the token ids to a folder that must not exist yet.

    Null text is treated as empty and stored as just `end_id`. Documents are never split across blocks.
    Rows with a null `doc_id` are dropped and the rest are deduplicated by `doc_id`. Other columns are
    ignored, and empty input produces a folder with no blocks.
    """
    spark = docs.sparkSession
    if exists(spark, folder):
        raise FileExistsError(
            f"{folder} exists already; token files are written once, into a new folder"
        )
    sorted_docs = (
        limit_arrow_batch_size(select_texts(docs))
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
    )
    with scratch_tables(spark) as store:
        tokenized = sorted_docs.mapInArrow(
            partial(_tokenize, SharedEncoder(spark, tokenizer_file), end_id),
            _RAW_BLOCK_SCHEMA,
        )
        blocks = store(
            tokenized.selectExpr(
                "*", "format_string('%08d', spark_partition_id()) AS shard"
            )
        )
        frequencies = _build_frequency_table(blocks).to_bytes()
        encoded_blocks = blocks.drop("seen", "counts").mapInArrow(
            partial(_encode_batches, frequencies), _ENCODED_BLOCK_SCHEMA
        )
        blocks_with_offsets = join_lookup(
            encoded_blocks, _compute_shard_offsets(blocks), ["shard"], store=store
        ).selectExpr("* EXCEPT (shard_start, offset)", "shard_start + offset AS start")
        writer = blocks_with_offsets.sortWithinPartitions(
            "shard", "first_doc_id"
        ).write.partitionBy("shard")
        writer.option("parquet.page.size.row.check.min", 1).parquet(
            f"{folder}/blocks", compression="none"
        )
    create_small_dataframe(
        spark, [(frequencies,)], {"frequencies": "binary"}
    ).write.parquet(f"{folder}/frequencies")
    commit(spark, folder)


def read_token_files(
    spark: SparkSession,
    folder: str,
    first_doc_id: int = -_MAX_DOC_ID - 1,
    last_doc_id: int = _MAX_DOC_ID,
) -> DataFrame:
    """Return `doc_id`, corpus offset `start`, `n_tokens` and `ids` for each document in an inclusive id range.

    Token ids are little-endian unsigned 32-bit integers. Blocks outside the range are skipped, and
    decoding within a block starts at the nearest checkpoint. Corrupt data fails the read.
    """
    if not is_committed(spark, folder):
        raise FileNotFoundError(f"{folder} holds no complete token files")
    frequencies = bytes(spark.read.parquet(f"{folder}/frequencies").first().frequencies)
    blocks = spark.read.schema(f"{_DOCUMENT_FIELDS}, start long, block binary").parquet(
        f"{folder}/blocks"
    )
    blocks_in_range = blocks.filter(
        f"last_doc_id >= {first_doc_id} AND first_doc_id <= {last_doc_id}"
    )
    decode = partial(_decode_batches, frequencies, first_doc_id, last_doc_id)
    return blocks_in_range.mapInArrow(
        decode, "doc_id long, start long, n_tokens long, ids binary"
    )


def _build_frequency_table(blocks: DataFrame) -> FrequencyTable:
    """Sum the per-block token counts. Collects one row per distinct id, so at most the vocabulary size."""
    block_counts = blocks.selectExpr("inline(arrays_zip(seen, counts))")
    totals = aggregate(block_counts, ["seen"], {"total": "sum(counts)"}).toArrow()
    token_ids = totals["seen"].to_numpy()
    counts = np.zeros(token_ids.max(initial=0) + 1, np.int64)
    counts[token_ids] = totals["total"].to_numpy()
    return FrequencyTable.from_counts(counts)


def _compute_shard_offsets(blocks: DataFrame) -> DataFrame:
    """Return each shard's starting token offset. There are at most as many shards as shuffle partitions."""
    shard_sizes = aggregate(
        blocks,
        ["shard"],
        {"size": "sum(aggregate(lengths, 0L, (total, length) -> total + length))"},
    )
    return running_totals(
        shard_sizes, [], ["shard"], {"shard_start": "sum(size)"}, include_current=False
    ).drop("size")


def _tokenize(
    encoder: SharedEncoder, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    offset = 0
    for batch in split_batches(batches, ["text"], PORTION_BYTES):
        ids, doc_offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, doc_offsets[1:], end_id)
        doc_ids = batch["doc_id"].to_numpy()
        counts = np.bincount(ids)
        downcast_ids = ids.astype(np.min_scalar_type(len(counts)))
        yield pa.record_batch(
            {
                "first_doc_id": doc_ids[:1],
                "last_doc_id": doc_ids[-1:],
                "doc_ids": [doc_ids],
                "lengths": [np.diff(doc_offsets) + 1],
                "offset": [offset],
                "seen": [np.flatnonzero(counts)],
                "counts": [counts[counts > 0]],
                "id_type": [downcast_ids.dtype.str],
                "ids": [downcast_ids.tobytes()],
            }
        )
        offset += len(ids)


def _encode_batches(
    frequencies: bytes, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    frequency_table = FrequencyTable.from_bytes(frequencies)
    for row in split_batches(batches, [], most_rows=1):
        ids = np.frombuffer(row["ids"][0].as_buffer(), row["id_type"][0].as_py())
        yield row.drop_columns(["id_type", "ids"]).append_column(
            "block", [encode_block(ids, frequency_table)]
        )


def _decode_batches(
    frequencies: bytes,
    first_doc_id: int,
    last_doc_id: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    frequency_table = FrequencyTable.from_bytes(frequencies)
    for row in split_batches(batches, [], most_rows=1):
        doc_ids = row["doc_ids"].flatten().to_numpy()
        start = np.searchsorted(doc_ids, first_doc_id)
        end = np.searchsorted(doc_ids, last_doc_id, "right")
        if start < end:
            doc_offsets = lengths_to_offsets(row["lengths"].flatten().to_numpy())[
                start : end + 1
            ]
            ids = decode_block(
                row["block"][0].as_py(),
                frequency_table,
                int(doc_offsets[0]),
                int(doc_offsets[-1]),
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": row["start"][0].as_py() + doc_offsets[:-1],
                    "n_tokens": np.diff(doc_offsets),
                    "ids": to_binary_array(ids, doc_offsets - doc_offsets[0]).cast(
                        pa.binary()
                    ),
                }
            )
