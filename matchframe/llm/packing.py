"""Pack examples into training sequences under limits on tokens, segments and loss tokens.

Uses vector bin packing with the dot-product heuristic of Panigrahy et al., "Heuristics for Vector
Bin Packing" (2011): each sequence is filled greedily with the document chunk whose demand vector
best matches its remaining capacity. Chunks are hash-partitioned into pools of a fixed target size,
and each pool is packed independently using only the chunk sizes.
"""

import math
from collections.abc import Iterator
from dataclasses import astuple, dataclass
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.functions.sql import quoted
from matchframe.llm.arrays import to_binary_array, lengths_to_offsets, split_batches
from matchframe.llm.corpus import limit_arrow_batch_size, deduplicate_by_doc_id
from matchframe.llm.tokens import PORTION_BYTES, SharedEncoder
from matchframe.operators.grouping import aggregate
from matchframe.sources.tables import materialize

_PIECE_SCHEMA = "doc_id long, start long, length long, loss_tokens long, doc_tokens long, ids binary"
_SEQUENCE_SCHEMA = "sequence_id long, input_ids array<int>, segment_ids array<int>, loss_mask array<boolean>"
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class Limits:
    """Maximum number of tokens, segments and loss tokens per sequence."""

    tokens: int = 2048
    segments: int = 64
    loss_tokens: int = 2048

    def __post_init__(self):
        if min(self.tokens, self.segments, self.loss_tokens) < 1:
            raise ValueError("every limit must be at least 1")


def pack_documents(
    docs: DataFrame,
    end_id: int,
    limits: Limits = Limits(),
    prompt_column: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack documents into sequences padded with `end_id`.

    See `split_documents`, `assign_to_sequences` and `assemble_sequences` for the individual steps.
    """
    chunks = split_documents(docs, end_id, limits, prompt_column, tokenizer_file)
    return assemble_sequences(
        assign_to_sequences(chunks, limits), limits.tokens, end_id
    )


def split_documents(
    docs: DataFrame,
    end_id: int,
    limits: Limits = Limits(),
    prompt_column: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Tokenize documents into chunks, splitting only those that exceed the sequence limits.

    Each document is encoded as its prompt (if `prompt_column` is set), its `text`, then `end_id`.
    All tokens except the prompt contribute to the loss. Each chunk has `doc_id`, its `start` offset
    in the document, its `length`, the number of trailing `loss_tokens`, `doc_tokens`, and its token
    `ids` as little-endian unsigned 32-bit integers.

    Null text and prompts are treated as empty, so every document yields at least one chunk. Rows
    with a null id are dropped and the rest are deduplicated by id. Other columns are ignored, and
    empty input produces empty output.
    """
    prompt_expr = f"coalesce({quoted(prompt_column)}, '')" if prompt_column else "''"
    examples = deduplicate_by_doc_id(docs).selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{prompt_expr} AS prompt",
        "coalesce(string(text), '') AS text",
    )
    encoder = SharedEncoder(docs.sparkSession, tokenizer_file)
    return limit_arrow_batch_size(examples).mapInArrow(
        partial(_tokenize_and_split, encoder, end_id, limits), _PIECE_SCHEMA
    )


def split_masked_examples(
    examples: DataFrame,
    end_id: int,
    limits: Limits = Limits(),
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Like `split_documents`, for texts where only `loss_spans` contribute to the loss, such as rendered chats.

    Spans must be sorted and non-overlapping, given as code point offsets with exclusive ends; null
    means no spans. Text is tokenized separately between span boundaries, so no token is partially
    masked. `end_id` is excluded from the loss. Chunks also get a `loss_mask` with one byte per token.
    """
    deduplicated = deduplicate_by_doc_id(examples).selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text", "loss_spans"
    )
    split_fn = partial(
        _tokenize_and_split_masked,
        SharedEncoder(examples.sparkSession, tokenizer_file),
        end_id,
        limits,
    )
    return limit_arrow_batch_size(deduplicated).mapInArrow(
        split_fn, f"{_PIECE_SCHEMA}, loss_mask binary"
    )


def assign_to_sequences(
    chunks: DataFrame, limits: Limits = Limits(), pool_pieces: int = 4096
) -> DataFrame:
    """Assign each chunk a `sequence_id` and an `offset` in that sequence, preserving other columns.

    Chunks are laid out contiguously from offset 0. Ties are broken by `doc_id` and `start`, so the
    result is deterministic across clusters. Sequence ids are unique but not consecutive.
    """
    materialized = materialize(chunks.drop("sequence_id", "offset"))
    num_pools = max(1, math.ceil(materialized.count() / pool_pieces))
    sizes = materialized.selectExpr(
        f"pmod(xxhash64(doc_id, start), {num_pools}) AS pool",
        "doc_id",
        "start",
        "length",
        "loss_tokens",
    )
    assignments = sizes.groupBy("pool").applyInArrow(
        lambda pool: _pack_pool(pool, limits),
        "doc_id long, start long, sequence_id long, offset long",
    )
    return materialized.join(assignments, ["doc_id", "start"])


def assemble_sequences(
    assigned_chunks: DataFrame, length: int, pad_id: int
) -> DataFrame:
    """Build `input_ids`, `segment_ids` (1-based; 0 for padding) and `loss_mask` per `sequence_id`, padded to `length`."""
    mask_expr = (
        "loss_mask"
        if "loss_mask" in assigned_chunks.columns
        else "binary(NULL) AS loss_mask"
    )
    segment_aggs = {
        "segments": f"sort_array(collect_list(struct(offset, loss_tokens, ids, {mask_expr})))"
    }
    return aggregate(assigned_chunks, ["sequence_id"], segment_aggs).mapInArrow(
        partial(_assemble_batches, length, pad_id), _SEQUENCE_SCHEMA
    )


def pack_bins(demands: np.ndarray, capacity: np.ndarray) -> list[list[int]]:
    """Return each bin's item indices in packing order. `demands` has a row per resource and a column per item."""
    if (demands > capacity[:, None]).any():
        raise ValueError(
            "a piece exceeds the limits; cut and place pieces under the same ones"
        )
    normalized = demands / capacity[:, None]
    # Weight each resource by its average demand.
    weighted = normalized * (normalized.mean(axis=1) / capacity)[:, None]
    unassigned = np.ones(demands.shape[1], bool)
    bins = []
    while unassigned.any():
        free_capacity = capacity.copy()
        candidates = np.flatnonzero(unassigned)
        bin_items = []
        while len(candidates):
            best = candidates[
                (weighted.take(candidates, axis=1) * free_capacity[:, None])
                .sum(axis=0)
                .argmax()
            ]
            bin_items.append(best)
            free_capacity -= demands[:, best]
            candidates = candidates[
                (demands.take(candidates, axis=1) <= free_capacity[:, None]).all(axis=0)
                & (candidates != best)
            ]
        unassigned[bin_items] = False
        bins.append(bin_items)
    return bins


def _pack_pool(pool: pa.Table, limits: Limits) -> pa.Table:
    pool = pool.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    lengths = pool["length"].to_numpy()
    demands = np.stack([lengths, np.ones_like(lengths), pool["loss_tokens"].to_numpy()])
    bins = pack_bins(demands, np.array(astuple(limits)))
    order = np.concatenate(bins)
    bin_sizes = np.array([len(bin_items) for bin_items in bins])
    token_offsets = lengths_to_offsets(lengths[order])
    return pa.table(
        {
            "doc_id": pool["doc_id"].take(order),
            "start": pool["start"].take(order),
            "sequence_id": (pool["pool"][0].as_py() << 32)
            + np.repeat(np.arange(len(bins)), bin_sizes),
            "offset": token_offsets[:-1]
            - np.repeat(token_offsets[lengths_to_offsets(bin_sizes)[:-1]], bin_sizes),
        }
    )


def _tokenize_and_split(
    encoder: SharedEncoder,
    end_id: int,
    limits: Limits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["prompt", "text"], PORTION_BYTES):
        interleaved_order = np.arange(2 * batch.num_rows).reshape(2, -1).T.ravel()
        ids, offsets = encoder.encode(
            pa.concat_arrays([batch["prompt"], batch["text"]]).take(interleaved_order)
        )
        prompt_lengths, doc_lengths = np.diff(offsets)[::2], np.diff(offsets[::2]) + 1
        doc_indices, starts, lengths, loss_counts = np.array(
            [
                (doc_index, *span)
                for doc_index, (prompt_length, doc_length) in enumerate(
                    zip(prompt_lengths.tolist(), doc_lengths.tolist())
                )
                for span in _compute_piece_spans(prompt_length, doc_length, limits)
            ]
        ).T
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "loss_tokens": loss_counts,
                "doc_tokens": doc_lengths[doc_indices],
                "ids": to_binary_array(
                    np.insert(ids, offsets[2::2], end_id).astype("<u4"),
                    lengths_to_offsets(lengths),
                ).cast(pa.binary()),
            }
        )


def _compute_piece_spans(
    prompt_length: int, doc_length: int, limits: Limits
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, length and loss token count of each chunk, making each as long as the limits allow."""
    start = 0
    while start < doc_length:
        loss_start = max(start, prompt_length)
        end = min(doc_length, start + limits.tokens, loss_start + limits.loss_tokens)
        yield start, end - start, max(end - loss_start, 0)
        start = end


def _tokenize_and_split_masked(
    encoder: SharedEncoder,
    end_id: int,
    limits: Limits,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["text"], PORTION_BYTES):
        examples = batch.to_pylist()
        substrings = [
            _split_at_spans(example["text"], example["loss_spans"] or [])
            for example in examples
        ]
        all_ids, offsets = encoder.encode(
            pa.array(chain.from_iterable(substrings), pa.large_string())
        )
        chunks = []
        for example, (start, end) in zip(
            examples, pairwise(lengths_to_offsets(list(map(len, substrings))))
        ):
            ids = np.append(all_ids[offsets[start] : offsets[end]], end_id).astype(
                "<u4"
            )
            mask = np.append(
                np.repeat(
                    np.arange(end - start) % 2 == 1, np.diff(offsets[start : end + 1])
                ),
                False,
            )
            chunks += [
                {"doc_id": example["doc_id"], **chunk}
                for chunk in _split_masked_ids(ids, mask, limits)
            ]
        yield pa.RecordBatch.from_pylist(chunks)


def _split_at_spans(text: str, spans: list[dict[str, int]]) -> list[str]:
    """Split the text at span boundaries. The odd-indexed substrings are the loss spans."""
    boundaries = [
        0,
        *(span[key] for span in spans for key in ("start", "end")),
        len(text),
    ]
    return [text[start:end] for start, end in pairwise(boundaries)]


def _split_masked_ids(
    ids: np.ndarray, mask: np.ndarray, limits: Limits
) -> Iterator[dict]:
    start, mask_cumsum = 0, lengths_to_offsets(mask)
    while start < len(ids):
        end = min(
            start + limits.tokens,
            np.searchsorted(
                mask_cumsum, mask_cumsum[start] + limits.loss_tokens, "right"
            )
            - 1,
        )
        span = {
            "start": start,
            "length": end - start,
            "loss_tokens": mask_cumsum[end] - mask_cumsum[start],
        }
        yield span | {
            "doc_tokens": len(ids),
            "ids": ids[start:end].tobytes(),
            "loss_mask": mask[start:end].tobytes(),
        }
        start = end


def _assemble_batches(
    length: int, pad_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, [], most_rows=_SEQUENCES_PER_BATCH):
        ids = np.full((batch.num_rows, length), pad_id, np.int32)
        segment_ids = np.zeros_like(ids)
        loss_mask = np.zeros(ids.shape, bool)
        for row, segments in enumerate(batch["segments"].to_pylist()):
            for segment_id, segment in enumerate(segments, start=1):
                chunk = np.frombuffer(segment["ids"], "<u4")
                start = segment["offset"]
                end = segment["offset"] + len(chunk)
                ids[row, start:end], segment_ids[row, start:end] = chunk, segment_id
                chunk_mask = np.frombuffer(
                    segment["loss_mask"] or b"\1" * segment["loss_tokens"], bool
                )
                loss_mask[row, end - len(chunk_mask) : end] = chunk_mask
        offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * length
        columns = {"input_ids": ids, "segment_ids": segment_ids, "loss_mask": loss_mask}
        list_arrays = {
            name: pa.ListArray.from_arrays(offsets, values.ravel())
            for name, values in columns.items()
        }
        yield pa.record_batch({"sequence_id": batch["sequence_id"], **list_arrays})
