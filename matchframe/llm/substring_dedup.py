"""Remove word sequences that duplicate earlier text, using one FM-index per shard.

Querying every shard with every document would be quadratic in corpus size, so shards are partitioned
by content. A window's *anchor* is its minimizer, the n-gram inside it with the lowest hash, and a *passage*
is a run of windows with the same anchor. Identical windows have identical anchors and so go to the same
shard. A passage with a unique anchor cannot be a duplicate and is not sent to any shard.

Each shard indexes its passages and queries that index with them; matches with earlier passages that are
at least a window long are duplicates. Hashes are only used for partitioning and never decide a match.

A skewed anchor with too many passages for one shard is salted across several. Each shard's first occurrences
of its windows go on to another round, now as passages of their own, until no anchor is split.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.llm.arrays import lengths_to_offsets, split_batches, concat_ranges
from matchframe.llm.corpus import select_texts, split_words
from matchframe.llm.fm_index import FMIndex
from matchframe.operators.columns import union_sources
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_salted
from matchframe.sources.tables import Store, materialize, scratch_tables

_ANCHOR_WORDS = 6
_ANCHORS_PER_SHARD = 4
_MAX_BATCH_WORDS = 1 << 17
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(2**32 - 1)


def remove_repeated_spans(
    docs: DataFrame, window: int = 20, shard_passages: int = 8192
) -> DataFrame:
    """Return each document's `doc_id`, deduplicated `text`, `n_words`, `n_removed` and removed `spans`.

    Words are runs of characters other than ASCII whitespace. A word and its trailing whitespace are
    removed if the word lies in `window` consecutive words that also start earlier: in a document with
    a smaller id, or at an earlier position in the same one. Spans are zero-based word offsets with exclusive ends.
    `shard_passages` sets the mean shard size and does not affect the result.

    Null text is treated as empty, and texts shorter than a window are unchanged. Long texts are searched in
    full, with their passages spread across shards. Rows with a null id are dropped, and the rest are
    deduplicated by id. Other columns are ignored, and empty input produces empty output.
    """
    if window < 1 or shard_passages < 4 * _ANCHORS_PER_SHARD:
        raise ValueError(
            f"window must be at least 1 and shard_passages at least {4 * _ANCHORS_PER_SHARD}"
        )
    texts = select_texts(docs)
    with scratch_tables(docs.sparkSession) as store:
        spans = materialize(
            _merged(_find_repeated_spans(texts, window, shard_passages, store))
        )
    # Only documents with spans to remove need whitespace-preserving tokenization.
    texts_with_spans = texts.join(spans, "doc_id", "left").selectExpr(
        "doc_id",
        "text",
        "coalesce(spans, array()) AS spans",
        r"IF(spans IS NULL, NULL, regexp_extract_all(text, r'\S++\s*+', 0)) AS words",
    )
    retained_positions_expr = """flatten(zip_with(array_prepend(spans.end, 0), array_append(spans.start, size(words)),
        (start, end) -> IF(start < end, sequence(start, end - 1), array())))"""
    deduplicated_text_expr = rf"concat_ws('', regexp_extract(text, r'^\s*', 0), transform({retained_positions_expr}, place -> words[place]))"
    return texts_with_spans.selectExpr(
        "doc_id",
        f"IF(words IS NULL, text, {deduplicated_text_expr}) AS text",
        f"bigint(size(coalesce(words, {split_words('text')}))) AS n_words",
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start) AS n_removed",
        "spans",
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, shard_passages: int, store: Store
) -> DataFrame:
    """Return the `doc_id`, `start` and `end` of each run of repeated windows. No window belongs to two runs."""
    hashed_docs = texts.selectExpr(
        "doc_id", f"transform({split_words('text')}, word -> hash(word)) AS words"
    )
    candidates = store(
        hashed_docs.mapInArrow(
            partial(_split_into_passages, window),
            "anchor long, doc_id long, start int, end int",
        )
    )
    bucket_size = shard_passages // _ANCHORS_PER_SHARD
    span_dfs = [candidates.select("doc_id", "start", "end").limit(0)]
    while True:
        shared_anchors = store(candidates.groupBy("anchor").count().filter("count > 1"))
        total_passages, max_anchor_count = shared_anchors.selectExpr(
            "sum(count)", "max(count)"
        ).first()
        if not total_passages:
            return union_sources(span_dfs)
        salt_expr = f"pmod(xxhash64(doc_id, start, {len(span_dfs)}), ceil(count / {bucket_size}))"
        sharded = join_salted(
            candidates, shared_anchors, ["anchor"], counts=shared_anchors
        ).selectExpr(
            "* EXCEPT (anchor, count)",
            f"pmod(xxhash64(anchor, {salt_expr}), {math.ceil(total_passages / shard_passages)}) AS shard",
            f"count > {bucket_size} AS is_split",
        )
        passages = (
            sharded
            if "text" in sharded.columns
            else _join_passage_text(sharded, texts, store)
        )
        search_results = store(
            passages.groupBy("shard").applyInArrow(
                lambda shard: _search_shard(shard, window),
                "doc_id long, start int, end int, text string",
            )
        )
        span_dfs.append(search_results.filter("text IS NULL").drop("text"))
        if max_anchor_count <= bucket_size:
            return union_sources(span_dfs)
        candidates = search_results.filter("text IS NOT NULL").withColumn(
            "anchor", F.xxhash64("text")
        )


def _split_into_passages(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split documents, given as word hashes, into runs of windows that share an anchor."""
    for batch in split_batches(batches, ["words"], _MAX_BATCH_WORDS):
        doc_offsets = lengths_to_offsets(
            pc.list_value_length(batch["words"]).to_numpy()
        )
        window_starts = concat_ranges(
            doc_offsets[:-1], np.maximum(np.diff(doc_offsets) - window + 1, 0)
        )
        if len(window_starts):
            ngram_hashes, anchor_positions = _find_anchors(
                batch["words"].flatten().to_numpy(), window
            )
            first_windows = np.flatnonzero(
                np.diff(anchor_positions[window_starts], prepend=-1)
            )
            doc_indices = (
                np.searchsorted(doc_offsets, window_starts[first_windows], "right") - 1
            )
            starts = window_starts[first_windows] - doc_offsets[doc_indices]
            yield pa.record_batch(
                {
                    "anchor": ngram_hashes[
                        anchor_positions[window_starts[first_windows]]
                    ].view(np.int64),
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": starts.astype(np.int32),
                    "end": (
                        starts
                        + np.diff(first_windows, append=len(window_starts))
                        + window
                        - 1
                    ).astype(np.int32),
                }
            )


def _find_anchors(
    word_hashes: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram hash at each position, and the position of each window's leftmost minimum hash."""
    word_hashes = word_hashes.astype(np.uint64)
    ngram_size = min(_ANCHOR_WORDS, window)
    ngram_hashes = np.zeros(len(word_hashes) - ngram_size + 1, np.uint64)
    for offset in range(ngram_size):
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
        ngram_hashes *= _HASH_MULTIPLIER
    sort_keys = (ngram_hashes & ~_LOW_32_BITS_MASK) | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    min_keys = sort_keys[: len(word_hashes) - window + 1].copy()
    for offset in range(1, window - ngram_size + 1):
        np.minimum(min_keys, sort_keys[offset : offset + len(min_keys)], out=min_keys)
    return ngram_hashes, (min_keys & _LOW_32_BITS_MASK).astype(np.int64)


def _join_passage_text(
    passages: DataFrame, texts: DataFrame, store: Store
) -> DataFrame:
    passages_by_doc = store(
        aggregate(
            passages,
            ["doc_id"],
            {"places": "collect_list(struct(shard, is_split, start, end))"},
        )
    )
    return (
        texts.join(passages_by_doc, "doc_id")
        .selectExpr("doc_id", "places", f"{split_words('text')} AS words")
        .selectExpr("doc_id", "words", "inline(places)")
        .selectExpr(
            "* EXCEPT (words, end)",
            "concat_ws(' ', slice(words, start + 1, end - start)) AS text",
        )
    )


def _search_shard(shard: pa.Table, window: int) -> pa.Table:
    """Return a shard's repeated spans (with null text) and its first occurrences of split anchors' windows (with text)."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    # Identical passages are indexed once, with ids assigned in order of first occurrence.
    encoded = shard["text"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    passages = pc.split_pattern(encoded.dictionary, " ")
    words = passages.flatten()
    lengths = pc.list_value_length(passages).to_numpy().astype(np.int64)
    passage_offsets = lengths_to_offsets(lengths)[passage_ids]
    window_counts = lengths[passage_ids] - window + 1
    row_indices = np.repeat(np.arange(len(passage_ids)), window_counts)
    starts = concat_ranges(passage_offsets, window_counts)
    is_repeated = _flag_repeated_windows(words, lengths, passage_ids, window)

    def build_spans(
        first_windows: np.ndarray, last_windows: np.ndarray, texts: pa.Array
    ) -> pa.Table:
        shift = (shard["start"].to_numpy() - passage_offsets)[
            row_indices[first_windows]
        ]
        return pa.table(
            {
                "doc_id": shard["doc_id"].take(row_indices[first_windows]),
                "start": (starts[first_windows] + shift).astype(np.int32),
                "end": (starts[last_windows] + shift + window).astype(np.int32),
                "text": texts,
            }
        )

    merges_with_next = (
        is_repeated[:-1] & is_repeated[1:] & (row_indices[:-1] == row_indices[1:])
    )
    first_windows = np.flatnonzero(is_repeated & ~np.append(False, merges_with_next))
    last_windows = np.flatnonzero(is_repeated & ~np.append(merges_with_next, False))
    unresolved = np.flatnonzero(
        ~is_repeated & shard["is_split"].to_numpy()[row_indices]
    )
    sizes = np.full(len(unresolved), window)
    unresolved_words = pa.LargeListArray.from_arrays(
        lengths_to_offsets(sizes), words.take(concat_ranges(starts[unresolved], sizes))
    )
    return pa.concat_tables(
        [
            build_spans(
                first_windows, last_windows, pa.nulls(len(first_windows), words.type)
            ),
            build_spans(
                unresolved,
                unresolved,
                pc.binary_join(unresolved_words, pa.scalar(" ", words.type)),
            ),
        ]
    ).combine_chunks()


def _flag_repeated_windows(
    words: pa.Array, lengths: np.ndarray, passage_ids: np.ndarray, window: int
) -> np.ndarray:
    """Flag each window in the `passage_ids` sequence that also occurs in an earlier passage of the sequence."""
    encoded = words.dictionary_encode()
    symbols = encoded.indices.to_numpy()
    index = FMIndex(symbols, lengths, len(encoded.dictionary))

    # A passage may match those with lower ids, and itself after its first occurrence. Identical queries run once.
    is_duplicate = passage_ids <= np.append(-1, np.maximum.accumulate(passage_ids)[:-1])
    queries, row_to_query = np.unique(
        2 * passage_ids + is_duplicate, return_inverse=True
    )
    sizes = lengths[queries // 2]
    ends = np.cumsum(lengths)[queries // 2]
    id_limits = (queries + 1) // 2
    window_counts = sizes - window + 1
    window_to_query = np.repeat(np.arange(len(queries)), window_counts)
    starts = concat_ranges(ends - sizes, window_counts)

    # One search from a passage's end resolves all windows inside its match; the rest are searched individually.
    is_repeated = (
        starts
        >= (ends - index.matching_statistics(symbols, ends, sizes, id_limits))[
            window_to_query
        ]
    )
    remaining = np.flatnonzero(~is_repeated)
    max_lengths = np.full(len(remaining), window)
    is_repeated[remaining] = (
        index.matching_statistics(
            symbols,
            starts[remaining] + window,
            max_lengths,
            id_limits[window_to_query[remaining]],
        )
        == window
    )
    return is_repeated[
        concat_ranges(
            lengths_to_offsets(window_counts)[row_to_query], window_counts[row_to_query]
        )
    ]


def _merged(repeated_spans: DataFrame) -> DataFrame:
    """Return each document's sorted `spans`, merging those that are adjacent or overlap."""
    first_runs_expr = (
        "filter(runs, (run, i) -> i = 0 OR run.start > get(runs, i - 1).end)"
    )
    last_runs_expr = "filter(runs, (run, i) -> i = size(runs) - 1 OR run.end < get(runs, i + 1).start)"
    return aggregate(
        repeated_spans,
        ["doc_id"],
        {"runs": "sort_array(collect_list(struct(start, end)))"},
    ).selectExpr(
        "doc_id",
        f"zip_with({first_runs_expr}, {last_runs_expr}, (a, b) -> struct(a.start AS start, b.end AS end)) AS spans",
    )
