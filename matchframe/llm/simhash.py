"""Group near-duplicates with a meet-in-the-middle Hamming search over SimHash fingerprints.

Two fingerprints are within a given radius if and only if some bit-flip variant lies within half that
radius of both. Each distinct fingerprint therefore emits its variants, the variants are shuffled, and
colliding pairs are deduplicated and verified.

An odd radius splits into a smaller and a larger half. When an odd number of bits differ, most of them
are set in one of the two fingerprints, so the outermost variants only need to clear bits. At radius
3 this leaves about 560 of 2,081 variants without losing any edges.

Every fingerprint that emits a variant is linked to those within the smaller half-radius of it. One of
the latter is chosen as the variant's hub, which gives the same connected components as linking all pairs.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from matchframe.llm.arrays import split_batches
from matchframe.llm.components import connected_components
from matchframe.llm.corpus import (
    limit_arrow_batch_size,
    filter_documents_by_id,
    select_texts,
)
from matchframe.operators.columns import union_sources
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_salted
from matchframe.sources.tables import Store, materialize, scratch_tables

_FINGERPRINT_BITS = 64
_SEED = 42
_BYTE_TO_BITS = np.arange(256) >> np.arange(8)[:, None] & 1
_MAX_BATCH_BYTES = 1 << 17
_MAX_BATCH_ROWS = 64
_VARIANTS_PER_TASK = 1_000_000
# Variants are partitioned by their lowest bits and shuffled in waves to limit peak disk usage.
_WAVE_BITS = 2


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's `doc_id`, `fingerprint` (a bigint) and `component_id`.

    Documents are linked if their fingerprints differ in at most `radius` bits. `component_id` is
    the smallest id in the document's connected component, including its own.

    Null texts and texts without words have fingerprint 0 and are linked like any other. Long texts are
    never truncated. Rows with a null id are dropped, and the rest are deduplicated by id. Other columns
    are ignored, and empty input produces empty output.
    """
    with scratch_tables(docs.sparkSession) as store:
        fingerprints = store(compute_fingerprints(docs, shingle_words))
        distinct_fingerprints = store(
            aggregate(
                fingerprints,
                ["fingerprint"],
                {"first_id": "min(doc_id)", "count": "count(*)"},
            )
        )
        roots = connected_components(
            build_fingerprint_edges(distinct_fingerprints, radius, store), store
        )
        # Force sort-merge joins: these tables grow with the corpus, and a broadcast is many times Spark's file-size estimate.
        linked = store(
            distinct_fingerprints.join(
                roots.withColumnRenamed("node", "fingerprint").hint("merge"),
                "fingerprint",
            )
        )
        component_stats = store(
            aggregate(
                linked, ["root"], {"smallest_id": "min(first_id)", "count": "count(*)"}
            )
        )
        members = linked.select("fingerprint", "root")
        labelled_members = join_salted(
            members,
            component_stats.drop("count").hint("merge"),
            ["root"],
            counts=component_stats,
        )
        groups = distinct_fingerprints.join(
            labelled_members.hint("merge"), "fingerprint", "left"
        ).selectExpr("fingerprint", "coalesce(smallest_id, first_id) AS component_id")
        return materialize(
            join_salted(
                fingerprints,
                store(groups).hint("merge"),
                ["fingerprint"],
                counts=distinct_fingerprints,
            )
        )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Keep the document with the smallest id in each of the `near_duplicate_groups`, preserving all columns."""
    return filter_documents_by_id(
        docs,
        near_duplicate_groups(docs, shingle_words, radius).filter(
            "doc_id = component_id"
        ),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each document's `doc_id` and `fingerprint`, the bits set in more than half of its shingle hashes.

    A shingle is `shingle_words` consecutive words, ASCII-lowercased and joined by spaces, or all
    words of a shorter text. Shingles are hashed with XXH64 (seed 42), and every occurrence counts.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be at least 1")
    texts = limit_arrow_batch_size(select_texts(docs))
    return texts.mapInArrow(
        partial(_fingerprint_batches, shingle_words), "doc_id long, fingerprint long"
    )


def _fingerprint_batches(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["text"], _MAX_BATCH_BYTES, _MAX_BATCH_ROWS):
        hashes = [
            _hash_shingles(text, shingle_words)
            for text in batch["text"].cast(pa.large_binary()).to_pylist()
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "fingerprint": _majority_bits(hashes)}
        )


def _hash_shingles(text: bytes, shingle_words: int) -> np.ndarray:
    # On bytes, lower() and split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    shingles = zip(
        *(words[offset:] for offset in range(min(shingle_words, len(words))))
    )
    return np.fromiter(
        map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(_SEED)), "<u8"
    )


def _majority_bits(hashes: list[np.ndarray]) -> np.ndarray:
    """Compute the bitwise majority of each document's hashes, deriving bit counts from per-byte histograms."""
    shingle_counts = np.array([len(doc_hashes) for doc_hashes in hashes])
    hash_bytes = np.concatenate(hashes).view(np.uint8).reshape(-1, 8)
    bin_indices = (
        np.repeat(
            256 * np.arange(8 * len(hashes)).reshape(-1, 8), shingle_counts, axis=0
        )
        + hash_bytes
    )
    byte_counts = np.bincount(
        bin_indices.ravel(), minlength=256 * 8 * len(hashes)
    ).reshape(-1, 256)
    bit_counts = np.einsum("rv,bv->rb", byte_counts, _BYTE_TO_BITS).reshape(
        -1, _FINGERPRINT_BITS
    )
    return (
        np.packbits(2 * bit_counts > shingle_counts[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )


def build_fingerprint_edges(
    distinct_fingerprints: DataFrame, radius: int, store: Store
) -> DataFrame:
    """Build (`node`, `other`) edges that connect, possibly transitively, all fingerprints within `radius` of each other.

    `distinct_fingerprints` is a materialized table with one row per `fingerprint`.
    """
    if radius < 0:
        raise ValueError("radius must be at least 0")
    half_radius, is_odd = divmod(radius, 2)
    variants_per_row = sum(
        math.comb(_FINGERPRINT_BITS, flips) for flips in range(half_radius + 1)
    ) + is_odd * math.comb(_FINGERPRINT_BITS // 2, half_radius + 1)
    num_partitions = math.ceil(
        variants_per_row
        * distinct_fingerprints.count()
        / 2**_WAVE_BITS
        / _VARIANTS_PER_TASK
    )
    fingerprints = distinct_fingerprints.select("fingerprint").repartition(
        max(num_partitions, 1)
    )
    collisions = []
    for wave in range(2**_WAVE_BITS):
        inner_variants = union_sources(
            _generate_bit_flip_variants(fingerprints, flips, "true", wave)
            for flips in range(half_radius + 1)
        )
        variants = (
            inner_variants.union(
                _generate_bit_flip_variants(
                    fingerprints, half_radius + 1, "bit_get(fingerprint, bit) = 1", wave
                )
            )
            if is_odd
            else inner_variants
        )
        hubs = aggregate(inner_variants, ["variant"], {"hub": "min(fingerprint)"})
        # Force a sort-merge join: Spark estimates the variants at the size of their fingerprints and would broadcast them.
        matches = variants.join(hubs.hint("merge"), "variant").filter(
            "fingerprint != hub"
        )
        pairs = matches.selectExpr(
            "least(fingerprint, hub) AS node", "greatest(fingerprint, hub) AS other"
        )
        collisions.append(store(pairs.distinct()))
    return (
        union_sources(collisions)
        .distinct()
        .filter(f"bit_count(node ^ other) <= {radius}")
    )


def _generate_bit_flip_variants(
    fingerprints: DataFrame, flips: int, flip_condition: str, wave: int
) -> DataFrame:
    """Pair each `fingerprint` with every `variant` in `wave` that differs from it in exactly `flips` allowed bits."""

    def build_wave_filter(num_bits: str | int) -> str:
        return f"(variant ^ {wave}) & (shiftleft(1, {num_bits}) - 1) = 0"

    variants = fingerprints.selectExpr(
        "fingerprint", "fingerprint AS variant", "-1 AS last_bit"
    )
    for _ in range(flips):
        # Bits are flipped in ascending order, so those up to the last flip are final and can be filtered on early.
        variants = (
            variants.selectExpr(
                "*", f"explode(sequence(0, {_FINGERPRINT_BITS - 1})) AS bit"
            )
            .filter(f"bit > last_bit AND {flip_condition}")
            .selectExpr(
                "fingerprint",
                "variant ^ shiftleft(1L, bit) AS variant",
                "bit AS last_bit",
            )
            .filter(build_wave_filter(f"least(last_bit + 1, {_WAVE_BITS})"))
        )
    return variants.filter(build_wave_filter(_WAVE_BITS)).drop("last_bit")
