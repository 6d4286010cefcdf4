"""Exact deduplication that avoids shuffle skew from heavily duplicated texts.

Misra-Gries summaries identify candidate heavy-hitter digests, which are then counted exactly.
Confirmed heavy hitters are broadcast with the id to keep, so their duplicates are resolved
map-side. All other digests are rare enough for a regular shuffle.

Summaries are merged as in Agarwal et al., "Mergeable Summaries" (2012).
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.llm.corpus import (
    select_texts,
    deduplicate_by_doc_id,
    wrap_rows_in_struct,
)
from matchframe.operators.grouping import aggregate
from matchframe.sources.tables import materialize

_SUMMARIES_PER_MERGE = 32
_COUNTERS_PER_TASK = 4


def exact_duplicate_groups(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256` for each document.

    Texts are compared after collapsing each run of ASCII whitespace to a single space, and the smallest
    id in each group is kept. Digests found in more than 1 / (`counters` + 1) of the documents are never
    shuffled to a single task. By default, that threshold is a quarter of the average rows per task.

    Null text is treated as empty, and texts are always hashed in full. Rows with a null id are dropped,
    and the rest are deduplicated by id. Other columns are ignored. Empty input returns no rows.
    """
    digests = _materialize_digests(docs)
    return _assign_duplicate_groups(digests, find_heavy_hitters(digests, counters))


def drop_exact_duplicates(docs: DataFrame, counters: int | None = None) -> DataFrame:
    """Return the rows that `exact_duplicate_groups` marks as kept, preserving all columns.

    Duplicates of heavy hitters are filtered map-side, so their texts are never shuffled.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = find_heavy_hitters(digests, counters)
    is_duplicate = F.expr(f"{_digest_expr('row.text')} = digest AND doc_id != keep_id")
    prefiltered = wrap_rows_in_struct(deduplicate_by_doc_id(docs)).join(
        F.broadcast(heavy_hitters), is_duplicate, "left_anti"
    )
    keep_ids = (
        _assign_duplicate_groups(digests, heavy_hitters).filter("kept").select("doc_id")
    )
    return prefiltered.join(keep_ids, "doc_id", "left_semi").select("row.*")


def find_heavy_hitters(digests: DataFrame, counters: int | None = None) -> DataFrame:
    """Return digests found in more than 1 / (`counters` + 1) of the rows, with exact `keep_id` and `group_size`.

    The result has at most `counters` rows, regardless of input size.
    """
    counters = counters or _COUNTERS_PER_TASK * settings.get_parallelism(
        digests.sparkSession
    )
    candidates = digests.join(
        F.broadcast(misra_gries_summary(digests, counters)), "digest", "left_semi"
    )
    group_stats = aggregate(
        candidates, ["digest"], {"keep_id": "min(doc_id)", "group_size": "count(*)"}
    )
    return materialize(
        group_stats.filter(f"group_size > {digests.count() // (counters + 1)}")
    )


def misra_gries_summary(digests: DataFrame, counters: int) -> DataFrame:
    """Return up to `counters` digests, each with a `weight` that undercounts by at most rows / (counters + 1)."""
    num_summaries = settings.get_parallelism(digests.sparkSession)
    # Assign whole partitions to summaries so duplicates combine map-side. The error bound holds for any partitioning.
    weights = digests.selectExpr(
        "spark_partition_id() AS summary", "digest", "1L AS weight"
    )
    while True:
        weights = _merge_summaries(
            weights.withColumn("summary", F.pmod("summary", F.lit(num_summaries))),
            counters,
        )
        if num_summaries == 1:
            return weights.drop("summary")
        num_summaries = math.ceil(num_summaries / _SUMMARIES_PER_MERGE)


def _merge_summaries(weights: DataFrame, counters: int) -> DataFrame:
    """Sum each summary's weights by digest, then decrement them until at most `counters` remain positive."""
    totals = aggregate(weights, ["summary", "digest"], {"weight": "sum(weight)"})
    window_spec = "PARTITION BY summary ORDER BY weight DESC ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    decrement = f"coalesce(nth_value(weight, {counters + 1}) OVER ({window_spec}), 0)"
    return totals.selectExpr(
        "summary", "digest", f"weight - {decrement} AS weight"
    ).filter("weight > 0")


def _assign_duplicate_groups(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    frequent = digests.join(F.broadcast(heavy_hitters), "digest")
    rare = digests.join(F.broadcast(heavy_hitters), "digest", "left_anti").selectExpr(
        "*",
        "min(doc_id) OVER (PARTITION BY digest) AS keep_id",
        "count(*) OVER (PARTITION BY digest) AS group_size",
    )
    return frequent.unionByName(rare).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "digest AS text_sha256",
    )


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(
        select_texts(docs).selectExpr("doc_id", f"{_digest_expr('text')} AS digest")
    )


def _digest_expr(text_col: str) -> str:
    # Skip single spaces: they are already normalized and account for most whitespace.
    return rf"sha2(regexp_replace(coalesce({text_col}, ''), r'\s(?:\s+|(?<! ))', ' '), 256)"
