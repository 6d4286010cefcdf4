"""Measure how term distributions differ between a language's sources, and find each source's distinctive terms.

A *group* is a (language, source) pair. A term's smoothed frequency in a group depends only on its count
there, called its *level*. The distance between two groups therefore follows from their contingency table,
which counts the terms at each pair of levels. With one indicator column per group and level, the
product of the indicator matrix with its transpose holds the contingency tables of all groups at once.

That product is computed in blocks. Terms are hash-partitioned into shards and sources into panels. Each
task multiplies one shard of two panels, so its size depends on neither the corpus nor any one source.

Texts are read only to count terms, and counts are additive. A growing corpus can therefore be audited
incrementally from its stored counts and those of its new documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from matchframe.llm.corpus import limit_arrow_batch_size, deduplicate_by_doc_id
from matchframe.operators.columns import require_columns, union_sources
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup
from matchframe.sources.tables import Store, materialize, scratch_tables

# Fixed-point scale for storing relative frequencies (the `share` column) as integers.
SCALE = 10**9

_GROUP_KEYS = ["lang", "source"]
# Lowercase ASCII letters and keep non-ASCII bytes; all other bytes are term separators.
_TERM_TRANSLATION_TABLE = bytes(
    code if code > 127 or chr(code).isalpha() else 32 for code in range(256)
).lower()
_COUNTS_SCHEMA = pa.schema(
    {
        "lang": pa.binary(),
        "source": pa.binary(),
        "term": pa.binary(),
        "count": pa.int64(),
        "documents": pa.int64(),
    }
)
# Sentinel term that cannot occur in text. Every group gets a row for it, so groups without terms are retained.
_NO_TERM = b""
_COUNTERS_PER_TASK = 500_000
_TERMS_PER_PRODUCT = 64


def source_divergence(
    docs: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    terms_per_shard: int = 4096,
    sources_per_panel: int = 24,
) -> DataFrame:
    """Compute divergence rows of `lang`, `source`, `part`, `item`, `value` and `rank`, using exact integer arithmetic.

    Terms are ASCII-lowercased runs of ASCII letters and non-ASCII characters. A language's vocabulary is
    the V terms that occur in at least `min_documents` of its documents. In a group or language where vocabulary
    terms occur N times, a term's frequency is 1 + floor(`SCALE` * (count + smoothing) / (N + smoothing * V)).

    Rows with part 'pair' have every other source of the language as `item`, and the L1 distance between the
    two sources' frequencies over the vocabulary as `value`. Rows with part 'term' list the `top_terms` terms
    whose frequency in the group most exceeds the language's, with that excess as `value`. Ranks start at 1,
    ordered by descending value with ties broken by item. `terms_per_shard` and `sources_per_panel` only
    affect task size.

    A null text, language or source is treated as an empty string, and a group without terms still gets pair rows.
    Texts are never truncated. Rows with a null id are dropped, and the rest are deduplicated
    by id. Other columns are ignored, and empty input produces empty output.
    """
    counts = term_counts(deduplicate_by_doc_id(docs))
    return compute_divergence_from_counts(
        counts, min_documents, smoothing, top_terms, terms_per_shard, sources_per_panel
    )


def compute_divergence_from_counts(
    partial_counts: DataFrame,
    min_documents: int = 30,
    smoothing: int = 5,
    top_terms: int = 50,
    terms_per_shard: int = 4096,
    sources_per_panel: int = 24,
) -> DataFrame:
    """Compute a corpus's `source_divergence` from the unioned `term_counts` of any partitioning of its documents."""
    if min(smoothing, terms_per_shard, sources_per_panel) < 1:
        raise ValueError("smoothing, shard_terms and panel_sources must be at least 1")

    def build_frequency_expr(count: str, total: str) -> str:
        divisor = f"greatest({total} + {smoothing} * terms, 1)"
        return (
            f"1 + (CAST({count} + {smoothing} AS decimal(20)) * {SCALE}) DIV {divisor}"
        )

    with scratch_tables(partial_counts.sparkSession) as store:
        sum_exprs = {"count": "sum(count)", "documents": "sum(documents)"}
        counts = store(aggregate(partial_counts, [*_GROUP_KEYS, "term"], sum_exprs))
        lang_counts = aggregate(
            counts,
            ["lang", "term"],
            {"lang_count": "sum(count)", "documents": "sum(documents)"},
        )
        vocabulary = store(
            lang_counts.filter(f"term != '' AND documents >= {min_documents}").drop(
                "documents"
            )
        )
        vocab_counts = store(
            join_lookup(
                counts.drop("documents"), vocabulary, ["lang", "term"], store=store
            )
        )
        groups = store(_compute_group_totals(counts, vocab_counts, vocabulary, store))
        levels = join_lookup(vocab_counts, groups, _GROUP_KEYS, store=store).selectExpr(
            "*", f"{build_frequency_expr('count', 'total')} AS share"
        )
        zero_levels = groups.selectExpr(
            "*", "0L AS count", f"{build_frequency_expr('0', 'total')} AS share"
        )

        distances = _compute_pairwise_distances(
            levels, zero_levels, terms_per_shard, sources_per_panel
        )
        excess = levels.selectExpr(
            *_GROUP_KEYS,
            "term AS item",
            f"share - ({build_frequency_expr('lang_count', 'lang_total')}) AS value",
        )
        ranked_terms = _rank_within_group(excess.filter("value > 0"), "term").filter(
            f"rank <= {top_terms}"
        )
        return materialize(_rank_within_group(distances, "pair").union(ranked_terms))


def term_counts(docs: DataFrame) -> DataFrame:
    """Return `lang`, `source`, `term`, `count` and `documents` (document frequency) for a batch or streaming input.

    There is no shuffle, so a term can have several rows of partial counts. Every row with a non-null id is
    counted as a document, without deduplication. The empty term is a sentinel marking that its group exists.
    """
    require_columns(docs, ["doc_id", *_GROUP_KEYS, "text"], "documents")
    binary_docs = docs.filter("doc_id IS NOT NULL").selectExpr(
        *(
            f"binary(coalesce(string({name}), '')) AS {name}"
            for name in [*_GROUP_KEYS, "text"]
        )
    )
    partial_counts = limit_arrow_batch_size(binary_docs).mapInArrow(
        _count_terms,
        "lang binary, source binary, term binary, count long, documents long",
    )
    return partial_counts.selectExpr(
        *(f"string({name}) AS {name}" for name in [*_GROUP_KEYS, "term"]),
        "count",
        "documents",
    )


def iter_contingency_tables(
    left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the nonzero cells of all contingency tables, block by block, as (left levels, right levels, term counts).

    Both matrices have a row per term and a column per group, with level ids unique across groups. A
    block gets indicator columns only for the levels that occur in it. Its sums are small enough to be
    exact in float32.
    """
    for start in range(0, len(left), _TERMS_PER_PRODUCT):
        left_levels, left_indicators = _one_hot_encode(
            left[start : start + _TERMS_PER_PRODUCT]
        )
        right_levels, right_indicators = _one_hot_encode(
            right[start : start + _TERMS_PER_PRODUCT]
        )
        product = left_indicators.T @ right_indicators
        rows, columns = np.divmod(np.flatnonzero(product > 0), len(right_levels))
        yield left_levels[rows], right_levels[columns], product[rows, columns].astype(
            np.int64
        )


def _one_hot_encode(levels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    unique_levels, columns = np.unique(levels, return_inverse=True)
    indicators = np.zeros((len(levels), len(unique_levels)), np.float32)
    np.put_along_axis(indicators, columns.reshape(levels.shape), 1, axis=1)
    return unique_levels, indicators


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate term counts within the task, flushing whenever the counters exceed `_COUNTERS_PER_TASK`."""
    counters = defaultdict(lambda: (Counter({_NO_TERM: 0}), Counter({_NO_TERM: 0})))

    def flush_counters() -> pa.RecordBatch:
        columns = [[] for _ in _COUNTS_SCHEMA]
        while counters:
            (lang, source), (counts, doc_counts) = counters.popitem()
            group_columns = (
                [lang] * len(counts),
                [source] * len(counts),
                counts,
                counts.values(),
                map(doc_counts.get, counts),
            )
            for column, values in zip(columns, group_columns):
                column.extend(values)
        return pa.record_batch(columns, _COUNTS_SCHEMA)

    for batch in batches:
        for lang, source, text in zip(*batch.to_pydict().values()):
            terms, (counts, doc_counts) = (
                text.translate(_TERM_TRANSLATION_TABLE).split(),
                counters[lang, source],
            )
            counts.update(terms)
            doc_counts.update(set(terms))
        if sum(len(counts) + 1 for counts, _ in counters.values()) > _COUNTERS_PER_TASK:
            yield flush_counters()
    yield flush_counters()


def _compute_group_totals(
    counts: DataFrame, vocab_counts: DataFrame, vocabulary: DataFrame, store: Store
) -> DataFrame:
    """Return each group's `total` of vocabulary term occurrences, with its language's `sources`, `terms` and `lang_total`."""
    group_counts = (
        counts.filter("term = ''")
        .select(*_GROUP_KEYS, "count")
        .union(vocab_counts.select(*_GROUP_KEYS, "count"))
    )
    groups = store(aggregate(group_counts, _GROUP_KEYS, {"total": "sum(count)"}))
    lang_aggs = {
        "sources": "count(source)",
        "terms": "count(term)",
        "lang_total": "sum(total)",
    }
    return join_lookup(
        groups,
        aggregate(union_sources([groups, vocabulary]), ["lang"], lang_aggs),
        ["lang"],
        store=store,
    )


def _compute_pairwise_distances(
    levels: DataFrame,
    zero_levels: DataFrame,
    terms_per_shard: int,
    sources_per_panel: int,
) -> DataFrame:
    """Compute the distance `value` from each group to every other source. Each block gets its groups' level 0 as null-term rows."""
    num_shards = f"(1 + terms DIV {terms_per_shard})"
    num_panels = f"(1 + (sources - 1) DIV {sources_per_panel})"
    partitioned = union_sources(
        [
            levels.selectExpr("*", f"pmod(xxhash64(term), {num_shards}) AS shard"),
            zero_levels.selectExpr(
                "*", f"explode(sequence(0L, {num_shards} - 1)) AS shard"
            ),
        ]
    ).selectExpr(
        "*",
        f"pmod(xxhash64(source), {num_panels}) AS panel",
        f"explode(sequence(0L, {num_panels} - 1)) AS facing",
    )
    blocks = partitioned.selectExpr(
        *_GROUP_KEYS,
        "term",
        "count",
        "share",
        "terms",
        "shard",
        "panel",
        "least(panel, facing) AS left_panel",
        "greatest(panel, facing) AS right_panel",
    ).groupBy("lang", "shard", "left_panel", "right_panel")
    partial_distances = blocks.applyInArrow(
        _compute_block_distances, "lang string, one string, other string, value long"
    )
    symmetric_pairs_expr = "inline(array(struct(one AS source, other AS item), struct(other AS source, one AS item)))"
    return aggregate(
        partial_distances, ["lang", "one", "other"], {"value": "sum(value)"}
    ).selectExpr("lang", symmetric_pairs_expr, "value")


def _compute_block_distances(block: pa.Table) -> pa.Table:
    """Compute one shard's contribution to the distance between each pair of sources from two panels.

    The first shard adds a baseline that treats every vocabulary term as absent from both sources. Each contingency
    table cell then adds only its difference from that baseline, so terms missing from a block need no row.
    """
    sources, terms = (
        block[name].combine_chunks().dictionary_encode() for name in ("source", "term")
    )
    num_sources, (metadata,) = len(sources.dictionary), block.slice(0, 1).to_pylist()
    # Level ids are ordered by count and then by group, so a group's id is also the id of its level 0.
    group_ids = sources.indices.to_numpy()
    _, first_rows, levels = np.unique(
        block["count"].to_numpy() * num_sources + group_ids,
        return_index=True,
        return_inverse=True,
    )
    level_groups = group_ids[first_rows]
    level_freqs = block["share"].to_numpy()[first_rows]
    panels = block["panel"].to_numpy()[first_rows]
    is_left, is_right = (
        panels[:num_sources] == metadata[side] for side in ("left_panel", "right_panel")
    )

    matrix = np.tile(np.arange(num_sources), (len(terms.dictionary), 1))
    has_term = levels >= num_sources
    matrix[terms.indices.drop_null().to_numpy(), group_ids[has_term]] = levels[has_term]
    # Terms of similar frequency share levels, so sorting keeps the indicator blocks narrow.
    matrix = matrix[np.argsort(matrix.sum(axis=1))]
    baseline = np.abs(level_freqs[:num_sources, None] - level_freqs[:num_sources])
    distances = baseline * (0 if metadata["shard"] else metadata["terms"])
    for left, right, count in iter_contingency_tables(
        matrix[:, is_left], matrix[:, is_right]
    ):
        pair = level_groups[left], level_groups[right]
        np.add.at(
            distances,
            pair,
            count * (np.abs(level_freqs[left] - level_freqs[right]) - baseline[pair]),
        )

    is_pair = np.outer(is_left, is_right)
    left_ids, right_ids = np.nonzero(
        np.triu(is_pair, 1)
        if metadata["left_panel"] == metadata["right_panel"]
        else is_pair
    )
    names = np.array(sources.dictionary.to_pylist(), object)
    return pa.table(
        {
            "lang": pa.repeat(block["lang"][0], len(left_ids)),
            "one": pa.array(
                np.minimum(names[left_ids], names[right_ids]), block["source"].type
            ),
            "other": pa.array(
                np.maximum(names[left_ids], names[right_ids]), block["source"].type
            ),
            "value": distances[left_ids, right_ids],
        }
    )


def _rank_within_group(df: DataFrame, part: str) -> DataFrame:
    rank_expr = "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return df.selectExpr(*_GROUP_KEYS, f"'{part}' AS part", "item", "value", rank_expr)
