"""Detect benchmark contamination in training documents using phrase search over a positional index."""

from fractions import Fraction

from pyspark.sql import DataFrame

from matchframe.llm.corpus import filter_documents_by_id, deduplicate_by_doc_id
from matchframe.llm.phrase_index import PhraseIndex, find_phrases, extract_terms
from matchframe.operators.columns import require_columns
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup
from matchframe.sources.tables import materialize, scratch_tables


def compute_benchmark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, the sorted matching `item_ids` and `contaminated` per document.

    `benchmark` must have `item_id` and `text` columns. Each n-gram of `window` words is searched
    for; shorter items are searched for in full. `n_hit` counts the words covered by any match. A
    document is contaminated if `n_hit` is positive and at least `min_share` of its word count. A
    positive `slop` also allows matches whose words are shifted by up to that many positions.

    Null and empty texts have no words in either input. Items with a null id count toward `n_hit` but
    are not listed, and duplicate item ids are listed once. Documents with a null id are dropped, and
    the rest are deduplicated by id. Other columns are ignored. An empty benchmark matches nothing, and
    an empty corpus returns no rows. Long texts are indexed in full, with matches distributed across tasks.
    """
    with scratch_tables(docs.sparkSession) as store:
        return compute_overlap_from_index(
            PhraseIndex.of(docs, store), benchmark, window, min_share, slop
        )


def compute_overlap_from_index(
    index: PhraseIndex,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Like `compute_benchmark_overlap`, but reuse an existing index to avoid rescanning the documents."""
    if window < 1 or slop < 0:
        raise ValueError("window must be at least 1 and slop at least 0")
    threshold = Fraction(min_share).limit_denominator()
    with scratch_tables(benchmark.sparkSession) as store:
        ngrams = store(_build_benchmark_ngrams(benchmark, window))
        doc_sizes = store(index.document_sizes())
        matches = find_phrases(
            index, ngrams.select("phrase_id", "words").distinct(), slop
        )
        phrase_items = ngrams.select("phrase_id", "item_id").distinct()
        item_matches = join_lookup(
            matches.select("doc_id", "phrase_id").distinct(),
            phrase_items,
            ["phrase_id"],
            store=store,
        )
        doc_items = aggregate(
            item_matches, ["doc_id"], {"item_ids": "sort_array(collect_set(item_id))"}
        )
        doc_stats = doc_sizes.join(
            _count_matched_words(matches, doc_sizes), "doc_id", "left"
        ).join(doc_items, "doc_id", "left")
        counts = materialize(doc_stats.fillna(0, ["n_hit"]))
    return counts.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "coalesce(item_ids, array()) AS item_ids",
        f"n_hit > 0 AND {threshold.denominator} * n_hit >= {threshold.numerator} * n_words AS contaminated",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    min_share: float = 0.05,
    slop: int = 0,
) -> DataFrame:
    """Drop documents that `compute_benchmark_overlap` flags as contaminated, preserving all columns."""
    docs = deduplicate_by_doc_id(docs)
    return filter_documents_by_id(
        docs,
        compute_benchmark_overlap(docs, benchmark, window, min_share, slop).filter(
            "NOT contaminated"
        ),
    )


def _count_matched_words(matches: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Compute `n_hit` per document, counting words in overlapping matches only once."""
    spans = aggregate(
        matches, ["doc_id", "start"], {"end": "max(start + length)"}
    ).join(doc_sizes, "doc_id")
    prev_max_end = "max(end) OVER (PARTITION BY doc_id ORDER BY start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    increments = spans.selectExpr(
        "doc_id", f"least(end, n_words) - greatest(start, {prev_max_end}, 0) AS words"
    )
    return aggregate(increments, ["doc_id"], {"n_hit": "sum(greatest(words, 0))"})


def _build_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return `item_id`, `words` and `phrase_id` for each n-gram. Identical n-grams share a `phrase_id`."""
    require_columns(benchmark, ["item_id", "text"], "benchmark")
    items = benchmark.selectExpr("item_id", f"{extract_terms('text')} AS terms").filter(
        "size(terms) > 0"
    )
    starts = f"sequence(1, greatest(size(terms) - {window} + 1, 1))"
    ngrams = items.selectExpr(
        "item_id",
        f"explode(transform({starts}, start -> slice(terms, start, {window}))) AS words",
    )
    return ngrams.selectExpr("*", "xxhash64(words) AS phrase_id")
