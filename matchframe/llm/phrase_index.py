"""A positional inverted index for exact and proximity phrase search.

The index consists of a postings table and a lexicon with the length of each term's posting list.
Postings are partitioned by document and sorted by term within each file, so writing them needs no
shuffle and frequent terms cause no skew. Terms are identified by their 64-bit hash.

A search scans the postings twice: first to find candidate matches from each phrase's two rarest
terms, then to verify the remaining terms near those candidates.
"""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from matchframe import settings
from matchframe.llm.corpus import ascii_lower, select_texts
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup, narrow_down
from matchframe.sources.tables import Store, materialize, scratch_tables, write_table

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Join keys for two rare terms at a given distance. A pair shared by many phrases is searched only once.
_TERM_PAIR_KEYS = ["term", "second", "distance"]
_POSITIONS_PER_BUCKET = 64


class PhraseIndex(NamedTuple):
    """An inverted index of `postings` (`term`, `doc_id`, 0-based `position`) and a `lexicon` (`term`, `count`).

    Every document ends with a sentinel posting for the empty string, which no phrase contains; null
    and empty texts have only this posting. Rows with a null id are dropped and the rest are
    deduplicated by id.
    """

    postings: DataFrame
    lexicon: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, store: Store = materialize) -> Self:
        """Build the index in temporary storage."""
        postings = store(_build_postings(docs))
        return cls(postings, store(postings.groupBy("term").count()))

    @classmethod
    def write(cls, docs: DataFrame, folder: str) -> Self:
        """Build the index and write it to `folder` for reuse in later searches."""
        postings = write_table(_build_postings(docs), f"{folder}/postings")
        return cls(
            postings, write_table(postings.groupBy("term").count(), f"{folder}/lexicon")
        )

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        return cls(*(spark.read.parquet(f"{folder}/{table}") for table in cls._fields))

    def document_sizes(self) -> DataFrame:
        """Return `doc_id` and `n_words`. Filtering on the sentinel term lets the reader skip nearly all Parquet pages."""
        return self.postings.filter("term = xxhash64('')").selectExpr(
            "doc_id", "bigint(position) AS n_words"
        )


def extract_terms(text: str) -> str:
    """Return a SQL expression that extracts runs of ASCII letters, digits and non-ASCII characters, lowercasing A-Z."""
    return f"regexp_extract_all({_lower_or_empty(text)}, r'{_WORD_PATTERN}', 0)"


def find_phrases(index: PhraseIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Return all matches of each phrase as `phrase_id`, `doc_id`, `start` and `length`.

    `phrases` has a unique `phrase_id` and its `words`, as produced by `extract_terms`. The rarest
    word of a phrase anchors its start position. The phrase matches if each remaining word is within
    `slop` positions of its expected position; 0 requires an exact match. Empty phrases never
    match.
    """
    with scratch_tables(phrases.sparkSession) as store:
        terms = store(_rank_terms_by_rarity(index.lexicon, phrases, store))
        # A single-word phrase pairs its term with itself at distance 0.
        rarest_pairs = store(
            aggregate(
                terms.filter("rank < 2"),
                ["phrase_id", "length"],
                {
                    "term": "min_by(term, rank)",
                    "second": "max_by(term, rank)",
                    "distance": "max_by(offset, rank) - min_by(offset, rank)",
                    "offset": "min_by(offset, rank)",
                },
            )
        )
        pair_matches = store(
            _intersect_postings(
                index.postings,
                store(rarest_pairs.select(*_TERM_PAIR_KEYS).distinct()),
                slop,
                store,
            )
        )
        anchors = join_lookup(pair_matches, rarest_pairs, _TERM_PAIR_KEYS, store=store)
        candidates = store(
            anchors.selectExpr(
                "phrase_id", "doc_id", "position - offset AS start", "length"
            )
        )
        return materialize(_intersect(candidates, index.postings, terms, slop, store))


def _lower_or_empty(text: str) -> str:
    return ascii_lower(f"coalesce({text}, '')")


def _build_postings(docs: DataFrame) -> DataFrame:
    words_expr = (
        rf"regexp_extract_all({_lower_or_empty('text')}, r'{_WORD_PATTERN}|\z', 0)"
    )
    word_positions = select_texts(docs).selectExpr(
        "doc_id", f"posexplode({words_expr}) AS (position, word)"
    )
    return word_positions.selectExpr(
        "xxhash64(word) AS term", "doc_id", "position"
    ).sortWithinPartitions("term")


def _rank_terms_by_rarity(
    lexicon: DataFrame, phrases: DataFrame, store: Store
) -> DataFrame:
    """Return each phrase's terms with their `offset` in the phrase and `rank` (0 for the shortest posting list).

    Phrases containing a term that is not in the index are dropped.
    """
    words = phrases.selectExpr(
        "phrase_id", "size(words) AS length", "posexplode(words) AS (offset, word)"
    )
    terms = words.selectExpr("phrase_id", "length", "offset", "xxhash64(word) AS term")
    term_counts = join_lookup(
        terms, narrow_down(lexicon, terms, ["term"], store), ["term"], "left", store
    )
    rarity_window = "OVER (PARTITION BY phrase_id ORDER BY count NULLS FIRST, offset)"
    ranked = term_counts.selectExpr(
        "*",
        f"row_number() {rarity_window} - 1 AS rank",
        f"first(count) {rarity_window} AS least",
    )
    return ranked.filter("least IS NOT NULL").drop("count", "least")


def _intersect_postings(
    postings: DataFrame, pairs: DataFrame, slop: int, store: Store
) -> DataFrame:
    """For each pair, find every `doc_id` and `position` where `term` has `second` at the expected distance, within `slop`.

    All posting lists are intersected in one join on document and position bucket. Each posting is
    therefore compared only with nearby postings, regardless of how many pairs contain its term.
    """
    (max_gap,) = pairs.selectExpr(f"coalesce(max(abs(distance)), 0) + {slop}").first()
    bucket_size = 2 * max_gap + 1
    role_aggs = {"leads": "min(role) = 0", "follows": "max(role) = 1"}
    term_roles = aggregate(
        pairs.selectExpr("posexplode(array(term, second)) AS (role, term)"),
        ["term"],
        role_aggs,
    )
    pair_postings = store(join_lookup(postings, term_roles, ["term"], store=store))
    nearby_buckets = f"sequence(greatest(position - {max_gap}, 0) DIV {bucket_size}, (position + {max_gap}) DIV {bucket_size})"
    first_postings = pair_postings.filter("leads").selectExpr(
        "doc_id", "term", "position", f"explode({nearby_buckets}) AS stretch"
    )
    second_postings = pair_postings.filter("follows").selectExpr(
        "doc_id",
        "term AS second",
        "position AS other",
        f"position DIV {bucket_size} AS stretch",
    )
    cooccurrences = first_postings.join(
        second_postings, ["doc_id", "stretch"]
    ).selectExpr("*", "other - position AS gap")
    allowed_gaps = pairs.selectExpr(
        "*", f"explode(sequence(distance - {slop}, distance + {slop})) AS gap"
    )
    matches = join_lookup(
        cooccurrences.filter(f"abs(gap) <= {max_gap}"),
        allowed_gaps,
        ["term", "second", "gap"],
        store=store,
    )
    return matches.select(*_TERM_PAIR_KEYS, "doc_id", "position").distinct()


def _intersect(
    places: DataFrame, postings: DataFrame, terms: DataFrame, slop: int, store: Store
) -> DataFrame:
    """Filter the candidate matches in `places` to those where every term is within `slop` of its expected position."""
    first_bucket, last_bucket = (
        f"{bound} DIV {_POSITIONS_PER_BUCKET}"
        for bound in (f"(start - {slop})", f"(start + length + {slop})")
    )
    candidate_buckets = places.selectExpr(
        "doc_id", f"explode(sequence({first_bucket}, {last_bucket})) AS number"
    )
    bucketed_postings = narrow_down(postings, terms, ["term"], store).selectExpr(
        "*", f"position DIV {_POSITIONS_PER_BUCKET} AS number"
    )
    bucket_key = "xxhash64(doc_id, number) AS area"
    nearby_postings = narrow_down(
        bucketed_postings.selectExpr("*", bucket_key),
        candidate_buckets.selectExpr(bucket_key),
        ["area"],
        store,
    )
    # Repartition to avoid skew: a long document's candidates would otherwise fan out in a single task.
    repartitioned = places.repartition(
        settings.get_parallelism(places.sparkSession), "doc_id", "start"
    )
    expected_terms = join_lookup(
        repartitioned,
        terms.select("phrase_id", "term", "offset"),
        ["phrase_id"],
        store=store,
    )
    positions_expr = f"explode(sequence(start + offset - {slop}, start + offset + {slop})) AS position"
    matched_terms = expected_terms.selectExpr("*", positions_expr).join(
        nearby_postings, ["doc_id", "position", "term"], "left_semi"
    )
    match_count_agg = {"met": "count(DISTINCT offset)" if slop else "count(*)"}
    return (
        aggregate(matched_terms, places.columns, match_count_agg)
        .filter("met = length")
        .drop("met")
    )
