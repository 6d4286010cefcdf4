"""Likely matches for lines in a cluster of near duplicates, used to avoid a self-join of the cluster.

One match with an earlier line is enough to remove a line, so each line under a hot prefix word is compared
with only two candidates. The first is the most representative earlier line, since variants resemble their
original more than each other. The second is its neighbour when the word's lines are sorted by a few bitmap
bits, which separates different clusters. Unmatched lines are re-sorted by other bits for as long as that
matches enough of them. This module only generates candidates: pairs are verified afterwards, and all other
lines go through the full join.
"""

from pyspark.sql import DataFrame

from matchframe.llm.line_sets import LINE_KEYS, JaccardBounds
from matchframe.operators.columns import derive, union_sources
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_lookup, narrow_down
from matchframe.sources.tables import Store

# A word is hot if it occurs in the prefixes of at least this many lines with similar sizes and bitmaps.
_MIN_GROUP_SIZE = 8
# A word's lines are split into bands of at most roughly this size for sorting.
_LINES_PER_BAND = 2048
_LINE_STRUCT = "struct(struct(doc_id, line_no) AS place, size, bitmap) AS line"
_BAND_WINDOW = "PARTITION BY token, band"


def find_likely_pairs(
    lines: DataFrame, jaccard: JaccardBounds, store: Store
) -> DataFrame:
    """Return (`earlier`, `later`) pairs, at most two per later line, from materialised `build_line_summaries` output."""
    token_expr = f"explode(slice(prefix, 1, {jaccard.indexed_prefix('size')})) AS token"
    entries = lines.selectExpr("* EXCEPT (prefix, half_bitmap)", token_expr)
    # A 40-bit token, the line's size class and six bitmap bits all fit in a single bigint.
    blocking_keys = entries.selectExpr(
        "shiftleft(token, 14) | shiftleft(int(4 * log2(size)), 6) | (bitmap & 63) AS look"
    )
    hot_tokens = (
        blocking_keys.groupBy("look")
        .count()
        .filter(f"count >= {_MIN_GROUP_SIZE}")
        .selectExpr("shiftright(look, 14) AS token")
    )
    hot_entries = store(narrow_down(entries, hot_tokens, ["token"], store))
    pending = join_lookup(
        hot_entries, _compute_mode_bitmaps(hot_entries), ["token"], store=store
    )
    neighbour_pairs = []
    representative_pairs = _match_to_representatives(pending, jaccard, store)
    while not neighbour_pairs or not pending.isEmpty():
        banded = _assign_bands(pending, len(neighbour_pairs))
        neighbour_pairs.append(
            store(
                _match_sorted_neighbours(banded, 8 * len(neighbour_pairs) % 64, jaccard)
            )
        )
        pending = store(
            _select_lines_to_retry(banded, neighbour_pairs[-1]).select(*pending.columns)
        )
    return store(union_sources([representative_pairs, *neighbour_pairs]).distinct())


def _compute_mode_bitmaps(entries: DataFrame) -> DataFrame:
    """Return each word's line `count` and the bytewise mode of its lines' bitmaps (`usual`)."""
    byte_exprs = ", ".join(
        f"shiftright(bitmap, {bit}) & 255" for bit in range(0, 64, 8)
    )
    byte_values = entries.selectExpr(
        "token", f"posexplode(array({byte_exprs})) AS (byte, value)"
    )
    value_counts = byte_values.groupBy("token", "byte", "value").count()
    # Pack the count and value into one number so that the aggregate stays in whole-stage codegen.
    modes = aggregate(
        value_counts,
        ["token", "byte"],
        {"count": "sum(count)", "value": "min(value - 256 * count) & 255"},
    )
    return aggregate(
        modes,
        ["token"],
        {"count": "max(count)", "usual": "bit_or(shiftleft(value, 8 * byte))"},
    )


def _assign_bands(entries: DataFrame, iteration: int) -> DataFrame:
    """Hash lines into bands. Band counts are powers of two, so a cluster's words mostly partition it the same way."""
    num_bands = (
        f"shiftleft(1L, int(ceil(log2(ceil(count / {_LINES_PER_BAND}))))) AS bands"
    )
    return entries.selectExpr("*", num_bands, _LINE_STRUCT).selectExpr(
        "*", f"pmod(hash(doc_id, line_no, {iteration}), bands) AS band"
    )


def _select_lines_to_retry(banded: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the unmatched lines to retry, with `count` set to an estimate of each word's remaining lines.

    A line is retried only if this iteration matched at least a third of its band, which limits the iterations.
    """
    joined = banded.join(pairs.select("later.*", "earlier"), LINE_KEYS, "left")
    with_counts = joined.selectExpr(
        "*",
        f"count(*) OVER ({_BAND_WINDOW}) AS lines",
        f"count(earlier) OVER ({_BAND_WINDOW}) AS paired",
    )
    unmatched = with_counts.filter("earlier IS NULL AND 3 * paired >= lines")
    return derive(unmatched, {"count": "bands * (lines - paired)"}).filter(
        f"count >= {2 * _MIN_GROUP_SIZE}"
    )


def _match_to_representatives(
    entries: DataFrame, jaccard: JaccardBounds, store: Store
) -> DataFrame:
    """Pair each line with an earlier line whose bitmap is nearest to the mode bitmap (`usual`) of a shared word."""
    with_distance = entries.selectExpr(
        "token", _LINE_STRUCT, "bit_count(bitmap ^ usual) AS oddity"
    )
    first_per_distance = aggregate(
        with_distance, ["token", "oddity"], {"line": "min(line)"}
    )
    # A word has at most 65 representatives, one per Hamming distance. One preceded by a line nearer the mode is never chosen.
    earliest = "min(line.place) OVER (PARTITION BY token ORDER BY oddity) AS earliest"
    non_dominated = first_per_distance.selectExpr("*", earliest).filter(
        "line.place = earliest"
    )
    representatives = aggregate(
        non_dominated,
        ["token"],
        {"leaders": "sort_array(collect_list(struct(oddity, line))).line"},
    )
    # Use explode because a plain column would be re-evaluated for every reference in the filters.
    best_match = "explode(slice(filter(leaders, leader -> leader.place < line.place), 1, 1)) AS other"
    return _select_nearest_match(
        _filter_candidate_pairs(
            join_lookup(
                with_distance, representatives, ["token"], store=store
            ).selectExpr("line", best_match),
            jaccard,
        )
    )


def _match_sorted_neighbours(
    banded: DataFrame, bit_offset: int, jaccard: JaccardBounds
) -> DataFrame:
    """Pair each line with an earlier line that is adjacent to it in the sort order of enough shared words."""
    window_spec = (
        f"{_BAND_WINDOW} ORDER BY shiftright(bitmap, {bit_offset}) & 255, line.place"
    )
    pairs = _filter_candidate_pairs(
        banded.selectExpr("line", f"lag(line) OVER ({window_spec}) AS other"), jaccard
    )
    return _select_nearest_match(
        pairs.groupBy(*pairs.columns).count().filter("count >= needed")
    )


def _filter_candidate_pairs(pairs: DataFrame, jaccard: JaccardBounds) -> DataFrame:
    """Keep the (`line`, `other`) pairs that pass the length and bitmap filters."""
    min_size = "least(line.size, other.size)"
    total_size = "line.size + other.size"
    filters = [
        jaccard.bitmaps_allow("line.bitmap", "other.bitmap", total_size),
        jaccard.is_reached_by(min_size, total_size),
    ]
    return pairs.filter(" AND ".join(filters)).selectExpr(
        "least(line.place, other.place) AS earlier",
        "greatest(line.place, other.place) AS later",
        "bit_count(line.bitmap ^ other.bitmap) AS distance",
        f"{jaccard.shared_words(min_size)} AS needed",
    )


def _select_nearest_match(pairs: DataFrame) -> DataFrame:
    return aggregate(
        pairs, ["later"], {"best": "min(struct(distance, earlier))"}
    ).select("best.earlier", "later")
