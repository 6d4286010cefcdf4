"""Near-duplicate line removal using an exact set-similarity join.

Each line's distinct words are sorted rarest first. Two similar lines must then share a word in
their short prefixes, so only prefixes are joined, using the length and positional filters of Xiao
et al., "Efficient Similarity Joins for Near Duplicate Detection" (2008). Two more filters reduce
verification work: a parity bitmap (Sandes et al., "Bitmap Filter", 2017), and slightly longer prefixes
that must share several words (Wang et al., "Can We Beat the Prefix Filtering?", 2012). The filters
have no false negatives, and every remaining pair is verified against its actual words.

Two steps avoid generating all pairs of a large group. Exact duplicates are removed first. Each line in
a cluster of near duplicates is then compared only with a likely match (see `line_neighbours`). Confirmed
duplicates are marked `settled`: they still count as earlier lines for the rest, but are never paired with each other.
"""

import math
from fractions import Fraction
from typing import NamedTuple

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.functions.sql import quote_columns, lookup_or_default
from matchframe.llm.corpus import (
    select_texts,
    deduplicate_by_doc_id,
    wrap_rows_in_struct,
)
from matchframe.llm.line_neighbours import find_likely_pairs
from matchframe.llm.line_sets import (
    DIGEST_COLUMNS,
    LEVEL_SHIFT,
    LINE_KEYS,
    JaccardBounds,
    distinct_words,
    build_hashed_word_sets,
    frequency_level,
    explode_lines,
    build_rarity_lookup,
    build_line_summaries,
)
from matchframe.operators.grouping import aggregate
from matchframe.operators.joins import join_salted, join_lookup, narrow_down
from matchframe.sources.tables import Store, scratch_tables

# Words at or above this frequency level are common. Rarer words join few lines, regardless of corpus size.
_COMMON_LEVEL = frequency_level(400)
_IS_COMMON = f"token >= {_COMMON_LEVEL << LEVEL_SHIFT}"


class _Entry(NamedTuple):
    """SQL expressions for one side of the prefix join. Five fields are packed into two bigints to reduce shuffle size."""

    doc_id: str
    position: str
    most_bits: str
    line_no: str
    size: str
    settled: str

    @staticmethod
    def packed(jaccard: JaccardBounds) -> list[str]:
        return [
            f"shiftleft(bigint(position), 7) | {jaccard.most_differing_bits('size')} AS reach",
            "shiftleft(bigint(line_no), 32) | shiftleft(bigint(settled), 31) | size AS packed",
        ]

    @classmethod
    def of(cls, alias: str) -> "_Entry":
        reach_col = f"{alias}.reach"
        packed_col = f"{alias}.packed"
        unpacked = (
            f"shiftright({packed_col}, 32)",
            f"({packed_col} & {2**31 - 1})",
            f"({packed_col} & {2**31} > 0)",
        )
        return cls(
            f"{alias}.doc_id",
            f"shiftright({reach_col}, 7)",
            f"({reach_col} & 127)",
            *unpacked,
        )


def remove_similar_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines; return `doc_id`, the remaining `text`, `n_lines`, `n_removed` and `removed_lines`.

    Lines are split on line feeds and numbered from 0; words are split on ASCII whitespace. A line is
    removed if its word set has a Jaccard similarity of at least `threshold` with that of any earlier
    line, even one that is itself removed. Lines are ordered by document id, then by line number.
    Blank lines are always kept. Only built-in Spark functions are used.

    Null text is treated as one empty line, and texts and lines are never truncated for comparison. Rows
    with a null id are dropped, and the rest are deduplicated by id. Other columns are ignored, and empty
    input yields empty output.
    """
    return _rewrite_documents(select_texts(docs), threshold).selectExpr(
        "doc_id",
        "text",
        "bigint(size(lines)) AS n_lines",
        "bigint(size(removed_lines)) AS n_removed",
        "removed_lines",
    )


def deduplicate_document_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove near-duplicate lines from `text` as `remove_similar_lines` does, preserving all input columns.

    Documents that become blank are dropped; documents that were already blank are kept unchanged.
    """
    text = F.expr("IF(size(removed_lines) > 0, text, row.text)")
    should_keep = r"size(removed_lines) = 0 OR size(removed_lines) < size(filter(lines, line -> line RLIKE r'\S'))"
    rewritten = _rewrite_documents(deduplicate_by_doc_id(docs), threshold).filter(
        should_keep
    )
    return rewritten.select(
        *(
            (text if name == "text" else F.col("row")[name]).alias(name)
            for name in docs.columns
        )
    )


def _rewrite_documents(docs: DataFrame, threshold: float) -> DataFrame:
    """Return each unique document's original `row` and `lines`, its `removed_lines` numbers and its new `text`."""
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be between 0.01 and 1")
    jaccard = JaccardBounds(*Fraction(threshold).limit_denominator().as_integer_ratio())
    rows = wrap_rows_in_struct(docs)
    original_text = "coalesce(string(row.text), '')"
    with scratch_tables(docs.sparkSession) as store:
        texts = rows.selectExpr("bigint(doc_id) AS doc_id", f"{original_text} AS text")
        aggregations = {"removed": "sort_array(collect_list(line_no))"}
        removals = aggregate(
            _find_duplicate_lines(texts, jaccard, store), ["doc_id"], aggregations
        )
        with_removals = join_lookup(rows, removals, ["doc_id"], "left")
    remaining_lines = "transform(array_except(sequence(0, size(lines) - 1), removed), number -> lines[number])"
    return with_removals.selectExpr(
        "*", rf"split({original_text}, '\n') AS lines"
    ).selectExpr(
        "* EXCEPT (removed)",
        "coalesce(removed, array()) AS removed_lines",
        rf"IF(removed IS NULL, {original_text}, concat_ws('\n', {remaining_lines})) AS text",
    )


def _find_duplicate_lines(
    texts: DataFrame, jaccard: JaccardBounds, store: Store
) -> DataFrame:
    """Return `doc_id` and `line_no` of each non-blank line that is similar to an earlier line."""
    # Persist so that texts are tokenised only once. Blocks lost with an executor are recomputed.
    cached = build_hashed_word_sets(texts).persist(StorageLevel.DISK_ONLY)
    try:
        word_sets = cached.filter("size(codes) > 0")
        exact_duplicates, unique_lines = _deduplicate_identical_lines(word_sets, store)
        rarity_lookup = build_rarity_lookup(word_sets, store)
        lines = store(build_line_summaries(unique_lines, rarity_lookup, jaccard))
    finally:
        cached.unpersist(blocking=True)
    confirmed_duplicates = store(
        _verified(find_likely_pairs(lines, jaccard, store), texts, jaccard, store)
    )
    flagged_lines = join_lookup(
        lines,
        confirmed_duplicates.selectExpr("*", "true AS settled"),
        LINE_KEYS,
        "left",
        store,
    )
    candidates = store(
        _candidate_pairs(
            flagged_lines.fillna(False, ["settled"]), _grid_size_expr(lines), jaccard
        )
    )
    return exact_duplicates.union(confirmed_duplicates).union(
        _verified(candidates, texts, jaccard, store)
    )


def _deduplicate_identical_lines(
    word_sets: DataFrame, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the keys of lines that exactly duplicate an earlier line, and the word sets of all other lines."""
    groups = aggregate(
        word_sets, DIGEST_COLUMNS, {"first_doc": "min(doc_id)", "count": "count(*)"}
    )
    repeated = join_lookup(
        word_sets.select(*DIGEST_COLUMNS, *LINE_KEYS),
        groups.filter("count > 1").drop("count"),
        DIGEST_COLUMNS,
        store=store,
    )
    occurrences = store(
        repeated.selectExpr(
            "* EXCEPT (first_doc)", "doc_id = first_doc AS in_first_doc"
        )
    )
    first_line = f"min(line_no) OVER (PARTITION BY {quote_columns(DIGEST_COLUMNS)}) AS first_line"
    first_doc_duplicates = (
        occurrences.filter("in_first_doc")
        .selectExpr("*", first_line)
        .filter("line_no > first_line")
    )
    duplicates = store(
        occurrences.filter("NOT in_first_doc")
        .select(*LINE_KEYS)
        .union(first_doc_duplicates.select(*LINE_KEYS))
    )
    return duplicates, join_lookup(word_sets, duplicates, LINE_KEYS, "left_anti", store)


def _grid_size_expr(lines: DataFrame) -> str:
    """Build the SQL expression for the side length of a word's join grid, based on how many prefixes contain it.

    Only the most skewed words are collected; any other word yields fewer pairs than the target for one cell.
    """
    spark = lines.sparkSession
    max_cells = 4 * settings.get_parallelism(spark)
    min_pairs = settings.MIN_CELL_PAIRS.value(spark)
    counts = (
        lines.selectExpr("explode(prefix) AS token")
        .filter(_IS_COMMON)
        .groupBy("token")
        .count()
    )
    skewed_counts = dict(
        counts.filter(f"count > {math.isqrt(min_pairs)}")
        .orderBy(F.desc("count"))
        .take(max_cells)
    )
    band_size = math.sqrt(
        max(min_pairs, sum(count**2 for count in skewed_counts.values()) / max_cells)
    )
    return lookup_or_default(
        "token",
        {token: math.ceil(count / band_size) for token, count in skewed_counts.items()},
        default=1,
    )


def _candidate_pairs(
    lines: DataFrame, grid_size: str, jaccard: JaccardBounds
) -> DataFrame:
    """Return the (`earlier`, `later`) line pairs that pass all filters and whose later line is not `settled`."""
    probes = _prefix_entries(lines, jaccard.probing_prefix("size"), "size", grid_size)
    index = _prefix_entries(
        lines,
        jaccard.indexed_prefix("size"),
        jaccard.largest_partner("size"),
        grid_size,
    )
    # A common word's pairs are partitioned across two grids: unsettled probes join all indexed
    # lines in the first, and settled probes join only unsettled lines in the second.
    probes = _assign_grid_cells(
        probes, "side", "(IF(settled, side, 0) + band) * side + copy", jaccard
    ).alias("large")
    index = _assign_grid_cells(
        index, "IF(settled, 1, 2) * side", "copy * side + band", jaccard
    ).alias("small")

    large = _Entry.of("large")
    small = _Entry.of("small")
    total_size = f"{large.size} + {small.size}"
    min_shared = jaccard.shared_words(small.size)
    small_is_first = f"IF(small.doc_id = large.doc_id, {small.line_no} < {large.line_no}, small.doc_id < large.doc_id)"
    max_overlap = f"least({large.size} - {large.position}, {small.size} - {small.position}) + {min_shared} - 1"
    join_conditions = [
        "large.cell = small.cell",
        # This looser form of the next filter prunes most pairs and needs no overflow-checked arithmetic.
        f"bit_count(large.bitmap ^ small.bitmap) <= {large.most_bits}",
        jaccard.bitmaps_allow("large.bitmap", "small.bitmap", total_size),
        jaccard.halves_allow("large", "small", total_size),
        f"IF({small.size} = {large.size}, {small_is_first}, {small.size} < {large.size})",
        jaccard.is_reached_by(small.size, total_size),
        jaccard.is_reached_by(max_overlap, total_size),
        f"NOT IF({small_is_first}, {large.settled}, {small.settled})",
    ]
    pair_keys = ["small_doc", "small_line", "large_doc", "large_line"]
    prefix_matches = (
        probes.join(index, F.expr(" AND ".join(join_conditions)))
        .selectExpr(
            small.doc_id,
            f"int({small.line_no})",
            large.doc_id,
            f"int({large.line_no})",
            min_shared,
        )
        .toDF(*pair_keys, "needed")
    )
    key_structs = ", ".join(
        f"struct({side}_doc AS doc_id, {side}_line AS line_no)"
        for side in ("small", "large")
    )
    pairs = (
        prefix_matches.groupBy(*pair_keys, "needed").count().filter("count >= needed")
    )
    return pairs.selectExpr(
        f"least({key_structs}) AS earlier", f"greatest({key_structs}) AS later"
    )


def _prefix_entries(
    lines: DataFrame, length: str, max_probe_size: str, grid_size: str
) -> DataFrame:
    """Explode prefixes to one row per word, with the word's grid size (`side`) and the size classes the line joins in."""
    with_size_classes = lines.selectExpr(
        "*",
        "int(log2(size)) AS first_class",
        f"int(log2({max_probe_size})) - first_class + 1 AS classes",
    )
    entries = with_size_classes.selectExpr(
        "* EXCEPT (prefix)",
        f"posexplode(slice(prefix, 1, {length})) AS (position, token)",
    )
    return entries.selectExpr("*", f"{grid_size} AS side")


def _assign_grid_cells(
    entries: DataFrame, num_replicas: str, cell: str, jaccard: JaccardBounds
) -> DataFrame:
    """Assign rare words one cell, and common words separate grids per size class so incompatible sizes never join."""
    replicated = entries.selectExpr(
        "*",
        f"explode(IF({_IS_COMMON}, sequence(0, {num_replicas} * classes - 1), array(0))) AS number",
    ).selectExpr(
        "*", "number DIV classes AS copy", "pmod(hash(doc_id, line_no), side) AS band"
    )
    # The size class occupies five bits and the frequency level eight.
    salt = f"IF({_IS_COMMON}, shiftleft({cell}, 5) + first_class + number % classes, 0)"
    join_key = f"token + shiftleft({salt}, {LEVEL_SHIFT + 8}) AS cell"
    return replicated.selectExpr(
        join_key, "doc_id", "bitmap", "half_bitmap", *_Entry.packed(jaccard)
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, jaccard: JaccardBounds, store: Store
) -> DataFrame:
    """Verify pairs against their actual words; return `doc_id` and `line_no` of the later lines that match."""
    line_counts = store(
        pairs.selectExpr("inline(array(earlier, later))").groupBy(*LINE_KEYS).count()
    )
    lines = join_lookup(
        explode_lines(narrow_down(texts, line_counts, ["doc_id"], store)),
        line_counts,
        LINE_KEYS,
        store=store,
    )
    words = lines.selectExpr("* EXCEPT (line)", f"{distinct_words('line')} AS words")
    word_sets = store(
        words.selectExpr(
            "* EXCEPT (words)",
            "size(words) AS size",
            "concat_ws(' ', words) AS members",
        )
    )
    earlier = word_sets.selectExpr(
        "struct(doc_id, line_no) AS earlier",
        "struct(size, members) AS partner",
        "count",
    )
    candidates = join_salted(pairs, earlier.drop("count"), ["earlier"], counts=earlier)
    overlap = "size(array_intersect(split(members, ' '), split(partner.members, ' ')))"
    is_similar = f"struct(doc_id, line_no) = later AND {jaccard.is_reached_by(overlap, 'size + partner.size')}"
    # A semi-join short-circuits on a line's first match.
    return word_sets.join(candidates, F.expr(is_similar), "left_semi").select(
        "doc_id", "line_no"
    )
