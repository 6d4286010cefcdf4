"""Frequency-ordered word sets and line summaries for the set-similarity join.

A word's *token* holds its 32-bit hash in the low bits and its frequency *level* in the high bits. The
level grows with the number of lines in the corpus that contain the word, so tokens sort rarest first.
A line summary consists of the line's key, its word set `size`, a parity `bitmap` of its words and the
`prefix` of its tokens. Long lines saturate the 64-bit bitmap and make it a weak filter, so they also
get a `half_bitmap` that covers half of the vocabulary.

Words are deduplicated before hashing, so hash collisions can only add candidates to the join and
never cause false negatives.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.llm.corpus import has_other_whitespace
from matchframe.operators.grouping import aggregate
from matchframe.sources.tables import Store

LINE_KEYS = ["doc_id", "line_no"]
LEVELS_PER_DOUBLING = 2
LEVEL_SHIFT = 32
# The two halves of a line's 128-bit hash.
DIGEST_COLUMNS = ["digest_high", "digest_low"]

# Words are counted in a fixed number of hash buckets, so the level lookup table is 2 MiB for any corpus.
_BUCKET_BITS = 18
_NUM_BUCKETS = 1 << _BUCKET_BITS
_BUCKETS_PER_PAGE = 1 << 14
_BUCKET_EXPR = f"code & {_NUM_BUCKETS - 1}"
_FAST_HASH_MAP_BITS_CONF = "spark.sql.codegen.aggregate.fastHashMap.capacityBit"
# The prefix length and the required prefix overlap each grow by one per this many words in a line.
_WORDS_PER_EXTRA = 64
# Lines with at least this many distinct words get a half bitmap.
_LONG_LINE_THRESHOLD = 96


@dataclass(frozen=True)
class JaccardBounds:
    """Bounds implied by a Jaccard threshold of `top / bottom`, as SQL expressions in exact integer arithmetic."""

    top: int
    bottom: int

    def shared_words(self, size: str) -> str:
        """Return the minimum prefix overlap of two similar lines, given the size of the smaller one."""
        return f"(1 + {size} DIV {_WORDS_PER_EXTRA})"

    def probing_prefix(self, size: str) -> str:
        """Return the prefix length needed to match every similar line."""
        return f"int({self.bottom - self.top}L * {size} DIV {self.bottom} + {self.shared_words(size)})"

    def indexed_prefix(self, size: str) -> str:
        """Return the prefix length needed to match every similar line of equal or greater size."""
        return f"int({self.bottom - self.top}L * {size} DIV {self.bottom + self.top} + {self.shared_words(size)})"

    def largest_partner(self, size: str) -> str:
        """Return the maximum size of a set that can be similar to one of the given size."""
        return f"({self.bottom}L * {size} DIV {self.top})"

    def is_reached_by(self, overlap: str, total_size: str) -> str:
        """Return a predicate for whether `overlap` meets the threshold for two sets whose sizes sum to `total_size`."""
        return (
            f"{self.top + self.bottom}L * ({overlap}) >= {self.top}L * ({total_size})"
        )

    def most_differing_bits(self, size: str) -> str:
        """Return the maximum Hamming distance to the bitmap of a similar line of equal or smaller size."""
        return f"least({2 * (self.bottom - self.top)}L * {size} DIV {self.bottom + self.top}, 64)"

    def bitmaps_allow(self, left: str, right: str, total_size: str) -> str:
        """Return the bitmap filter predicate. Each differing bit implies at least one word unique to one line."""
        return f"{self.bottom + self.top}L * bit_count({left} ^ {right}) <= {self.bottom - self.top}L * ({total_size})"

    def halves_allow(self, left_alias: str, right_alias: str, total_size: str) -> str:
        """Return the 128-bit form of `bitmaps_allow` for two long lines, counting each vocabulary half separately."""
        half_xor, full_xor = (
            f"{left_alias}.{name} ^ {right_alias}.{name}"
            for name in ("half_bitmap", "bitmap")
        )
        distance = (
            f"coalesce(bit_count({half_xor}) + bit_count({half_xor} ^ {full_xor}), 0)"
        )
        return f"{self.bottom + self.top}L * {distance} <= {self.bottom - self.top}L * ({total_size})"


def frequency_level(count: float) -> int:
    return int(LEVELS_PER_DOUBLING * math.log2(max(count, 1)))


def explode_lines(texts: DataFrame) -> DataFrame:
    return texts.selectExpr(
        "doc_id", r"posexplode(split(text, '\n')) AS (line_no, line)"
    )


def distinct_words(line: str) -> str:
    """Build the SQL expression for the distinct words of a text that contains no line feeds."""
    normalised = (
        rf"IF({has_other_whitespace(line)}, regexp_replace({line}, r'\s', ' '), {line})"
    )
    return f"array_except(split({normalised}, ' '), array(''))"


def build_hashed_word_sets(texts: DataFrame) -> DataFrame:
    """Return each line's key, its `DIGEST_COLUMNS` and the hash `codes` of its distinct words."""
    return explode_lines(texts).selectExpr(
        "doc_id",
        "line_no",
        *(
            f"xxhash64({seed}, line) AS {column}"
            for seed, column in enumerate(DIGEST_COLUMNS)
        ),
        f"transform({distinct_words('line')}, word -> hash(word)) AS codes",
    )


def build_rarity_lookup(word_sets: DataFrame, store: Store) -> Column:
    """Count the words from `build_hashed_word_sets` by bucket; return the array of offsets that map hashes to tokens."""
    spark = word_sets.sparkSession
    # Every task shuffles a partial count for nearly every bucket, so fewer, larger tasks are cheaper.
    num_partitions = max(
        settings.get_parallelism(spark) // 4, spark.sparkContext.defaultParallelism
    )
    words = word_sets.coalesce(num_partitions).selectExpr("explode(codes) AS code")
    with settings.overridden(spark, _FAST_HASH_MAP_BITS_CONF, str(_BUCKET_BITS)):
        counts = store(words.groupBy(F.expr(f"{_BUCKET_EXPR} AS bucket")).count())
    return _build_offset_table(counts)


def build_line_summaries(
    word_sets: DataFrame, rarity_lookup: Column, jaccard: JaccardBounds
) -> DataFrame:
    """Compute the size, bitmaps and token prefix of each line from `build_hashed_word_sets`."""
    # Spark sorts numeric arrays much faster when the elements are non-nullable.
    tokens = (
        f"transform(codes, code -> coalesce(get(offsets, {_BUCKET_EXPR}), 0L) + code)"
    )
    # A shift uses only the lowest six bits of a hash code, so the seventh is free to select the half.
    half_bitmap = "aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft(bigint(shiftright(code, 6) & 1), code))"
    return word_sets.withColumn("offsets", rarity_lookup).selectExpr(
        "doc_id",
        "line_no",
        "size(codes) AS size",
        "aggregate(codes, 0L, (bits, code) -> bits ^ shiftleft(1L, code)) AS bitmap",
        f"IF(size(codes) >= {_LONG_LINE_THRESHOLD}, {half_bitmap}, NULL) AS half_bitmap",
        f"slice(sort_array({tokens}), 1, {jaccard.probing_prefix('size(codes)')}) AS prefix",
    )


def _build_offset_table(counts: DataFrame) -> Column:
    """Map each bucket to the midpoint of its level's token range. Empty buckets, never looked up, are backfilled."""
    page_sentinels = counts.sparkSession.range(
        _BUCKETS_PER_PAGE - 1, _NUM_BUCKETS, _BUCKETS_PER_PAGE, 1
    )
    # Entries sort by position within the page, then by descending level, so the end-of-page sentinel comes last.
    entries = counts.union(page_sentinels.selectExpr("int(id)", "1L")).selectExpr(
        f"bucket DIV {_BUCKETS_PER_PAGE} AS page",
        f"(bucket % {_BUCKETS_PER_PAGE} + 1) * 128 + 127 - int({LEVELS_PER_DOUBLING} * log2(count)) AS entry",
    )
    backfilled = """flatten(transform(entries, (entry, i) ->
        array_repeat(tinyint(127 - entry % 128), int(entry DIV 128 - coalesce(get(entries, i - 1), 0) DIV 128))))"""
    pages = aggregate(entries, ["page"], {"entries": "sort_array(collect_list(entry))"})
    levels = "flatten(sort_array(collect_list(struct(page, levels))).levels)"
    offsets = (
        f"transform({levels}, level -> shiftleft(2L * level + 1, {LEVEL_SHIFT - 1}))"
    )
    return (
        pages.selectExpr("page", f"{backfilled} AS levels").selectExpr(offsets).scalar()
    )
