"""Drop Parquet rows by file position to avoid shuffling wide rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe import settings
from matchframe.operators.grouping import aggregate

# Identify a row by source file and row index. Only valid on DataFrames read directly from files.
POSITION_EXPRS = {
    "_file": "xxhash64(_metadata.file_path)",
    "_position": "_metadata.row_index",
}


def drop_positions(rows: DataFrame, positions: DataFrame, row_count: int) -> DataFrame:
    """Remove rows whose `POSITION_EXPRS` values appear in `positions`, then drop the position columns.

    Positions are encoded as deletion bitmaps, with 64 words per block of rows in a file. The bitmaps are broadcast
    if `row_count` bits (one per input row) fit in `settings.BROADCAST_BYTES`; otherwise a sort-merge join is used.
    """
    block_keys = ["_file", "_stretch"]
    bit_index = "int(_position % 64)"
    index_exprs = [
        "_position DIV (64 * 64) AS _stretch",
        "int(_position DIV 64 % 64) AS _word",
    ]
    words = aggregate(
        positions.selectExpr("*", *index_exprs),
        [*block_keys, "_word"],
        {"bits": f"bit_or(shiftleft(1L, {bit_index}))"},
    )
    bitmaps = aggregate(
        words,
        block_keys,
        {"words": "map_from_entries(collect_list(struct(_word, bits)))"},
    ).selectExpr(
        *block_keys,
        "transform(sequence(0, 63), word -> coalesce(try_element_at(words, word), 0L)) AS _marks",
    )
    can_broadcast = row_count / 8 <= settings.BROADCAST_BYTES.value(rows.sparkSession)
    joined = rows.selectExpr("*", *index_exprs).join(
        F.broadcast(bitmaps) if can_broadcast else bitmaps.hint("merge"),
        block_keys,
        "left",
    )
    filtered = joined.filter(
        f"_marks IS NULL OR bit_get(_marks[_word], {bit_index}) = 0"
    )
    return filtered.drop(*POSITION_EXPRS, "_stretch", "_word", "_marks")
