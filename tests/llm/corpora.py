"""Small synthetic corpora for the tests."""

import random

from matchframe.sources.tables import materialize, create_small_dataframe

# Column names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = "row words count digest start offset lines kept spans fingerprint score found term ids".split()


def make_documents(spark, texts, partitions=3):
    """Create a documents DataFrame from a list of texts (IDs start at 0) or a mapping of IDs to texts."""
    rows = list(texts.items() if isinstance(texts, dict) else enumerate(texts))
    return table(spark, rows, "doc_id long, text string", partitions)


def table(spark, rows, schema, partitions=3):
    column_types = dict(column.split() for column in schema.split(", "))
    return materialize(
        create_small_dataframe(spark, rows, column_types).repartition(partitions)
    )


def random_words(seed, num_words, vocab_size=10**6):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocab_size)}" for _ in range(num_words)]


def random_text(seed, num_words, vocab_size=10**6):
    return " ".join(random_words(seed, num_words, vocab_size))


# Expected texts from `make_edge_case_documents` after dropping null IDs and deduplicating by ID.
EDGE_CASE_TEXTS = {
    -5: random_text(1, 30),
    1: None,
    2: "",
    3: " \t\n\x0b\x0c\r ",
    4: random_text(1, 30),
    5: "Ünï cödé no-break 漢字 🙂\x00 end",
    6: "\n".join(random_text(seed, 400) for seed in range(100, 150)),
    7: "repeated row",
    8: "the greater text",
    2**40: "x" * 50_000,
}


def make_edge_case_documents(spark):
    """Create documents covering nulls, empty, identical and very long texts, duplicate rows and IDs, and column name collisions."""
    rows = [
        *EDGE_CASE_TEXTS.items(),
        (7, "repeated row"),
        (8, "a lesser text"),
        (8, None),
        (None, "no id"),
        (None, None),
    ]
    conflicting_exprs = [
        f"IF(doc_id % 2 = 0, NULL, '{name}') AS {name}" for name in CONFLICTING_COLUMNS
    ]
    return table(spark, rows, "doc_id long, text string").selectExpr(
        "*", *conflicting_exprs
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
