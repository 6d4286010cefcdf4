"""Shared helpers for document operators: null and duplicate id handling, word splitting and sampling."""

import string
from collections.abc import Sequence
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.functions.sql import key_hash, quote_columns, quoted
from matchframe.operators.columns import require_columns
from matchframe.operators.joins import join_lookup
from matchframe.sources.tables import Store

_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

_deduplicated_dfs: WeakSet[DataFrame] = WeakSet()


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/benchmark.parquet")


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, preserving all columns.

    Rows with a null id are dropped. For duplicate ids, the row whose text sorts last is kept. The id
    column is checked first, so texts are only shuffled if there are duplicates. DataFrames already
    returned by this function skip the check.
    """
    if docs in _deduplicated_dfs:
        return docs
    require_columns(docs, ["doc_id", "text"], "documents")
    valid_df = docs.filter("doc_id IS NOT NULL")
    if valid_df.groupBy("doc_id").count().filter("count > 1").count():
        max_row = F.expr("max_by(row, struct(row.text, to_json(row))) AS row")
        valid_df = (
            wrap_rows_in_struct(valid_df).groupBy("doc_id").agg(max_row).select("row.*")
        )
    _deduplicated_dfs.add(valid_df)
    return valid_df


def wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a `row` struct of all columns, to avoid name collisions with intermediate columns."""
    return docs.selectExpr("doc_id", "struct(*) AS row")


def select_texts(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and select `doc_id` and `text`, replacing null text with an empty string."""
    return deduplicate_by_doc_id(docs).selectExpr(
        "bigint(doc_id) AS doc_id", "coalesce(string(text), '') AS text"
    )


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 3 MB unless already configured, and return `df` unchanged.

    By default Spark sends 10,000 documents per batch, and both the JVM and Python hold several copies.
    """
    if df.sparkSession.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        df.sparkSession.conf.set(_MAX_BATCH_BYTES_CONF, "3m")
    return df


def filter_documents_by_id(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the deduplicated documents whose `doc_id` is in `ids_df`, with their columns unchanged."""
    return (
        wrap_rows_in_struct(deduplicate_by_doc_id(docs))
        .join(ids_df.select("doc_id"), "doc_id", "left_semi")
        .select("row.*")
    )


def split_words(text: str) -> str:
    """Build an expression that splits a column into non-empty words on ASCII whitespace."""
    return f"array_remove(split({whitespace_to_spaces(text)}, ' '), '')"


def whitespace_to_spaces(text: str) -> str:
    """Build an expression that replaces ASCII whitespace with spaces, so splitting can avoid a slow regex."""
    return rf"IF({has_other_whitespace(text)}, regexp_replace({text}, r'\s', ' '), replace({text}, '\n', ' '))"


def has_other_whitespace(text: str) -> str:
    """Build an expression that checks for ASCII whitespace other than spaces and line feeds."""
    return " OR ".join(f"contains({text}, char({code}))" for code in b"\t\v\f\r")


def ascii_lower(text: str) -> str:
    """Build an expression that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"


def sample_per_label(
    df: DataFrame, label_col: str, keys: Sequence[str], sample_size: int, store: Store
) -> DataFrame:
    """Sample up to `sample_size` rows per non-null label by the hash of `keys`, numbered from 1 in `draw`.

    Each label is downsampled to about twice the sample size before the shuffle, so frequent labels
    don't cause partition skew.
    """
    counted_df = join_lookup(
        df,
        df.groupBy(label_col).agg(F.count("*").alias("_rows")),
        [label_col],
        store=store,
    )
    hash_fraction = f"shiftrightunsigned({key_hash(keys)}, 11) / {2**53}D"
    window_spec = f"PARTITION BY {quoted(label_col)} ORDER BY {hash_fraction}, {quote_columns(keys)}"
    return (
        counted_df.filter(f"{hash_fraction} * _rows < {2 * max(sample_size, 16)}")
        .selectExpr("* EXCEPT (_rows)", f"row_number() OVER ({window_spec}) AS draw")
        .filter(f"draw <= {sample_size}")
    )
