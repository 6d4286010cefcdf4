"""Five-stage pipeline that turns raw documents into packed training data using `matchframe.llm`.

Each stage takes a Spark session, the previous stage's output, and the data directory. All but the last
return the `documents` columns and pass extra columns through unchanged. Every stage drops rows with a
null id, deduplicates by id, processes texts without truncation, and returns no rows for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.llm.corpus import read_benchmark, read_documents
from matchframe.llm.decontamination import drop_contaminated
from matchframe.llm.language_id import fit_language_model, filter_by_language
from matchframe.llm.line_dedup import deduplicate_document_lines
from matchframe.llm.packing import split_documents, assign_to_sequences
from matchframe.llm.simhash import drop_near_duplicates
from matchframe.sources.folders import (
    resolve_output_folder,
    read_metadata,
    scratch_scope,
    write_metadata,
)
from matchframe.sources.tables import compute_file_metadata_digest, write_table

EOS_TOKEN_ID = 1


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a language model on `lang` and drop documents with no letters or no confident prediction.

    Null and empty texts are dropped; duplicate texts are not deduplicated. Rows without `lang` are
    excluded from training but still classified.
    """
    return filter_by_language(docs, fit_language_model(docs))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicate lines, drop documents left with no words, and recompute `n_chars`.

    Null, empty and blank texts pass through unchanged. Among identical non-blank texts, the lowest id is kept.
    """
    deduped_df = deduplicate_document_lines(docs)
    return (
        deduped_df.withColumn("n_chars", F.length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each SimHash cluster (3-word shingles, Hamming distance of at most 3).

    Null, empty and blank texts all have fingerprint zero, so only the first of them is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with the `benchmark` table.

    Null and empty texts are kept. Duplicate texts are either all kept or all dropped.
    """
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Split documents into chunks of token ids and pack them into 2,048-token sequences.

    A null or empty text yields one chunk with only the EOS token. Duplicate texts are all packed,
    and other columns are ignored.
    """
    packed_df = assign_to_sequences(split_documents(docs, EOS_TOKEN_ID))
    return packed_df.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", deduplicate_lines),
    ("simhash_dedup", deduplicate_documents),
    ("decontamination", decontaminate),
    ("packing", pack_sequences),
]
# Input tables, keyed by the first stage that depends on them.
_INPUTS = {"language_id": ["documents"], "decontamination": ["benchmark"]}


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, writing each result to an output subdirectory named after its stage.

    Each completed stage records its lineage: the stages and input files that produced it. A rerun with
    the same `output_dir` skips stages whose lineage is unchanged. The pipeline therefore resumes after
    an interruption, restarts if the documents change, and reruns only the last two stages if the
    benchmark changes.
    """
    output_root = resolve_output_folder(spark, output_dir, "corpus_pipeline")
    docs = read_documents(spark, sf_dir)
    lineage = []
    for name, stage in STAGES:
        stage_dir = f"{output_root}/{name}"
        lineage += [
            name,
            *(
                compute_file_metadata_digest(spark, sf_dir, table)
                for table in _INPUTS.get(name, [])
            ),
        ]
        if read_metadata(spark, stage_dir) != lineage:
            with scratch_scope(spark):
                write_table(stage(spark, docs, sf_dir), stage_dir)
            write_metadata(spark, stage_dir, lineage)
        docs = spark.read.parquet(stage_dir)
    return docs
