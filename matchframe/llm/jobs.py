"""Jobs that run the operators on a data directory. Each returns a compact, auditable row per document or chunk."""

from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import double, string
from matchframe.llm import chat
from matchframe.llm.corpus import read_benchmark, read_documents, split_words
from matchframe.llm.decontamination import (
    compute_benchmark_overlap,
    compute_overlap_from_index,
)
from matchframe.llm.exact_dedup import exact_duplicate_groups
from matchframe.llm.html_extraction import (
    extract_main_text,
    fit_block_labeller,
    load_labeller,
    save_labeller,
)
from matchframe.llm.language_id import fit_language_model, identify_languages
from matchframe.llm.line_dedup import remove_similar_lines
from matchframe.llm.packing import (
    Limits,
    assemble_sequences,
    split_masked_examples,
    split_documents,
    assign_to_sequences,
)
from matchframe.llm.phrase_index import PhraseIndex
from matchframe.llm.saved_models import model_exists
from matchframe.llm.secret_scan import INFERRED, PATTERNS, scan_secrets
from matchframe.llm.simhash import near_duplicate_groups
from matchframe.llm.source_divergence import (
    compute_divergence_from_counts,
    source_divergence,
    term_counts,
)
from matchframe.llm.substring_dedup import remove_repeated_spans
from matchframe.llm.token_files import read_token_files, write_token_files
from matchframe.llm.whitening import (
    Whitening,
    fit_whitening,
    quantize_vectors,
    scaled_square_distance,
)
from matchframe.operators.running import add_row_numbers
from matchframe.sources.folders import (
    resolve_output_folder,
    read_metadata,
    write_metadata,
)
from matchframe.sources.tables import materialize, compute_file_metadata_digest
from matchframe.streaming.sinks import append_stream

_IS_HELD_OUT = "crc32(string(doc_id)) % 3 = 1"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the smallest id with the same whitespace-normalized text."""
    return exact_duplicate_groups(read_documents(spark, data_dir))


def repeated_spans(spark: SparkSession, data_dir: str, window: int = 20) -> DataFrame:
    """Count the words in each document that duplicate earlier text, and hash the remaining words."""
    cleaned = remove_repeated_spans(read_documents(spark, data_dir), window)
    return cleaned.selectExpr(
        "doc_id",
        "n_words",
        "n_removed",
        f"sha2(concat_ws(' ', {split_words('text')}), 256) AS kept_sha256",
    )


def benchmark_contamination(
    spark: SparkSession,
    data_dir: str,
    window: int = 13,
    min_share: float = 0.05,
    index_dir: str | None = None,
) -> DataFrame:
    """Return each document's benchmark overlap and a digest of the matching item ids.

    If `index_dir` is set, the index is persisted there and reused for later benchmarks until the documents change.
    """
    docs = read_documents(spark, data_dir)
    benchmark = read_benchmark(spark, data_dir)
    if index_dir:
        digest = compute_file_metadata_digest(spark, data_dir, "documents")
        if read_metadata(spark, index_dir) != digest:
            write_metadata(spark, index_dir, None)
            PhraseIndex.write(docs, index_dir)
            write_metadata(spark, index_dir, digest)
        overlap = compute_overlap_from_index(
            PhraseIndex.read(spark, index_dir), benchmark, window, min_share
        )
    else:
        overlap = compute_benchmark_overlap(docs, benchmark, window, min_share)
    return overlap.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(concat_ws(',', sort_array(CAST(item_ids AS array<string>))), 256) AS items_sha256",
        "contaminated",
    )


def formatted_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the turns in `conversations` as training text, with the spans of the assistant's responses."""
    return chat.format_conversations(
        chat.turns_to_events(spark.read.parquet(f"{data_dir}/conversations.parquet"))
    )


def document_languages(
    spark: SparkSession, data_dir: str, examples_per_side: int = 1000
) -> DataFrame:
    """Predict each document's language. A third of the documents are marked `held_out` and excluded from training."""
    docs = read_documents(spark, data_dir)
    model = fit_language_model(docs.filter(f"NOT ({_IS_HELD_OUT})"), examples_per_side)
    return identify_languages(docs, model).selectExpr(
        "doc_id", f"{_IS_HELD_OUT} AS held_out", "lang_pred", "score"
    )


def packed_conversations(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 1,
    tokens: int = Limits.tokens,
    segments: int = Limits.segments,
    loss_tokens: int = Limits.loss_tokens,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack the rendered `conversations` into sequences, masked so only assistant tokens contribute to the loss."""
    limits = Limits(tokens, segments, loss_tokens)
    chats = add_row_numbers(
        materialize(formatted_conversations(spark, data_dir)),
        [],
        ["conv_id", "part"],
        "doc_id",
    )
    chunks = split_masked_examples(materialize(chats), end_id, limits, tokenizer_file)
    return assemble_sequences(assign_to_sequences(chunks, limits), tokens, end_id)


def packed_pieces(
    spark: SparkSession,
    data_dir: str,
    end_id: int = 1,
    tokens: int = Limits.tokens,
    segments: int = Limits.segments,
    loss_tokens: int = Limits.loss_tokens,
    prompt_column: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Pack all documents into sequences (2,048 tokens by default) and return each chunk's sequence id and offset."""
    limits = Limits(tokens, segments, loss_tokens)
    chunks = split_documents(
        read_documents(spark, data_dir), end_id, limits, prompt_column, tokenizer_file
    )
    assignments = assign_to_sequences(
        chunks.selectExpr("* EXCEPT (ids)", "crc32(ids) AS ids_crc32"), limits
    )
    return assignments.select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )


def stored_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    end_id: int = 0,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents as token files under `tokens`, then read back each document's offset and checksum."""
    tokens_dir = f"{resolve_output_folder(spark, output_dir, 'stored_tokens')}/tokens"
    write_token_files(
        read_documents(spark, data_dir), tokens_dir, end_id, tokenizer_file
    )
    return read_token_files(spark, tokens_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the credentials in each document as `kind:start:end`, with counts and a digest of the pattern matches.

    Pattern spans cover the full match, so the span of an assignment starts at its keyword.
    """

    def format_spans(spans_expr: str) -> str:
        return f"concat_ws(',', transform({spans_expr}, span -> concat_ws(':', span.kind, span.start, span.end)))"

    pattern_spans = f"filter(spans, span -> span.kind != '{INFERRED}')"
    kinds = ", ".join(map(string, [*PATTERNS, INFERRED]))
    full_span = f"""struct(span.match_start AS start, array_position(array({kinds}), span.kind) AS place,
        span.kind AS kind, span.end AS end)"""
    scanned = scan_secrets(read_documents(spark, data_dir))
    return scanned.selectExpr(
        "doc_id", f"sort_array(transform(spans, span -> {full_span})) AS spans"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in PATTERNS
        ),
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, radius: int = 3
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words, radius
    )
    return groups.selectExpr(
        "doc_id", "format_string('%016x', fingerprint) AS fingerprint", "component_id"
    )


def deduplicated_lines(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Remove near-duplicates of earlier lines from each document's text, and list the removed lines."""
    return remove_similar_lines(read_documents(spark, data_dir), threshold)


def page_texts(
    spark: SparkSession,
    data_dir: str,
    examples: int = 400,
    model_dir: str | None = None,
) -> DataFrame:
    """Extract the main text of each row in `pages`, using a labeller fitted on at most `examples` of them.

    If `model_dir` is set, the first run saves the labeller there and later runs load it without retraining.
    """
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    if model_dir and not model_exists(spark, model_dir):
        save_labeller(spark, fit_block_labeller(pages, examples=examples), model_dir)
    labeller = (
        load_labeller(spark, model_dir)
        if model_dir
        else fit_block_labeller(pages, examples=examples)
    )
    extracted = extract_main_text(pages, labeller)
    return extracted.selectExpr(
        "page_id",
        "url",
        "text",
        "bigint(length(text)) AS n_chars",
        "n_blocks",
        "n_kept",
    )


def whitened_embeddings(
    spark: SparkSession, data_dir: str, components: int = 4, grid_steps: int = 256
) -> DataFrame:
    """Quantize and whiten `embeddings`, returning one row per vector and component.

    Vectors are rounded down to a grid and deduplicated before fitting, so duplicates count once among
    the `n` fitted points. `deviation` is a vector's squared distance from their mean, times n squared.
    `identity_error` measures how far the covariance of the whitened points is from the identity matrix.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet").select(
        "vec_id", "embedding"
    )
    quantized = quantize_vectors(embeddings, steps=grid_steps)
    points = materialize(quantized.select("embedding").distinct())
    model = fit_whitening(points, components=components)
    whitened = model.transform(quantized).selectExpr(
        "*", f"{scaled_square_distance(points)} AS deviation"
    )
    return whitened.selectExpr(
        "vec_id", "deviation", "posexplode(whitened) AS (place, whitened)"
    ).selectExpr(
        "vec_id",
        "place + 1 AS component",
        f"{model.rows}L AS n",
        "deviation",
        "whitened",
        f"double(get(array({', '.join(map(double, model.explained()))}), place)) AS explained",
        f"{double(model.identity_error(points))} AS identity_error",
    )


def whitened_vectors(
    spark: SparkSession,
    data_dir: str,
    components: int = 32,
    model_dir: str | None = None,
) -> DataFrame:
    """Whiten each valid row of `embeddings` to at most `components` dimensions, without quantization.

    If `model_dir` is set, the first run saves the model there. Later runs apply it in a single pass
    without refitting, so vectors from all runs share the same space.
    """
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    if model_dir and not model_exists(spark, model_dir):
        fit_whitening(embeddings, components=components).save(spark, model_dir)
    model = (
        Whitening.load(spark, model_dir)
        if model_dir
        else fit_whitening(embeddings, components=components)
    )
    return model.transform(embeddings).select("vec_id", "whitened")


def divergent_sources(
    spark: SparkSession, data_dir: str, min_documents: int = 30, top_terms: int = 50
) -> DataFrame:
    """For each language and source, rank the other sources by distance and list its most overrepresented terms."""
    return source_divergence(
        read_documents(spark, data_dir), min_documents, top_terms=top_terms
    )


def refreshed_divergence(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    min_documents: int = 30,
    top_terms: int = 50,
) -> DataFrame:
    """Compute `divergent_sources` incrementally, reading only new files.

    Terms from each new `documents` file are appended to `term_counts` exactly once, even across restarts.
    Document ids must be unique, and processed files must not change.
    """
    reader = spark.readStream.schema(read_documents(spark, data_dir).schema)
    # The streaming file source only accepts a single file if its path is a glob pattern.
    docs_stream = reader.parquet(f"{data_dir}/{{documents.parquet}}")
    output_path = resolve_output_folder(spark, output_dir, "refreshed_divergence")
    counts = append_stream(term_counts(docs_stream), output_path, "term_counts")
    return compute_divergence_from_counts(counts, min_documents, top_terms=top_terms)


JOBS = {
    job.__name__: job
    for job in (
        exact_duplicates,
        repeated_spans,
        deduplicated_lines,
        near_duplicates,
        benchmark_contamination,
        document_languages,
        secret_spans,
        formatted_conversations,
        packed_pieces,
        packed_conversations,
        stored_tokens,
        page_texts,
        whitened_embeddings,
        whitened_vectors,
        divergent_sources,
        refreshed_divergence,
    )
}
