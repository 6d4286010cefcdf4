"""Extract the main text of web pages with a recurrent block labeller.

A bidirectional LSTM classifies each block from its tag paths and hashed words, using the whole page
as context, as in Leonhardt et al., "Boilerplate Removal using a Neural Sequence Labeling
Model" (2020). No other filter is applied to visible blocks.

Training needs no manual labels. Pages whose markup identifies the article are weakly labelled from
that markup and used both with and without their region features. `page_layouts` adds synthetic
layouts for which the crawl may have no labels.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from matchframe.functions.sql import quoted
from matchframe.llm.arrays import lengths_to_offsets, split_batches
from matchframe.llm.corpus import limit_arrow_batch_size
from matchframe.llm.html_blocks import (
    ARTICLE,
    CONTENT,
    REGION_FEATURE_SLICE,
    NUM_FEATURES,
    Block,
    blocks_of,
    vectors_of,
)
from matchframe.llm.lstm import BiLstm, Example, train
from matchframe.llm.page_layouts import SyntheticPage
from matchframe.llm.saved_models import load_arrays, save_arrays
from matchframe.operators.columns import require_columns

# Longer pages are split into consecutive chunks to bound the size of a training example.
_BLOCKS_PER_EXAMPLE = 96
_MAX_BATCH_BYTES = 1 << 20
_MODEL_KIND = f"block labeller with {NUM_FEATURES} inputs"


def extract_main_text(
    pages: DataFrame, labeller: BiLstm | None = None, separator: str = " "
) -> DataFrame:
    """Extract the main text from each page's `html`, returning `page_id`, `url`, `text`, `n_blocks` and `n_kept`.

    Main-text blocks are joined with `separator` in page order, with character references decoded and
    whitespace collapsed to single spaces. If no labeller is given, one is fitted on `pages`.

    Null pages, empty pages and pages without an article produce empty text. Malformed markup is parsed
    on a best-effort basis, invalid UTF-8 is replaced with U+FFFD, and each page is labelled as a single
    sequence regardless of length. Each input row produces one output row, including duplicates and rows
    with a null id or URL. Other columns are ignored. Empty input returns no rows.
    """
    require_columns(pages, ["page_id", "url", "html"], "pages")
    html_expr = "make_valid_utf8(coalesce(string(html), '')) AS html"
    normalized_pages = pages.selectExpr(
        "bigint(page_id) AS page_id", "string(url) AS url", html_expr
    )
    return limit_arrow_batch_size(normalized_pages).mapInArrow(
        partial(_extract_batches, labeller or fit_block_labeller(pages), separator),
        "page_id long, url string, text string, n_blocks long, n_kept long",
    )


def fit_block_labeller(
    pages: DataFrame,
    main_text_col: str | None = None,
    examples: int = 400,
    practice_pages: int = 1200,
    units: int = 24,
    steps: int = 700,
) -> BiLstm:
    """Train on up to `examples` hash-sampled block sequences, plus `practice_pages` synthetic pages.

    `main_text_col` optionally names a column of ground-truth text. Where it is not null, labels are
    derived from it instead of the markup.
    """
    require_columns(pages, ["html"], "pages")
    truth_expr = f"make_valid_utf8(string({quoted(main_text_col) if main_text_col else 'NULL'})) AS truth"
    # Parse only about twice as many pages as needed. Hash the id too, so duplicates are sampled independently.
    hash_expr = f"xxhash64({'page_id, ' if 'page_id' in pages.columns else ''}html)"
    sampled_pages = pages.filter(
        f"html IS NOT NULL AND pmod({hash_expr}, {max(pages.count(), 1)}) < {2 * examples}"
    )
    sequences = limit_arrow_batch_size(
        sampled_pages.selectExpr("make_valid_utf8(string(html)) AS html", truth_expr)
    ).mapInArrow(_build_labelled_sequences, "inputs binary, labels binary")
    sample = (
        sequences.selectExpr("xxhash64(inputs, labels) AS draw", "*")
        .orderBy("draw")
        .limit(examples)
    )
    model_weights = sample.selectExpr(
        "sort_array(collect_list(struct(*))) AS sample"
    ).mapInArrow(
        partial(_fit_partition, practice_pages, units, steps),
        "shape array<long>, weights binary",
    )
    return BiLstm(
        *(
            np.frombuffer(row.weights, np.float32).reshape(row.shape)
            for row in model_weights.collect()
        )
    )


def save_labeller(spark: SparkSession, labeller: BiLstm, model_dir: str) -> None:
    """Save a labeller so later crawls can be processed consistently without retraining."""
    save_arrays(spark, model_dir, _MODEL_KIND, labeller._asdict())


def load_labeller(spark: SparkSession, model_dir: str) -> BiLstm:
    return BiLstm(**load_arrays(spark, model_dir, _MODEL_KIND))


def predict_main_blocks(labeller: BiLstm, pages: list[list[Block]]) -> list[list[str]]:
    """Return, for each page, the texts of the blocks classified as main text."""
    lengths = np.array(list(map(len, pages)))
    predictions = (
        labeller.scores(np.concatenate(list(map(vectors_of, pages))), lengths) > 0
    )
    return [
        [block.text for block, is_main in zip(blocks, predictions[start:]) if is_main]
        for blocks, start in zip(pages, lengths_to_offsets(lengths))
    ]


def _extract_batches(
    labeller: BiLstm, separator: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["html"], _MAX_BATCH_BYTES):
        pages = list(map(blocks_of, batch["html"].to_pylist()))
        main_blocks = predict_main_blocks(labeller, pages)
        yield pa.record_batch(
            {
                "page_id": batch["page_id"],
                "url": batch["url"],
                "text": pa.array(map(separator.join, main_blocks), batch["html"].type),
                "n_blocks": list(map(len, pages)),
                "n_kept": list(map(len, main_blocks)),
            }
        )


def _fit_partition(
    practice_pages: int, units: int, steps: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    (batch,) = batches
    training_examples = list(map(_make_synthetic_example, range(practice_pages)))
    for sequence in batch["sample"][0].as_py():
        inputs, labels = (
            np.frombuffer(sequence[name], np.float32) for name in ("inputs", "labels")
        )
        features = inputs.reshape(-1, NUM_FEATURES)
        masked_features = inputs.reshape(-1, NUM_FEATURES).copy()
        masked_features[:, REGION_FEATURE_SLICE] = 0
        training_examples += [
            Example(features, labels),
            Example(masked_features, labels),
        ]
    if not training_examples:
        raise ValueError("no page is labelled, so at least one practice page is needed")
    for weights in train(training_examples, units, steps):
        yield pa.record_batch(
            {"shape": [weights.shape], "weights": [weights.tobytes()]}
        )


def _build_labelled_sequences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for page in (page for batch in batches for page in batch.to_pylist()):
        blocks = blocks_of(page["html"])
        labels = (
            _labels_from_markup(blocks)
            if page["truth"] is None
            else _labels_from_text(blocks, page["truth"])
        )
        inputs = vectors_of(blocks)
        labels = np.array(labels, np.float32)
        for start in range(0, len(labels), _BLOCKS_PER_EXAMPLE):
            chunk = slice(start, start + _BLOCKS_PER_EXAMPLE)
            yield pa.record_batch(
                {
                    "inputs": [inputs[chunk].tobytes()],
                    "labels": [labels[chunk].tobytes()],
                }
            )


def _labels_from_markup(blocks: list[Block]) -> list[float]:
    """Label blocks 1 in the article (falling back to main content), 0 in boilerplate regions, and NaN elsewhere.

    Return an empty list if the markup identifies neither an article nor main content.
    """
    block_regions = [block.parts() for block in blocks]
    for target in (ARTICLE, CONTENT):
        labels = [
            0 if regions - {ARTICLE, CONTENT} else 1 if target in regions else np.nan
            for regions in block_regions
        ]
        if 1 in labels:
            return labels
    return []


def _labels_from_text(blocks: list[Block], ground_truth: str) -> list[float]:
    """Align blocks with the ground-truth text in order, labelling matches 1 and all other blocks 0."""
    ground_truth = f" {' '.join(ground_truth.split())} "
    offset = 0
    labels = []
    for block in blocks:
        # Short blocks such as menu entries can match anywhere by chance, so only match them at the current offset.
        end = None if block.text.count(" ") >= 4 else offset + len(block.text) + 2
        start = ground_truth.find(f" {block.text} ", offset, end)
        offset = offset if start < 0 else start + len(block.text) + 1
        labels.append(float(start >= 0))
    return labels


def _make_synthetic_example(seed: int) -> Example:
    page = SyntheticPage(seed)
    blocks = blocks_of(page.html)
    return Example(
        vectors_of(blocks),
        np.array([block.text in page.article for block in blocks], np.float32),
    )
