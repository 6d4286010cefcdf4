"""Detect credentials using regex patterns and formats inferred from labelled credentials.

A string's *shape* replaces each character with its character class. A probabilistic automaton is
inferred from the shapes of each kind of credential. Every token at least as long as some labelled
credential is then scored by its log-likelihood ratio against a background model of ordinary text.
Only shapes are persisted, shuffled or kept in the model, never raw credentials.
"""

import json
import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from matchframe.llm.arrays import to_bytes_and_offsets, split_batches
from matchframe.llm.automata import END_SYMBOL, Automaton, infer_transitions
from matchframe.llm.corpus import (
    limit_arrow_batch_size,
    sample_per_label,
    select_texts,
    deduplicate_by_doc_id,
)
from matchframe.operators.columns import require_columns
from matchframe.operators.grouping import aggregate
from matchframe.sources.tables import scratch_tables

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]{14,})", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
INFERRED = "inferred"

# Character classes by symbol. Hexadecimal letters are kept separate from other letters.
_CHAR_CLASSES = {
    "0": string.digits,
    "a": string.ascii_lowercase[:6],
    "z": string.ascii_lowercase[6:],
    "A": string.ascii_uppercase[:6],
    "Z": string.ascii_uppercase[6:],
    **{char: char for char in "+/_.=-"},
}
_CHARACTERS = "".join(_CHAR_CLASSES.values())
_CLASS_SYMBOLS = "".join(symbol * len(chars) for symbol, chars in _CHAR_CLASSES.items())
_TO_SHAPE = str.maketrans(_CHARACTERS, _CLASS_SYMBOLS)
# A candidate token is a run of these characters, excluding leading and trailing periods.
_EDGE = "[A-Za-z0-9+/_=-]"
_INNER = "[A-Za-z0-9+/_.=-]"

# Each kind's threshold targets this recall on held-out values, then is clipped to `_THRESHOLDS`.
_TARGET_RECALL = 0.98
# Threshold bounds in bits. Under the background model, at most one in 2 ** b tokens scores b bits or more.
_THRESHOLDS = (10.0, 24.0)
_HELD_OUT_EVERY = 5
_MAX_KINDS = 256
_MAX_BATCH_BYTES = 1 << 20
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "format": pa.string(),
        "bits": pa.float64(),
        "match_start": pa.int64(),
    }
)
_FITTED_FORMAT_SCHEMA = (
    "kind string, transitions string, min_bits double, recall double"
)


class CredentialFormat(NamedTuple):
    """The fitted format of one credential kind: its automaton, minimum length, score threshold and held-out `recall`."""

    automaton: Automaton
    min_length: int
    min_bits: float
    recall: float | None


@dataclass(frozen=True, eq=False)
class CredentialModel:
    """The format of each credential kind, and a background automaton for ordinary text tokens."""

    kinds: dict[str, CredentialFormat]
    ordinary: Automaton

    def best(self, shape: str) -> tuple[float, str] | None:
        """Return the log-likelihood ratio in bits and the name of the best matching kind, or None if none matches."""
        background_score = self.ordinary.log_likelihood(shape)
        matches = (
            (bits, kind)
            for kind, (automaton, min_length, min_bits, _) in self.kinds.items()
            if len(shape) >= min_length
            and (bits := automaton.log_likelihood(shape) - background_score) >= min_bits
        )
        return max(matches, default=None)

    def candidates(self, text: str) -> Iterator[re.Match]:
        """Yield the tokens that meet the minimum length of at least one kind."""
        if self.kinds:
            min_length = min(kind.min_length for kind in self.kinds.values())
            yield from re.finditer(
                f"(?<!{_EDGE})(?={_INNER}{{{min_length}}}){_EDGE}(?:{_INNER}*{_EDGE})?",
                text,
            )


def scan_secrets(docs: DataFrame, formats: CredentialModel | None = None) -> DataFrame:
    """Return each document's `doc_id` and secret `spans`, sorted by start and then in `PATTERNS` order.

    A span has a `kind`, a `start` and an exclusive `end`, with offsets in code points. Each pattern yields
    its leftmost, non-overlapping matches. A candidate not contained in any such span gets the kind
    `INFERRED`, with its `format` and `bits`, if it meets a format's threshold. By default,
    formats are learned from the pattern matches in these documents. `start` is the offset of the secret
    itself; `match_start` is the offset of the full match, which for an assignment begins at its keyword.

    Null and empty texts have no spans. Texts, labels and candidates are never truncated. Rows with a
    null id are dropped, and the rest are deduplicated by id. Other columns are ignored, and
    empty input produces empty output.
    """
    docs = deduplicate_by_doc_id(docs)
    formats = formats or learn_formats(find_credentials_by_pattern(docs), docs)
    spans_type = "array<struct<kind string, start long, end long, format string, bits double, match_start long>>"
    texts = limit_arrow_batch_size(select_texts(docs))
    return texts.mapInArrow(partial(_scan, formats), f"doc_id long, spans {spans_type}")


def find_credentials_by_pattern(docs: DataFrame) -> DataFrame:
    """Return the `kind` and `value` of every credential matched by `PATTERNS`."""
    return limit_arrow_batch_size(select_texts(docs)).mapInArrow(
        _extract_credentials, "kind string, value string"
    )


def learn_formats(
    credentials: DataFrame, docs: DataFrame, examples_per_kind: int = 1000
) -> CredentialModel:
    """Infer an automaton for each credential `kind` from its `value`s, and fit a background model on all of `docs`.

    Each kind is trained on at most `examples_per_kind` distinct values, sampled by hash. A fifth of them is
    initially held out to calibrate the kind's threshold. Null kinds and values are ignored, as are values
    with characters that cannot occur in a candidate token.
    """
    require_columns(credentials, ["kind", "value"], "credentials")
    valid_credentials = credentials.filter(f"value RLIKE r'\\A{_INNER}++\\z'")
    background = _fit_background_model(docs)
    with scratch_tables(docs.sparkSession) as store:
        shape_expr = f"translate(value, '{_CHARACTERS}', '{_CLASS_SYMBOLS}') AS shape"
        shapes = store(
            valid_credentials.selectExpr(
                "kind", shape_expr, "hash(value) AS tag"
            ).distinct()
        )
        min_lengths = dict(
            aggregate(shapes, ["kind"], {"length": "min(length(shape))"}).take(
                _MAX_KINDS + 1
            )
        )
        if len(min_lengths) > _MAX_KINDS:
            raise ValueError(
                f"at most {_MAX_KINDS} kinds of credentials can be learned"
            )
        examples = sample_per_label(
            shapes, "kind", ["tag", "shape"], examples_per_kind, store
        )
        fitted = (
            examples.groupBy("kind")
            .applyInArrow(
                lambda group: _fit_credential_format(group, background),
                _FITTED_FORMAT_SCHEMA,
            )
            .collect()
        )
    kinds = {
        kind: CredentialFormat(
            Automaton(json.loads(transitions)), min_lengths[kind], *metrics
        )
        for kind, transitions, *metrics in fitted
    }
    return CredentialModel(kinds, background)


def _fit_credential_format(examples: pa.Table, background: Automaton) -> pa.Table:
    shapes = examples.sort_by("draw")["shape"].to_pylist()
    min_bits, recall = max(_THRESHOLDS), None
    if holdout_size := len(shapes) // _HELD_OUT_EVERY:
        automaton = Automaton(infer_transitions(shapes[holdout_size:]))
        bits = np.array(
            [
                automaton.log_likelihood(shape) - background.log_likelihood(shape)
                for shape in shapes[:holdout_size]
            ]
        )
        min_bits = float(
            np.clip(np.quantile(bits, 1 - _TARGET_RECALL, method="lower"), *_THRESHOLDS)
        )
        recall = float(np.mean(bits >= min_bits))
    fitted = {
        "transitions": [json.dumps(list(infer_transitions(shapes)))],
        "min_bits": [min_bits],
    }
    return pa.table(
        {
            "kind": examples["kind"][:1],
            **fitted,
            "recall": pa.array([recall], pa.float64()),
        }
    )


def _fit_background_model(docs: DataFrame) -> Automaton:
    """Fit a bigram automaton over character classes, with add-one smoothing."""
    symbols = [END_SYMBOL, *_CHAR_CLASSES]
    partial_counts = limit_arrow_batch_size(select_texts(docs)).mapInArrow(
        _count_class_transitions, "step long, count long"
    )
    transition_counts = dict(
        aggregate(partial_counts, ["step"], {"count": "sum(count)"}).collect()
    )
    return Automaton(
        (
            state,
            symbol,
            target,
            1 + transition_counts.get(state * len(symbols) + target, 0),
        )
        for state in range(len(symbols))
        for target, symbol in enumerate(symbols)
        if state or target
    )


def _count_class_transitions(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count transitions between character classes. Class 0 covers all token separators."""
    byte_to_class = np.zeros(256, np.uint8)
    num_classes = len(_CHAR_CLASSES) + 1
    for class_id, chars in enumerate(_CHAR_CLASSES.values(), start=1):
        byte_to_class[list(chars.encode())] = class_id
    counts = np.zeros(num_classes**2, np.int64)
    for batch in split_batches(batches, ["text"], _MAX_BATCH_BYTES):
        data, offsets = to_bytes_and_offsets(batch["text"])
        class_ids = np.insert(byte_to_class.take(data), offsets, 0)
        counts += np.bincount(
            class_ids[:-1] * num_classes + class_ids[1:], minlength=len(counts)
        )
    yield pa.record_batch({"step": np.arange(len(counts)), "count": counts})


def _find_pattern_spans(texts: pa.Array) -> dict[int, list[tuple[str, int, int, int]]]:
    """Map each matching row's index to its (kind, secret start, secret end, match start) tuples."""
    spans = defaultdict(list)
    for kind, (pattern, min_length) in PATTERNS.items():
        regex = re.compile(pattern, re.ASCII)
        # Prefilter with Arrow, which is fast but does not report match offsets.
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, pattern)
        ).to_pylist():
            matches = regex.finditer(texts[row].as_py())
            spans[row] += [
                (kind, *match.span(1), match.start())
                for match in matches
                if len(match[1]) >= min_length
            ]
    return spans


def _extract_credentials(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        credentials = []
        for row, spans in _find_pattern_spans(batch["text"]).items():
            text = batch["text"][row].as_py()
            credentials += [
                {"kind": kind, "value": text[start:end]}
                for kind, start, end, _ in spans
            ]
        yield pa.RecordBatch.from_pylist(
            credentials, pa.schema({"kind": pa.string(), "value": pa.string()})
        )


def _scan(
    formats: CredentialModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, ["text"], _MAX_BATCH_BYTES):
        # Cache scores by shape, since long words have few distinct shapes.
        pattern_spans, classify_shape = _find_pattern_spans(batch["text"]), cache(
            formats.best
        )
        texts = batch["text"].to_pylist()
        spans = [
            _combine_spans(formats.candidates(text), pattern_spans[row], classify_shape)
            for row, text in enumerate(texts)
        ]
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "spans": pa.array(spans, pa.list_(_SPAN_TYPE))}
        )


def _combine_spans(
    candidates: Iterator[re.Match],
    pattern_spans: list[tuple[str, int, int, int]],
    classify_shape: Callable,
) -> list[tuple]:
    spans = [(*span, None, None, match_start) for *span, match_start in pattern_spans]
    pending_spans = sorted(pattern_spans, key=lambda span: -span[1])
    covered_end = 0
    for candidate in candidates:
        while pending_spans and pending_spans[-1][1] <= candidate.start():
            covered_end = max(covered_end, pending_spans.pop()[2])
        if candidate.end() > covered_end and (
            best_match := classify_shape(candidate[0].translate(_TO_SHAPE))
        ):
            spans.append(
                (INFERRED, *candidate.span(), *reversed(best_match), candidate.start())
            )
    return sorted(spans, key=lambda span: span[1])
