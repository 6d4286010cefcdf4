"""Encode text as token ids using a tokenizer file from the `tokenizers` library."""

import json
import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from matchframe.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    to_bytes_and_offsets,
    concat_ranges,
)

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Bytes of text to encode per call: enough to amortize the scan of the piece cache.
PORTION_BYTES = 4 << 20

_PUNCTUATION = ".,;:!?"
_PIECES_PER_CALL = 64
_CALLS_PER_BATCH = 256
_MOST_REMEMBERED_BYTES = 24 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON text of a local tokenizer file. Defaults to `DEFAULT_TOKENIZER` in `$TOKENIZER_DIR`."""
    if path is None and "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Name a tokenizer file, or set TOKENIZER_DIR to a folder that holds {DEFAULT_TOKENIZER}"
        )
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class TextEncoder:
    """Encoder that exactly matches `Tokenizer.encode(text, add_special_tokens=False)`, without truncation or padding.

    With a plain byte-level tokenizer, tokens never span a word boundary. In that case texts are split
    at word boundaries and each distinct piece is tokenized once and cached, which is several times
    faster. Other tokenizers receive whole texts.
    """

    def __init__(self, definition: str):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = _bytes_per_token(json.loads(definition))
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode non-null texts and return the concatenated token ids and per-text offsets."""
        if self._token_bytes is None:
            return self._tokenize(texts.to_pylist())
        if self._pieces.nbytes > _MOST_REMEMBERED_BYTES:
            self._forget()
        data, text_offsets = to_bytes_and_offsets(texts)
        is_boundary = _word_boundary_mask(data)
        is_boundary[text_offsets] = True
        piece_offsets = np.flatnonzero(is_boundary)
        pieces = to_binary_array(data, piece_offsets).dictionary_encode()
        cache_indices = self._numbers_of(pieces.dictionary)
        piece_indices = pieces.indices.to_numpy()
        starts = self._bounds[cache_indices]
        lengths = (self._bounds[cache_indices + 1] - self._bounds[cache_indices]).take(
            piece_indices
        )
        ids = self._ids.take(concat_ranges(starts.take(piece_indices), lengths))
        return (
            ids,
            lengths_to_offsets(lengths)[np.searchsorted(piece_offsets, text_offsets)],
        )

    def _numbers_of(self, pieces: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct piece, adding any missing pieces to the cache."""
        matches = pc.index_in(self._pieces, pieces).fill_null(-1).to_numpy()
        cache_indices = np.full(len(pieces), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._pieces) + np.arange(len(cache_misses))
        self._remember(pieces.take(cache_misses))
        return cache_indices

    def _remember(self, pieces: pa.Array) -> None:
        """Tokenize and cache new pieces, concatenating them at word boundaries to reduce per-call overhead."""
        data, offsets = to_bytes_and_offsets(pieces)
        is_split_point = ~_word_boundary_mask(data)[offsets]
        is_split_point[::_PIECES_PER_CALL] = True
        ids, _ = self._tokenize(
            to_binary_array(data, offsets[is_split_point])
            .cast(pa.large_string())
            .to_pylist()
        )
        end_offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), offsets[1:]
        )
        self._bounds = np.concatenate([self._bounds, len(self._ids) + end_offsets])
        self._pieces, self._ids = pa.concat_arrays(
            [self._pieces, pieces]
        ), np.concatenate([self._ids, ids])

    def _tokenize(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_arrays = [
            np.array(encoding.ids, np.uint32)
            for start in range(0, len(texts), _CALLS_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                texts[start : start + _CALLS_PER_BATCH], add_special_tokens=False
            )
        ]
        return np.concatenate([np.empty(0, np.uint32), *id_arrays]), lengths_to_offsets(
            np.fromiter(map(len, id_arrays), np.int64)
        )

    def _forget(self) -> None:
        self._pieces = pa.array([], pa.large_binary())
        self._ids, self._bounds = np.empty(0, np.uint32), np.zeros(1, np.int64)


class SharedEncoder:
    """A broadcast tokenizer. Executors need no local copy of the file, and each Python worker reuses one encoder."""

    def __init__(self, spark: SparkSession, tokenizer_file: str | None = None):
        self._shared = spark.sparkContext.broadcast(
            {"definition": read_tokenizer(tokenizer_file)}
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        worker_cache = self._shared.value
        if "encoder" not in worker_cache:
            worker_cache["encoder"] = TextEncoder(worker_cache["definition"])
        return worker_cache["encoder"].encode(texts)


def _word_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask over UTF-8 byte offsets, end included, that is True where no byte-level token can cross.

    Boundaries fall before whitespace that follows a visible character, and before punctuation that
    follows a letter. No boundary is marked after characters that are hard to classify from their
    last two bytes.
    """
    prev_bytes, next_bytes = data[:-1], data[1:]
    is_visible = (prev_bytes > ord(" ")) & (prev_bytes <= ord("~"))
    is_visible[1:] |= (data[:-2] >= 0xC3) & (data[:-2] <= 0xDF)
    is_letter = ((prev_bytes | 0x20) >= ord("a")) & ((prev_bytes | 0x20) <= ord("z"))
    is_punctuation = np.logical_or.reduce(
        [next_bytes == ord(char) for char in _PUNCTUATION]
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_visible & ((next_bytes == ord(" ")) | (next_bytes == ord("\n")))
        | is_letter & is_punctuation
    )
    return is_boundary


def _bytes_per_token(definition: dict) -> np.ndarray | None:
    """Return each token's byte length, indexed by id, or None if tokens might span word boundaries."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    is_plain_bpe = (
        (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or definition["normalizer"])
        and not any(
            map(
                model.get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and not any(
            set(token["content"]) & set(f" \n{_PUNCTUATION}") for token in added_tokens
        )
    )
    if not is_plain_bpe:
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    lookup = np.zeros(max(byte_lengths) + 1, np.int64)
    lookup[list(byte_lengths)] = list(byte_lengths.values())
    return lookup
