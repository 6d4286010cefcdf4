"""A static, interleaved rANS (range asymmetric numeral systems) codec for token ids.

See Duda, "Asymmetric Numeral Systems" (2013), and Giesen, "Interleaved Entropy Coders" (2014). The
id at index `i` of a block is assigned to lane `i % num_lanes`. Each lane has a 64-bit state. All
lanes advance in lockstep and share one stream of 32-bit words.

Block layout (little-endian):

* a header: the magic bytes `MFTK`, then the CRC-32 of the frequency table, the number of ids, the
  number of lanes and the number of ids per segment, as 32-bit integers;
* one checkpoint per segment: its offset in the word stream and the CRC-32 of its ids, as 32-bit
  integers, then the state of every lane;
* the word stream;
* the CRC-32 of all of the above.

Each segment can be decoded independently, starting from its checkpoint.
"""

import struct
import zlib
from typing import Self

import numpy as np

_MAGIC = b"MFTK"
_HEADER, _TRAILER = "<4sIIII", "<I"
_HEADER_BYTES = struct.calcsize(_HEADER)
_TRAILER_BYTES = struct.calcsize(_TRAILER)
_SCALE_BITS = 20
_MIN_STATE = 1 << 32
_MAX_LANES = 2048
_STEPS_PER_SEGMENT = 256


class CorruptBlockError(ValueError):
    """Raised when a block is corrupt or was encoded with a different frequency table."""


class FrequencyTable:
    """Token id frequencies, normalized to a total of 2**20 slots."""

    def __init__(self, frequencies: np.ndarray):
        self.frequencies = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.frequencies) - self.frequencies
        ids = np.arange(len(frequencies), dtype=np.min_scalar_type(len(frequencies)))
        self.id_of_slot = np.repeat(ids, frequencies)
        self.checksum = zlib.crc32(self.to_bytes())

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> Self:
        """Allocate one slot to each observed id and distribute the rest in proportion to the counts."""
        frequencies = (counts > 0).astype(np.int64)
        remaining_slots = (1 << _SCALE_BITS) - frequencies.sum()
        if remaining_slots < 0:
            raise ValueError(f"at most {1 << _SCALE_BITS} distinct ids can be coded")
        if counts.any():
            frequencies += (counts / counts.sum() * remaining_slots).astype(np.int64)
            frequencies[counts.argmax()] += (1 << _SCALE_BITS) - frequencies.sum()
        return cls(frequencies)

    @classmethod
    def from_bytes(cls, data: bytes) -> Self:
        return cls(np.frombuffer(data, "<u4").astype(np.int64))

    def to_bytes(self) -> bytes:
        return self.frequencies.astype("<u4").tobytes()


def encode_block(ids: np.ndarray, table: FrequencyTable) -> bytes:
    """Encode ids in reverse so that they decode in their original order. Every id must have a nonzero frequency."""
    num_lanes = min(_MAX_LANES, len(ids) // _STEPS_PER_SEGMENT + 1)
    segment_size = num_lanes * _STEPS_PER_SEGMENT
    checkpoints = np.zeros(-(-len(ids) // segment_size), _checkpoint_dtype(num_lanes))
    states = np.full(num_lanes, _MIN_STATE, np.uint64)
    streams = []
    for segment_index in reversed(range(len(checkpoints))):
        segment = ids[segment_index * segment_size : (segment_index + 1) * segment_size]
        streams.insert(0, _encode_segment(segment, states, table))
        checkpoints["checksum"][segment_index], checkpoints["states"][segment_index] = (
            zlib.crc32(segment.astype("<u4")),
            states,
        )
    checkpoints["place"] = np.cumsum([0, *map(len, streams)])[:-1]
    header = struct.pack(
        _HEADER, _MAGIC, table.checksum, len(ids), num_lanes, segment_size
    )
    body = b"".join(
        [header, checkpoints.tobytes(), *(words.tobytes() for words in streams)]
    )
    return body + struct.pack(_TRAILER, zlib.crc32(body))


def decode_block(
    block: bytes, table: FrequencyTable, start: int = 0, end: int | None = None
) -> np.ndarray:
    """Return the ids in `[start, end)`, decoding only the segments that contain them and verifying their checksums."""
    body = memoryview(block)[:-_TRAILER_BYTES]
    if (
        len(body) < _HEADER_BYTES
        or struct.pack(_TRAILER, zlib.crc32(body)) != block[-_TRAILER_BYTES:]
    ):
        raise CorruptBlockError("the block does not match its checksum")
    magic, table_checksum, num_ids, num_lanes, segment_size = struct.unpack_from(
        _HEADER, body
    )
    if (magic, table_checksum) != (_MAGIC, table.checksum):
        raise CorruptBlockError(
            "the block was written in another format or with another frequency table"
        )
    checkpoints = np.frombuffer(
        body, _checkpoint_dtype(num_lanes), -(-num_ids // segment_size), _HEADER_BYTES
    )
    words = np.frombuffer(body, "<u4", offset=_HEADER_BYTES + checkpoints.nbytes)

    end = num_ids if end is None else min(end, num_ids)
    segments = [np.empty(0, "<u4")]
    for segment_index in range(start // segment_size, -(-end // segment_size)):
        word_offset, checksum, states = checkpoints[segment_index]
        num_to_decode = min(segment_size, num_ids - segment_index * segment_size)
        segments.append(
            _decode_segment(
                num_to_decode, states.astype(np.uint64), words[word_offset:], table
            )
        )
        if zlib.crc32(segments[-1]) != checksum:
            raise CorruptBlockError(
                f"the ids of stretch {segment_index} do not match their checksum"
            )
    return np.concatenate(segments)[start % segment_size :][: max(end - start, 0)]


def _checkpoint_dtype(num_lanes: int) -> np.dtype:
    return np.dtype(
        [("place", "<u4"), ("checksum", "<u4"), ("states", "<u8", (num_lanes,))]
    )


def _encode_segment(
    ids: np.ndarray, states: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    """Encode the ids into `states` in place, and return the words emitted by renormalization in decoding order."""
    frequencies = table.frequencies.take(ids)
    starts = table.starts.take(ids)
    if not frequencies.all():
        raise ValueError("an id is missing from the frequency table")
    emitted = []
    for offset in reversed(range(0, len(ids), len(states))):
        frequency = frequencies[offset : offset + len(states)]
        state = states[: len(frequency)]
        renorm_lanes = np.flatnonzero(state >> (64 - _SCALE_BITS) >= frequency)
        emitted.append(state[renorm_lanes])
        state[renorm_lanes] = emitted[-1] >> 32
        state += (
            state // frequency * ((1 << _SCALE_BITS) - frequency)
            + starts[offset : offset + len(states)]
        )
    return np.concatenate(emitted[::-1]).astype("<u4")


def _decode_segment(
    num_ids: int, states: np.ndarray, words: np.ndarray, table: FrequencyTable
) -> np.ndarray:
    ids, word_offset = np.empty(num_ids, "<u4"), 0
    for offset in range(0, num_ids, len(states)):
        state = states[: num_ids - offset]
        slots = state & ((1 << _SCALE_BITS) - 1)
        decoded_ids = table.id_of_slot.take(slots.view(np.int64)).astype(np.int64)
        ids[offset : offset + len(decoded_ids)] = decoded_ids
        state[:] = (
            table.frequencies.take(decoded_ids) * (state >> _SCALE_BITS)
            + slots
            - table.starts.take(decoded_ids)
        )
        renorm_lanes = np.flatnonzero(state < _MIN_STATE)
        state[renorm_lanes] = (
            state[renorm_lanes] << 32
            | words[word_offset : word_offset + len(renorm_lanes)]
        )
        word_offset += len(renorm_lanes)
    return ids
