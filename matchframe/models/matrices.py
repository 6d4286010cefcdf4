"""Compact, lossless serialization of float64 matrices, with fast deserialization."""

import numpy as np
import pyarrow as pa


def packed(matrix: np.ndarray) -> bytes:
    """Serialize a matrix as an Arrow IPC stream, dictionary-encoding columns where that saves space."""
    table = pa.table(
        {
            str(index): _smallest_encoding(bits)
            for index, bits in enumerate(matrix.view(np.int64).T)
        }
    )
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write(table)
    return sink.getvalue().to_pybytes()


def unpack_matrix(data: bytes | pa.Buffer) -> np.ndarray:
    """Deserialize a matrix serialized by `packed`."""
    columns = pa.ipc.open_stream(data).read_next_batch().columns
    return np.column_stack(
        [column.cast(pa.int64()).to_numpy() for column in columns]
    ).view(np.float64)


def _smallest_encoding(bits: np.ndarray) -> pa.Array:
    plain = pa.array(np.ascontiguousarray(bits))
    dict_encoded = plain.dictionary_encode()
    index_type = pa.from_numpy_dtype(np.min_scalar_type(len(dict_encoded.dictionary)))
    return min(
        plain,
        dict_encoded.cast(pa.dictionary(index_type, plain.type)),
        key=lambda column: column.nbytes,
    )
