"""Helpers for running NumPy kernels over Arrow arrays in bounded-size slices."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

Kernel = Callable[[pa.Array], pa.Array]

SLICE_SIZE = 1 << 19


def make_sliced_udf(
    make_kernel: Callable[[], Kernel], return_type: str, size: int = SLICE_SIZE
) -> Callable[..., Column]:
    """Create an Arrow UDF over strings or arrays that builds its kernel once per task and applies it per slice."""

    def evaluate(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kernel = None
        for batch in batches:
            kernel = kernel or make_kernel()
            yield from map(kernel, iter_slices(batch, size))

    return arrow_udf(evaluate, return_type)


def apply_text_kernel(
    text: Column | str,
    make_kernel: Callable[[], Kernel],
    return_type: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply a kernel to a text column after cleaning it with :func:`sanitize_utf8`."""
    return make_sliced_udf(make_kernel, return_type, size)(sanitize_utf8(text))


def sanitize_utf8(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Yield slices of at most ``size`` string bytes or list elements; an oversized value gets its own slice."""
    offsets, start = get_offsets(values), 0
    while start < len(values):
        stop = max(
            start + 1, int(np.searchsorted(offsets, offsets[start] + size, "right")) - 1
        )
        yield values[start:stop]
        start = stop


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of a string or list array, rebased to zero and including the final end offset."""
    raw_offsets = _get_raw_offsets(values)
    return raw_offsets - raw_offsets[0]


def get_byte_buffer(texts: pa.Array) -> np.ndarray:
    """Return a zero-copy view of the concatenated bytes of all strings."""
    raw_offsets = _get_raw_offsets(texts)
    return np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
        raw_offsets[0] : raw_offsets[-1]
    ]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Return the cumulative sum of the lengths, with a leading zero."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def list_array(lists: list[np.ndarray]) -> pa.ListArray:
    """Build an Arrow list array from one or more NumPy arrays of the same dtype."""
    offsets = pa.array(
        lengths_to_offsets([len(values) for values in lists]), pa.int32()
    )
    return pa.ListArray.from_arrays(offsets, np.concatenate(lists))


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _get_raw_offsets(values: pa.Array) -> np.ndarray:
    is_large = pa.types.is_large_string(values.type) or pa.types.is_large_binary(
        values.type
    )
    offsets = np.frombuffer(
        values.buffers()[1],
        np.int64 if is_large else np.int32,
        values.offset + len(values) + 1,
    )
    return offsets[values.offset :].astype(np.int64)
