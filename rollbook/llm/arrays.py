"""Small NumPy and Arrow helpers that run inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several consecutive runs starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """``values`` cut at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def byte_sizes(texts: pa.Array) -> np.ndarray:
    """The bytes of each text, with 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def slice_by_size(sizes: np.ndarray, most: int) -> Iterator[slice]:
    """Cut rows into consecutive runs of about equal size, each at most ``most`` plus one row."""
    if len(sizes):
        offsets = lengths_to_offsets(np.maximum(sizes, 1))
        count = -(-offsets[-1] // most)
        starts = run_starts(offsets[:-1] * count // offsets[-1]).tolist()
        yield from map(slice, starts, [*starts[1:], len(sizes)])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings or binaries end to end, and their offsets. Null counts as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, values.offset * 8)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def unflatten_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """The positions at which a run of equal rows begins."""
    begins = np.zeros(len(columns[0]), bool)
    begins[:1] = True
    for column in columns:
        begins[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(begins)


def run_lengths(starts: np.ndarray, total: int) -> np.ndarray:
    """The lengths of the runs that begin at ``starts``."""
    return np.diff(starts, append=total)


def sort_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unsigned 64-bit hashes in ascending order, and where each came from. Equal hashes keep their order."""
    # Sorting values is several times faster than sorting indices, so the position rides in the low bits.
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~low_bits | np.arange(len(hashes), dtype=np.uint64)) & low_bits
    ).view(np.int64)
    ordered = hashes[order]
    if np.any(ordered[1:] < ordered[:-1]):
        mended = np.argsort(ordered, kind="stable")
        return ordered[mended], order[mended]
    return ordered, order


def compress_array(values: np.ndarray) -> bytes:
    """Compress numbers. Bytes of equal significance are put together, so small numbers take little room."""
    planes = np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T
    return zstandard.compress(np.ascontiguousarray(planes).ravel(), 1)


def decompress_array(packed: bytes, dtype: type) -> np.ndarray:
    """The inverse of ``pack``."""
    planes = np.frombuffer(zstandard.decompress(packed), np.uint8).reshape(
        np.dtype(dtype).itemsize, -1
    )
    return np.stack(planes, axis=1).ravel().view(dtype)
