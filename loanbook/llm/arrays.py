"""NumPy and Arrow helpers for code that runs on executors."""

import ctypes
import zlib
from collections.abc import Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Approximate amount of text a task processes at a time. A longer text is processed whole.
CHUNK_BYTES = 1 << 19


def mix_hashes(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to 64-bit integers."""
    mixed = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed


def combine_hashes(*hashes: np.ndarray) -> np.ndarray:
    """Combine arrays of well-mixed hashes element-wise. The result depends on argument order."""
    combined = hashes[0]
    for next_hash in hashes[1:]:
        combined = combined * np.uint64(0x9E3779B97F4A7C15) + next_hash
    return combined


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_group_ids(counts: np.ndarray) -> np.ndarray:
    """Return the group index of each element, given the sizes of consecutive groups."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one in any column."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return changed


def bounded_slices(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into consecutive slices whose total size, excluding the first item, is below ``limit``."""
    starts = np.flatnonzero(
        change_mask(np.cumsum(sizes, dtype=np.int64) // limit)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(sizes)])]


def iter_text_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield chunks of whole texts, so that memory usage doesn't depend on Spark's batch size."""
    for row_slice in bounded_slices(
        pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES
    ):
        yield texts[row_slice]
    release_memory()


def release_memory() -> None:
    """Release freed memory to the OS. Workers are reused and would otherwise stay at their peak usage."""
    pa.default_memory_pool().release_unused()
    # malloc_trim is only available, and only needed, on glibc.
    with suppress(AttributeError, OSError, TypeError):
        ctypes.CDLL(None).malloc_trim(0)


def pack_binary(values: np.ndarray, counts: np.ndarray) -> pa.Array:
    """Pack each consecutive group into one binary value, which Spark transfers much faster than an array."""
    row_bytes = values.itemsize * int(np.prod(values.shape[1:]))
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(counts) * row_bytes),
        pa.py_buffer(values.tobytes()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(counts), buffers).cast(
        pa.binary()
    )


def unpack_binary(
    column: pa.Array | pa.ChunkedArray, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of :func:`pack_binary` into values and counts."""
    counts = (
        pc.binary_length(column).to_numpy().astype(np.int64) // np.dtype(dtype).itemsize
    )
    return np.frombuffer(b"".join(column.to_pylist()), dtype), counts


def deflated(values: np.ndarray) -> bytes:
    """Losslessly compress mostly small integers using zigzag encoding, byte shuffling and zlib."""
    zigzag = (
        ((values << 1) ^ (values >> 8 * values.itemsize - 1))
        .ravel()
        .view(f"u{values.itemsize}")
    )
    downcast = zigzag.astype(np.min_scalar_type(zigzag.max(initial=0)))
    byte_planes = downcast.view(np.uint8).reshape(-1, downcast.itemsize).T
    compressor = zlib.compressobj(strategy=zlib.Z_RLE)
    return (
        bytes([downcast.itemsize])
        + compressor.compress(byte_planes.tobytes())
        + compressor.flush()
    )


def inflated(stored: pa.Scalar) -> np.ndarray:
    """Decompress the output of :func:`deflated` into a flat array."""
    data = stored.as_py()
    byte_planes = np.frombuffer(zlib.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    zigzag = np.column_stack(list(byte_planes)).ravel().view(f"u{data[0]}")
    return ((zigzag >> 1) ^ -(zigzag & 1)).view(f"i{data[0]}").astype(np.int64)


def deflated_steps(values: np.ndarray) -> bytes:
    """Delta-encode and compress ascending 64-bit integers. More values mean smaller deltas."""
    return deflated(np.diff(values.view(np.int64), prepend=0))


def inflated_steps(stored: pa.Scalar) -> np.ndarray:
    """Decode the output of :func:`deflated_steps` as signed integers."""
    return np.cumsum(inflated(stored))
