"""Whole-array helpers for the code that runs inside tasks.

Values of varying length travel as one flat array and `bounds`: value i is `flat[bounds[i]:bounds[i + 1]]`.
"""

from collections.abc import Iterable, Iterator, Sized
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)

ArrowColumn = pa.Array | pa.ChunkedArray


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers one to one into unsigned 64-bit values that look random."""
    mixed = values.astype(np.uint64)
    mixed += GOLDEN_RATIO_64
    mixed ^= mixed >> 30
    mixed *= _MIX_FIRST
    mixed ^= mixed >> 27
    mixed *= _MIX_SECOND
    mixed ^= mixed >> 31
    return mixed


def value_lengths(values: Iterable[Sized]) -> np.ndarray:
    """The length of each value."""
    return np.fromiter(map(len, values), np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where values of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """For each element of values laid end to end, the index of its value."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The integers of all the ranges with these starts and lengths, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Whether each element is the first, or differs from its predecessor in any of the `keys`."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def run_offsets(is_first: np.ndarray) -> np.ndarray:
    """The bounds of the runs that begin wherever `is_first` holds."""
    return np.append(np.flatnonzero(is_first), len(is_first))


def find_true_runs(
    flags: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The starts and ends of the runs in which `flags` hold, none of which crosses one of the `bounds`."""
    is_first = np.append(run_start_mask(flags), True)
    is_first[bounds] = True
    edges = np.flatnonzero(is_first)
    holding = np.flatnonzero(flags[edges[:-1]])
    return edges[holding], edges[holding + 1]


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of the integers between each two bounds. Unsigned 64-bit sums wrap around."""
    return np.diff(np.cumulative_sum(values, include_initial=True)[bounds])


def sliding_uint64(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """The eight bytes that start at each position as one integer, with zeros beyond the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), f"{byte_order}u8", padded, strides=1)


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, none of which may be empty."""
    eights = sliding_uint64(data)
    lengths = ends - starts
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    offset = 8 * concat_ranges(1, further)
    parts = (
        eights[starts[span] + offset]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - offset, 8)]
    )
    hashes[long] += segment_sums(
        mix64(parts ^ mix64(offset)), lengths_to_offsets(further)
    )
    return hashes


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Whether each byte is a space or one of the controls from tab to carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def unpack(
    column: ArrowColumn, dtype: np.typing.DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, read as `dtype`, and the bounds of its rows. Null is empty."""
    values = column.cast(pa.large_binary()).fill_null(b"")
    values = values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
    if not len(values):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offsets, content = values.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    flat = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]].view(dtype)
    return flat, (bounds - bounds[0]) // flat.itemsize


def pack(flat: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """A binary column that holds the bytes of each value; the reverse of `unpack`."""
    offsets = pa.array(bounds * flat.itemsize, pa.int32()).buffers()[1]
    content = pa.py_buffer(np.ascontiguousarray(flat))
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, offsets, content])


def columns_to_numpy(table: pa.Table | pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Numeric or boolean columns without nulls as NumPy arrays."""
    return [table[name].to_numpy(zero_copy_only=False) for name in names]


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str, size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches with about `size` bytes of `column`, which bounds a task's working memory."""
    for batch in batches:
        lengths = pc.binary_length(batch[column]).fill_null(0).to_numpy()
        for first, end in pairwise(
            run_offsets(run_start_mask(lengths_to_offsets(lengths)[:-1] // size))
        ):
            yield batch.slice(first, end - first)


def split_at_multiples(
    starts: np.ndarray, lengths: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut non-empty ranges at every multiple of `size`: the range, start and length of each piece."""
    ends = starts + lengths
    counts = (ends - 1) // size - starts // size + 1
    source = parent_indices(counts)
    grid = size * concat_ranges(starts // size, counts)
    piece_starts = np.maximum(grid, starts[source])
    return source, piece_starts, np.minimum(grid + size, ends[source]) - piece_starts
