"""Vectorized helpers for the ragged NumPy and Arrow arrays that tasks work on."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# 2**64 divided by the golden ratio, the usual step between the seeds of successive draws.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)

_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble integers into uniform 64-bit hashes, one to one (the SplitMix64 finalizer)."""
    hashes = values.astype(np.uint64)
    hashes ^= hashes >> 30
    hashes *= 0xBF58476D1CE4E5B9
    hashes ^= hashes >> 27
    hashes *= 0x94D049BB133111EB
    hashes ^= hashes >> 31
    return hashes


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of several runs laid end to end begins, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For runs laid end to end, the number of the run that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(lengths: np.ndarray, starts: np.ndarray | int = 0) -> np.ndarray:
    """``range(start, start + length)`` for each length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_length_encode(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of a sorted array, and how often each occurs."""
    is_first = np.ones(len(ordered), bool)
    is_first[1:] = ordered[1:] != ordered[:-1]
    firsts = np.flatnonzero(is_first)
    return ordered[firsts], np.diff(firsts, append=len(ordered))


def search_sorted(
    keys: np.ndarray, ordered: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Whether each key is in a sorted, non-empty array, and if so where."""
    at = np.minimum(np.searchsorted(ordered, keys), len(ordered) - 1)
    return ordered[at] == keys, at


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive slices whose sizes add up to at most ``limit``; a larger item stands alone."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
            start + 1,
        )
        yield slice(start, end)
        start = end


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Cut values into consecutive lists of the given lengths."""
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def to_string_array(
    data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None
) -> pa.Array:
    """View a buffer as the strings, or values of a binary ``kind``, between byte ``offsets``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(kind or pa.string(), len(offsets) - 1, buffers)


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of non-null strings laid end to end, and the offsets between them."""
    _, offsets, data = (strings := strings.cast(pa.string())).buffers()
    offsets = np.frombuffer(offsets, np.int32, len(strings) + 1, 4 * strings.offset)
    data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - offsets[0]


def unpack_binary(packed: pa.Array, dtype: str) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in non-null binary values laid end to end, and how many each value holds."""
    data, offsets = get_string_buffers(packed.cast(pa.binary()).view(pa.string()))
    return data.view(dtype), np.diff(offsets) // np.dtype(dtype).itemsize


def pack_binary(values: np.ndarray, lengths: np.ndarray) -> pa.BinaryArray:
    """Cut numbers into consecutive binary values that hold so many each."""
    return to_string_array(
        values, values.itemsize * lengths_to_offsets(lengths), pa.binary()
    )


def concat_segments(pieces: pa.Array, lengths: np.ndarray) -> pa.BinaryArray:
    """Concatenate consecutive runs of so many non-null strings or binary values, without a copy."""
    data, offsets = get_string_buffers(pieces.view(pa.string()))
    return to_string_array(data, offsets[lengths_to_offsets(lengths)], pa.binary())


def segment_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of each of several runs of integers laid end to end; 0 for an empty one."""
    sums = np.zeros(len(lengths), np.int64)
    filled = lengths > 0
    sums[filled] = np.add.reduceat(
        values, lengths_to_offsets(lengths)[:-1][filled], dtype=np.int64
    )
    return sums


def split_before(
    data: np.ndarray, offsets: np.ndarray, cuts: np.ndarray
) -> pa.ListArray:
    """Each text of :func:`string_bytes` as a list of chunks, cut before the marked bytes."""
    is_start = np.append(cuts, True)
    is_start[offsets] = True
    starts = np.flatnonzero(is_start)
    return to_list_array(
        to_string_array(data, starts), np.diff(np.searchsorted(starts, offsets))
    )


def split_words_with_eos(texts: pa.Array) -> pa.ListArray:
    """Each text's runs between ASCII white space, followed by one empty string as its end."""
    ended = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(ended))


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each span of bytes, read eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(
        eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long = np.flatnonzero(lengths > 8)
    further = (lengths[long] - 1) // 8
    span = np.repeat(long, further)
    skipped = 8 * concat_ranges(further, 1)
    pieces = (
        eights[starts[span] + skipped]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span] - skipped, 8)]
    )
    np.add.at(hashes, span, mix64(pieces + skipped.astype(np.uint64) * GOLDEN_GAMMA))
    return hashes
