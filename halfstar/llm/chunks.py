"""Split texts at boundaries that no byte-level token can cross, and cache chunk encodings."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa

from halfstar.llm.arrays import split_before, concat_segments, get_string_buffers

# Approximate cache size per worker, counting chunks, encodings and Python's per-entry overhead.
CACHE_BYTES = 128 << 20
_ENTRY_OVERHEAD = 140


def cut_into_chunks(texts: pa.Array) -> pa.ListArray:
    """Split each text into a list of chunks using :func:`find_chunk_boundaries`."""
    data, offsets = get_string_buffers(texts)
    return split_before(data, offsets, find_chunk_boundaries(data))


def find_chunk_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes before which the byte-level split pattern always ends a match.

    A boundary falls before a space or newline that follows non-whitespace, and before a period or
    comma that follows an ASCII letter. Non-ASCII whitespace is encoded as two bytes starting with
    C2, or three bytes starting with E1, E2 or E3.
    """
    is_boundary = (data == ord(" ")) | (data == ord("\n"))
    is_boundary[1:] &= data[:-1] > ord(" ")
    is_boundary[2:] &= data[:-2] != 0xC2
    is_boundary[3:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    prev_lower = data[:-1] | 0x20
    is_punctuation = (data[1:] == ord(".")) | (data[1:] == ord(","))
    is_boundary[1:] |= (
        is_punctuation & (prev_lower >= ord("a")) & (prev_lower <= ord("z"))
    )
    return is_boundary


class ChunkCache:
    """Encodes texts chunk by chunk, calling ``encode`` only on cache misses.

    The cache is cleared when full, so ``capacity`` affects performance but never the result.
    """

    def __init__(
        self,
        encode: Callable[[list[str]], Iterable[bytes]],
        capacity: int = CACHE_BYTES,
    ):
        self._encode = encode
        self._capacity = capacity
        self._known: dict[str, bytes] = {}
        self._used = 0

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        """Return the concatenated chunk encodings of each non-null text."""
        if self._used > self._capacity:
            self._known, self._used = {}, 0
        chunks = cut_into_chunks(texts)
        dict_encoded = chunks.values.dictionary_encode()
        distinct_chunks = dict_encoded.dictionary.to_numpy(
            zero_copy_only=False
        ).tolist()
        encodings = list(map(self._known.get, distinct_chunks))
        miss_indices = [i for i, encoding in enumerate(encodings) if encoding is None]
        misses = [distinct_chunks[i] for i in miss_indices]
        for i, chunk, encoding in zip(
            miss_indices, misses, self._encode(misses), strict=True
        ):
            encodings[i] = self._known[chunk] = encoding
            self._used += len(chunk) + len(encoding) + _ENTRY_OVERHEAD
        chunk_encodings = pa.array(encodings, pa.binary()).take(dict_encoded.indices)
        return concat_segments(chunk_encodings, np.diff(chunks.offsets.to_numpy()))
