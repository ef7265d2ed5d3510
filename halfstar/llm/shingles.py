"""Word tokenization and shingle hashing over full texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    GOLDEN_GAMMA,
    to_string_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    get_string_buffers,
)
from halfstar.llm.frames import SLICE_ROWS

SHINGLE_WORDS = 5

# Shingle hashes are truncated so the text's index within a slice fits in the same 64-bit key.
HASH_BITS = 64 - (SLICE_ROWS - 1).bit_length()
HASH_MASK = np.uint64((1 << HASH_BITS) - 1)

# RE2 patterns for word characters and for scripts written without spaces between words.
WORD_CHARACTER_PATTERN = r"[\pL\pN\pM]"
UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Khmer}\p{Lao}\p{Myanmar}\p{Thai}]"
)

_IS_NON_SPACE = np.array([not bytes([byte]).isspace() for byte in range(256)])
_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def hash_words(
    texts: pa.Array, keep_punctuation: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all lowercased words in order, and the word count of each text.

    With ``keep_punctuation``, words are split on ASCII whitespace. Otherwise they are runs of
    letters, digits and marks, except that each character matching ``UNSPACED_SCRIPT_PATTERN`` is a
    separate word.
    """
    data, offsets = get_string_buffers(pc.utf8_lower(texts))
    is_word_byte, boundaries = (
        (_IS_NON_SPACE[data], []) if keep_punctuation else _mark_word_characters(data)
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[offsets] = continues_word[boundaries] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    lengths = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1 - starts
    return hash_spans(data, starts, lengths), np.diff(np.searchsorted(starts, offsets))


def hash_shingles(
    word_hashes: np.ndarray, n_words: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles in order, and each text's shingle count.

    Texts with fewer than ``width`` words, including empty texts, are padded to a single shingle.
    """
    pad_lengths = np.maximum(width - n_words, 0)
    word_hashes = np.insert(
        word_hashes, np.repeat(lengths_to_offsets(n_words)[1:], pad_lengths), 0
    )
    n_words = n_words + pad_lengths
    n_windows = len(word_hashes) - width + 1
    window_hashes = word_hashes[:n_windows].copy()
    for offset in range(1, width):
        window_hashes *= GOLDEN_GAMMA
        window_hashes += word_hashes[offset : offset + n_windows]
    cross_text_indices = concat_ranges(
        np.full(len(n_words) - 1, width - 1),
        lengths_to_offsets(n_words)[1:-1] - width + 1,
    )
    return (
        mix64(np.delete(window_hashes, cross_text_indices)) & HASH_MASK,
        n_words - width + 1,
    )


def pack_shingle_keys(text_indices: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """Build 64-bit keys that sort shingles by text index, then by hash."""
    return text_indices.astype(np.uint64) << HASH_BITS | shingles


def _mark_word_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of word bytes, and the start and end offsets of unspaced-script characters."""
    is_word_byte = _IS_ALPHANUMERIC[data]
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    char_starts = non_ascii_indices[data[non_ascii_indices] >= 0xC0]
    char_lengths = 2 + (data[char_starts] >= 0xE0) + (data[char_starts] >= 0xF0)
    encoded_chars = to_string_array(
        data[non_ascii_indices], lengths_to_offsets(char_lengths)
    ).dictionary_encode()
    is_word_char, is_unspaced = (
        np.asarray(
            pc.match_substring_regex(encoded_chars.dictionary, pattern).take(
                encoded_chars.indices
            )
        )
        for pattern in (WORD_CHARACTER_PATTERN, UNSPACED_SCRIPT_PATTERN)
    )
    is_word_byte[non_ascii_indices] = np.repeat(is_word_char, char_lengths)
    return is_word_byte, np.concatenate(
        [char_starts[is_unspaced], (char_starts + char_lengths)[is_unspaced]]
    )
