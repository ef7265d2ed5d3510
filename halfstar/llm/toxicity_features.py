"""Dense feature extraction for toxicity scoring. Each feature is computed over the full text."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from halfstar.llm.arrays import (
    to_string_array,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_length_encode,
    hash_spans,
    get_string_buffers,
    split_words_with_eos,
)

# A lexicon contains whole words, plus stems (prefixes) of these lengths to match inflected forms.
STEM_LENGTHS = (4, 5, 6, 7)
# Second-person pronouns of English, German, French and Spanish.
SECOND_PERSON_PRONOUNS = (
    "you you're your yours yourself yourselves u ur "
    "du dich dir dein deine euch "
    "tu toi ton tes vous votre "
    "tú tus usted ustedes vosotros"
).split()
# A lexicon match within this many words of a second-person pronoun is treated as targeting someone.
CONTEXT_WINDOW_WORDS = 5
# Leetspeak characters, the letters they replace, and separators inserted between letters.
LOOKALIKES = b"013457@$!"
LETTERS = b"oieastasi"
FILLERS = b".-_*"

_TOP_K_TERMS = 3
_HOMOGLYPH_TABLE = np.frombuffer(bytes.maketrans(LOOKALIKES, LETTERS), np.uint8)


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words of a batch of texts. An empty sentinel word ends each text, so none is empty."""

    written: pa.Array  # distinct words in their original form
    trimmed: pa.Array  # ``written``, lowercased and stripped of surrounding punctuation
    plain: pa.Array  # ``trimmed``, deobfuscated
    codes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize texts on whitespace."""
        word_lists = split_words_with_eos(texts)
        encoded = word_lists.flatten().dictionary_encode()
        trimmed = pc.ascii_rtrim(pc.utf8_lower(encoded.dictionary), string.punctuation)
        trimmed = pc.ascii_ltrim(trimmed, "".join(set(string.punctuation) - set("@$")))
        codes = encoded.indices.to_numpy()
        lengths = word_lists.value_lengths().to_numpy()
        return cls(
            encoded.dictionary, trimmed, _deobfuscate_words(trimmed), codes, lengths
        )

    def terms(self) -> Iterator[tuple[bool, pa.Array]]:
        """Yield ``(is_stem, terms)`` for whole words and each stem length, with null for too-short words."""
        n_chars = pc.utf8_length(self.plain)
        yield False, pc.if_else(pc.greater(n_chars, 0), self.plain, None)
        for length in STEM_LENGTHS:
            stems = pc.utf8_slice_codeunits(self.plain, 0, length)
            yield True, pc.if_else(pc.greater_equal(n_chars, length), stems, None)

    def per_text(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values``, which has one entry per distinct word, over the words of each text."""
        return np.add.reduceat(
            word_values[self.codes], lengths_to_offsets(self.lengths)[:-1], dtype=float
        )


def count_terms(texts: pa.Array) -> pa.Table:
    """Return ``is_stem, term, n_texts, contexts``, where ``contexts`` is a bitmap of hashed preceding words."""
    words = TokenizedTexts.of(texts)
    data, offsets = get_string_buffers(words.plain)
    word_bits = np.int64(1) << (
        hash_spans(data, offsets[:-1], np.diff(offsets)) >> 58
    ).astype(np.int64)
    word_contexts = np.zeros(len(word_bits), np.int64)
    np.bitwise_or.at(word_contexts, words.codes, np.roll(word_bits[words.codes], 1))
    pairs, _ = run_length_encode(
        np.sort(lengths_to_segment_ids(words.lengths) * len(word_bits) + words.codes)
    )
    text_ids, word_ids = np.divmod(pairs, len(word_bits))

    tables = []
    for is_stem, terms in words.terms():
        encoded = terms.dictionary_encode(null_encoding="encode")
        term_ids = encoded.indices.to_numpy()
        n_terms = len(encoded.dictionary)
        term_contexts = np.zeros(n_terms, np.int64)
        np.bitwise_or.at(term_contexts, term_ids, word_contexts)
        columns = {
            "is_stem": np.full(n_terms, is_stem),
            "term": encoded.dictionary,
            "n_texts": np.bincount(
                run_length_encode(np.sort(text_ids * n_terms + term_ids[word_ids]))[0]
                % n_terms
            ),
            "contexts": term_contexts,
        }
        tables.append(pa.table(columns).drop_null())
    return pa.concat_tables(tables)


def extract_text_features(texts: pa.Array, lexicon: pa.Table) -> dict[str, np.ndarray]:
    """Return per-text feature arrays keyed by name, given a lexicon of ``is_stem, term, weight``."""
    words = TokenizedTexts.of(texts)
    weights = {False: np.zeros(len(words.plain)), True: np.zeros(len(words.plain))}
    for is_stem, terms in words.terms():
        entries = lexicon.filter(pc.equal(lexicon["is_stem"], is_stem))
        matched_weights = entries["weight"].take(
            pc.index_in(terms, entries["term"].combine_chunks())
        )
        weights[is_stem] = np.maximum(
            weights[is_stem], matched_weights.fill_null(0).to_numpy()
        )
    combined_weights = weights[False] + weights[True]
    return {
        **_extract_lexicon_features("word", words, weights[False]),
        **_extract_lexicon_features("stem", words, weights[True]),
        **_extract_lexicon_features("term", words, combined_weights),
        **_extract_second_person_features(words, combined_weights),
        **_extract_style_features(words),
    }


def _extract_lexicon_features(
    prefix: str, words: TokenizedTexts, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute match densities and top-k weight sums over distinct words. Text length does not dilute the sums."""
    n_texts = len(words.lengths)
    hits = np.flatnonzero((weights > 0)[words.codes])
    hit_text_ids = np.searchsorted(lengths_to_offsets(words.lengths), hits, "right") - 1
    text_ids, word_ids = np.divmod(
        np.unique(hit_text_ids * len(weights) + words.codes[hits]), len(weights)
    )
    sorted_weights = weights[word_ids][np.lexsort((-weights[word_ids], text_ids))]
    rank = concat_ranges(np.bincount(text_ids, minlength=n_texts))
    total_weight = np.bincount(text_ids, sorted_weights, n_texts)
    return {
        f"{prefix}_density": np.bincount(hit_text_ids, minlength=n_texts)
        / words.lengths,
        f"{prefix}_weight_density": total_weight / words.lengths,
        **{
            f"{prefix}_top_{k}": np.bincount(
                text_ids, sorted_weights * (rank < k), n_texts
            )
            for k in range(1, _TOP_K_TERMS + 1)
        },
    }


def _extract_second_person_features(
    words: TokenizedTexts, weights: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute the rate of second-person pronouns and their proximity to lexicon matches."""
    is_pronoun = pc.is_in(words.plain, pa.array(SECOND_PERSON_PRONOUNS)).to_numpy(
        zero_copy_only=False
    )
    pronoun_positions = np.concatenate(
        [[-np.inf], np.flatnonzero(is_pronoun[words.codes]), [np.inf]]
    )
    hits = np.flatnonzero((weights > 0)[words.codes])
    text_offsets = lengths_to_offsets(words.lengths)
    text_ids = np.searchsorted(text_offsets, hits, "right") - 1
    prev_pronoun = pronoun_positions[np.searchsorted(pronoun_positions, hits) - 1]
    next_pronoun = pronoun_positions[np.searchsorted(pronoun_positions, hits, "right")]
    distance = np.minimum(
        np.where(prev_pronoun >= text_offsets[text_ids], hits - prev_pronoun, np.inf),
        np.where(
            next_pronoun < text_offsets[text_ids + 1], next_pronoun - hits, np.inf
        ),
    )
    proximity = np.zeros(len(words.lengths))
    np.maximum.at(proximity, text_ids, 1 / distance)
    targeted_weights = weights[words.codes[hits]] * (distance <= CONTEXT_WINDOW_WORDS)
    return {
        "second_person_rate": words.per_text(is_pronoun) / words.lengths,
        "second_person_proximity": proximity,
        "aimed_weight": np.bincount(text_ids, targeted_weights, len(words.lengths)),
    }


def _extract_style_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    """Compute length, capitalization, punctuation and obfuscation features."""
    data, offsets = get_string_buffers(words.written)

    def count_chars(characters: str) -> np.ndarray:
        return np.diff(
            lengths_to_offsets(_byte_mask(data, characters.encode()))[offsets]
        )

    def to_mask(values: pa.Array) -> np.ndarray:
        return values.to_numpy(zero_copy_only=False)

    word_bytes = np.diff(offsets)
    n_letters = count_chars(string.ascii_letters)
    n_bytes = np.maximum(words.per_text(word_bytes), 1)
    is_all_caps = to_mask(pc.utf8_is_upper(words.written)) & (n_letters > 2)
    is_obfuscated = to_mask(pc.not_equal(words.plain, words.trimmed)) & (n_letters > 0)
    return {
        "log_words": np.log(words.lengths),
        "capital_rate": words.per_text(count_chars(string.ascii_uppercase)) / n_bytes,
        "shouted_word_rate": words.per_text(is_all_caps) / words.lengths,
        "punctuation_rate": words.per_text(count_chars(string.punctuation)) / n_bytes,
        "exclamation_rate": words.per_text(count_chars("!?")) / words.lengths,
        "obfuscation_rate": words.per_text(is_obfuscated) / words.lengths,
    }


def _deobfuscate_words(words: pa.Array) -> pa.Array:
    """Map leetspeak to letters, drop separators, and collapse runs of 3+ equal ASCII characters to one."""
    data, offsets = get_string_buffers(words)
    data = _HOMOGLYPH_TABLE[data]
    is_repeat = np.zeros(len(data) + 1, bool)
    is_repeat[1:-1] = (data[1:] == data[:-1]) & (data[1:] < 128)
    is_repeat[offsets] = False
    is_elongation = is_repeat & (np.roll(is_repeat, 1) | np.roll(is_repeat, -1))
    keep_mask = ~(is_elongation[:-1] | _byte_mask(data, FILLERS))
    return to_string_array(data[keep_mask], lengths_to_offsets(keep_mask)[offsets])


def _byte_mask(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]
