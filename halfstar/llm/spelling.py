"""Character-level model that distributes the unknown-word probability over out-of-vocabulary words.

A byte trigram model with Witten-Bell smoothing, trained on the distinct training words, assigns a
probability to every byte string. After excluding the known words and renormalizing by the remaining
mass, the probabilities sum to exactly 1. A plausible new word is thus penalized far less than noise.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from halfstar.llm.arrays import search_sorted, lengths_to_offsets, get_string_buffers
from halfstar.llm.frames import map_slices, text_slices
from halfstar.operators.relational import aggregate

# Words never contain a space, so it serves as both the start padding and the end-of-word marker.
_BOUNDARY_BYTE = ord(" ")
_NGRAM_ORDER = 3
_WORDS_PER_BATCH = 1 << 18


@dataclass(frozen=True)
class SpellingModel:
    """Sorted observed trigrams (at most ``2 ** 24`` for any corpus) and their counts."""

    trigrams: np.ndarray
    counts: np.ndarray
    known_mass: float = 0.0

    def log_shares(self, words: pa.Array) -> np.ndarray:
        """Return the log10 probability of each word, given that it is out of vocabulary."""
        log_probs = np.empty(len(words))
        for batch_slice in text_slices(words, max_rows=_WORDS_PER_BATCH):
            trigrams, lengths = _extract_trigrams(words[batch_slice])
            encoded = pa.array(trigrams).dictionary_encode()
            byte_log_probs = np.log10(
                self._probabilities(encoded.dictionary.to_numpy())
            )[encoded.indices]
            log_probs[batch_slice] = np.add.reduceat(
                byte_log_probs, lengths_to_offsets(lengths)[:-1]
            )
        return log_probs - np.log10(1 - self.known_mass)

    def _probabilities(self, query_trigrams: np.ndarray) -> np.ndarray:
        """Return the Witten-Bell interpolated probability of each trigram's last byte."""
        probabilities = np.full(len(query_trigrams), 1 / 256)
        for n_bytes in range(1, _NGRAM_ORDER + 1) if len(self.counts) else ():
            ngrams, codes = np.unique_inverse(self.trigrams % 256**n_bytes)
            counts = np.bincount(codes, self.counts)
            contexts, context_starts, _, n_successors = np.unique_all(ngrams >> 8)
            is_seen, ngram_idx = search_sorted(query_trigrams % 256**n_bytes, ngrams)
            has_context, context_idx = search_sorted(
                query_trigrams % 256**n_bytes >> 8, contexts
            )
            weights = (
                counts[ngram_idx] * is_seen + n_successors[context_idx] * probabilities
            )
            totals = (np.add.reduceat(counts, context_starts) + n_successors)[
                context_idx
            ]
            probabilities = np.where(has_context, weights / totals, probabilities)
        return probabilities


def fit_spelling(vocabulary: DataFrame) -> SpellingModel:
    """Fit a spelling model on the ``word`` column of a deduplicated vocabulary."""

    def count_trigrams(batch: pa.RecordBatch) -> dict:
        return np.unique_counts(_extract_trigrams(batch["word"])[0])._asdict()

    def sum_probability_mass(batch: pa.RecordBatch) -> dict:
        return {"mass": [np.sum(10 ** base_model.log_shares(batch["word"]))]}

    map_word_batches = partial(
        map_slices, vocabulary.select("word"), max_rows=_WORDS_PER_BATCH
    )
    partial_counts = map_word_batches(
        count_trigrams, "values long, counts long", "word"
    )
    totals = (
        aggregate(partial_counts, ["values"], "sum(counts)").toArrow().sort_by("values")
    )
    base_model = SpellingModel(*(column.to_numpy() for column in totals.columns))
    masses = map_word_batches(sum_probability_mass, "mass double", "word")
    return replace(
        base_model, known_mass=masses.selectExpr("nvl(sum(mass), 0D)").first()[0]
    )


def _extract_trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed trigram ending at each byte and end-of-word marker, and the count per word."""
    data, offsets = get_string_buffers(words)
    terminated = np.insert(data, offsets[1:], _BOUNDARY_BYTE).astype(np.int64)
    trigrams, previous = terminated.copy(), terminated
    for lag in range(1, _NGRAM_ORDER):
        previous = np.where(
            (previous == _BOUNDARY_BYTE) & (lag > 1),
            _BOUNDARY_BYTE,
            np.roll(terminated, lag),
        )
        trigrams |= previous << 8 * lag
    return trigrams, np.diff(offsets) + 1
