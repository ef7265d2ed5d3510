"""An n-gram language model with Good-Turing discounting and Katz backoff (Katz, 1987).

    P(w | h) = d(c) * c / total(h)         if h w was seen c > 0 times
             = backoff(h) * P(w | h')      otherwise; h' is h without its first word

``backoff(h)`` redistributes exactly the probability mass left over by discounting to the words not
seen after ``h``, so each context's probabilities sum to 1. At the unigram level, the leftover mass
goes to out-of-vocabulary (OOV) words, weighted by a spelling model. No n-grams are pruned.

Text is split on ASCII whitespace, A-Z is lowercased, and an end-of-sequence (EOS) token is added.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import lengths_to_offsets
from halfstar.llm.blocks import LARGE_ROW_WRITE_OPTIONS, Block, join_replies, map_blocks
from halfstar.llm.ngrams import (
    BLOCK_BYTES,
    ShardLayout,
    read_lookup_results,
    explode_shards,
    build_vocabulary,
    count_ngrams,
    build_id_blocks,
    lookup_ngrams,
    store_sharded,
    build_token_blocks,
    word_columns,
)
from halfstar.llm.spelling import SpellingModel, fit_spelling
from halfstar.llm.stored import load_fields, save_fields
from halfstar.operators.relational import aggregate
from halfstar.session import freeing_shuffles
from halfstar.sources.scratch import release

_SCORES_SCHEMA = """doc_id long, n_tokens long, n_known long, base_score double, score double,
    spelling_score double"""


def good_turing_discounts(frequencies: Mapping[int, int], max_count: int) -> np.ndarray:
    """Compute Katz's discount factor ``d(c)`` for counts 0 through ``max_count + 1``.

    The last factor also applies to all higher counts. ``frequencies[c]`` is the number of n-grams
    seen ``c`` times. A count is not discounted if the data is too sparse for the formula to yield a
    factor between 0 and 1.
    """
    n = np.array([frequencies.get(count, 0) for count in range(max_count + 2)], float)
    counts = np.arange(1, max_count + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        correction = (max_count + 1) * n[-1] / n[1]
        factors = ((counts + 1) * n[2:] / (counts * n[1:-1]) - correction) / (
            1 - correction
        )
    is_valid = (factors > 1e-9) & (factors < 1 - 1e-9)
    return np.concatenate([[1.0], np.where(is_valid, factors, 1.0), [1.0]])


@dataclass(frozen=True)
class Unigrams:
    """Run-length encoded unigram counts, indexed by word id.

    Ids are frequency ranks, so there is one run per distinct count: at most ``sqrt(2 N)`` runs for
    ``N`` tokens, regardless of vocabulary size.
    """

    last_ids: np.ndarray
    counts: np.ndarray
    discounts: np.ndarray

    @property
    def n_words(self) -> int:
        """The number of distinct training tokens."""
        return int(self.last_ids.max(initial=0))

    @property
    def n_tokens(self) -> int:
        """The number of training tokens."""
        return int(self.counts @ np.diff(self.last_ids, prepend=0))

    def count(self, ids: np.ndarray) -> np.ndarray:
        """Return the training count of each word id."""
        return np.append(self.counts, 0)[np.searchsorted(self.last_ids, ids)]

    def probability(self, ids: np.ndarray) -> np.ndarray:
        """Return each word's discounted probability, or the leftover mass for the OOV id."""
        discounted = _apply_discounts(self.counts, self.discounts)
        leftover = (self.counts - discounted) @ np.diff(self.last_ids, prepend=0)
        run_probs = np.append(discounted, leftover or 1.0) / (
            self.n_tokens + (not leftover)
        )
        return run_probs[np.searchsorted(self.last_ids, ids)]


@dataclass(frozen=True)
class NgramLevel:
    """Stored tables for one n-gram order. Column ``wK`` is the word id ``K`` positions back."""

    ngrams: DataFrame  # w0, w1, ..., count
    contexts: DataFrame  # w1, ..., total, log_backoff
    discounts: np.ndarray


@dataclass(frozen=True)
class KatzModel:
    """A fitted Katz backoff model, backed by hash-partitioned tables in shared storage."""

    vocabulary: DataFrame
    unigrams: Unigrams
    levels: dict[int, NgramLevel]
    layout: ShardLayout
    spelling: SpellingModel

    def score(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Return ``doc_id, n_tokens, n_known, base_score, score, spelling_score`` for each row.

        ``score`` is the text's log10 probability, and ``base_score`` is the same under an add-one
        smoothed unigram baseline. ``n_known`` counts in-vocabulary tokens. The baseline treats all
        OOV tokens as a single word; ``spelling_score`` is the spelling model's contribution to
        ``score`` for those tokens.

        Null text is treated as empty and contains only the EOS token. Text is never truncated.
        Duplicate rows and rows with null ids each produce an output row, empty input produces empty
        output, and extra columns are ignored.
        """
        with freeing_shuffles(docs.sparkSession):
            token_blocks = build_token_blocks(docs, block_bytes)
            blocks = build_id_blocks(
                token_blocks, self.vocabulary, self.layout, self.spelling.log_shares
            )
        return self.score_blocks(blocks)

    def score_blocks(self, blocks: DataFrame) -> DataFrame:
        """Like :meth:`score`, for documents already stored as blocks of this model's word ids."""
        replies = [
            lookup_ngrams(blocks, table, range(min_lag, order), value_cols, self.layout)
            for order, level in self.levels.items()
            for table, min_lag, value_cols in (
                (level.ngrams, 0, ["count"]),
                (level.contexts, 1, ["total", "log_backoff"]),
            )
        ]
        replies = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), replies
        )
        discounts = {order: level.discounts for order, level in self.levels.items()}
        score_fn = partial(_score_block, self.unigrams, discounts, self.layout)
        return join_replies(blocks, replies, score_fn, _SCORES_SCHEMA)

    def save(self, folder: str) -> None:
        """Write the model as new Parquet tables, with the summary last as a commit marker."""
        self.vocabulary.write.parquet(f"{folder}/vocabulary")
        for order, level in self.levels.items():
            for name in ("ngrams", "contexts"):
                getattr(level, name).write.options(**LARGE_ROW_WRITE_OPTIONS).parquet(
                    f"{folder}/{name}_{order}"
                )
        fields = {
            name: asdict(getattr(self, name))
            for name in ("unigrams", "layout", "spelling")
        }
        discounts = {
            str(order): level.discounts for order, level in self.levels.items()
        }
        save_fields(
            self.vocabulary.sparkSession,
            f"{folder}/summary",
            **fields,
            discounts=discounts,
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> KatzModel:
        """Load a model committed by :meth:`save`."""
        fields = load_fields(spark, f"{folder}/summary")
        levels = {}
        for order, discounts in fields["discounts"].items():
            paths = (f"{folder}/{name}_{order}" for name in ("ngrams", "contexts"))
            levels[int(order)] = NgramLevel(*map(spark.read.parquet, paths), discounts)
        return cls(
            spark.read.parquet(f"{folder}/vocabulary"),
            Unigrams(**fields["unigrams"]),
            levels,
            ShardLayout(**fields["layout"]),
            SpellingModel(**fields["spelling"]),
        )


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    max_discounted_count: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> KatzModel:
    """Fit a model by counting n-grams of up to ``order`` tokens and computing backoff weights.

    Counts above ``max_discounted_count`` are considered reliable and are not discounted. A context
    with no leftover mass gets one pseudo-count for unseen words, so no text has zero probability.
    Null text is treated as empty, and duplicate rows are all counted. With empty input, every token
    is OOV and all bytes are equally likely.
    """
    model, blocks = _fit_model(docs, True, order, max_discounted_count, block_bytes)
    release(blocks)
    return model


def fit_and_score(
    docs: DataFrame,
    train_filter: Column,
    order: int = 2,
    max_discounted_count: int = 5,
    block_bytes: int = BLOCK_BYTES,
) -> tuple[KatzModel, DataFrame]:
    """Run :func:`fit_katz` on rows matching ``train_filter`` and score all, tokenizing once."""
    model, blocks = _fit_model(
        docs, train_filter, order, max_discounted_count, block_bytes
    )
    return model, model.score_blocks(blocks)


def _fit_model(
    docs: DataFrame,
    train_filter: Column | bool,
    order: int,
    max_discounted_count: int,
    block_bytes: int,
) -> tuple[KatzModel, DataFrame]:
    if order < 2:
        raise ValueError("order must be at least 2")
    with freeing_shuffles(docs.sparkSession):
        token_blocks = build_token_blocks(docs, block_bytes, train_filter)
        vocabulary, layout = build_vocabulary(token_blocks)
        unigrams = _build_unigrams(vocabulary, max_discounted_count)
        spelling = fit_spelling(vocabulary)
        blocks = build_id_blocks(token_blocks, vocabulary, layout, spelling.log_shares)
        levels: dict[int, NgramLevel] = {}
        for n in range(2, order + 1):
            ngrams = count_ngrams(blocks, n, max_discounted_count + 1, layout)
            shard_frequencies = ngrams.selectExpr(
                "posexplode(frequencies) AS (count, n)"
            )
            frequencies = dict(
                aggregate(shard_frequencies, ["count"], "sum(n) AS n").collect()
            )
            discounts = good_turing_discounts(frequencies, max_discounted_count)
            sums = (
                _bigram_sums(ngrams, discounts, unigrams, layout)
                if n == 2
                else _ngram_sums(ngrams, discounts, levels[n - 1], n)
            )
            levels[n] = NgramLevel(
                ngrams, _build_context_weights(sums, n, layout), discounts
            )
    return KatzModel(vocabulary, unigrams, levels, layout, spelling), blocks


def _build_unigrams(vocabulary: DataFrame, max_discounted_count: int) -> Unigrams:
    runs = (
        aggregate(vocabulary, ["count"], "bigint(max(id)) AS id")
        .toArrow()
        .sort_by("id")
    )
    last_ids = runs["id"].to_numpy()
    counts = runs["count"].to_numpy()
    frequencies = dict(zip(counts, np.diff(last_ids, prepend=0), strict=True))
    return Unigrams(
        last_ids, counts, good_turing_discounts(frequencies, max_discounted_count)
    )


def _apply_discounts(counts: np.ndarray, discounts: np.ndarray) -> np.ndarray:
    return counts * discounts[np.minimum(counts, len(discounts) - 1)]


def _discounted_count(discounts: np.ndarray) -> Column:
    index = F.least("count", F.lit(len(discounts) - 1)).cast("int")
    return F.col("count") * F.get(F.lit(discounts.tolist()), index)


def _bigram_sums(
    bigrams: DataFrame, discounts: np.ndarray, unigrams: Unigrams, layout: ShardLayout
) -> DataFrame:
    """Pre-aggregate the bigram backoff terms per shard and context.

    ``count`` is the raw count, ``freed`` is the amount removed by discounting, and ``lower`` is the
    total unigram probability of the words seen after the context.
    """

    def aggregate_shard(shard: Block) -> dict:
        contexts = shard.values("w1").dictionary_encode()
        counts = shard.values("count").to_numpy()
        sum_by_context = partial(np.bincount, contexts.indices.to_numpy())
        return {
            "w1": contexts.dictionary,
            "count": sum_by_context(counts).astype(np.int64),
            "freed": sum_by_context(counts - _apply_discounts(counts, discounts)),
            "lower": sum_by_context(
                unigrams.probability(shard.values("w0").to_numpy())
            ),
        }

    schema = f"w1 {layout.id_type}, count long, freed double, lower double"
    return map_blocks(bigrams, aggregate_shard, schema)


def _ngram_sums(
    ngrams: DataFrame, discounts: np.ndarray, lower_level: NgramLevel, n: int
) -> DataFrame:
    """Compute backoff terms for ``n > 2``. Every n-gram's suffix exists in ``lower_level``."""
    suffix_cols = word_columns(range(n - 1))
    lower_probs = (
        explode_shards(lower_level.ngrams)
        .join(explode_shards(lower_level.contexts), suffix_cols[1:])
        .select(
            *suffix_cols,
            (_discounted_count(lower_level.discounts) / F.col("total")).alias("lower"),
        )
    )
    leftover = F.col("count") - _discounted_count(discounts)
    return (
        explode_shards(ngrams)
        .join(lower_probs, suffix_cols)
        .withColumn("freed", leftover)
    )


def _build_context_weights(sums: DataFrame, n: int, layout: ShardLayout) -> DataFrame:
    context_cols = word_columns(range(1, n))
    totals = aggregate(
        sums,
        context_cols,
        "sum(count) + if(sum(freed) > 0, 0, 1) AS total",
        "if(sum(freed) > 0, sum(freed), 1) AS freed",
        "sum(lower) AS lower",
    )
    weights = totals.selectExpr(
        *context_cols, "total", "log10(freed / total / (1 - lower)) AS log_backoff"
    )
    return store_sharded(weights, context_cols, layout)


def _score_block(
    unigrams: Unigrams,
    discounts: dict[int, np.ndarray],
    layout: ShardLayout,
    block: Block,
    replies: pa.Table,
) -> pa.Table:
    codes = block.codes()
    word_ids = block.values("word_ids").to_numpy()
    lengths = block.values("lengths").to_numpy()

    def compute_log_probs(order: int) -> np.ndarray:
        """Return each token's log10 probability given the preceding ``order - 1`` tokens.

        An unseen context has a backoff weight of 1.
        """
        if order == 1:
            return np.log10(unigrams.probability(word_ids))[codes]
        (count,) = read_lookup_results(block, replies, range(order), ["count"], layout)
        total, log_probs = read_lookup_results(
            block, replies, range(1, order), ["total", "log_backoff"], layout
        )
        log_probs += compute_log_probs(order - 1)
        seen = count > 0
        log_probs[seen] = np.log10(
            _apply_discounts(count[seen], discounts[order]) / total[seen]
        )
        return log_probs

    def sum_by_document(values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, lengths_to_offsets(lengths)[:-1])

    word_counts = unigrams.count(word_ids)
    spelling_scores = block.values("spellings").to_numpy()
    baseline_log_probs = np.log10(
        (word_counts + 1) / (unigrams.n_tokens + unigrams.n_words + 1)
    )
    return pa.table(
        {
            "doc_id": block.values("doc_ids"),
            "n_tokens": lengths.astype(np.int64),
            "n_known": sum_by_document(np.sign(word_counts)[codes]),
            "base_score": sum_by_document(baseline_log_probs[codes]),
            "score": sum_by_document(compute_log_probs(max(discounts)))
            + spelling_scores,
            "spelling_score": spelling_scores,
        }
    )
