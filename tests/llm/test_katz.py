"""Test the Katz backoff language model against a dictionary-based reference implementation."""

import random
import re
import string
import zlib
from collections import Counter, defaultdict
from functools import cache
from math import log10, prod

import numpy as np
import pytest

from halfstar.llm import jobs
from halfstar.llm.katz import KatzModel, fit_katz, good_turing_discounts
from halfstar.llm.ngrams import _distinct_rows
from halfstar.sources.tables import read_table
from tests.helpers import assert_same_rows, run_sql, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

START, END, UNKNOWN = "<start >", "", "<unknown >"


def tokens(text):
    return [
        *re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode()),
        END,
    ]


class ReferenceSpellingModel:
    def __init__(self, words):
        self.after = defaultdict(Counter)
        for context, byte in (step for word in words for step in self.steps(word)):
            for start in range(3):
                self.after[context[start:]][byte] += 1
        self.step_probability = cache(self.step_probability)
        self.left = 1 - sum(prod(self.probabilities(word)) for word in words)

    def steps(self, word):
        padded = f"  {word} ".encode()
        return [(padded[i : i + 2], byte) for i, byte in enumerate(padded[2:])]

    def step_probability(self, context, byte):
        counts = self.after[context]
        backoff_prob = self.step_probability(context[1:], byte) if context else 1 / 256
        return (
            (counts[byte] + len(counts) * backoff_prob) / (counts.total() + len(counts))
            if counts
            else backoff_prob
        )

    def probabilities(self, word):
        return [self.step_probability(*step) for step in self.steps(word)]

    def log_share(self, word):
        return sum(map(log10, self.probabilities(word))) - log10(self.left)


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.after = defaultdict(Counter)
        for context, word in (pair for text in texts for pair in self.steps(text)):
            for start in range(order):
                self.after[context[start:]][word] += 1
        counts_of_counts = [Counter() for _ in range(order)]
        for context, counts in self.after.items():
            counts_of_counts[len(context)].update(counts.values())
        self.discounts = [
            good_turing_discounts(histogram, 5) for histogram in counts_of_counts
        ]
        self.distribution = cache(self.distribution)
        self.spelling = ReferenceSpellingModel(self.after[()])

    def steps(self, text):
        padded = [START] * (self.order - 1) + tokens(text)
        return [
            (tuple(padded[i : i + self.order - 1]), w)
            for i, w in enumerate(tokens(text))
        ]

    def distribution(self, context):
        """Return the probabilities of words seen after the context, and its backoff weight."""
        counts = self.after[context]
        discounted = {
            word: n * self.discounts[len(context)][min(n, 6)]
            for word, n in counts.items()
        }
        total = counts.total() + (discounted == counts)
        seen_probs = {word: mass / total for word, mass in discounted.items()}
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return seen_probs, (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        seen_probs, backoff_weight = self.distribution(context)
        if word in seen_probs:
            return seen_probs[word]
        return backoff_weight * (self.probability(context[1:], word) if context else 1)

    def scores(self, text):
        counts, words = self.after[()], tokens(text)
        denominator = counts.total() + len(counts) + 1
        oov_counts = Counter(word for word in words if word not in counts)
        spelling_score = sum(
            (n * self.spelling.log_share(word) for word, n in oov_counts.items()), 0.0
        )
        return (
            len(words),
            sum(word in counts for word in words),
            sum(log10((counts[word] + 1) / denominator) for word in words),
            sum(log10(self.probability(*step)) for step in self.steps(text))
            + spelling_score,
            spelling_score,
        )


def test_good_turing_discounts_match_hand_computed_values():
    # For 100, 30 and 10 n-grams of counts 1, 2 and 3: c* = 0.6 and 1, and 3 * 10 / 100 = 0.3.
    assert good_turing_discounts({1: 100, 2: 30, 3: 10}, 2) == pytest.approx(
        [1, 3 / 7, 2 / 7, 1]
    )
    assert good_turing_discounts({}, 2).tolist() == [1, 1, 1, 1]


@pytest.mark.parametrize("order", [2, 3])
def test_saved_model_matches_reference_on_edge_case_rows(spark, tmp_path, order):
    train_rows = [
        *make_edge_case_rows()[:14],
        *((i, generate_text(i, 200, 900)) for i in range(200, 260)),
    ]
    train_rows += make_edge_case_rows()[-4:]
    eval_rows = [
        *make_edge_case_rows(),
        *((i, generate_text(i, 100, 2_000)) for i in range(250, 270)),
    ]
    reference = ReferenceKatzModel([text for _, text in train_rows], order)
    for context in [
        (),
        ("w1",),
        ("word",),
        (START,),
        ("new",),
        ("w1", "w2"),
        (START, "w1"),
    ]:
        words = [*reference.after[()], UNKNOWN]
        assert sum(
            reference.probability(context[1 - order :], w) for w in words
        ) == pytest.approx(1)
    for context in [b"  ", b" w", b"w1", b"?w", b"??"]:
        byte_probs = (
            reference.spelling.step_probability(context, byte) for byte in range(256)
        )
        assert sum(byte_probs) == pytest.approx(1)

    # Train on three partitions and score eight, so model shard replication is also exercised.
    fit_katz(
        add_conflicting_columns(documents(spark, train_rows)).coalesce(3), order
    ).save(str(tmp_path))
    model = KatzModel.load(spark, str(tmp_path))
    scores_df = model.score(
        add_conflicting_columns(documents(spark, eval_rows)).repartition(8)
    )
    assert_same_rows(
        scores_df,
        [(doc_id, *reference.scores(text)) for doc_id, text in eval_rows],
        1e-5,
    )


def test_job_fits_only_on_training_folds(spark, small):
    rows = to_tuples(run_sql(small, "SELECT doc_id, text FROM documents"))
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id, _ in rows}
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if not held_out[doc_id]], 2
    )
    expected = []
    for doc_id, text in rows:
        n_tokens, n_known, *scores = reference.scores(text)
        expected.append(
            (
                doc_id,
                held_out[doc_id],
                n_tokens,
                n_known,
                reference.after[()].total(),
                *scores,
            )
        )
    assert_same_rows(jobs.language_model_scores(spark, small), expected, 1e-6)
    # The unigram baseline has no spelling model for unknown words, so exclude the spelling score.
    assert (
        sum(
            score - spelling - baseline
            for _, is_held_out, *_, baseline, score, spelling in expected
            if is_held_out
        )
        > 0
    )


def test_gibberish_scores_below_held_out_prose(spark, data_root):
    docs_df = read_table(spark, str(data_root / "sf0.01"), "documents")
    rng = random.Random(0)
    random_words = [
        "".join(rng.choices(string.ascii_lowercase, k=3 + i % 7)) for i in range(300)
    ]
    model = fit_katz(docs_df.filter(~jobs.in_fold(7, 2)))
    held_out_df = docs_df.filter(jobs.in_fold(7, 2)).select("doc_id", "text")
    scores_df = model.score(
        held_out_df.union(documents(spark, [(-1, " ".join(random_words))]))
    )
    per_token_scores = dict(
        to_tuples(scores_df.selectExpr("doc_id", "score / n_tokens"))
    )
    gibberish_score = per_token_scores.pop(-1)
    assert (
        np.mean([score > gibberish_score for score in per_token_scores.values()])
        >= 0.95
    )


@pytest.mark.parametrize("largest", [9, 2**20, 2**40])
def test_distinct_rows_are_exact_for_any_id_bit_width(largest):
    rng = np.random.default_rng(0)
    rows = rng.choice(rng.integers(largest, size=6), size=(500, 3))
    distinct, codes = _distinct_rows(list(rows.T))
    assert np.array_equal(np.column_stack(distinct), np.unique(rows, axis=0))
    assert np.array_equal(np.column_stack(distinct)[codes], rows)


def test_empty_tables(spark):
    model = fit_katz(documents(spark, []))
    assert to_tuples(model.score(documents(spark, []))) == []
    spelling_score = 5 * log10(1 / 256)
    scores_df = model.score(documents(spark, [(1, "a b")]))
    assert_same_rows(scores_df, [(1, 3, 0, 0.0, spelling_score, spelling_score)])
