"""Tests for toxicity features, gradient-boosted trees, calibration and held-out accuracy."""

import random
import re
import string

import numpy as np
import pyarrow as pa
import pytest

from halfstar.llm import jobs
from halfstar.llm.boosting import BoostingConfig, fit_boosted_trees, fit_isotonic
from halfstar.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit_toxicity,
    load_toxicity,
    save_toxicity,
    score_toxicity,
)
from halfstar.llm.toxicity_features import extract_text_features
from halfstar.sources.tables import small_table
from tests.helpers import assert_same_rows, run_sql, to_tuples
from tests.llm.corpus import (
    documents,
    make_edge_case_rows,
    generate_text,
    add_conflicting_columns,
)

# Made-up words that stand in for real insults.
INSULTS = ("snorfle", "blatwit", "grubsel")


def make_labels_df(spark, rows):
    return small_table(spark, rows, "doc_id long, toxic int")


def test_features_match_hand_computed_values():
    lexicon = pa.table(
        {"is_stem": [False, True], "term": ["snorfle", "blat"], "weight": [3, 2]}
    )
    texts = [
        "You are a SN0RFLE!!",
        "s.n.o.r.f.l.e snoooorfle blatwits",
        "you",
        "snorfle",
        "",
    ]
    features = {
        k: v.tolist()
        for k, v in extract_text_features(pa.array(texts), lexicon).items()
    }
    assert features["word_density"] == [1 / 5, 2 / 4, 0, 1 / 2, 0]
    assert features["stem_top_1"] == [0, 2, 0, 0, 0]
    assert features["term_top_3"] == [3, 8, 0, 3, 0]
    assert features["second_person_proximity"] == [1 / 3, 0, 0, 0, 0]
    assert features["capital_rate"] == [7 / 16, 0, 0, 0, 0]
    assert features["exclamation_rate"] == [2 / 5, 0, 0, 0, 0]
    assert features["obfuscation_rate"] == [1 / 5, 2 / 4, 0, 0, 0]


def test_features_match_pure_python_reference():
    def normalize(raw_word):
        trimmed = raw_word.lower().rstrip(string.punctuation).lstrip("!.-(")
        deobfuscated = trimmed.translate(str.maketrans("013457@$!", "oieastasi"))
        return trimmed, re.sub(r"[._*-]", "", re.sub(r"(.)\1\1+", r"\1", deobfuscated))

    def compute_reference_features(text):
        raw_words = text.split()
        words = [normalize(word)[1] for word in raw_words]
        n = len(raw_words) + 1
        n_chars = len("".join(raw_words)) or 1
        weights = [
            3 * (word == "snorfle") + 2 * word.startswith("blat") for word in words
        ]
        pronoun_positions = [
            pos for pos, word in enumerate(words) if word in ("you", "du")
        ]
        distances = {
            pos: min(
                (abs(pos - pronoun_pos) for pronoun_pos in pronoun_positions),
                default=np.inf,
            )
            for pos in np.flatnonzero(weights)
        }
        obfuscated = [
            w
            for w in raw_words
            if len(set(normalize(w))) > 1 and re.search("[A-Za-z]", w)
        ]
        return {
            "term_density": len(distances) / n,
            "term_top_2": sum(
                sorted(dict(zip(raw_words, weights, strict=True)).values())[-2:]
            ),
            "second_person_rate": len(pronoun_positions) / n,
            "second_person_proximity": 1 / min(distances.values(), default=np.inf),
            "aimed_weight": sum(
                weights[pos] for pos, distance in distances.items() if distance <= 5
            ),
            "capital_rate": sum(map(str.isupper, text)) / n_chars,
            "punctuation_rate": sum(map(text.count, string.punctuation)) / n_chars,
            "obfuscation_rate": len(obfuscated) / n,
        }

    rng = random.Random(0)
    lexicon = [[False, True], ["snorfle", "blat"], [3, 2]]
    words = "snorfle SN0RFLE! s.n.o.r.f.l.e blaaatwit bl@t You (du) yours2 the of ... 1337".split()
    texts = [" ".join(rng.choices(words, k=n % 25)) for n in range(300)]
    actual = extract_text_features(
        pa.array(texts), pa.table(lexicon, ["is_stem", "term", "weight"])
    )
    for row, expected in enumerate(map(compute_reference_features, texts)):
        assert {name: actual[name][row] for name in expected} == pytest.approx(expected)


def test_boosted_trees_match_exhaustive_split_search():
    def fit_predict_tree(mask, depth):
        def score_node(node_mask):
            return residual[node_mask].sum() ** 2 / (
                hessian[node_mask].sum() + config.l2
            )

        splits = [
            (mask & (x <= threshold), mask & (x > threshold))
            for x in features.T
            for threshold in range(9)
        ]
        left, right = max(splits, key=lambda split: sum(map(score_node, split)))
        if (
            depth
            and score_node(left) + score_node(right) - score_node(mask)
            >= config.min_gain
        ):
            return fit_predict_tree(left, depth - 1) + fit_predict_tree(
                right, depth - 1
            )
        return mask * residual[mask].sum() / (hessian[mask].sum() + config.l2)

    rng = np.random.default_rng(0)
    config = BoostingConfig(trees=8)
    features = rng.integers(10, size=(800, 4)).astype(float)
    labels = (
        features[:, 0] * features[:, 1] + rng.normal(0, 9, 800) > 4 * features[:, 2]
    ).astype(int)
    margin = np.full(800, np.log((labels.sum() + 0.5) / (800.5 - labels.sum())))
    for _ in range(config.trees):
        probability = 1 / (1 + np.exp(-margin))
        residual, hessian = labels - probability, probability * (1 - probability)
        margin += config.learning_rate * fit_predict_tree(
            np.ones(800, bool), config.depth
        )
    assert fit_boosted_trees(features, labels, config).margin(
        features
    ) == pytest.approx(margin)


def test_saved_model_keeps_all_predictive_terms_in_large_lexicon(spark, tmp_path):
    rng = random.Random(0)
    toxic_terms = sorted(
        {"".join(rng.sample(string.ascii_lowercase, 8)) for _ in range(21_000)}
    )
    rows = [(n, " ".join(rng.sample(toxic_terms, len(toxic_terms)))) for n in range(6)]
    rows += [(n, generate_text(n, 9)) for n in range(6, 90)]
    docs = documents(spark, rows)
    model = fit_toxicity(
        docs, make_labels_df(spark, [(n, int(n < 6)) for n in range(90)])
    )
    save_toxicity(spark, model, str(tmp_path))
    loaded_model = load_toxicity(spark, str(tmp_path))
    assert set(toxic_terms) <= set(loaded_model.lexicon["term"].to_pylist())
    texts = pa.array([text for _, text in rows[5:8]])
    assert loaded_model.probabilities(texts) == model.probabilities(texts)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4_000, 4))
    labels = (features[:, 0] > 0.3) & ((features[:, 1] > 0.6) | (features[:, 2] < 0.2))
    model = fit_boosted_trees(
        features[:3_000], labels[:3_000].astype(int), BoostingConfig()
    )
    assert np.mean((model.margin(features[3_000:]) > 0) == labels[3_000:]) > 0.96


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    labels = np.array([0, 1, 0, 0, 1, 0, 1])
    margins, probabilities = fit_isotonic(np.array([1.0, 2, 3, 4, 5, 5, 6]), labels)
    assert margins.tolist() == [1, 3, 5, 6]
    assert probabilities.tolist() == [0, 1 / 3, 1 / 2, 1]


def test_scores_edge_cases_and_detects_insult_at_end_of_long_text(spark):
    def make_text(n):
        insults = (
            f"{INSULTS[n % 3]} {generate_text(-n, 3)} {INSULTS[n % 2]}"
            if n % 5 == 0
            else ""
        )
        return f"{generate_text(n, 20 + n % 7 * 60)} {insults}"

    docs = add_conflicting_columns(
        documents(
            spark,
            [(n, make_text(n)) for n in range(1_000, 1_600)] + make_edge_case_rows(),
        )
    )
    labels = [(n, int(n % 5 == 0)) for n in range(1_000, 1_600)]
    labels += [(1_000, 1), (1_001, None), (None, 1), (0, 0), (1, 0), (999_999, 1)]
    model = fit_toxicity(
        docs,
        add_conflicting_columns(make_labels_df(spark, labels)),
        TrainingConfig(max_rows=500),
    )

    toxic_rows = [
        (500, f"{generate_text(1, 400_000)} Snorfle, you bl4twit!"),
        (None, "grubsel snorfle"),
    ]
    test_df = add_conflicting_columns(
        documents(spark, make_edge_case_rows() + toxic_rows)
    )
    filtered_df = drop_toxic(test_df, model)
    assert filtered_df.columns == test_df.columns
    assert_same_rows(filtered_df.select("doc_id", "text"), make_edge_case_rows())
    assert all(
        0 <= score <= 1
        for (score,) in to_tuples(score_toxicity(test_df, model).select("score"))
    )


@pytest.mark.parametrize(("marks", "score"), [([], 0.0), ([(1, 1), (2, 1)], 1.0)])
def test_empty_or_single_class_labels_give_constant_score(spark, marks, score):
    docs = documents(spark, [(1, "a text"), (2, None)])
    model = fit_toxicity(docs, make_labels_df(spark, marks))
    assert to_tuples(score_toxicity(docs, model).select("score")) == [
        (score,),
        (score,),
    ]
    assert to_tuples(score_toxicity(documents(spark, []), model)) == []


def test_job_is_accurate_and_calibrated_on_held_out_labels(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels_by_id = dict(to_tuples(run_sql(folder, "SELECT doc_id, toxic FROM labels")))
    scored = to_tuples(jobs.toxicity_scores(spark, folder).filter("held_out"))
    labels, scores, predictions = np.array(
        [(labels_by_id[r[0]], *r[2:]) for r in scored if r[0] in labels_by_id]
    ).T
    assert 2 * (labels @ predictions) / (labels.sum() + predictions.sum()) > 0.9
    assert scores.mean() == pytest.approx(labels.mean(), abs=0.02)
