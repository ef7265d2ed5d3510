"""Toxicity scoring with gradient-boosted trees over dense features and isotonic calibration.

The lexicon is learned from the labels, so the model adapts to any language and moderation policy.
Scoring a text with a lexicon fitted on it would leak its label, so training is cross-fitted: each
fold's features use a lexicon fitted on the other folds, and the calibration is fitted on
out-of-fold margins.
"""

from __future__ import annotations

from dataclasses import asdict, dataclass, field
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.arrays import to_list_array
from halfstar.llm.blocks import flatten_list_column
from halfstar.llm.boosting import (
    BoostingConfig,
    TreeEnsemble,
    fit_boosted_trees,
    fit_isotonic,
)
from halfstar.llm.frames import (
    store_join_keys,
    map_slices,
    make_text_udf,
    sanitize_text,
)
from halfstar.llm.stored import load_fields, save_fields
from halfstar.llm.toxicity_features import count_terms, extract_text_features
from halfstar.operators.relational import aggregate
from halfstar.session import freeing_shuffles
from halfstar.sources.scratch import materialize_measured, scratch_scope


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for :func:`fit_toxicity`.

    Training uses at most ``max_rows`` labelled documents, sampled by a hash of their ids. The
    lexicon contains the terms in that sample that are at least ``min_lift`` times as common in
    toxic texts as in clean ones.
    """

    max_rows: int = 50_000
    min_lift: float = 5.0
    folds: int = 5
    boosting: BoostingConfig = field(default_factory=BoostingConfig)


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted lexicon (``is_stem, term, weight``), tree ensemble and calibration knots."""

    lexicon: pa.Table
    forest: TreeEnsemble
    calibration: tuple[np.ndarray, np.ndarray]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        """Return the calibrated probability that each text is toxic."""
        margins = self.forest.margin(_build_feature_matrix(texts, self.lexicon))
        return pa.array(np.interp(margins, *self.calibration))


@scratch_scope()
def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, joined on ``doc_id`` to the ``toxic`` flags in ``labels``.

    Rows with a null label or id are ignored. Texts are deduplicated, and a text is toxic if any of
    its labels is. If the labels contain a single class, every text scores that label; if there are
    no labels, every text scores 0.
    """
    with freeing_shuffles(docs.sparkSession):
        examples, metrics = materialize_measured(
            _build_training_examples(docs, labels, settings),
            "examples",
            prior="(count_if(toxic = 1) + 1.0D) / (count(*) + 2)",
        )
        lexicons = _fit_fold_lexicons(examples, metrics["prior"], settings)
        features, targets, folds = _compute_cross_fitted_features(examples, lexicons)
    margins = np.zeros(len(targets))
    for fold in np.unique(folds):
        in_fold = folds == fold
        margins[in_fold] = fit_boosted_trees(
            features[~in_fold], targets[~in_fold], settings.boosting
        ).margin(features[in_fold])
    ensemble = fit_boosted_trees(features, targets, settings.boosting)
    return ToxicityModel(lexicons[-1], ensemble, fit_isotonic(margins, targets))


def save_toxicity(spark: SparkSession, model: ToxicityModel, path: str) -> None:
    """Save a model as new Parquet tables. The trees are written last and mark it as complete."""
    spark.createDataFrame(model.lexicon).write.parquet(f"{path}/lexicon")
    calibration = {"knots": np.stack(model.calibration)}
    save_fields(
        spark, f"{path}/trees", forest=asdict(model.forest), calibration=calibration
    )


def load_toxicity(spark: SparkSession, path: str) -> ToxicityModel:
    """Load a model that was fully written by :func:`save_toxicity`."""
    parts = load_fields(spark, f"{path}/trees")
    lexicon = spark.read.parquet(f"{path}/lexicon").toArrow().combine_chunks()
    return ToxicityModel(
        lexicon, TreeEnsemble(**parts["forest"]), tuple(parts["calibration"]["knots"])
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed only from each row's ``text``.

    A null text is scored as empty, and texts are never truncated. All rows, including duplicates,
    and all columns are preserved, except that an existing ``score`` column is replaced. Empty input
    returns an empty DataFrame.
    """
    return docs.withColumn("score", _build_score_column(docs.sparkSession, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below ``threshold``, unchanged."""
    return docs.filter(_build_score_column(docs.sparkSession, model) < threshold)


def _build_score_column(spark: SparkSession, model: ToxicityModel) -> Column:
    return make_text_udf(spark, model.probabilities, "double")(sanitize_text())


def _build_feature_matrix(texts: pa.Array, lexicon: pa.Table) -> np.ndarray:
    return np.column_stack(list(extract_text_features(texts, lexicon).values())).astype(
        np.float32
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig
) -> DataFrame:
    """Return ``text, toxic, digest, fold`` for each distinct text in the sampled documents."""
    valid_labels = (
        labels.select("doc_id", "toxic")
        .dropna()
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    doc_labels = aggregate(
        valid_labels, ["doc_id"], "max(int(int(toxic) != 0)) AS toxic"
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(settings.max_rows)
    labelled = docs.select("doc_id", sanitize_text()).join(
        store_join_keys(sample), "doc_id"
    )
    deduplicated = aggregate(labelled, ["text"], "max(toxic) AS toxic")
    return deduplicated.withColumns(
        {
            "digest": F.xxhash64("text"),
            "fold": F.pmod(F.xxhash64("text"), settings.folds),
        }
    ).sortWithinPartitions("toxic", "fold")


def _fit_fold_lexicons(
    examples: DataFrame, prior: float, settings: TrainingConfig
) -> list[pa.Table]:
    """Return one out-of-fold lexicon per fold, followed by the lexicon fitted on all folds."""

    def count_batch_terms(batch: pa.RecordBatch) -> dict:
        group_keys = 2 * batch["fold"].to_numpy() + batch["toxic"].to_numpy()
        tables = {
            key: count_terms(batch["text"].filter(group_keys == key))
            for key in np.unique(group_keys)
        }
        fold, toxic = np.divmod(
            np.repeat(list(tables), [*map(len, tables.values())]), 2
        )
        counts = pa.concat_tables(tables.values())
        columns = {name: counts[name].combine_chunks() for name in counts.column_names}
        return {**columns, "fold": fold, "toxic": toxic}

    def build_weight_expr(held_out_fold: int) -> str:
        """Build the SQL for a term's log lift, smoothed with two pseudo-counts at the class prior.

        Near-duplicates of one toxic text would inflate the weights of all its rare words. They
        repeat each word after the same preceding word, so a term's support is capped at its number
        of distinct predecessors. That number is estimated from a bitmap by linear counting.
        """
        toxic_filter, clean_filter = (
            f"FILTER (WHERE toxic = {y} AND fold != {held_out_fold})" for y in (1, 0)
        )
        n_contexts = (
            f"round(-64 * ln(1 - bit_count(bit_or(contexts) {toxic_filter}) / 64))"
        )
        support = f"least(sum(n_texts) {toxic_filter}, {n_contexts})"
        odds = f"({support} + {2 * prior}D) / (nvl(sum(n_texts) {clean_filter}, 0) + {2 - 2 * prior}D)"
        log_lift = f"ln({odds}) - ({log(prior / (1 - prior))}D)"
        return f"if({support} > 1 AND {log_lift} >= {log(settings.min_lift)}D, {log_lift}, 0)"

    schema = "is_stem boolean, term string, n_texts long, contexts long, fold long, toxic long"
    weight_cols = [f"weight_{fold}" for fold in range(settings.folds + 1)]
    weights = aggregate(
        map_slices(examples.drop("digest"), count_batch_terms, schema),
        ["is_stem", "term"],
        *(
            f"{build_weight_expr(fold)} AS {name}"
            for fold, name in enumerate(weight_cols)
        ),
    )
    terms = weights.filter(F.greatest(*weight_cols) > 0).toArrow().combine_chunks()
    return [
        terms.select(["is_stem", "term", name]).rename_columns({name: "weight"})
        for name in weight_cols
    ]


def _compute_cross_fitted_features(
    examples: DataFrame, lexicons: list[pa.Table]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, label and fold of each example, sorted by text hash for determinism."""
    n_features = _build_feature_matrix(pa.array([""]), lexicons[0]).shape[1]

    def featurize_batch(batch: pa.RecordBatch) -> dict:
        folds = batch["fold"].to_numpy()
        matrix = np.empty((len(batch), n_features), np.float32)
        for fold in np.unique(folds):
            in_fold = folds == fold
            matrix[in_fold] = _build_feature_matrix(
                batch["text"].filter(in_fold), lexicons[fold]
            )
        features = to_list_array(matrix.ravel(), np.full(len(batch), n_features))
        return {
            **{name: batch[name] for name in ("digest", "toxic", "fold")},
            "features": features,
        }

    schema = "digest long, toxic int, fold long, features array<float>"
    table = map_slices(examples, featurize_batch, schema).toArrow().sort_by("digest")
    matrix = flatten_list_column(table, "features").to_numpy().reshape(-1, n_features)
    return matrix, table["toxic"].to_numpy(), table["fold"].to_numpy()
