"""Jobs that estimate effects on the full rating history."""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from halfstar.defaults import LAMBDA
from halfstar.models import genres, temporal
from halfstar.models.additive import EffectsModel
from halfstar.models.effects import fit_effects, fit_group_effect, compute_movie_totals
from halfstar.models.joint import fit_jointly
from halfstar.operators.relational import filter_rated
from halfstar.sources.scratch import (
    resolve_new_output_folder,
    resolve_output_folder,
    scratch_scope,
)
from halfstar.sources.tables import (
    RATING_COLUMNS,
    read_movies,
    read_probe,
    read_ratings,
    small_table,
    write_table,
)


def movie_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate how far each movie is rated above or below the global mean."""
    return compute_movie_totals(read_ratings(spark, data_dir)).effects(lam, "n").table


def user_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate each user's rating bias after removing the movie effects."""
    ratings = filter_rated(read_ratings(spark, data_dir))
    residuals = compute_movie_totals(ratings).remove_from(ratings, lam)
    return fit_group_effect(residuals, ["user_id"], "residual", lam).withColumnRenamed(
        "effect", "b_u"
    )


def genre_effects(spark: SparkSession, data_dir: str, lam: float = 0.0) -> DataFrame:
    """Estimate the effect of each genre combination after removing the movie and user effects."""
    return fit_effects(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), lam
    ).genres


def regularized_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = LAMBDA,
) -> DataFrame:
    """Fit and save the regularized model, and return its global mean and all effects.

    Pass the output folder to downstream jobs as ``model_dir`` to avoid refitting.
    """
    model = fit_and_store(
        spark, data_dir, resolve_output_folder(spark, output_dir, "model"), lam
    )
    return model.labelled_terms()


def score_probe_ratings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Score every probe row with a saved model; predictions are null for unseen users or movies."""
    if model_dir is None:
        model = fit_and_store(
            spark, data_dir, resolve_output_folder(spark, None, "model")
        )
    else:
        model = EffectsModel.load(spark, model_dir)
    return model.predict(read_probe(spark, data_dir)).select(*RATING_COLUMNS, "pred")


@scratch_scope()
def fit_and_store(
    spark: SparkSession, data_dir: str, folder: str, lam: float = LAMBDA
) -> EffectsModel:
    """Fit the movie, user and genre effects, save the model to ``folder`` and return it reloaded."""
    fit_effects(read_ratings(spark, data_dir), read_movies(spark, data_dir), lam).save(
        folder
    )
    return EffectsModel.load(spark, folder)


def joint_effects(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lam: float = LAMBDA,
) -> DataFrame:
    """Fit movie and user effects jointly to a tolerance of 0.001, and write a convergence report.

    If the fit does not converge, an error is raised after the report is written.
    """
    folder = resolve_new_output_folder(
        spark, output_dir, "joint_effects", "convergence"
    )
    model, convergence = fit_jointly(read_ratings(spark, data_dir), lam)
    schema = "converged boolean, iterations int, error_bound double"
    write_table(
        small_table(spark, [astuple(convergence)], schema), f"{folder}/convergence"
    )
    convergence.require()
    return model.terms()


def daily_frequency_effects(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Estimate the effect of the number of ratings a user gives on the same day."""
    return temporal.fit_frequency_effects(read_ratings(spark, data_dir), lam)


def user_rating_drift(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Estimate the linear drift in each user's rating bias over time."""
    return temporal.fit_user_drift(read_ratings(spark, data_dir), lam)


def user_genre_affinity(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Estimate each user's affinity for each genre after removing the movie and user effects."""
    return genres.compute_genre_affinities(
        read_ratings(spark, data_dir), read_movies(spark, data_dir), lam
    )


def single_genre_weights(
    spark: SparkSession, data_dir: str, lam: float = LAMBDA
) -> DataFrame:
    """Fit one weight per individual genre, so that unseen genre combinations can be scored."""
    ratings = read_ratings(spark, data_dir)
    movies = read_movies(spark, data_dir)
    return genres.fit_genre_weights(ratings, movies, lam)
