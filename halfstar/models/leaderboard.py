"""Movie rankings by regularized mean rating, so that small samples do not dominate."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.defaults import LAMBDA
from halfstar.functions.numbers import round_for_ordering, sql_double
from halfstar.models.effects import compute_movie_totals
from halfstar.operators.ordering import with_sorted_row_number, top_k_per_group
from halfstar.operators.relational import join_catalogue, explode_genres
from halfstar.session import run_in_parallel


def compute_movie_scores(train: DataFrame, lam: float = LAMBDA) -> DataFrame:
    """Return each movie's ``n``, ``mean_rating`` and ``score`` (shrunk towards the global mean)."""
    totals = compute_movie_totals(train)
    return totals.effects(lam, "n", "total / n AS mean_rating").table.selectExpr(
        "movie_id", "n", "mean_rating", f"{sql_double(totals.mu)} + b_i AS score"
    )


def rank_movies(scores: DataFrame, catalogue: DataFrame) -> DataFrame:
    """Rank :func:`compute_movie_scores` output by score (``rank``) and by mean (``plain_rank``)."""

    def with_rank(df: DataFrame, order_col: str, rank_col: str) -> DataFrame:
        rounded_df = df.withColumn("level", round_for_ordering(order_col))
        return with_sorted_row_number(
            rounded_df, [F.desc("level"), "movie_id"], rank_col
        ).drop("level")

    score_ranks_df, mean_ranks_df = run_in_parallel(
        scores.sparkSession,
        partial(with_rank, scores, "score", "rank"),
        partial(
            with_rank,
            scores.select("movie_id", "mean_rating"),
            "mean_rating",
            "plain_rank",
        ),
    )
    ranks_df = score_ranks_df.join(mean_ranks_df.drop("mean_rating"), "movie_id")
    enriched_df = join_catalogue(ranks_df, catalogue, "title")
    return enriched_df.select(
        "movie_id", "title", "n", "mean_rating", "score", "rank", "plain_rank"
    )


def get_top_movies_per_genre(
    scores: DataFrame, catalogue: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` movies in each individual genre from :func:`compute_movie_scores`."""
    enriched_df = scores.join(catalogue, "movie_id").withColumn(
        "level", round_for_ordering("score")
    )
    top_df = top_k_per_group(
        explode_genres(enriched_df), "genre", [F.desc("level"), "movie_id"], k
    )
    return top_df.select("genre", "rank", "movie_id", "title", "n", "score")
