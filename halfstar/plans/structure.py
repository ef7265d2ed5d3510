"""Jobs that analyse the structure of the rating matrix: connectivity, density and similarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from halfstar.operators import graph
from halfstar.operators.relational import to_matrix_entries
from halfstar.operators.similar_movies import nearest_movies
from halfstar.operators.similar_users import similar_users
from halfstar.sources.scratch import keeps_only_result, materialize
from halfstar.sources.tables import read_ratings


def dense_rating_core(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Find the k-core: the submatrix in which every user and movie has at least ``k`` ratings."""
    return graph.dense_core(read_ratings(spark, data_dir), k)


def rating_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the rating graph's connected components; effects are only comparable within one."""
    return graph.connected_components(read_ratings(spark, data_dir))


def approx_similar_users(
    spark: SparkSession, data_dir: str, min_movies: int = 20, threshold: float = 0.5
) -> DataFrame:
    """Find pairs of active users who rated largely the same movies, such as duplicate accounts."""
    return similar_users(read_ratings(spark, data_dir), min_movies, threshold)


@keeps_only_result
def movie_neighbours(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """Find each movie's ``k`` nearest neighbours, based on the users who rated both movies."""
    return nearest_movies(
        materialize(to_matrix_entries(read_ratings(spark, data_dir)), "cells"), k
    )
