"""Deterministic pseudo-random values derived from a seeded hash of a row's columns.

Unlike ``rand()``, the results are stable across partitionings and task retries, and can be
reproduced in any engine that supports MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def seeded_digest(seed: int, salt: str, *columns: str) -> Column:
    """Return the MD5 hex digest of ``seed:salt:value:...``. Each salt gives independent draws."""
    values = [F.expr(f"CAST({column} AS STRING)") for column in columns]
    return F.md5(F.concat_ws(":", F.lit(f"{seed}:{salt}"), *values))


def hex_prefix_to_long(digest: Column, n_digits: int) -> Column:
    """Convert the first ``n_digits`` hex digits of a digest to a bigint."""
    return F.conv(F.substring(digest, 1, n_digits), 16, 10).cast("bigint")


def user_movie_fold(n_folds: int, seed: int, salt: str = "fold") -> Column:
    """Assign a fold from 0 to ``n_folds - 1``, shared by all ratings of a (user, movie) pair."""
    return (
        hex_prefix_to_long(seeded_digest(seed, salt, "user_id", "movie_id"), 8)
        % n_folds
    )
