"""Sessionization of each user's ratings by inactivity gap.

Sessions are built from partial aggregates that can be merged in any order, so late events need no
special handling, and a window processes at most one row per user per ``gap`` seconds regardless of
event volume.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.operators.relational import aggregate

# A session ends after more than this many seconds of inactivity.
SESSION_GAP_SECONDS = 1_800

SESSIONS_SCHEMA = (
    "user_id bigint, start_ts bigint, end_ts bigint, n bigint, total double"
)


def build_partial_sessions(
    ratings: DataFrame, gap: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Aggregate each user's ratings into ``gap``-second buckets, which never span two sessions."""
    return aggregate(
        ratings,
        ["user_id", F.expr(f"rated_ts div {gap} AS slot")],
        "min(rated_ts) AS start_ts",
        "max(rated_ts) AS end_ts",
        "count(*) AS n",
        "sum(rating) AS total",
    ).drop("slot")


def stitch(pieces: DataFrame, gap: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Merge a user's partial or full sessions that overlap or are at most ``gap`` seconds apart."""
    window_spec = "PARTITION BY user_id ORDER BY start_ts, end_ts"
    prev_max_end = f"max(end_ts) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    sessionized = pieces.selectExpr(
        "*", f"start_ts - {prev_max_end} > {gap} AS after_pause"
    ).selectExpr("*", f"count_if(after_pause) OVER ({window_spec}) AS sitting")
    return aggregate(
        sessionized,
        ["user_id", "sitting"],
        "min(start_ts) AS start_ts",
        "max(end_ts) AS end_ts",
        "sum(n) AS n",
        "sum(total) AS total",
    ).drop("sitting")
