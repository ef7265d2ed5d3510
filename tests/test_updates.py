"""Test that feed jobs give the same result regardless of batching, redelivery or interruption."""

import random
from functools import partial
from itertools import count
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from halfstar.functions.kernels import CURRENT_RATING_DTYPE
from halfstar.models.incremental import IncrementalEffectsModel
from halfstar.plans import updates, updates_sql
from halfstar.sources.tables import FEED_SCHEMA, read_feed, small_table
from halfstar.sources.versioned import VersionedTable
from halfstar.streaming import consumers
from halfstar.streaming.feed import read_feed_stream
from tests import datasets
from tests.helpers import assert_same_rows, run_sql, make_ratings_df, count_rows_read

JOBS = {
    updates.upsert_ratings: updates_sql.CURRENT_RATINGS,
    updates.refresh_effects: updates_sql.EFFECTS_BEFORE_AND_AFTER_REFRESH,
    updates.stream_ingest_ratings: updates_sql.INGESTED_EVENTS,
    updates.stream_movie_effects: updates_sql.CURRENT_MOVIE_EFFECTS,
    updates.stream_daily_ratings: updates_sql.DAILY_TOTALS,
    updates.stream_error_monitor: updates_sql.DAILY_ERRORS,
    updates.stream_rating_sessions: updates_sql.SESSIONS,
}


class FeedFixture:
    """A test input directory that appends one feed file per delivery."""

    def __init__(self, root: Path):
        tables = datasets.make_edge_case_tables()
        for name in ("ratings", "movies"):
            datasets.write_rows(root / "in" / f"{name}.parquet", name, tables[name])
        self.data_dir = str(root / "in")
        self.output_dir = str(root / "out")
        self.events = random.Random(2).sample(
            tables["rating_feed"], len(tables["rating_feed"])
        )
        self._files = (
            root / "in" / "rating_feed.parquet" / f"{n}.parquet" for n in count()
        )

    def deliver(self, events) -> None:
        datasets.write_rows(next(self._files), "rating_feed", events)


@pytest.fixture
def site(tmp_path):
    return FeedFixture(tmp_path)


def fail_after_first_write(monkeypatch):
    """Raise after the first table write completes, simulating a job killed between two writes."""
    original_write = VersionedTable._write
    call_counter = count()

    def write_then_fail(*args, **kwargs):
        if next(call_counter) == 0:
            original_write(*args, **kwargs)
        raise InterruptedError("stopped")

    monkeypatch.setattr(VersionedTable, "_write", write_then_fail)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_result_is_unaffected_by_batching_redelivery_and_interruption(
    spark, site, monkeypatch, job
):
    site.deliver(site.events[:60])
    job(spark, site.data_dir, site.output_dir, compact=True)

    site.deliver(site.events[40:120])
    expect_interruption = pytest.raises(
        (InterruptedError, StreamingQueryException), match="stopped"
    )
    with monkeypatch.context() as patch, expect_interruption:
        fail_after_first_write(patch)
        job(spark, site.data_dir, site.output_dir)

    site.deliver(site.events[120:] + site.events[:20])
    assert_same_rows(
        job(spark, site.data_dir, site.output_dir), run_sql(site.data_dir, JOBS[job])
    )


def read_ratings_from_state(spark, site) -> list[list[tuple]]:
    """Return the current ratings of each bucket in the streaming state store."""
    state_df = spark.read.format("statestore").load(f"{site.output_dir}/checkpoint")
    buckets = state_df.select("value.groupState.ratings").collect()
    return [
        np.frombuffer(bucket.ratings, CURRENT_RATING_DTYPE).tolist()
        for bucket in buckets
    ]


def test_state_keeps_only_latest_rating_per_user_movie_pair(spark, site):
    received_at = site.events[0][-1]
    for event_id, rating, rated_ts in (
        (1, 2.0, 10),
        (2, 5.0, 30),
        (3, 1.0, 20),
        (2, 5.0, 30),
    ):
        site.deliver([(event_id, 7, 1, rating, rated_ts, received_at)])
    job = consumers.LiveMovieEffects(spark, site.output_dir)
    result_df = job.catch_up(
        read_feed_stream(spark, site.data_dir, bytes_per_batch=1), compact=True
    )
    assert_same_rows(result_df, [(1, 1, 5.0, 0.0)])
    assert job.movies.version() == 3 and len(job.movies.read().inputFiles()) == 1
    assert read_ratings_from_state(spark, site) == [[(7, 1, 30, 2, 5.0)]]


def test_hot_key_is_spread_across_buckets_and_bucket_count_survives_restart(
    spark, site
):
    rng = random.Random(5)
    received_at = site.events[0][-1]
    pairs = [
        (rng.randrange(300), rng.choice([1, 1, 1, 2, -(2**62)])) for _ in range(2_000)
    ]
    events = [
        (event_id, *pair, rng.randint(1, 10) / 2, rng.randrange(4), received_at)
        for event_id, pair in enumerate(pairs)
    ]
    run_job = partial(
        updates.stream_movie_effects, spark, site.data_dir, site.output_dir
    )
    site.deliver(events[800:])
    run_job(buckets=4)
    site.deliver(events[:1_000])
    with pytest.raises(ValueError, match="started with 4 buckets"):
        run_job(buckets=5)
    assert_same_rows(
        run_job(), run_sql(site.data_dir, updates_sql.CURRENT_MOVIE_EFFECTS)
    )
    bucket_sizes = list(map(len, read_ratings_from_state(spark, site)))
    assert (
        len(bucket_sizes) == 4
        and sum(bucket_sizes) == len(set(pairs))
        and max(bucket_sizes) < 1.5 * min(bucket_sizes)
    )


def test_late_event_merges_two_sessions(spark, site):
    received_at = site.events[0][-1]
    job = consumers.RatingSessions(spark, site.output_dir)
    site.deliver([(1, 7, 1, 1.0, 0, received_at), (2, 7, 2, 2.0, 3_600, received_at)])
    query = job.start(read_feed_stream(spark, site.data_dir), every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert_same_rows(job.result(), [(7, 0, 0, 1, 1.0), (7, 3_600, 3_600, 1, 2.0)])
    finally:
        query.stop()
    site.deliver(
        [(3, 7, 3, 3.0, 1_800, received_at), (4, 7, 4, 5.0, 5_401, received_at)]
    )
    sessions_df = job.catch_up(read_feed_stream(spark, site.data_dir))
    assert_same_rows(sessions_df, [(7, 0, 3_600, 3, 2.0), (7, 5_401, 5_401, 1, 5.0)])


def test_late_events_are_written_to_side_output_exactly_once(spark, site):
    site.deliver(site.events)
    site.deliver(site.events)
    job = consumers.DailyRatings(spark, site.output_dir)
    job.catch_up(read_feed_stream(spark, site.data_dir, bytes_per_batch=1))
    late_sql = """SELECT DISTINCT * FROM rating_feed
              WHERE COLUMNS(*) IS NOT NULL
                AND epoch_us(received_at) > (rated_ts + 86400) * 1000000"""
    assert job.days.version() == 1
    assert_same_rows(job.late_events.read(), run_sql(site.data_dir, late_sql))


@pytest.mark.parametrize("job", ["sessions", "live effects", "refreshed effects"])
def test_rows_read_per_batch_do_not_scale_with_history_size(spark, tmp_path, job):
    def count_rows_read_by_last_batch(history_size):
        site = FeedFixture(tmp_path / str(history_size))
        *history, new_event = [
            (n, n, n // 4, 3.0, n, site.events[0][-1]) for n in range(history_size + 2)
        ]
        site.deliver(history)
        if job == "refreshed effects":
            # Scale the partition count with the data, as on a cluster: about 100 rows each here.
            model = IncrementalEffectsModel(
                spark, site.output_dir, buckets=history_size // 100 + 1
            )
            model.initialize(make_ratings_df(spark, []))
            model.update(read_feed(spark, site.data_dir))
            run_batch = partial(
                model.update, small_table(spark, [new_event], FEED_SCHEMA)
            )
        else:
            consumer_cls = (
                consumers.RatingSessions
                if job == "sessions"
                else consumers.LiveMovieEffects
            )

            def run_batch():
                feed_df = read_feed_stream(spark, site.data_dir)
                consumer_cls(spark, site.output_dir).start(
                    feed_df, every=None
                ).awaitTermination()

            run_batch()
            site.deliver([new_event])
        return count_rows_read(spark, run_batch)

    assert (
        0
        < count_rows_read_by_last_batch(6_000)
        <= 1.5 * count_rows_read_by_last_batch(375)
    )


def test_ingestion_accepts_valid_events_and_quarantines_invalid_ones(spark, site):
    site.deliver(site.events)
    job = consumers.EventIngestor(
        spark, site.output_dir, spark.read.parquet(f"{site.data_dir}/movies.*")
    )
    job.catch_up(read_feed_stream(spark, site.data_dir))
    for table, operator in (job.accepted, "="), (job.quarantine, "!="):
        expected_sql = (
            f"FROM ({updates_sql.INGESTED_EVENTS}) WHERE status {operator} 'accepted'"
        )
        assert_same_rows(table.read(), run_sql(site.data_dir, expected_sql))


def test_resuming_saved_model_with_different_lambda_raises(spark, tmp_path):
    IncrementalEffectsModel(spark, str(tmp_path), lam=2.0)
    with pytest.raises(ValueError, match="fitted with lam 2.0"):
        IncrementalEffectsModel(spark, str(tmp_path), lam=3.0)


def test_update_before_initialize_raises(spark, awkward, tmp_path):
    with pytest.raises(RuntimeError, match="initialize"):
        IncrementalEffectsModel(spark, str(tmp_path)).update(read_feed(spark, awkward))
