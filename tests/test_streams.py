"""Test that streams give the same result regardless of input order, batching and restarts."""

import os
import random
import threading
import time
from collections import defaultdict
from contextlib import contextmanager
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from skyledger.plans import streams
from skyledger.plans.catalog import discover_jobs
from skyledger.plans.sql import get_sql_statements
from skyledger.storage.plain import PlainTable
from skyledger.storage.versioned import VersionedTable
from skyledger.streaming.runner import StreamSettings
from tests import made_up, plain_csv
from tests.made_up import FileStreamFeed, make_message
from tests.support import assert_same_rows, read_rows, run_sql, to_tuples

FEED_JOBS = [name for name in get_sql_statements() if name.startswith("stream_")]


@contextmanager
def crash_at_commit(monkeypatch, number, takes_effect):
    """Fail the stream just before commit `number` (1-based), or just after it if `takes_effect`."""
    attempted_writes = []

    def wrap_commit(commit):
        def commit_or_crash(table, write):
            attempted_writes.append(write)
            if len(attempted_writes) < number or takes_effect:
                commit(table, write)
            if len(attempted_writes) >= number:
                raise OSError("made-up crash")

        return commit_or_crash

    with monkeypatch.context() as patch:
        for table_cls in (PlainTable, VersionedTable):
            patch.setattr(table_cls, "_commit", wrap_commit(table_cls._commit))
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield


def run_batches_with_failures(spark, feed, job, rows, monkeypatch, last_commit):
    random.Random(0).shuffle(rows)
    crash_points = [(last_commit, True), (1, True), (last_commit, False)]
    for batch_index, (commit_number, takes_effect) in enumerate(crash_points):
        feed.add(*rows[batch_index::3])
        with crash_at_commit(monkeypatch, commit_number, takes_effect):
            feed.run(spark, job)
        result = feed.run(spark, job)
    return result


@pytest.mark.parametrize("job", FEED_JOBS)
def test_stream_recovers_from_crashes_with_out_of_order_messages(
    spark, data_dirs, tmp_path, monkeypatch, job
):
    data_dir = data_dirs["awkward"]
    feed = FileStreamFeed(tmp_path, airlines=read_rows(data_dir, "airlines"))
    rows = read_rows(data_dir, "flight_updates")
    last_commit = 2 if job in ("stream_airline_delay", "stream_delay_bursts") else 3
    result = run_batches_with_failures(
        spark, feed, discover_jobs()[job], rows, monkeypatch, last_commit
    )
    assert_same_rows(result, run_sql(data_dir, get_sql_statements()[job]))


def test_ingest_recovers_from_crashes_with_out_of_order_deliveries(
    spark, data_dirs, tmp_path, monkeypatch
):
    files = read_rows(data_dirs["awkward"], "flight_files")
    feed = FileStreamFeed(tmp_path, "flight_files")
    run_batches_with_failures(
        spark, feed, streams.stream_ingest_flight_files, files, monkeypatch, 2
    )
    expected = [
        (file["file_name"], *flight.values())
        for file in plain_csv.get_latest_deliveries(files)
        for flight in plain_csv.parse_flights(file["csv_bytes"])
    ]
    ingested_df = spark.read.parquet(f"{feed.output_dir}/current_deliveries")
    assert_same_rows(ingested_df.drop("name_digest"), expected)


@pytest.mark.parametrize("data", ["medium", "empty"])
def test_ingest_counts_rows_and_files_per_day(spark, data_dirs, data):
    file_ids_by_date = defaultdict(list)
    for file in plain_csv.get_latest_deliveries(
        read_rows(data_dirs[data], "flight_files")
    ):
        for flight in plain_csv.parse_flights(file["csv_bytes"]):
            file_ids_by_date[flight["flight_date"]].append(file["file_id"])
    expected = [(day, len(ids), len(set(ids))) for day, ids in file_ids_by_date.items()]
    assert_same_rows(
        streams.stream_ingest_flight_files(spark, data_dirs[data]), expected
    )


def test_empty_redelivery_deletes_rows_and_stale_delivery_is_ignored(spark, tmp_path):
    feed = FileStreamFeed(tmp_path, "flight_files")
    counts = []
    for minute, content in [
        (1, b"DATE\n2023-01-01"),
        (3, b""),
        (2, b"DATE\n2023-01-02"),
    ]:
        feed.add(made_up.make_delivery(minute, content, "same.csv", minute))
        counts.append(feed.run(spark, streams.stream_ingest_flight_files).count())
    assert counts == [1, 0, 0]


def test_ingest_reads_files_from_landing_directory(spark, tmp_path):
    def deliver_and_ingest(day, num_records):
        file = tmp_path / "landing" / str(day) / "flights_1.csv"
        file.parent.mkdir(parents=True)
        file.write_text("DATE\n" + "2023-01-30\n" * num_records, "utf-16-le")
        os.utime(file, (day * 86_400, day * 86_400))
        job = streams.stream_ingest_flight_files
        return to_tuples(job(spark, f"{tmp_path}/landing", f"{tmp_path}/output"))

    assert deliver_and_ingest(day=20_001, num_records=3) == [(made_up.DAY, 3, 1)]
    assert deliver_and_ingest(day=20_002, num_records=2) == [(made_up.DAY, 2, 1)]


def test_late_report_merges_two_bursts(spark, tmp_path):
    feed = FileStreamFeed(tmp_path)

    def ingest_and_get_burst_sizes(*minutes):
        feed.add(
            *(
                make_message(minute, "departed", minute, departure_delay=5)
                for minute in minutes
            )
        )
        bursts = feed.run(spark, streams.stream_delay_bursts)
        return sorted(to_tuples(bursts.select("delayed_flights")))

    assert ingest_and_get_burst_sizes(0, 240, 361) == [(1,), (1,), (1,)]
    assert ingest_and_get_burst_sizes(120) == [(1,), (3,)]


def test_side_outputs_contain_each_message_once(spark, data_dirs, tmp_path):
    data_dir = data_dirs["awkward"]
    streams.stream_airport_cancellations(spark, data_dir, str(tmp_path))
    late_sql = """SELECT DISTINCT * FROM flight_updates
              WHERE kind IN ('departed', 'cancelled') AND sent_at > event_at + INTERVAL 1 HOUR"""
    late_messages = spark.read.parquet(f"{tmp_path}/late_messages")
    assert_same_rows(late_messages, run_sql(data_dir, late_sql))

    loaded_df = streams.stream_enrich_and_load(spark, data_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/over_long_reports")
    finished_sql = """SELECT DISTINCT update_id FROM flight_updates
                  WHERE kind IN ('arrived', 'cancelled')"""
    processed_ids = loaded_df.select("update_id").union(
        quarantined_df.select("update_id")
    )
    assert quarantined_df.count() > 0
    assert_same_rows(processed_ids, run_sql(data_dir, finished_sql))


def test_running_stream_publishes_after_each_micro_batch(spark, tmp_path):
    feed = FileStreamFeed(tmp_path)
    stream_settings = StreamSettings(interval="200 milliseconds")
    run_stream = partial(
        feed.run, spark, streams.stream_airline_delay, settings=stream_settings
    )
    stream_thread = threading.Thread(target=run_stream)
    stream_thread.start()
    try:
        for message_count, expected_avg in [(1, 5.0), (2, 7.5)]:
            feed.add(
                make_message(message_count, "arrived", arrival_delay=10 * message_count)
            )
            deadline = time.monotonic() + 60
            commit_file = Path(
                feed.output_dir,
                f"_work/airline_delay/checkpoint/commits/{message_count - 1}",
            )
            while not commit_file.exists() and time.monotonic() < deadline:
                time.sleep(0.2)
            metrics_df = spark.read.parquet(f"{feed.output_dir}/airline_delay").drop(
                "total_delay"
            )
            assert to_tuples(metrics_df) == [("AA", None, expected_avg, message_count)]
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()
