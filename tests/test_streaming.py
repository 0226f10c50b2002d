"""Test that streaming jobs recover when restarted as new instances after a stop or a mid-batch failure."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime, timedelta, timezone
from pathlib import Path
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from casemill.operators.pages import parse_page_reports
from casemill.schemas import CALL_SCHEMA
from casemill.sources.stored_table import KeyedTable
from casemill.streaming import monitors
from casemill.streaming.replay import _concurrent_file_writers, replay_table
from casemill.streaming.runner import FILE_SOURCE_OPTIONS, stream_parquet_folder
from casemill.workspace import get_shared_folder
from tests.support import (
    make_dataset_df,
    make_df,
    get_physical_plan,
    report,
    make_reports_df,
    values,
)


def run(job, stream_df, dies=False):
    """Process all available input. If ``dies`` is set, fail after writing a batch but before checkpointing it."""
    if not dies:
        job.start(stream_df).awaitTermination()
        return job
    write_batch = job.write_batch

    def write_then_fail(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        raise RuntimeError("lost")

    job.write_batch = write_then_fail
    with pytest.raises(StreamingQueryException, match="lost"):
        job.start(stream_df).awaitTermination()
    return job


@pytest.fixture
def deliver(spark, tmp_path):
    def append_to_source(df):
        df.write.mode("append").parquet(str(tmp_path / "inbox"))
        return stream_parquet_folder(spark, str(tmp_path / "inbox"), df.schema)

    return append_to_source


def test_duplicates_are_detected_across_batches_and_reported_per_batch(
    spark, deliver, output
):
    df = make_dataset_df(
        spark,
        {"patient_age": None},
        {},
        {},
        {"patient_age": float("nan")},
        {"country": ""},
    )
    stream_df = deliver(df.filter("row_id >= 2"))
    run(monitors.DuplicateRows(spark, output), stream_df)
    run(
        monitors.DuplicateRows(spark, output),
        deliver(df.filter("row_id < 2")),
        dies=True,
    )
    monitor = run(monitors.DuplicateRows(spark, output), stream_df)
    assert values(monitor.table.read(), "first_row_id", "last_row_id", "n_rows") == [
        (0, 3, 2),
        (1, 2, 2),
        (4, 4, 1),
    ]
    assert values(monitor.history.read()) == [(0, 3, 0), (1, 5, 2)]


def test_repeatedly_updated_groups_are_read_in_one_scan_without_sort(
    spark, deliver, output
):
    age_rows = [{"patient_age": age} for age in (None, float("nan"), 0.0, -0.0)]
    df = make_dataset_df(
        spark, *age_rows, {"country": None}, {"country": ""}, {}
    ).replace({5: 4, 6: None}, subset="row_id")
    for batch_filter in (
        "row_id IN (1, 2, 4)",
        "row_id IS NULL OR row_id IN (0, 4)",
        "row_id IS NULL OR row_id = 3",
    ):
        monitor = run(
            monitors.DuplicateRows(spark, output), deliver(df.filter(batch_filter))
        )
    groups_df = monitor.table.read()
    assert get_physical_plan(groups_df).count(
        "FileScan"
    ) == 1 and "Sort" not in get_physical_plan(groups_df)
    assert [group[:3] for group in values(groups_df)] == [
        (None, None, 2),
        (0, 1, 2),
        (2, 3, 2),
        (4, 4, 2),
        (4, 4, 2),
    ]
    assert values(groups_df) == values(
        KeyedTable(spark, monitor.table.path, monitor.key).read()
    )
    assert values(monitor.history.read()) == [(0, 4, 0), (1, 8, 3), (2, 10, 5)]


def test_small_upserts_are_merged_with_broadcast_join(spark, output):
    monitor = monitors.DuplicateRows(spark, output)
    df = make_dataset_df(spark, *[{"nb_drugs": n} for n in range(5_000)])
    for batch_filter in ("row_id > 1", "row_id = 1", "row_id = 0"):
        monitor.table.upsert(monitor.aggregate(df.filter(batch_filter)))
    assert "BroadcastHashJoin" in get_physical_plan(monitor.table.read())
    assert monitor.table.read().count() == 5_000


def list_state_versions(output):
    """Return the state store's version file names: snapshots (.zip) and changelogs, which must be replayed."""
    files = Path(output, "progress", "state").glob("0/*/[0-9]*")
    return {file.name for file in files if file.suffix in (".zip", ".changelog")}


def test_only_long_running_streams_use_changelog_checkpointing(spark, deliver, output):
    df = make_dataset_df(spark, {"country": None}, {})
    run(monitors.DuplicateRows(spark, output), deliver(df))
    assert list_state_versions(output) == {"1.zip"}

    query = monitors.DuplicateRows(spark, output).start(
        deliver(df), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    monitor = run(monitors.DuplicateRows(spark, output), deliver(df))
    assert list_state_versions(output) == {"1.zip", "2.changelog", "3.zip"}
    assert values(monitor.table.read(), "first_row_id", "last_row_id", "n_rows") == [
        (0, 0, 3),
        (1, 1, 3),
    ]


def make_calls_df(spark, *calls):
    """Build an API calls DataFrame from ``(call_id, age_days, status)`` tuples."""
    now = datetime(2026, 3, 1, tzinfo=timezone.utc)
    rows = [
        (call_id, 1, now - timedelta(days=age_days), "event", 0, None, None, status)
        for call_id, age_days, status in calls
    ]
    return make_df(spark, rows, CALL_SCHEMA)


def test_calls_are_deduplicated_and_counted_by_event_time_even_when_late(
    spark, deliver, output
):
    first_monitor = run(
        monitors.CallHealth(spark, output),
        deliver(make_calls_df(spark, (1, 0, 200), (2, 0, 429))),
    )
    assert values(first_monitor.table.read(), "n_calls") == [(2,)]
    second_batch_df = make_calls_df(spark, (2, 0, 429), (3, 0, None), (4, 400, 404))
    second_monitor = run(monitors.CallHealth(spark, output), deliver(second_batch_df))
    assert values(second_monitor.table.read().drop("endpoint", "minute_start")) == [
        (1, 0, 1, 0, 0),
        (3, 1, 0, 1, 1),
    ]


def test_watermark_evicts_old_state_but_preserves_totals(spark, deliver, output):
    monitor = monitors.CallHealth(spark, output)
    stream_df = deliver(make_calls_df(spark, *[(n, 30, 200) for n in range(10)]))
    query = monitor.start(
        stream_df.withWatermark("called_at", "3 days"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
        for call_id in (10, 11):
            deliver(make_calls_df(spark, (call_id, 0, 200)))
            query.processAllAvailable()
        assert (
            sum(operator.numRowsTotal for operator in query.lastProgress.stateOperators)
            == 3
        )
    finally:
        query.stop()
    assert values(monitor.table.read(), "n_calls") == [(2,), (10,)]


def require_incremental_writes(df):
    """Coalesce ``df`` into one task that fails unless the replay starts writing every micro-batch before input ends."""
    shared_folder = Path(get_shared_folder(df.sparkSession))

    def yield_then_wait_for_files(batches):
        yield from batches
        deadline = time.monotonic() + 20
        while (
            len(
                list(
                    shared_folder.glob("casemill/replay-*/waiting/_temporary/**/part-*")
                )
            )
            < 3
        ):
            if time.monotonic() > deadline:
                raise RuntimeError("The task holds its rows back")
            time.sleep(0.05)

    return df.coalesce(1).mapInArrow(yield_then_wait_for_files, df.schema)


def make_large_reports_df(spark):
    template_df = make_reports_df(spark, report(0, "risky")).drop("report_id")
    return require_incremental_writes(
        spark.range(30_000).toDF("report_id").crossJoin(template_df)
    )


def test_replay_computes_totals_without_buffering_reports_in_task(spark, output):
    monitor = monitors.DrugKeyTotals(spark, output)
    replay_table(make_large_reports_df(spark), monitor.start)
    assert values(monitor.table.read()) == [("RISKY", 30_000, 0, None, None)]


def test_concurrent_replays_keep_their_writer_limits_and_restore_session_config(spark):
    session = spark.newSession()
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    second_started, first_finished = Event(), Event()

    def run_second_replay():
        with _concurrent_file_writers(session, 5):
            second_started.set()
            first_finished.wait(20)
            return session.conf.get(config_key)

    with ThreadPoolExecutor(1) as pool:
        with _concurrent_file_writers(session, 3):
            second_limit_future = pool.submit(run_second_replay)
            second_started.wait(1)
            first_limit = session.conf.get(config_key)
        first_finished.set()
    assert (
        first_limit,
        second_limit_future.result(),
        session.conf.get(config_key),
    ) == ("4", "6", "0")
