"""Test how streaming jobs handle late, overwritten and duplicate input and recover from failures."""

import os
import time

import pytest
from pyspark.errors import StreamingQueryException

from cotalake.jobs.refine import RefinedTables
from cotalake.sources.merged_table import MergedTable
from cotalake.streaming import arrivals, snapshots
from cotalake.streaming.folders import WatchedFolder
from cotalake.streaming.refresh import start_refresh
from tests import brute_force
from tests.builders import (
    day,
    get_file_mtimes,
    make_notification,
    payload,
    make_snapshot,
    write_parquet_file,
)
from tests.comparing import assert_refined_from, assert_same_rows

FILE_ARRIVAL_PAYLOAD = payload(("lake", "raw/dt%3D2024-01-05/a.parquet"))


class StreamingJobHarness:
    """Test harness that runs a streaming job with isolated input and output folders."""

    def __init__(self, spark, folder, start, table):
        self.spark = spark
        self.start = start
        self.table = table
        self.inbox = folder / "inbox"
        self.output = str(folder / "output")
        self.watched = WatchedFolder(
            str(self.inbox), str(folder / "state"), max_files_per_batch=1
        )
        self.landed = 0

    def land(self, *rows) -> str:
        self.landed += 1
        return write_parquet_file(
            self.inbox / f"{self.landed}.parquet", self.table, rows
        )

    def catch_up(self, *rows) -> None:
        if rows:
            self.land(*rows)
        self.start(self.spark, self.watched, self.output).awaitTermination()

    def fail_after_merges(self, monkeypatch, n_merges: int, *rows) -> None:
        """Fail a micro-batch after `n_merges` table writes, before Spark commits the batch."""
        original_replace = MergedTable.replace
        merge_results = []

        def replace_then_fail(*args):
            merge_results.append(original_replace(*args))
            if len(merge_results) == n_merges:
                raise InterruptedError

        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(MergedTable, "replace", replace_then_fail)
            self.catch_up(*rows)


def test_refresh_detects_overwritten_and_deleted_files(
    spark, database, tmp_path, monkeypatch
):
    source = WatchedFolder(str(tmp_path / "raw"), str(tmp_path / "state"))
    tables = RefinedTables(database, str(tmp_path / "refined"))

    def write_snapshot(row):
        path = tmp_path / "raw" / f"dt={row['dt']}" / "funds.parquet"
        return write_parquet_file(path, "fund_snapshots", [row], without=["dt"])

    def inject_failure(*_):
        raise InterruptedError

    write_snapshot(make_snapshot(0, "FIRST"))
    path_to_delete = write_snapshot(make_snapshot(1, "WITHDRAWN"))
    start_refresh(spark, source, database, tables.folder).awaitTermination()
    write_snapshot(make_snapshot(0, "REWRITTEN"))
    os.remove(path_to_delete)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr("cotalake.jobs.refine.temporal_indicators", inject_failure)
        start_refresh(spark, source, database, tables.folder)
    start_refresh(spark, source, database, tables.folder).awaitTermination()
    assert_refined_from(spark, tables, [make_snapshot(0, "REWRITTEN")], tmp_path)


def test_running_refresh_detects_overwritten_file(spark, database, tmp_path):
    source = WatchedFolder(
        str(tmp_path / "raw"), str(tmp_path / "state"), interval="1 second"
    )
    tables = RefinedTables(database, str(tmp_path / "refined"))

    def write_atomically(rows):
        staging_path = write_parquet_file(
            tmp_path / "draft.parquet", "fund_snapshots", rows, without=["dt"]
        )
        os.renames(staging_path, tmp_path / "raw" / f"dt={day(0)}" / "funds.parquet")

    def wait_for_full_trigger():
        initial_progress_count = len(query.recentProgress)
        deadline = time.monotonic() + 120
        while len(query.recentProgress) < initial_progress_count + 2:
            assert not query.awaitTermination(0.2) and time.monotonic() < deadline

    write_atomically([make_snapshot(0, ticker) for ticker in "ABC"])
    query = start_refresh(spark, source, database, tables.folder)
    try:
        wait_for_full_trigger()
        write_atomically(
            updated_rows := [make_snapshot(0, ticker) for ticker in "CDEFGHI"]
        )
        wait_for_full_trigger()
        published_mtimes = get_file_mtimes(tables.folder)
        wait_for_full_trigger()
    finally:
        query.stop()
    assert get_file_mtimes(tables.folder) == published_mtimes
    assert_refined_from(spark, tables, updated_rows, tmp_path)


def test_manifests_and_rejected_payloads_are_written_exactly_once(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, arrivals.start_manifests, "arrival_notifications"
    )
    invalid_payloads = {
        "malformed": FILE_ARRIVAL_PAYLOAD[:20],
        "no_records": '{"Event": "test"}',
        "bad_record": payload(("lake", None)),
        "no_parquet": payload(("lake", "a.csv")),
    }
    job.catch_up(
        make_notification(0, FILE_ARRIVAL_PAYLOAD),
        *(make_notification(9, text) for text in invalid_payloads.values()),
    )
    backdated_path = job.land(make_notification(1, FILE_ARRIVAL_PAYLOAD))
    os.utime(backdated_path, (1e9, 1e9))
    job.catch_up()
    job.catch_up()
    expected = [(n, "lake", "raw/dt=2024-01-05/a.parquet", 1) for n in (0, 1)]
    assert_same_rows(arrivals.read_manifests(spark, job.output), expected)
    rejected_df = arrivals.read_rejected_payloads(spark, job.output)
    assert_same_rows(rejected_df.select("reason", "payload"), invalid_payloads.items())


def test_max_file_age_skips_only_older_files(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, arrivals.start_manifests, "arrival_notifications"
    )
    job.watched = WatchedFolder(
        str(job.inbox), str(tmp_path / "state"), max_file_age="30d"
    )
    job.catch_up(make_notification(0, FILE_ARRIVAL_PAYLOAD))
    for age_days in (29, 31):
        mtime = time.time() - age_days * 86_400
        os.utime(
            job.land(make_notification(age_days, FILE_ARRIVAL_PAYLOAD)), (mtime, mtime)
        )
    job.catch_up()
    manifests = arrivals.read_manifests(spark, job.output)
    assert_same_rows(manifests.select("notification_id"), [(0,), (29,)])


def test_file_registry_is_idempotent_on_batch_retry(spark, tmp_path, monkeypatch):
    job = StreamingJobHarness(
        spark, tmp_path, arrivals.start_register, "arrival_notifications"
    )
    messages = [
        make_notification(1, FILE_ARRIVAL_PAYLOAD, 60),
        make_notification(2, FILE_ARRIVAL_PAYLOAD, 0),
    ]
    job.catch_up(messages[0])
    job.fail_after_merges(monkeypatch, 1, messages[1])
    job.catch_up()
    assert_same_rows(
        arrivals.read_file_registry(spark, job.output),
        brute_force.expected_file_registry(messages),
    )


def test_undated_key_rewrites_only_its_registry_partition(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, arrivals.start_register, "arrival_notifications"
    )
    files = [("lake", f"loose/{i}.parquet") for i in range(20)]
    messages = [
        make_notification(1, payload(*files)),
        make_notification(2, payload(files[0]), 60),
    ]
    job.catch_up(messages[0])
    mtimes_before = get_file_mtimes(job.output)
    job.catch_up(messages[1])
    assert (
        len(mtimes_before) > 10
        and len(mtimes_before.items() - get_file_mtimes(job.output).items()) == 1
    )
    assert_same_rows(
        arrivals.read_file_registry(spark, job.output),
        brute_force.expected_file_registry(messages),
    )


def test_late_notification_merges_bursts_across_month_boundary(
    spark, tmp_path, monkeypatch
):
    job = StreamingJobHarness(
        spark, tmp_path, arrivals.start_bursts, "arrival_notifications"
    )
    messages = [
        make_notification(n, FILE_ARRIVAL_PAYLOAD, seconds)
        for n, seconds in enumerate([450, 1050, 750])
    ]
    job.catch_up(*messages[:2])
    assert arrivals.read_bursts(spark, job.output).count() == 2
    job.fail_after_merges(monkeypatch, 1, messages[2])
    job.catch_up(make_notification(9, None))
    (burst,) = brute_force.expected_bursts(messages)
    assert_same_rows(arrivals.read_bursts(spark, job.output), [burst])


def test_summary_is_idempotent_on_batch_retry(spark, tmp_path, monkeypatch):
    job = StreamingJobHarness(
        spark, tmp_path, snapshots.start_summary, "fund_snapshots"
    )
    job.catch_up(
        make_snapshot(0, "A", 10.0),
        make_snapshot(0, "A", 20.0),
        make_snapshot(0, "B", None),
    )
    job.fail_after_merges(
        monkeypatch, 1, make_snapshot(0, "A", 60.0), make_snapshot(0, "A", None)
    )
    job.catch_up()
    summary = snapshots.read_summary(spark, job.output)
    metrics = summary.select("papel", "qtd_registros", "cotacao_media")
    assert_same_rows(metrics, [("A", 4, 30.0), ("B", 1, None)])


@pytest.mark.parametrize("n_merges", [1, 2])
def test_late_rows_retract_update_and_create_alerts(
    spark, tmp_path, monkeypatch, n_merges
):
    job = StreamingJobHarness(spark, tmp_path, snapshots.start_alerts, "fund_snapshots")
    job.catch_up(
        *(make_snapshot(0, "WITHDRAWN", 100.0), make_snapshot(70, "WITHDRAWN", 106.0)),
        *(make_snapshot(0, "REVISED", 100.0), make_snapshot(1, "REVISED", 110.0)),
        *(
            make_snapshot(0, "KEPT", 100.0),
            make_snapshot(1, "KEPT", 95.0),
            make_snapshot(1, "RAISED", 100.0),
        ),
    )
    assert snapshots.read_alerts(spark, job.output).count() == 3
    late_rows = (
        make_snapshot(5, "WITHDRAWN", 103.0),
        make_snapshot(1, "REVISED", 130.0),
        make_snapshot(0, "RAISED", 50.0),
    )
    job.fail_after_merges(monkeypatch, n_merges, *late_rows)
    job.catch_up()
    alerts = snapshots.read_alerts(spark, job.output).select("papel", "daily_return")
    assert_same_rows(alerts, [("KEPT", -0.05), ("REVISED", 0.2), ("RAISED", 1.0)])


def test_alerts_use_unbounded_lookback_for_previous_price(spark, tmp_path):
    job = StreamingJobHarness(spark, tmp_path, snapshots.start_alerts, "fund_snapshots")
    job.catch_up(make_snapshot(0, "PAUSED", 50.0), make_snapshot(1, "PAUSED", 100.0))
    job.land(make_snapshot(2, "PAUSED", 0.0))
    job.catch_up(make_snapshot(400, "PAUSED", 120.0))
    expected = [
        ("PAUSED", day(1), day(0), 100.0, 50.0, 1.0),
        ("PAUSED", day(400), day(1), 120.0, 100.0, 0.2),
    ]
    assert_same_rows(snapshots.read_alerts(spark, job.output), expected)


def test_resuming_existing_output_requires_its_checkpoint(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, snapshots.start_summary, "fund_snapshots"
    )
    job.catch_up(make_snapshot(0))
    with pytest.raises(ValueError, match="restart state"):
        snapshots.start_summary(
            spark, WatchedFolder(str(job.inbox), str(tmp_path / "new")), job.output
        )


def test_job_with_trigger_interval_stays_active(spark, tmp_path):
    job = StreamingJobHarness(
        spark, tmp_path, arrivals.start_manifests, "arrival_notifications"
    )
    job.land(make_notification(1, FILE_ARRIVAL_PAYLOAD))
    source = WatchedFolder(
        str(job.inbox), str(tmp_path / "state"), interval="100 milliseconds"
    )
    query = arrivals.start_manifests(spark, source, job.output)
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert arrivals.read_manifests(spark, job.output).count() == 1
