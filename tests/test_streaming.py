"""Tests that streams converge to their batch results regardless of arrival order or restarts."""

import random
import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from datetime import timedelta
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from duewatch import Pacing
from duewatch.folders import Folder
from duewatch.jobs.sync import RosterStore, get_snapshot_store
from duewatch.operators import pacing
from duewatch.plans import watcher_sql
from duewatch.plans.inputs import DEFAULT_RULE
from duewatch.sources.tables import SCHEMAS
from duewatch.streaming import refresh, results_sql
from duewatch.streaming.changes import stream_changes
from duewatch.streaming.deliveries import Feed
from duewatch.streaming.firings import (
    stream_debounce,
    stream_scheduled_refresh,
    stream_throttle,
)
from duewatch.streaming.outstanding import stream_outstanding
from duewatch.streaming.refresh import refresh_on_change, watch_and_refresh
from duewatch.streaming.roster_sync import stream_roster_sync
from duewatch.streaming.steps import Step, StepLog
from duewatch.streaming.timeline import Timeline, get_active_rows
from tests.helpers import (
    assert_matches_sql,
    ts_at,
    to_multiset,
    deliver,
    make_df,
    make_person,
    make_pull,
    make_receivable,
    roster,
    make_roster_response,
    simulate_firings,
    stopped_at_write,
    write_tables,
)
from tests.odd_rows import generate_edge_case_tables

SECONDS_PER_DAY = 86_400

# Streaming job -> (source table, SQL definition, whether it also reads other tables).
STREAMS = {
    stream_changes: ("observations", watcher_sql.CHANGE_HISTORY, False),
    stream_debounce: ("change_events", watcher_sql.DEBOUNCED_FIRINGS, False),
    stream_throttle: ("change_events", watcher_sql.THROTTLED_FIRINGS, False),
    stream_scheduled_refresh: ("change_events", results_sql.SCHEDULED_REFRESHES, False),
    stream_outstanding: ("receivables", results_sql.CURRENT_BALANCES, False),
    stream_roster_sync: ("api_pages", results_sql.NAMES_AFTER_ALL_PULLS, True),
    refresh_on_change: ("change_events", results_sql.LEDGER_REFRESH_RUNS, True),
    watch_and_refresh: ("observations", results_sql.WATCHER_RUNS, True),
}


class Run:
    """Test harness for a streaming job. Each call writes any input rows and resumes the job until it stops."""

    def __init__(self, spark, job, base_dir, data_dir=None):
        self.spark, self.job = spark, job
        self.inbox = f"{base_dir}/inbox"
        self.output = f"{base_dir}/output"
        self.table, self.definition, needs_data_dir = STREAMS[job]
        self.arguments = (
            {"data_dir": data_dir or str(base_dir)} if needs_data_dir else {}
        )
        if job is stream_outstanding:
            self.arguments["rule"] = DEFAULT_RULE

    def __call__(self, rows=None, **options):
        if rows is not None:
            deliver(self.inbox, self.table, rows)
        feed = Feed(self.inbox, **options)
        return self.job(self.spark, feed, output=self.output, **self.arguments)

    def stored(self, name):
        return self.spark.read.parquet(f"{self.output}/{name}")


def make_signals(*seconds, company=1):
    return [(company, ts_at(second)) for second in seconds]


def make_observations(**digest_by_time):
    """Build observation rows for one file; `t20="B"` means digest B was observed at second 20."""
    return [
        (int(t[1:]), 1, 1, "poll", "/a", ts_at(int(t[1:])), sha)
        for t, sha in digest_by_time.items()
    ]


def expected_timestamps(*seconds):
    return to_multiset((ts_at(second),) for second in seconds)


def make_out_of_order_batches(table, num_batches=4):
    """Split the edge-case rows into time-ordered batches, assigning about 15% to a random batch."""
    rows = generate_edge_case_tables(seed=7)[table]
    rng = random.Random(5)
    if table != "receivables":
        rows.sort(key=lambda row: row[5 if table == "observations" else 1])
    batches = [[] for _ in range(num_batches)]
    for index, row in enumerate(rows):
        in_order_batch = num_batches * index // len(rows)
        batches[
            rng.randrange(num_batches) if rng.random() < 0.15 else in_order_batch
        ].append(row)
    return batches


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_converges_to_sql_definition(
    spark, odd_dir, tmp_path, side_by_side, request, job
):
    def check(job):
        run = Run(spark, job, tmp_path / job.__name__, odd_dir)
        *earlier_batches, last_batch = make_out_of_order_batches(run.table)
        for rows in earlier_batches:
            run(rows)
        assert_matches_sql(run(last_batch, closing=True), odd_dir, run.definition)

    side_by_side(request, check)


def test_firing_is_written_exactly_once_after_watermark_passes(spark, tmp_path):
    run = Run(spark, stream_throttle, tmp_path)
    assert run(make_signals(0, 5)).isEmpty()
    assert to_multiset(run(make_signals(12, 40)), "fired_at") == expected_timestamps(22)
    other_company_signals = make_signals(90, company=2) + make_signals(90, company=3)
    assert to_multiset(run(other_company_signals), "fired_at") == expected_timestamps(
        22, 82
    )
    for _ in range(2):
        run(closing=True)
        assert to_multiset(run.stored("firings"), "fired_at") == expected_timestamps(
            22, 82, 100, 100
        )


def test_long_replay_of_hot_company_is_partitioned_by_day(spark, tmp_path):
    rows = make_signals(*range(0, 3 * SECONDS_PER_DAY, 29))
    data_dir = write_tables(tmp_path, change_events=rows)
    run = Run(spark, stream_throttle, tmp_path)
    late_row = rows.pop(1000)
    with (
        mock.patch("duewatch.streaming.firings.SIGNALS_PER_LANE", 1000),
        mock.patch.object(
            pacing, "cooled_down_by_day", wraps=pacing.cooled_down_by_day
        ) as by_day_spy,
    ):
        run(rows)
        assert_matches_sql(run([late_row], closing=True), data_dir, run.definition)
    assert by_day_spy.call_count == 2


def test_clock_skew_in_one_company_does_not_fire_others_early(spark, tmp_path):
    run = Run(spark, stream_debounce, tmp_path)
    assert run(
        make_signals(365 * SECONDS_PER_DAY, company=2) + make_signals(0)
    ).isEmpty()
    assert run(make_signals(9)).isEmpty()
    run(make_signals(30))
    assert to_multiset(run.stored("firings"), "fired_at", "events") == to_multiset(
        [(ts_at(19), 2)]
    )


def test_very_late_row_reprocesses_only_its_own_bucket(spark, tmp_path):
    timeline = Timeline(Folder(spark, str(tmp_path)), SCHEMAS["change_events"], "ts")
    replayed_dfs = []
    old_rows = [
        row
        for company in (1, 2, 3)
        for row in make_signals(0, 30 * SECONDS_PER_DAY, company=company)
    ]
    new_rows = make_signals(0) + make_signals(31 * SECONDS_PER_DAY, company=2)

    def handle_step(step):
        replayed_dfs.append(timeline.rows_since(timeline.reach(step), step))

    for batch_no, rows in enumerate([old_rows, new_rows]):
        timeline.deliver(
            batch_no, make_df(spark, "change_events", rows), 0, handle_step
        )
    assert to_multiset(replayed_dfs[-1], "company_id", "ts") == to_multiset(
        make_signals(0, 30 * SECONDS_PER_DAY) + new_rows
    )


def test_step_log_finds_old_steps_with_bounded_memory(spark, tmp_path):
    log = StepLog(Folder(spark, str(tmp_path)), steps_per_page=4)
    for step_no in range(0, 40, 2):
        log.append(
            Step(
                step_no, due=0, newest=0, frontier=step_no // 6, leader=0, leader_time=0
            )
        )
    for step_log in (log, StepLog(Folder(spark, str(tmp_path)), steps_per_page=4)):
        assert len(step_log.recent) <= 4
        assert list(map(step_log.first_reaching, range(8))) == [
            *range(0, 40, 6),
            float("inf"),
        ]


def test_long_running_burst_resumes_without_rereading_first_batch(spark, tmp_path):
    run = Run(spark, stream_throttle, tmp_path)
    seconds = [-30, *range(0, 3000, 7)]
    run(make_signals(*seconds[:150]))
    run(make_signals(*seconds[150:300]))
    # Corrupt the first archived batch so that any further read of it fails.
    for archived_file in (tmp_path / "output/archive/batch_no=0").glob("*.parquet"):
        archived_file.write_bytes(b"no longer Parquet")
    firings = run(make_signals(seconds[250], *seconds[300:]), closing=True)
    assert to_multiset(firings) == to_multiset(
        simulate_firings(make_signals(seconds[250], *seconds))
    )


def test_late_signal_merges_two_fired_bursts(spark, tmp_path):
    run = Run(spark, stream_debounce, tmp_path)
    firings = run(make_signals(0, 20, 30 * SECONDS_PER_DAY), closing=True)
    assert to_multiset(firings, "fired_at") == expected_timestamps(
        10, 30, 30 * SECONDS_PER_DAY + 10
    )
    assert to_multiset(run(make_signals(10)), "fired_at", "events") == to_multiset(
        [(ts_at(30), 3), (ts_at(30 * SECONDS_PER_DAY + 10), 1)]
    )
    assert to_multiset(
        run.stored("firings").filter("withdrawn"), "fired_at"
    ) == expected_timestamps(10, 30)
    assert to_multiset(get_active_rows(run.stored("firings")), "events") == to_multiset(
        [(3,), (1,)]
    )


def test_late_observation_backdates_change_or_replaces_baseline(spark, tmp_path):
    run = Run(spark, stream_changes, tmp_path)
    for rows in (
        make_observations(t10="A", t30="B"),
        [],
        make_observations(t30="B", t40=None),
        make_observations(t50="B", t20="B"),
    ):
        deliver(run.inbox, run.table, rows)
    assert to_multiset(run(max_files=1), "seq", "old_sha256") == to_multiset(
        [(20, "A")]
    )
    with stopped_at_write("changes"):
        run(make_observations(t5=None))
    assert to_multiset(run(), "seq", "old_sha256") == to_multiset(
        [(10, None), (20, "A")]
    )


def test_replayed_or_stale_version_does_not_change_balances(spark, tmp_path):
    run = Run(spark, stream_outstanding, tmp_path)
    initial_rows = [make_receivable(id, data_alteracao="2025-02-01") for id in "ab"]
    run(initial_rows)
    newer_version = {"data_alteracao": "2025-03-01"}
    with stopped_at_write("balances"):
        run(
            [
                make_receivable("a", status="RECEBIDO", **newer_version),
                make_receivable("b", None, "4", **newer_version),
            ]
        )
    assert to_multiset(run(initial_rows)) == to_multiset([(1, None, 1, 4)])
    assert run.stored("receivables").count() == 4


def test_watcher_recovers_from_crash_at_each_write(spark, tmp_path):
    write_tables(
        tmp_path,
        api_pages=make_pull(1, ts_at(100), "Ana", "Bia")
        + make_pull(1, ts_at(310), "Eva")[1:],
    )
    run = Run(spark, watch_and_refresh, tmp_path)
    deliver(
        run.inbox,
        run.table,
        make_observations(t0="A", t10="B", t200="C", t205="D", t300="E"),
    )
    for table in ("changes", "firings", "snapshots/index", "runs", "notices"):
        with stopped_at_write(table):
            run()
    run()
    with stopped_at_write("runs"):
        run(closing=True)
    runs = run(make_observations(t301="E"))

    assert to_multiset(
        runs, "fired_at", "changes", "outcome", "pulled_at", "unpaid"
    ) == to_multiset(
        [
            (ts_at(20), 1, "failure", None, None),
            (ts_at(215), 2, "success", ts_at(100), 20),
            (ts_at(310), 1, "failure", ts_at(310), None),
        ]
    )
    assert run.stored("runs").count() == 3
    assert to_multiset(
        get_snapshot_store(spark, run.output).read(), "Nome"
    ) == to_multiset([("Ana",), ("Bia",)])
    assert to_multiset(run.stored("notices"), "message") == to_multiset(
        [
            *[("Atualização detectada",)] * 3,
            ("Atualização concluída",),
            ("Falha: no pull has landed",),
            ("Falha: receivables: missing_page on page 1",),
        ]
    )


def test_failed_refresh_is_logged_and_latest_run_determines_snapshot(spark, tmp_path):
    run = Run(spark, refresh_on_change, tmp_path)
    run(make_signals(0), closing=True)
    receivables = [
        make_receivable(f"r{day}", data_vencimento=f"2025-06-0{day}")
        for day in (2, 3, 9)
    ]
    write_tables(tmp_path, receivables=receivables, people=[make_person("c1", "Ana")])
    run(make_signals(2 * SECONDS_PER_DAY), closing=True)
    runs = run(make_signals(SECONDS_PER_DAY))

    assert to_multiset(runs, "run_no", "snapshot_rows") == to_multiset(
        [(1, None), (2, 1), (3, 2)]
    )
    [failure] = run.stored("runs").filter("outcome = 'failure'").collect()
    assert "PATH_NOT_FOUND" in failure.error
    assert to_multiset(
        get_snapshot_store(spark, run.output).read(), "ID"
    ) == to_multiset([("r2",), ("r3",)])


def test_late_row_within_published_burst_does_not_rerun_refresh(spark, tmp_path):
    write_tables(tmp_path, api_pages=[])
    run = Run(spark, watch_and_refresh, tmp_path)
    run(make_observations(t0="A", t1="B", t4="D"), closing=True)
    write_tables(tmp_path, api_pages=make_pull(1, ts_at(0), "Ana"))
    runs = run(make_observations(t2="C"), closing=True)
    assert to_multiset(runs, "fired_at", "changes", "outcome") == to_multiset(
        [(ts_at(14), 3, "failure")]
    )
    assert to_multiset(run.stored("notices"), "kind") == to_multiset(
        [("refresh",), ("failure",)]
    )


@pytest.mark.parametrize("earlier, left", [({"t10": "B"}, [("Ana",)]), ({}, [])])
def test_retracting_successful_run_rolls_back_its_snapshot(
    spark, tmp_path, earlier, left
):
    pages = (
        make_pull(1, ts_at(0), "Ana")
        + make_pull(1, ts_at(9 * SECONDS_PER_DAY), "Bia")
        + make_pull(1, ts_at(9 * SECONDS_PER_DAY + 12))[1:]
    )
    write_tables(tmp_path, api_pages=pages)
    run = Run(spark, watch_and_refresh, tmp_path)
    run(
        make_observations(t0="A", **earlier, **{f"t{9 * SECONDS_PER_DAY}": "C"}),
        closing=True,
    )
    assert to_multiset(
        get_snapshot_store(spark, run.output).read(), "Nome"
    ) == to_multiset([("Bia",)])
    run(make_observations(**{f"t{9 * SECONDS_PER_DAY + 5}": "D"}), closing=True)
    assert to_multiset(
        get_snapshot_store(spark, run.output).read(), "Nome"
    ) == to_multiset(left)


def test_storage_outage_is_not_recorded_as_failed_refresh(spark, tmp_path):
    write_tables(tmp_path, receivables=[make_receivable("a")], people=[])
    run = Run(spark, refresh_on_change, tmp_path)
    with (
        mock.patch.object(
            refresh, "refresh_from_ledger", side_effect=OSError("storage is down")
        ),
        pytest.raises(StreamingQueryException, match="storage is down"),
    ):
        run(make_signals(0), closing=True)
    assert to_multiset(run(closing=True), "fired_at", "snapshot_rows") == to_multiset(
        [(ts_at(10), 1)]
    )


def test_pull_is_applied_only_when_complete_and_pages_are_created_once(spark, tmp_path):
    write_tables(
        tmp_path, rosters=[roster(1)], roster_responses=[make_roster_response(1, "Ana")]
    )
    run = Run(spark, stream_roster_sync, tmp_path)
    old_pull = make_pull(1, ts_at(0), "Ana", "Bia", "Caio")
    new_pull = make_pull(1, ts_at(9), "Bia")
    assert run(old_pull[:-1]).isEmpty()
    with stopped_at_write("roster_pages/index"):
        run(new_pull)
    assert to_multiset(run(), "Nome", "Inadimplente") == to_multiset(
        [("Ana", "Não"), ("Bia", "Sim")]
    )
    assert to_multiset(run(old_pull[-1:] + new_pull)) == to_multiset(
        [
            (1, "Ana", "Não", None, ts_at(0), 1),
            (1, "Bia", "Sim", ts_at(0), ts_at(9), 2),
            (1, "Caio", "Não", ts_at(0), ts_at(0), 1),
        ]
    )
    create_requests = run.stored("outbox").filter("action = 'create'")
    assert to_multiset(create_requests, "Nome") == to_multiset([("Bia",), ("Caio",)])
    assert RosterStore(spark, run.output).pages.read().count() == 3


def wait_until(condition):
    deadline = time.monotonic() + 120
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.05)


@contextmanager
def running(run, **options):
    """Run a stream in a background thread, yield its future, and stop all active queries on exit."""
    with ThreadPoolExecutor(1) as pool:
        try:
            yield pool.submit(run, interval=timedelta(milliseconds=200), **options)
        finally:
            for query in run.spark.streams.active:
                query.stop()


def test_running_stream_flushes_pending_firings_when_idle(spark, tmp_path):
    run = Run(spark, stream_debounce, tmp_path)
    run.arguments["pacing"] = Pacing(debounce=timedelta(seconds=1))
    deliver(run.inbox, run.table, make_signals(0))
    with running(run, closing=True) as future:
        wait_until((tmp_path / "output/firings/batch_no=1/_SUCCESS").exists)
        deliver(run.inbox, run.table, make_signals(5))
        wait_until((tmp_path / "output/checkpoint/commits/1").exists)
    assert (
        to_multiset(future.result(), "fired_at")
        == to_multiset(run.stored("firings"), "fired_at")
        == expected_timestamps(1, 6)
    )


def test_refresh_interrupted_by_shutdown_is_not_recorded_as_failure(
    spark, tmp_path, monkeypatch
):
    def cancelled_refresh(*args):
        [query] = spark.streams.active
        (tmp_path / "refreshing").touch()
        wait_until(lambda: not query.isActive)
        raise RuntimeError("job cancelled")

    write_tables(tmp_path, receivables=[make_receivable("a")], people=[])
    run = Run(spark, refresh_on_change, tmp_path)
    deliver(run.inbox, run.table, make_signals(0, 100))
    with monkeypatch.context() as patcher, suppress(StreamingQueryException):
        patcher.setattr(refresh, "refresh_from_ledger", cancelled_refresh)
        with running(run) as future:
            wait_until((tmp_path / "refreshing").exists)
        future.result()
    assert to_multiset(run(), "fired_at", "snapshot_rows") == to_multiset(
        [(ts_at(10), 1)]
    )
