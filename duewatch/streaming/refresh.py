"""Refresh a company's snapshot each time its coalesced changes fire, and log every run."""

import logging
import re
from collections.abc import Callable
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.functions.dates import period_index, to_utc_date
from duewatch.jobs.refresh import RefreshResult, refresh_from_ledger, refresh_from_pulls
from duewatch.jobs.sync import get_snapshot_store
from duewatch.operators.joins import skew_join
from duewatch.operators.notices import build_run_notices
from duewatch.operators.ordering import with_rank
from duewatch.operators.pacing import events_to_spans
from duewatch.operators.snapshot import COMPANY_KEY
from duewatch.rules import DEFAULT_PACING, FIRST_DUE_DATE, Pacing
from duewatch.sinks.logs import BATCH, BatchLog, create_empty_df
from duewatch.sources.tables import read_table, read_tables
from duewatch.streaming.changes import ChangeTracker
from duewatch.streaming.deliveries import Feed, is_stream_stopping
from duewatch.streaming.firings import (
    FiringTracker,
    process_signal_stream,
    create_signal_timeline,
)
from duewatch.streaming.reach import Reach, get_bucket_time_ranges
from duewatch.streaming.steps import Step
from duewatch.streaming.timeline import ChangelogTable, Timeline, get_active_rows
from duewatch.workspace import materialize

_LOG = logging.getLogger(__name__)

# Errors that indicate a cluster or storage outage rather than a failure of the refresh itself.
_INFRA_ERROR_PATTERN = re.compile(
    r"java\.io\.IOException|java\.net\.|TimeoutException|OutOfMemoryError|ExecutorLost|FetchFailed"
)
_RUN_KEY = ["company_id", "fired_at"]
_RUNS_SCHEMA = (
    "company_id bigint, fired_at timestamp, events bigint, outcome string, error string, "
    "as_of date, pulled_at timestamp, snapshot_rows bigint, unpaid decimal(38,2)"
)
_NOTIFICATIONS_SCHEMA = (
    "company_id bigint, ts timestamp, kind string, subject string, message string"
)


class RefreshRunner:
    """Runs `refresh` for each step's firings and maintains `runs`, `snapshots` and `notices`.

    Each firing runs once. If late data only adds events to a firing, its event count is updated and
    its outcome is unchanged. If late data invalidates it, the run is retracted and the snapshot is
    rolled back to the latest remaining successful run. Its notifications are retained because they
    may already have been sent.

    A failed refresh is logged and not retried. A cluster or storage outage is handled differently:
    it terminates the stream, and the step is reprocessed on restart.
    """

    def __init__(
        self, timeline: Timeline, refresh: Callable[[DataFrame], RefreshResult]
    ):
        output = timeline.output
        self.runs = ChangelogTable(timeline, "runs", _RUNS_SCHEMA, "fired_at")
        self.snapshots = get_snapshot_store(output.spark, output.path)
        self.notices = BatchLog(output / "notices", _NOTIFICATIONS_SCHEMA)
        self._spark = output.spark
        self._refresh = refresh

    def absorb(
        self, step: Step, changelog: DataFrame, *extra_notices: DataFrame
    ) -> None:
        """Apply a step's firing changelog to the runs, snapshots and notifications."""
        if self.notices.has(step.number):
            return
        time_ranges = get_bucket_time_ranges(changelog, "fired_at")
        prior_entries = self.runs.entries(Reach.of(time_ranges), step.number)
        if not time_ranges:
            self.runs.log.append(step.number, self.runs.log.batch(None))
        elif not self.runs.log.has(step.number):
            prior_runs = get_active_rows(prior_entries)
            retractions = changelog.filter("withdrawn")
            firings = changelog.filter("NOT withdrawn").select(*_RUN_KEY, "events")
            updated_runs = firings.join(
                prior_entries.drop("events", "withdrawn", BATCH).distinct(), _RUN_KEY
            )
            deletes = retractions.join(firings, _RUN_KEY, "left_anti")
            new_runs = self._run(
                step,
                firings.join(prior_entries, _RUN_KEY, "left_anti"),
                updated_runs,
                prior_runs,
                deletes,
            )
            self.runs.revise(
                step,
                prior_runs.join(retractions, _RUN_KEY, "left_semi"),
                new_runs.unionByName(updated_runs),
            )
        added_runs = self.runs.log.batch(step.number).filter("NOT withdrawn")
        notices = build_run_notices(
            added_runs.join(prior_entries, _RUN_KEY, "left_anti")
        )
        self.notices.append(
            step.number, reduce(DataFrame.union, (*extra_notices, notices))
        )

    def _run(
        self,
        step: Step,
        firings: DataFrame,
        updated_runs: DataFrame,
        prior_runs: DataFrame,
        deletes: DataFrame,
    ) -> DataFrame:
        """Run the refresh for new firings, update the snapshots, and return the new runs."""
        try:
            result = self._refresh(firings)
            runs = materialize(self._as_runs(result.runs), "runs")
            active_runs = prior_runs.join(deletes, _RUN_KEY, "left_anti").unionByName(
                updated_runs
            )
            changed = materialize(
                _find_changed_snapshots(prior_runs, active_runs, runs), "moved"
            )
            snapshots, to_restore = result.snapshot_of(
                changed.filter("new")
            ), changed.filter("new IS NOT TRUE")
            if not to_restore.isEmpty():
                history = skew_join(
                    self.runs.read(before=step.number),
                    to_restore,
                    COMPANY_KEY,
                    "left_semi",
                )
                restored_runs = skew_join(
                    updated_runs, to_restore, COMPANY_KEY, "left_semi"
                )
                history = history.join(deletes, _RUN_KEY, "left_anti").unionByName(
                    restored_runs
                )
                snapshots = snapshots.unionByName(self._last_good_snapshots(history))
            self.snapshots.replace(changed, snapshots, step.number)
            return runs
        except Exception as error:
            error_message = f"{type(error).__name__}: {error}"
            is_outage = isinstance(error, OSError) or _INFRA_ERROR_PATTERN.search(
                error_message
            )
            if is_outage or is_stream_stopping(self._spark):
                raise
            _LOG.exception("The refresh of step %d failed", step.number)
            return self._as_runs(firings.withColumn("error", F.lit(error_message)))

    def _last_good_snapshots(self, runs: DataFrame) -> DataFrame:
        successful_runs = runs.filter("error IS NULL").groupBy("company_id")
        recomputed = self._refresh(
            successful_runs.agg(F.max("fired_at").alias("fired_at"))
        )
        return recomputed.snapshot_of(
            self._as_runs(recomputed.runs).filter("error IS NULL")
        )

    def _as_runs(self, df: DataFrame) -> DataFrame:
        outcome = F.when(F.col("error").isNull(), "success").otherwise("failure")
        conformed_df = create_empty_df(self._spark, _RUNS_SCHEMA).unionByName(
            df, allowMissingColumns=True
        )
        return conformed_df.withColumns(
            {"outcome": outcome, "as_of": to_utc_date("fired_at")}
        )


def _find_changed_snapshots(
    before: DataFrame, active_runs: DataFrame, new_runs: DataFrame
) -> DataFrame:
    """Return companies whose latest successful run differs from `before`, with that run if any."""
    tagged_runs = reduce(
        DataFrame.unionByName,
        (
            runs.filter("error IS NULL").withColumn(
                "new", F.lit(is_new).cast("boolean")
            )
            for runs, is_new in ((before, None), (active_runs, False), (new_runs, True))
        ),
    )
    is_prior = F.col("new").isNull()
    run_struct = F.struct(*tagged_runs.drop("company_id").columns)
    latest_runs = tagged_runs.groupBy("company_id").agg(
        F.max(F.when(is_prior, F.col("fired_at"))).alias("was_at"),
        F.max_by(run_struct, F.when(~is_prior, F.col("fired_at"))).alias("run"),
    )
    return latest_runs.filter("was_at IS DISTINCT FROM run.fired_at").select(
        "company_id", "run.*"
    )


def refresh_on_change(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    output: str,
    pacing: Pacing = DEFAULT_PACING,
    first_due: date = FIRST_DUE_DATE,
) -> DataFrame:
    """Stream `change_events`, refresh from the ledger in `data_dir`, and return the run log."""

    def refresh(firings: DataFrame) -> RefreshResult:
        ledger = read_tables(spark, data_dir, "receivables", "people")
        return refresh_from_ledger(firings, *ledger, first_due)

    timeline = create_signal_timeline(spark, output)
    runner = RefreshRunner(timeline, refresh)
    process_signal_stream(timeline, feed, pacing, runner.absorb)
    day_index = period_index("fired_at", timedelta(days=1))
    ranked_runs = with_rank(
        runner.runs.read(), ["company_id"], ["fired_at"], "run_no", day_index
    )
    return ranked_runs.select(*_RUN_KEY, "run_no", "as_of", "snapshot_rows", "unpaid")


def watch_and_refresh(
    spark: SparkSession,
    feed: Feed,
    data_dir: str,
    output: str,
    pacing: Pacing = DEFAULT_PACING,
) -> DataFrame:
    """Run the end-to-end watcher: stream `observations` and refresh from `api_pages` in `data_dir`.

    Changes, firings, runs, snapshots and notices are stored under `output`. Returns the run log.
    """
    change_tracker = ChangeTracker(Folder(spark, output))
    firing_tracker = FiringTracker(change_tracker.timeline, pacing)
    runner = RefreshRunner(
        change_tracker.timeline,
        lambda firings: refresh_from_pulls(
            firings, read_table(spark, data_dir, "api_pages")
        ),
    )

    def process_step(step: Step) -> None:
        def read_change_spans(scan_range: Reach) -> DataFrame:
            return events_to_spans(
                change_tracker.changes.read(scan_range, step.number + 1)
            )

        span_deltas = events_to_spans(
            change_tracker.absorb(step), F.when(F.col("withdrawn"), -1).otherwise(1)
        )
        runner.absorb(step, firing_tracker.absorb(step, span_deltas, read_change_spans))

    change_tracker.timeline.follow(
        feed,
        "observations",
        change_tracker.prepare,
        process_step,
        firing_tracker.horizon,
    )
    return runner.runs.read().select(
        *_RUN_KEY,
        F.col("events").alias("changes"),
        "outcome",
        "pulled_at",
        "snapshot_rows",
        "unpaid",
    )
