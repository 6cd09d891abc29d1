"""Poll files for changes and refresh snapshots in response."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.jobs.refresh import refresh_from_pulls
from duewatch.jobs.watcher import fingerprint_state, poll_file_changes
from duewatch.operators.fingerprints import FILE_KEY
from duewatch.operators.notices import build_polling_notices
from duewatch.operators.pacing import events_to_spans
from duewatch.rules import Pacing, to_epoch_micros
from duewatch.sinks.logs import BatchLog
from duewatch.streaming.firings import FiringTracker
from duewatch.streaming.refresh import RefreshRunner
from duewatch.streaming.steps import Step
from duewatch.streaming.timeline import Timeline, timestamp_literal
from duewatch.workspace import scratch_scope

_CHANGES_SCHEMA = "company_id bigint, path string, crawl_no int, ts timestamp"
_OBSERVATIONS_SCHEMA = f"{_CHANGES_SCHEMA}, sha256 string, changed boolean"


@scratch_scope()
def poll_and_refresh(
    manifest: DataFrame,
    listing: DataFrame,
    pages: DataFrame,
    output: str,
    start: datetime,
    interval: timedelta,
    pacing: Pacing,
    closing: bool = True,
) -> DataFrame:
    """Poll new crawls, refresh from `pages` on each resulting firing and return the run log.

    The baseline is taken at `start`, and later rounds are spaced `interval` apart. Each round logs
    its `observations` and stores the fingerprints. Firings not due by the last round stay pending
    until the next call, unless `closing` is set. `runs`, `snapshots` and the `notices` outbox are
    maintained as in `watch_and_refresh`. Intermediate tables are cleaned up before returning.
    """
    folder = Folder(manifest.sparkSession, output)
    observations = BatchLog(folder / "observations", _OBSERVATIONS_SCHEMA)

    def get_round_micros(round_no: int) -> int:
        return to_epoch_micros(start + round_no * interval)

    def log_round(round_no: int, crawled_files: DataFrame, changes: DataFrame) -> None:
        round_observations = crawled_files.join(
            changes, [*FILE_KEY, "crawl_no"], "full"
        ).select(
            *FILE_KEY,
            "crawl_no",
            timestamp_literal(get_round_micros(round_no)).alias("ts"),
            F.coalesce("new_sha256", "sha256").alias("sha256"),
            F.col("new_sha256").isNotNull().alias("changed"),
        )
        observations.append(round_no, round_observations)

    poll_file_changes(manifest, listing, output, log_round)

    timeline = Timeline(folder, _CHANGES_SCHEMA, "ts")
    tracker = FiringTracker(timeline, pacing)
    runner = RefreshRunner(
        timeline, lambda firings_df: refresh_from_pulls(firings_df, pages)
    )

    def process_step(step: Step) -> None:
        changes = timeline.delivery(step)
        revisions = tracker.absorb(
            step,
            events_to_spans(changes),
            lambda lookback: events_to_spans(timeline.rows_since(lookback, step)),
        )
        runner.absorb(step, revisions, build_polling_notices(changes))

    if state := fingerprint_state(folder.spark, output).current():
        unprocessed = observations.read(
            timeline.next_delivery(), state.round_no + 1
        ).filter("changed")
        changes = unprocessed.select(*FILE_KEY, "crawl_no", "ts")
        timeline.deliver(
            state.round_no, changes, get_round_micros(state.round_no), process_step
        )
    if closing:
        timeline.close(process_step, tracker.horizon)

    changed_rounds = (
        observations.read()
        .filter("changed")
        .select("company_id", "ts", "crawl_no")
        .distinct()
    )
    firings_with_crawl = tracker.fired.read().join(
        changed_rounds.toDF("company_id", "last_ts", "last_crawl_no"),
        ["company_id", "last_ts"],
    )
    runs = runner.runs.read().withColumnRenamed("events", "changes")
    outcome_columns = "outcome", "pulled_at", "snapshot_rows", "unpaid"
    return runs.join(firings_with_crawl, ["company_id", "fired_at"]).select(
        "company_id", "fired_at", "changes", "last_crawl_no", *outcome_columns
    )
