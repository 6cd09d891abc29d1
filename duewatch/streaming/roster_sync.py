"""Incrementally sync rosters from pulls, regardless of page arrival order or batching."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.folders import Folder
from duewatch.jobs.sync import RosterStore
from duewatch.operators import pulls, reconcile, roster
from duewatch.operators.joins import skew_join
from duewatch.operators.pulls import PULL_KEY
from duewatch.operators.reconcile import NAME_KEY
from duewatch.operators.snapshot import COMPANY_KEY
from duewatch.sinks.logs import BatchLog, MergedTable, create_empty_df
from duewatch.sources.tables import SCHEMAS, read_tables
from duewatch.streaming.deliveries import Feed
from duewatch.streaming.steps import Step
from duewatch.streaming.timeline import Timeline
from duewatch.workspace import materialize, run_concurrently

_SCANS_SCHEMA = "company_id bigint, pulled_at timestamp, endpoint string, outcome string, stop_page bigint"
_DEBTORS_SCHEMA = (
    "company_id bigint, Nome string, first_overdue_at timestamp, last_overdue_at timestamp, "
    "overdue_runs bigint"
)
_REQUESTS_SCHEMA = "company_id bigint, Nome string, action string, page_id string, body string, turn int"
_PAGES_SCHEMA = "company_id bigint, Nome string, response_no bigint, properties string, action string"


class RosterSync:
    """Applies each pull exactly once, in the step in which it becomes complete.

    The state after a series of syncs depends only on when each name was first and last overdue and
    on the company's latest pull. These aggregates are order-independent, so an old pull that
    completes late does not require replaying newer ones.
    """

    def __init__(self, output: Folder, rosters: DataFrame, responses: DataFrame):
        self.timeline = Timeline(output, SCHEMAS["api_pages"], "pulled_at")
        self.store = RosterStore(output.spark, output.path)
        self.outbox = BatchLog(output / "outbox", _REQUESTS_SCHEMA)
        self._applied = BatchLog(output / "applied_scans", _SCANS_SCHEMA)
        self._debtors = MergedTable(output / "debtors", _DEBTORS_SCHEMA, _merge_debtors)
        self._latest = MergedTable(
            output / "latest_pulls",
            "company_id bigint, pulled_at timestamp",
            _get_latest_pulls,
        )
        self._spark = output.spark
        self._responses = responses
        rosters_with_title = roster.detect_title_property(rosters, responses)
        self._usable = materialize(
            roster.filter_usable_rosters(rosters_with_title), "rosters"
        )

    def absorb(self, step: Step) -> None:
        """Apply the pulls completed by this step's micro-batch."""
        scan_range = self.timeline.reach(step)
        first_step = self.timeline.steps.first_reaching(scan_range.earliest)
        applied_scans = self._applied.read(first_step, step.number)
        incoming_pulls = self.timeline.delivery(step).select(*PULL_KEY).distinct()
        pending_pulls = skew_join(
            incoming_pulls.join(applied_scans, PULL_KEY, "left_anti"),
            self._usable,
            COMPANY_KEY,
            "left_semi",
        )
        pages = skew_join(
            self.timeline.rows_since(scan_range, step),
            pending_pulls,
            PULL_KEY,
            "left_semi",
        )
        completed_scans = pulls.validate_pulls(pages).filter("pull_complete")
        scans = self._applied.append(step.number, completed_scans)
        if not scans.isEmpty():
            self._update_rosters(step.number, pages, scans)

    def names(self) -> DataFrame:
        """Return each name on a synced roster with its page's overdue flag and overdue history."""
        pages = self.store.pages.read()
        if pages is None:
            pages = create_empty_df(self._spark, _PAGES_SCHEMA)
        flagged_pages = pages.filter(F.col("action") != "untouched")
        return flagged_pages.join(self._debtors.read(), NAME_KEY, "left").select(
            *NAME_KEY,
            roster.stored_flag().alias("Inadimplente"),
            F.when(F.col("response_no").isNull(), F.col("first_overdue_at")).alias(
                "created_at"
            ),
            "last_overdue_at",
            F.coalesce("overdue_runs", F.lit(0)).alias("overdue_runs"),
        )

    def _update_rosters(
        self, batch_no: int, pages: DataFrame, scans: DataFrame
    ) -> None:
        usable_rosters = self._usable.join(
            scans.select("company_id").distinct(), "company_id"
        )
        items = pulls.scan_receivables(pages, scans), pulls.scan_customers(pages, scans)
        pulled_at = F.col("pulled_at")
        overdue_names = reconcile.drop_blank_names(
            reconcile.get_debtor_names(*items, PULL_KEY)
        ).withColumns(
            {
                "first_overdue_at": pulled_at,
                "last_overdue_at": pulled_at,
                "overdue_runs": F.lit(1),
            }
        )
        existing_pages, _, _ = run_concurrently(
            self._spark,
            lambda: materialize(self._pages_before(batch_no, usable_rosters), "titles"),
            lambda: self._debtors.upsert(batch_no, _merge_debtors(overdue_names)),
            lambda: self._latest.upsert(batch_no, _get_latest_pulls(scans)),
        )
        latest_pulls = self._latest.read(batch_no + 1).join(
            usable_rosters, "company_id", "left_semi"
        )
        debtor_history = skew_join(
            self._debtors.unmerged(batch_no + 1), latest_pulls, COMPANY_KEY
        )
        in_latest_pull = F.bool_or(F.col("last_overdue_at") == pulled_at)
        debtors = debtor_history.groupBy(*NAME_KEY).agg(in_latest_pull.alias("overdue"))
        plan = materialize(
            reconcile.plan_upsert(debtors, existing_pages, usable_rosters), "plan"
        )
        requests = reconcile.build_requests(plan, usable_rosters)
        # Skip the flag property request for companies that already issued it in their first run.
        already_requested = self.store.pages.companies(batch_no).withColumn(
            "turn", F.lit(0)
        )
        requests = skew_join(
            requests, already_requested, ["company_id", "turn"], "left_anti"
        )
        run_concurrently(
            self._spark,
            lambda: self.store.upsert(existing_pages, plan, usable_rosters, batch_no),
            lambda: self.outbox.append(batch_no, requests),
        )

    def _pages_before(self, batch_no: int, usable_rosters: DataFrame) -> DataFrame:
        """Return the pages stored by the last run, or the source pages on a company's first run."""
        new_rosters = usable_rosters.join(
            self.store.pages.companies(batch_no), "company_id", "left_anti"
        )
        responses = skew_join(self._responses, new_rosters, COMPANY_KEY, "left_semi")
        source_pages = roster.extract_titles(
            roster.roster_pages(responses), new_rosters
        )
        stored_pages = self.store.pages.read(batch_no)
        if stored_pages is None:
            return source_pages
        return source_pages.unionByName(
            skew_join(stored_pages, usable_rosters, COMPANY_KEY, "left_semi").drop(
                "action"
            )
        )


def _merge_debtors(debtors: DataFrame) -> DataFrame:
    return debtors.groupBy(*NAME_KEY).agg(
        F.min("first_overdue_at").alias("first_overdue_at"),
        F.max("last_overdue_at").alias("last_overdue_at"),
        F.sum("overdue_runs").alias("overdue_runs"),
    )


def _get_latest_pulls(scans: DataFrame) -> DataFrame:
    return scans.groupBy("company_id").agg(F.max("pulled_at").alias("pulled_at"))


def stream_roster_sync(
    spark: SparkSession, feed: Feed, data_dir: str, output: str
) -> DataFrame:
    """Stream `api_pages`, sync the rosters in `data_dir` to `output`, and return their names."""
    source_tables = read_tables(spark, data_dir, "rosters", "roster_responses")
    sync = RosterSync(Folder(spark, output), *source_tables)
    sync.timeline.follow(feed, "api_pages", lambda pages: pages, sync.absorb)
    return sync.names()
