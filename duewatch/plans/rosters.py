"""Plans for reading rosters, reconciling them with the ledger and detecting name mismatches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from duewatch.jobs import sender, sync
from duewatch.jobs.sender import RosterService
from duewatch.operators import identity, reconcile, roster
from duewatch.plans.inputs import (
    DEFAULT_RULE,
    resolve_output_folder,
    read_customers,
    read_debtor_names,
    read_ledger,
    read_rosters,
    read_titled_pages,
)
from duewatch.rules import OverdueRule
from duewatch.sinks.tables import replace_table
from duewatch.sources.tables import read_table, read_tables
from duewatch.workspace import materialize


def reconcile_roster(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
) -> DataFrame:
    """Upsert delinquency flags into the stored rosters and return each page's resulting state."""
    return reconcile.describe_pages(_reconcile_pages(spark, data_dir, output, rule))


def upsert_roster(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
) -> DataFrame:
    """Upsert delinquency flags into the stored rosters and count each company's pages by action."""
    pages_df = _reconcile_pages(spark, data_dir, output, rule)
    actions = ("updated", "created", "untouched")
    return pages_df.groupBy("company_id").agg(
        *(F.count_if(F.col("action") == action).alias(action) for action in actions)
    )


def scan_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the pages from the raw roster responses, in scan order."""
    return roster.scan_roster(read_table(spark, data_dir, "roster_responses"))


def validate_roster_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each roster read completed its cursor pagination."""
    tables = read_tables(spark, data_dir, "rosters", "roster_responses")
    return roster.validate_roster_reads(*tables)


def detect_title_property(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the property that holds each roster's page titles and how it was detected."""
    rosters_df = read_rosters(spark, data_dir)
    return rosters_df.select(
        "company_id", "title_property", "source", "properties_seen"
    )


def extract_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each roster page's title, concatenated from its text fragments."""
    titled_pages_df = read_titled_pages(spark, data_dir)
    return titled_pages_df.select("company_id", "page_id", F.col("Nome").alias("title"))


def dedupe_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each roster's names, preserving the order of first occurrence."""
    return roster.dedupe_first_seen(read_titled_pages(spark, data_dir))


def ensure_flag_property(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the roster metadata with the delinquency property added, and list all properties."""
    updated_rosters_df = sync.add_flag_to_metadata(
        read_table(spark, data_dir, "rosters")
    )
    return roster.list_properties(
        replace_table(
            updated_rosters_df, f"{resolve_output_folder(spark, output)}/rosters"
        )
    )


def flag_delinquents(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Return every name in the snapshot or the roster with its delinquency flag."""
    debtors_df = read_debtor_names(spark, data_dir, rule)
    return reconcile.flag_delinquents(debtors_df, read_titled_pages(spark, data_dir))


def plan_upsert(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Preview the roster upsert, showing which names would be updated, created or skipped."""
    return _plan(spark, data_dir, rule)[0]


def build_payloads(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rule: OverdueRule = DEFAULT_RULE,
) -> DataFrame:
    """Build the JSON requests that update or create roster pages and enqueue them in the outbox."""
    requests_df = materialize(
        reconcile.build_requests(*_plan(spark, data_dir, rule)), "requests"
    )
    run_requests_df = requests_df.withColumn("run", F.lit(rule.as_of.isoformat()))
    sync.enqueue_requests(run_requests_df, resolve_output_folder(spark, output))
    return requests_df.filter(F.col("action") != reconcile.ADD_PROPERTY).drop("turn")


def send_roster_requests(
    spark: SparkSession,
    data_dir: str,
    service: RosterService,
    output: str,
    rule: OverdueRule = DEFAULT_RULE,
) -> DataFrame:
    """Reconcile the rosters, send the outbox to a roster service and return request outcomes."""
    _reconcile_pages(spark, data_dir, output, rule)
    outcomes_df = send_outbox(spark, data_dir, service, output)
    return outcomes_df.select(
        "company_id", "action", "Nome", "method", "path", "body", "outcome"
    )


def send_outbox(
    spark: SparkSession, data_dir: str, service: RosterService, output: str
) -> DataFrame:
    """Send the pending requests in the outbox under `output` to a roster service."""
    return sender.send_requests(read_table(spark, data_dir, "rosters"), service, output)


def stale_roster_flags(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Find roster pages whose delinquency flag is incorrect or missing."""
    titled_pages_df = materialize(read_titled_pages(spark, data_dir), "titles")
    return identity.find_stale_roster_flags(
        read_debtor_names(spark, data_dir, rule), titled_pages_df
    )


def namesake_conflicts(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Find name collisions where a customer without overdue debt is flagged as a debtor."""
    return identity.find_same_name_conflicts(*read_ledger(spark, data_dir, rule))


def name_spelling_variants(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Find debtors who would get a duplicate page due to case, accent or whitespace differences."""
    return identity.find_name_spelling_variants(
        materialize(plan_upsert(spark, data_dir, rule), "plan")
    )


def similar_roster_names(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Fuzzy-match roster titles against debtor names to find likely typos."""
    return identity.find_similar_roster_names(
        materialize(plan_upsert(spark, data_dir, rule), "plan")
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer records linked by a shared name or tax ID as candidate duplicates."""
    return identity.resolve_customer_identities(read_customers(spark, data_dir))


def split_debtors(
    spark: SparkSession, data_dir: str, rule: OverdueRule = DEFAULT_RULE
) -> DataFrame:
    """Find linked customer records whose overdue debt spans multiple customer IDs."""
    debts_df, customers_df = read_ledger(spark, data_dir, rule)
    return identity.find_multi_id_debtors(
        debts_df, identity.resolve_customer_identities(customers_df)
    )


def _plan(
    spark: SparkSession, data_dir: str, rule: OverdueRule
) -> tuple[DataFrame, DataFrame]:
    rosters_df = materialize(read_rosters(spark, data_dir), "rosters")
    usable_rosters_df = roster.filter_usable_rosters(rosters_df)
    titled_pages_df = read_titled_pages(spark, data_dir, rosters_df)
    return (
        reconcile.plan_upsert(
            read_debtor_names(spark, data_dir, rule), titled_pages_df, usable_rosters_df
        ),
        usable_rosters_df,
    )


def _reconcile_pages(
    spark: SparkSession, data_dir: str, output: str | None, rule: OverdueRule
) -> DataFrame:
    return sync.reconcile_roster(
        read_debtor_names(spark, data_dir, rule),
        *read_tables(spark, data_dir, "rosters", "roster_responses"),
        resolve_output_folder(spark, output),
        run=rule.as_of.isoformat(),
    )
