"""Per-company sync eligibility, data freshness and run metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions.dates import age_in_days, to_utc_date
from duewatch.functions.money import total_or_zero, total
from duewatch.functions.text import clean_name
from duewatch.operators.debt import with_record_count
from duewatch.operators.joins import skew_join
from duewatch.operators.pulls import (
    COMPLETE,
    PULL_KEY,
    scan_customers,
    scan_receivables,
)
from duewatch.operators.reconcile import NAME_KEY, lookup_by_title

SYNCED = "synced"


def compute_company_outcomes(scans: DataFrame, rosters: DataFrame) -> DataFrame:
    """Return 'synced' and the pull to use, or a skip reason, per company with pulls or a roster."""
    latest_pulls = scans.groupBy("company_id").agg(
        _latest_complete_pull().alias("pulled_at")
    )
    outcome = (
        F.when(F.col("source").isNull(), "no_roster")
        .when(F.col("title_property").isNull(), "no_title_property")
        .when(F.col("pulled_at").isNull(), "no_complete_pull")
        .otherwise(SYNCED)
    )
    return latest_pulls.join(rosters, "company_id", "full").select(
        "company_id",
        outcome.alias("outcome"),
        F.when(outcome == SYNCED, F.col("pulled_at")).alias("pulled_at"),
    )


def get_synced_pulls(outcomes: DataFrame) -> DataFrame:
    """Return the key of the pull selected for each synced company."""
    return outcomes.filter(F.col("outcome") == SYNCED).select(*PULL_KEY)


def compute_snapshot_freshness(scans: DataFrame, as_of: date) -> DataFrame:
    """Report the age of each company's latest complete pull and any failures since.

    The sync silently falls back to that pull, so repeated source failures are only visible here.
    """
    failure = F.struct("pulled_at", "endpoint", "outcome")
    failed_pulls = (
        scans.filter(F.col("outcome") != COMPLETE)
        .groupBy(*PULL_KEY)
        .agg(F.max(failure).alias("fault"))
    )
    latest_pulls = scans.groupBy("company_id").agg(
        _latest_complete_pull().alias("complete_at")
    )
    recent_failures = (
        skew_join(failed_pulls, latest_pulls, ["company_id"])
        .filter("complete_at IS NULL OR pulled_at > complete_at")
        .groupBy("company_id")
        .agg(
            F.count("*").alias("failed_since"),
            F.max("fault")["outcome"].alias("last_fault"),
        )
    )
    return latest_pulls.join(recent_failures, "company_id", "left").select(
        "company_id",
        "complete_at",
        age_in_days(to_utc_date("complete_at"), as_of).alias("days_old"),
        F.coalesce("failed_since", F.lit(0)).alias("failed_since"),
        "last_fault",
    )


def _latest_complete_pull() -> Column:
    return F.max(F.when(F.col("pull_complete"), F.col("pulled_at")))


def build_sync_run_report(
    pages: DataFrame, scans: DataFrame, titled_pages: DataFrame, outcomes: DataFrame
) -> DataFrame:
    """Return each company's outcome, with name, row and page counts for synced companies."""
    synced_scans = scans.join(get_synced_pulls(outcomes), PULL_KEY, "left_semi")
    debt_counts = (
        scan_receivables(pages, synced_scans).groupBy(*PULL_KEY, "Cliente_ID").count()
    )
    name = clean_name("nome").alias("Nome")
    rows_by_name = (
        with_record_count(
            debt_counts, scan_customers(pages, synced_scans), [name], PULL_KEY
        )
        .groupBy(*NAME_KEY)
        .agg(F.sum(F.col("count") * F.col("records")).alias("rows"))
    )
    is_delinquent = F.col("Nome").isNotNull() & F.col("rows").isNotNull()
    metrics = {
        "names_captured": F.count("page_id"),
        "snapshot_rows": F.sum("rows"),
        "compared": F.count("Nome"),
        "delinquent": F.count_if(is_delinquent),
        "created": F.count_if(is_delinquent & F.col("page_id").isNull()),
    }
    counts = (
        lookup_by_title(rows_by_name, titled_pages, "full")
        .groupBy("company_id")
        .agg(*(agg_expr.alias(metric) for metric, agg_expr in metrics.items()))
    )
    is_synced = F.col("outcome") == SYNCED
    return outcomes.join(counts, "company_id", "left").withColumns(
        {metric: F.when(is_synced, F.coalesce(metric, F.lit(0))) for metric in metrics}
    )


def with_name_totals(
    plan: DataFrame, customers: DataFrame, snapshot: DataFrame
) -> DataFrame:
    """Add per-name `customers` and snapshot `receivables` counts and `unpaid` totals to a plan."""
    name = clean_name("Nome").alias("Nome")
    customer_counts = customers.groupBy("company_id", name).agg(
        F.count("*").alias("customers")
    )
    debt_totals = snapshot.groupBy("company_id", name).agg(
        F.count("*").alias("receivables"), total("Nao_Pago").alias("unpaid")
    )
    joined_df = plan.join(customer_counts, NAME_KEY, "left").join(
        debt_totals, NAME_KEY, "left"
    )
    return joined_df.fillna(0, ["customers", "receivables"]).withColumn(
        "unpaid", total_or_zero("unpaid")
    )
