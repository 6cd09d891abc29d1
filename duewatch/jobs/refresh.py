"""Refresh snapshots for a batch of trigger firings."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.dates import period_index, to_utc_date
from duewatch.functions.money import total_or_zero, total
from duewatch.operators.joins import skew_join
from duewatch.operators.ordering import with_previous
from duewatch.operators.pulls import (
    COMPLETE,
    PULL_KEY,
    filter_pages_by_pulls,
    build_snapshot_from_pages,
    validate_pulls,
)
from duewatch.operators.snapshot import COMPANY_KEY, overdue_snapshot
from duewatch.rules import FIRST_DUE_DATE, OverdueRule
from duewatch.workspace import materialize

# Maximum number of company ids to push down as an IN filter, so the scan skips other companies.
_MAX_PUSHDOWN_COMPANIES = 200


@dataclass(frozen=True)
class RefreshResult:
    """The result of a snapshot refresh.

    `runs` holds the firings with `snapshot_rows` and `unpaid` on success, or `error` on failure.
    `snapshot_of` takes at most one successful run per company and returns its snapshot rows.
    """

    runs: DataFrame
    snapshot_of: Callable[[DataFrame], DataFrame]


def refresh_from_ledger(
    firings_df: DataFrame,
    receivables_df: DataFrame,
    people_df: DataFrame,
    first_due: date = FIRST_DUE_DATE,
) -> RefreshResult:
    """Compute each firing's snapshot as of its UTC date.

    A company's snapshots differ only in their due date cutoff, so its rows are built once and the
    totals for all its runs come from a cumulative sum over daily aggregates.
    """
    dated_firings_df = firings_df.withColumn("as_of", to_utc_date("fired_at"))
    companies_df = firings_df.select("company_id").distinct()
    company_ids = [
        row.company_id for row in companies_df.take(_MAX_PUSHDOWN_COMPANIES + 1)
    ]
    if len(company_ids) <= _MAX_PUSHDOWN_COMPANIES:
        filtered_dfs = (
            df.filter(F.col("company_id").isin(company_ids))
            for df in (receivables_df, people_df)
        )
    else:
        filtered_dfs = (
            skew_join(df, companies_df, COMPANY_KEY, "left_semi")
            for df in (receivables_df, people_df)
        )
    snapshot_df = materialize(
        overdue_snapshot(*filtered_dfs, OverdueRule(date.max, first_due)), "snapshot"
    )
    cumulative_window = Window.partitionBy("company_id").orderBy("as_of")
    totals_df = (
        snapshot_df.select(
            "company_id", F.col("Data_Vencimento").alias("as_of"), "ID", "Nao_Pago"
        )
        .unionByName(
            dated_firings_df.select("company_id", "as_of"), allowMissingColumns=True
        )
        .groupBy("company_id", "as_of")
        .agg(F.count("ID").alias("snapshot_rows"), total("Nao_Pago").alias("unpaid"))
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("snapshot_rows", "unpaid")
            }
        )
    )

    def get_snapshot(runs_df: DataFrame) -> DataFrame:
        cutoffs_df = runs_df.select("company_id", F.col("as_of").alias("_as_of"))
        return (
            skew_join(snapshot_df, cutoffs_df, COMPANY_KEY)
            .filter("Data_Vencimento <= _as_of")
            .drop("_as_of")
        )

    return RefreshResult(
        skew_join(dated_firings_df, totals_df, ["company_id", "as_of"]), get_snapshot
    )


def refresh_from_pulls(firings_df: DataFrame, pages_df: DataFrame) -> RefreshResult:
    """Compute each firing's snapshot from its company's latest pull at or before the firing time.

    A run fails if that pull is missing or incomplete. Only referenced pulls are parsed, once each.
    """
    matched_df = materialize(_with_latest_pull(firings_df, pages_df), "firings")
    pull_keys_df = matched_df.select(*PULL_KEY).distinct()
    candidate_pages_df = filter_pages_by_pulls(pages_df, pull_keys_df)
    matched_pages_df = materialize(
        skew_join(candidate_pages_df, pull_keys_df, PULL_KEY, "left_semi"), "pages"
    )
    validation_df = materialize(validate_pulls(matched_pages_df), "scans")
    snapshot_df = materialize(
        build_snapshot_from_pages(
            matched_pages_df, validation_df.filter("pull_complete")
        ),
        "snapshot",
    )
    error_message = F.format_string(
        "%s: %s on page %d", "endpoint", "outcome", "stop_page"
    )
    errors_df = validation_df.filter(F.col("outcome") != COMPLETE).select(
        *PULL_KEY, error_message.alias("fault")
    )
    pull_results_df = (
        snapshot_df.select(*PULL_KEY, "Nao_Pago")
        .unionByName(errors_df, allowMissingColumns=True)
        .groupBy(*PULL_KEY)
        .agg(
            F.min("fault").alias("error"),
            F.count("*").alias("snapshot_rows"),
            total("Nao_Pago").alias("unpaid"),
        )
    )
    error = F.when(F.col("pulled_at").isNull(), "no pull has landed").otherwise(
        F.col("error")
    )
    runs_df = skew_join(matched_df, pull_results_df, PULL_KEY, "left").withColumns(
        {
            "error": error,
            "snapshot_rows": F.when(
                error.isNull(), F.coalesce("snapshot_rows", F.lit(0))
            ),
            "unpaid": F.when(error.isNull(), total_or_zero("unpaid")),
        }
    )
    return RefreshResult(
        runs_df,
        lambda selected_runs_df: skew_join(
            snapshot_df, selected_runs_df, PULL_KEY, "left_semi"
        ),
    )


def _with_latest_pull(firings_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """As-of join firings to pulls by ordering their union by time; pulls sort first on ties."""
    pulls_df = pages_df.select(
        "company_id", F.col("pulled_at").alias("pull")
    ).distinct()
    event_time = F.coalesce("fired_at", "pull")
    is_firing = F.col("fired_at").isNotNull()
    events_df = with_previous(
        firings_df.unionByName(pulls_df, allowMissingColumns=True),
        COMPANY_KEY,
        [event_time, is_firing],
        period_index(event_time, timedelta(days=1)),
        {"pulled_at": F.col("pull")},
    )
    return events_df.filter(is_firing).drop("pull")
