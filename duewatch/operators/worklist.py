"""Build the collection worklist: current debtors, applicable notes and recommended actions."""

from dataclasses import dataclass
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.dates import age_in_days, to_utc_date
from duewatch.functions.money import total_or_zero
from duewatch.functions.text import clean_name
from duewatch.operators.reconcile import NAME_KEY, drop_blank_names
from duewatch.operators.sheets import (
    ABSENT,
    CONTINUING,
    compute_delinquency_lifecycle,
    compute_delinquency_spells,
    get_last_sheet_no,
)


@dataclass(frozen=True)
class CollectionPolicy:
    """Thresholds that `recommend_preventive_actions` uses to choose actions and credit terms."""

    reminder_days: int = 30
    negotiation_days: int = 90
    escalation_days: int = 360
    escalation_amount: Decimal = Decimal(1000)
    recent_contact_days: int = 14
    chronic_spells: int = 3


def with_latest_note(debtors: DataFrame, notes: DataFrame) -> DataFrame:
    """Add `note_id`, `note` and `written_at` from each debtor's latest note, if it still applies.

    A note applies to a single delinquency spell, so only continuing debtors keep theirs. For the
    others, `cleared` indicates whether a note was dropped.
    """
    latest_notes = (
        drop_blank_names(notes)
        .groupBy(*NAME_KEY)
        .agg(F.max(F.struct("written_at", "note_id", "note")).alias("latest"))
    )
    is_continuing = F.col("state") == CONTINUING
    return (
        debtors.join(latest_notes, NAME_KEY, "left")
        .withColumn("cleared", F.col("latest").isNotNull() & ~is_continuing)
        .withColumn("latest", F.when(is_continuing, F.col("latest")))
        .select(*debtors.columns, "latest.*", "cleared")
    )


def carry_over_notes(history: DataFrame, notes: DataFrame) -> DataFrame:
    """Return the latest sheet's listed and newly absent debtors, with any notes that carry over."""
    current = compute_delinquency_lifecycle(history).filter(
        F.col("snapshot_no") == get_last_sheet_no(history)
    )
    return with_latest_note(current, notes).select(
        *NAME_KEY, "state", "note_id", "note", "cleared"
    )


def build_collection_worklist(
    classified_df: DataFrame, notes: DataFrame, as_of: date
) -> DataFrame:
    """List the debtors to collect from, given `classify_debtors` applied to `debt_by_name`."""
    return with_latest_note(
        classified_df.filter(F.col("state") != ABSENT), notes
    ).select(
        *NAME_KEY,
        "state",
        "receivables",
        "unpaid",
        age_in_days("oldest_due", as_of).alias("days_overdue"),
        "note",
    )


def recommend_preventive_actions(
    classified_df: DataFrame,
    history: DataFrame,
    notes: DataFrame,
    as_of: date,
    policy: CollectionPolicy = CollectionPolicy(),
) -> DataFrame:
    """Recommend a collection action and credit terms for each current or newly cleared debtor.

    `action` escalates with the age of the debt, unless the debtor was contacted recently.
    `credit_terms` is the preventive measure: it tightens terms on new sales to repeat debtors.
    """
    prior_spell_counts = compute_delinquency_spells(history).groupBy(*NAME_KEY).count()
    new_spell_flag = (~F.col("state").isin(CONTINUING, ABSENT)).cast("int")
    contact_date = F.when(clean_name("note").isNotNull(), to_utc_date("written_at"))
    debtors = (
        with_latest_note(classified_df, notes)
        .join(prior_spell_counts, NAME_KEY, "left")
        .select(
            *NAME_KEY,
            "state",
            total_or_zero("unpaid").alias("unpaid"),
            age_in_days("oldest_due", as_of).alias("days_overdue"),
            (F.coalesce("count", F.lit(0)) + new_spell_flag).alias("spells"),
            age_in_days(contact_date, as_of).alias("days_since_contact"),
        )
    )
    days_overdue = F.col("days_overdue")
    unpaid = F.col("unpaid")
    action = (
        F.when(F.col("state") == ABSENT, "confirm_settlement")
        .when(unpaid <= 0, "review_ledger")
        .when(F.col("days_since_contact") <= policy.recent_contact_days, "await_reply")
        .when(days_overdue <= policy.reminder_days, "send_reminder")
        .when(days_overdue <= policy.negotiation_days, "call")
        .when(days_overdue <= policy.escalation_days, "offer_payment_plan")
        .when(unpaid >= policy.escalation_amount, "escalate")
        .otherwise("consider_write_off")
    )
    credit_terms = (
        F.when(
            (days_overdue > policy.negotiation_days) & (unpaid > 0), "suspend_credit"
        )
        .when(F.col("spells") >= policy.chronic_spells, "require_prepayment")
        .when(F.col("spells") > 1, "shorten_terms")
        .otherwise("unchanged")
    )
    return debtors.withColumns({"action": action, "credit_terms": credit_terms})
