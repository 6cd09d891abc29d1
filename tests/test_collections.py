"""Tests for debtor history, collection actions, dashboard publishing and margin reports."""

from datetime import date
from decimal import Decimal
from unittest import mock

import pytest

from duewatch.operators import dimensions
from duewatch.operators.margins import (
    compute_refund_margins,
    find_reinvestment_candidates,
)
from duewatch.plans import collections, reports
from tests.helpers import (
    ts_at,
    to_multiset,
    make_df,
    make_person,
    make_receivable,
    write_tables,
)


def ledger(data_dir, fields_by_debtor, **extra_tables):
    """Write input tables with one customer and one receivable per entry in `fields_by_debtor`."""
    receivables = [
        make_receivable(name, name, **fields)
        for name, fields in fields_by_debtor.items()
    ]
    people = [make_person(name, name) for name in fields_by_debtor]
    return write_tables(
        data_dir, receivables=receivables, people=people, **extra_tables
    )


def test_rerun_overwrites_snapshot_and_next_run_appends_to_history(spark, tmp_path):
    def read_history():
        return to_multiset(
            spark.read.parquet(f"{tmp_path}/debtor_history.parquet"),
            "snapshot_no",
            "nome",
        )

    history = [(1, 1, "Ana"), (1, 2, " Bia"), (1, 2, None)]
    existing_rows = [row[1:] for row in history]
    for current_debtors in ({"Caio": {}}, {}, {"Ana": {}}):
        data_dir = ledger(tmp_path / "in", current_debtors, debtor_history=history)
        classified_df = collections.verify_debtors(spark, data_dir, str(tmp_path))
        assert read_history() == to_multiset(
            [*existing_rows, *((3, name) for name in current_debtors)]
        )
    assert to_multiset(classified_df) == to_multiset(
        [(1, "Ana", 3, "recurring", 1), (1, "Bia", 3, "absent", 2)]
    )

    in_place_dir = ledger(tmp_path, {"Ana": {}})
    for _ in range(2):
        classified_df = collections.verify_debtors(
            spark, in_place_dir, in_place_dir, sheet_no=4
        )
        assert to_multiset(classified_df) == to_multiset(
            [(1, "Ana", 4, "continuing", 3)]
        )
        assert read_history() == to_multiset([*existing_rows, (3, "Ana"), (4, "Ana")])


def test_actions_depend_on_debt_age_amount_contact_and_recurrence(spark, tmp_path):
    def make_fields(due_date, unpaid="50"):
        return {"data_vencimento": due_date, "unpaid": unpaid}

    fields_by_debtor = {
        "Fresh": make_fields("2025-06-20"),
        "Again": make_fields("2025-05-01"),
        "Talking": make_fields("2025-05-01"),
        "Stuck": make_fields("2025-01-01"),
        "Large": make_fields("2023-01-01", "5000"),
        "Small": make_fields("2023-01-01"),
        "Credit": make_fields("2023-01-01", "-5"),
    }
    history = [
        (1, 1, "Again"),
        (1, 3, "Again"),
        (1, 4, "Talking"),
        (1, 1, "Paid"),
        (1, 4, "Paid"),
    ]
    notes = [
        (n, 1, name, "promised", ts_at(25 * 86_400))
        for n, name in enumerate(["Talking", "Again"])
    ]
    data_dir = ledger(
        tmp_path, fields_by_debtor, debtor_history=history, debtor_notes=notes
    )
    actions_df = collections.preventive_actions(spark, data_dir)
    assert to_multiset(actions_df, "Nome", "action", "credit_terms") == to_multiset(
        [
            ("Fresh", "send_reminder", "unchanged"),
            ("Again", "call", "require_prepayment"),
            ("Talking", "await_reply", "unchanged"),
            ("Stuck", "offer_payment_plan", "suspend_credit"),
            ("Large", "escalate", "suspend_credit"),
            ("Small", "consider_write_off", "suspend_credit"),
            ("Credit", "review_ledger", "unchanged"),
            ("Paid", "confirm_settlement", "shorten_terms"),
        ]
    )


def test_each_published_fact_joins_exactly_one_dimension_row(spark, odd_dir, tmp_path):
    totals_df = reports.dashboard_dataset(spark, odd_dir, str(tmp_path))
    fact_df = spark.read.parquet(f"{tmp_path}/fact_overdue")
    dim_df = spark.read.parquet(f"{tmp_path}/dim_customer")
    receivable_count = sum(row.receivables for row in totals_df.collect())
    assert (
        fact_df.join(dim_df, dimensions.MEMBER_KEY).count()
        == fact_df.count()
        == receivable_count
        > 0
    )


def test_orphan_fact_aborts_publish(spark, odd_dir, tmp_path):
    with mock.patch.object(
        dimensions, "with_unknown_members", lambda dim_df, fact_df: dim_df
    ):
        with pytest.raises(ValueError, match="exactly one customer member"):
            reports.dashboard_dataset(spark, odd_dir, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_profit_is_net_of_refunds_and_costs(spark):
    rows = [
        (1, "05/01/2025", "Venda", "R$ 1.100,00", "100", "700"),
        (1, "2025-01-06", "Venda", "5000", None, "-"),
        (1, "2025-03-06", "Venda", "70", "20", None),
        (1, "2025-02-05", " Venda", "200", "", "250"),
        (1, "2025-02-06", "Venda", "a combinar", None, "10"),
    ]
    margins_df = compute_refund_margins(make_df(spark, "refund_workbook", rows))
    columns = (
        "month",
        "doubtful_lines",
        "net",
        "margin",
        "meets_target",
        "profit_to_date",
    )
    assert to_multiset(margins_df, *columns) == to_multiset(
        [
            (date(2025, 1, 1), 1, 6000, 0.3, True, 300),
            (date(2025, 2, 1), 1, 200, -0.3, False, Decimal(240)),
            (date(2025, 3, 1), 0, 50, None, None, 240),
        ]
    )


def test_lines_at_or_above_company_margin_are_ranked_by_profit(spark):
    rows = [
        *[(1, None, "b", "30", None, "20"), (1, None, " a", "40", "10", "20")],
        *[(1, None, "", "30", None, "0"), (1, None, "c", "30", None, "35")],
        *[(1, None, "d", None, None, "5"), (1, None, "e", "99", None, None)],
        *[(2, None, "a", "10", None, "20"), (3, None, "a", "10", None, "?")],
    ]
    ranked_df = find_reinvestment_candidates(make_df(spark, "refund_workbook", rows))
    assert to_multiset(ranked_df) == to_multiset(
        [
            (1, "a", 30, 10, 1 / 3, 1 / 3, True, 1),
            (1, "b", 30, 10, 1 / 3, 1 / 3, True, 2),
            (1, None, 30, 30, 1.0, 1 / 3, True, None),
            (1, "c", 30, -5, -1 / 6, 1 / 3, False, None),
            (1, "d", 0, -5, None, 1 / 3, None, None),
            (2, "a", 10, -10, -1.0, -1.0, True, None),
        ]
    )
