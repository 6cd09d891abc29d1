"""Tests for risk scores, segments and approximate aggregates: holdout accuracy, leakage and edge cases."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from duewatch.models.late_payment import late_payment_risk
from duewatch.models.next_sheet import next_sheet_risk
from duewatch.operators import estimates
from duewatch.plans import collections_sql, forecasts, ledger_sql, reports
from duewatch.plans.inputs import DEFAULT_RULE
from duewatch.sources.tables import read_table
from tests.helpers import (
    assert_matches_sql,
    to_multiset,
    make_df,
    make_receivable,
    run_sql,
)

SCORED_RECEIVABLES = f"""
SELECT company_id, ID, Status IS NOT DISTINCT FROM 'ATRASADO' AS overdue
FROM ({ledger_sql.LATEST_RECEIVABLES}) WHERE Data_Vencimento BETWEEN '2025-01-01' AND '2025-06-30'
"""
KNOWN_DEBTORS = f"""
SELECT company_id, Nome, bool_or(age = 1) AS listed_before, bool_or(age = 0) AS listed
FROM (SELECT *, (SELECT max(snapshot_no) FROM debtor_history) - snapshot_no AS age
      FROM ({collections_sql.LIFECYCLE}) WHERE state <> 'absent')
GROUP BY ALL HAVING max(age) > 0
"""
DEBTOR_MEASURES = f"""
SELECT company_id, Cliente_ID, count(*) AS receivables, coalesce(sum(Nao_Pago), 0) AS unpaid,
       DATE '2025-06-30' - min(Data_Vencimento) AS days_overdue
FROM ({ledger_sql.OVERDUE_DEBTS}) WHERE Cliente_ID IS NOT NULL GROUP BY ALL
"""
parametrize_datasets = pytest.mark.parametrize(
    "tables", ["odd_dir", "sample_dir", "large_sample_dir"]
)


def to_pandas(df):
    return pd.DataFrame(df.collect(), columns=df.columns)


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@parametrize_datasets
def test_late_payment_risk_meets_holdout_auc_threshold(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = forecasts.late_payment_risk(spark, data_dir)
    assert_matches_sql(result_df.drop("risk"), data_dir, SCORED_RECEIVABLES)
    scored = to_pandas(result_df)
    assert scored.risk.between(0, 1).all()
    if len(scored) >= 1000:
        assert roc_auc(scored.risk, scored.overdue) >= 0.65


def test_late_payment_risk_has_no_target_leakage(spark):
    def compute_risks(**outcome_fields):
        train_rows = [
            make_receivable(
                f"p{n}", f"c{n % 4}", data_vencimento="2024-05-01", status=status
            )
            for n, status in enumerate(["ATRASADO", "RECEBIDO", "RECEBIDO", None] * 20)
        ]
        holdout_rows = [
            make_receivable(f"r{n}", f"c{n}", **outcome_fields) for n in range(5)
        ]
        receivables_df = make_df(spark, "receivables", train_rows + holdout_rows).drop(
            "categoria"
        )
        scored_df = late_payment_risk(receivables_df, DEFAULT_RULE, date(2025, 1, 1))
        return dict(scored_df.select("ID", "risk").collect())

    unpaid_risks = compute_risks()
    assert unpaid_risks["r0"] > unpaid_risks["r4"] > unpaid_risks["r1"]
    assert (
        compute_risks(
            status="RECEBIDO", unpaid="0", pago="10", data_alteracao="2025-02-01"
        )
        == unpaid_risks
    )


@parametrize_datasets
def test_next_sheet_risk_beats_persistence_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    result_df = forecasts.next_sheet_risk(spark, data_dir)
    assert_matches_sql(result_df.drop("risk"), data_dir, KNOWN_DEBTORS)
    scored = to_pandas(result_df)
    assert scored.risk.between(0, 1).all()
    if len(scored) >= 1000:
        assert roc_auc(scored.risk, scored.listed) >= 0.92
        baseline_error = (scored.listed_before != scored.listed).mean()
        assert ((scored.risk - scored.listed) ** 2).mean() < baseline_error


def test_next_sheet_risk_has_no_target_leakage(spark, odd_dir):
    history_df = read_table(spark, odd_dir, "debtor_history")
    backtest_df = next_sheet_risk(history_df, 7)
    forecast_df = next_sheet_risk(history_df.where("snapshot_no < 7"), 7)
    assert to_multiset(backtest_df, "company_id", "Nome", "risk") == to_multiset(
        forecast_df, "company_id", "Nome", "risk"
    )


@parametrize_datasets
def test_segments_have_low_variance_and_are_ordered_by_unpaid_amount(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    result_df = forecasts.debtor_segments(spark, data_dir)
    assert_matches_sql(result_df.drop("segment"), data_dir, DEBTOR_MEASURES)
    debtors = to_pandas(result_df)
    raw_features = debtors[["unpaid", "receivables", "days_overdue"]].astype(float)
    log_features = np.log1p(raw_features.clip(lower=0))
    features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    by_segment = features.groupby(debtors.segment)
    assert by_segment.mean().unpaid.is_monotonic_increasing
    if len(debtors) >= 100:
        assert set(debtors.segment) == {1, 2, 3, 4}
        assert (
            (features - by_segment.transform("mean")) ** 2
        ).sum().sum() <= 0.45 * features.size


def test_approx_distinct_debtors_is_exact_at_low_cardinality(spark, odd_dir):
    exact_sql = f"""
    WITH debts AS (
        SELECT date_trunc('month', Data_Vencimento)::DATE AS due_month,
               (company_id, Cliente_ID) AS debtor
        FROM ({ledger_sql.OVERDUE_DEBTS}) WHERE Cliente_ID IS NOT NULL
    )
    SELECT due_month, count(*) AS receivables, count(DISTINCT debtor) AS debtors,
           (SELECT count(DISTINCT debtor) FROM debts WHERE due_month <= d.due_month)
               AS debtors_to_date
    FROM debts d GROUP BY due_month
    """
    assert_matches_sql(
        reports.approx_distinct_debtors(spark, odd_dir), odd_dir, exact_sql
    )


def test_approx_distinct_debtors_is_within_tolerance_and_ignores_duplicates(spark):
    month = F.add_months(F.lit(date(2025, 1, 1)), (F.col("id") / 100_000).cast("int"))
    debts_df = spark.range(300_000).withColumns(
        {
            "company_id": F.lit(1),
            "Cliente_ID": F.col("id") % 150_000,
            "Data_Vencimento": month,
        }
    )
    counts, counts_with_duplicates = (
        sorted(estimates.approx_distinct_debtors(df).drop("receivables").collect())
        for df in (debts_df, debts_df.union(debts_df).repartition(5))
    )
    assert counts == counts_with_duplicates
    assert [row.debtors for row in counts] == pytest.approx([100_000] * 3, rel=0.05)
    cumulative_counts = [row.debtors_to_date for row in counts]
    assert cumulative_counts == pytest.approx([100_000, 150_000, 150_000], rel=0.05)


def assert_approx_percentile(estimate, values, percentile):
    ranks = [
        rank for rank, value in enumerate(sorted(values), start=1) if value == estimate
    ]
    rank_error = min(abs(rank - len(values) * percentile / 100) for rank in ranks)
    assert rank_error <= len(values) / 100 + 1


@pytest.mark.parametrize("tables", ["odd_dir", "sample_dir"])
def test_approx_percentiles_are_input_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    select_list = "company_id, Nao_Pago, DATE '2025-06-30' - Data_Vencimento"
    by_company = defaultdict(list)
    _, debts = run_sql(
        data_dir, f"SELECT {select_list} FROM ({ledger_sql.OVERDUE_DEBTS})"
    )
    for company_id, unpaid, age in debts:
        if unpaid is not None:
            by_company[company_id].append((unpaid, age))
    rows = reports.approx_overdue_percentiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(by_company)
    for row in rows:
        amounts, ages = zip(*by_company[row.company_id])
        assert row.receivables == len(amounts)
        assert_approx_percentile(row.unpaid, amounts, row.percentile)
        assert_approx_percentile(row.days_overdue, ages, row.percentile)


def test_approx_percentiles_when_row_count_exceeds_sketch_size(spark):
    base_amount, row_count = Decimal(10**15), 200_000
    debts_df = spark.range(row_count).select(
        F.lit(1).alias("company_id"),
        (F.col("id") * Decimal("0.03") + base_amount)
        .cast("decimal(18,2)")
        .alias("Nao_Pago"),
        F.lit(date(2025, 1, 1)).alias("Data_Vencimento"),
    )
    amounts = [base_amount + n * Decimal("0.03") for n in range(row_count)]
    for row in estimates.approx_overdue_percentiles(
        debts_df, DEFAULT_RULE.as_of
    ).collect():
        assert_approx_percentile(row.unpaid, amounts, row.percentile)
