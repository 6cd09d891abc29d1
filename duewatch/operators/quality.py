"""Data quality checks for ledger records that cause debt to be dropped, missed or overstated."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.dates import DateFormats, parse_day, parse_instant
from duewatch.functions.ids import is_uuid, normalize_id_for_matching, normalize_uuid
from duewatch.functions.money import total_or_zero, parse_amount, total
from duewatch.functions.text import clean_name
from duewatch.operators.debt import with_record_count
from duewatch.operators.joins import skew_join
from duewatch.operators.snapshot import flatten_customer, is_due, get_overdue_debts
from duewatch.rules import CUSTOMER_PROFILE, OverdueRule

_FIELD_PARSERS = {
    "total": parse_amount,
    "valor_total": parse_amount,
    "pago": parse_amount,
    "nao_pago": parse_amount,
    "data_vencimento": parse_day,
    "data_criacao": parse_instant,
    "data_alteracao": parse_instant,
}


def find_unparseable_values(receivables: DataFrame) -> DataFrame:
    """Return the non-null raw amounts and dates that parse to null."""
    parse_checks = [
        F.struct(
            F.lit(name).alias("field"),
            F.when(parser(F.col(name)).isNull(), F.col(name)).alias("raw_value"),
        )
        for name, parser in _FIELD_PARSERS.items()
        if name in receivables.columns
    ]
    return (
        receivables.select(
            "company_id", F.col("id").alias("ID"), F.inline(F.array(*parse_checks))
        )
        .filter(F.col("raw_value").isNotNull())
        .groupBy("company_id", "ID", "field", "raw_value")
        .agg(F.count("*").alias("occurrences"))
    )


def normalize_ids(rosters: DataFrame, receivables: DataFrame) -> DataFrame:
    """Return each distinct roster and customer ID, normalized to a hyphenated UUID if possible."""

    def select_ids(df: DataFrame, source: str, id_col: str) -> DataFrame:
        raw_id = F.coalesce(id_col, F.lit("")).alias("raw_id")
        return df.select("company_id", F.lit(source).alias("source"), raw_id)

    return (
        select_ids(rosters, "roster", "roster_id")
        .unionByName(
            select_ids(flatten_customer(receivables), "customer", "cliente_id")
        )
        .groupBy("company_id", "source", "raw_id")
        .agg(F.count("*").alias("occurrences"))
        .withColumn("normalized_id", normalize_uuid(F.col("raw_id")))
        .withColumn("is_uuid", is_uuid(F.col("normalized_id")))
        .select(
            "company_id", "source", "raw_id", "normalized_id", "is_uuid", "occurrences"
        )
    )


def find_unmatched_receivables(debts: DataFrame, people: DataFrame) -> DataFrame:
    """Return overdue debt that matches no named customer, and so sets no flag, with the reason."""
    debt_totals = debts.groupBy("company_id", "Cliente_ID").agg(
        F.count("*").alias("receivables"), total("Nao_Pago").alias("unpaid")
    )
    is_customer = F.col("tipo_perfil").eqNullSafe(CUSTOMER_PROFILE)
    people_lookup = people.groupBy("company_id", F.col("uuid").alias("Cliente_ID")).agg(
        F.bool_or(is_customer).alias("is_customer"),
        F.bool_or(is_customer & clean_name("nome").isNotNull()).alias("is_named"),
    )
    normalized_ids = people.select(
        "company_id",
        normalize_id_for_matching(F.col("uuid")).alias("loose_id"),
        F.lit(True).alias("is_respelled"),
    ).distinct()
    reason = (
        F.when(F.col("Cliente_ID").isNull(), "no_id")
        .when(F.col("is_customer"), "no_name")
        .when(~F.col("is_customer"), "not_a_customer")
        .when(F.col("is_respelled"), "id_spelling")
        .otherwise("unknown_id")
    )
    return (
        debt_totals.join(people_lookup, ["company_id", "Cliente_ID"], "left")
        .filter(~F.col("is_named").eqNullSafe(True))
        .withColumn("loose_id", normalize_id_for_matching(F.col("Cliente_ID")))
        .join(normalized_ids, ["company_id", "loose_id"], "left")
        .select(
            "company_id", "Cliente_ID", reason.alias("reason"), "receivables", "unpaid"
        )
    )


def find_double_counted_debt(debts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return receivables duplicated in the snapshot, with the cause and excess unpaid amount."""
    grouped_debts = with_record_count(debts, customers).groupBy("company_id", "ID")
    cause = (
        F.when(F.col("source_rows") == F.col("snapshot_rows"), "receivable")
        .when(F.col("source_rows") == 1, "customer")
        .otherwise("both")
    )
    return (
        grouped_debts.agg(
            F.count("*").alias("source_rows"),
            F.sum("records").alias("snapshot_rows"),
            total(F.col("Nao_Pago") * F.col("records")).alias("unpaid_summed"),
            F.max("Nao_Pago").alias("unpaid_once"),
        )
        .filter(F.col("snapshot_rows") > 1)
        .select(
            "company_id",
            "ID",
            "source_rows",
            "snapshot_rows",
            cause.alias("cause"),
            "unpaid_summed",
            total_or_zero(F.col("unpaid_summed") - F.col("unpaid_once")).alias(
                "excess"
            ),
        )
    )


def find_misdated_overdue_debt(
    receivables: DataFrame, rule: OverdueRule, date_formats: DateFormats
) -> DataFrame:
    """Return overdue receivables with no ISO due date, and whether `date_formats` recovers them.

    `known_debtor` indicates whether another debt already puts the customer in the snapshot.
    """
    raw_due = F.col("data_vencimento")
    due_date = F.col("Data_Vencimento")
    unparsed = receivables.filter(
        (F.col("status") == rule.status) & parse_day(raw_due).isNull()
    )
    reparsed = flatten_customer(unparsed).select(
        "company_id",
        F.col("id").alias("ID"),
        F.col("cliente_id").alias("Cliente_ID"),
        raw_due.alias("raw_due"),
        parse_day(raw_due, date_formats).alias("Data_Vencimento"),
        parse_amount(F.col("nao_pago")).alias("Nao_Pago"),
    )
    join_keys = ["company_id", "Cliente_ID"]
    debtors = get_overdue_debts(receivables, rule).select(
        *join_keys, F.lit(True).alias("known")
    )
    outcome = F.when(due_date.isNull(), "unreadable").when(is_due(rule), "recovered")
    return skew_join(reparsed, debtors.distinct(), join_keys, "left").select(
        *reparsed.columns,
        outcome.otherwise("outside_window").alias("outcome"),
        F.col("known").isNotNull().alias("known_debtor"),
    )
