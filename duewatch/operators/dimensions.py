"""Star schema for the dashboard: the overdue fact table and the customer dimension."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions.money import total_or_zero, total
from duewatch.functions.text import clean_name
from duewatch.operators.joins import skew_join

MEMBER_KEY = ["company_id", "customer_key"]
UNKNOWN_MEMBER = "unknown"


def customer_members(customers: DataFrame) -> DataFrame:
    """Deduplicate customer records into one dimension member per customer id."""
    return (
        customers.filter(F.col("uuid").isNotNull())
        .groupBy("company_id", F.col("uuid").alias("customer_key"))
        .agg(
            F.min(clean_name("nome")).alias("Nome"),
            F.bool_or(F.col("ativo").eqNullSafe(True)).alias("active"),
        )
    )


def assign_members(debts: DataFrame, members: DataFrame) -> DataFrame:
    """Look up each debt's customer dimension key, defaulting to the unknown member."""
    key_lookup = members.select(*MEMBER_KEY, F.col("customer_key").alias("Cliente_ID"))
    facts = skew_join(debts, key_lookup, ["company_id", "Cliente_ID"], "left")
    return facts.fillna({"customer_key": UNKNOWN_MEMBER})


def with_unknown_members(members: DataFrame, facts: DataFrame) -> DataFrame:
    """Add the unknown member for each company whose facts reference it."""
    is_unknown = F.col("customer_key") == UNKNOWN_MEMBER
    referenced_keys = facts.filter(is_unknown).select(*MEMBER_KEY).distinct()
    missing_members = referenced_keys.join(
        members.filter(is_unknown), MEMBER_KEY, "left_anti"
    )
    return members.unionByName(missing_members, allowMissingColumns=True)


def find_integrity_violations(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Return the foreign keys in `facts` that do not match exactly one dimension member."""
    member_counts = members.groupBy(*MEMBER_KEY).agg(F.count("*").alias("members"))
    referenced_keys = (
        facts.select(*MEMBER_KEY).distinct().join(member_counts, MEMBER_KEY, "left")
    )
    return referenced_keys.fillna({"members": 0}).filter(F.col("members") != 1)


def member_totals(facts: DataFrame, members: DataFrame) -> DataFrame:
    """Return every member with its fact count, unpaid total and oldest due date."""
    fact_totals = facts.groupBy(*MEMBER_KEY).agg(
        F.count("*").alias("receivables"),
        total("Nao_Pago").alias("unpaid"),
        F.min("Data_Vencimento").alias("oldest_due"),
    )
    totals = members.join(fact_totals, MEMBER_KEY, "left").fillna({"receivables": 0})
    return totals.withColumn("unpaid", total_or_zero("unpaid"))
