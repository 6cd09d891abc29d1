"""Audits of name-based customer matching: name collisions, spelling variants and stale pages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions import properties as props
from duewatch.functions.ids import tax_number
from duewatch.functions.money import total
from duewatch.functions.text import clean_name, fold_spelling
from duewatch.operators.components import EDGES_PER_TASK, with_component
from duewatch.operators.joins import skew_join
from duewatch.operators.reconcile import (
    CREATE,
    NAME_KEY,
    UPDATE,
    drop_blank_names,
    union_names,
)
from duewatch.operators.roster import stored_flag
from duewatch.operators.similarity import find_similar_pairs
from duewatch.workspace import materialize


def find_stale_roster_flags(debtors: DataFrame, titled_pages: DataFrame) -> DataFrame:
    """Return roster pages whose flag is incorrect or missing.

    A page is `shadowed` if an earlier page has the same name, in which case no sync updates it.
    """
    expected_flags = union_names(debtors, titled_pages).select(
        *NAME_KEY,
        props.format_flag(F.col("overdue")).alias("right_flag"),
        F.col("page_id").alias("first")
    )
    actual_flags = titled_pages.select(
        *NAME_KEY, "page_id", stored_flag().alias("stored_flag")
    )
    return (
        skew_join(actual_flags, expected_flags, NAME_KEY)
        .filter(~F.col("stored_flag").eqNullSafe(F.col("right_flag")))
        .withColumn("shadowed", F.col("page_id") != F.col("first"))
        .select(
            "company_id", "page_id", "Nome", "stored_flag", "right_flag", "shadowed"
        )
    )


def find_same_name_conflicts(debts: DataFrame, customers: DataFrame) -> DataFrame:
    """Return names shared by customers with and without overdue debt, which cause false flags."""
    named_customers = drop_blank_names(
        customers.filter(F.col("uuid").isNotNull())
    ).select(*NAME_KEY, "uuid")
    debt_counts = debts.groupBy("company_id", F.col("Cliente_ID").alias("uuid")).count()
    return (
        skew_join(
            named_customers.distinct(), debt_counts, ["company_id", "uuid"], "left"
        )
        .groupBy(*NAME_KEY)
        .agg(
            F.count("*").alias("customers"), F.count("count").alias("overdue_customers")
        )
        .withColumn("clear_customers", F.col("customers") - F.col("overdue_customers"))
        .filter((F.col("overdue_customers") > 0) & (F.col("clear_customers") > 0))
    )


def find_name_spelling_variants(plan: DataFrame) -> DataFrame:
    """Return names a plan would create that match a roster title but for case, accents or spacing."""
    normalized = plan.withColumn("folded", fold_spelling("Nome"))
    new_names = normalized.filter(F.col("action") == CREATE).select(*NAME_KEY, "folded")
    titles = normalized.filter(F.col("action") == UPDATE).select(
        "company_id", "folded", F.col("Nome").alias("roster_title"), "page_id"
    )
    return skew_join(new_names, titles, ["company_id", "folded"]).drop("folded")


def find_similar_roster_names(plan: DataFrame) -> DataFrame:
    """Pair each name a plan would create with every roster title at edit distance one or two."""
    new_names, titles = (
        plan.filter(F.col("action") == action).select(
            "company_id", F.col("Nome").alias("text")
        )
        for action in (CREATE, UPDATE)
    )
    pairs = find_similar_pairs(new_names, titles, ["company_id"])
    return pairs.withColumnsRenamed({"left_text": "Nome", "right_text": "roster_title"})


def resolve_customer_identities(
    customers: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Group customer ids into connected components linked by shared names or tax numbers.

    Names and tax numbers are graph nodes too, so a value shared by n customers needs only n edges.
    """
    records = customers.filter(F.col("uuid").isNotNull()).withColumn(
        "node", F.concat(F.lit("id:"), "uuid")
    )
    attribute_nodes = F.array(
        F.concat(F.lit("name:"), clean_name("nome")),
        F.concat(F.lit("tax:"), tax_number("documento")),
    )
    edges = records.select(
        "company_id", "node", F.explode(attribute_nodes).alias("other")
    )
    id_nodes = records.select("company_id", "uuid", "node").distinct()
    labelled = with_component(id_nodes, edges, "company_id", edges_per_task).drop(
        "node"
    )
    members = materialize(labelled, "members")
    group_key = ["company_id", "component"]
    groups = members.groupBy(*group_key).agg(
        F.min("uuid").alias("group_id"), F.count("*").alias("group_size")
    )
    return skew_join(members, groups, group_key).drop("component")


def find_multi_id_debtors(debts: DataFrame, identity_groups: DataFrame) -> DataFrame:
    """Return the groups from `resolve_customer_identities` whose debt is split across several ids.

    Per-id totals understate these debtors. `largest_part` is the largest balance of a single id.
    """
    customer_totals = debts.groupBy(
        "company_id", F.col("Cliente_ID").alias("uuid")
    ).agg(F.count("*").alias("receivables"), total("Nao_Pago").alias("unpaid"))
    return (
        customer_totals.join(identity_groups, ["company_id", "uuid"])
        .groupBy("company_id", "group_id")
        .agg(
            F.count("*").alias("owing_ids"),
            F.sum("receivables").alias("receivables"),
            total("unpaid").alias("unpaid"),
            F.max("unpaid").alias("largest_part"),
        )
        .filter(F.col("owing_ids") > 1)
    )
