"""Reconcile a roster's delinquency flags with the overdue snapshot.

The roster identifies customers only by name, so the trimmed name is the join key throughout.
Customers with the same name are merged. Matching is sensitive to case, accents and Unicode
normalization form.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duewatch.functions import properties as props
from duewatch.functions.ids import normalize_uuid
from duewatch.functions.text import strip
from duewatch.operators.joins import skew_join
from duewatch.operators.roster import (
    SCAN_ORDER,
    ensure_flag_property,
    get_first_page_per_title,
    stored_flag,
)
from duewatch.operators.snapshot import COMPANY_KEY

NAME_KEY = ["company_id", "Nome"]
UPDATE = "update"
CREATE = "create"
SKIP = "skip"
ADD_PROPERTY = "add_property"

# New pages use a name-based placeholder ID until the roster assigns one, so reruns can match them.
NEW_PAGE_PREFIX = "new:"


def get_distinct_names(df: DataFrame, keys: Sequence[str] = COMPANY_KEY) -> DataFrame:
    """Return distinct trimmed `Nome` values, dropping nulls and keeping blanks as empty strings."""
    named_rows = df.filter(F.col("Nome").isNotNull())
    return named_rows.select(
        *keys, strip(F.col("Nome").cast("string")).alias("Nome")
    ).distinct()


def drop_blank_names(df: DataFrame) -> DataFrame:
    """Trim `Nome` and drop the rows where it is null or empty."""
    return df.withColumn("Nome", strip("Nome")).filter(F.col("Nome") != "")


def get_debtor_names(
    debts: DataFrame, customers: DataFrame, keys: Sequence[str] = COMPANY_KEY
) -> DataFrame:
    """Return the snapshot's distinct names (see `get_distinct_names`) without building it."""
    debtor_ids = debts.select(*keys, F.col("Cliente_ID").alias("uuid")).distinct()
    return get_distinct_names(
        skew_join(customers, debtor_ids, [*keys, "uuid"], "left_semi"), keys
    )


def lookup_by_title(
    names: DataFrame, roster_pages: DataFrame, how: str = "left"
) -> DataFrame:
    """Add the `page_id` of the first page whose title matches the name, or null if none does."""
    return names.join(
        get_first_page_per_title(roster_pages).select(*NAME_KEY, "page_id"),
        NAME_KEY,
        how,
    )


def union_names(debtors: DataFrame, roster_pages: DataFrame) -> DataFrame:
    """Return one row per debtor name or roster title, with `page_id` and `overdue`.

    `debtors` may include an `overdue` column for names that need a page but are no longer overdue.
    """
    if "overdue" not in debtors.columns:
        debtors = debtors.withColumn("overdue", F.lit(True))
    return lookup_by_title(debtors.select(*NAME_KEY, "overdue"), roster_pages, "full")


def flag_delinquents(debtors: DataFrame, roster_pages: DataFrame) -> DataFrame:
    """Compute the delinquency flag for every name in the snapshot or the roster."""
    return union_names(drop_blank_names(debtors), roster_pages).select(
        *NAME_KEY,
        props.format_flag(F.col("overdue")).alias("Inadimplente"),
        F.col("page_id").isNotNull().alias("on_roster"),
    )


def plan_upsert(
    debtors: DataFrame, roster_pages: DataFrame, usable_rosters: DataFrame
) -> DataFrame:
    """Plan one action per name for the usable rosters: update, create, or skip if it is blank."""
    action = (
        F.when(F.col("Nome") == "", SKIP)
        .when(F.col("page_id").isNull(), CREATE)
        .otherwise(UPDATE)
    )
    plan = union_names(debtors, roster_pages).select(
        *NAME_KEY,
        props.format_flag(F.col("overdue")).alias("Inadimplente"),
        action.alias("action"),
        "page_id",
    )
    return skew_join(
        plan, usable_rosters.select("company_id"), COMPANY_KEY, "left_semi"
    )


def build_payloads(
    plan: DataFrame, usable_rosters: DataFrame, *extra_cols: str
) -> DataFrame:
    """Build the JSON `body` of each planned update and create, with the roster's `extra_cols`."""
    payload_cols = F.col("title_property"), F.col("Nome"), F.col("Inadimplente")
    body = F.when(
        F.col("action") == UPDATE, props.build_update_request(*payload_cols)
    ).otherwise(
        props.build_create_request(normalize_uuid(F.col("roster_id")), *payload_cols)
    )
    targets = usable_rosters.select(
        "company_id", "roster_id", "title_property", *extra_cols
    )
    requests = skew_join(plan.filter(F.col("action") != SKIP), targets, COMPANY_KEY)
    return requests.select(
        *NAME_KEY, "action", "page_id", body.alias("body"), *extra_cols
    )


def build_requests(
    plan: DataFrame, usable_rosters: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return `build_payloads` output plus a request to add the flag property where it is missing.

    Requests must be sent in `turn` order: 0 for the property, then 1 for pages.
    """
    property_requests = (
        ensure_flag_property(usable_rosters)
        .filter("flag_added")
        .select("company_id", *extra_cols)
    )
    literals = {"action": ADD_PROPERTY, "body": props.ADD_FLAG_REQUEST, "turn": 0}
    property_requests = property_requests.withColumns(
        {name: F.lit(value) for name, value in literals.items()}
    )
    page_requests = build_payloads(plan, usable_rosters, *extra_cols).withColumn(
        "turn", F.lit(1)
    )
    return page_requests.unionByName(property_requests, allowMissingColumns=True)


def with_created_pages(
    roster_pages: DataFrame,
    stored_pages: DataFrame,
    debtors: DataFrame,
    usable_rosters: DataFrame,
) -> DataFrame:
    """Union the ingested pages with `stored_pages` that were created but not yet read back.

    Pages that the current `run` created and would create again are excluded, so a rerun produces
    the same plan as the original run.
    """
    created_pages = stored_pages.filter(F.col("response_no").isNull()).join(
        roster_pages, NAME_KEY, "left_anti"
    )
    current_runs = usable_rosters.select("company_id", F.col("run").alias("this_run"))
    debtor_flags = debtors.select(*NAME_KEY, F.lit(True).alias("owing"))
    candidates = skew_join(created_pages, current_runs, COMPANY_KEY).join(
        debtor_flags, NAME_KEY, "left"
    )
    is_replayed = F.expr("owing AND action = 'created' AND run = this_run").eqNullSafe(
        True
    )
    return roster_pages.unionByName(
        candidates.filter(~is_replayed).select(*roster_pages.columns)
    )


def upsert_roster(
    roster_pages: DataFrame, plan: DataFrame, usable_rosters: DataFrame
) -> DataFrame:
    """Apply `plan` and return each page with the `action` taken. Pages are never deleted.

    If the rosters have a `run` column, it is propagated to the created pages.
    """
    flag = F.col("Inadimplente")
    properties = F.col("properties")
    updates = plan.filter(F.col("action") == UPDATE).select(
        "company_id", "page_id", flag
    )
    existing_pages = roster_pages.join(
        updates, ["company_id", "page_id"], "left"
    ).select(
        "company_id",
        "page_id",
        *SCAN_ORDER,
        "title_property",
        "Nome",
        F.when(flag.isNull(), properties)
        .otherwise(props.with_flag(props.parse(properties), flag))
        .alias("properties"),
        F.when(flag.isNull(), "untouched").otherwise("updated").alias("action"),
    )
    title_properties = props.build_title_properties(
        F.col("title_property"), F.col("Nome")
    )
    run_cols = {"run"} & set(usable_rosters.columns)
    targets = usable_rosters.select("company_id", "title_property", *run_cols)
    created_pages = skew_join(
        plan.filter(F.col("action") == CREATE), targets, COMPANY_KEY
    ).select(
        *NAME_KEY,
        F.concat(F.lit(NEW_PAGE_PREFIX), "Nome").alias("page_id"),
        "title_property",
        props.with_flag(title_properties, flag).alias("properties"),
        F.lit("created").alias("action"),
        *run_cols,
    )
    return existing_pages.unionByName(created_pages, allowMissingColumns=True)


def describe_pages(upserted_pages: DataFrame) -> DataFrame:
    """Summarize `upsert_roster` output with each page's flag value and other property names."""
    property_names = props.names(props.parse(F.col("properties")))
    other_names = F.array_except(
        property_names, F.array("title_property", F.lit(props.FLAG_PROPERTY))
    )
    return upserted_pages.select(
        "company_id",
        "page_id",
        "Nome",
        stored_flag().alias("Inadimplente"),
        "action",
        F.array_join(F.sort_array(other_names), ", ").alias("other_properties"),
    )
