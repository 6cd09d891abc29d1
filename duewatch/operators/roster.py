"""Parse and validate raw reads of the roster, a company's remote list of customer pages.

The roster has one page per customer name.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from duewatch.functions import properties as props
from duewatch.functions.text import null_if_empty
from duewatch.operators.joins import skew_join
from duewatch.operators.ordering import with_rank

SCAN_ORDER = ("response_no", "pos")
_RESPONSES_PER_BLOCK = 1000


def roster_pages(responses: DataFrame) -> DataFrame:
    """Deduplicate pages, keeping the position and properties of the first one in scan order."""
    entries = responses.select(
        "company_id", "response_no", F.posexplode("results").alias("pos", "entry")
    ).filter(F.col("entry.id").isNotNull())
    return (
        entries.groupBy("company_id", F.col("entry.id").alias("page_id"))
        .agg(F.min(F.struct(*SCAN_ORDER, "entry.properties")).alias("first"))
        .select("company_id", "page_id", "first.*")
    )


def scan_roster(responses: DataFrame) -> DataFrame:
    """Return the distinct pages, ranked in scan order within each company."""
    ranked = _rank_in_scan_order(roster_pages(responses), "scan_rank")
    return ranked.select(
        "company_id", "page_id", *SCAN_ORDER, "scan_rank", "properties"
    )


def validate_roster_reads(rosters: DataFrame, responses: DataFrame) -> DataFrame:
    """Check that each read paginated to the end, since a partial read leads to duplicate pages.

    Each response's `next_cursor` is keyed to the next response number, so the cursor chain is
    validated by aggregation rather than iteration. The read stops at the lowest-numbered response
    with a non-null outcome.
    """
    response_no = F.col("response_no")
    received = responses.select(
        "company_id",
        response_no,
        "start_cursor",
        "has_more",
        "next_cursor",
        F.coalesce(F.array_size("results.id"), F.lit(0)).alias("entries"),
    )
    expected_next = responses.select(
        "company_id",
        F.try_add(response_no, F.lit(1)).alias("response_no"),
        F.col("next_cursor").alias("handed_cursor"),
    )
    expected_first = (
        rosters.select("company_id")
        .union(responses.select("company_id"))
        .withColumn("response_no", F.lit(1))
    )
    agg_cols = ("start_cursor", "has_more", "next_cursor", "entries", "handed_cursor")
    cursor_matches = (F.col("start_cursor") == F.col("handed_cursor")).eqNullSafe(True)
    outcome = (
        F.when(F.col("entries").isNull(), "missing_response")
        .when((response_no > 1) & ~cursor_matches, "broken_link")
        .when(~F.col("has_more").eqNullSafe(True), "complete")
        .when(null_if_empty("next_cursor").isNull(), "no_cursor")
    )
    stop_response = F.when((response_no >= 1) & outcome.isNotNull(), response_no)
    return (
        received.unionByName(expected_next, allowMissingColumns=True)
        .unionByName(expected_first, allowMissingColumns=True)
        .groupBy("company_id", "response_no")
        .agg(*(F.max(name).alias(name) for name in agg_cols))
        .groupBy("company_id")
        .agg(
            F.min_by(outcome, stop_response).alias("outcome"),
            F.min(stop_response).alias("stop_response"),
            F.count("entries").alias("responses"),
            F.coalesce(F.sum("entries"), F.lit(0)).alias("entries"),
        )
    )


def detect_title_property(rosters: DataFrame, responses: DataFrame) -> DataFrame:
    """Add `title_property`, its `source` and `properties_seen` to each roster.

    The order of precedence is the metadata, then the roster's first page, then the override.
    """
    first_entry = F.get(F.filter("results", lambda entry: entry["id"].isNotNull()), 0)
    has_page = F.exists("results", lambda entry: entry["id"].isNotNull())
    samples = (
        responses.filter(has_page)
        .groupBy("company_id")
        .agg(F.min_by(first_entry["properties"], "response_no").alias("first_page"))
    )
    candidates = _title_candidates()
    sources = (F.when(F.col(source).isNotNull(), source) for source in candidates)
    return (
        rosters.join(samples, "company_id", "left")
        .withColumn("declared", props.parse(F.col("properties")))
        .withColumns(candidates)
        .select(
            *rosters.columns,
            F.coalesce(*candidates).alias("title_property"),
            F.coalesce(*sources, F.lit("none")).alias("source"),
            F.array_join(props.names(F.col("declared")), ", ").alias("properties_seen"),
        )
    )


@cache
def _title_candidates() -> dict[str, Column]:
    return {
        "metadata": props.get_declared_title_property(F.col("declared")),
        "sample": props.infer_title_property(props.parse(F.col("first_page"))),
        "override": null_if_empty("title_override"),
    }


def filter_usable_rosters(rosters: DataFrame) -> DataFrame:
    """Filter `detect_title_property` output to the rosters that have a title property.

    Rosters without one cannot be read or written.
    """
    return rosters.filter(F.col("title_property").isNotNull())


def extract_titles(pages: DataFrame, usable_rosters: DataFrame) -> DataFrame:
    """Return the pages of usable rosters with their title as `Nome`, or null if untitled."""
    roster_pages = skew_join(
        pages, usable_rosters.select("company_id", "title_property"), ["company_id"]
    )
    return roster_pages.withColumn("Nome", _extract_title())


@cache
def _extract_title() -> Column:
    return props.extract_title(
        props.parse(F.col("properties")), F.col("title_property")
    )


def get_first_page_per_title(roster_pages: DataFrame) -> DataFrame:
    """Return each title's first page, which lookups resolve to, and its page count as `pages`."""
    # Drop untitled pages after aggregating; filtering first would evaluate every title twice.
    titled_page = F.when(F.col("Nome").isNotNull(), F.struct(*SCAN_ORDER, "page_id"))
    return (
        roster_pages.groupBy("company_id", "Nome")
        .agg(F.min(titled_page).alias("first"), F.count("Nome").alias("pages"))
        .filter(F.col("pages") > 0)
        .select("company_id", "Nome", "first.*", "pages")
    )


def dedupe_first_seen(roster_pages: DataFrame) -> DataFrame:
    """Return each roster's distinct titles, numbered in order of first appearance."""
    ranked = _rank_in_scan_order(get_first_page_per_title(roster_pages), "ordinal")
    return ranked.select("company_id", "Nome", "ordinal", "page_id", "pages")


def ensure_flag_property(rosters: DataFrame) -> DataFrame:
    """Append the flag definition to `properties` where it is missing, and set `flag_added`."""
    declared_props = props.parse(F.col("properties"))
    is_flag_missing = ~F.array_contains(declared_props["name"], props.FLAG_PROPERTY)
    updated_props = F.when(
        F.col("flag_added"), props.with_flag_definition(declared_props)
    )
    return rosters.withColumn("flag_added", is_flag_missing).withColumn(
        "properties", updated_props.otherwise(F.col("properties"))
    )


def list_properties(rosters: DataFrame) -> DataFrame:
    """Explode `ensure_flag_property` output into one row per roster property."""
    declared_props = F.col("declared")
    property_name = F.col("property")
    return (
        rosters.select(
            "company_id",
            "flag_added",
            props.parse(F.col("properties")).alias("declared"),
        )
        .select(
            "*", F.posexplode(props.names(declared_props)).alias("index", "property")
        )
        .select(
            "company_id",
            property_name,
            (F.col("index") + 1).alias("ordinal"),
            props.get_declared_type(declared_props, property_name).alias(
                "property_type"
            ),
            (F.col("flag_added") & (property_name == props.FLAG_PROPERTY)).alias(
                "added"
            ),
        )
    )


@cache
def stored_flag() -> Column:
    """Extract the delinquency flag from a page's `properties`."""
    return props.extract_flag(props.parse(F.col("properties")))


def _rank_in_scan_order(df: DataFrame, output_col: str) -> DataFrame:
    block = F.floor(F.col("response_no") / _RESPONSES_PER_BLOCK)
    return with_rank(df, ["company_id"], SCAN_ORDER, output_col, block)
