"""Debtor lifecycle analysis over the numbered month-end snapshots ("sheets").

The history is first aggregated to one row per debtor name and sheet, so each per-debtor window
partition holds at most one row per sheet.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.money import total
from duewatch.operators.reconcile import NAME_KEY, drop_blank_names

NEW = "new"
CONTINUING = "continuing"
RECURRING = "recurring"
ABSENT = "absent"


def get_last_sheet_no(history: DataFrame) -> Column:
    """Return the highest sheet number across all companies, as a scalar subquery."""
    return history.agg(F.max("snapshot_no")).scalar()


def get_listings(history: DataFrame) -> DataFrame:
    """Aggregate the history to one row per debtor name and sheet, with the total `balance`."""
    by_sheet = drop_blank_names(history).groupBy(*NAME_KEY, "snapshot_no")
    return by_sheet.agg(total("saldo").alias("balance"))


def compute_delinquency_lifecycle(history: DataFrame) -> DataFrame:
    """Return each debtor's `state` on every sheet that lists it, and on the sheet after each spell.

    `balance` and `previous_balance` are the debtor's balances on the current and preceding sheets.
    Each is null if that sheet does not list the debtor.
    """
    sheet_no = F.col("snapshot_no")
    window = Window.partitionBy(*NAME_KEY).orderBy("snapshot_no")
    state = _classify_listed_state(sheet_no, F.lag(sheet_no).over(window))
    is_spell_end = ~F.lead(sheet_no).over(window).eqNullSafe(sheet_no + 1)
    listed_row = F.struct(
        sheet_no,
        state.alias("state"),
        "balance",
        F.when(state == CONTINUING, F.lag("balance").over(window)).alias(
            "previous_balance"
        ),
    )
    absent_row = F.struct(
        F.when(is_spell_end, sheet_no + 1).alias("snapshot_no"),
        F.lit(ABSENT).alias("state"),
        F.lit(None).alias("balance"),
        F.col("balance").alias("previous_balance"),
    )
    return (
        get_listings(history)
        .select(*NAME_KEY, F.array(listed_row, absent_row).alias("steps"))
        .select(*NAME_KEY, F.inline("steps"))
        .filter(sheet_no <= get_last_sheet_no(history))
    )


def _classify_listed_state(sheet_no: Column, last_listed_no: Column) -> Column:
    return (
        F.when(last_listed_no.isNull(), NEW)
        .when(last_listed_no == sheet_no - 1, CONTINUING)
        .otherwise(RECURRING)
    )


def classify_debtors(
    current_debtors: DataFrame, history: DataFrame, sheet_no: int
) -> DataFrame:
    """Classify the current debtors, treated as sheet `sheet_no`, against the earlier sheets.

    Returns one row per debtor on the current or previous sheet, including all columns of
    `current_debtors`.
    """
    prior_history = drop_blank_names(history.filter(F.col("snapshot_no") < sheet_no))
    last_listed = prior_history.groupBy(*NAME_KEY).agg(
        F.max("snapshot_no").alias("last_listed_no")
    )
    state = F.when(
        F.col("listed"),
        _classify_listed_state(F.lit(sheet_no), F.col("last_listed_no")),
    )
    return (
        current_debtors.withColumn("listed", F.lit(True))
        .join(last_listed, NAME_KEY, "full")
        .filter(F.col("listed") | (F.col("last_listed_no") == sheet_no - 1))
        .select(
            *current_debtors.columns,
            F.lit(sheet_no).alias("snapshot_no"),
            state.otherwise(ABSENT).alias("state"),
            "last_listed_no",
        )
    )


def get_next_sheet_no(history: DataFrame) -> int:
    """Return the next sheet number, or 1 if the history is empty."""
    return (history.agg(F.max("snapshot_no")).first()[0] or 0) + 1


def compute_delinquency_spells(history: DataFrame) -> DataFrame:
    """Return each debtor's spells (runs of consecutive sheets) and the gap since the prior one."""
    window = Window.partitionBy(*NAME_KEY).orderBy("first_no")
    return (
        _with_sheets_missed(history)
        .groupBy(*NAME_KEY, "missed")
        .agg(
            F.min("snapshot_no").alias("first_no"),
            F.max("snapshot_no").alias("last_no"),
        )
        .select(
            *NAME_KEY,
            F.row_number().over(window).alias("spell_no"),
            "first_no",
            "last_no",
            (F.col("last_no") - F.col("first_no") + 1).alias("sheets"),
            (F.col("first_no") - F.lag("last_no").over(window) - 1).alias("gap_before"),
        )
        .withColumn("ongoing", F.col("last_no") == get_last_sheet_no(history))
    )


def compute_debtor_cohorts(history: DataFrame) -> DataFrame:
    """Count listed, never-cleared and relapsed debtors by cohort and age, across all companies."""
    cohort_counts = (
        _with_sheets_missed(history)
        .groupBy("cohort_no", (F.col("snapshot_no") - F.col("cohort_no")).alias("age"))
        .agg(
            F.count("*").alias("listed"),
            F.count_if(F.col("missed") == 0).alias("never_cleared"),
        )
    )
    counts = F.struct("listed", "never_cleared")
    counts_by_age = F.map_from_entries(F.collect_list(F.struct("age", counts)))

    def get_count_at_age(age: Column, field: str) -> Column:
        return F.coalesce(F.try_element_at("by_age", age)[field], F.lit(0))

    return (
        cohort_counts.groupBy("cohort_no")
        .agg(counts_by_age.alias("by_age"))
        .withColumn("oldest", get_last_sheet_no(history) - F.col("cohort_no"))
        .withColumn("age", F.explode(F.sequence(F.lit(0), "oldest")))
        .select(
            "cohort_no",
            "age",
            get_count_at_age(F.lit(0), "listed").alias("cohort_size"),
            get_count_at_age(F.col("age"), "listed").alias("listed"),
            get_count_at_age(F.col("age"), "never_cleared").alias("never_cleared"),
        )
        .withColumn("relapsed", F.col("listed") - F.col("never_cleared"))
    )


def _with_sheets_missed(history: DataFrame) -> DataFrame:
    """Return listings with the debtor's first sheet and the number of sheets `missed` since.

    `missed` is constant within a spell, so it serves as the gaps-and-islands grouping key.
    """
    window = Window.partitionBy(*NAME_KEY).orderBy("snapshot_no")
    first_no = F.first("snapshot_no").over(window)
    missed = F.col("snapshot_no") - first_no + 1 - F.row_number().over(window)
    return get_listings(history).withColumns({"cohort_no": first_no, "missed": missed})


def compute_balance_movement(history: DataFrame) -> DataFrame:
    """Break down each company's balance change between consecutive sheets by debtor state."""
    balance = F.col("balance")
    previous_balance = F.col("previous_balance")

    def sum_for_state(state: str, amount: Column) -> Column:
        return total(F.when(F.col("state") == state, amount))

    return (
        compute_delinquency_lifecycle(history)
        .groupBy("company_id", "snapshot_no")
        .agg(
            F.count(balance).alias("debtors"),
            total(previous_balance).alias("opening"),
            sum_for_state(NEW, balance).alias("from_new"),
            sum_for_state(RECURRING, balance).alias("from_recurring"),
            sum_for_state(CONTINUING, balance - previous_balance).alias(
                "from_continuing"
            ),
            sum_for_state(ABSENT, previous_balance).alias("cleared"),
            total(balance).alias("closing"),
        )
    )
