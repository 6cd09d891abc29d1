"""Profit and margin reports, net of refunds and costs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duewatch.functions.dates import DAY_FIRST_FORMATS, parse_day
from duewatch.functions.money import (
    TOTAL_TYPE,
    total_or_zero,
    parse_amount,
    safe_ratio,
    total,
)
from duewatch.functions.text import clean_name

# Maps the amount columns of the manager's refund workbook to their report column names.
_AMOUNTS = {"receita": "revenue", "restituicao": "refunded", "custo": "cost"}

TARGET_MARGIN = 0.2


def compute_refund_margins(
    workbook: DataFrame, target_margin: float = TARGET_MARGIN
) -> DataFrame:
    """Compute revenue, refunds, profit and margin by company, category and month.

    The workbook lines are entered manually. `net` is revenue minus refunds. Missing costs are never
    imputed: `profit` and `margin` use only the `costed_lines`, whose net is `costed_net`, and are
    null if there are none. A line with an unparseable cell still contributes its other cells to the
    totals and is counted in `doubtful_lines`; without a valid date its month is null. `refund_drag`
    is refunds as a share of revenue, and `profit_to_date` is the category's year-to-date profit.
    """
    has_parse_error = F.col("month").isNull()
    for source_col, name in _AMOUNTS.items():
        has_parse_error |= F.col(name).isNull() & clean_name(source_col).isNotNull()
    monthly_totals = (
        _parse_workbook_lines(workbook)
        .withColumn(
            "month", F.trunc(parse_day(F.col("data"), DAY_FIRST_FORMATS), "month")
        )
        .groupBy("company_id", "categoria", "month")
        .agg(
            F.count("*").alias("lines"),
            F.count_if(has_parse_error).alias("doubtful_lines"),
            *(total(name).alias(name) for name in ("revenue", "refunded", "net")),
            F.count("cost").alias("costed_lines"),
            *(
                F.sum(name).cast(TOTAL_TYPE).alias(name)
                for name in ("costed_net", "cost", "profit")
            ),
        )
    )
    margin = safe_ratio(F.col("profit"), F.col("costed_net"))
    ytd_window = Window.partitionBy("company_id", "categoria", F.year("month")).orderBy(
        "month"
    )
    return monthly_totals.withColumns(
        {
            "margin": margin,
            "refund_drag": safe_ratio(F.col("refunded"), F.col("revenue")),
            "meets_target": margin >= target_margin,
            "profit_to_date": F.sum("profit").over(ytd_window),
        }
    )


def find_reinvestment_candidates(workbook: DataFrame) -> DataFrame:
    """Compare each category's margin with its company's, using all lines with a valid cost.

    A category is `adequate` if its margin is at least the company's. Adequate categories with a
    name and a positive profit are candidates, ranked in `place` by descending profit.
    """
    aggregations = [total(name).alias(name) for name in ("costed_net", "profit")]
    costed_lines = _parse_workbook_lines(workbook).filter("cost IS NOT NULL")
    categories = costed_lines.groupBy("company_id", "categoria").agg(*aggregations)
    company_window = Window.partitionBy("company_id")
    net = F.col("costed_net")
    profit = F.col("profit")
    company_totals = {
        "all_net": F.sum(net).over(company_window),
        "all_profit": F.sum(profit).over(company_window),
    }
    margin = safe_ratio(profit, net)
    company_margin = safe_ratio(F.col("all_profit"), F.col("all_net"))
    # Cross-multiplication is exact for sums up to 10^17, beyond which the products overflow.
    exact_check = F.try_multiply(profit, "all_net") >= F.try_multiply("all_profit", net)
    approx_check = margin >= company_margin
    category_margins = categories.withColumns(company_totals).select(
        *categories.columns,
        margin.alias("margin"),
        company_margin.alias("company_margin"),
        F.when(approx_check.isNotNull(), F.coalesce(exact_check, approx_check)).alias(
            "adequate"
        ),
    )
    is_candidate = F.expr("adequate AND profit > 0 AND categoria IS NOT NULL")
    rank = F.count_if(is_candidate).over(
        company_window.orderBy(profit.desc(), "categoria")
    )
    return category_margins.withColumn("place", F.when(is_candidate, rank.cast("int")))


def _parse_workbook_lines(workbook: DataFrame) -> DataFrame:
    amounts = {
        name: parse_amount(F.col(source_col)) for source_col, name in _AMOUNTS.items()
    }
    net = total_or_zero(total_or_zero("revenue") - total_or_zero("refunded"))
    return workbook.withColumns(amounts).withColumns(
        {
            "categoria": clean_name("categoria"),
            "net": net,
            "costed_net": F.when(F.col("cost").isNotNull(), net),
            "profit": net - F.col("cost"),
        }
    )
