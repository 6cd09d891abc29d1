"""Exact decimal parsing and aggregation of monetary amounts in Brazilian or plain format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from duewatch.functions.text import first_match, strip

AMOUNT_TYPE = "decimal(18,2)"
TOTAL_TYPE = "decimal(38,2)"

CURRENCY_SIGN = "R$"
_MANTISSA_PATTERN = r"[+-]?(?:\d++\.?+\d*+|\.\d++)"
# The decimal cast throws on exponents such as -999999999, so long exponents are filtered out.
# Values that underflow or have a zero mantissa are replaced with 0 first.
_NUMBER_PATTERN = rf"\A({_MANTISSA_PATTERN}(?:[eE][+-]?0*\d{{1,5}})?)\z"
_ZERO_OR_UNDERFLOW_PATTERN = rf"\A(?:{_MANTISSA_PATTERN}[eE]-0*+\d{{6,}}|(?=[-+0.]++[eE]){_MANTISSA_PATTERN}[eE][+-]?\d++)\z"


def parse_amount(text: Column) -> Column:
    """Parse `R$ 1.234,56`, `1234,56` or `1234.56`; null if unparseable or on overflow.

    Dots are thousands separators only when a comma is present, so `R$ 1.234` is 1.23. Half cents
    round away from zero.
    """
    stripped = strip(F.replace(text, F.lit(CURRENCY_SIGN)))
    ungrouped = F.replace(stripped, F.when(text.contains(","), ".").otherwise(""))
    normalized = F.regexp_replace(
        F.replace(ungrouped, F.lit(","), F.lit(".")), _ZERO_OR_UNDERFLOW_PATTERN, "0"
    )
    return first_match(normalized, _NUMBER_PATTERN).try_cast(AMOUNT_TYPE)


def total_or_zero(amount: Column | str) -> Column:
    """Cast the amount to `TOTAL_TYPE`, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(TOTAL_TYPE)


def total(amount: Column | str) -> Column:
    """Aggregate amounts into an exact sum, treating nulls as 0; an empty sum is 0."""
    return total_or_zero(F.sum(total_or_zero(amount)))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator` as a double; null unless the denominator is positive."""
    return F.when(
        denominator > 0, numerator.cast("double") / denominator.cast("double")
    )
