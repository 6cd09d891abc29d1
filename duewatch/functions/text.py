"""String trimming and name normalization."""

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters with the Unicode White_Space property. Spark's `trim` only removes ASCII spaces.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008"
    "\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(text, F.lit(""))


def first_match(text: Column, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first regex match; null rather than empty on no match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), group), 0)


def clean_name(text: Column | str) -> Column:
    """Trim a name to the form used in all comparisons; null if the result is empty."""
    return null_if_empty(strip(text))


def fold_spelling(text: Column | str) -> Column:
    """Remove accents, lowercase, and collapse runs of whitespace into single spaces."""
    decomposed = F.pandas_udf(_decompose_and_lowercase, StringType())(text)
    return F.regexp_replace(
        F.regexp_replace(decomposed, r"\p{M}", ""), f"[{WHITESPACE}]+", " "
    )


def _decompose_and_lowercase(texts: pd.Series) -> pd.Series:
    """Apply NFD and lowercase in pandas, since Spark has no built-in Unicode normalization."""
    return texts.str.normalize("NFD").str.lower()
