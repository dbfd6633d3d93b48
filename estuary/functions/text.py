"""Text tidying as JVM-side column expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: U+0009-000D, U+001C-0020, U+0085, U+00A0,
# U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F and U+3000. Spark's trim() removes
# only the space, so btrim() is given this set explicitly.
WHITESPACE = (
    "\u0009\u000a\u000b\u000c\u000d"
    "\u001c\u001d\u001e\u001f\u0020"
    "\u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# The same set as a SQL expression (chr() of each code point), for reference queries.
WHITESPACE_SQL = "||".join(f"chr({ord(ch)})" for ch in WHITESPACE)

# Whole values that a CSV reader in the pandas tradition treats as missing (its default
# na_values), in the order that reader documents them.
CSV_MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Missing-value spellings used when grouping contacts by county.
COUNTY_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None", "#N/A", "<NA>")

# Missing-value spellings used when measuring duplication after tidying.
TIDY_MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "nan", "NaN", "None")


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.btrim(c, F.lit(WHITESPACE))


def null_if_token(c: Column, tokens: Iterable[str] = CSV_MISSING_TOKENS) -> Column:
    """NULL when the whole value equals one of ``tokens`` (exact, case-sensitive)."""
    return F.when(c.isin(list(tokens)), F.lit(None).cast("string")).otherwise(c)


def tidy(c: Column, tokens: Iterable[str] = CSV_MISSING_TOKENS) -> Column:
    """Map missing tokens to NULL, then strip surrounding white space (inner text untouched)."""
    return strip_ws(null_if_token(c, tokens))


def fold_key(c: Column, tokens: Iterable[str] = COUNTY_MISSING_TOKENS) -> Column:
    """A grouping key that ignores padding, case and missing-value spellings."""
    return F.lower(tidy(c, tokens))


def lower_text(c: Column) -> Column:
    """Lower-case text for comparison; the stored value is left as it is."""
    return F.lower(c)
