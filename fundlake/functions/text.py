"""Whitespace trimming and boolean flag parsing for vendor strings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from fundlake.functions.columns import ColumnOrName

WHITESPACE_CHARS = " \t\r\n"
WHITESPACE_PATTERN = r"[ \t\r\n]*+"

# Vendor values that mean true, matched case-insensitively.
TRUE_VALUES = ("1", "TRUE", "Y", "YES")


def trim_whitespace(text: ColumnOrName) -> Column:
    """Strip spaces, tabs and line endings. Spark's built-in `trim` strips only spaces."""
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def parse_flag(text: ColumnOrName) -> Column:
    """Return true if `text` matches one of `TRUE_VALUES`, and false for anything else, including null."""
    pattern = (
        rf"(?i)^{WHITESPACE_PATTERN}({'|'.join(TRUE_VALUES)}){WHITESPACE_PATTERN}\z"
    )
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))
