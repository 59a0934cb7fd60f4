"""Parsing of raw text fields into typed values.

Every function returns a Column, so parsing stays inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A number field: optional sign, digits, optional decimal part, after trimming spaces.
NUMBER_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
# A calendar day written exactly as YYYY-MM-DD.
ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_number(c: Column | str) -> Column:
    """Parse a text field as a double; junk, blanks and NaN become null."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.trim(c)
    return F.when(trimmed.rlike(NUMBER_PATTERN), trimmed.cast("double"))


def parse_iso_date(c: Column | str) -> Column:
    """Parse an exact YYYY-MM-DD day that exists in the calendar, else null.

    Behind the pattern check a plain cast parses exactly this form and
    returns null for days that do not exist, such as 2019-02-30.
    """
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c.rlike(ISO_DATE_PATTERN), c.try_cast("date"))


def nan_to_null(c: Column | str) -> Column:
    """Map NaN to null so that every missing number is a SQL null."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(~F.isnan(c), c)


def as_double(c: Column | str, data_type: str) -> Column:
    """Type a measure column: text is parsed, numbers are cast, NaN becomes null."""
    c = F.col(c) if isinstance(c, str) else c
    if data_type == "string":
        return parse_number(c)
    return nan_to_null(c.cast("double"))
