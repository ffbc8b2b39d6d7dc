"""Column expressions that parse raw input fields into typed values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Input file format: delimiters, null sentinel, and integer and decimal patterns.
FIELD_SEPARATOR = "\t"
ITEM_SEPARATOR = ","
NULL_TEXT = "\\N"
INT_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"


def null_sentinel(text: Column) -> Column:
    r"""Replace a field that is exactly `\N` with null, leaving other values unchanged."""
    return F.when(text != NULL_TEXT, text)


def split_list(text: Column, separator: str = ITEM_SEPARATOR) -> Column:
    """Split on a single-character separator, dropping trailing empty items.

    Whitespace is not trimmed. `a,,b,` yields three items and `,` yields none, but an empty string
    yields one empty item.
    """
    if len(separator) != 1:
        raise ValueError(f"the separator must be one character, not {separator!r}")
    pattern = separator if separator.isalnum() else "\\" + separator
    stripped = F.rtrim(text, F.lit(separator))
    return (
        F.when(~text.endswith(separator), F.split(text, pattern))
        .when(stripped == "", F.array())
        .otherwise(F.split(stripped, pattern))
    )


def to_int(text: Column) -> Column:
    """Parse a 32-bit integer, returning null for invalid input.

    Accepts an optional sign followed by ASCII digits, with no surrounding whitespace.
    """
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def to_double(text: Column) -> Column:
    """Parse a finite decimal number, returning null for invalid input.

    Accepts an optional exponent and surrounding spaces.
    """
    number = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
