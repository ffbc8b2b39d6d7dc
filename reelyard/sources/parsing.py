"""Parse and validate raw tab-separated lines with column expressions.

Spark's CSV reader is too permissive for this format: it skips blank lines, converts empty strings
to null, and does not validate columns that are pruned from a query.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelyard.functions.fields import (
    FIELD_SEPARATOR,
    NULL_TEXT,
    null_sentinel,
    split_list,
    to_double,
    to_int,
)
from reelyard.sources.schemas import DECIMAL, INT, LIST, TableLayout

ERROR_COLUMNS = ("reason", "field")

_NUMBER_PARSERS = {INT: to_int, DECIMAL: to_double}


def parse_lines(lines_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Add the layout's typed columns to a batch or streaming DataFrame with a `line` column.

    `reason` is null for a valid line. Otherwise it is `field_count`, `missing_required` or
    `bad_number`. For the last two, `field` names the leftmost invalid column.
    """
    parsed_df = _add_columns_evaluated_once(
        _with_fields(lines_df), *_numeric_columns(layout)
    )
    return parsed_df.select(
        *lines_df.columns, *_typed_columns(layout), *_error_columns(layout)
    )


def extract_raw_fields(lines_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Return `line_id` and the layout's fields as unvalidated strings, null where missing."""
    raw_columns = (
        null_sentinel(_raw_field(index)).alias(name)
        for index, name in enumerate(layout.columns)
    )
    return _with_fields(lines_df).select("line_id", *raw_columns)


def parse_valid_records(
    lines_df: DataFrame, layout: TableLayout, *passthrough_columns: str
) -> DataFrame:
    """Return typed records for the valid lines, with `passthrough_columns` appended.

    Input that has already been through `parse_lines` is not parsed again.
    """
    is_parsed = {*layout.columns, *ERROR_COLUMNS} <= set(lines_df.columns)
    parsed_df = lines_df if is_parsed else parse_lines(lines_df, layout)
    return parsed_df.filter(F.col("reason").isNull()).select(
        *layout.columns, *passthrough_columns
    )


def parse_records_strict(lines_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Parse all lines into typed records. Spark actions fail on an invalid line."""
    message = F.format_string(
        f"invalid {layout.name} line in %s (%s): %s",
        "file_name",
        F.concat_ws(" in ", *ERROR_COLUMNS),
        "line",
    )
    # Validate in a filter so the check still runs when a query prunes the invalid columns.
    is_valid = F.when(F.col("reason").isNull(), True).otherwise(F.raise_error(message))
    return parse_lines(lines_df, layout).filter(is_valid).select(*layout.columns)


def get_invalid_lines(lines_df: DataFrame, layout: TableLayout) -> DataFrame:
    """Return the invalid lines unchanged, with `source` prepended and the error columns appended."""
    return (
        parse_lines(lines_df, layout)
        .filter(F.col("reason").isNotNull())
        .select(
            F.lit(layout.line_table).alias("source"), *lines_df.columns, *ERROR_COLUMNS
        )
    )


def _add_columns_evaluated_once(df: DataFrame, *columns: Column) -> DataFrame:
    # The optimizer inlines projected expressions into each filter on them, but not generator output.
    # The copies would repeat the work and make the generated code too large for the JVM to compile.
    return df.select("*", F.inline(F.array(F.struct(*columns)))) if columns else df


def _with_fields(lines_df: DataFrame) -> DataFrame:
    return _add_columns_evaluated_once(
        lines_df, split_list(F.col("line"), FIELD_SEPARATOR).alias("_fields")
    )


def _raw_field(index: int) -> Column:
    return F.get("_fields", index)


@cache
def _numeric_columns(layout: TableLayout) -> tuple[Column, ...]:
    return tuple(
        _NUMBER_PARSERS[field.type](_raw_field(index)).alias(field.name)
        for index, field in enumerate(layout.fields)
        if field.type in _NUMBER_PARSERS
    )


@cache
def _typed_columns(layout: TableLayout) -> tuple[Column, ...]:
    columns = []
    for index, field in enumerate(layout.fields):
        value = (
            F.col(field.name)
            if field.type in _NUMBER_PARSERS
            else null_sentinel(_raw_field(index))
        )
        columns.append(
            (split_list(value) if field.type == LIST else value).alias(field.name)
        )
    return tuple(columns)


@cache
def _error_columns(layout: TableLayout) -> tuple[Column, Column]:
    has_wrong_field_count = F.size("_fields") != len(layout.fields)
    reason = F.when(has_wrong_field_count, "field_count")
    error_field = F.when(has_wrong_field_count, None)
    for index, field in enumerate(layout.fields):
        is_missing = _raw_field(index) == NULL_TEXT
        checks = {"missing_required": is_missing} if field.required else {}
        if field.type in _NUMBER_PARSERS:
            checks["bad_number"] = F.col(field.name).isNull() & ~is_missing
        for error_code, is_invalid in checks.items():
            reason = reason.when(is_invalid, error_code)
            error_field = error_field.when(is_invalid, field.name)
    return reason.alias("reason"), error_field.alias("field")
