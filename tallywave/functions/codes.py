"""Row-level expressions over coded survey responses. A flag is a column of 1, 0 or null."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallywave.functions.sqltext import quote


def column(value: str | Column) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(quote(value)) if isinstance(value, str) else value


def threshold_flag(value: str | Column, threshold: float) -> Column:
    """Return 1 if the value is at least `threshold`, 0 if it is lower, and null if it is null."""
    return (column(value) >= threshold).cast("int")


def composite_score(flag_cols: Sequence[str]) -> Column:
    """Sum the flag columns. The result is null if any flag is null."""
    return reduce(operator.add, map(column, flag_cols))


def count_non_null(columns: Sequence[str]) -> Column:
    """Count each row's non-null values across the given columns."""
    # With a plain sum over a hundred columns, codegen fuses it with the scan into a method too large to compile.
    predicates = ", ".join(f"{quote(name)} IS NOT NULL" for name in columns)
    return F.expr(
        f"size(filter(array({predicates or 'FALSE'}), is_present -> is_present))"
    )


def map_labels(
    value: str | Column, labels: Mapping, default=None, keep_unmapped: bool = False
) -> Column:
    """Map codes to labels. Several codes may share a label.

    Unmapped values become `default`, or are preserved with `keep_unmapped` (cast to string if any label is a string).
    """
    value = column(value)
    cases = [F.when(value == code, label) for code, label in labels.items()]
    if keep_unmapped:
        has_string_labels = any(isinstance(label, str) for label in labels.values())
        cases.append(value.cast("string") if has_string_labels else value)
    return F.coalesce(*cases, F.lit(default))


def order_levels(value: str | Column, levels: Sequence) -> Column:
    """Return the 1-based position of a label in `levels`, or null if it is not listed."""
    return map_labels(
        value, {level: position for position, level in enumerate(levels, 1)}
    ).cast("int")


def code_text(value: str | Column) -> Column:
    """Format a code with one decimal place, such as '3.0'. Null becomes the string 'null'."""
    value = column(value)
    return F.when(value.isNull(), "null").otherwise(
        F.format_string("%.1f", value.cast("double"))
    )


def interview_month(date_text: str | Column) -> Column:
    """Return 'YYYY-MM' for a valid MMDDYYYY date in 1900 or later, otherwise 'unknown'."""
    date_text = column(date_text)
    month, day, year = (
        date_text.substr(start, length) for start, length in ((1, 2), (3, 2), (5, 4))
    )
    is_date = F.concat_ws("-", year, month, day).try_cast("date").isNotNull()
    is_valid = date_text.rlike(r"\A[0-9]{8}\z") & (year >= "1900") & is_date
    return F.when(is_valid, F.concat_ws("-", year, month)).otherwise("unknown")
