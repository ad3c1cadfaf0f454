"""Column expressions for free-text fields."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    lower,
    nullif,
    substring,
    trim,
    when,
)


def is_non_empty(value: Column | str) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    column = col(value) if isinstance(value, str) else value
    return column.isNotNull() & (column != "")


def first_non_empty(*values: Column | str) -> Column:
    """Return the first string that is neither null nor empty, or null if there is none."""
    return coalesce(*[nullif(value, lit("")) for value in values])


def normalize_text(value: Column | str) -> Column:
    """Lowercase user input and trim spaces (but not other whitespace) for comparison."""
    return lower(trim(value))


def short_id(value: Column | str) -> Column:
    """Truncate an ID to eight characters plus an ellipsis for display in lists."""
    return concat(substring(value, 1, 8), lit("..."))


def first_matching_label(
    conditions: Mapping[str, Column], default: str | None = None
) -> Column:
    """Return the label of the first true condition, or ``default`` if none match."""
    (label, condition), *remaining = conditions.items()
    case_expr = when(condition, label)
    for label, condition in remaining:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def join_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the labels of all true conditions as a comma-separated string."""
    return concat_ws(
        ",", *[when(condition, label) for label, condition in conditions.items()]
    )
