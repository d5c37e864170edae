"""Data quality rules and their rejection reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    nullif,
    when,
)

REASON_COLUMN = "quarantine_reason"
REASON_SEPARATOR = "; "

# Maps each rejection reason to its failure condition. A condition that evaluates to null passes.
Rules = Mapping[str, Column]


def not_null_rules(*columns: str) -> Rules:
    """Build a `missing_<column>` rule for each column that must not be null."""
    return {f"missing_{column}": isnull(column) for column in columns}


def _labels(rules: Rules) -> list[Column]:
    return [when(condition, reason) for reason, condition in rules.items()]


def reason_list(rules: Rules) -> Column:
    """Return a row's rejection reasons as an array, in rule order."""
    return array_compact(array(*_labels(rules)))


def reason_text(rules: Rules, separator: str = REASON_SEPARATOR) -> Column:
    """Return a row's rejection reasons concatenated in rule order, or null if all rules pass."""
    return nullif(concat_ws(separator, *_labels(rules)), lit(""))


def apply_rules(rows: DataFrame, rules: Rules) -> DataFrame:
    """Validate rows against all rules and add `quarantine_reason`, which is null for valid rows."""
    return rows.withColumn(REASON_COLUMN, reason_text(rules))


def filter_valid(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, without the reason column."""
    return validated.filter(isnull(REASON_COLUMN)).drop(REASON_COLUMN)


def filter_rejected(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with their rejection reasons."""
    return validated.filter(isnotnull(REASON_COLUMN))
