"""Schema drift handling: missing columns fail the load, and new columns evolve the schema."""

from __future__ import annotations

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField, StructType

logger = logging.getLogger(__name__)


class SchemaDriftError(ValueError):
    """Raised when a source is missing a required column or changes an existing column's type."""


def require_columns(
    source: str, actual: Iterable[str], required: Iterable[str]
) -> None:
    """Raise `SchemaDriftError` with the source and column names if required columns are missing."""
    missing = sorted(set(required).difference(actual))
    if missing:
        raise SchemaDriftError(f"{source} lacks {', '.join(missing)}")


def require_nested_fields(
    rows: DataFrame, column: str, required: Iterable[str]
) -> None:
    """Raise `SchemaDriftError` unless `column` is a struct with the required fields."""
    data_type = rows.schema[column].dataType
    require_columns(
        column, data_type.names if isinstance(data_type, StructType) else (), required
    )


def detect_new_columns(
    source: str, actual: Iterable[str], expected: Iterable[str]
) -> list[str]:
    """Return the unexpected columns in sorted order, logging a warning if there are any."""
    extra = sorted(set(actual).difference(expected))
    if extra:
        logger.warning(
            "%s has extra columns, which are kept: %s", source, ", ".join(extra)
        )
    return extra


def merge_schemas(stored: StructType, incoming: StructType) -> StructType:
    """Return a merged schema that can read files written with either schema.

    Existing columns keep their position and type. New ones are appended, including within structs.
    """
    fields = {field.name.lower(): field for field in stored}
    for field in incoming:
        existing = fields.setdefault(field.name.lower(), field)
        old_type = existing.dataType
        new_type = field.dataType
        if isinstance(old_type, StructType) and isinstance(new_type, StructType):
            fields[field.name.lower()] = StructField(
                existing.name, merge_schemas(old_type, new_type)
            )
        elif old_type.simpleString() != new_type.simpleString():
            raise SchemaDriftError(
                f"{field.name} is stored as {old_type.simpleString()} "
                f"but arrives as {new_type.simpleString()}"
            )
    return StructType(list(fields.values()))
