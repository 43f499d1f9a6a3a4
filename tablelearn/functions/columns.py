"""Small helpers for building column expressions."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    date_from_unix_date,
    floor,
    from_json,
    lit,
    raise_error,
    size,
    transform,
    unix_seconds,
    when,
)

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Coerce a column or column name to a `Column`."""
    return col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name for use as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def bind_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Return `fn(value)`, evaluating `value` only once even if `fn` uses it inside a lambda."""
    return transform(array(value), lambda bound: fn(bound))[0]


def require_length(values: ColumnOrName, length: int, error_message: str) -> Column:
    """Return the array unchanged, failing the query with `error_message` on a length mismatch."""
    values = as_column(values)
    error = raise_error(error_message)
    return when(size(values) == length, values).when(values.isNotNull(), error)


def array_literal(values: list, element_type: str) -> Column:
    """Build an array literal without making one JVM call per element."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86400).cast("int"))
