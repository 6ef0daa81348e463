"""Helpers that prevent Catalyst from re-evaluating expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, explode, transform


def materialize_column(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters reuse it instead of recomputing it."""
    return explode(array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once however often ``body`` uses it."""
    return transform(array(value), body)[0]
