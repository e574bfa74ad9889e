"""Helpers that prevent repeated evaluation of expensive expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def with_pushdown_barrier(value: Column) -> Column:
    """Wrap a value in a generator to block predicate pushdown. It must be the only generator in its select.

    Catalyst pushes a filter below a projection by inlining the projected expression, once per reference.
    It does not push a filter on a generator's output below the generator.
    """
    return F.explode(F.array(value))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating the value once however often the body or a nested lambda references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]
