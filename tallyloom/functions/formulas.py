"""Row-level business and physics formulas for both batch and streaming DataFrames."""

import math
from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

_LARGEST_SQUARABLE = math.isqrt(2**63 - 1)


def line_total(
    quantity: str, price: str, discount: str, missing_discount: float | None = 0.0
) -> Column:
    """Compute ``quantity * price * (1 - discount)``. With ``missing_discount=None``, a NULL discount gives NULL."""
    return (
        F.col(quantity)
        * F.col(price)
        * (1 - F.coalesce(discount, F.lit(missing_discount)))
    )


def energy_demand(
    power: str, temperature: str, base: float = 20.0, sensitivity: float = 0.05
) -> Column:
    """Scale power up by ``sensitivity`` for each degree of deviation from the ``base`` comfort temperature."""
    return F.col(power) * (1 + sensitivity * F.abs(F.col(temperature) - base))


def squared_distance(cols: Sequence[str], point: Sequence[float]) -> Column:
    """Compute the squared Euclidean distance between the vector in ``cols`` and a fixed point."""
    diffs = [
        F.col(name) - float(coordinate)
        for name, coordinate in zip(cols, point, strict=True)
    ]
    return reduce(add, [diff * diff for diff in diffs])


def magnitude(cols: Sequence[str]) -> Column:
    """Compute the Euclidean norm of the vector in ``cols``."""
    return F.sqrt(squared_distance(cols, [0.0] * len(cols)))


def weighted_sum(
    cols: Sequence[str], weights: Sequence[float], intercept: float = 0.0
) -> Column:
    """Compute a linear combination of columns, plus ``intercept``."""
    products = [
        F.col(name) * float(weight) for name, weight in zip(cols, weights, strict=True)
    ]
    return reduce(add, products, F.lit(float(intercept)))


def square(col_name: str) -> Column:
    """Return the exact square of an integer column as a bigint, or NULL on overflow."""
    value = F.col(col_name).cast("bigint")
    return F.when(value.between(-_LARGEST_SQUARABLE, _LARGEST_SQUARABLE), value * value)


def threshold_label(cols: Sequence[str], threshold: float = 1.0) -> Column:
    """Return 1 where the sum of the columns is strictly greater than ``threshold``, otherwise 0."""
    return (reduce(add, map(F.col, cols)) > threshold).cast("int")


def percent(part: Column | str, total: Column | str) -> Column:
    """Return ``part`` as a percentage of ``total``, or NULL if the total is 0."""
    return F.try_divide(part, total) * 100
