"""Helpers for composing column expressions."""

import operator
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, reduce, wraps

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def sum_of(terms: Iterable[Column]) -> Column:
    return reduce(operator.add, terms)


def coalesce_zero(column: ColumnOrName) -> Column:
    return F.coalesce(column, F.lit(0))


def first_match(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ordered (condition, value) pairs."""
    (condition, value), *remaining_cases = cases
    result = F.when(condition, value)
    for condition, value in remaining_cases:
        result = result.when(condition, value)
    return result.otherwise(otherwise)


def reused(build: Callable[..., Column]) -> Callable[..., Column]:
    """Memoize an expression builder. Unhashable arguments (Columns, lists) bypass the cache.

    Building each expression node takes several JVM calls, and a report has thousands of nodes. The
    same rules recur within a plan, and again in every backfill run and every micro-batch.
    """
    cached_build = lru_cache(build)

    @wraps(build)
    def wrapper(*args, **kwargs) -> Column:
        try:
            hash((*args, *kwargs.values()))
        except TypeError:
            return build(*args, **kwargs)
        return cached_build(*args, **kwargs)

    return wrapper
