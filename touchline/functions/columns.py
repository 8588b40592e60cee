"""Common column expressions and aggregates shared by the operators."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column by its keyword, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def is_true(flag: Column | str) -> Column:
    """Return ``flag``, treating null as false."""
    return F.coalesce(flag, F.lit(False))


def coalesce_zero(number: Column | str) -> Column:
    """Return ``number``, replacing null with 0."""
    return F.coalesce(number, F.lit(0))


def total(number: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(number))


def array_sum(
    array: Column | str,
    value_fn: Callable[[Column], Column] = lambda element: element,
    data_type: str = "bigint",
) -> Column:
    """Sum the elements after applying ``value_fn``, ignoring nulls. Return 0 for a null or empty array."""
    initial_value = F.lit(0).cast(data_type)
    return coalesce_zero(
        F.aggregate(
            array,
            initial_value,
            lambda acc, element: acc + coalesce_zero(value_fn(element)),
        )
    )


def array_count(array: Column | str, condition: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy ``condition``."""
    return F.array_size(F.filter(array, condition))


def exact_ratio(numerator: str, denominator: str) -> Column:
    """Divide integers to 20 decimal places, enough to sort ratios with 32-bit denominators exactly."""
    return F.col(numerator).cast("decimal(18,0)") / F.col(denominator).cast(
        "decimal(19,0)"
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` references it repeatedly."""
    return F.transform(F.array(value), func)[0]


def true_condition_names(**conditions: Column) -> Column:
    """Return an array of the names of the conditions that are true."""
    return F.array_compact(
        F.array(*[F.when(condition, name) for name, condition in conditions.items()])
    )


def map_lookup(mapping: Mapping, key: Column | str) -> Column:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(item) for pair in mapping.items() for item in pair]), key
    )
