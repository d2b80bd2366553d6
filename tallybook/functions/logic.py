"""Column helpers for conditional logic, null handling and aggregation."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallybook.schemas import MONEY_TOTAL


def first_matching_case(default: str | None = None, /, **cases: Column) -> Column:
    """Return the name of the first case whose condition is true, or ``default`` if none is."""
    names = (F.when(condition, name) for name, condition in cases.items())
    return F.coalesce(*names, F.lit(default))


def is_true(condition: Column) -> Column:
    """Return ``condition``, treating null as false."""
    return condition.eqNullSafe(True)


def any_null(columns: Sequence[str]) -> Column:
    """Check whether any of the required ``columns`` is null."""
    return F.expr(" OR ".join(f"{column} IS NULL" for column in columns))


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, replacing null with 0."""
    return F.coalesce(value, F.lit(0))


def sum_money(amount: Column | str) -> Column:
    """Sum ``amount`` over a group; return 0 if there are no non-null values."""
    return zero_if_null(F.sum(amount)).cast(MONEY_TOTAL)


def seconds_between(start: Column, end: Column) -> Column:
    """Return whole seconds between two wall-clock times, regardless of the session time zone."""
    return (end - start).cast("bigint")
