"""Answered-call flags, exact percentages and monetary totals."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, nullif

from ringfence.functions.text import as_column

MONEY_TOTAL_TYPE = "decimal(28,2)"


def is_answered(wrap_seconds: Column | str = "wrap_duration") -> Column:
    """Return whether the call was answered, as indicated by a positive agent wrap-up time."""
    return coalesce(wrap_seconds, lit(0)) > 0


def floor_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide non-negative counts using integer arithmetic, rounding down."""
    return call_function(
        "div", as_column(dividend).cast("long"), lit(divisor).cast("long")
    )


def ceil_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Divide non-negative counts using integer arithmetic, rounding up."""
    return floor_div(as_column(dividend) + divisor - 1, divisor)


def percent(part: Column | str, total: Column | str) -> Column:
    """Return 100 * part / total rounded half to even at two decimals, or null if `total` is 0.

    Uses integer arithmetic because floating point cannot reliably detect exact rounding ties.
    """
    scaled = as_column(part).cast("long") * 10_000
    divisor = nullif(total, lit(0))
    quotient = floor_div(scaled, divisor)
    should_round_up = scaled % divisor * 2 + quotient % 2 > divisor
    return (quotient + should_round_up.cast("long")) / 100


def sum_money(amount: Column | str) -> Column:
    """Aggregate amounts into an exact decimal sum, returning 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL_TYPE)
