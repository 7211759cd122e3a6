"""Money arithmetic: pricing to cents and exact sums of amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Amounts carry cents, so sums run on decimals of this scale and come back as doubles.
SUM_SCALE = 2


def floor_to_cents(quantity: Column, unit_cost: Column) -> Column:
    """quantity x unit_cost multiplied as doubles, then floored towards minus infinity to
    cents in the double's shortest decimal form (5 x 19.99 -> 99.94, 3 x 0.70 -> 2.09).

    Casting the double to a decimal goes through its shortest decimal text, which is the
    form the amount is floored in; a plain floor(x * 100) / 100 would turn 19.99 into 19.98.
    """
    product = quantity.cast("double") * unit_cost.cast("double")
    as_decimal = product.try_cast("decimal(38,18)")
    # A double too large for the decimal has no cents to floor.
    return F.coalesce(F.floor(as_decimal, F.lit(2)).cast("double"), product)


def cents(amount: Column) -> Column:
    """An amount as an exact decimal of cents; null if it is too large for one."""
    return amount.try_cast(f"decimal(28,{SUM_SCALE})")


def beyond_cents(amount: Column) -> Column:
    """An amount too large to be an exact decimal, as it is; null for all others."""
    return F.when(cents(amount).isNull(), amount.cast("double"))


def joined_sum(exact: Column, beyond: Column) -> Column:
    """The double that a sum of cents and a sum of amounts beyond them make together."""
    exact = exact.cast("double")
    return F.when(beyond.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + beyond)


def exact_sum(amount: Column) -> Column:
    """Sum of amounts as exact decimals, returned as a double (0 rows give null).

    Amounts too large for a decimal are added as doubles, so no amount stops the sum."""
    return joined_sum(F.sum(cents(amount)), F.sum(beyond_cents(amount)))
