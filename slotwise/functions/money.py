"""Euro amounts: exact cents and the service's display text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

CENTS = "decimal(12,2)"
TOTAL = "decimal(18,2)"


def to_cents(amount: Column, type_: str = CENTS) -> Column:
    """A floating euro amount as exact cents, rounded half up on its shortest decimal form.

    An amount too large for the type becomes NULL instead of failing the job; ``unfit`` finds those.
    """
    return amount.try_cast(type_)


def unfit(amount: Column) -> Column:
    """Whether an amount is present but no exact number of cents: too large, infinite or not a number."""
    return amount.isNotNull() & to_cents(amount).isNull()


def euro_text(amount: Column) -> Column:
    """'€' + amount with two decimals after a comma and no grouping; NULL shows as '€0,00'."""
    cents = F.coalesce(to_cents(amount), F.lit(0).cast(CENTS))
    return F.concat(F.lit("€"), F.replace(cents.cast("string"), F.lit("."), F.lit(",")))
