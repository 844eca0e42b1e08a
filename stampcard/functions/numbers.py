"""Numeric column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# An id is 1 to 18 ASCII digits, so it always fits in 64 bits. Signs and spaces are not allowed.
NUMERIC_ID_PATTERN = r"\A[0-9]{1,18}\z"


def numeric_id(text: Column) -> Column:
    """Parse an id string as a bigint (``0012`` becomes 12), or return null if it is invalid."""
    return F.when(text.rlike(NUMERIC_ID_PATTERN), text.try_cast("bigint"))


def percentage_change(current: Column, previous: Column) -> Column:
    """Return the percentage change between counts, rounded half away from zero to two decimals.

    The result is 0 if the previous count is null and 100 if it is zero. Decimal division is used
    because floating-point error would round some exact halves in the wrong direction.
    """
    change = ((current - previous) * 100).cast("decimal(20,0)") / previous.cast(
        "decimal(18,0)"
    )
    return (
        F.when(previous.isNull(), 0.0)
        .when(previous == 0, 100.0)
        .otherwise(F.round(change, 2).cast("double"))
    )
