"""User-reward holdings. A user holds a reward if they were ever issued a voucher for it."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stampcard.functions.times import utc_literal

HOLDING_KEYS = ("user_id", "reward_id")


def holdings(vouchers: DataFrame) -> DataFrame:
    """Return the distinct non-null pairs of ``user_id`` and ``reward_id``."""
    return vouchers.select(*HOLDING_KEYS).dropna().distinct()


def label_training_vouchers(vouchers: DataFrame, cutoff: str | date) -> DataFrame:
    """Flag vouchers issued before the cutoff as ``is_training``.

    Vouchers with a null user, reward or issue time are dropped.
    """
    return vouchers.dropna(subset=[*HOLDING_KEYS, "issued_at"]).withColumn(
        "is_training", F.col("issued_at") < utc_literal(cutoff)
    )
