"""Column expressions for the two fraud rules and the resulting fraud flag.

A user's *anchor* is their latest payment classified as NORMAL, which gives their last trusted
location and timestamp.
"""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnan, lit, when

from txnlens.functions.times import micros, micros_between

NORMAL = "NORMAL"
FRAUD = "FRAUD"


@dataclass(frozen=True)
class FraudRules:
    """The maximum allowed amount, and the time gap within which a country change is impossible travel."""

    threshold: float = 5000
    max_gap: timedelta = timedelta(minutes=10)


LIVE_RULES = FraudRules()
# Stricter rules that assume a country change requires a flight.
WIDE_GAP_RULES = FraudRules(max_gap=timedelta(hours=6))


def is_non_empty(col_name: str) -> Column:
    """True if the column is neither null nor empty."""
    return col(col_name).isNotNull() & (col(col_name) != "")


def known_location() -> Column:
    """Return the location, or null if it is empty."""
    return when(is_non_empty("location"), col("location"))


def is_scorable() -> Column:
    """True if both ``user_id`` and ``timestamp`` are non-null."""
    return col("user_id").isNotNull() & col("timestamp").isNotNull()


def is_high_value(rules: FraudRules = LIVE_RULES) -> Column:
    """True if ``amount`` is strictly above the threshold. False for null and NaN."""
    return coalesce((col("amount") > rules.threshold) & ~isnan("amount"), lit(False))


def is_impossible_location(
    anchor_location_col: str, anchor_time_col: str, rules: FraudRules = LIVE_RULES
) -> Column:
    """True if the location differs from a known anchor location and at most ``max_gap`` has elapsed.

    The time difference is signed, so a payment from another location that predates the anchor always matches.
    """
    location_changed = is_non_empty(anchor_location_col) & ~col("location").eqNullSafe(
        col(anchor_location_col)
    )
    within_max_gap = micros_between(anchor_time_col, "timestamp") <= micros(
        rules.max_gap
    )
    return coalesce(location_changed & within_max_gap, lit(False))


def compute_fraud_flag(high_value: Column, impossible_location: Column) -> Column:
    """Return FRAUD if either rule fires, else NORMAL."""
    return when(high_value | impossible_location, FRAUD).otherwise(NORMAL)


def is_validated() -> Column:
    """True if ``fraud_flag`` is exactly NORMAL."""
    return col("fraud_flag").eqNullSafe(NORMAL)


def is_flagged() -> Column:
    """True if ``fraud_flag`` is not NORMAL. Includes null, so unvalidated payments are never trusted."""
    return ~is_validated()
