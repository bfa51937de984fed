"""Monetary and percentage calculations that are deterministic regardless of partitioning."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, lit, rint, when


def is_finite(amount: Column | str = "amount") -> Column:
    """True unless the amount is null, NaN or infinite. Spark sorts NaN above infinity."""
    return coalesce(F.abs(amount) < float("inf"), lit(False))


def finite_or_null(amount: str = "amount") -> Column:
    """Return the amount, or null if it is NaN or infinite."""
    return when(is_finite(amount), col(amount))


def is_charge(amount: str = "amount") -> Column:
    """True for a positive finite amount, which excludes refunds. Written to allow Parquet predicate pushdown."""
    return (col(amount) > 0) & (col(amount) < float("inf"))


def cents(amount: str = "amount") -> Column:
    """Return a finite amount in cents, otherwise null.

    Amounts with up to two decimals become whole numbers. Doubles add those exactly up to 2^53, so sums
    below 90 trillion do not depend on row order. Higher-precision amounts keep their fractional cents.
    """
    scaled = col(amount) * 100
    rounded = rint(scaled)
    return when(
        is_finite(amount), when(rounded / 100 == col(amount), rounded).otherwise(scaled)
    )


def total_cents(where: Column | None = None) -> Column:
    """Sum the finite amounts of rows matching ``where``, in cents; 0 if there are none."""
    return coalesce(F.sum(cents() if where is None else when(where, cents())), lit(0.0))


def total_amount(where: Column | None = None) -> Column:
    """Return the ``total_cents`` aggregate in currency units."""
    return total_cents(where) / 100


def percentage(part: Column, total: Column) -> Column:
    """Return ``100 * part / total`` rounded half to even to two decimals, or 0 if the total is 0.

    The counts use integer division because floating-point error can cause a tie to round in the
    wrong direction.
    """
    scaled = part.cast("bigint") * 10_000
    basis_points = call_function("div", scaled, total)
    excess_over_half = scaled % total * 2 - total
    round_up = (excess_over_half > 0) | (
        (excess_over_half == 0) & (basis_points % 2 == 1)
    )
    return when(total > 0, (basis_points + round_up.cast("bigint")) / 100).otherwise(
        0.0
    )
