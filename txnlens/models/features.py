"""Point-in-time features, using only the data available when a payment arrives."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    floor,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from txnlens.functions.numbers import finite_or_null
from txnlens.functions.text import normalize_text
from txnlens.functions.times import WEEK, timestamp_literal, minutes_between
from txnlens.operators.ledger import latest_time
from txnlens.operators.scoring import ARRIVAL_ORDER
from txnlens.operators.timeline import Timeline, count, latest, total


def log_amount() -> Column:
    """Return ``log1p`` of the absolute amount, or null if the amount is not finite."""
    return log1p(F.abs(finite_or_null()))


def amount_band() -> Column:
    """Bucket the amount into log-scale bands, each about 1.65 times the last; -1 if null or not finite."""
    return coalesce(floor(log_amount() * 2), lit(-1))


def is_held_out(history: DataFrame, holdout_period: timedelta = WEEK) -> Column:
    """Return true for payments that arrived less than ``holdout_period`` before the latest one."""
    return col("received_at") > timestamp_literal(
        latest_time(history, "received_at") - holdout_period
    )


def with_user_history(history: DataFrame) -> DataFrame:
    """Deduplicate payments and add features from each user's earlier payments, in arrival order.

    Adds ``past_count``, ``minutes_since_previous``, ``moved`` (from the previous location), ``away``
    (from the last location at which the user paid twice in a row) and ``times_usual`` (the amount
    over the user's geometric mean). All but the count are null when the required history is missing.
    """
    timeline = Timeline.of(history, ["user_id"], ARRIVAL_ORDER)
    has_user = col("user_id").isNotNull()
    location = normalize_text("location")
    with_previous = timeline.before(
        timeline.distinct(history),
        past_count=count(has_user),
        _amounts=count(has_user & log_amount().isNotNull()),
        _logs=total(log_amount()),
        _previous=latest(when(has_user, struct(location.alias("place"), "timestamp"))),
    )
    with_base = timeline.before(
        with_previous, _base=latest(when(col("_previous.place") == location, location))
    )
    return with_base.select(
        *history.columns,
        "past_count",
        F.abs(minutes_between("_previous.timestamp", "timestamp")).alias(
            "minutes_since_previous"
        ),
        (col("_previous.place") != location).alias("moved"),
        (col("_base") != location).alias("away"),
        exp(log_amount() - try_divide("_logs", "_amounts")).alias("times_usual"),
    )
