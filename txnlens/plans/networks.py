"""Graph analysis of accounts linked by identical charges made in the same minute."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, monotonically_increasing_id

from txnlens.functions.numbers import is_charge
from txnlens.functions.rules import is_non_empty, is_scorable
from txnlens.functions.times import MINUTE, window_start
from txnlens.operators.components import connected_components
from txnlens.operators.joins import join_totals
from txnlens.operators.ledger import current_payments, labels
from txnlens.operators.neighbours import Neighbourhoods
from txnlens.sources import tables
from txnlens.workspace import materialize

CHARGE_KEYS = ["amount", "merchant_category", "location", "minute"]


def shared_charges(payments: DataFrame) -> DataFrame:
    """Return one row per user and charge, for charges shared by multiple users.

    The columns are ``node`` (user id), ``group`` (charge group id), ``size`` (number of users in
    the group) and ``least`` (minimum user id in the group).
    """
    minute = window_start("timestamp", MINUTE)
    charges = materialize(
        payments.withColumn("minute", minute)
        .select("user_id", *CHARGE_KEYS)
        .distinct(),
        "charges",
    )
    groups = (
        charges.groupBy(CHARGE_KEYS)
        .agg(count("*").alias("size"), F.min("user_id").alias("least"))
        .filter(col("size") > 1)
        .withColumn("group", monotonically_increasing_id())
    )
    # Materialize the non-deterministic ids before use so that a task retry cannot change them.
    members = charges.join(materialize(groups, "groups"), CHARGE_KEYS)
    return members.select(col("user_id").alias("node"), "group", "size", "least")


def find_rings(ledger: DataFrame) -> DataFrame:
    """Find the connected components of users linked by identical flagged charges."""
    has_category_and_location = is_non_empty("merchant_category") & is_non_empty(
        "location"
    )
    payments = current_payments(ledger, "amount", "merchant_category", "location")
    flagged = payments.filter(col("flagged") & is_charge() & has_category_and_location)
    # An edge from each user to the group's minimum user id gives the same components as all pairwise edges.
    return connected_components(shared_charges(flagged).select("node", "least")).toDF(
        "user_id", "ring_id", "ring_size"
    )


def propagate_risk(
    payments: DataFrame,
    reviews: DataFrame,
    amount_threshold: float = 2500,
    tolerance: float = 1e-9,
) -> DataFrame:
    """Score each linked user as the average of their own risk and their neighbours' mean risk.

    The linear system is solved by Chebyshev iteration (Golub and Varga, 1961). Averaging has a contraction
    factor of 1/2, so each iteration gains more than half a digit of accuracy on any graph.
    """
    payments = payments.filter(is_scorable())
    graph = Neighbourhoods.of(
        shared_charges(
            payments.filter(is_charge() & (col("amount") > amount_threshold))
        )
    )
    own_risk = (
        payments.select("txn_id", "user_id")
        .dropDuplicates(["txn_id"])
        .join(labels(reviews), "txn_id")
        .groupBy(col("user_id").alias("node"))
        .agg(((count_if("label") + 1) / (count("*") + 2)).alias("own_risk"))
    )
    neighbourhood_sizes = graph.totals(
        graph.nodes.select("node", lit(1).alias("value"))
    )
    degrees = (
        join_totals(graph.nodes, neighbourhood_sizes, "twin")
        .withColumn("neighbour_count", col("total") - 1)
        .drop("total")
    )
    initial = degrees.join(own_risk, "node", "left").fillna(0.5, ["own_risk"])
    users = materialize(
        initial.withColumns({"risk": col("own_risk"), "earlier_risk": col("own_risk")}),
        "risk",
    )

    num_steps = math.ceil(math.acosh(1 / tolerance) / math.acosh(2))
    for step in range(1, num_steps + 1):
        weight = (
            1
            if step == 1
            else 4
            * math.cosh((step - 1) * math.acosh(2))
            / math.cosh(step * math.acosh(2))
        )
        users = materialize(_average_with_neighbours(users, graph, weight), "risk")
    return users.select(
        col("node").alias("user_id"), "neighbour_count", "own_risk", "risk"
    )


def _average_with_neighbours(
    users: DataFrame, graph: Neighbourhoods, weight: float
) -> DataFrame:
    """Run one Chebyshev iteration, scaling the step from ``earlier_risk`` to the plain average by ``weight``."""
    with_totals = join_totals(
        users, graph.totals(users.select("node", col("risk").alias("value"))), "twin"
    )
    averaged = (
        col("own_risk") + (col("total") - col("risk")) / col("neighbour_count")
    ) / 2
    risk = col("earlier_risk") + (averaged - col("earlier_risk")) * weight
    return with_totals.withColumns({"risk": risk, "earlier_risk": col("risk")}).drop(
        "total"
    )


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fraud rings in the ledger, each identified by its minimum user id."""
    return find_rings(tables.ledger(spark, data_dir))


def fraud_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate risk scores from users with confirmed fraud to their linked accounts."""
    return propagate_risk(
        tables.history(spark, data_dir), tables.reviews(spark, data_dir)
    )
