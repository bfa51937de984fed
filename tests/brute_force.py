"""Pure-Python reference implementation of the fraud rules, with hand-computed test cases."""

import random
from datetime import timedelta

from tests.support import payment
from txnlens.functions.rules import LIVE_RULES, FraudRules

NAN = float("nan")

# Each case has one user's (seconds, amount, location) in arrival order and the expected flags (N=NORMAL, F=FRAUD).
CASES = {
    "the threshold itself passes": ([(0, 5000, "A"), (1, 5000.01, "A")], "NF"),
    "a move after exactly the gap fails": ([(0, 10, "A"), (600, 10, "B")], "NF"),
    "a microsecond later it passes": ([(0, 10, "A"), (600.000001, 10, "B")], "NN"),
    "coming home is no second move": (
        [(0, 10, "A"), (60, 10, "B"), (120, 10, "A")],
        "NFN",
    ),
    "staying abroad": (
        [(0, 10, "A"), (60, 10, "B"), (120, 10, "B"), (601, 10, "B"), (660, 10, "A")],
        "NFFNF",
    ),
    "a normal payment renews the anchor": (
        [(0, 10, "A"), (500, 10, "A"), (1000, 10, "B")],
        "NNF",
    ),
    "a flagged one does not": (
        [(0, 10, "A"), (500, 6000, "A"), (1000, 10, "B")],
        "NFN",
    ),
    "a flagged first payment leaves no anchor": ([(0, 6000, "A"), (60, 10, "B")], "FN"),
    "both rules at once": ([(0, 10, "A"), (60, 6000, "B")], "NF"),
    "the first place is trusted": (
        [(0, 10, "C"), (60, 10, "A"), (300, 10, "A"), (601, 10, "A")],
        "NFFN",
    ),
    "late from elsewhere fails however old": ([(86400, 10, "A"), (0, 10, "B")], "NF"),
    "late from home turns the anchor back": (
        [(3600, 10, "A"), (0, 10, "A"), (3660, 10, "B")],
        "NNN",
    ),
    "two places at one instant": ([(0, 10, "A"), (0, 10, "B")], "NF"),
    "no location is another location": ([(0, 10, "A"), (60, 10, None)], "NF"),
    "an anchor without location blocks nothing": (
        [(0, 10, "A"), (700, 10, None), (760, 10, "B")],
        "NNN",
    ),
    "nor does an empty one": ([(0, 10, ""), (60, 10, "B")], "NN"),
    "case matters": ([(0, 10, "A"), (60, 10, "a")], "NF"),
    "missing amounts are not high": (
        [(0, None, "A"), (60, NAN, "A"), (120, 10, "B")],
        "NNF",
    ),
    "infinity is": ([(0, float("inf"), "A"), (1, float("-inf"), "A")], "FN"),
}


def build_case_payments() -> list[dict]:
    """Build one table with a user per case, interleaved so that any batch boundary splits some cases."""
    return [
        payment(
            step * 100 + user_id,
            seconds,
            user_id=user_id,
            amount=amount,
            location=location,
        )
        for user_id, (rows, _) in enumerate(CASES.values())
        for step, (seconds, amount, location) in enumerate(rows)
    ]


def assert_case_flags(flags: dict[int, str]) -> None:
    actual = {
        name: "".join(
            flags[txn_id][0] for txn_id in sorted(flags) if txn_id % 100 == user_id
        )
        for user_id, name in enumerate(CASES)
    }
    assert actual == {name: expected for name, (_, expected) in CASES.items()}


def generate_random_payments(
    seed: int, users: int = 12, payments_per_user: int = 150
) -> list[dict]:
    """Generate payments for varied user profiles, including zero gaps, rarely repeated locations and high amounts."""
    rng, rows = random.Random(seed), []
    for user_id in range(users):
        locations = rng.choice(
            [
                ["A", "B"],
                ["A"] * 8 + ["B", "", None],
                [f"P{n}" for n in range(500)],
                ["A", "", None],
            ]
        )
        interval = rng.choice([0, 10, 100, 400])
        jitter = rng.choice([0, 0, 900])
        high_amount_rate = rng.choice([0, 0.2, 0.95])
        elapsed = 0
        for step in range(payments_per_user):
            elapsed += rng.randrange(4) * interval
            amount = (
                rng.choice([3000.0, 6000.0, 9000.0])
                if rng.random() < high_amount_rate
                else 10.0
            )
            row = payment(
                step * users + user_id,
                elapsed,
                user_id=user_id,
                amount=amount,
                location=rng.choice(locations),
            )
            rows.append(
                row
                | {
                    "timestamp": row["timestamp"]
                    + timedelta(seconds=rng.randint(-1, 1) * jitter)
                }
            )
    return rows


def reference_score(
    payments: list[dict],
    order: tuple[str, ...],
    rules: FraudRules = LIVE_RULES,
    idle_limit: timedelta | None = None,
) -> dict[int, tuple[str, int | None]]:
    """Return each transaction's fraud flag and the ID of its anchor (the user's last normal payment), if any."""
    anchors, last_seen, results = {}, {}, {}
    for row in sorted(payments, key=lambda row: [row[name] for name in order]):
        user_id = row["user_id"]
        if (
            idle_limit
            and row["received_at"] - last_seen.get(user_id, row["received_at"])
            > idle_limit
        ):
            anchors.pop(user_id, None)
        last_seen[user_id] = row["received_at"]
        anchor = anchors.get(user_id)
        is_impossible_travel = (
            anchor
            and anchor["location"] not in (None, "", row["location"])
            and row["timestamp"] - anchor["timestamp"] <= rules.max_gap
        )
        is_fraud = is_impossible_travel or (row["amount"] or 0) > rules.threshold
        results[row["txn_id"]] = (
            "FRAUD" if is_fraud else "NORMAL",
            anchor and anchor["txn_id"],
        )
        if not is_fraud:
            anchors[user_id] = row
    return results


def reference_fraud_flags(
    payments: list[dict], order: tuple[str, ...], **options
) -> dict[int, str]:
    return {
        txn_id: flag
        for txn_id, (flag, _) in reference_score(payments, order, **options).items()
    }
