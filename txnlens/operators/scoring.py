"""Score a table of payments against both fraud rules.

Each verdict determines the anchor (the last validated payment) for the next, so scoring is
sequential per user. Most users need one shuffle, one sort and one pass. A user with too many rows
for one task (a hot key) is split into slices, and each slice's exact starting anchor is precomputed:

1. An eligible payment at the anchor's location always replaces it, so the anchor at a boundary must be
   the last eligible payment at one of the user's locations. An aggregation finds these *candidates*.
2. Each slice, in parallel, computes its final anchor for every candidate starting anchor.
3. Chaining these results across slices resolves the actual anchor at every boundary.

These steps run only on the hot keys' rows, which are materialized once, and step 3 processes one
row per slice and location.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    lead,
    lit,
    max_by,
    sequence,
    struct,
    timestamp_micros,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampType,
)

from txnlens import schemas
from txnlens.functions.rules import (
    LIVE_RULES,
    FraudRules,
    is_high_value,
    is_impossible_location,
    is_scorable,
    is_validated,
    compute_fraud_flag,
)
from txnlens.functions.times import micros
from txnlens.operators import anchor_scan
from txnlens.operators.anchor_scan import CANDIDATE, ELIGIBLE, PAYMENT, ROLE, SEED
from txnlens.operators.timeline import LAST_SLICE, SLICE, Timeline
from txnlens.workspace import materialize

EVENT_ORDER = ("timestamp", "txn_id")
ARRIVAL_ORDER = ("txn_id",)
RULE_INPUTS = ("txn_id", "user_id", "timestamp", "amount", "location")
# Each setting uses one bit of a bigint bitmask.
MAX_SETTINGS = 63

_ANCHOR_FIELDS = schemas.record(
    anchor_txn_id=LongType(), anchor_location=StringType(), anchor_time=TimestampType()
)


def user_timeline(payments: DataFrame, order: Sequence[str] = EVENT_ORDER) -> Timeline:
    """Build a timeline of scorable payments, keyed by user."""
    return Timeline.of(payments.where(is_scorable()), ["user_id"], order)


def score(
    payments: DataFrame,
    rules: FraudRules = LIVE_RULES,
    timeline: Timeline | None = None,
    anchors: DataFrame | None = None,
) -> DataFrame:
    """Score every scorable payment, dropping exact duplicates.

    Adds ``fraud_flag``, the rule results ``high_value`` and ``impossible_location``, and the
    anchor that the payment was compared with: ``anchor_txn_id``, ``anchor_location``, ``anchor_time``.
    All input columns pass through the tasks, so select only those needed.

    Args:
        timeline: Defines the scoring order. Defaults to event-time order.
        anchors: Each user's initial anchor, as returned by ``latest_anchors``.
    """
    timeline = timeline or user_timeline(payments)
    return (
        _scan(payments, [rules], timeline, anchors, _ANCHOR_FIELDS)
        .withColumn("high_value", is_high_value(rules))
        .withColumn(
            "impossible_location",
            is_impossible_location("anchor_location", "anchor_time", rules),
        )
        .withColumn(
            "fraud_flag",
            compute_fraud_flag(col("high_value"), col("impossible_location")),
        )
    )


def score_settings(
    payments: DataFrame,
    settings: Sequence[FraudRules],
    timeline: Timeline | None = None,
) -> DataFrame:
    """Score every scorable payment under several settings in one pass, tracking anchors per setting.

    Adds the bitmasks ``amount_hits`` and ``location_hits``; read them with ``rule_fired``.
    """
    if not 0 < len(settings) <= MAX_SETTINGS:
        raise ValueError(
            f"One pass takes 1 to {MAX_SETTINGS} settings, not {len(settings)}."
        )
    timeline = timeline or user_timeline(payments)
    scanned = _scan(
        payments, settings, timeline, None, schemas.record(location_hits=LongType())
    )
    return scanned.withColumn("amount_hits", _amount_hits(settings))


def rule_fired(hits: Column | str, setting_index: Column | int) -> Column:
    """Return whether the ``hits`` bitmask shows that the rule fired under the given setting."""
    return getbit(hits, lit(setting_index)) == 1


def latest_anchors(
    scored: DataFrame,
    order: Sequence[str] = ARRIVAL_ORDER,
    keys: Sequence[str] = ("user_id",),
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Return each user's latest validated payment, which is the state needed to resume scoring.

    Users without one keep their ``earlier`` anchor, whose null order columns make it sort first.
    """
    fields = {
        "anchor_txn_id": col("txn_id"),
        "prev_location": col("location"),
        "prev_time": col("timestamp"),
    }
    validated = (
        scored.where(is_validated() & is_scorable())
        .withColumns(fields)
        .select(*keys, *order, *fields)
    )
    if earlier is not None:
        validated = validated.unionByName(
            earlier.select(*keys, *fields), allowMissingColumns=True
        )
    latest_anchor = max_by(struct(*fields), struct(*order))
    return (
        validated.groupBy(*keys)
        .agg(latest_anchor.alias("anchor"))
        .select(*keys, "anchor.*")
    )


def _amount_hits(settings: Sequence[FraudRules]) -> Column:
    """Return a bitmask of the settings whose threshold the amount exceeds."""
    hits = when(lit(False), 0)
    for threshold in sorted({rules.threshold for rules in settings}, reverse=True):
        exceeded_mask = sum(
            1 << index
            for index, rules in enumerate(settings)
            if rules.threshold <= threshold
        )
        hits = hits.when(is_high_value(FraudRules(threshold)), exceeded_mask)
    return hits.otherwise(0).cast("bigint")


def _scan(
    payments: DataFrame,
    settings: Sequence[FraudRules],
    timeline: Timeline,
    anchors: DataFrame | None,
    extra_fields: StructType,
) -> DataFrame:
    """Sort each slice with its starting anchor first, then score its payments sequentially."""
    all_settings_mask = lit(2 ** len(settings) - 1).cast("bigint")
    gaps = [micros(rules.max_gap) for rules in settings]
    payments = timeline.uncrowded(payments.where(is_scorable()))
    output_schema = StructType([*payments.schema, *extra_fields])

    rows = timeline.sliced(payments).withColumns(
        {ROLE: lit(PAYMENT), ELIGIBLE: all_settings_mask - _amount_hits(settings)}
    )
    if anchors is not None:
        seeds = anchors.select(
            *timeline.keys,
            col("anchor_txn_id").alias("txn_id"),
            col("prev_location").alias("location"),
            col("prev_time").alias("timestamp"),
            lit(SEED).alias(ROLE),
            all_settings_mask.alias(ELIGIBLE),
        )
        if timeline.is_cut:
            seeds = timeline.with_last_slice(seeds).withColumn(SLICE, lit(0))
        rows = rows.unionByName(seeds, allowMissingColumns=True)
    if timeline.is_cut:
        rows = rows.unionByName(
            _anchors_at_boundaries(rows, timeline, gaps), allowMissingColumns=True
        )
    score_partition = partial(
        anchor_scan.judge, groups=timeline.groups, gaps=gaps, keep=output_schema.names
    )
    return _partition_and_sort(rows, timeline).mapInArrow(
        score_partition, output_schema.toNullable()
    )


def _partition_and_sort(rows: DataFrame, timeline: Timeline) -> DataFrame:
    return rows.repartition(*timeline.groups).sortWithinPartitions(
        *timeline.groups, ROLE, *timeline.order
    )


def _setting_bitmask(setting_col: str) -> Column:
    return call_function("shiftleft", lit(1).cast("bigint"), col(setting_col))


def _candidate_anchors(
    hot_key_rows: DataFrame, timeline: Timeline, setting_count: int
) -> DataFrame:
    """Return each slice's candidates: the time of the last preceding eligible payment per location and setting."""
    # Only the timestamp is needed, so ties on it don't matter. A scalar sort key allows hash instead of sort aggregation.
    use_scalar_key = len(timeline.order) == 1 or timeline.order[0] == "timestamp"
    sort_key = col(timeline.order[0]) if use_scalar_key else struct(*timeline.order)
    location_window = Window.partitionBy(*timeline.keys, "setting", "location").orderBy(
        SLICE
    )
    return (
        hot_key_rows.groupBy(*timeline.groups, "location", ROLE, ELIGIBLE)
        .agg(
            F.max(sort_key).alias("position"),
            max_by("timestamp", sort_key).alias("timestamp"),
        )
        .withColumn("setting", explode(sequence(lit(0), lit(setting_count - 1))))
        .where(rule_fired(ELIGIBLE, col("setting")))
        .groupBy(*timeline.groups, "location", "setting")
        .agg(max_by("timestamp", struct(ROLE, "position")).alias("timestamp"))
        .withColumn(
            "until", coalesce(lead(SLICE).over(location_window), col(LAST_SLICE))
        )
        .where(col("until") > col(SLICE))
        .withColumn(SLICE, explode(sequence(col(SLICE) + 1, "until")))
        .withColumns({ROLE: lit(CANDIDATE), ELIGIBLE: _setting_bitmask("setting")})
        .select(*timeline.groups, "location", "timestamp", ROLE, ELIGIBLE)
    )


def _anchors_at_boundaries(
    rows: DataFrame, timeline: Timeline, gaps: Sequence[int]
) -> DataFrame:
    """Return seed rows with the starting anchor of every hot-key slice after the first."""
    groups = timeline.groups
    required_cols = dict.fromkeys(
        [*groups, *timeline.order, "txn_id", "location", "timestamp", ROLE, ELIGIBLE]
    )
    hot_key_rows = materialize(
        rows.where(col(LAST_SLICE) > 0).select(*required_cols), "busy-users"
    )
    schema = schemas.extend(
        hot_key_rows.select(groups).schema.toNullable(),
        setting=IntegerType(),
        entry=StringType(),
        txn_id=LongType(),
        location=StringType(),
        micros=LongType(),
    )
    with_candidates = hot_key_rows.unionByName(
        _candidate_anchors(hot_key_rows, timeline, len(gaps)), allowMissingColumns=True
    )
    return (
        _partition_and_sort(with_candidates, timeline)
        .mapInArrow(
            partial(
                anchor_scan.slice_exits,
                groups=groups,
                gaps=gaps,
                schema=to_arrow_schema(schema),
            ),
            schema,
        )
        .repartition(*timeline.keys, "setting")
        .sortWithinPartitions(*timeline.keys, "setting", SLICE)
        .mapInArrow(
            partial(
                anchor_scan.slice_entries, groups=groups, schema=to_arrow_schema(schema)
            ),
            schema,
        )
        .select(
            *groups,
            "txn_id",
            "location",
            timestamp_micros("micros").alias("timestamp"),
            lit(SEED).alias(ROLE),
            _setting_bitmask("setting").alias(ELIGIBLE),
        )
    )
