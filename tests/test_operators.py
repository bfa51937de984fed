import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, last, least, lit, when

from tests.support import (
    assert_tables_equal,
    time_at,
    collect_by_key,
    make_df,
    payment,
    get_physical_plan,
    records,
)
from txnlens import schemas
from txnlens.operators import intervals, joins, timeline
from txnlens.operators.components import connected_components
from txnlens.operators.neighbours import Neighbourhoods
from txnlens.operators.timeline import SLICE, Timeline


def make_skewed_df(spark, num_rows: int):
    """Build a skewed DataFrame with many tied times, where half of the rows have key 0 and a sixth have a null key."""
    key = when(col("id") % 2 == 0, 0).when(col("id") % 3 > 0, col("id") % 97)
    value = when(col("id") % 5 == 0, F.hash("id") % 100)
    return spark.range(num_rows).withColumns(
        {"key": key, "time": F.hash("id", lit(1)) % 2, "v": value}
    )


@pytest.mark.parametrize(
    ("method", "last_row"), [("before", -1), ("overall", Window.unboundedFollowing)]
)
def test_sliced_aggregates_match_native_window(harsh, method, last_row):
    df, v = make_skewed_df(harsh, 3000), col("v")
    key_timeline = Timeline.of(df, ["key"], ["time", "id"])
    timeline_aggs = [
        timeline.count(),
        timeline.total(v),
        timeline.greatest(v),
        timeline.earliest(v),
        timeline.latest(v),
    ]
    actual_df = getattr(key_timeline, method)(
        df, **dict(zip("abcde", timeline_aggs, strict=True))
    )
    window = (
        Window.partitionBy("key")
        .orderBy("time", "id")
        .rowsBetween(Window.unboundedPreceding, last_row)
    )
    native_aggs = [
        count("*"),
        F.sum(v),
        F.max(v),
        first(v, ignorenulls=True),
        last(v, ignorenulls=True),
    ]
    expected_df = df.withColumns(
        {name: agg.over(window) for name, agg in zip("abcde", native_aggs, strict=True)}
    )
    assert key_timeline.most_cuts > 50
    assert_tables_equal(key_timeline.unsliced(actual_df), expected_df.fillna(0, ["b"]))


def test_hot_key_is_split_evenly_despite_tied_times(spark):
    df = make_skewed_df(spark, 2_000_000)
    key_timeline = Timeline.of(df, ["key"], ["time", "id"])
    slice_counts = records(key_timeline.sliced(df).groupBy("key", SLICE).count())
    assert max(row["count"] for row in slice_counts) < 2 * timeline.MIN_SLICE_ROWS
    assert {row["key"] for row in slice_counts if row[SLICE] > 0} == {0, None}


def test_split_count_is_bounded_regardless_of_slice_size(harsh, monkeypatch):
    monkeypatch.setattr(timeline, "MAX_CUTS", 16)
    assert (
        4
        <= Timeline.of(make_skewed_df(harsh, 100_000), ["key"], ["id"]).most_cuts
        <= 16
    )


def test_small_or_unskewed_tables_are_not_split(spark):
    assert not Timeline.of(make_skewed_df(spark, 1000), ["key"], ["id"]).is_cut
    assert not Timeline.of(make_skewed_df(spark, 200_000), ["id"], ["time"]).is_cut
    assert not Timeline.of(
        spark.range(2_000_000).withColumn("key", col("id") % 12), ["key"], ["id"]
    ).is_cut


def test_heavily_duplicated_rows_are_detected_and_deduplicated(harsh):
    df = harsh.range(1000).select(
        lit(1).alias("key"), least("id", lit(300)).alias("id")
    )
    key_timeline = Timeline.of(df, ["key"], ["id"])
    assert key_timeline.has_crowded_position
    assert_tables_equal(key_timeline.unsliced(key_timeline.distinct(df)), df.distinct())


def test_key_skewed_only_by_duplicates_is_not_split(spark):
    df = spark.range(900_000).select(
        lit(1).alias("key"), least("id", lit(300)).alias("id")
    )
    key_timeline = Timeline.of(df, ["key"], ["id"])
    assert key_timeline.has_crowded_position and not key_timeline.is_cut
    assert key_timeline.distinct(df).count() == 301


@pytest.mark.parametrize("limit", [2, 1000])
def test_lookup_collects_and_broadcasts_ids_only_within_limit(
    harsh, monkeypatch, limit
):
    for name, value in {
        "MAX_BROADCAST_IDS": limit,
        "MAX_LISTED_IDS": limit,
        "MAX_PUSHED_RANGES": 3,
    }.items():
        monkeypatch.setattr(joins, name, value)
    lookup = joins.Lookup.of(
        harsh.createDataFrame([(n,) for n in (1, 3, 3, 40, None, 90, 92)], "id long"),
        "id",
    )
    assert lookup.ranges == ([(1, 92)] if limit == 2 else [(1, 3), (40, 40), (90, 92)])
    filtered_df = lookup.narrow(harsh.range(100))
    assert ("Broadcast" in get_physical_plan(filtered_df)) == (limit > 2)
    assert sorted(row.id for row in filtered_df.collect()) == [1, 3, 40, 90, 92]


@pytest.mark.parametrize("broadcast_limit", [0, intervals.MAX_BROADCAST_CELLS])
def test_interval_join_matches_naive_range_join(spark, monkeypatch, broadcast_limit):
    monkeypatch.setattr(intervals, "MAX_BROADCAST_CELLS", broadcast_limit)
    rng = random.Random(0)
    bounds = [
        (start := rng.randrange(1000), start + rng.choice([-5, 0, 1, 10, 300]))
        for _ in range(60)
    ]
    bounds.append((-3e9, 500))
    runs = [
        {"run_id": n, "window_start": time_at(a), "window_end": time_at(b)}
        for n, (a, b) in enumerate(bounds)
    ]
    payments = [
        payment(n, second) for n, second in enumerate([*range(0, 1400, 2), -2e9])
    ] + [payment(-1, timestamp=None)]
    payments_df = make_df(spark, payments, schemas.PAYMENT)
    runs_df = make_df(spark, runs, schemas.ETL_RUN)
    joined_df = intervals.join_intervals(
        payments_df, "timestamp", runs_df, "window_start", "window_end", "left"
    )
    assert_tables_equal(
        joined_df,
        payments_df.join(
            runs_df,
            expr("window_start <= timestamp AND timestamp < window_end"),
            "left",
        ),
    )


def test_connected_components_on_chain_star_and_random_edges(harsh):
    rng = random.Random(0)
    chain = rng.sample(range(1000, 1300), 300)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((2500, leaf) for leaf in range(2000, 3000)),
        (5000, 5000),
    ]
    edges += [(rng.randrange(200), rng.randrange(200)) for _ in range(110)]
    component_by_node = defaultdict(set)
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b] | {a, b}
        component_by_node.update(dict.fromkeys(merged, merged))
    actual = records(
        connected_components(harsh.createDataFrame(edges, "a bigint, b bigint")), "node"
    )
    expected = [
        (node, min(members), len(members))
        for node, members in sorted(component_by_node.items())
        if len(members) > 1
    ]
    assert [tuple(row.values()) for row in actual] == expected


def test_neighbour_sums_count_each_neighbour_once_without_materializing_pairs(harsh):
    rng = random.Random(0)
    groups = [set(range(600)), set(range(200, 700)), set(range(0, 700, 2))]
    groups += [set(rng.sample(range(680, 720), rng.randint(2, 6))) for _ in range(60)]
    groups += [{0, rng.randrange(1, 800)} for _ in range(300)]
    groups += [{900, 901, 902, 903}] * 40
    memberships = [
        (node, group_id) for group_id, group in enumerate(groups) for node in group
    ]
    graph = Neighbourhoods.of(
        harsh.createDataFrame(memberships, "node bigint, group bigint")
    )

    weights = {
        node: rng.randrange(1000) for node in Counter(node for node, _ in memberships)
    }
    totals = graph.totals(
        harsh.createDataFrame(weights.items(), "node bigint, value bigint")
    )
    neighbourhoods = {
        node: set().union(*(group for group in groups if node in group))
        for node in weights
    }
    sums = collect_by_key(graph.nodes.join(totals, "twin"), "node", "total")
    assert sums == {
        node: sum(weights[neighbour] for neighbour in neighbours)
        for node, neighbours in neighbourhoods.items()
    }
    assert graph.terms.count() < 4 * len(memberships)


@pytest.mark.parametrize("nodes", [800, 3200])
def test_terms_per_node_are_bounded_for_large_overlapping_groups(spark, nodes):
    rng = random.Random(0)
    memberships = [
        (node, group) for node in range(nodes) for group in rng.sample(range(40), 5)
    ]
    graph = Neighbourhoods.of(
        spark.createDataFrame(memberships, "node bigint, group bigint")
    )
    assert (
        max(
            collect_by_key(
                graph.terms.groupBy("twin").count(), "twin", "count"
            ).values()
        )
        <= 2**5 - 1
    )
