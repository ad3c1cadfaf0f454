"""Tests comparing operators with brute-force reference implementations on random, skewed data."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lag, lead, lit, row_number, when

from clinicflow.operators import calendar, frequent, joins, ordered
from clinicflow.operators.anchored import assign_anchored_windows, get_final_state
from clinicflow.operators.components import connected_components
from clinicflow.operators.near_matches import find_pairs_within_one_edit
from clinicflow.operators.pagerank import pagerank
from tests.support import (
    assert_results_equal,
    create_df,
    get_query_plan,
    collect_sorted_rows,
    capture_write_plans,
)

SKEWED_KEYS = ["hot"] * 6 + [None] * 4 + ["", "a", "é", "😀"]


@pytest.mark.parametrize(
    "keys", [[], ["key"], ["place"]], ids=["global", "hot", "all small"]
)
def test_scan_matches_window_functions(spark, keys):
    rng = random.Random(1)
    values = [None, *range(-5, 50)]
    df = create_df(
        spark,
        [
            (rng.choice(SKEWED_KEYS), rng.choice(values), n, rng.choice(values))
            for n in range(900)
        ],
        "key string, place int, id int, value bigint",
    )
    window = Window.partitionBy(*keys).orderBy("place", "id")
    expected_df = df.withColumns(
        {
            "position": row_number().over(window).cast("bigint") + 10,
            "total": coalesce(F.sum("value").over(window), lit(0)),
            "lowest": F.min("value").over(window),
            "highest": F.max("value").over(
                window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "previous": lag("value").over(window),
            "following": lead("value").over(window),
        }
    )
    actual_df = ordered.scan(
        df,
        ["place", "id"],
        keys,
        position=ordered.position(after=10),
        total=ordered.total("value"),
        lowest=ordered.lowest("value"),
        highest=ordered.preceding_max("value"),
        previous=ordered.previous("value"),
        following=ordered.following("value"),
    )
    assert_results_equal(actual_df, expected_df)


def test_blocks_split_hot_key_with_skewed_sort_values(spark):
    df = spark.range(300_000).select(
        when(col("id") % 3 == 0, -1).otherwise(col("id") % 5_000).alias("key"),
        (col("id") * col("id") * col("id")).alias("place"),
    )
    blocks_df = ordered.BlockOrdering(df, ["place"], ["key"]).with_block(df)
    assert (
        blocks_df.groupBy("key", ordered.BLOCK_COLUMN)
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 15_000
    )


def _compute_expected_windows(events, length_ms):
    state, result = {}, []
    for key, offset, event_ms in sorted(events, key=lambda event: event[1]):
        total, start_ms, count = state.get(key, (0, event_ms, 0))
        if event_ms - start_ms > length_ms:
            start_ms, count = event_ms, 0
        state[key] = (total + 1, start_ms, count + 1)
        result.append((offset, *state[key]))
    return result


def _generate_random_events(seed, keys):
    """Generate events with bursts, gaps, ties and out-of-order times, starting before the epoch."""
    rng = random.Random(seed)
    event_ms = -700
    events = []
    for offset in range(2_500):
        event_ms += (
            rng.choice([0, 0, 1, 1, 2, 3])
            if rng.random() < 0.99
            else rng.randrange(300)
        )
        events.append(
            (rng.choice(keys), offset, event_ms - rng.choice([0] * 9 + [4, 200]))
        )
    return events


_EVENTS_SCHEMA = "key string, offset bigint, event_ms bigint"
_COUNTER_COLUMNS = ("offset", "total_events", "window_start_ms", "window_count")


@pytest.mark.parametrize(
    ("length", "keys"), [(1, []), (10, []), (7, ["key"]), (900, ["key"]), (10**7, [])]
)
def test_anchored_windows_match_sequential_reference(spark, length, keys):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "17")
    events = _generate_random_events(length, SKEWED_KEYS if keys else ["only"])
    df = create_df(session, events, _EVENTS_SCHEMA)
    windowed_df = assign_anchored_windows(
        df, ordered.BlockOrdering(df, ["offset"], keys), length
    )
    assert collect_sorted_rows(
        windowed_df.select(*_COUNTER_COLUMNS)
    ) == _compute_expected_windows(events, length)


@pytest.mark.parametrize(
    "length", [700, 10**7], ids=["opening windows", "inside open windows"]
)
def test_anchored_windows_resume_from_previous_state(harsh_spark, length):
    events = _generate_random_events(5, SKEWED_KEYS)
    df = create_df(harsh_spark, events, _EVENTS_SCHEMA)
    ordering = ordered.BlockOrdering(df, ["offset"], ["key"])
    first_df = assign_anchored_windows(df.filter("offset < 1200"), ordering, length)
    state_df = get_final_state(first_df, ["key"])
    second_df = assign_anchored_windows(
        df.filter("offset >= 1200"), ordering, length, state_df
    )
    assert collect_sorted_rows(
        first_df.union(second_df).select(*_COUNTER_COLUMNS)
    ) == _compute_expected_windows(events, length)


def test_anchored_windows_with_half_the_events_in_one_millisecond(harsh_spark):
    events = [("only", offset, min(offset, 30_000)) for offset in range(60_000)]
    df = create_df(harsh_spark, events, _EVENTS_SCHEMA)
    windowed_df = assign_anchored_windows(
        df, ordered.BlockOrdering(df, ["event_ms", "offset"]), 20_000
    )
    assert collect_sorted_rows(
        windowed_df.select(*_COUNTER_COLUMNS)
    ) == _compute_expected_windows(events, 20_000)


@pytest.fixture(scope="module")
def skewed_pair(harsh_spark):
    join_key = expr("CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END")
    fact_df = harsh_spark.range(120_000).withColumn("key", join_key)
    lookup_df = harsh_spark.range(40).select(
        col("id").alias("key"), (-col("id")).alias("detail")
    )
    return fact_df, lookup_df


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_salts_hot_keys_and_matches_plain_join(skewed_pair, how):
    fact_df, lookup_df = skewed_pair
    joined_df = joins.lookup_join(
        fact_df, lookup_df, ["key"], spread_by=["id"], how=how
    )
    assert "_salt" in get_query_plan(joined_df)
    assert_results_equal(joined_df, fact_df.join(lookup_df, "key", how))


def test_one_to_many_join_keeps_unmatched_parents_once(skewed_pair):
    children_df, parents_df = skewed_pair
    joined_df = joins.join_one_to_many(
        parents_df, children_df, ["key"], spread_by=["key"]
    )
    assert_results_equal(
        joined_df.select("key", "detail", "id"),
        parents_df.join(children_df, "key", "left"),
    )


def test_fill_gaps_handles_large_gaps(spark):
    counts_by_day = {-3: 1, -2: 2, 9_000: 3}
    filled_df = calendar.fill_gaps(
        create_df(spark, list(counts_by_day.items()), "day int, n int"), "day"
    )
    assert collect_sorted_rows(filled_df) == [
        (day, counts_by_day.get(day)) for day in range(-3, 9_001)
    ]


def test_merged_summary_stays_within_size_and_error_bounds(spark):
    rng, max_counters = random.Random(2), 9
    summary, exact_counts = [], Counter()
    for _ in range(4):
        batch = [str(int(rng.paretovariate(0.6))) for _ in range(500)]
        exact_counts.update(batch)
        counts_df = create_df(
            spark, summary + [(item, 1) for item in batch], "item string, n bigint"
        )
        summary = collect_sorted_rows(
            frequent.merge_counts(counts_df, "item", "n", max_counters)
        )
        assert len(summary) <= max_counters
    estimates = dict(summary)
    for item, count in exact_counts.items():
        assert (
            0
            <= count - estimates.get(item, 0)
            <= exact_counts.total() / (max_counters + 1)
        )


def _edit_distance(a, b):
    costs = list(range(len(b) + 1))
    for i, x in enumerate(a, start=1):
        prev_costs, costs = costs, [i]
        for j, y in enumerate(b, start=1):
            costs.append(
                min(costs[-1] + 1, prev_costs[j] + 1, prev_costs[j - 1] + (x != y))
            )
    return costs[-1]


def test_fuzzy_matching_matches_all_pairs_comparison(spark):
    rng = random.Random(3)
    records = [
        (
            n,
            rng.choice([0.0, -0.0, 2.5]),
            "".join(rng.choices("aé😀", k=rng.randrange(7))),
        )
        for n in range(400)
    ]
    expected = [
        (a, b, distance)
        for (a, block_a, text_a), (b, block_b, text_b) in combinations(records, 2)
        if block_a == block_b and (distance := _edit_distance(text_a, text_b)) <= 1
    ]
    df = create_df(spark, records, "id int, block double, text string")
    assert (
        collect_sorted_rows(find_pairs_within_one_edit(df, tile_records=5)) == expected
    )


@pytest.mark.parametrize("edges_per_task", [400, 1_000_000])
def test_connected_components_on_long_chains_and_star_graph(spark, edges_per_task):
    rng = random.Random(4)
    nodes = [f"n{number}" for number in rng.sample(range(10**6), 33_000)]
    chains = [nodes[:2_000], nodes[2_000:2_002], nodes[2_002:3_000]]
    star = nodes[3_000:]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    edges += [(star[0], leaf) for leaf in star] + edges[:50]
    components = {min(members): members for members in [*chains, star]}
    expected = sorted(
        (node, component_id)
        for component_id, members in components.items()
        for node in members
    )
    actual_df = connected_components(
        create_df(spark, edges, "a string, b string"), edges_per_task
    )
    assert collect_sorted_rows(actual_df) == expected


def solve_pagerank(nodes, edges, damping=0.85):
    """Compute the PageRank fixed point by solving the linear system directly."""
    index = {node: i for i, node in enumerate(nodes)}
    weights = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in edges.items():
        weights[index[source], index[target]] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition = damping * (weights / weights.sum(axis=1, keepdims=True)).T
    teleport = np.full(len(nodes), (1 - damping) / len(nodes))
    return dict(zip(nodes, np.linalg.solve(np.eye(len(nodes)) - transition, teleport)))


def test_pagerank_converges_with_dangling_and_isolated_nodes(spark):
    rng = random.Random(5)
    nodes = list(range(25))
    edges = defaultdict(int)
    for _ in range(400):
        edges[rng.randrange(20), rng.randrange(2, 23)] += 1
    edge_rows = [(*pair, weight) for pair, weight in edges.items()]
    scores_df = pagerank(
        create_df(spark, [(node,) for node in nodes], "node int"),
        create_df(spark, edge_rows, "source int, target int, weight int"),
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        solve_pagerank(nodes, edges), abs=1e-9
    )


def test_pagerank_iterations_do_not_broadcast(spark, monkeypatch):
    nodes = [0, 1, 2]
    edges = {(0, 1): 2, (0, 2): 1, (1, 0): 1}
    plans = capture_write_plans(monkeypatch)
    scores_df = pagerank(
        create_df(spark, [(node,) for node in nodes], "node int"),
        create_df(
            spark,
            [(*pair, n) for pair, n in edges.items()],
            "source int, target int, weight int",
        ),
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        solve_pagerank(nodes, edges), abs=1e-9
    )
    iteration_plans = [plan for plan in plans if "score#" in plan and "share#" in plan]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)
