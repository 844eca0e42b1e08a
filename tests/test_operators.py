"""Tests for operators against brute-force results. Low thresholds exercise the skew handling."""

import statistics
from collections import Counter
from itertools import accumulate, combinations_with_replacement
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stampcard.functions.requests import is_issue
from stampcard.operators.asof import latest_event_within, max_before
from stampcard.operators.components import connected_components
from stampcard.operators.cooccurrence import count_shared_users, find_top_partners
from stampcard.operators.duplicates import find_new_rows
from stampcard.operators.markov import compute_success_probability
from stampcard.operators.median import exact_median
from stampcard.operators.ranking import rank_all
from stampcard.operators.sessions import (
    SESSION_KEY,
    SessionGap,
    aggregate_activity_runs,
    aggregate_activity_slots,
    assign_sessions,
    sessionize,
    sessions,
    tag_sessions,
)
from stampcard.operators.skew import find_hot_keys
from stampcard.plans import duckdb_sql
from stampcard.plans.transactions import build_status_history
from stampcard.session import temporary_settings
from stampcard.sources.schemas import HTTP_LOG
from stampcard.sources.warehouse import Warehouse
from tests import brute_force
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    create_df,
    make_issue_request,
    make_other_request,
)

USER_ITEM_SCHEMA = "user_id string, item bigint"


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    gap=st.builds(
        SessionGap, st.sampled_from([1, 7, 60, 300, 1000, 21600]), st.booleans()
    ),
    pauses=st.lists(
        st.sampled_from([0, 0.25, 0.999, 1, 1.001, 2]), min_size=20, max_size=80
    ),
)
def test_session_boundaries_match_brute_force(spark, gap, pauses):
    offsets = accumulate(pause * gap.seconds for pause in pauses)
    requests = [
        make_other_request(user, offset)
        for offset in offsets
        for user in ("ann", "", None)
    ]
    expected = [
        (rows[0][3], rows[0][0], rows[-1][0], len(rows))
        for rows in brute_force.sessions(requests, gap.seconds, gap.inclusive)
    ]
    log_df = create_df(spark, requests, HTTP_LOG)
    assert_rows_equal(sessions(log_df, gap), expected)
    runs_by_session = assign_sessions(
        aggregate_activity_runs(log_df, gap=gap), gap
    ).groupBy(*SESSION_KEY)
    assert_rows_equal(
        runs_by_session.agg(F.max("last_time"), F.sum("requests")), expected
    )


def test_continuous_activity_aggregates_to_few_rows_per_day(spark):
    events_df = spark.range(86_400).selectExpr(
        "'kiosk' AS user_id",
        "TIMESTAMP_NTZ '2019-08-05' + id * INTERVAL 1 SECOND AS event_time",
    )
    assert aggregate_activity_slots(events_df).count() == 288
    assert aggregate_activity_runs(events_df).count() == 6


def test_tag_sessions_joins_filtered_slots_but_uses_all_requests_for_bounds(spark):
    requests = [
        make_other_request("ann", 0),
        make_other_request("ann", 300),
        make_issue_request("ann", 600, 51),
        make_other_request("ann", 900),
    ]
    log_df = create_df(spark, requests, HTTP_LOG)
    tagged_df = tag_sessions(log_df, log_df, among=is_issue())
    bounds_df = tagged_df.select("event_time", "session_start", "session_end")
    assert_rows_equal(bounds_df, [(at(600), at(0), at(900))])


def test_session_gap_must_be_positive():
    with pytest.raises(ValueError, match="at least one second"):
        SessionGap(0)


def test_sessionize_matches_reference_sql_for_skewed_users(spark, awkward):
    sessionized_df = sessionize(
        Warehouse(spark, awkward).read("http_log"), flood_rows=9
    )
    assert_matches_sql(sessionized_df, awkward, duckdb_sql.SESSIONIZE_REQUESTS)


def test_status_history_matches_reference_sql_for_skewed_transactions(spark, awkward):
    history_df = build_status_history(
        Warehouse(spark, awkward).read("reward_transaction"), heavy_rows=4
    )
    assert_matches_sql(
        history_df.drop("next_status"), awkward, duckdb_sql.TRANSACTION_STATUS_HISTORY
    )


def test_detects_hot_keys_from_sample(spark):
    skewed_df = spark.range(90_000).selectExpr("IF(id % 3 = 0, -1, id % 5000) AS key")
    assert [row.key for row in find_hot_keys(skewed_df, ["key"])] == [-1]


@pytest.mark.parametrize("lookback", [0, 600, 1800, 1801, 7200])
def test_finds_latest_event_across_time_buckets(spark, lookback):
    rng = Random(lookback)
    rows = [
        (rng.randint(1, 3), at(600 * rng.randrange(60)), rng.random() < 0.4)
        for _ in range(150)
    ]

    def get_latest_event_time(key, as_of):
        event_times = [
            time for other_key, time, is_event in rows if is_event and other_key == key
        ]
        return max(
            (t for t in event_times if 0 <= (as_of - t).total_seconds() <= lookback),
            default=None,
        )

    timeline_df = create_df(
        spark, rows, "key bigint, time timestamp_ntz, is_event boolean"
    )
    result_df = latest_event_within(
        timeline_df, ["key"], "time", F.col("is_event"), lookback
    )
    assert_rows_equal(
        result_df,
        [(*row, get_latest_event_time(*row[:2])) for row in rows if not row[2]],
    )


def test_max_before_excludes_rows_with_equal_timestamps(spark):
    rng = Random(2)
    rows = [(at(900 * rng.randrange(40)), rng.randrange(500)) for _ in range(60)]
    expected = {
        (as_of, max((value for time, value in rows if time < as_of), default=None))
        for as_of, _ in rows
    }
    result_df = max_before(
        create_df(spark, rows, "time timestamp_ntz, value bigint"), "time", "value"
    )
    assert_rows_equal(result_df, expected)


@pytest.mark.parametrize("bin_width", [0.5, 7, 10_000])
def test_median_is_exact_for_any_bin_width(spark, bin_width):
    rng = Random(3)
    groups = {
        size: [rng.randint(-20, 40) / 2 for _ in range(size)] for size in range(1, 25)
    }
    rows = [(key, value) for key, values in groups.items() for value in [*values, None]]
    input_df = create_df(
        spark, [*rows, (None, 1.0), (99, None)], "key bigint, value double"
    )
    expected = [
        (key, float(statistics.median(values))) for key, values in groups.items()
    ]
    assert_rows_equal(exact_median(input_df, "key", "value", bin_width), expected)


def test_ranks_are_consecutive_across_partitions_of_large_group(spark):
    groups = {"large": range(900), "small": range(5), "": range(1)}
    rows = [(key, value) for key, values in groups.items() for value in values]
    input_df = create_df(spark, rows, "key string, value bigint")
    with temporary_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        ranked_df = rank_all(input_df, ["key"], [F.desc("value")])
    assert_rows_equal(
        ranked_df, [(key, value, len(groups[key]) - value) for key, value in rows]
    )


def test_connected_components_handles_long_chains_stars_and_isolated_nodes(spark):
    nodes = Random(4).sample(range(1000), 102)
    chain = nodes[:60]
    star = nodes[60:100]
    isolated = nodes[100:]
    edges = [
        *zip(chain, chain[1:]),
        *((star[0], node) for node in star),
        *zip(isolated, isolated),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, *zip(isolated))
        for node in component
    ]
    assert_rows_equal(
        connected_components(create_df(spark, edges * 2, "a bigint, b bigint")),
        expected,
    )


def test_success_probability_handles_cycles(spark):
    success_state = brute_force.SUCCESS
    exit_state = brute_force.EXIT
    transitions = Counter({(1, 2): 1, (2, 1): 2, (2, 3): 1})
    transitions.update(
        {(1, success_state): 30, (2, exit_state): 40, (3, exit_state): 1}
    )
    rows = [
        (
            state,
            None if target in (success_state, exit_state) else target,
            target == success_state,
            count,
        )
        for (state, target), count in transitions.items()
    ]
    transitions_df = create_df(
        spark, rows, "state bigint, next_state bigint, success boolean, moves bigint"
    )
    expected = brute_force.compute_success_probabilities(transitions).items()
    assert_rows_equal(compute_success_probability(transitions_df), expected)


def test_success_probability_converges_on_long_paths(spark):
    linear_chain = [(n, n + 1 if n < 4000 else None, n == 4000, 1) for n in range(4001)]
    # In a symmetric random walk, success probability is proportional to the starting position.
    random_walk = [
        (-n, -neighbor if 0 < neighbor < 40 else None, neighbor == 40, 1)
        for n in range(1, 40)
        for neighbor in (n - 1, n + 1)
    ]
    schema = "state bigint, next_state bigint, success boolean, moves bigint"
    expected = [(n, 1.0) for n in range(4001)] + [(-n, n / 40) for n in range(1, 40)]
    assert_rows_equal(
        compute_success_probability(
            create_df(spark, linear_chain + random_walk, schema)
        ),
        expected,
    )


def generate_random_baskets(user_count: int) -> dict[str, list[int]]:
    """Generate a large basket for every third user and small baskets of low IDs for the rest."""
    rng = Random(user_count)
    return {
        f"user {user}": (
            rng.sample(range(25), 3) if user % 3 else rng.sample(range(40), 14)
        )
        for user in range(user_count)
    }


def flatten_baskets(baskets: dict[str, list[int]]) -> list[tuple]:
    return [(user, item) for user, items in baskets.items() for item in items]


def test_tiled_cooccurrence_counts_each_pair_once(spark):
    baskets = generate_random_baskets(20)
    expected = Counter(
        pair
        for items in baskets.values()
        for pair in combinations_with_replacement(sorted(items), 2)
    )
    pair_counts_df = count_shared_users(
        create_df(spark, flatten_baskets(baskets), USER_ITEM_SCHEMA), tile_width=4
    )
    assert_rows_equal(
        pair_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


@pytest.mark.parametrize("users", [9, 210])
def test_top_partners_are_exact_without_expanding_the_largest_baskets(spark, users):
    user_items = flatten_baskets(generate_random_baskets(users))
    users_by_item = brute_force.group_by_key((item, user) for user, item in user_items)
    expected = []
    for item, item_users in users_by_item.items():
        shared_counts = {
            partner: len(item_users & users_by_item[partner])
            for partner in users_by_item
            if partner != item
        }
        ranked_partners = sorted(
            filter(shared_counts.get, shared_counts),
            key=lambda partner: (-shared_counts[partner], partner),
        )
        expected += [
            (
                item,
                rank,
                partner,
                shared_counts[partner],
                len(item_users),
                len(users_by_item[partner]),
            )
            for rank, partner in enumerate(ranked_partners[:3], 1)
        ]
    assert_rows_equal(
        find_top_partners(
            create_df(spark, user_items, USER_ITEM_SCHEMA), k=3, tile_width=4
        ),
        expected,
    )


def test_find_new_rows_distinguishes_null_from_empty_string(spark):
    schema = "id bigint, name string"
    incoming_df = create_df(
        spark, [(1, None), (1, ""), (1, ""), (2, "a"), (None, None)], schema
    )
    existing_df = create_df(spark, [(1, None), (2, "A"), (3, "b")], schema)
    assert_rows_equal(
        find_new_rows(incoming_df, existing_df), [(1, ""), (2, "a"), (None, None)]
    )
