"""Tests for the generic operators, using inputs that span blocks, chunks and partitions."""

import random
from bisect import bisect_right
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from salesflow.functions.money import money_sum
from salesflow.operators.components import connected_components, strong_components
from salesflow.operators.joins import asof_join
from salesflow.operators.pairs import find_frequent_pairs
from salesflow.operators.paths import longest_path_lengths, shortest_path_lengths
from salesflow.operators.ranking import with_position
from salesflow.operators.sequences import (
    next_non_null,
    previous_non_null,
    with_window_measures,
    sum_before,
)
from tests import brute_force as bf
from tests.support import assert_rows_equal, at, make_df, settings, collect_tuples


def test_window_measures_match_brute_force_per_key(spark):
    rng = random.Random(1)
    rows = [
        (
            rng.choice(["hot", "hot", "a", None]),
            time,
            rng.choice([None, None, None, time]),
        )
        for time in rng.sample(range(-200, 200), 150)
    ]
    expected = []
    for key, time, value in rows:
        non_nulls = [v for k, _, v in rows if k == key and v is not None]
        preceding = [v for v in non_nulls if v < time]
        following = [v for v in non_nulls if v > time]
        nearest = max(preceding, default=None), min(following, default=None)
        expected.append((key, time, value, *nearest, sum(preceding)))

    result_df = with_window_measures(
        make_df(spark, "key STRING, time INT, value INT", rows),
        ["key"],
        expr("floor(time / 9)"),
        ["time"],
        before=previous_non_null("value"),
        after=next_non_null("value"),
        total=sum_before("value"),
    )
    assert_rows_equal(result_df, expected)


def test_asof_join_matches_brute_force_with_skewed_timestamps(spark):
    rng = random.Random(4)

    def generate_events(count):
        for offset in rng.sample(range(-count, count), count):
            millis = rng.choice(
                [1000, 1000, 1500, *(rng.randrange(-n, n) for n in (10**4, 10**7))]
            )
            key = rng.choice(["hot", "hot", None, f"ordinary {rng.randrange(20)}"])
            yield key, at(milliseconds=millis), offset

    facts = list(generate_events(3000))
    versions = list(generate_events(1500))
    versions_by_key = bf.group_by(
        sorted(versions, key=lambda row: row[1:]), lambda row: row[0]
    )
    expected = []
    for key, arrived_at, offset in facts:
        index = bisect_right(versions_by_key[key], arrived_at, key=lambda row: row[1])
        offsets = [None, *(row[2] for row in versions_by_key[key]), None]
        expected.append((offset, *offsets[index : index + 2]))

    schema = "key STRING, arrived_at TIMESTAMP, offset_no BIGINT"
    input_dfs = make_df(spark, schema, facts), make_df(spark, schema, versions)
    joined_df = asof_join(*input_dfs, ["key"], "last", next_match="next")
    assert_rows_equal(
        joined_df.selectExpr("offset_no", "last.offset_no a", "next.offset_no b"),
        expected,
    )


def test_positions_are_consecutive_across_partitions(spark):
    df = spark.range(5000).selectExpr("id", "IF(id % 3 = 0, 0, id % 97) AS amount")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        ranked_df = with_position(df, [desc("amount"), "id"])
    assert ranked_df.select(spark_partition_id()).distinct().count() > 1
    sorted_rows = sorted(collect_tuples(df), key=lambda row: (-row[1], row[0]))
    assert collect_tuples(ranked_df) == [
        (position, *row) for position, row in enumerate(sorted_rows, 1)
    ]


@pytest.mark.parametrize(
    ("amounts", "total"),
    [
        ([1.005], 1.01),
        ([-2.675], -2.68),
        ([0.004, 0.001], 0.01),
        ([9e12] + [0.01] * 500, 9e12 + 5),
    ],
)
def test_money_sum_is_exact_and_rounds_half_away_from_zero(spark, amounts, total):
    df = make_df(spark, "amount DOUBLE", [(amount,) for amount in amounts])
    assert collect_tuples(df.agg(money_sum("amount"))) == [(total,)]


def to_component_sets(components_df):
    groups = bf.group_by(collect_tuples(components_df), lambda row: row[1])
    return {frozenset(node for node, _ in members) for members in groups.values()}


def test_connected_components_merge_across_chunks(spark):
    chain = [(f"c{n}", f"c{n + 1}") for n in range(150)]
    star = [("hub", f"hub\0{n}") for n in range(100)]
    edges = chain + star + [("alone", "alone")]
    random.Random(2).shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "2"}):
        components_df = connected_components(
            make_df(spark, "source STRING, target STRING", edges)
        )
    subgraphs = (chain, star, [("alone",)])
    assert to_component_sets(components_df) == {
        frozenset(n for edge in graph for n in edge) for graph in subgraphs
    }


def test_strong_components_detect_cycles_across_chunks(spark):
    edges = [(1, 7), (7, 3), (3, 1), (3, 9), (9, 2), (2, 5), (5, 2), (8, 1), (5, 4)]
    rows = [(*edge, index % 2) for index, edge in enumerate(edges)]
    components_df = strong_components(
        make_df(spark, "source BIGINT, target BIGINT, chunk INT", rows)
    )
    assert {
        component
        for component in to_component_sets(components_df)
        if len(component) > 1
    } == {
        frozenset([1, 3, 7]),
        frozenset([2, 5]),
    }


def test_longest_path_spans_all_chunks(spark):
    rows = [(n, n + 1, 1, n // 100) for n in range(300)] + [(0, 300, 5, 0)]
    edges = make_df(spark, "source BIGINT, target BIGINT, weight INT, chunk INT", rows)
    assert_rows_equal(longest_path_lengths(edges), [(n, n) for n in range(301)])


def test_shortest_path_lengths_on_directed_cycle(spark):
    edges = make_df(
        spark, "source INT, target INT", [(n, (n + 1) % 9) for n in range(9)]
    )
    expected = [(a, b, (b - a) % 9) for a in range(9) for b in range(9) if a != b]
    assert_rows_equal(shortest_path_lengths(edges), expected)


def test_large_baskets_count_toward_support_without_pair_explosion(spark):
    rng = random.Random(3)
    small_baskets = [sorted(rng.sample(range(8), 3)) for _ in range(25)]
    singletons = [[item] for item in range(8, 30_000)] * 3
    large_baskets = [list(range(30_000))] * 2
    baskets = make_df(
        spark,
        "basket BIGINT, items ARRAY<INT>",
        enumerate(small_baskets + singletons + large_baskets),
    )

    pair_counts = Counter(
        pair for basket in small_baskets for pair in combinations(basket, 2)
    )
    expected = [
        (*pair, count + 2) for pair, count in pair_counts.items() if count + 2 >= 5
    ]
    assert_rows_equal(
        find_frequent_pairs(baskets, 5).select("item_a", "item_b", "together"), expected
    )
