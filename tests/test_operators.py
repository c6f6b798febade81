"""Test the operators against brute-force reference implementations in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, timedelta
from decimal import Decimal
from itertools import accumulate, combinations

import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tillhouse.operators.asof import as_of_join
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import Lookup, lookup_join, lookup_all
from tillhouse.operators.near_match import find_similar_pairs
from tillhouse.operators.numbering import (
    asc_nulls_last,
    desc_nulls_last,
    add_row_numbers,
    add_group_row_numbers,
    add_rank_and_running_total,
)
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.survivorship import upsert_max_values
from tillhouse.session import create_small_dataframe, session_settings


def test_row_numbers_follow_sort_order_across_partitions(spark, as_if_large):
    rng = random.Random(1)
    rows = [(rng.choice([None, 1, 2, 3]), i) for i in range(3000)]
    numbered_df = add_row_numbers(
        create_small_dataframe(spark, rows, "a int, b int"),
        "n",
        desc_nulls_last("a") + asc_nulls_last("b"),
        after=10,
    )
    sorted_rows = sorted(rows, key=lambda row: (-(row[0] or 0), row[1]))
    assert_same_rows(
        numbered_df.collect(),
        [(*row, row_number) for row_number, row in enumerate(sorted_rows, 11)],
    )
    assert numbered_df.select(F.spark_partition_id()).distinct().count() > 1


def test_unordered_row_numbers_are_gapless_and_stable_with_empty_partitions(spark):
    numbered_df = add_row_numbers(
        spark.range(0, 1000, 1, 10).filter("id < 100 OR id > 850"), "n"
    )
    row_number_by_id = dict(numbered_df.collect())
    assert sorted(row_number_by_id.values()) == list(range(1, 250))
    assert (
        dict(numbered_df.filter("id > 900").collect()).items()
        <= row_number_by_id.items()
    )


def test_add_row_numbers_handles_empty_input(spark):
    assert add_row_numbers(spark.range(0), "n", asc_nulls_last("id")).collect() == []


def test_skewed_group_is_numbered_across_partitions(spark, as_if_large):
    df = spark.range(2000).selectExpr(
        "CASE WHEN id % 10 > 1 THEN 'big' WHEN id % 10 = 1 THEN 'small' END AS g", "id"
    )
    group_counts, expected = Counter(), []
    for group, row_id in df.collect():
        group_counts[group] += 1
        expected.append((group, row_id, group_counts[group]))
    assert_same_rows(
        add_group_row_numbers(df, "n", ["g"], asc_nulls_last("id")).collect(), expected
    )


def test_running_totals_are_exact_across_partitions(spark, as_if_large):
    cents = [i * 37 % 1000 - 100 for i in range(2000)]
    df = create_small_dataframe(
        spark,
        [(i, value / 100) for i, value in enumerate(cents)],
        "id int, amount double",
    )
    totals_df = add_rank_and_running_total(df, asc_nulls_last("id"), "amount").select(
        "position", "running_total", "grand_total"
    )
    grand_total = Decimal(sum(cents)) / 100
    assert_same_rows(
        totals_df.collect(),
        [
            (n, Decimal(s) / 100, grand_total)
            for n, s in enumerate(accumulate(cents), 1)
        ],
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, as_if_large, how):
    key_expr = "CASE id % 4 WHEN 0 THEN 2 WHEN 1 THEN 3 WHEN 2 THEN id % 500 END AS key"
    df = spark.range(0, 20_000, 1, 4).selectExpr(key_expr, "id % 7 AS value")
    lookup_df = spark.range(0, 300, 2).selectExpr("int(id) AS key", "id * 10 AS label")
    assert_same_rows(
        lookup_join(df, lookup_df, ["key"], how).collect(),
        df.join(lookup_df, "key", how).collect(),
    )


def test_lookup_distributes_duplicate_hot_key_rows_across_partitions(
    spark, as_if_large
):
    df = spark.range(0, 120_000, 1, 64).selectExpr("if(id % 2 = 0, 0, id) AS key")
    joined_df = lookup_join(df, spark.range(120_000).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 30_000


def test_hot_key_in_single_partition_is_salted_using_spread_by_column(
    spark, as_if_large
):
    df = spark.range(0, 120_000, 1, 1).selectExpr("id", "0L AS key")
    joined_df = lookup_all(
        df, [Lookup(spark.range(10).toDF("key"), ["key"], spread_by=["id"])]
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 120_000
    assert max(partition_sizes) < 30_000


def test_measured_lookup_size_determines_join_strategy(spark, capsys):
    def get_plan(width: int) -> str:
        lookup_join(
            spark.range(10),
            spark.range(100).selectExpr("id", f"repeat('x', {width}) AS text"),
            ["id"],
        ).explain()
        return capsys.readouterr().out

    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        assert "_salt" not in get_plan(10)
        assert "_salt" in get_plan(10_000)


def test_incremental_join_does_not_shuffle_large_lookup_table(spark, capsys):
    df = spark.range(-5, 5)
    lookup_df = spark.range(100_000).selectExpr("id", "id * 2 AS label")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10kb"}):
        joined_df = lookup_join(df, lookup_df, ["id"], "left", few_rows=True)
        joined_df.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert_same_rows(
        joined_df.collect(), [(n, 2 * n if n >= 0 else None) for n in range(-5, 5)]
    )


def test_as_of_join(spark):
    rng = random.Random(2)
    days = [date(2022, 1, 1) + timedelta(offset) for offset in range(40)]
    observations = [
        (key, day, rng.random()) for key in "ab" for day in rng.sample(days[3:], 8)
    ]
    rows = [(rng.choice("abc"), rng.choice(days)) for _ in range(300)]
    joined_df = as_of_join(
        create_small_dataframe(spark, rows, "k string, day date"),
        create_small_dataframe(spark, observations, "k string, day date, value double"),
        ["k"],
        "day",
        "seen",
    )
    expected = [
        (
            key,
            day,
            *max(
                (obs[1:] for obs in observations if obs[0] == key and obs[1] <= day),
                default=(None, None),
            ),
        )
        for key, day in rows
    ]
    assert_same_rows(joined_df.select("k", "day", "seen.*").collect(), expected)


def test_upsert_preserves_surrogate_keys_and_matches_nulls(spark):
    existing_df = create_small_dataframe(
        spark,
        [(4, None, 1), (7, "", None), (9, "b", 5)],
        "key bigint, name string, value int",
    )
    updates_df = create_small_dataframe(
        spark,
        [(None, 2), ("", None), ("b", 3), ("z", None), ("a", 1)],
        "name string, value int",
    )
    merged_df = upsert_max_values(existing_df, updates_df, "key", ["name"])
    assert sorted(map(tuple, merged_df.collect())) == [
        (4, None, 2, "updated"),
        (7, "", None, "unchanged"),
        (9, "b", 5, "unchanged"),
        (10, "a", 1, "inserted"),
        (11, "z", None, "inserted"),
    ]


@pytest.mark.parametrize("items_per_tile", [4, 256])
def test_find_frequent_pairs(spark, items_per_tile):
    rng = random.Random(3)
    baskets = [
        set(rng.sample(range(120), size))
        for size in [110, 60, 60, 25, *rng.choices(range(1, 7), k=60)]
    ]
    basket_items = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    item_counts = Counter(item for _, item in basket_items)
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (a, b, count, item_counts[a], item_counts[b])
        for (a, b), count in pair_counts.items()
        if count >= 2
    ]
    df = create_small_dataframe(
        spark, basket_items + basket_items[::3], "basket int, item int"
    )
    assert_same_rows(find_frequent_pairs(df, items_per_tile).collect(), expected)


def test_single_large_basket_avoids_pair_explosion(spark):
    large_basket_df = spark.range(200_000).selectExpr("-1L AS basket", "id AS item")
    two_item_baskets_df = spark.range(200_000).selectExpr(
        "id DIV 2 AS basket", "id AS item"
    )
    assert find_frequent_pairs(large_basket_df.union(two_item_baskets_df)).groupBy(
        "together"
    ).count().collect() == [(2, 100_000)]


def edit_distance(left: str, right: str) -> int:
    previous_row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current_row = [i]
        for j, right_char in enumerate(right, 1):
            current_row.append(
                min(
                    previous_row[j] + 1,
                    current_row[-1] + 1,
                    previous_row[j - 1] + (left_char != right_char),
                )
            )
        previous_row = current_row
    return previous_row[-1]


@pytest.mark.parametrize("crowd", [3, 10_000])
def test_find_similar_pairs(spark, crowd):
    rng = random.Random(4)

    def add_typos(text: str) -> str:
        for _ in range(rng.randrange(4)):
            index = rng.randrange(len(text) + 1)
            text = (
                text[:index]
                + rng.choice(["", "a", "я", "🐕"])
                + text[index + rng.randrange(2) :]
            )
        return text

    base_names = ["", "ab", "aaaaaa", "abcdefg", "dog food 12", "корм 🐕 dog food"]
    rows = {(rng.choice("xy"), add_typos(rng.choice(base_names))) for _ in range(500)}
    expected = [
        (left_brand, left_name, right_name, distance)
        for (left_brand, left_name), (right_brand, right_name) in combinations(
            sorted(rows), 2
        )
        if left_brand == right_brand
        and (distance := edit_distance(left_name, right_name)) <= 2
    ]
    df = create_small_dataframe(
        spark, [*rows, *rows, ("x", None)], "brand string, name string"
    )
    assert_same_rows(find_similar_pairs(df, "brand", "name", crowd).collect(), expected)


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    edges = [(node, node + 1) for node in range(10_000, 15_000)]
    edges += [(1000, node) for node in range(1001, 2000)]
    edges += [
        (rng.randrange(3000, 3600), rng.randrange(3000, 3600)) for _ in range(300)
    ] + [(9000, 9000)]
    component_by_node = {
        node: {node} for edge in edges if edge[0] != edge[1] for node in edge
    }
    for src, dst in edges:
        if src != dst:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node |= dict.fromkeys(merged, merged)

    actual = {}
    for node, component in connected_components(
        create_small_dataframe(spark, edges, "one int, other int")
    ).collect():
        actual.setdefault(component, []).append(node)
    assert sorted(map(sorted, actual.values())) == sorted(
        map(sorted, set(map(frozenset, component_by_node.values())))
    )
    assert all(component in nodes for component, nodes in actual.items())


def test_connected_components_without_edges(spark):
    assert (
        connected_components(
            create_small_dataframe(spark, [], "one int, other int")
        ).collect()
        == []
    )
