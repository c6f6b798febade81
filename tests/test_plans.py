"""Test the physical plan properties that the jobs need in order to scale."""

from __future__ import annotations

import re

import pytest

from tests import samples
from tillhouse.analytics import reports, stores
from tillhouse.operators import lookup
from tillhouse.plans import increments
from tillhouse.plans.build import replace_dimensions
from tillhouse.plans.temporary import create_warehouse_with_mart
from tillhouse.quality.integrity import lost_sales
from tillhouse.schemas import TEXT_COLUMNS
from tillhouse.warehouse.dimensions import merge_members
from tillhouse.warehouse.fact import build_fact, build_key_lookups, resolve_keys
from tillhouse.warehouse.feed import read_feed
from tillhouse.warehouse.marts import STORE_MART
from tillhouse.warehouse.model import FACT_DIMENSIONS, SELLER
from tillhouse.warehouse.star import StagedStar


@pytest.fixture
def plan_of(capsys):
    def get_plan(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


def columns_read(plan: str) -> set[str]:
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def test_dimension_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, given_dir, plan_of
):
    plan = plan_of(merge_members(read_feed(spark, given_dir), SELLER))
    assert columns_read(plan) == set(SELLER.columns)
    assert "partial_max" in plan
    assert plan.count("hashpartitioning") == 1


def test_salting_preserves_column_pruning_and_predicate_pushdown(
    spark, given_dir, as_if_large, plan_of
):
    plan = plan_of(StagedStar.read(spark, given_dir).sales.select("total_price"))
    assert "_salt" in plan
    assert not columns_read(plan) & {
        "product_description",
        "store_name",
        "sale_quantity",
    }
    assert re.search(r"PushedFilters: .*IsNotNull\(seller_email\)", plan)


def shuffled_columns(plan: str) -> list[set[str]]:
    return [
        set(re.findall(r"(\w+)#", names))
        for names in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plan)
    ]


def test_fact_build_does_not_shuffle_text_keys_or_checkpoint_rows(
    spark, given_dir, store, as_if_large, plan_of
):
    feed_df = read_feed(spark, given_dir)
    dimensions = replace_dimensions(feed_df, store, FACT_DIMENSIONS)
    shuffles = shuffled_columns(
        plan_of(resolve_keys(feed_df, build_key_lookups(dimensions)))
    )
    assert len(shuffles) == 2 * len(FACT_DIMENSIONS)
    assert not set.union(*shuffles) & set(TEXT_COLUMNS)
    assert "ExistingRDD" not in plan_of(build_fact(feed_df, dimensions))


def test_find_dropped_sales_shuffles_only_candidate_rows(
    spark, given_dir, as_if_large, monkeypatch
):
    feed_df = read_feed(spark, given_dir)
    original_shuffled_joins = lookup._shuffled_joins
    row_counts = []

    def spy_shuffled_joins(df, *args):
        row_counts.append(df.count())
        return original_shuffled_joins(df, *args)

    monkeypatch.setattr(lookup, "_shuffled_joins", spy_shuffled_joins)
    unmatched_count = (
        lost_sales(feed_df).filter("reason IN ('pet', 'category')").count()
    )
    assert (
        0
        < unmatched_count
        <= sum(row_counts)
        <= 1.2 * unmatched_count
        < 0.2 * feed_df.count()
    )


def test_long_keys_are_checked_for_skew_before_joins_and_sorted_as_numbers(
    spark, plan_of, monkeypatch
):
    original_hot_keys = lookup._hot_keys
    probe_plans = []

    def spy_hot_keys(probe_df, lookups):
        probe_plans.append(plan_of(probe_df))
        return original_hot_keys(probe_df, lookups)

    monkeypatch.setattr(lookup, "_hot_keys", spy_hot_keys)
    df = spark.range(6).selectExpr(
        "id", "id % 2 AS kind", "string(nullif(id, 2)) AS name"
    )
    small_lookup = lookup.Lookup(spark.range(1).toDF("kind"), ["kind"])
    large_lookup = lookup.Lookup(
        spark.range(9).selectExpr("string(id) AS name", "-id AS key"),
        ["name"],
        size=1 << 40,
    )
    joined_df = lookup.lookup_all(
        df, [small_lookup, large_lookup], long_keys=True
    ).select("id", "key")
    assert sorted(joined_df.collect()) == [(0, 0), (4, -4)]
    assert "Join" not in probe_plans[0]
    assert "named_struct" not in plan_of(joined_df)


def test_replay_filters_processed_messages_before_shuffle(spark, monkeypatch):
    original_deduplicate = increments._each_once
    row_counts = []

    def spy_deduplicate(messages_df):
        row_counts.append(messages_df.count())
        return original_deduplicate(messages_df)

    monkeypatch.setattr(increments, "_each_once", spy_deduplicate)
    messages_df = samples.make_arrivals(
        spark,
        [
            samples.make_message(message_id)
            for message_id in (*range(51), 50, None, None)
        ],
    )
    unprocessed_df = increments._get_unprocessed_messages(
        messages_df, [spark.range(50).toDF("message_id")]
    )
    assert sorted((row.message_id for row in unprocessed_df.collect()), key=str) == [
        50,
        None,
    ]
    assert row_counts == [4]


def test_top_n_per_group_applies_partial_limit_before_shuffle(
    spark, given_dir, plan_of
):
    plan = plan_of(stores.top_products_per_country(StagedStar.read(spark, given_dir)))
    assert "row_number(), 10, Partial" in plan
    assert "SinglePartition" not in plan


def test_top_n_report_pushes_rank_filter_down_to_mart_scan(spark, given_dir, plan_of):
    mart_df = create_warehouse_with_mart(spark, given_dir, STORE_MART)[STORE_MART.table]
    assert "LessThanOrEqual(revenue_rank,5)" in plan_of(reports.top_stores(mart_df))
