"""Exact co-occurrence counts for item pairs that share at least two baskets, for any basket size.

An item's ``home`` is the largest basket that contains it. If a pair shares two baskets, the smaller
is neither item's home, so generating pairs from non-home occurrences alone finds every such pair.
The largest basket therefore generates no pairs, and neither does an item that was bought once.
This can miss only one basket per pair, the smaller of its two homes, which is checked with a join.

The remaining items of a large basket are split into tiles, so no task or array holds more than two tiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import Lookup, lookup_join, lookup_all, measured
from tillhouse.session import materialize, get_shuffle_partitions

ITEMS_PER_TILE = 256


def find_frequent_pairs(
    basket_items: DataFrame, items_per_tile: int = ITEMS_PER_TILE
) -> DataFrame:
    """Find frequent pairs in ``basket`` and ``item`` rows, which may have duplicates and be of any orderable type.

    Returns ``item_1`` < ``item_2``, their co-occurrence count ``together``, and each item's
    own basket count, ``baskets_1`` and ``baskets_2``.
    """
    items = materialize(basket_items.select("basket", "item").distinct())
    with_tiles = _with_tile_counts(items, items_per_tile)
    sort_key = F.struct("tiles", "basket")
    item_stats = materialize(
        with_tiles.groupBy("item").agg(
            F.max(sort_key).alias("home"), F.count("*").alias("baskets")
        )
    )
    (item_lookup,) = measured([Lookup(item_stats, ["item"])])
    non_home_items = lookup_all(with_tiles, [item_lookup]).filter(
        sort_key != F.col("home")
    )
    pair_counts = materialize(
        _generate_tiled_pairs(non_home_items).groupBy("item_1", "item_2").count()
    )

    lookups = [
        item_lookup.renamed(f"item_{side}", f"home_{side}", f"baskets_{side}")
        for side in (1, 2)
    ]
    probe_item = F.when(F.col("home_1") <= F.col("home_2"), F.col("item_2")).otherwise(
        F.col("item_1")
    )
    probes = lookup_all(pair_counts, lookups).withColumns(
        {"basket": F.least("home_1", "home_2")["basket"], "item": probe_item}
    )
    joined = probes.join(
        items.withColumn("met_at_home", F.lit(1)), ["basket", "item"], "left"
    )
    support_count = (F.col("count") + F.zeroifnull("met_at_home")).alias("together")
    return joined.select(
        "item_1", "item_2", support_count, "baskets_1", "baskets_2"
    ).filter("together >= 2")


def _with_tile_counts(items: DataFrame, items_per_tile: int) -> DataFrame:
    tile_counts = items.groupBy("basket").agg(
        F.ceil(F.count("*") / items_per_tile).alias("tiles")
    )
    return lookup_join(
        items, materialize(tile_counts.filter("tiles > 1")), ["basket"], "left"
    ).fillna({"tiles": 1})


def _generate_tiled_pairs(items: DataFrame) -> DataFrame:
    tile = F.pmod(F.xxhash64("item"), F.col("tiles")).alias("tile")
    tiles = items.groupBy("basket", "tiles", tile).agg(
        F.sort_array(F.collect_list("item")).alias("items")
    )

    exploded = tiles.select("items", F.posexplode("items").alias("index", "item_1"))
    intra_tile_pairs = exploded.select(
        "item_1",
        F.explode(F.slice("items", F.col("index") + 2, F.size("items"))).alias(
            "item_2"
        ),
    )

    large_basket_tiles = tiles.filter("tiles > 1")
    earlier_tile = F.explode(F.sequence(F.lit(0), F.col("tile") - 1)).alias("tile")
    tile_pairs = large_basket_tiles.filter("tile > 0").select(
        "basket", earlier_tile, F.col("items").alias("others")
    )
    # Two tiles are small in bytes but explode into many pairs. An explicit partition count prevents AQE coalescing.
    num_partitions = get_shuffle_partitions(items.sparkSession)
    cross_tile_pairs = (
        tile_pairs.join(large_basket_tiles, ["basket", "tile"])
        .repartition(num_partitions, "items", "others")
        .select(F.explode("items").alias("one"), "others")
        .select("one", F.explode("others").alias("other"))
        .select(
            F.least("one", "other").alias("item_1"),
            F.greatest("one", "other").alias("item_2"),
        )
    )
    return intra_tile_pairs.unionByName(cross_tile_pairs)
