"""Detect duplicate dimension members that the warehouse's exact string matching treats as distinct."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.text import plain
from tillhouse.operators.components import connected_components
from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.near_match import find_similar_pairs
from tillhouse.session import materialize
from tillhouse.warehouse.feed import all_not_null
from tillhouse.warehouse.model import CUSTOMER, PRODUCT


def similar_product_names(feed: DataFrame) -> DataFrame:
    """Find same-brand product name pairs within edit distance 2, ignoring case and surrounding spaces."""
    products = (
        feed.select(*PRODUCT.natural_key)
        .distinct()
        .withColumn("text", plain("product_name"))
    )
    names = materialize(products.filter("product_brand != '' AND text != ''"))
    normalized_duplicates = (
        names.groupBy("product_brand", "text").count().filter("count > 1")
    )
    pairs = find_similar_pairs(names, "product_brand", "text").unionByName(
        normalized_duplicates.selectExpr(
            "product_brand", "text AS text_1", "text AS text_2", "0 AS distance"
        )
    )
    for side in (1, 2):
        original_names = names.selectExpr(
            "product_brand", f"text AS text_{side}", f"product_name AS written_{side}"
        )
        pairs = pairs.join(original_names, ["product_brand", f"text_{side}"])
    return pairs.filter("distance > 0 OR written_1 < written_2").selectExpr(
        "product_brand",
        "least(written_1, written_2) AS name_1",
        "greatest(written_1, written_2) AS name_2",
        "distance",
    )


def resolve_customer_identities(feed: DataFrame) -> DataFrame:
    """Group customer keys that likely identify one person; return each with its group's minimum key and size.

    Keys are linked if they share an email, or a name and postal code, ignoring case and surrounding spaces.
    Each group is a connected component of the resulting graph.

    Keys that share an email start as a single node. Nodes that share a name and postal code are linked
    to their minimum node rather than pairwise, so the graph is no larger than its input.
    """
    key = F.struct(*CUSTOMER.key_order)
    email = plain("customer_email")
    node = F.when(email != "", F.concat(F.lit("@"), email)).otherwise(F.to_json(key))
    address = F.array(
        *map(
            plain, ("customer_first_name", "customer_last_name", "customer_postal_code")
        )
    )
    keyed_rows = feed.filter(all_not_null(CUSTOMER.natural_key))
    variants = keyed_rows.select(
        *CUSTOMER.natural_key, "customer_postal_code"
    ).distinct()
    customer_nodes = materialize(
        variants.select(key.alias("key"), node.alias("node"), address.alias("address"))
    )

    address_nodes = customer_nodes.filter(~F.array_contains("address", "")).select(
        "address", F.col("node").alias("one")
    )
    node_bounds = address_nodes.groupBy("address").agg(
        F.min("one").alias("other"), F.max("one").alias("last")
    )
    edges = lookup_join(
        address_nodes,
        materialize(node_bounds.filter("other != last").drop("last")),
        ["address"],
    )

    labeled_nodes = lookup_join(
        customer_nodes.drop("address"), connected_components(edges), ["node"], "left"
    )
    key_components = materialize(
        labeled_nodes.select(
            "key", F.coalesce("component", "node").alias("component")
        ).distinct()
    )
    groups = key_components.groupBy("component").agg(
        F.min("key").alias("least"), F.count("*").alias("group_size")
    )
    grouped_keys = lookup_join(
        key_components,
        materialize(groups.filter("group_size > 1")),
        ["component"],
        "left",
    )
    output_names = {column: CUSTOMER.columns[column] for column in CUSTOMER.natural_key}
    return grouped_keys.selectExpr(
        *[f"key.{column} AS {name}" for column, name in output_names.items()],
        *[
            f"coalesce(least, key).{column} AS group_{name}"
            for column, name in output_names.items()
        ],
        "coalesce(group_size, 1) AS group_size",
    )
