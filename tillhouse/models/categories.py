"""Suggest categories for new and uncategorized products using naive Bayes on their names and descriptions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.lookup import lookup_join
from tillhouse.operators.survivorship import aggregate_max_per_key
from tillhouse.session import materialize
from tillhouse.warehouse.feed import conform_sales
from tillhouse.warehouse.model import PRODUCT

# Match runs of letters and combining marks. Digits are excluded because model numbers do not predict the category.
WORD_PATTERN = r"[\p{L}\p{M}]+"
# Appended to every product's words, so products without text fall back to the most frequent category.
BIAS_TOKEN = "*"
SMOOTHING = 0.3


def suggest_categories(feed: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Predict a category for each uncategorized staged product and each product found only in ``arrivals``.

    The model is trained on staged products only. If there is no training data, ``predicted_category`` is null.
    """
    staged = _extract_product_features(feed)
    new = _extract_product_features(conform_sales(arrivals)).join(
        staged, list(PRODUCT.natural_key), "left_anti"
    )
    products = materialize(
        staged.withColumn("is_new", F.lit(False)).unionByName(
            new.withColumn("is_new", F.lit(True))
        )
    )
    is_training_row = ~F.col("is_new") & (F.col("known_category") != "")
    predictions = _classify(
        products.filter(is_training_row), products.filter(~is_training_row)
    )
    return materialize(
        predictions.select(
            *PRODUCT.natural_key, "is_new", "known_category", "predicted_category"
        )
    )


def accuracy(suggestions: DataFrame) -> float | None:
    """Return the fraction of correct suggestions among new products with a known category."""
    labelled = suggestions.filter("is_new AND known_category != ''")
    return labelled.selectExpr("avg(int(predicted_category = known_category))").first()[
        0
    ]


def _extract_product_features(sales: DataFrame) -> DataFrame:
    products = aggregate_max_per_key(
        sales, PRODUCT.natural_key, ["product_category", "product_description"]
    )
    words = F.regexp_extract_all(
        F.lower(F.concat_ws(" ", "product_name", "product_description")),
        F.lit(WORD_PATTERN),
        0,
    )
    return products.select(
        *PRODUCT.natural_key,
        F.col("product_category").alias("known_category"),
        # Deduplicate words per product, or one long description would outweigh hundreds of products.
        F.array_append(F.array_distinct(words), BIAS_TOKEN).alias("words"),
    )


def _classify(train_df: DataFrame, products: DataFrame) -> DataFrame:
    """Add ``predicted_category``. Word-category counts stay in a DataFrame, so vocabulary size is not limited.

    A category's score starts from a baseline that treats all of the product's words as unseen, then adds a
    ``bonus`` for each word seen in that category. Out-of-vocabulary words are ignored.
    """
    if train_df.isEmpty():
        return products.withColumn("predicted_category", F.lit(None).cast("string"))
    train_words = train_df.select(
        F.col("known_category").alias("category"), F.explode("words").alias("word")
    )
    counts = materialize(train_words.groupBy("word", "category").count())
    bonus = F.struct("category", F.log1p(F.col("count") / SMOOTHING).alias("bonus"))
    vocabulary = materialize(
        counts.groupBy("word").agg(F.collect_list(bonus).alias("bonuses"))
    )
    categories = counts.groupBy("category").agg(
        F.log(F.max("count")).alias("prior"),
        F.log(SMOOTHING / (F.sum("count") + SMOOTHING * vocabulary.count())).alias(
            "unseen_word"
        ),
    )

    key = PRODUCT.natural_key
    matched = materialize(
        lookup_join(
            products.select(*key, F.explode("words").alias("word")),
            vocabulary,
            ["word"],
        )
    )
    bonuses = (
        matched.select(*key, F.inline("bonuses"))
        .groupBy(*key, "category")
        .agg(F.sum("bonus").alias("bonus"))
    )
    scored = lookup_join(
        bonuses.join(matched.groupBy(*key).count(), list(key)),
        materialize(categories),
        ["category"],
    )
    # Round so that tie-breaking does not depend on task completion order.
    score = F.round(F.expr("prior + count * unseen_word + bonus"), 6)
    predictions = scored.groupBy(*key).agg(
        F.min_by("category", F.struct(-score, "category")).alias("predicted_category")
    )
    return products.join(predictions, list(key))
