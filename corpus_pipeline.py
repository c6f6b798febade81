"""Build packed training sequences from raw documents: quality filtering, three deduplication stages, then packing.

Each stage takes the Spark session, the previous stage's output, and the data directory. All stages except the last
preserve the document schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tillhouse.llm.quality_classifier import fit_quality_network
from tillhouse.llm.queries import (
    PACKING_TOKENIZER_FILE,
    QUALITY_THRESHOLD,
    read_documents,
    read_training_labels,
)
from tillhouse.llm.scratch import keeping_only_the_result, materialize
from tillhouse.llm.substring_dedup import PASSAGE_WORDS, remove_duplicate_substrings
from tillhouse.llm.tokens import resolve_tokenizer_path
from tillhouse.operators.lookup import lookup_join


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in ``sf_dir`` and drop documents that score below the threshold."""
    model = fit_quality_network(docs, read_training_labels(spark, sf_dir))
    return docs.filter(model.score("text") >= QUALITY_THRESHOLD)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the highest ``doc_id``. Null text is treated as an empty string."""
    return _filter_kept_documents(docs, exact_duplicates(docs).select("doc_id", "kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest ``doc_id`` in each near-duplicate cluster. Texts with no words are always kept."""
    return _filter_kept_documents(
        docs,
        JaccardJoin()
        .groups(docs)
        .selectExpr("doc_id", "doc_id = component_id AS kept"),
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 400 bytes or over 50 words from ``text``; drop documents left empty.

    Partially matched multi-byte characters are removed entirely, and ``n_chars`` is updated. All other rows,
    including those with null text, are unchanged.
    """
    nested_df = docs.select(
        F.struct("*").dropFields("text").alias("row"), "doc_id", "text"
    )
    deduped_df = remove_duplicate_substrings(nested_df, words=PASSAGE_WORDS)
    is_modified = F.col("n_removed") > 0
    columns = {name: F.col("row")[name] for name in docs.columns}
    columns["text"] = F.when(is_modified, F.col("kept_text")).otherwise(F.col("text"))
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_modified, F.length("kept_text")).otherwise(
            columns["n_chars"]
        )
    filtered_df = deduped_df.filter(~is_modified | (F.col("kept_text") != ""))
    return filtered_df.select(*[column.alias(name) for name, column in columns.items()])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece with its ``ids``, ``sequence_id`` and ``offset``."""
    pieces_df = tokenize_into_pieces(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", F.crc32("ids")))


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Each stage's Parquet output is kept until the next is written."""

    @keeping_only_the_result
    def run_stages(stages: list) -> DataFrame:
        *upstream, (_, stage) = stages
        return stage(
            spark,
            run_stages(upstream) if upstream else read_documents(spark, sf_dir),
            sf_dir,
        )

    return run_stages(STAGES)


def _filter_kept_documents(docs: DataFrame, keep_flags_df: DataFrame) -> DataFrame:
    """Return the documents flagged as ``kept``, deduplicated by ``doc_id``. Rows with a null ID are dropped."""
    id_stats_df = keep_flags_df.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), F.count("*").alias("rows")
    )
    rejected_or_duplicate_df = materialize(id_stats_df.filter("NOT kept OR rows > 1"))
    nested_df = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", F.struct("*").alias("row")
    )
    unique_df = lookup_join(
        nested_df, rejected_or_duplicate_df.select("doc_id"), ["doc_id"], "left_anti"
    )
    duplicate_ids_df = rejected_or_duplicate_df.filter("kept").select("doc_id")
    if not duplicate_ids_df.isEmpty():
        unique_df = unique_df.unionByName(
            lookup_join(
                nested_df, duplicate_ids_df, ["doc_id"], "left_semi"
            ).dropDuplicates(["doc_id"])
        )
    return unique_df.select("row.*")
