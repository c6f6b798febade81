"""Named queries that run the corpus operators on the ``documents``, ``labels`` and ``pages`` tables in a data directory.

Each query applies one operator to a full table and returns results for every row, with texts and token ids hashed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.bpe import BytePairCodec
from tillhouse.llm.exact_dedup import exact_duplicates
from tillhouse.llm.jaccard_join import JaccardJoin
from tillhouse.llm.language_id import fit_language_tagger
from tillhouse.llm.packing import tokenize_into_pieces, pack_pieces
from tillhouse.llm.quality_classifier import fit_quality_network
from tillhouse.llm.quality_rules import DivergenceRules, build_language_profiles
from tillhouse.llm.substring_dedup import remove_duplicate_substrings, repeated_passages
from tillhouse.llm.tokens import resolve_tokenizer_path
from tillhouse.llm.toxicity import fit_toxicity_model
from tillhouse.llm.training import held_out
from tillhouse.llm.url_filter import ALLOW, BLOCK, Rule, filter_urls
from tillhouse.sources.dataset import get_table_path

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
PACKING_TOKENIZER_FILE = "byte_bpe_50k.json"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(get_table_path(data_dir, "documents"))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``quality`` and ``toxic`` labels, excluding held-out documents."""
    return spark.read.parquet(get_table_path(data_dir, "labels")).filter(
        ~held_out(F.col("doc_id"))
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and near-duplicate group, linked by Jaccard similarity >= 80%."""
    return JaccardJoin().groups(read_documents(spark, data_dir))


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded bytes."""
    codec = BytePairCodec.from_file(resolve_tokenizer_path(RANKS_FILE))
    encoded = read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def quality_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text metrics, distances from the corpus-derived language profile, and ``kept`` flag."""
    documents = read_documents(spark, data_dir).select("doc_id", "text", "lang")
    return (
        DivergenceRules()
        .judge(documents, build_language_profiles(documents))
        .drop("text", "lang")
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate substrings of 400+ bytes and return per-document removal counts and a digest of what remains.

    ``n_passages`` and ``n_passage_bytes`` cover all repeated passages of over 50 words in the input, including
    those too short to be removed.
    """
    documents = read_documents(spark, data_dir)
    span_count_expr = "bigint(size(removed_spans)) AS n_spans"
    digest_expr = "sha2(kept_bytes, 256) AS kept_sha256"
    removal_stats = remove_duplicate_substrings(documents).selectExpr(
        "doc_id", "n_bytes", "n_removed", span_count_expr, digest_expr
    )
    passages_by_doc = repeated_passages(documents).groupBy("doc_id")
    passage_stats = passages_by_doc.agg(
        F.count("*").alias("n_passages"), F.expr("sum(stop - start) AS n_passage_bytes")
    )
    return removal_stats.join(passage_stats, "doc_id", "left").fillna(
        0, ["n_passages", "n_passage_bytes"]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, using a network trained without held-out labels."""
    documents = read_documents(spark, data_dir)
    network = fit_quality_network(documents, read_training_labels(spark, data_dir))
    return _classify_documents(documents, network.score("text"), QUALITY_THRESHOLD)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and identify the document retained from it."""
    return exact_duplicates(read_documents(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching URL rule, falling back to a model trained on rule matches."""
    verdicts = filter_urls(
        spark.read.parquet(get_table_path(data_dir, "pages")), URL_RULES
    )
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's position and token id checksum."""
    pieces = tokenize_into_pieces(
        read_documents(spark, data_dir), resolve_tokenizer_path(PACKING_TOKENIZER_FILE)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language, using a tagger trained without held-out documents."""
    documents = read_documents(spark, data_dir).withColumn(
        "held_out", held_out(F.col("doc_id"))
    )
    tagger = fit_language_tagger(documents.filter("NOT held_out"))
    tagged = documents.select(
        "doc_id", "held_out", tagger.identify("text").alias("found")
    )
    span_count = F.size("found.spans").cast("long").alias("n_spans")
    return tagged.select(
        "doc_id", "held_out", "found.lang_pred", "found.score", span_count
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, using a model trained without held-out labels."""
    documents = read_documents(spark, data_dir)
    model = fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    return _classify_documents(documents, model.score("text"), TOXICITY_THRESHOLD)


def _classify_documents(
    documents: DataFrame, score: Column, threshold: float
) -> DataFrame:
    scored = documents.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
