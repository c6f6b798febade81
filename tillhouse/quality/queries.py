"""Data quality queries over a data directory. Records that need repair are also written to a new table store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.quality import duplicates, files, integrity, matching, staging
from tillhouse.schemas import SOURCES, Source
from tillhouse.sources.dataset import read_csv_archive, read_staging
from tillhouse.sources.store import TableStore
from tillhouse.warehouse.feed import read_feed, union_sources
from tillhouse.warehouse.model import PRODUCT


def csv_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return every bad record in the rejected files. The load log reports only the first."""
    return _create_quarantine_store(spark).replace(
        "csv_bad_records", files.find_bad_records(_read_archives(spark, data_dir))
    )


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect header changes that a load would silently accept, such as two swapped name columns."""
    return files.detect_header_drift(_read_archives(spark, data_dir))


def resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pending files that duplicate an earlier file. The loader would accept them and double-count their sales."""
    return files.resent_files(_read_archives(spark, data_dir))


def bad_date_quarantine(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Quarantine and summarize sales with unparseable dates. ``strict`` raises on any non-null invalid date."""
    return staging.quarantine_bad_dates(
        _read_staged_sales(spark, data_dir), _create_quarantine_store(spark), strict
    )


def drop_reloaded_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the staged records and count the copies in each source."""
    deduplicated_df = staging.distinct_records(read_feed(spark, data_dir))
    return TableStore.temporary(spark, "staging").replace(
        "distinct_records", deduplicated_df
    )


def staging_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, cardinality and range of each raw column, per source."""
    return staging.profile_columns(_read_staged_sales(spark, data_dir))


def attribute_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per attribute, the members with conflicting source values that the dimension tables hide."""
    return staging.count_attribute_conflicts(read_feed(spark, data_dir))


def sale_total_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each store's discounts and overcharges against list prices. The fact table copies totals as is."""
    return staging.audit_sale_totals(read_feed(spark, data_dir))


def source_member_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the overlap in dimension members between the two sources."""
    return staging.count_member_overlap(read_feed(spark, data_dir))


def lost_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the rows that a build silently drops, each with its drop reason."""
    dropped_df = _create_quarantine_store(spark).replace(
        "lost_sales", integrity.lost_sales(_read_staged_sales(spark, data_dir))
    )
    entity_columns = ("customer_email", "seller_email", *PRODUCT.natural_key)
    return dropped_df.select(
        "source", "id", *entity_columns, "sale_date", "sale_total_price", "reason"
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each source's monthly totals with the warehouse totals, for accounting."""
    return integrity.reconcile_revenue(read_feed(spark, data_dir))


def similar_product_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find names within a brand that are one or two edits apart and probably split one product's sales."""
    return duplicates.similar_product_names(read_feed(spark, data_dir))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve customer keys to identities with deterministic rules: same email, or same name and postal code."""
    return duplicates.resolve_customer_identities(read_feed(spark, data_dir))


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score pairs of customer keys by match probability to find duplicates that deterministic rules miss."""
    return matching.match_customers(read_feed(spark, data_dir))


def _read_archives(spark: SparkSession, data_dir: str) -> dict[Source, DataFrame]:
    return {source: read_csv_archive(spark, data_dir, source) for source in SOURCES}


def _read_staged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return union_sources(*read_staging(spark, data_dir))


def _create_quarantine_store(spark: SparkSession) -> TableStore:
    return TableStore.temporary(spark, "quarantine")
