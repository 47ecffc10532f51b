"""Data quality checks on the raw export, for the staff who correct it."""

from pyspark.sql import DataFrame, SparkSession

from hearthroll.analytics import duplicates, estimates, quality
from hearthroll.config import ReportConfig
from hearthroll.functions.sql import with_columns
from hearthroll.queries import SNAPSHOT_CONFIG
from hearthroll.sinks.publication import Dataset, publish
from hearthroll.sources.tables import Tables


def dropped_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each row dropped by deduplication, with the row retained instead and the reason."""
    return duplicates.dropped_duplicates(Tables(spark, data_dir).enrollments)


def duplicate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count conflicts among an enrollment's duplicates per program and column, where the row retained matters."""
    return duplicates.count_duplicate_conflicts(Tables(spark, data_dir).enrollments)


def misleading_survivors(
    spark: SparkSession, data_dir: str, config: ReportConfig = SNAPSHOT_CONFIG
) -> DataFrame:
    """Find report rows contradicted by a dropped duplicate that shows an exit, a move-in or a recent contact."""
    return duplicates.find_contradicted_records(
        Tables(spark, data_dir).enrollments, config
    )


def export_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and cardinality of each raw export column, per program."""
    return quality.profile_columns(Tables(spark, data_dir).enrollments)


def quarantine_enrollments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    config: ReportConfig = SNAPSHOT_CONFIG,
) -> DataFrame:
    """Publish the export partitioned into ``outcome=accepted`` and ``outcome=rejected``, and return rejected rows."""
    validated_df = quality.with_rejection_reasons(
        Tables(spark, data_dir).enrollments, config
    )
    classified_df = with_columns(
        validated_df, outcome="IF(size(reasons) = 0, 'accepted', 'rejected')"
    )
    publication = publish(
        output_dir, enrollments=Dataset(classified_df, partition_by=["outcome"])
    )
    rejected_df = publication.read("enrollments").filter("outcome = 'rejected'")
    return rejected_df.select("src_row", "client_id", "program_name", "reasons")


def note_format_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile case note timestamp formats and how many parse, to catch new formats before contact gaps become null."""
    return quality.profile_note_formats(Tables(spark, data_dir).enrollments)


def program_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rare misspellings of common program names, which split enrollments and fail exact and prefix matching."""
    return quality.program_name_variants(Tables(spark, data_dir).enrollments)


def approx_placeholder_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: client ids, logins and programs that account for at least 0.5% of the export's rows."""
    return estimates.find_heavy_hitters(Tables(spark, data_dir).enrollments)
