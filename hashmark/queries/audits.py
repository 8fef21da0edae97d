"""Data quality queries for the raw tables and delivered files."""

from pyspark.sql import DataFrame, SparkSession

from hashmark.plans import audits, delivery_checks
from hashmark.plans.passes import pass_base, passes_enhanced
from hashmark.sources.delivery import ArchivedDelivery
from hashmark.sources.specs import read_specs
from hashmark.sources.tables import RawTables, read_table


def required_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count nulls in every required column."""
    specs = read_specs(read_table(spark, folder, "field_specs"))
    tables = {name: read_table(spark, folder, name, all_columns=True) for name in specs}
    return audits.required_field_audit(tables, specs)


def duplicate_key_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report duplicate and conflicting keys in the raw tables."""
    tables = {
        name: read_table(spark, folder, name, all_columns=True)
        for name in audits.RAW_KEYS
    }
    return audits.duplicate_key_audit(tables)


def trajectory_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find player trajectories with missing or duplicate frames."""
    return audits.trajectory_gaps(read_table(spark, folder, "tracking"))


def pass_attrition(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each thrown pass is included in the completion features, or which step filters it out."""
    return audits.pass_attrition(RawTables.in_folder(spark, folder))


def pass_dataset_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Report differences between the two pass datasets in plays, players, direction of attack and air time."""
    tables = RawTables.in_folder(spark, folder)
    return audits.pass_dataset_comparison(passes_enhanced(tables), pass_base(tables))


def csv_header_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report missing, unknown and reordered columns and ragged rows for each delivered file."""
    return delivery_checks.detect_header_drift(
        ArchivedDelivery.in_folder(spark, folder)
    )


def csv_type_inference(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each delivered column's declared type with the type inferred from all its values."""
    return delivery_checks.infer_delivery_types(
        ArchivedDelivery.in_folder(spark, folder)
    )
