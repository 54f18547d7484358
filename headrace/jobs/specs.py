"""Reports on the load specs of all tenants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from headrace.jobs.inputs import NOW, read_table
from headrace.plans import specs


def spec_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the error and warnings each load spec would raise at run time, without reading any source data."""
    validated_df = specs.with_validation(read_table(spark, sf_dir, "load_specs"))
    return validated_df.select("spec_id", "error", "tables_ignored", "replace_warning")


def spec_resource_plan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """List every table and endpoint in the specs with its write disposition, merge strategy, cursor and auth type."""
    return specs.explode_resources(read_table(spark, sf_dir, "load_specs"), "spec_id")


def shared_table_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find tables written by multiple load specs, and report how many of those replace the table or share state."""
    return specs.find_shared_tables(read_table(spark, sf_dir, "load_specs"))


def specs_due(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each load spec is due as of `NOW`, with the reason and the next scheduled time."""
    return specs.with_due_status(read_table(spark, sf_dir, "load_specs"), NOW).select(
        "spec_id", "due", "reason", "next_tick"
    )
