"""Individual data contract checks. Most run on raw rows, before cleaning can mask any violations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from funnelmill.functions.column_tests import NOT_NULL, UNIQUE, accepted_values
from funnelmill.operators.rows import drop_missing_keys
from funnelmill.plans import contract
from funnelmill.plans.cleaning import with_declared_types
from funnelmill.plans.queries import cleaned_funnel
from funnelmill.rules import CORRECTED, GRADES
from funnelmill.sources.datasets import FUNNEL
from funnelmill.sources.scratch import materialize
from funnelmill.tables import CLEAN_FUNNEL


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values in the raw id, email and last touch columns."""
    required = ("id", "email", "last_touch_date")
    return FUNNEL.read(spark, data_dir).agg(
        *(NOT_NULL.failures(col(name)).alias(name) for name in required)
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count raw rows with a grade other than A to D."""
    return FUNNEL.read(spark, data_dir).agg(
        accepted_values(GRADES).failures(col("icp_score")).alias("icp_score")
    )


def check_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate raw rows beyond the first for each id, ignoring null and empty ids."""
    return drop_missing_keys(FUNNEL.read(spark, data_dir), "id").agg(
        UNIQUE.failures(col("id")).alias("id")
    )


def scalar_subquery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean row count and the number of duplicates dropped during cleaning."""
    clean_count_df = cleaned_funnel(spark, data_dir).agg(count("*").alias("clean_rows"))
    return clean_count_df.withColumn(
        "dropped_copies", check_unique(spark, data_dir).scalar()
    )


def global_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contract counts over all raw rows, cast to the declared types but not deduplicated."""
    return contract.contract_report(
        with_declared_types(FUNNEL.read(spark, data_dir), CLEAN_FUNNEL, CORRECTED)
    )


def contract_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the contract counts and validation status for the clean funnel."""
    return contract.contract_report(cleaned_funnel(spark, data_dir))


def contract_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contract report with the error that would abort the run, or a null error if validation passes."""
    report_df = materialize(contract_report(spark, data_dir))
    error = None
    try:
        contract.enforce_contract(report_df)
    except contract.ContractBroken as exc:
        error = str(exc)
    return report_df.withColumn("error", lit(error).cast("string"))
