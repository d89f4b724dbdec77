"""The data contract that the clean funnel must meet before any report is delivered."""

import logging

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from funnelmill.functions.column_tests import (
    NOT_NULL,
    UNIQUE,
    accepted_values,
    is_unaccepted_value,
)
from funnelmill.functions.measures import pass_or_fail
from funnelmill.model import Table
from funnelmill.rules import GRADES, STANDARD, Rules

log = logging.getLogger(__name__)

# Maps the name of each violation count to its column and test.
CHECKS = {
    "null_id_count": ("id", NOT_NULL),
    "null_email_count": ("email", NOT_NULL),
    "null_last_touch_date_count": ("last_touch_date", NOT_NULL),
    "invalid_icp_score_count": ("icp_score", accepted_values(GRADES)),
    "duplicate_id_count": ("id", UNIQUE),
}


class ContractBroken(Exception):
    """Raised when the clean funnel violates the data contract. ``report`` holds the five violation counts."""

    def __init__(self, report: Row):
        super().__init__(
            f"The clean funnel breaks the data contract: {_format_check_counts(report)}"
        )
        self.report = report


def _format_check_counts(report: Row) -> str:
    return ", ".join(f"{name}={report[name]}" for name in CHECKS)


def lead_violation_conditions() -> dict[str, Column]:
    """Return the row-level violation predicates for typed leads, keyed by check name."""
    return {
        "null_email_count": isnull("email"),
        "null_last_touch_date_count": isnull("last_touch_date"),
        "invalid_icp_score_count": is_unaccepted_value(col("icp_score"), GRADES),
    }


def contract_report(funnel: DataFrame, rules: Rules = STANDARD) -> DataFrame:
    """Return one row with the five violation counts and ``validation_status``, in a single pass over ``funnel``.

    Under the standard rules an empty funnel passes, with null for every count except the duplicate count.
    """
    violation_counts = [
        test.failures(col(column)).alias(name)
        for name, (column, test) in CHECKS.items()
    ]
    report_df = funnel.agg(*violation_counts, (count("*") == 0).alias("empty"))
    failed = greatest(*CHECKS) > 0
    if rules.fail_on_empty:
        failed |= col("empty")
    else:
        value_checks = [
            name for name, (_, test) in CHECKS.items() if test is not UNIQUE
        ]
        report_df = report_df.withColumns(
            {name: when(~col("empty"), col(name)) for name in value_checks}
        )
    return report_df.select(*CHECKS, pass_or_fail(failed).alias("validation_status"))


def log_report(report: Row) -> None:
    """Log the status and the five violation counts of a :func:`contract_report`."""
    level = logging.INFO if report.validation_status == "PASS" else logging.WARNING
    log.log(
        level,
        "Data contract %s: %s",
        report.validation_status,
        _format_check_counts(report),
    )


def enforce_contract(report_df: DataFrame) -> Row:
    """Log a :func:`contract_report` and return its row, raising :class:`ContractBroken` if it failed."""
    report = report_df.first()
    log_report(report)
    if report.validation_status == "FAIL":
        raise ContractBroken(report)
    return report


def run_column_tests(table: Table, df: DataFrame) -> DataFrame:
    """Run all column tests declared by ``table`` in a single pass over ``df``, returning one row per test."""
    results = [
        struct(
            lit(table.name).alias("table_name"),
            lit(field.name).alias("column_name"),
            lit(test.name).alias("test_name"),
            count("*").alias("checked_rows"),
            test.failures(col(field.name)).alias("failures"),
        )
        for field in table.fields
        for test in field.tests
    ]
    if not results:
        raise ValueError(f"The table {table.name} declares no column tests.")
    results_df = df.agg(array(*results).alias("results")).select(inline("results"))
    return results_df.withColumn("status", pass_or_fail(col("failures") > 0))
