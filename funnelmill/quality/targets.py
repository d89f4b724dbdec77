"""Validation of the manually maintained targets, which the daily job's quality gate does not cover."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_compact, col, count, explode, when

from funnelmill.functions.parsing import is_non_empty, read_date, read_integer
from funnelmill.rules import GRADES, STAGES
from funnelmill.tables import RAW_TARGETS


def _is_not_true(condition: Column) -> Column:
    return ~condition.eqNullSafe(True)


def find_target_violations(raw_df: DataFrame) -> DataFrame:
    """Return one row per distinct raw target and violation, with the target's occurrence count in ``copies``."""
    month = read_integer(col("mes"))
    target_date = read_date(col("data"), day_first=True)
    key_window = Window.partitionBy(
        *(name for name in RAW_TARGETS.columns if name != "meta")
    )
    checks = {
        "repeated_row": col("copies") > 1,
        "missing_key": ~(is_non_empty(col("conta")) & is_non_empty(col("canal_mkt"))),
        "unknown_stage": _is_not_true(col("etapa").isin(*STAGES)),
        "invalid_grade": _is_not_true(col("perfil").isin(*GRADES)),
        "bad_month": _is_not_true(month.between(1, 12)),
        "bad_target": _is_not_true(read_integer(col("meta")) >= 0),
        "bad_date": target_date.isNull(),
        "month_mismatch": month != F.month(target_date),
        "several_targets": count("*").over(key_window) > 1,
    }
    violations = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    targets_df = (
        raw_df.groupBy(*RAW_TARGETS.columns)
        .agg(count("*").alias("copies"))
        .withColumn("found", violations)
    )
    return targets_df.select(
        *RAW_TARGETS.columns, explode("found").alias("problem"), "copies"
    )
