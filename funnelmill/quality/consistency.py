"""Cross-column consistency checks on leads, which the data contract does not cover."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, inline, isnotnull, when

from funnelmill.functions.dates import month_of
from funnelmill.rules import GRADES


def _consistency_rules() -> dict[str, Column]:
    """Map each rule name to a predicate that is true if a lead passes and null if the rule does not apply."""
    grade = col("icp_score")
    grade_flags = array(*(f"is_{letter.lower()}" for letter in GRADES), "is_abc")
    expected_flags = array(
        *(grade == letter for letter in GRADES), grade.isin("A", "B", "C")
    )
    return {
        "sal_is_mql": when(col("converted_to_sal"), col("converted_to_mql")),
        "mql_has_date": when(col("converted_to_mql"), isnotnull("mql_created_date")),
        "sal_has_date": when(col("converted_to_sal"), isnotnull("sal_created_date")),
        "touch_order": col("first_touch_date") <= col("last_touch_date"),
        "stage_order": col("mql_created_date") <= col("sal_created_date"),
        "grade_flags": when(grade.isin(*GRADES), grade_flags == expected_flags),
        "month_matches": month_of(col("created_month"))
        == month_of(col("created_date")),
    }


def consistency_checks(funnel: DataFrame) -> DataFrame:
    """Count checked leads and violations per rule. Expects a funnel cleaned with the corrected rules."""
    rules = _consistency_rules()
    checks_df = funnel.select(
        *(predicate.alias(name) for name, predicate in rules.items())
    )
    agg_exprs = [
        expr(
            f"struct('{name}' AS rule_name, count({name}) AS checked, count_if(NOT {name}) AS violations)"
        )
        for name in rules
    ]
    return checks_df.agg(array(*agg_exprs).alias("results")).select(inline("results"))
