"""Silver data quality rules: row predicates, violation counts and pass/fail results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from barolake.functions.measures import is_valid_temperature


def violation_conditions() -> dict[str, Column]:
    """Return the violation predicate for each row-level rule, in evaluation order."""
    return {
        "null_event_id": col("event_id").isNull(),
        "null_city": col("city").isNull(),
        "null_observed_at": col("observed_at").isNull(),
        "invalid_temperature": is_valid_temperature("temperature_c").eqNullSafe(False),
    }


def first_violated_rule() -> Column:
    """Return the name of the first rule a row violates, or null if the row is valid."""
    return coalesce(
        *[
            when(is_violated, rule)
            for rule, is_violated in violation_conditions().items()
        ]
    )


def count_violations(silver: DataFrame, *group_cols: str) -> DataFrame:
    """Count ``total_rows`` and violations of each rule, per group or across all of Silver."""
    return silver.groupBy(*group_cols).agg(
        count("*").alias("total_rows"),
        *[
            count_if(is_violated).alias(rule)
            for rule, is_violated in violation_conditions().items()
        ],
    )


def evaluate_rules(silver: DataFrame) -> DataFrame:
    """Return one row per rule with its count, status and first-failure flag, in a single pass."""
    pass_conditions = {"total_rows": col("total_rows") > 0}
    pass_conditions |= {rule: col(rule) == 0 for rule in violation_conditions()}
    results, all_previous_passed = [], lit(True)
    for rule_order, (rule, passed) in enumerate(pass_conditions.items(), start=1):
        results.append(
            struct(
                lit(rule_order).alias("rule_order"),
                lit(rule).alias("rule"),
                col(rule).alias("observed"),
                passed.alias("passed"),
                (all_previous_passed & ~passed).alias("first_failure"),
            )
        )
        all_previous_passed &= passed
    return count_violations(silver).select(inline(array(*results)))
