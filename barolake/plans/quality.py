"""Data quality checks for Silver."""

import logging

from pyspark.sql import SparkSession

from barolake.operators.rules import evaluate_rules
from barolake.sources.lake import SilverFolders

log = logging.getLogger(__name__)


class QualityError(Exception):
    """Raised when Silver violates a data quality rule."""

    def __init__(self, rule: str, observed: int) -> None:
        super().__init__(f"Silver breaks the rule {rule}: {observed} rows")
        self.rule, self.observed = rule, observed


def run_quality(spark: SparkSession, silver: SilverFolders) -> int:
    """Validate Silver in one pass and return its row count. Raise on the first failed rule."""
    results = evaluate_rules(silver.read(spark)).collect()
    counters = {result.rule: result.observed for result in results}
    log.info("Silver quality counters: %s", counters)
    for result in results:
        if result.first_failure:
            raise QualityError(result.rule, result.observed)
    log.info("all %d Silver rows pass the quality rules", counters["total_rows"])
    return counters["total_rows"]
