"""Distinguish closed or re-keyed stores from stores with infrequent sales."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import count

# An active store has a 1 in 3,000 chance of missing this many expected sales periods.
MISSED_PERIODS = 8


def has_closed(period_col: str, last_period: int) -> Column:
    """Build an aggregate over a store's distinct sales days or weeks that flags unusually long inactivity."""
    activity_rate = (count(period_col) - 1) / (
        F.max(period_col).cast("bigint") - F.min(period_col) + 1
    )
    return (
        last_period - F.max(period_col).cast("bigint")
    ) * activity_rate >= MISSED_PERIODS
