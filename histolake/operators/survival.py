"""Kaplan-Meier survival curves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    exp,
    lit,
    log1p,
    rint,
    try_divide,
    when,
)

from histolake.operators.ordered import with_running_totals

# Logarithms are summed as integer multiples of this step, so the sum is order-independent.
_LOG_QUANTISATION_STEP = 2.0**-56


def compute_survival_curves(
    df: DataFrame, by: Sequence[str], time_col: str, event_col: str
) -> DataFrame:
    """Compute at_risk, events and the Kaplan-Meier survival estimate per group and distinct time.

    ``event_col`` is true for an observed event, false for a censored follow-up, and null for a row
    that only adds a time point to the curve. Groups must be few, but each may have any number of
    time points.
    """
    counts_df = df.groupBy(*by, time_col).agg(
        count(event_col).alias("leaving"), count_if(event_col).alias("events")
    )
    at_risk_df = with_running_totals(counts_df, by, [desc(time_col)], at_risk="leaving")
    hazard = coalesce(try_divide("events", "at_risk"), lit(0.0))
    # The logarithm is null when everyone at risk has the event; survival is 0 from then on.
    quantised_log = coalesce(
        rint(log1p(-hazard) / _LOG_QUANTISATION_STEP).cast("bigint"), lit(0)
    )
    cumulative_df = with_running_totals(
        at_risk_df, by, [time_col], steps=quantised_log, ends=(hazard == 1).cast("int")
    )
    survival = when(col("ends") > 0, 0.0).otherwise(
        exp(col("steps") * _LOG_QUANTISATION_STEP)
    )
    return cumulative_df.select(
        *by, time_col, "at_risk", "events", survival.alias("survival")
    )
