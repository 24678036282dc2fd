"""Date truncation for ``timestamp_ntz`` columns, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import trunc

from histolake.functions.columns import ColumnOrName, as_column


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the timestamp's calendar date."""
    return as_column(timestamp).cast("date")


def truncate_to_week(timestamp: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's week."""
    return trunc(truncate_to_day(timestamp), "week")


def truncate_to_month(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return trunc(truncate_to_day(timestamp), "month")
