"""Column expressions for cleaning labels and categories."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import char, concat, lit, replace, trim, upper, when

from histolake.functions.columns import ColumnOrName, as_column

UNKNOWN = "UNKNOWN"


def normalise_text(text: ColumnOrName) -> Column:
    """Trim spaces and uppercase. Tabs and non-breaking spaces are kept, so they stay detectable."""
    return upper(trim(text))


def clean_label(text: ColumnOrName, valid_labels: Iterable[str]) -> Column:
    """Return the normalised text if it is a valid label, otherwise null."""
    label = normalise_text(text)
    return when(label.isin(*valid_labels), label)


def clean_category(text: ColumnOrName) -> Column:
    """Return the normalised text, or UNKNOWN if it is null or empty."""
    category = normalise_text(text)
    return when(category != "", category).otherwise(UNKNOWN)


def display_name(text: ColumnOrName) -> Column:
    """Format a category as a chart label by replacing underscores with spaces."""
    return replace(text, lit("_"), lit(" "))


def cluster_name(cluster_id: ColumnOrName) -> Column:
    """Return 'Cluster A' for cluster 0, 'Cluster B' for cluster 1, and so on."""
    return concat(lit("Cluster "), char(as_column(cluster_id) + ord("A")))
