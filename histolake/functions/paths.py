"""Column expressions for parsing slash-separated file paths."""

from pyspark.sql import Column
from pyspark.sql.functions import lower, substring_index, when

from histolake.functions.columns import ColumnOrName, as_column


def file_name(path: ColumnOrName) -> Column:
    """Return the last path segment."""
    return substring_index(path, "/", -1)


def extension(path: ColumnOrName) -> Column:
    """Return the lowercase file extension without the dot, or an empty string if there is none."""
    suffix = lower(substring_index(path, ".", -1))
    return when(file_name(path).contains("."), suffix).otherwise("")


def parent_folder(path: ColumnOrName) -> Column:
    """Return the parent folder name, or null for a bare file name."""
    parent = substring_index(substring_index(path, "/", -2), "/", 1)
    return when(as_column(path).contains("/"), parent)
