"""Strict parsing of JSON documents that may be truncated or have trailing content."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    md5,
    schema_of_variant,
    size,
    transform,
    when,
)

from histolake.functions.columns import ColumnOrName

_STRICT_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(document: ColumnOrName, fields: str) -> Column:
    """Parse JSON into a struct with the given DDL fields, or null unless it is exactly one object.

    ``from_json`` stops after the first value and ignores trailing content. Wrapping the document in
    an array, followed by a sentinel, forces a full parse. The input could close that array itself,
    so the sentinel holds the input's digest, which the input cannot contain.
    """
    digest = md5(document)
    wrapped = concat(lit("["), document, lit(',{"_digest":"'), digest, lit('"}]'))
    parsed = from_json(
        wrapped, f"array<struct<{fields}, _digest: string>>", _STRICT_OPTIONS
    )

    def unwrap(pair: Column) -> Column:
        is_valid = (size(pair) == 2) & (get(pair, 1)["_digest"] == digest)
        return when(is_valid, pair[0].dropFields("_digest"))

    return transform(array(parsed), unwrap)[0]


def text_of(variant: Column) -> Column:
    """Return the variant's value if it is a string, otherwise null."""
    return when(schema_of_variant(variant) == "STRING", variant.cast("string"))


def variant_to_long(variant: Column) -> Column:
    """Return the variant's value if it is a 64-bit integer, otherwise null."""
    return when(schema_of_variant(variant) == "BIGINT", variant.cast("bigint"))
