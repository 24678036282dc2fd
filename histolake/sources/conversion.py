"""Lossless casting of source Arrow columns to the target table's types."""

import math
from decimal import Decimal, InvalidOperation

import pyarrow as pa
import pyarrow.compute as pc

_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
_BOOLEAN_VALUES = {
    "true": True,
    "1": True,
    "1.0": True,
    "false": False,
    "0": False,
    "0.0": False,
}
# Maximum precision of a double, in significant decimal digits.
_DOUBLE_DIGITS = 17


def cast_to_type(values: pa.Array, target: pa.DataType) -> pa.Array:
    """Cast values to the target type, returning null for any it can't represent exactly."""
    if values.type == target:
        return values
    if pa.types.is_string(target):
        return cast_to_string(values)
    if not (_is_numeric_type(target) or pa.types.is_boolean(target)):
        # Schema merging keeps other types only if all fragments agree, so only the Arrow layout differs.
        return values.cast(target, safe=False)
    if _is_numeric_type(values.type) and _is_numeric_type(target):
        try:
            return values.cast(target)
        except pa.ArrowInvalid:
            return pa.array(
                [_cast_lossless(value, target) for value in values.to_pylist()], target
            )
    encoded = cast_to_string(values).dictionary_encode()
    dictionary = pa.array(
        [_cast_lossless(text, target) for text in encoded.dictionary.to_pylist()],
        target,
    )
    return dictionary.take(encoded.indices)


def cast_to_string(values: pa.Array) -> pa.Array:
    """Cast values of any type to strings."""
    try:
        return values.cast(pa.string())
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError):
        return pa.array(
            [None if value is None else str(value) for value in values.to_pylist()],
            "string",
        )


def cast_to_finite_double(values: pa.Array) -> pa.Array:
    """Cast numbers or space-padded numeric strings to finite doubles; anything else becomes null."""
    if not _is_numeric_type(values.type):
        trimmed = pc.utf8_trim(cast_to_string(values), " ")
        values = pc.if_else(
            pc.match_substring_regex(trimmed, _DECIMAL_PATTERN), trimmed, None
        )
    doubles = values.cast(pa.float64(), safe=False)
    return pc.if_else(pc.is_finite(doubles), doubles, None)


def _is_numeric_type(dtype: pa.DataType) -> bool:
    return pa.types.is_integer(dtype) or pa.types.is_floating(dtype)


def _cast_lossless(value: str | float | None, target: pa.DataType) -> float | None:
    if pa.types.is_boolean(target):
        return _BOOLEAN_VALUES.get(str(value).strip().lower())
    try:
        number = Decimal(value)
        as_float = float(number)
    except (InvalidOperation, TypeError, ValueError):
        return None
    if not math.isfinite(as_float):
        return (
            as_float
            if pa.types.is_floating(target) and not number.is_finite()
            else None
        )
    is_integral = number == int(number)
    if pa.types.is_integer(target):
        limit = 2 ** (target.bit_width - 1)
        return int(number) if is_integral and -limit <= number < limit else None
    fraction_fits_double = (
        not is_integral and len(number.normalize().as_tuple().digits) <= _DOUBLE_DIGITS
    )
    return (
        as_float
        if fraction_fits_double or number in (as_float, Decimal(repr(as_float)))
        else None
    )
