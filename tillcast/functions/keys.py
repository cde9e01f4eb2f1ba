"""Normalization, validation and formatting of UUID customer keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    concat_ws,
    conv,
    isnotnull,
    lit,
    lower,
    octet_length,
    raise_error,
    replace,
    unhex,
    when,
)

KEY_DIGITS = 32


def _remove_substrings(text: Column | str, *substrings: str) -> Column:
    for substring in substrings:
        text = replace(text, lit(substring))
    return text


def clean_key(raw: Column | str) -> Column:
    """Normalize a key to 32 lowercase hex digits, returning null if it is not a UUID.

    Case, hyphens, outer braces and ``urn:uuid:`` are ignored. Whitespace makes a key invalid.
    """
    unhyphenated = _remove_substrings(raw, "-")
    unwrapped = _remove_substrings(
        btrim(_remove_substrings(raw, "urn:", "uuid:"), lit("{}")), "-"
    )
    # Fast path for the common case: 32 bytes without hyphens leave no room for braces or a prefix.
    digits = when(octet_length(unhyphenated) == KEY_DIGITS, unhyphenated).otherwise(
        unwrapped
    )
    is_valid = (octet_length(digits) == KEY_DIGITS) & unhex(digits).isNotNull()
    return when(is_valid, lower(digits))


def clean_key_or_fail(raw: Column | str) -> Column:
    """Normalize like ``clean_key``, but fail the job on an invalid key and report its value."""
    message = concat(lit("Invalid customer key: "), coalesce(raw, lit("null")))
    return coalesce(clean_key(raw), raise_error(message))


def display_key(key: Column | str) -> Column:
    """Format a normalized key in the hyphenated 8-4-4-4-12 form used for export."""
    groups = ((1, 8), (9, 4), (13, 4), (17, 4), (21, 12))
    return when(
        isnotnull(key),
        concat_ws("-", *(F.substring(key, start, length) for start, length in groups)),
    )


def key_as_number(key: Column | str) -> Column:
    """Convert a normalized key to its unsigned 128-bit value, approximated as a double."""
    high, low = (
        conv(F.substring(key, start, 16), 16, 10).cast("double") for start in (1, 17)
    )
    return high * 2.0**64 + low
