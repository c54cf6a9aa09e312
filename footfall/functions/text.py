"""Substring matching, UTF-8 repair and truncation to a byte length."""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches well-formed UTF-8 byte sequences (RFC 3629) in text decoded as one character per byte.
_UTF8_SEQUENCE_PATTERN = (
    r"[\x00-\x7F]++"
    r"|[\xC2-\xDF][\x80-\xBF]"
    r"|\xE0[\xA0-\xBF][\x80-\xBF]"
    r"|[\xE1-\xEC\xEE\xEF][\x80-\xBF]{2}"
    r"|\xED[\x80-\x9F][\x80-\xBF]"
    r"|\xF0[\x90-\xBF][\x80-\xBF]{2}"
    r"|[\xF1-\xF3][\x80-\xBF]{3}"
    r"|\xF4[\x80-\x8F][\x80-\xBF]{2}"
)
_NEXT_INVALID_BYTE_PATTERN = rf"\G((?:{_UTF8_SEQUENCE_PATTERN})*+)[\x80-\xFF]"
_MAX_UTF8_CHAR_BYTES = 4


def contains_any(text: Column, substrings: Sequence[str]) -> Column:
    """Check whether ``text`` contains any literal substring, case-sensitively. Propagates null."""
    return reduce(operator.or_, (text.contains(substring) for substring in substrings))


def is_non_empty(text: Column) -> Column:
    """Check whether ``text`` is neither null nor empty."""
    return text.isNotNull() & (text != "")


def null_to_empty(text: Column) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def bytes_as_chars(data: Column) -> Column:
    """Decode one character per byte, so regexes can split data that is not valid UTF-8."""
    return F.decode(data, "ISO-8859-1")


def chars_as_bytes(text: Column) -> Column:
    """Encode one byte per character; the inverse of :func:`bytes_as_chars`."""
    return F.encode(text, "ISO-8859-1")


def repair_utf8(data: Column) -> Column:
    """Decode UTF-8, replacing each invalid byte with '?'. Any U+FFFD in the input is preserved."""
    text = data.cast("string")
    repaired = F.regexp_replace(bytes_as_chars(data), _NEXT_INVALID_BYTE_PATTERN, "$1?")
    return F.when(F.is_valid_utf8(text), text).otherwise(
        chars_as_bytes(repaired).cast("string")
    )


def truncate_to_chars(text: Column, max_chars: int | None) -> Column:
    """Truncate ``text`` to ``max_chars`` characters, or return it unchanged if the limit is None."""
    return text if max_chars is None else F.substring(text, 1, max_chars)


def truncate_to_bytes(text: Column, max_bytes: int) -> Column:
    """Truncate ``text`` to at most ``max_bytes`` UTF-8 bytes without splitting a character."""
    data = text.cast("binary")
    prefixes = [
        F.try_validate_utf8(
            F.substring(data, 1, max_bytes - dropped_bytes).cast("string")
        )
        for dropped_bytes in range(_MAX_UTF8_CHAR_BYTES)
    ]
    return F.when(F.octet_length(text) > max_bytes, F.coalesce(*prefixes)).otherwise(
        text
    )


def clean_text(text: Column, max_bytes: int | None) -> Column:
    """Truncate ``text`` to ``max_bytes`` bytes, if set, and strip trailing spaces."""
    return F.rtrim(text if max_bytes is None else truncate_to_bytes(text, max_bytes))
