"""Text normalisation, numeric string parsing and set similarity."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from landfall.functions.expressions import let


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def normalize_whitespace(text: Column) -> Column:
    """Collapse consecutive spaces, tabs and line breaks into a single space, then trim."""
    return F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))


def phone_digits(phone: Column) -> Column:
    """Extract the digits of a phone number, returning null for placeholders with no non-zero digit."""
    return F.when(phone.rlike("[1-9]"), F.regexp_replace(phone, "[^0-9]", ""))


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed digit string as a 64-bit integer, returning null for anything else."""
    return F.when(text.rlike(r"\A[+-]?[0-9]+\z"), text.try_cast("bigint"))


def integer_range_regex(max_value: int) -> str:
    """Build a regex matching integers from 0 to ``max_value``, written with no more digits than ``max_value``."""
    digits = str(max_value)
    shorter_patterns = [f"[0-9]{{1,{len(digits) - 1}}}"] if max_value > 9 else []
    same_length_patterns = [
        f"{digits[:index]}[0-{int(digit) - 1}][0-9]{{{len(digits) - index - 1}}}"
        for index, digit in enumerate(digits)
        if digit != "0"
    ]
    return "(?:" + "|".join([*shorter_patterns, *same_length_patterns, digits]) + ")"


def trigrams(text: Column) -> Column:
    """Extract the distinct code point trigrams of ``text`` in one linear pass."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit("(?s)(?=(.{3}))."), 1))


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard index of two duplicate-free arrays, or null if either is null or both are empty."""

    def compute_similarity(sets: Column) -> Column:
        total_size = F.size(sets.left) + F.size(sets.right)
        intersection_size = F.array_size(F.array_intersect(sets.left, sets.right))
        return let(
            intersection_size,
            lambda overlap: F.try_divide(overlap, total_size - overlap),
        )

    return let(F.struct(left.alias("left"), right.alias("right")), compute_similarity)
