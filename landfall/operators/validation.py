"""Validate XML records against an XSD.

Spark creates a new validator for every record, which costs five times as much as parsing it. Most schemas
only define a sequence of elements, and most records contain no unusual markup. In those cases a single regex
gives the same result about 30 times faster. Everything else falls back to Spark's validator.
"""

import math
import re
from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from landfall.functions.expressions import any_of
from landfall.functions.text import integer_range_regex
from landfall.functions.xml import (
    FORBIDDEN_CHARS,
    KNOWN_ESCAPE_PATTERN,
    WHITESPACE_PATTERN,
)
from landfall.operators.quarantine import CORRUPT_RECORD
from landfall.sources.xsd import Declaration, Xsd

# Text content patterns for the XSD types that the regex fast path supports.
_TEXT_PATTERNS = {
    "string": rf"(?:[^<&\]{FORBIDDEN_CHARS}]++|&{KNOWN_ESCAPE_PATTERN}|\](?!\]>)|<!\[CDATA\[[^\]{FORBIDDEN_CHARS}]*+\]\]>)*+",
    "unsignedInt": rf"{WHITESPACE_PATTERN}*+(?:\+?0*{integer_range_regex(2**32 - 1)}|-0+){WHITESPACE_PATTERN}*+",
}
_QUOTED_STRING = "|".join(
    f"{quote}(?:[^<&{quote}{FORBIDDEN_CHARS}]++|&{KNOWN_ESCAPE_PATTERN})*+{quote}"
    for quote in "\"'"
)

# A valid record can fail the regex only if it contains one of these: a comment, a CDATA section that is not
# plain text, a processing instruction, an uncommon character reference, or a namespace.
_UNUSUAL_MARKUP = (
    r"<!(?!\[CDATA\[[-+0-9\s]*+[^\]]++\]\]>)",
    r"<\?",
    f"&(?=#)(?!{KNOWN_ESCAPE_PATTERN})",
    "xmlns",
)

# Capped because the regex enumerates every permutation of an element's attributes.
_MAX_ATTRIBUTES = 4


def conforms_to_xsd(spark: SparkSession, record: Column, xsd: Xsd) -> Column:
    """Check whether the XML string ``record`` is well-formed and valid against ``xsd``."""
    validator_result = passes_validator(spark, record, xsd)
    pattern = record_pattern(xsd)
    if pattern is None:
        return validator_result
    return record.rlike(pattern) | (
        any_of(map(record.rlike, _UNUSUAL_MARKUP)) & validator_result
    )


def conforms_to_xsd_fast(record: Column, xsd: Xsd) -> Column:
    """Validate ``record`` by regex only. Accepts most valid records and rejects any with undeclared content."""
    pattern = record_pattern(xsd)
    return F.lit(False) if pattern is None else record.rlike(pattern)


def passes_validator(spark: SparkSession, record: Column, xsd: Xsd) -> Column:
    """Check whether ``record`` passes Spark's built-in XSD validation."""
    options = {
        "columnNameOfCorruptRecord": CORRUPT_RECORD,
        "rowValidationXSDPath": xsd.publish(spark),
    }
    return F.from_xml(record, f"{CORRUPT_RECORD} string", options)[
        CORRUPT_RECORD
    ].isNull()


def record_pattern(xsd: Xsd) -> str | None:
    """Build a regex that matches only valid records, including every valid record without unusual markup.

    Returns ``None`` if the schema has constraints that the regex cannot check.
    """
    if not xsd.is_plain or len(xsd.row_tags) != 1:
        return None
    row_tag = xsd.row_tags[0]
    try:
        return rf"\A{_nested_element_pattern(row_tag, '', xsd.declarations(row_tag))}{WHITESPACE_PATTERN}*+\z"
    except ValueError:
        return None


def _nested_element_pattern(
    name: str, location: str, declarations: Sequence[Declaration]
) -> str:
    members = [
        declaration for declaration in declarations if declaration.parent == location
    ]
    attributes = [
        _attribute_pattern(member) for member in members if member.is_attribute
    ]
    children = [member for member in members if not member.is_attribute]
    if not members or len({member.location for member in members}) < len(members):
        raise ValueError(f"{name} has an unknown type, or declares a name twice")
    if len(attributes) > _MAX_ATTRIBUTES:
        raise ValueError(f"{name} has too many attributes")
    content = "".join(
        _repeated_element_pattern(child, declarations) for child in children
    ) + (f"{WHITESPACE_PATTERN}*+" if children else "")
    attribute_permutations = "|".join(map("".join, permutations(attributes)))
    return _element_pattern(
        name,
        attribute_permutations,
        content,
        may_be_empty=not any(child.min_occurs for child in children),
    )


def _repeated_element_pattern(
    child: Declaration, declarations: Sequence[Declaration]
) -> str:
    if child.type_name in _TEXT_PATTERNS:
        pattern = _element_pattern(
            child.name,
            "",
            _TEXT_PATTERNS[child.type_name],
            may_be_empty=child.type_name == "string",
        )
    else:
        pattern = _nested_element_pattern(child.name, child.location, declarations)
    return f"(?:{pattern}){{{child.min_occurs},{'' if child.max_occurs == math.inf else child.max_occurs}}}+"


def _element_pattern(
    name: str, attributes: str, content: str, may_be_empty: bool
) -> str:
    tag = re.escape(name)
    return f"{WHITESPACE_PATTERN}*+<{tag}(?:{attributes}){WHITESPACE_PATTERN}*+(?:>{content}</{tag}{WHITESPACE_PATTERN}*+>{'|/>' if may_be_empty else ''})"


def _attribute_pattern(declaration: Declaration) -> str:
    if declaration.type_name != "string":
        raise ValueError(f"{declaration.name} is not a string")
    pattern = f"{WHITESPACE_PATTERN}++{re.escape(declaration.name)}{WHITESPACE_PATTERN}*+={WHITESPACE_PATTERN}*+(?:{_QUOTED_STRING})"
    return pattern if declaration.min_occurs else f"(?:{pattern})?"
