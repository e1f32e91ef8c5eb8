"""Helpers for inspecting XML records whose schema is not known in advance."""

from collections import Counter
from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from landfall.functions.expressions import apply_string_udf

WHITESPACE_CHARS = " \t\r\n"

# Regex fragments: XML whitespace, characters forbidden in XML (for use in a character class; Java matches
# enumerated characters far faster than ranges), and entity or character references that are always valid after "&".
WHITESPACE_PATTERN = r"[ \t\r\n]"
FORBIDDEN_CHARS = (
    "".join(rf"\x{code:02x}" for code in range(32) if chr(code) not in WHITESPACE_CHARS)
    + r"\ufffe-\uffff"
)
KNOWN_ESCAPE_PATTERN = "(?:amp|lt|gt|quot|apos|#[1-9][0-9]{2,3});"

# A value starts after a tag's ">" or an attribute's opening quote (group 1) and ends at the next tag or quote.
_VALUE_START_PATTERN = f"[>\"'](?<=>|=.)(?<=(.)){WHITESPACE_PATTERN}*+"
_VALUE_END_PATTERN = f"{WHITESPACE_PATTERN}*+(?=[<\"'])"

# One placeholder per value type: string, decimal, unsigned 32-bit integer, and other 64-bit integer.
_PLACEHOLDER_PATTERNS = {
    "x": rf"(?!(?:[+-]?[0-9]++(?:\.[0-9]++)?|true|false){_VALUE_END_PATTERN})(?:[^<>=&\"'{FORBIDDEN_CHARS}]++|&{KNOWN_ESCAPE_PATTERN})++",
    "1.5": r"[+-]?[0-9]++\.[0-9]++",
    "1": r"\+?0*[0-9]{1,9}+",
    "-1": r"-[1-9][0-9]{0,17}+|\+?[1-9][0-9]{10,17}+",
}

_NODE_SCHEMA = (
    StructType()
    .add("path", "string")
    .add("location", "string")
    .add("text", "string")
    .add("is_nested", "boolean")
    .add("follows", "string")
    .add("occurrence", "integer")
    .add("is_first", "boolean")
    .add("repeats_path", "boolean")
    .add("is_mixed", "boolean")
)


def shape(record: Column) -> Column:
    """Replace each value in the record with a placeholder of the same type.

    This preserves structure, value types and well-formedness, so billions of records reduce to a few distinct
    shapes that can be inspected instead. Values that cannot be replaced safely are left unchanged.
    """
    masked = record
    for placeholder, pattern in _PLACEHOLDER_PATTERNS.items():
        masked = F.regexp_replace(
            masked,
            f"{_VALUE_START_PATTERN}(?:{pattern}){_VALUE_END_PATTERN}",
            rf"$1\{placeholder}",
        )
    return F.when(record.contains("<!") | record.contains("<?"), record).otherwise(
        masked
    )


def extract_xml_nodes(record: Column) -> Column:
    """Return an array with a struct per element and attribute below the root, or null if the record is malformed.

    ================  ===========================================================
    ``path``          flattened column name, such as ``Address.City`` or ``_Id``
    ``location``      unambiguous XPath-style path: ``Address/City`` or ``@Id``
    ``text``          decoded and trimmed value; empty if it has child elements
    ``is_nested``     whether it has child elements or attributes
    ``follows``       location of the previous sibling element
    ``occurrence``    1-based index among siblings with the same location
    ``is_first``      true for exactly one node per path in the record
    ``repeats_path``  whether an earlier sibling has the same path
    ``is_mixed``      whether it has mixed content (text and child elements)
    ================  ===========================================================

    This step runs in Python because ``from_xml`` requires a schema and loses element order and repetition.
    """
    return apply_string_udf(_outline, ArrayType(_NODE_SCHEMA), record)


def location_to_column_name(location: str) -> str:
    """Convert a location to its flattened column name, e.g. ``Box/@id`` to ``Box._id``."""
    return location.replace("/", ".").replace("@", "_")


def _outline(record: str) -> list[tuple] | None:
    root = _parse(record)
    if root is None:
        return None
    nodes, seen_paths, stack = [], set(), [("", root)]
    while stack:
        prefix, parent = stack.pop()
        members = [
            (f"{prefix}@{name}", value, False, None, False)
            for name, value in parent.items()
            if name.partition(":")[0] != "xmlns"
        ]
        prev_location = None
        for child in parent:
            location = prefix + child.tag
            is_nested = bool(len(child) or child.keys())
            members.append(
                (
                    location,
                    "" if len(child) else child.text or "",
                    is_nested,
                    prev_location,
                    _has_mixed_content(child),
                )
            )
            prev_location = location
            if is_nested:
                stack.append((location + "/", child))

        location_counts = Counter()
        path_counts = Counter()
        for location, text, is_nested, prev_location, is_mixed in members:
            path = location_to_column_name(location)
            location_counts[location] += 1
            path_counts[path] += 1
            occurrence_fields = (
                location_counts[location],
                path not in seen_paths,
                path_counts[path] > 1,
            )
            nodes.append(
                (
                    path,
                    location,
                    text.strip(WHITESPACE_CHARS),
                    is_nested,
                    prev_location,
                    *occurrence_fields,
                    is_mixed,
                )
            )
            seen_paths.add(path)
    return nodes


def _has_mixed_content(element: Element) -> bool:
    texts = [element.text, *(child.tail for child in element)] if len(element) else []
    return any(text and text.strip(WHITESPACE_CHARS) for text in texts)


def _parse(record: str) -> Element | None:
    """Parse without resolving namespaces, as Spark's reader does, since a prefix may be bound outside the record."""
    builder = TreeBuilder()
    parser = expat.ParserCreate()
    parser.buffer_text = True
    parser.StartElementHandler = builder.start
    parser.EndElementHandler = builder.end
    parser.CharacterDataHandler = builder.data
    try:
        parser.Parse(record, True)
    except expat.ExpatError:
        return None
    return builder.close()
