"""Split XML documents into record strings, and parse those strings into columns.

Documents are split before parsing, so a malformed record does not affect other records in the same document.

A schema field maps to the child element of the same name, and ``_name`` maps to an attribute. ``_VALUE`` holds the text
of an element without children, and ``_TEXT`` holds mixed content (the text between child elements). An ``xml`` entry
in a field's metadata overrides this mapping with an element name, ``@name``, ``#value`` or ``#text``.
"""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from landfall.functions.expressions import any_of, with_pushdown_barrier, let
from landfall.functions.names import column, columns
from landfall.functions.text import parse_integer
from landfall.functions.xml import FORBIDDEN_CHARS, WHITESPACE_PATTERN, WHITESPACE_CHARS
from landfall.operators.quarantine import CORRUPT_RECORD
from landfall.operators.validation import conforms_to_xsd
from landfall.sources.xsd import Xsd

CONTENT = "content"
RECORD = "record"
RECORD_INDEX = "record_index"

# Element names cannot start with "@" or "#", so these markers never collide with them.
ATTRIBUTE, OWN_VALUE, LOOSE_TEXT = "@", "#value", "#text"
TEXT_FIELDS = {OWN_VALUE: "_VALUE", LOOSE_TEXT: "_TEXT"}
NODE_NAME = "xml"

_UNPARSED = "#unparsed"
_PARSER_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _UNPARSED,
    "attributePrefix": ATTRIBUTE,
    "valueTag": LOOSE_TEXT,
    "ignoreSurroundingSpaces": "false",
}

# Malformed input that Spark's parser accepts: forbidden characters, and trailing content after a self-closing record.
_UNDETECTED_MALFORMED_PATTERN = rf"""[{FORBIDDEN_CHARS}]|\A<(?:[^>"'/]++|"[^"]*+"|'[^']*+')*+/>{WHITESPACE_PATTERN}*+[\s\S]"""


def extract_record_texts(
    content: Column, row_tag: str, keep_unfinished: bool = False
) -> Column:
    """Return an array of the raw text of each record in the XML document ``content``.

    A record spans from a ``row_tag`` start tag through the next end tag, regardless of surrounding content, so
    complete records are recovered from malformed documents. With ``keep_unfinished``, a truncated final record
    (from an unclosed start tag to the end of the document) is included too.
    """
    start = f"<{re.escape(row_tag)}(?:{WHITESPACE_PATTERN}|>)"
    end = f"</{re.escape(row_tag)}{WHITESPACE_PATTERN}*>"
    # The second alternative consumes a truncated record in one match, which keeps the search linear.
    matches = F.regexp_extract_all(
        content, F.lit(f"(?s)({start}.*?{end})|{start}.*"), 0 if keep_unfinished else 1
    )
    return F.array_remove(matches, "")


def split_records(
    documents: DataFrame, row_tag: str, keep_unfinished: bool = False
) -> DataFrame:
    """Explode ``content`` into ``record_index`` and ``record`` rows using :func:`extract_record_texts`."""
    record_texts = extract_record_texts(F.col(CONTENT), row_tag, keep_unfinished)
    return documents.select(
        "*", F.posexplode(record_texts).alias(RECORD_INDEX, RECORD)
    ).drop(CONTENT)


def validate_records(records: DataFrame, xsd: Xsd) -> DataFrame:
    """Validate against ``xsd`` without decoding. Add ``_corrupt_record``: the ``record`` text if invalid, else null."""
    corrupt_record = F.when(
        ~conforms_to_xsd(records.sparkSession, F.col(RECORD), xsd), F.col(RECORD)
    )
    return records.withColumn(CORRUPT_RECORD, with_pushdown_barrier(corrupt_record))


def parse_records(
    records: DataFrame, schema: StructType, xsd: Xsd | None = None
) -> DataFrame:
    """Parse ``record``, replacing it with the columns of ``schema`` and ``_corrupt_record``.

    If a record is malformed, violates ``xsd`` or has a value that cannot be cast, ``_corrupt_record`` holds its text
    and its parsed columns are null. Values are trimmed, and nodes not in ``schema`` are dropped, even within text.
    As in Spark's XML reader, names are case-sensitive only when ``spark.sql.caseSensitive`` is enabled.
    """
    schema = StructType(
        [field for field in schema.toNullable() if field.name != CORRUPT_RECORD]
    )
    # If the XSD disallows markup within text, values can be read as plain strings, which is faster.
    parser_schema = _build_parser_schema(
        schema, plain_texts=xsd is not None and xsd.is_plain
    ).add(_UNPARSED, "string")
    record = F.col(RECORD)
    should_parse = (
        ~record.rlike(_UNDETECTED_MALFORMED_PATTERN)
        if xsd is None
        else conforms_to_xsd(records.sparkSession, record, xsd)
    )
    parsed = F.when(should_parse, F.from_xml(record, parser_schema, _PARSER_OPTIONS))
    text_values = let(
        parsed,
        lambda nodes: F.when(
            nodes[_UNPARSED].isNull(),
            _extract_text_values(nodes, parser_schema, schema),
        ),
    )

    decoded = records.withColumn("__texts", with_pushdown_barrier(text_values))
    is_valid = F.isnotnull("__texts") & ~_has_cast_failure(F.col("__texts"), schema)
    typed_cols = [
        F.when(
            is_valid, _cast_value(F.col("__texts")[field.name], field.dataType)
        ).alias(field.name)
        for field in schema
    ]
    passthrough_cols = columns(name for name in records.columns if name != RECORD)
    return decoded.select(
        *passthrough_cols, *typed_cols, F.when(~is_valid, record).alias(CORRUPT_RECORD)
    )


def node_name(field: StructField) -> str:
    """Return the XML node that a field maps to: an element name, ``@name``, ``#value`` or ``#text``."""
    default_node = {name: node for node, name in TEXT_FIELDS.items()}.get(
        field.name, re.sub("^_", ATTRIBUTE, field.name)
    )
    return field.metadata.get(NODE_NAME, default_node)


def to_string_schema(data_type: DataType) -> DataType:
    """Return ``data_type`` with every leaf type replaced by string.

    With a typed schema, one failed cast rejects the whole record. Reading strings and then applying
    :func:`cast_to_schema` nulls only the invalid value.
    """
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(
                        field.name,
                        to_string_schema(field.dataType),
                        True,
                        field.metadata,
                    )
                    for field in data_type
                ]
            )
        case ArrayType():
            return ArrayType(to_string_schema(data_type.elementType))
        case _:
            return StringType()


def cast_to_schema(records: DataFrame, schema: StructType) -> DataFrame:
    """Cast records read with :func:`to_string_schema` to ``schema``. Values that cannot be cast become null."""
    return records.withColumns(
        {
            field.name: _cast_value(column(field.name), field.dataType)
            for field in schema
        }
    )


def _build_parser_schema(data_type: DataType, plain_texts: bool) -> DataType:
    """Build the ``from_xml`` schema, using XML node names and separating each element's text from its children."""
    if isinstance(data_type, ArrayType):
        return ArrayType(_build_parser_schema(data_type.elementType, plain_texts))
    if not isinstance(data_type, StructType):
        return (
            StringType()
            if plain_texts
            else StructType().add(LOOSE_TEXT, ArrayType(StringType()))
        )
    parser_schema = StructType()
    for field in data_type:
        if (node := node_name(field)) not in TEXT_FIELDS:
            parser_schema.add(
                node,
                (
                    StringType()
                    if node[0] == ATTRIBUTE
                    else _build_parser_schema(field.dataType, plain_texts)
                ),
            )
    return (
        parser_schema
        if len(parser_schema) == len(data_type)
        else parser_schema.add(LOOSE_TEXT, ArrayType(StringType()))
    )


def _extract_text_values(
    parsed: Column, parser_schema: DataType, data_type: DataType
) -> Column:
    """Reshape ``parsed`` from ``parser_schema`` to the structure of ``data_type``, with trimmed string values."""
    if isinstance(data_type, ArrayType):
        return F.transform(
            parsed,
            lambda item: _extract_text_values(
                item, parser_schema.elementType, data_type.elementType
            ),
        )
    if isinstance(parser_schema, StringType):
        return _trim_whitespace(parsed)
    if not isinstance(data_type, StructType):
        return F.when(
            parsed.isNotNull(), _trim_whitespace(F.concat_ws("", parsed[LOOSE_TEXT]))
        )

    def extract_field(field: StructField) -> Column:
        if (node := node_name(field)) not in TEXT_FIELDS:
            return _extract_text_values(
                parsed[node], parser_schema[node].dataType, field.dataType
            )
        has_children = any_of(
            parsed[name].isNotNull()
            for name in parser_schema.names
            if name[0] not in "@#"
        )
        if node == OWN_VALUE:
            return F.when(
                ~has_children, _extract_text_values(parsed, parser_schema, StringType())
            )
        return F.when(has_children, F.transform(parsed[LOOSE_TEXT], _trim_whitespace))

    return F.when(
        parsed.isNotNull(),
        F.struct(*(extract_field(field).alias(field.name) for field in data_type)),
    )


def _trim_whitespace(text: Column) -> Column:
    return F.btrim(text, F.lit(WHITESPACE_CHARS))


def _has_cast_failure(text: Column, data_type: DataType) -> Column:
    """Return whether casting to ``data_type`` would turn any non-empty string into null."""
    match data_type:
        case StructType():
            fields_to_cast = [
                field
                for field in data_type
                if field.dataType != to_string_schema(field.dataType)
            ]
            return any_of(
                _has_cast_failure(text[field.name], field.dataType)
                for field in fields_to_cast
            )
        case ArrayType():
            return text.isNotNull() & F.exists(
                text, lambda element: _has_cast_failure(element, data_type.elementType)
            )
        case _:
            return (
                text.isNotNull() & (text != "") & _cast_value(text, data_type).isNull()
            )


def _cast_value(text: Column, data_type: DataType) -> Column:
    match data_type:
        case _ if data_type == to_string_schema(data_type):
            return text
        case StructType():
            fields = [
                _cast_value(text[field.name], field.dataType).alias(field.name)
                for field in data_type
            ]
            return F.when(text.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                text, lambda element: _cast_value(element, data_type.elementType)
            )
        case LongType():
            return parse_integer(text)
        case _:
            return text.try_cast(data_type)
