"""Infer the schema of XML records, and classify violations of a declared schema."""

from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    NumericType,
    StringType,
    StructType,
)

from landfall.functions.expressions import any_of, first_matching_label
from landfall.functions.names import column, deduplicate_names
from landfall.functions.text import parse_integer
from landfall.functions.xml import location_to_column_name, extract_xml_nodes, shape
from landfall.operators.quarantine import CORRUPT_RECORD
from landfall.operators.xml_records import (
    ATTRIBUTE,
    LOOSE_TEXT,
    NODE_NAME,
    OWN_VALUE,
    RECORD,
    TEXT_FIELDS,
    node_name,
    parse_records,
)
from landfall.session import scoped_settings
from landfall.sources.storage import materialize
from landfall.sources.xsd import Declaration

# XML names are case-sensitive, but Spark resolves them against a schema the same way as column names.
CASE_SENSITIVE_SETTINGS = {"spark.sql.caseSensitive": "true"}

# Not a valid XML name, so it cannot collide with an element or attribute.
_IS_CORRUPT = "#corrupt"
_DECODED_WRITE_SETTINGS = {
    # Each task writes valid and corrupt rows concurrently. A lower writer limit would force a sort first.
    "spark.sql.maxConcurrentOutputFileWriters": "3",
    # With Spark's 4 MB default, every few small documents would get their own task and output files.
    "spark.sql.files.openCostInBytes": "64k",
}

_VALUE_TYPES = {
    "bigint": LongType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "string": StringType(),
}
_UNSIGNED_INT_RANGE = (0, 2**32 - 1)
_LEAVES_TYPE = (
    "array<struct<path string, item_index int, text_value string, number_value double>>"
)


def explode_record_nodes(records: DataFrame) -> DataFrame:
    """Explode ``record`` into one row per node using :func:`extract_xml_nodes`. Malformed records yield no rows."""
    # With non-outer inline, Spark adds an empty-array filter that would parse every record a second time.
    nodes = records.select("*", F.inline_outer(extract_xml_nodes(F.col(RECORD)))).drop(
        RECORD
    )
    return nodes.filter(F.isnotnull("path"))


def infer_nodes(records: DataFrame) -> DataFrame:
    """Return one row per ``location`` in the well-formed records, with no sampling or limit on locations.

    ``value_type`` is the narrowest of bigint, double, boolean and string that fits all non-empty values of the
    ``path``, or null if there are none. The :func:`extract_xml_nodes` flags are ORed, and ``is_array`` is true if the
    location ever repeats under one parent. Summing ``records`` over a path gives the number of records containing it.

    Records are pre-aggregated by shape, so only distinct shapes are parsed.
    """
    shape_counts = records.groupBy(shape(F.col(RECORD)).alias(RECORD)).agg(
        F.count("*").alias("copies")
    )
    value = F.nullif(F.col("text"), F.lit(""))
    type_checks = {
        "bigint": parse_integer(value).isNotNull(),
        "double": value.rlike(r"\A[+-]?[0-9]+(\.[0-9]+)?\z"),
        "boolean": value.isin("true", "false"),
        "string": F.lit(True),
    }
    aggregations = [
        *(
            F.bool_or(flag).alias(flag)
            for flag in ("is_nested", "is_mixed", "repeats_path")
        ),
        (F.max("occurrence") > 1).alias("is_array"),
        F.sum(F.when(F.col("is_first"), F.col("copies"))).alias("records"),
        *(
            F.bool_and(F.when(value.isNotNull(), check)).alias(type_name)
            for type_name, check in type_checks.items()
        ),
    ]
    nodes = (
        explode_record_nodes(shape_counts)
        .groupBy("path", "location")
        .agg(*aggregations)
    )
    value_type = first_matching_label(
        **{
            type_name: F.bool_and(type_name).over(Window.partitionBy("path"))
            for type_name in type_checks
        }
    )
    return nodes.withColumn("value_type", value_type).drop(*type_checks)


def describe_paths(nodes: DataFrame) -> DataFrame:
    """Aggregate :func:`infer_nodes` output by ``path`` into ``data_type``, ``is_array`` and ``records``."""
    data_type = F.when(F.bool_or("is_nested"), "struct").otherwise(
        F.coalesce(F.min("value_type"), F.lit("string"))
    )
    return nodes.groupBy("path").agg(
        data_type.alias("data_type"),
        F.bool_or("repeats_path").alias("is_array"),
        F.sum("records").alias("records"),
    )


def to_read_schema(
    nodes: DataFrame, reserved_names: Collection[str] = ()
) -> StructType:
    """Convert :func:`infer_nodes` output to a schema for the XML readers, with fields sorted by name.

    Each location gets its own field. Colliding names are numbered: an attribute and an element with the same field
    name, names that differ only in case, or a name in ``reserved_names``. Field metadata keeps the original XML name.
    """
    children = defaultdict(dict)
    for row in nodes.collect():
        parent, _, name = row.location.rpartition("/")
        children[parent][name] = row
    return _build_struct_type(
        _member_types(children, ""), [CORRUPT_RECORD, *reserved_names]
    )


def decode_case_sensitive(records: DataFrame, schema: StructType) -> DataFrame:
    """Run :func:`parse_records` case-sensitively regardless of session config, and eagerly materialize the result.

    Valid and corrupt records are written to separate partitions, so reading one kind skips the other.
    """
    with scoped_settings(
        records.sparkSession, CASE_SENSITIVE_SETTINGS | _DECODED_WRITE_SETTINGS
    ):
        decoded = parse_records(records, schema).withColumn(
            _IS_CORRUPT, F.isnotnull(CORRUPT_RECORD)
        )
        return materialize(decoded, "decoded-records", partition_by=_IS_CORRUPT).drop(
            _IS_CORRUPT
        )


def leaf_values(schema: StructType) -> Column:
    """Return an array with one struct per non-empty leaf value of a record decoded with ``schema``.

    ``item_index`` is the value's position within its ``path`` in the record. Numbers go in ``number_value`` and all
    other values in ``text_value``. Text between child elements is excluded.
    """

    def build_leaves(path: str, values: Column, is_numeric: bool) -> Column:
        def build_leaf(value: Column, index: Column) -> Column:
            text, number = (F.lit(None), value) if is_numeric else (value, F.lit(None))
            value_cols = text.cast("string").alias("text_value"), number.cast(
                "double"
            ).alias("number_value")
            return F.struct(
                F.lit(path).alias("path"), index.alias("item_index"), *value_cols
            )

        return F.transform(F.filter(values, lambda value: value != ""), build_leaf)

    values_by_path = defaultdict(list)
    for location, (name, *segments), is_numeric in _get_leaf_paths(schema):
        values_by_path[location_to_column_name(location), is_numeric].append(
            _values_at_path(column(name), segments)
        )
    leaves = [
        build_leaves(path, F.concat(*values), is_numeric)
        for (path, is_numeric), values in values_by_path.items()
    ]
    return F.concat(F.array().cast(_LEAVES_TYPE), *leaves)


def violation_reason(nodes: Column, declarations: Sequence[Declaration]) -> Column:
    """Return the first rule that a rejected record violates, based on its :func:`extract_xml_nodes` output.

    Rules are checked in order: ``malformed``, ``missing_attribute``, ``undeclared``, ``missing_element``,
    ``repeated_element``, ``bad_unsigned_int``, ``wrong_order``. Anything else, such as unexpected text, is ``other``.
    """
    locations = [decl.location for decl in declarations]

    def count_parents_with(location: str, min_occurs: int) -> Column:
        return F.size(
            F.filter(
                nodes,
                lambda node: (node.location == location)
                & (node.occurrence == min_occurs),
            )
        )

    def violates_min_occurs(decl: Declaration) -> Column:
        parent_count = (
            F.size(F.filter(nodes, lambda node: node.location == decl.parent))
            if decl.parent
            else 1
        )
        return count_parents_with(decl.location, decl.min_occurs) < parent_count

    def get_position(location: Column) -> Column:
        return F.array_position(F.lit(locations), location)

    def violates_max_occurs(node: Column) -> Column:
        limits = F.lit([float(decl.max_occurs) for decl in declarations])
        return node.occurrence > F.get(
            limits, get_position(node.location).cast("int") - 1
        )

    def is_invalid_unsigned_int(node: Column) -> Column:
        uint_locations = [
            decl.location for decl in declarations if decl.type_name == "unsignedInt"
        ]
        return node.location.isin(uint_locations) & ~parse_integer(node.text).between(
            *_UNSIGNED_INT_RANGE
        ).eqNullSafe(True)

    required = [decl for decl in declarations if decl.min_occurs]
    return first_matching_label(
        malformed=nodes.isNull(),
        missing_attribute=any_of(
            violates_min_occurs(decl) for decl in required if decl.is_attribute
        ),
        undeclared=F.exists(nodes, lambda node: ~node.location.isin(locations)),
        missing_element=any_of(
            violates_min_occurs(decl) for decl in required if not decl.is_attribute
        ),
        repeated_element=F.exists(nodes, violates_max_occurs),
        bad_unsigned_int=F.exists(nodes, is_invalid_unsigned_int),
        wrong_order=F.exists(
            nodes, lambda node: get_position(node.location) < get_position(node.follows)
        ),
        otherwise="other",
    )


def _member_types(
    children: Mapping[str, Mapping[str, Row]], parent: str
) -> dict[str, DataType]:
    """Return the data type of each attribute and child element under the location ``parent``."""
    types = {}
    for name, row in children.get(parent, {}).items():
        data_type = _VALUE_TYPES[row.value_type or "string"]
        if members := _member_types(children, row.location):
            members |= {OWN_VALUE: data_type} if row.value_type else {}
            members |= {LOOSE_TEXT: ArrayType(StringType())} if row.is_mixed else {}
            data_type = _build_struct_type(members)
        types[name] = ArrayType(data_type) if row.is_array else data_type
    return types


def _build_struct_type(
    members: Mapping[str, DataType], reserved_names: Sequence[str] = ()
) -> StructType:
    candidates = sorted(
        (TEXT_FIELDS.get(node) or location_to_column_name(node), node)
        for node in members
    )
    names = deduplicate_names([*reserved_names, *(name for name, _ in candidates)])[
        len(reserved_names) :
    ]
    struct = StructType()
    for name, (_, node) in zip(names, candidates, strict=True):
        struct.add(name, members[node], metadata={NODE_NAME: node})
    return struct


def _get_leaf_paths(data_type: DataType) -> list[tuple[str, list[str | None], bool]]:
    """Return each leaf's location, field path segments (``None`` marks an array level) and whether it is numeric."""
    if isinstance(data_type, ArrayType):
        return [
            (location, [None, *segments], is_numeric)
            for location, segments, is_numeric in _get_leaf_paths(data_type.elementType)
        ]
    if not isinstance(data_type, StructType):
        return [("", [], isinstance(data_type, NumericType))]
    fields_by_node = {
        node_name(field): field for field in data_type if node_name(field) != LOOSE_TEXT
    }
    return [
        (
            "" if node == OWN_VALUE else f"{node}/{location}".rstrip("/"),
            [fields_by_node[node].name, *segments],
            is_numeric,
        )
        for node in sorted(fields_by_node, key=lambda node: node[0] != ATTRIBUTE)
        for location, segments, is_numeric in _get_leaf_paths(
            fields_by_node[node].dataType
        )
    ]


def _values_at_path(value: Column, segments: Sequence[str | None]) -> Column:
    """Return all values at the path ``segments`` as a flat array of strings, preserving order."""
    if not segments:
        return F.array(value.cast("string"))
    if segments[0] is not None:
        return _values_at_path(value[segments[0]], segments[1:])
    return F.coalesce(
        F.flatten(F.transform(value, lambda item: _values_at_path(item, segments[1:]))),
        F.array(),
    )
