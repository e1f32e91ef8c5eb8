"""Strict JSON parsing. Spark's built-in readers accept single quotes and trailing text, which validation must reject."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from landfall.functions import json_text
from landfall.functions.expressions import (
    with_pushdown_barrier,
    first_matching_label,
    let,
    apply_string_udf,
)

LEAF_SCHEMA = StructType(
    [
        StructField(name, StringType())
        for name in ("path", "positions", "json_type", "leaf_value")
    ]
)

_COMPACT_JSON_OPTIONS = {
    "ignoreNullFields": "true",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'",
}

_MEMBERS_TYPE = "map<string, variant>"

# Spark's parser fails at 1,000 nesting levels or digits, and on very long keys. Shorter input cannot hit these limits.
_LIMIT_CHECK_MIN_LENGTH = 1000


def compact_json(value: Column) -> Column:
    """Serialize ``value`` as compact JSON without null fields, using millisecond-precision UTC timestamps."""
    return F.to_json(value, _COMPACT_JSON_OPTIONS)


def fit_to_parser_limits(text: Column, max_depth: int) -> Column:
    """Return ``text``, or a placeholder if it is a valid object that exceeds Spark's parser limits.

    The placeholder has the same keys and value types down to ``max_depth``. Only long strings that Spark rejects fall
    back to Python. Project the result as a separate column before passing it to the functions below.
    """
    rejected_text = F.when(
        (F.length(text) >= _LIMIT_CHECK_MIN_LENGTH) & object_members(text).isNull(),
        text,
    )
    return F.coalesce(
        apply_string_udf(json_text.skeleton, StringType(), rejected_text, max_depth),
        text,
    )


def object_members(text: Column) -> Column:
    """Parse ``text`` into a map of variants, returning null unless it is exactly one strict JSON object."""
    return _get_json_path_strict(text, "", _MEMBERS_TYPE)


def object_member(text: Column, key: str) -> Column:
    """Extract ``key`` as a variant, returning null unless ``text`` is exactly one strict JSON object containing it."""
    return _get_json_path_strict(text, f"['{key}']", "variant")


def variant_members(value: Column) -> Column:
    """Return the members of a variant as a map of variants, or null if it is not an object."""
    return F.try_variant_get(value, "$", _MEMBERS_TYPE)


def is_absent(value: Column) -> Column:
    """Check whether a variant is missing or JSON null."""
    return value.isNull() | F.is_variant_null(value)


def is_string(value: Column) -> Column:
    """Check whether a variant is a JSON string."""
    return F.schema_of_variant(value).eqNullSafe("STRING")


def integer_literal(value: Column) -> Column:
    """Return the value of an integer-literal variant, or null for anything else, such as ``1.0``, ``1e3`` or ``"1"``."""
    return F.when(
        F.schema_of_variant(value) == "BIGINT", F.try_variant_get(value, "$", "bigint")
    )


def with_json_leaves(df: DataFrame, text: Column, output_col: str) -> DataFrame:
    """Add ``output_col``, an array with a struct per scalar or empty container; null if ``text`` is not a JSON object.

    ``path`` joins keys with ``.`` and marks each array with ``[]``. ``positions`` lists the indices into
    those arrays. ``leaf_value`` is the scalar as a string, with numbers in exact plain decimal notation.

    Only brace-enclosed strings that Spark rejects, or that contain a number it would round, fall back to Python.
    """
    fallback_text = F.when(
        F.col(output_col).isNull() & text.rlike(r"(?s)\A\s*+\{.*\}\s*+\z"), text
    )
    parsed_df = df.withColumn(output_col, with_pushdown_barrier(_parse_leaves(text)))
    return parsed_df.withColumn(
        output_col,
        F.coalesce(
            output_col,
            apply_string_udf(json_text.leaves, ArrayType(LEAF_SCHEMA), fallback_text),
        ),
    )


def _parse_leaves(text: Column) -> Column:
    """Extract leaves breadth-first with built-in functions, returning null if any are missed or lose precision."""

    def with_children(node: Column) -> Column:
        return node.withField("children", _children(node))

    def has_children(node: Column) -> Column:
        return node["children"].isNotNull() & (F.size(node["children"]) > 0)

    def visit_level(state: Column, _: Column) -> Column:
        def build_next_state(nodes: Column) -> Column:
            leaves = F.transform(
                F.filter(nodes, lambda node: ~has_children(node)), _build_leaf
            )
            child_nodes = F.flatten(F.filter(nodes, has_children)["children"])
            return F.struct(
                child_nodes.alias("nodes"),
                F.concat(state["leaves"], leaves).alias("leaves"),
            )

        next_state = let(F.transform(state["nodes"], with_children), build_next_state)
        return F.when(F.size(state["nodes"]) > 0, next_state).otherwise(state)

    def finish(state: Column) -> Column:
        is_exact = ~F.array_contains(state["leaves"]["json_type"], "rounded")
        return F.when((F.size(state["nodes"]) == 0) & is_exact, state["leaves"])

    top_level_nodes = _member_nodes(object_members(text), F.lit(""), F.lit(""))
    initial_state = F.struct(
        top_level_nodes.alias("nodes"),
        F.array().cast(ArrayType(LEAF_SCHEMA)).alias("leaves"),
    )
    # The number of opening brackets is an upper bound on the nesting depth.
    return F.aggregate(
        F.array_repeat(F.lit(0), F.regexp_count(text, F.lit(r"[\[{]"))),
        initial_state,
        visit_level,
        finish,
    )


def _build_node(path: Column, positions: Column, value: Column) -> Column:
    """Build a struct of a variant and its path. Every index in ``positions``, including the first, has a comma prefix."""
    return F.struct(
        path.alias("path"), positions.alias("positions"), value.alias("value")
    )


def _member_nodes(members: Column, prefix: Column, positions: Column) -> Column:
    return F.transform(
        F.map_entries(members),
        lambda entry: _build_node(
            F.concat(prefix, entry["key"]), positions, entry["value"]
        ),
    )


def _children(node: Column) -> Column:
    """Return the child nodes of an object or array, or null for a scalar."""
    path = node["path"]
    positions = node["positions"]
    value = node["value"]

    def build_item_node(item: Column, index: Column) -> Column:
        return _build_node(
            F.concat(path, F.lit("[]")),
            F.concat(positions, F.lit(","), index.cast("string")),
            item,
        )

    members = _member_nodes(
        variant_members(value), F.concat(path, F.lit(".")), positions
    )
    return F.coalesce(
        members,
        F.transform(F.try_variant_get(value, "$", "array<variant>"), build_item_node),
    )


def _build_leaf(node: Column) -> Column:
    """Convert a leaf node to a ``LEAF_SCHEMA`` struct. Numbers stored as doubles get the type ``rounded``."""
    value = node["value"]

    def build_struct(variant_type: Column) -> Column:
        type_checks = {
            "string": variant_type == "STRING",
            "number": (variant_type == "BIGINT") | variant_type.startswith("DECIMAL"),
            "boolean": variant_type == "BOOLEAN",
            "null": is_absent(value),
            "object": variant_type.startswith("OBJECT"),
            "array": variant_type.startswith("ARRAY"),
        }
        text = F.when(type_checks["string"], value.cast("string")).when(
            type_checks["number"] | type_checks["boolean"], F.to_json(value)
        )
        fields = (
            node["path"],
            F.substr(node["positions"], F.lit(2)),
            first_matching_label("rounded", **type_checks),
            text,
        )
        return F.struct(*fields).cast(LEAF_SCHEMA)

    return let(F.schema_of_variant(value), build_struct)


def _get_json_path_strict(text: Column, path: str, data_type: str) -> Column:
    """Extract the value at ``path``, returning null unless ``text`` is exactly one JSON value.

    The variant parser stops after the first value. To detect trailing content, the text is wrapped in an array with
    its own hash as a sentinel second element. The parser only reaches the sentinel if it consumed the entire text.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]"))
    )

    def extract_value(items: Column) -> Column:
        is_fully_parsed = F.try_variant_get(items, "$[1]", "bigint") == sentinel
        return F.when(
            is_fully_parsed, F.try_variant_get(items, f"$[0]{path}", data_type)
        )

    return let(wrapped, extract_value)
