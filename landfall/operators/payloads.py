"""Validate JSON payloads against an expected schema."""

import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType, StringType, StructType

from landfall.functions import json
from landfall.functions.expressions import (
    any_of,
    with_pushdown_barrier,
    first_matching_label,
    let,
)
from landfall.functions.text import integer_range_regex

_CONTROL_CHARACTERS = "".join(rf"\x{code:02x}" for code in range(32))
_JSON_STRING_PATTERN = rf'"(?:[^"\\{_CONTROL_CHARACTERS}]++|\\["\\nrt])*+"'


def normalize_for_parsing(payload: Column, schema: StructType) -> Column:
    """Normalize ``payload`` so that exceeding a parser limit is not mistaken for a validation failure.

    The result must be used as a top-level expression in ``select`` or ``withColumn``.
    """
    return with_pushdown_barrier(
        json.fit_to_parser_limits(payload, _nesting_depth(schema))
    )


def declared_leaves(payload: Column, schema: StructType) -> Column:
    """Extract the same leaves as :func:`json.with_json_leaves` in a single step.

    The payload must pass :func:`matches_schema_fast`.
    """

    def extract_leaves(
        value: Column, data_type: DataType, path: list[str]
    ) -> list[Column]:
        if isinstance(data_type, StructType):
            return [
                leaf
                for field in data_type
                for leaf in extract_leaves(
                    value[field.name], field.dataType, [*path, field.name]
                )
            ]
        json_type = "string" if isinstance(data_type, StringType) else "number"
        return [
            F.struct(F.lit(".".join(path)), F.lit(""), F.lit(json_type), value).cast(
                json.LEAF_SCHEMA
            )
        ]

    return let(
        F.from_json(payload, schema),
        lambda record: F.array(*extract_leaves(record, schema, [])),
    )


def rejection_reason(
    payload: Column, schema: StructType, id_member: str, max_integer: int
) -> Column:
    """Return the first schema violation in ``payload``, or null if the payload is valid or null.

    Checks run in this order: ``not_object``, ``missing_id``, ``undeclared``, ``missing_member``, ``bad_value``.
    JSON null is treated as missing, and integers must be between 0 and ``max_integer``. Apply
    :func:`normalize_for_parsing` to the payload first.
    """

    def validate(members: Column) -> Column:
        return first_matching_label(
            not_object=members.isNull(),
            missing_id=json.is_absent(members[id_member]),
            undeclared=_at_any_level(members, schema, _has_undeclared),
            missing_member=_at_any_level(members, schema, _has_missing_member),
            bad_value=_at_any_level(
                members, schema, partial(_has_invalid_value, max_integer=max_integer)
            ),
        )

    return F.when(
        ~matches_schema_fast(payload, schema, max_integer),
        let(json.object_members(payload), validate),
    )


def matches_schema_fast(
    payload: Column, schema: StructType, max_integer: int
) -> Column:
    """Check by regex whether ``payload`` is a complete, compact JSON record with its members in schema order.

    Most payloads take this fast path and can be validated without parsing.
    """
    return payload.rlike(rf"\A{_compact_pattern(schema, max_integer)}\z")


def has_string_member(payload: Column, name: str) -> Column:
    """Check whether ``payload`` is exactly one strict JSON object whose member ``name`` is a string."""
    return json.is_string(json.object_member(payload, name))


def _nesting_depth(data_type: DataType) -> int:
    return (
        1 + max(_nesting_depth(field.dataType) for field in data_type)
        if isinstance(data_type, StructType)
        else 0
    )


def _compact_pattern(data_type: DataType, max_integer: int) -> str:
    match data_type:
        case StringType():
            return _JSON_STRING_PATTERN
        case IntegralType():
            return f"(?!0[0-9]){integer_range_regex(max_integer)}"
        case StructType():
            members = (
                f'"{re.escape(field.name)}":{_compact_pattern(field.dataType, max_integer)}'
                for field in data_type
            )
            return r"\{" + ",".join(members) + r"\}"
    raise ValueError(
        f"Payloads cannot be checked against the type {data_type.simpleString()}"
    )


def _at_any_level(
    members: Column, schema: StructType, problem: Callable[[Column, StructType], Column]
) -> Column:
    """Check whether the ``problem`` predicate holds for ``members`` or any nested object declared in ``schema``."""
    nested_checks = [
        let(
            json.variant_members(members[field.name]),
            partial(_at_any_level, schema=field.dataType, problem=problem),
        )
        for field in schema
        if isinstance(field.dataType, StructType)
    ]
    return members.isNotNull() & any_of([problem(members, schema), *nested_checks])


def _has_undeclared(members: Column, schema: StructType) -> Column:
    return F.exists(F.map_keys(members), lambda name: ~name.isin(schema.names))


def _has_missing_member(members: Column, schema: StructType) -> Column:
    return any_of(json.is_absent(members[name]) for name in schema.names)


def _has_invalid_value(members: Column, schema: StructType, max_integer: int) -> Column:
    def is_valid(value: Column, data_type: DataType) -> Column:
        match data_type:
            case StringType():
                return json.is_string(value)
            case IntegralType():
                return (
                    json.integer_literal(value).between(0, max_integer).eqNullSafe(True)
                )
            case _:
                return json.variant_members(value).isNotNull()

    return any_of(~is_valid(members[field.name], field.dataType) for field in schema)
