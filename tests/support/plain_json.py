"""Pure-Python reference implementation that computes the expected results of the topic jobs."""

import json
from collections import defaultdict
from datetime import timedelta
from decimal import Context, Decimal

from tests.support.rows import read_rows

TOP_LEVEL_FIELD_TYPES = {
    "CompanyName": str,
    "ContactName": str,
    "ContactTitle": str,
    "FullAddress": dict,
    "Phone": str,
    "_CustomerID": str,
}
ADDRESS_FIELD_TYPES = {
    "Address": str,
    "City": str,
    "Country": str,
    "PostalCode": int,
    "Region": str,
}


def read_distinct_messages(data_dir):
    """Read the topic messages, deduplicated by partition and offset."""
    return list(
        {
            get_partition_and_offset(row): row
            for row in read_rows(data_dir, "topic_messages")
        }.values()
    )


def get_partition_and_offset(message):
    return message["partition_id"], message["msg_offset"]


def parse_strict_object(text):
    """Parse ``text`` as a strict JSON object, returning ``None`` if it is malformed or not an object."""
    try:
        value = json.loads(text, parse_float=Decimal, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def get_rejection_reason(text):
    payload = parse_strict_object(text)
    if payload is None:
        return "not_object"
    objects_with_schemas = [(payload, TOP_LEVEL_FIELD_TYPES)]
    if isinstance(payload.get("FullAddress"), dict):
        objects_with_schemas.append((payload["FullAddress"], ADDRESS_FIELD_TYPES))
    fields = [
        (obj.get(name), field_type)
        for obj, schema in objects_with_schemas
        for name, field_type in schema.items()
    ]
    violations = {
        "missing_id": payload.get("_CustomerID") is None,
        "undeclared": any(
            obj.keys() - schema.keys() for obj, schema in objects_with_schemas
        ),
        "missing_member": any(value is None for value, _ in fields),
        "bad_value": any(
            type(value) is not field_type
            or (field_type is int and not 0 <= value < 2**32)
            for value, field_type in fields
        ),
    }
    return next((reason for reason, applies in violations.items() if applies), None)


def extract_leaves(value, path, indices=()):
    if isinstance(value, dict) and value:
        return [
            leaf
            for name, member in value.items()
            for leaf in extract_leaves(member, f"{path}.{name}", indices)
        ]
    if isinstance(value, list) and value:
        return [
            leaf
            for index, item in enumerate(value)
            for leaf in extract_leaves(item, f"{path}[]", (*indices, index))
        ]
    if type(value) in (int, Decimal):
        type_and_value = (
            "number",
            f"{Decimal(value or 0).normalize(Context(prec=200)):f}",
        )
    else:
        type_and_value = {
            str: ("string", value),
            bool: ("boolean", str(value).lower()),
            list: ("array", None),
            dict: ("object", None),
            type(None): ("null", None),
        }[type(value)]
    return [(path, ",".join(map(str, indices)), *type_and_value)]


def compute_expected_raw_rows(data_dir):
    """Return the flattened rows that valid, deduplicated messages should add to the raw table."""
    unique_messages = {
        (row["msg_key"], row["sent_at"], row["msg_value"])
        for row in read_distinct_messages(data_dir)
    }
    valid_payloads = [
        json.loads(text)
        for _, _, text in unique_messages
        if text is not None and get_rejection_reason(text) is None
    ]
    return [
        (
            *map(payload.get, list(TOP_LEVEL_FIELD_TYPES)[:3]),
            *map(payload["FullAddress"].get, ADDRESS_FIELD_TYPES),
            payload["Phone"],
            payload["_CustomerID"],
        )
        for payload in valid_payloads
    ]


def compute_expected_hourly_quality(data_dir):
    flags_by_hour = defaultdict(list)
    for message in read_distinct_messages(data_dir):
        text = message["msg_value"]
        is_unreadable = text is not None and not isinstance(
            (parse_strict_object(text) or {}).get("_CustomerID"), str
        )
        is_late = message["received_at"] - message["sent_at"] > timedelta(minutes=10)
        hour = message["sent_at"].replace(minute=0, second=0, microsecond=0)
        flags_by_hour[hour].append(
            (1, text is None, is_unreadable, message["msg_key"] is None, is_late)
        )
    return [
        (hour, *map(sum, zip(*flags, strict=True)))
        for hour, flags in flags_by_hour.items()
    ]
