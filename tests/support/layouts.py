"""Input table schemas and the two customer XSDs, so that tests with hand-written rows need no sample data."""

import pyarrow as pa

_TEXT = pa.string()
_INT = pa.int32()
_LONG = pa.int64()
_TIME = pa.timestamp("us", "UTC")


def _make_string_columns(names):
    return dict.fromkeys(names.split(), _TEXT)


_NAME_COLUMNS = _make_string_columns("_CustomerID CompanyName ContactName ContactTitle")
_ADDRESS_COLUMNS = {
    **_make_string_columns("Address City Country"),
    "PostalCode": _LONG,
    "Region": _TEXT,
}

COLUMNS_BY_TABLE = {
    "xml_files": {
        "file_id": _LONG,
        **_make_string_columns("file_path sender"),
        "landed_at": _TIME,
        "content": _TEXT,
    },
    "xml_schemas": _make_string_columns("schema_name xsd"),
    "topic_messages": {
        "msg_offset": _LONG,
        "partition_id": _LONG,
        **_make_string_columns("msg_key msg_value"),
        "sent_at": _TIME,
        "received_at": _TIME,
    },
    "raw_customer_feed": {
        **_NAME_COLUMNS,
        "FullAddress": pa.struct(_ADDRESS_COLUMNS),
        **_make_string_columns("Phone _change_type"),
        "_commit_version": _LONG,
        "_commit_timestamp": _TIME,
    },
    "processed_customer_table": {
        **_NAME_COLUMNS,
        **{
            f"FullAddress_{name}": data_type
            for name, data_type in _ADDRESS_COLUMNS.items()
        },
        **_make_string_columns(
            "Phone Date meta_original_source meta_source_table meta_pipeline_name"
        ),
        "meta_pii_flag": pa.bool_(),
        "meta_data_classification": _TEXT,
    },
    "etl_control_table": {"table_name": _TEXT, "last_successful_timestamp": _TIME},
    "customer_contacts": {
        "contact_id": _LONG,
        **_make_string_columns("_CustomerID name"),
        "updated_at": _TIME,
        "details": pa.struct(
            {
                "age": _INT,
                "title": _TEXT,
                "address": pa.struct(_make_string_columns("city state")),
            }
        ),
        "phone_numbers": pa.list_(pa.struct(_make_string_columns("type number"))),
        "subjects": pa.list_(pa.struct({"name": _TEXT, "grades": pa.list_(_TEXT)})),
    },
    "customer_accounts": {
        "account_id": _LONG,
        "parent_account_id": _LONG,
        "_CustomerID": _TEXT,
        "holder": pa.struct(
            {
                **_make_string_columns("name tax.code"),
                "consents": pa.map_(_TEXT, pa.bool_()),
            }
        ),
        "scores": pa.map_(_TEXT, _INT),
        "tags": pa.list_(_TEXT),
        "quotas": pa.map_(_TEXT, pa.map_(_TEXT, _INT)),
        "codes": pa.map_(_TEXT, _INT),
        "spend": pa.map_(_INT, _LONG),
        "slots": pa.list_(pa.list_(_INT)),
        "extras": pa.map_(_TEXT, _TEXT),
    },
    "match_reviews": {
        "pair_id": _LONG,
        **_make_string_columns("left_id right_id"),
        "queued_at": _TIME,
        "is_same": pa.bool_(),
    },
}


def _make_xsd_elements(names, attributes='type="xs:string"'):
    return "".join(
        f'<xs:element name="{name}" {attributes}/>' for name in names.split()
    )


def _make_customer_xsd(elements_after_phone="", attributes=""):
    address_elements = (
        _make_xsd_elements("Address City Region")
        + _make_xsd_elements("PostalCode", 'type="xs:unsignedInt"')
        + _make_xsd_elements("Country")
    )
    return f"""<xs:schema xmlns:xs="http://www.w3.org/2001/XMLSchema"><xs:element name="Customer"><xs:complexType>
        <xs:sequence>{_make_xsd_elements("CompanyName ContactName ContactTitle Phone")}{elements_after_phone}
        <xs:element name="FullAddress"><xs:complexType><xs:sequence>{address_elements}</xs:sequence></xs:complexType>
        </xs:element></xs:sequence><xs:attribute name="CustomerID" type="xs:string" use="required"/>{attributes}
        </xs:complexType></xs:element></xs:schema>"""


XSDS = {
    "customer_v1": _make_customer_xsd(),
    "customer_v2": _make_customer_xsd(
        _make_xsd_elements("Fax", 'type="xs:string" minOccurs="0"')
        + _make_xsd_elements(
            "Email", 'type="xs:string" minOccurs="0" maxOccurs="unbounded"'
        ),
        '<xs:attribute name="Status" type="xs:string"/>',
    ),
}
