"""Small edge-case input tables: nulls, ties, duplicates, boundary values and a skewed key with a third of the rows.

All names, addresses and phone numbers are synthetic test data, and the malformed XML and JSON is
intentional.
"""

import json
from datetime import UTC, datetime, timedelta
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support.layouts import COLUMNS_BY_TABLE, XSDS

START = datetime(2025, 3, 20, 22, tzinfo=UTC)
WATERMARK = START + timedelta(hours=8)

CUSTOMER_IDS = [
    None,
    "",
    "a",
    "A",
    "A ",
    "007",
    "7",
    "é",
    "😀",
    "～",
    *(f"C{number}" for number in range(30)),
]
TEXTS = [
    None,
    "",
    " ",
    "Ark",
    "ark",
    "Ark ",
    'a "b" \\ /',
    "two\nlines\t",
    "é",
    "é",
    "😀",
    "～",
]

ADDRESS_XML = "<Address>1 Way</Address><City>Ulm</City><Region>BW</Region><PostalCode>89073</PostalCode><Country>DE</Country>"
NAMES_XML = "<CompanyName>Ark</CompanyName><ContactName>Bo</ContactName><ContactTitle>Lead</ContactTitle>"
PHONE_XML = "<Phone>555-0100</Phone>"


def make_customer_xml(customer_id="C1", **overrides):
    """Build a valid customer XML record; ``overrides`` replace the text of the named elements."""
    record = f'<Customer CustomerID="{customer_id}">{NAMES_XML}{PHONE_XML}<FullAddress>{ADDRESS_XML}</FullAddress></Customer>'
    for element, text in overrides.items():
        start = record.index(f"<{element}>") + len(element) + 2
        end = record.index(f"</{element}>")
        record = record[:start] + text + record[end:]
    return record


def make_xml_document(*records):
    """Wrap ``records`` in a complete XML document."""
    return (
        '<?xml version="1.0"?>\n<Root><Customers>\n'
        + "\n".join(records)
        + "\n</Customers></Root>\n"
    )


def make_customer_json(customer_id="C1", **overrides):
    """Build a valid customer JSON payload; ``overrides`` replace or add top-level fields."""
    address = {
        "Address": "1 Way",
        "City": "Ulm",
        "Country": "DE",
        "PostalCode": 89073,
        "Region": "BW",
    }
    names = {"CompanyName": "Ark", "ContactName": "Bo", "ContactTitle": "Lead"}
    return json.dumps(
        {
            **names,
            "FullAddress": address,
            "Phone": "555-0100",
            "_CustomerID": customer_id,
            **overrides,
        }
    )


def generate_tables():
    """Generate the rows of each input table, keyed by table name."""
    builders = {
        "xml_files": _generate_xml_files,
        "topic_messages": _messages,
        "raw_customer_feed": _generate_change_feed,
        "processed_customer_table": _generate_processed_rows,
        "etl_control_table": _generate_control_rows,
        "customer_contacts": _generate_contacts,
        "customer_accounts": _generate_accounts,
        "match_reviews": _generate_pairs,
    }
    return {name: build(Random(name)) for name, build in builders.items()}


def write_tables(rows_by_table, folder):
    """Write the tables and XML schemas to ``folder`` as Parquet files."""
    schemas = [{"schema_name": name, "xsd": text} for name, text in XSDS.items()]
    for name, rows in {"xml_schemas": schemas, **rows_by_table}.items():
        write_file(rows, name, folder / f"{name}.parquet")
    return str(folder)


def write_file(rows, table_name, path):
    """Write ``rows`` to a Parquet file using the schema of ``table_name``."""
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(COLUMNS_BY_TABLE[table_name])), path
    )


def _generate_xml_records():
    valid = make_customer_xml()
    postal_codes = [
        "00501",
        " 7 ",
        "+7",
        "-0",
        "-7",
        "4294967295",
        "4294967296",
        "",
        "1.5",
        "1,000",
        "٣",
        "9" * 20,
    ]
    company_names = [
        "",
        " \t",
        "A &amp; B &#233;&#x1F600;",
        "<![CDATA[ <b> & ]]>",
        "a<!-- note -->b",
        "a\r\nb",
        " x",
    ]
    replacements = [
        (' CustomerID="C1"', ""),
        ('"C1"', "'C2' Status='new'"),
        ("<Customer ", "<Customer\n"),
        ("</Customer>", "</Customer >"),
        (PHONE_XML, ""),
        (PHONE_XML, "<Phone/>"),
        (PHONE_XML, PHONE_XML + "<Phone>555-0101</Phone>"),
        (PHONE_XML, PHONE_XML + "<Fax>555-0102</Fax>"),
        (PHONE_XML, PHONE_XML + "<phone>555-0103</phone>"),
        (
            PHONE_XML,
            PHONE_XML
            + "<Email>a@example.com</Email><Email/><Email>b@example.com</Email>",
        ),
        (
            PHONE_XML,
            PHONE_XML
            + '<Credit Checked="true"><Days>30</Days><Rate>1.5</Rate></Credit>',
        ),
        (
            PHONE_XML,
            PHONE_XML + '<Credit Checked=""><Days/><Rate>2</Rate></Credit><Note.Text/>',
        ),
        (PHONE_XML, PHONE_XML + '<Limit Currency="EUR">500</Limit>'),
        (PHONE_XML, PHONE_XML + "stray text"),
        (
            PHONE_XML,
            PHONE_XML + "<_CustomerID>other</_CustomerID><_Status>forged</_Status>",
        ),
        (
            PHONE_XML,
            PHONE_XML
            + "<Zip>111</Zip><zip>222</zip><file_id>-1</file_id><_corrupt_record>no</_corrupt_record>",
        ),
        (
            PHONE_XML,
            PHONE_XML + '<Limit _VALUE="1" VALUE="2"><_VALUE>3</_VALUE></Limit>',
        ),
        ("Ark", "A<b>x</b>B"),
        ("Bo", "<i/> Bo <i>x<b/></i>"),
        ("89073", "12<!--c-->345"),
        ("Ark", "A\ufffek"),
        ('"C1">', '"C1"/>'),
        (NAMES_XML + PHONE_XML, PHONE_XML + NAMES_XML),
        ("<City>Ulm</City><Region>BW</Region>", "<Region>BW</Region><City>Ulm</City>"),
        ("<City>Ulm</City>", ""),
        ("<City>Ulm</City>", "<City>Ulm</City><City>Bonn</City>"),
        ("<City>Ulm</City>", "<City>Ulm</City>" + PHONE_XML),
        (ADDRESS_XML, ""),
        ("</FullAddress>", f"</FullAddress><FullAddress>{ADDRESS_XML}</FullAddress>"),
        (
            "</FullAddress>",
            "</FullAddress><FullAddress><City>Bonn</City></FullAddress>",
        ),
        ("Ark", "A & B"),
        ("Ark", "&unknown;"),
        ("Ark", "<!-- never closed"),
        ("</City>", "</Town>"),
        ("</Customer>", valid),
    ]
    return [
        *(
            make_customer_xml(customer_id)
            for customer_id in ["", " C1 ", "c1", "007", "A&amp;B"]
        ),
        *(make_customer_xml("HOT", PostalCode=code) for code in postal_codes),
        *(make_customer_xml("HOT", CompanyName=name) for name in company_names),
        *(valid.replace(old, new) for old, new in replacements),
    ]


def _generate_xml_files(random):
    records = _generate_xml_records()
    valid = make_customer_xml()
    contents = [
        make_xml_document(*records),
        make_xml_document(*records),
        None,
        None,
        "",
        "",
        " \r\n\t",
        " ",
        make_xml_document(),
        "﻿" + make_xml_document(valid).replace("><", ">\r\n<"),
        make_xml_document(valid, valid)[:-80],
        make_xml_document(valid) + "trailing",
        *(
            make_xml_document(*random.choices(records, k=random.randint(1, 6)))
            for _ in range(12)
        ),
    ]
    return [
        {
            "file_id": 100 - index,
            "file_path": f"landing/day one/{index % 20}.xml",
            "sender": random.choice([None, "", "crm", "crm", "shop"]),
            "landed_at": START + timedelta(hours=random.randint(0, 4)),
            "content": content,
        }
        for index, content in enumerate(contents)
    ]


def _generate_payloads():
    valid = make_customer_json()
    deeply_nested = json.loads('{"a":[' * 40 + "1" + "]}" * 40)
    postal_codes = [
        "0",
        "-0",
        "4294967295",
        "4294967296",
        "-1",
        "7.0",
        "7e0",
        '"7"',
        "true",
        "null",
        "9" * 45,
    ]
    return [
        *[
            valid,
            None,
            valid.replace(", ", ",").replace(": ", ":").replace("Ark", r"\"é\\\n"),
        ]
        * 3,
        *[
            "",
            " ",
            "null",
            "7",
            '"text"',
            "{}",
            "[]",
            "{",
            f"[{valid}]",
            f" {valid}\n",
            "﻿" + valid,
        ],
        *[
            valid + " x",
            valid + valid,
            valid + "," + valid,
            valid + "]",
            valid + ",1] x",
            valid[:-1] + ",}",
        ],
        *[
            valid.replace('"', "'"),
            valid.replace("89073", "089073"),
            valid.replace("89073", "NaN"),
        ],
        *[
            valid.replace("Ark", "A\tk"),
            valid.replace("Ark", r"é\n\/"),
            valid.replace("_CustomerID", "_customerid"),
        ],
        *(valid.replace("89073", code) for code in postal_codes),
        valid.replace('"City": "Ulm"', '"City": "Ulm", "Floor": null'),
        valid.replace('"City": "Ulm", ', ""),
        valid.replace('"Ulm"', "[]"),
        *(make_customer_json(customer_id) for customer_id in [None, "", 7, ["C1"]]),
        *(
            make_customer_json(FullAddress=address)
            for address in [None, {}, [], "1 Way", '{"City": "Ulm"}']
        ),
        make_customer_json(Phone=None),
        make_customer_json(Phone=5550100, phone="555-0100"),
        make_customer_json(
            Extras={
                "": [[], [{}], [None, [True, False]]],
                "a.b": "",
                "deep": deeply_nested,
            }
        ),
        '{"n": [1.50, 100, 1e3, 1E-7, -0.0, 0e5, 12345678901234567890.1234567890123456789012]}',
    ]


def _messages(random):
    payloads, rows = _generate_payloads(), []
    for partition in (0, 1, 5):
        offset = random.choice([-3, 65_530, 2**40])
        for index in range(150 if partition < 5 else 1):
            offset += random.choice([1, 1, 1, 1, 2, 7, 70_000])
            sent_at = START + timedelta(
                minutes=10 * random.randint(0, 90),
                microseconds=random.choice([0, 0, 1]),
            )
            lag_micros = random.choice(
                [0, 1, -5_000_000, 600_000_000, 600_000_001, 400_000_000_000]
            )
            row = {
                "msg_offset": offset,
                "partition_id": partition,
                "msg_key": _pick_customer_id(random),
                "msg_value": payloads[index % len(payloads)],
                "sent_at": sent_at,
                "received_at": sent_at + timedelta(microseconds=lag_micros),
            }
            rows += [row] * random.choice([1, 1, 1, 3])
            if random.random() < 0.1:
                offset += 1
                rows.append({**row, "msg_offset": offset})
    random.shuffle(rows)
    return rows


def _pick_customer_id(random):
    return "HOT" if random.random() < 1 / 3 else random.choice(CUSTOMER_IDS)


def _fields(random):
    """Generate mostly null customer and address fields, so that rows often tie or differ in only one field."""

    def pick_text():
        return random.choice(TEXTS) if random.random() < 0.08 else None

    postal_code = random.choice([None] * 8 + [9, 10])
    address = {
        "Address": pick_text(),
        "City": pick_text(),
        "Country": pick_text(),
        "PostalCode": postal_code,
        "Region": pick_text(),
    }
    return {
        "CompanyName": pick_text(),
        "ContactName": pick_text(),
        "ContactTitle": pick_text(),
        "Phone": pick_text(),
    }, address


def _generate_change_feed(random):
    rows, version = [], 65_500
    for commit_index in range(32):
        version += random.choice([1, 1, 3, 70_000])
        committed_at = START + timedelta(
            minutes=30 * commit_index, microseconds=999_999 * (commit_index % 3 == 2)
        )
        for _ in range(random.randint(1, 18)):
            fields, address = _fields(random)
            row = {
                **fields,
                "_CustomerID": _pick_customer_id(random),
                "FullAddress": random.choice([None, address, address]),
                "_change_type": random.choice(
                    [
                        "insert",
                        "insert",
                        "update_preimage",
                        "update_postimage",
                        "delete",
                    ]
                ),
                "_commit_version": version,
                "_commit_timestamp": committed_at,
            }
            rows += [row] * random.choice([1, 1, 1, 2])
    random.shuffle(rows)
    return rows


def _generate_processed_rows(random):
    def make_row(customer_id, **overrides):
        fields, address = _fields(random)
        return {
            **fields,
            **{f"FullAddress_{name}": value for name, value in address.items()},
            "_CustomerID": customer_id,
            "Date": random.choice(
                ["2025-01-14", "2025-01-14", "2025-02-01", "2025-04-01"]
            ),
            "meta_original_source": random.choice([None, "kafka"]),
            "meta_source_table": "raw_customer_table",
            "meta_pipeline_name": None if random.random() < 0.2 else "backfill",
            "meta_pii_flag": random.choice([None, True, False, False]),
            "meta_data_classification": random.choice(
                [None, "Public", "public", "Public ", "Restricted Use"]
            ),
            **overrides,
        }

    def make_company_row(customer_id, name, street, postal_code=None, phone=None):
        return make_row(
            customer_id,
            CompanyName=name,
            FullAddress_Address=street,
            FullAddress_PostalCode=postal_code,
            Phone=phone,
        )

    # Adjacent rows alternately share a phone or an address, forming one long chain of matches with shuffled IDs.
    chain_rows = [
        make_company_row(
            f"L{id_suffix:02}",
            "Link",
            f"{index // 2} Chain Road",
            1,
            f"555-{(index + 1) // 2 + 1:04}",
        )
        for index, id_suffix in enumerate(random.sample(range(40), 40))
    ]
    rows = [
        *(make_row(_pick_customer_id(random)) for _ in range(60)),
        *chain_rows,
        make_company_row(
            "S1", "Harbour  Freight\tLtd", "12 Quay Street", 5, "(000) 000"
        ),
        make_company_row("S2", "HARBOUR FREIGHT LTD", " 12 quay street ", 5, "000-000"),
        make_company_row("S3", "Harbor Freight Ltd", "12 Quay Street", 6, "n/a"),
        make_company_row("S4", "Émile 😀😀 Imports", "3 Rue Haute", None, "1 2 3"),
        make_company_row("S5", "émile 😀😀 Imports", "3 Rue Haute", None, "12.3"),
        make_company_row("S6", "x", " ", 5, "n/a"),
        make_company_row("S7", "x", " ", 5, ""),
        make_company_row("S8", "x", "y"),
        make_company_row("S9", "X", "Y"),
    ]
    return rows + rows[::7]


def _generate_control_rows(random):
    rows = [
        ("raw_customer_table", WATERMARK),
        ("raw_customer_table", WATERMARK + timedelta(hours=3)),
        ("raw_customer_table", None),
        ("RAW_CUSTOMER_TABLE", START),
        ("xml_files", None),
        ("topic_messages", START + timedelta(days=365)),
        ("topic_messages", START + timedelta(days=365)),
        (None, START),
        (None, None),
    ]
    return [
        {"table_name": name, "last_successful_timestamp": watermark}
        for name, watermark in random.sample(rows, len(rows))
    ]


def _generate_nullable_list(random, make_item):
    """Return ``None`` or a list of zero to three items, any of which may be null."""
    count = random.choice([None, 0, 1, 2, 3])
    return (
        None
        if count is None
        else [make_item() if random.random() < 0.8 else None for _ in range(count)]
    )


def _generate_contacts(random):
    def make_phone():
        return {
            "type": random.choice([None, "work"]),
            "number": random.choice([None, "", "555-0100"]),
        }

    def make_subject():
        grades = _generate_nullable_list(random, lambda: random.choice(["A", "a", ""]))
        return {"name": random.choice([None, "Price", "price"]), "grades": grades}

    rows = []
    for contact_id in range(130):
        for day in random.sample(range(5), random.randint(1, 2)):
            address = random.choice(
                [None, {"city": None, "state": None}, {"city": "Ulm", "state": "BW"}]
            )
            revision = {
                "contact_id": contact_id,
                "_CustomerID": _pick_customer_id(random),
                "name": random.choice(TEXTS),
                "updated_at": START + timedelta(days=day),
                "details": random.choice(
                    [None, {"age": 40, "title": None, "address": address}]
                ),
                "phone_numbers": _generate_nullable_list(random, make_phone),
                "subjects": _generate_nullable_list(random, make_subject),
            }
            rows += [revision] * random.choice([1, 1, 2])
    return rows


def _generate_accounts(random):
    parent_by_account = {
        1: None,
        **{account_id: account_id - 1 for account_id in range(2, 40)},
        **dict.fromkeys(range(40, 65), 1),
        **{70: 999, 71: 70, 72: 71},
        **{80: 80, 81: 80, 82: 83, 83: 84, 84: 82, 85: 84, 86: 85, 87: 88, 88: 87},
    }

    def make_map(account_id, keys, value):
        if account_id == 1:
            return dict.fromkeys(keys, value)
        sampled_keys = random.sample(keys, random.randint(0, len(keys)))
        return random.choice(
            [None, {key: random.choice([None, value]) for key in sampled_keys}]
        )

    return [
        {
            "account_id": account_id,
            "parent_account_id": parent_id,
            "_CustomerID": _pick_customer_id(random),
            "holder": (
                {
                    "name": "Bo",
                    "tax.code": "T1",
                    "consents": make_map(account_id, ["mail", "phone"], True),
                }
                if account_id % 5
                else None
            ),
            "scores": make_map(account_id, ["risk", "credit", "loyalty"], account_id),
            "tags": _generate_nullable_list(random, lambda: random.choice(TEXTS)),
            "quotas": (
                {
                    "storage": make_map(account_id, ["daily", "total"], 5),
                    "api": make_map(account_id, ["burst", "daily"], 9),
                }
                if account_id % 3
                else None
            ),
            "codes": make_map(account_id, ["bin#", "desk@", "v1.0"], 3),
            "spend": make_map(account_id, [2025, 2023, 2024], 10**12),
            "slots": _generate_nullable_list(
                random,
                lambda: _generate_nullable_list(random, lambda: random.randint(0, 23)),
            ),
            "extras": make_map(
                account_id,
                ["", "a b", "a.b", "a`b", "x->y", "tier", "Tier", "É", "é", "😀", "～"],
                "v",
            ),
        }
        for account_id, parent_id in parent_by_account.items()
    ]


def _generate_pairs(random):
    ids = ["HOT", "", "unknown", "S1", "S2", "S3", "S4", "S5", "S6"]
    return [
        {
            "pair_id": pair_id,
            "left_id": random.choice(ids),
            "right_id": random.choice(ids),
            "queued_at": START + timedelta(days=random.randint(0, 6)),
            "is_same": random.choice([None, True, False]),
        }
        for pair_id in range(40)
    ]
