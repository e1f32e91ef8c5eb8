"""Pure-Python reference implementation that computes expected results for the XML jobs."""

import re
from collections import Counter
from dataclasses import dataclass
from xml.etree import ElementTree

from tests.support.rows import read_rows

XML_WHITESPACE = " \t\r\n"

# Child elements required by the current schema, in order.
TOP_LEVEL_FIELDS = [
    "CompanyName",
    "ContactName",
    "ContactTitle",
    "Phone",
    "FullAddress",
]
ADDRESS_FIELDS = ["Address", "City", "Region", "PostalCode", "Country"]
DECLARED_PATHS = {
    "_CustomerID",
    *TOP_LEVEL_FIELDS,
    *(f"FullAddress.{name}" for name in ADDRESS_FIELDS),
}


@dataclass
class Record:
    file: dict
    index: int
    text: str
    tree: ElementTree.Element | None

    def nodes(self):
        """Return ``(path, text, is_nested, is_repeated)`` for every attribute and descendant element."""
        return list(_walk_nodes(self.tree, "")) if self.tree is not None else []

    def reason(self):
        """Return the rejection reason under the current schema, or ``None`` if the record is valid."""
        return "malformed" if self.tree is None else _get_rejection_reason(self.tree)

    def fits_next_schema(self):
        """Return whether the record is valid under the next schema version.

        That version also allows a Status attribute and, after Phone, an optional Fax and any number of Email elements.
        """
        order_pattern = "((?!Fax|Email).)*Phone (Fax )?(Email )*FullAddress "
        if self.tree is None or not re.fullmatch(order_pattern, self._children()):
            return False
        pruned_tree = ElementTree.fromstring(self.text)
        pruned_tree.attrib.pop("Status", None)
        new_elements = [child for child in pruned_tree if child.tag in ("Fax", "Email")]
        pruned_tree[:] = [child for child in pruned_tree if child not in new_elements]
        return _get_rejection_reason(pruned_tree) is None and not any(
            _trim(element.tail) for element in new_elements
        )

    def flat_values(self):
        """Flatten a valid record into its nine data fields followed by the customer ID."""
        paths = [
            *TOP_LEVEL_FIELDS[:3],
            *(f"FullAddress/{name}" for name in sorted(ADDRESS_FIELDS)),
            "Phone",
        ]
        fields = {path: _trim(self.tree.findtext(path)) for path in paths}
        fields["FullAddress/PostalCode"] = int(fields["FullAddress/PostalCode"])
        return (*fields.values(), _trim(self.tree.get("CustomerID")))

    def message(self):
        """Return the message payload that the producer publishes for a well-formed record."""
        payload = _get_last_text_by_tag(self.tree, [*TOP_LEVEL_FIELDS[:4], "Fax"])
        if emails := self.tree.findall("Email"):
            payload["Email"] = list(map(_get_direct_text, emails))
        if addresses := self.tree.findall("FullAddress"):
            address = _get_last_text_by_tag(addresses[-1], ADDRESS_FIELDS)
            if is_integer(postal_code := address.pop("PostalCode", "")):
                address["PostalCode"] = int(postal_code)
            payload["FullAddress"] = dict(sorted(address.items()))
        payload |= {
            f"_{name}": _trim(value)
            for name, value in self.tree.items()
            if name in ("CustomerID", "Status")
        }
        return dict(sorted(payload.items()))

    def _children(self):
        return "".join(f"{child.tag} " for child in self.tree)


def read_records(data_dir):
    """Read the records from all input XML files."""
    return [
        record
        for file in read_rows(data_dir, "xml_files")
        for record in parse_records(file)
    ]


def parse_records(file):
    raw_records = re.findall(
        r"<Customer[ \t\r\n>].*?</Customer[ \t\r\n]*>", file["content"] or "", re.DOTALL
    )
    return [
        Record(file, index, text, _parse(text))
        for index, text in enumerate(raw_records)
    ]


def find_truncated_records(data_dir):
    """Return the text from the unclosed Customer tag to the end of each truncated file."""
    tails = (
        re.split(r"</Customer[ \t\r\n]*>", file["content"] or "")[-1]
        for file in read_rows(data_dir, "xml_files")
    )
    return [
        fragment
        for tail in tails
        for fragment in re.findall(r"<Customer[ \t\r\n>].*", tail, re.DOTALL)
    ]


def compute_expected_processed_rows(data_dir):
    """Return the expected rows (ID, data fields, date) after upserting each customer's latest valid record."""
    valid_records = [record for record in read_records(data_dir) if not record.reason()]
    valid_records.sort(
        key=lambda record: (
            record.file["landed_at"],
            record.file["file_id"],
            record.index,
        )
    )
    latest = {
        values[-1]: values[:-1] for values in map(Record.flat_values, valid_records)
    }
    existing = [
        tuple(row.values()) for row in read_rows(data_dir, "processed_customer_table")
    ]
    inserted = [
        (new_id, *latest[new_id], "2025-04-01")
        for new_id in latest.keys() - {row[0] for row in existing}
    ]
    return inserted + [
        (row[0], *latest.get(row[0], row[1:10]), row[10]) for row in existing
    ]


def is_integer(text):
    return bool(re.fullmatch("[+-]?[0-9]+", text)) and -(2**63) <= int(text) < 2**63


def _parse(text):
    try:
        return ElementTree.fromstring(text)
    except ElementTree.ParseError:
        return None


def _trim(text):
    return (text or "").strip(XML_WHITESPACE)


def _get_direct_text(element):
    return _trim(
        "".join(
            text or "" for text in (element.text, *(child.tail for child in element))
        )
    )


def _get_last_text_by_tag(parent, tags):
    return {child.tag: _get_direct_text(child) for child in parent if child.tag in tags}


def _walk_nodes(element, prefix):
    for name, value in element.items():
        yield f"{prefix}_{name}", _trim(value), False, False
    name_counts = Counter(
        [*(child.tag for child in element), *(f"_{name}" for name in element.keys())]
    )
    for child in element:
        text = "" if len(child) else _trim(child.text)
        yield prefix + child.tag, text, bool(len(child) or child.attrib), name_counts[
            child.tag
        ] > 1
        yield from _walk_nodes(child, f"{prefix}{child.tag}.")


def _get_rejection_reason(tree):
    parents = [
        (tree, TOP_LEVEL_FIELDS),
        *((address, ADDRESS_FIELDS) for address in tree.findall("FullAddress")),
    ]
    child_tags = [
        ([child.tag for child in parent], expected) for parent, expected in parents
    ]
    postal_codes = [_trim(code.text) for code in tree.findall("FullAddress/PostalCode")]
    text_nodes = [
        text
        for parent, _ in parents
        for text in (parent.text, *(child.tail for child in parent))
    ]
    violations = {
        "missing_id": "CustomerID" not in tree.attrib,
        "undeclared": any(
            node[0] not in DECLARED_PATHS for node in _walk_nodes(tree, "")
        ),
        "missing_element": any(
            set(expected) - set(actual) for actual, expected in child_tags
        ),
        "repeated_element": any(
            len(actual) > len(set(actual)) for actual, _ in child_tags
        ),
        "bad_postal_code": not all(
            is_integer(code) and 0 <= int(code) < 2**32 for code in postal_codes
        ),
        "wrong_order": any(actual != expected for actual, expected in child_tags),
        "other": any(map(_trim, text_nodes)),
    }
    return next(
        (reason for reason, is_violated in violations.items() if is_violated), None
    )
