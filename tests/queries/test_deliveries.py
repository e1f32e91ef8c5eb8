"""Test the XML queries against a record-by-record reference implementation in pure Python."""

import re
from collections import defaultdict

from landfall.functions.names import columns
from tests.support.plain_xml import read_records


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def arrival_sort_key(file):
    return file["landed_at"], file["file_id"]


def counts(source_files):
    """Return the record count and distinct file count, given the source file of each record."""
    return len(source_files), len({file["file_id"] for file in source_files})


def test_edge_case_records_cover_every_rejection_reason(awkward_dir):
    assert len({record.reason() for record in read_records(awkward_dir)} - {None}) == 8


def _text_matches_value(text, value):
    return (
        text == str(value).lower()
        if isinstance(value, bool)
        else type(value)(text) == value
    )
