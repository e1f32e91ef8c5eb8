"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB."""

import pytest

from landfall.plans import (
    duplicates,
    extracts,
    feed,
    governance,
    merges,
    nested,
    streams,
    topic,
)
from tests.support.rows import assert_matches_sql

SQL_BY_QUERY = {
    nested.flat_contacts: nested.FLAT_CONTACTS_SQL,
    nested.flat_contacts_with_positions: nested.FLAT_CONTACTS_WITH_POSITIONS_SQL,
    nested.flat_contacts_in_name_order: nested.FLAT_CONTACTS_IN_NAME_ORDER_SQL,
    nested.flat_addresses: nested.FLAT_ADDRESSES_SQL,
    nested.account_tags: nested.ACCOUNT_TAGS_SQL,
    nested.account_tags_with_positions: nested.ACCOUNT_TAGS_WITH_POSITIONS_SQL,
    nested.delivery_hours: nested.DELIVERY_HOURS_SQL,
    nested.flatten_open_map: nested.FLATTEN_OPEN_MAP_SQL,
    nested.flatten_fanout: nested.FLATTEN_FANOUT_SQL,
    nested.contacts_to_child_tables: nested.CONTACTS_TO_CHILD_TABLES_SQL,
    nested.grades_by_country: nested.GRADES_BY_COUNTRY_SQL,
    nested.account_hierarchy_flatten: nested.ACCOUNT_HIERARCHY_FLATTEN_SQL,
    feed.changed_rows: feed.CHANGED_ROWS_SQL,
    feed.newest_change_per_customer: feed.NEWEST_CHANGE_PER_CUSTOMER_SQL,
    feed.field_change_log: feed.FIELD_CHANGE_LOG_SQL,
    feed.customer_history: feed.CUSTOMER_HISTORY_SQL,
    feed.contacts_as_of_join: feed.CONTACTS_AS_OF_JOIN_SQL,
    feed.raw_table_restore: feed.RAW_TABLE_RESTORE_SQL,
    feed.commit_history: feed.COMMIT_HISTORY_SQL,
    feed.approx_hot_customers: feed.APPROX_HOT_CUSTOMERS_SQL,
    merges.merge_source: merges.MERGE_SOURCE_SQL,
    merges.merged_customers: merges.MERGED_CUSTOMERS_SQL,
    merges.raw_to_processed: merges.MERGED_CUSTOMERS_SQL,
    merges.watermarks_after_merge: merges.WATERMARKS_AFTER_MERGE_SQL,
    merges.contacts_merge_if_newer: merges.CONTACTS_MERGE_IF_NEWER_SQL,
    merges.merge_dry_run: merges.MERGE_DRY_RUN_SQL,
    merges.merge_source_conflicts: merges.MERGE_SOURCE_CONFLICTS_SQL,
    merges.processed_reconciliation: merges.PROCESSED_RECONCILIATION_SQL,
    merges.processed_repair: merges.REPAIRED_CUSTOMERS_SQL,
    merges.cataloged_customers: merges.CATALOGED_CUSTOMERS_SQL,
    extracts.source_backlog: extracts.SOURCE_BACKLOG_SQL,
    extracts.incremental_extract_all: extracts.INCREMENTAL_EXTRACT_ALL_SQL,
    governance.restamped_customers: governance.RESTAMPED_CUSTOMERS_SQL,
    governance.lineage_audit: governance.LINEAGE_AUDIT_SQL,
    governance.processed_column_profile: governance.PROCESSED_COLUMN_PROFILE_SQL,
    governance.customer_link_audit: governance.CUSTOMER_LINK_AUDIT_SQL,
    governance.customer_erasure: governance.CUSTOMER_ERASURE_SQL,
    topic.distinct_messages: topic.DISTINCT_MESSAGES_SQL,
    topic.processed_to_topic: topic.PROCESSED_TO_TOPIC_SQL,
    topic.topic_offset_audit: topic.TOPIC_OFFSET_AUDIT_SQL,
    streams.stream_feed_to_topic: streams.FEED_MESSAGES_SQL,
    streams.stream_dedupe_messages: streams.DEDUPLICATED_MESSAGES_SQL,
    streams.stream_latest_per_key: streams.LATEST_PER_KEY_SQL,
    streams.stream_update_bursts: streams.UPDATE_BURSTS_SQL,
    streams.stream_known_customers: streams.TAGGED_MESSAGES_SQL,
    streams.stream_commit_latency: streams.COMMIT_LATENCY_SQL,
    duplicates.duplicate_customer_clusters: duplicates.DUPLICATE_CUSTOMER_CLUSTERS_SQL,
}

# These queries derive their columns from map keys, so the reference SQL only applies to datasets containing those keys.
SQL_BY_MAP_QUERY = {
    nested.account_scores: nested.ACCOUNT_SCORES_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.parametrize("query", SQL_BY_MAP_QUERY)
@pytest.mark.parametrize("data_dir", ["sample", "awkward"], indirect=True)
def test_map_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_MAP_QUERY[query], data_dir)


def test_map_without_keys_adds_no_columns(spark, empty_dir):
    assert nested.account_scores(spark, empty_dir).columns == ["account_id"]
