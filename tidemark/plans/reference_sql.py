"""Jobs paired with reference SQL (DuckDB dialect) that states their result.

Each statement reads the landed tables by name. Tests register the Parquet files
as DuckDB views, run the statement and compare its rows with the job's rows as
multisets. Jobs whose results are approximate, textual (JSON layout) or need the
Avro codec have no statement and are tested against brute-force versions.
"""

from __future__ import annotations

from tidemark.plans import captured_tables as K
from tidemark.plans import changelog_jobs as C
from tidemark.plans import envelopes as E
from tidemark.plans import pipelines as P
from tidemark.plans import topic_jobs as T

# name -> (job, reference SQL)
CHECKED_JOBS = {
    "cdc_flatten": (E.flatten_envelopes, E.CDC_FLATTEN_SQL),
    "drop_fields": (E.drop_marker_fields, E.DROP_FIELDS_SQL),
    "cdc_rewrite_deletes": (E.rewrite_delete_envelopes, E.CDC_REWRITE_DELETES_SQL),
    "cdc_unwrap": (E.unwrap_envelopes, E.CDC_UNWRAP_SQL),
    "cdc_drop_tombstones": (E.drop_tombstone_envelopes, E.CDC_DROP_TOMBSTONES_SQL),
    "cdc_add_metadata": (E.add_envelope_metadata, E.CDC_ADD_METADATA_SQL),
    "cdc_route": (E.route_envelopes, E.CDC_ROUTE_SQL),
    "envelope_validation_quarantine": (E.validate_envelopes, E.ENVELOPE_VALIDATION_QUARANTINE_SQL),
    "changed_columns": (E.changed_columns, E.CHANGED_COLUMNS_SQL),
    "before_image_breaks": (E.before_image_breaks, E.BEFORE_IMAGE_BREAKS_SQL),
    "cdc_snapshot": (E.envelope_snapshot, E.CDC_SNAPSHOT_SQL),
    "cdc_capture_diff": (E.version_diff, E.CDC_CAPTURE_DIFF_SQL),
    "current_state": (C.current_state, C.CURRENT_STATE_SQL),
    "state_as_of_lsn": (C.state_as_of_lsn, C.STATE_AS_OF_LSN_SQL),
    "state_as_of_time": (C.state_as_of_time, C.STATE_AS_OF_TIME_SQL),
    "version_history": (C.version_history, C.VERSION_HISTORY_SQL),
    "dedup_redelivered": (C.dedup_redelivered, C.DEDUP_REDELIVERED_SQL),
    "net_changes_between_lsns": (C.net_changes_between_lsns, C.NET_CHANGES_BETWEEN_LSNS_SQL),
    "deleted_keys": (C.deleted_keys, C.DELETED_KEYS_SQL),
    "recreated_keys": (C.recreated_keys, C.RECREATED_KEYS_SQL),
    "lsn_order_violations": (C.lsn_order_violations, C.LSN_ORDER_VIOLATIONS_SQL),
    "top_changed_keys": (C.top_changed_keys, C.TOP_CHANGED_KEYS_SQL),
    "change_counts_per_window": (C.change_counts_per_window, C.CHANGE_COUNTS_PER_WINDOW_SQL),
    "merge_changes_into_state": (C.merge_changes_into_state, C.MERGE_CHANGES_INTO_STATE_SQL),
    "reconcile_state_with_version": (C.reconcile_state_with_version, C.RECONCILE_STATE_WITH_VERSION_SQL),
    "snapshot_completeness_check": (C.snapshot_completeness_check, C.SNAPSHOT_COMPLETENESS_CHECK_SQL),
    "changelog_partitioned_by_day": (C.changelog_partitioned_by_day, C.CHANGELOG_PARTITIONED_BY_DAY_SQL),
    "table_append": (C.table_append, C.TABLE_APPEND_SQL),
    "topic_scan": (T.topic_scan, T.TOPIC_SCAN_SQL),
    "project_payload": (T.project_payload, T.PROJECT_PAYLOAD_SQL),
    "message_scan": (T.message_scan, T.MESSAGE_SCAN_SQL),
    "filter_null_payload": (T.filter_null_payload, T.FILTER_NULL_PAYLOAD_SQL),
    "topic_publish": (T.topic_publish, T.TOPIC_PUBLISH_SQL),
    "fixed_window": (T.fixed_window, T.FIXED_WINDOW_SQL),
    "schema_resolve": (T.schema_resolve, T.SCHEMA_RESOLVE_SQL),
    "schema_usage": (T.schema_usage, T.SCHEMA_USAGE_SQL),
    "message_throughput": (T.message_throughput, T.MESSAGE_THROUGHPUT_SQL),
    "offset_gaps": (T.offset_gaps, T.OFFSET_GAPS_SQL),
    "consumer_lag": (T.consumer_lag, T.CONSUMER_LAG_SQL),
    "offset_rewinds": (T.offset_rewinds, T.OFFSET_REWINDS_SQL),
    "late_messages": (T.late_messages, T.LATE_MESSAGES_SQL),
    "producer_retry_duplicates": (T.producer_retry_duplicates, T.PRODUCER_RETRY_DUPLICATES_SQL),
    "dedup_landed_messages": (T.dedup_landed_messages, T.DEDUP_LANDED_MESSAGES_SQL),
    "topic_compaction": (T.topic_compaction, T.TOPIC_COMPACTION_SQL),
    "relayed_redelivery_report": (T.relayed_redelivery_report, T.RELAYED_REDELIVERY_REPORT_SQL),
    "topic_scan_resume": (T.topic_scan_resume, T.TOPIC_SCAN_RESUME_SQL),
    "relay_topic_values": (P.relay_topic_values, P.RELAY_TOPIC_VALUES_SQL),
    "erase_deleted_customers": (K.erase_deleted_customers, K.ERASE_DELETED_CUSTOMERS_SQL),
    "changelog_gap_by_key": (K.changelog_gap_by_key, K.CHANGELOG_GAP_BY_KEY_SQL),
    "relay_completeness_check": (T.relay_completeness_check, T.RELAY_COMPLETENESS_CHECK_SQL),
}

REFERENCE_SQL = {name: sql for name, (_job, sql) in CHECKED_JOBS.items()}
