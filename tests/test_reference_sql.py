"""The Spark queries equal the reference SQL run by DuckDB on the same tables."""

from __future__ import annotations

import collections
import datetime

import duckdb
import pytest

from chatsieve import jobs
from chatsieve.operators import reference_sql as ref
from chatsieve.plans import reference_sql as plan_ref

QUERIES = {
    "decode_message_frames": (jobs.decode_message_frames, ref.DECODED_MESSAGES),
    "decode_block_frames": (jobs.decode_block_frames, ref.DECODED_BLOCKS),
    "decode_word_frames": (jobs.decode_word_frames, ref.DECODED_WORDS),
    "quarantine_message_frames": (jobs.quarantine_message_frames, ref.QUARANTINED_MESSAGES),
    "quarantine_word_frames": (jobs.quarantine_word_frames, ref.QUARANTINED_WORDS),
    "first_block_events": (jobs.first_block_events, ref.FIRST_BLOCK_EVENTS),
    "first_word_events": (jobs.first_word_events, ref.FIRST_WORD_EVENTS),
    "block_lists": (jobs.block_lists, ref.BLOCK_LISTS),
    "blocked_by_lists": (jobs.blocked_by_lists, ref.BLOCKED_BY_LISTS),
    "word_list": (jobs.word_list, ref.WORD_LIST),
    "block_list_history": (jobs.block_list_history, ref.BLOCK_LIST_HISTORY),
    "word_list_history": (jobs.word_list_history, ref.WORD_LIST_HISTORY),
    "mutual_blocks": (jobs.mutual_blocks, ref.MUTUAL_BLOCKS),
    "top_blocked_users": (jobs.top_blocked_users, ref.TOP_BLOCKED_USERS),
    "top_blocking_users": (jobs.top_blocking_users, ref.TOP_BLOCKING_USERS),
    "drop_blocked_asof": (jobs.drop_blocked_asof, ref.MESSAGES_NOT_BLOCKED_ASOF),
    "drop_blocked_final": (jobs.drop_blocked_final, ref.MESSAGES_NOT_BLOCKED_FINAL),
    "dropped_messages": (jobs.dropped_messages, ref.DROPPED_MESSAGES),
    "dropped_per_block_pair": (jobs.dropped_per_block_pair, ref.DROPPED_PER_BLOCK_PAIR),
    "mask_bodies_asof": (jobs.mask_bodies_asof, ref.MASKED_BODIES_ASOF),
    "mask_bodies_final": (jobs.mask_bodies_final, ref.MASKED_BODIES_FINAL),
    "moderated": (jobs.moderated, ref.MODERATED_ASOF),
    "moderate_final_rules": (jobs.moderate_final_rules, ref.MODERATED_FINAL),
    "counts_per_recipient": (jobs.moderation_counts_per_recipient, ref.COUNTS_PER_RECIPIENT),
    "counts_per_sender": (jobs.moderation_counts_per_sender, ref.COUNTS_PER_SENDER),
    "remoderation_diff": (jobs.remoderation_diff, ref.REMODERATION_DIFF),
    "word_hit_counts": (jobs.word_hit_counts, ref.WORD_HIT_COUNTS),
    "topic_envelopes": (jobs.topic_envelopes, plan_ref.TOPIC_ENVELOPES),
    "archive_offset_check": (jobs.archive_offset_check, plan_ref.ARCHIVE_OFFSET_CHECK),
    "dedupe_archive_rows": (jobs.dedupe_archive_rows, plan_ref.DEDUPED_ARCHIVES),
    "retry_duplicate_frames": (jobs.retry_duplicate_frames, plan_ref.RETRY_DUPLICATE_FRAMES),
    "late_arrivals": (jobs.late_arrivals, plan_ref.LATE_ARRIVALS),
    "noncanonical_message_frames": (jobs.noncanonical_message_frames, plan_ref.NONCANONICAL_MESSAGE_FRAMES),
    "encode_message_frames": (jobs.encode_message_frames, plan_ref.ENCODED_MESSAGE_FRAMES),
    "encode_block_frames": (jobs.encode_block_frames, plan_ref.ENCODED_BLOCK_FRAMES),
    "encode_word_frames": (jobs.encode_word_frames, plan_ref.ENCODED_WORD_FRAMES),
    "export_block_rules": (jobs.export_block_rules, plan_ref.EXPORTED_BLOCK_RULES),
    "export_word_rules": (jobs.export_word_rules, plan_ref.EXPORTED_WORD_RULES),
    "publish_filtered_messages": (jobs.publish_filtered_messages, plan_ref.PUBLISHED_FILTERED_MESSAGES),
    "message_audit": (jobs.message_audit, plan_ref.MESSAGE_AUDIT),
    "quarantine_summary": (jobs.quarantine_summary, plan_ref.QUARANTINE_SUMMARY),
    "counts_per_day": (jobs.moderation_counts_per_day, plan_ref.COUNTS_PER_DAY),
    "user_activity_summary": (jobs.user_activity_summary, plan_ref.USER_ACTIVITY_SUMMARY),
    "rule_events_per_day": (jobs.rule_events_per_day, plan_ref.RULE_EVENTS_PER_DAY),
    "frame_bytes_per_day": (jobs.frame_bytes_per_day, plan_ref.FRAME_BYTES_PER_DAY),
    "delivery_latency_per_day": (jobs.delivery_latency_per_day, plan_ref.DELIVERY_LATENCY_PER_DAY),
    "reconcile_deliveries": (jobs.reconcile_deliveries, plan_ref.RECONCILED_DELIVERIES),
    "moderate_once_per_send": (jobs.moderate_once_per_send, plan_ref.MODERATED_ONCE_PER_SEND),
    "sender_block_ratio": (jobs.sender_block_ratio, plan_ref.SENDER_BLOCK_RATIO),
}


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    if isinstance(v, datetime.datetime):
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return v


def rows_of(rows):
    return collections.Counter(tuple(_norm(x) for x in r) for r in rows)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    for t in ("message_frames", "block_frames", "word_frames", "delivery_log"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_equals_reference_sql(spark, tables_dir, duck, name):
    query, sql = QUERIES[name]
    got = rows_of(query(spark, tables_dir).collect())
    want = rows_of(duck.execute(sql).fetchall())
    assert got == want
