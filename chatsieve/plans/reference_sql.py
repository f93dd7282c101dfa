"""Reference SQL for the archive checks, encoders and reports.

Written for DuckDB over the raw archive tables, starting from the decoded
tables of :mod:`chatsieve.operators.reference_sql`.  Days are UTC calendar
dates; frames are built from 8-digit hex integers and UTF-8 text.
"""

from __future__ import annotations

from chatsieve.operators.reference_sql import DECODED_TABLES, MODERATED_ASOF, _FOLD_ASOF

_UTC_DAY = "CAST(timezone('UTC', {ts}) AS DATE)"


def _frame(id_, sender, recipient, subject, body) -> str:
    return (
        f"unhex(printf('%08X%08X%08X%08X', {id_}, {sender}, {recipient}, strlen({subject}))) || encode({subject})"
        f" || unhex(printf('%08X', strlen({body}))) || encode({body})"
    )


# Decoded messages with the envelope ts of their row.
_MESSAGES_WITH_TS = DECODED_TABLES.replace(
    "SELECT seq, value, hex(value) AS h FROM message_frames WHERE value IS NOT NULL",
    "SELECT seq, ts, value, hex(value) AS h FROM message_frames WHERE value IS NOT NULL",
).replace(
    "SELECT seq, value, h,\n", "SELECT seq, ts, value, h,\n"
).replace(
    "SELECT seq, value, id::BIGINT AS id,", "SELECT seq, ts, value, id::BIGINT AS id,"
).replace(
    "SELECT seq, id, sender_id, recipient_id, subject, body FROM message_rows",
    "SELECT seq, ts, id, sender_id, recipient_id, subject, body FROM message_rows",
)

_ASOF_OUTCOME = f"""
, outcome AS (
  SELECT m.*, NOT EXISTS (
      SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
        AND p.first_seq < m.seq) AS delivered,
    {_FOLD_ASOF.format(t='m')} AS masked_body
  FROM messages m)
"""

TOPIC_ENVELOPES = """
SELECT seq, 'messages' AS topic, key, value FROM message_frames
UNION ALL SELECT seq, 'black_list', key, value FROM block_frames
UNION ALL SELECT seq, 'forbidden_words', key, value FROM word_frames
"""

ARCHIVE_OFFSET_CHECK = """
WITH allrows AS (
  SELECT topic, kafka_partition, kafka_offset FROM message_frames
  UNION ALL SELECT topic, kafka_partition, kafka_offset FROM block_frames
  UNION ALL SELECT topic, kafka_partition, kafka_offset FROM word_frames)
SELECT topic, kafka_partition, count(*) AS rows, count(DISTINCT kafka_offset) AS distinct_offsets,
  min(kafka_offset) AS min_offset, max(kafka_offset) AS max_offset,
  max(kafka_offset) - min(kafka_offset) + 1 - count(DISTINCT kafka_offset) AS missing_offsets
FROM allrows GROUP BY topic, kafka_partition
"""

DEDUPED_ARCHIVES = """
SELECT DISTINCT * FROM message_frames UNION ALL SELECT DISTINCT * FROM block_frames
UNION ALL SELECT DISTINCT * FROM word_frames
"""

RETRY_DUPLICATE_FRAMES = """
WITH per_seq AS (SELECT DISTINCT value, seq FROM message_frames WHERE value IS NOT NULL)
SELECT min(seq) AS first_seq, max(seq) AS last_seq, count(*) AS copies
FROM per_seq GROUP BY value HAVING count(*) >= 2
"""

LATE_ARRIVALS = """
WITH prior AS (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM message_frames)
SELECT seq, ts, epoch_us(prior_max_ts) - epoch_us(ts) AS lag_us FROM prior
WHERE prior_max_ts IS NOT NULL AND epoch_us(prior_max_ts) - epoch_us(ts) > 3600000000
"""

NONCANONICAL_MESSAGE_FRAMES = DECODED_TABLES + f"""
, canon AS (
  SELECT r.seq, r.value, {_frame('r.id', 'r.sender_id', 'r.recipient_id', 'r.subject', 'r.body')} AS canonical
  FROM message_rows r WHERE r.subject IS NOT NULL AND r.body IS NOT NULL)
SELECT seq, octet_length(value) AS stored_bytes, octet_length(canonical) AS canonical_bytes
FROM canon WHERE value <> canonical
"""

ENCODED_MESSAGE_FRAMES = DECODED_TABLES + f"""
SELECT seq, encode('msg') AS key, {_frame('id', 'sender_id', 'recipient_id', 'subject', 'body')} AS value FROM messages
"""

ENCODED_BLOCK_FRAMES = DECODED_TABLES + """
SELECT seq, encode('bu') AS key, unhex(printf('%08X%08X', source_user_id, target_user_id)) AS value FROM blocks
"""

ENCODED_WORD_FRAMES = DECODED_TABLES + """
SELECT seq, encode('fw') AS key, encode(word) AS value FROM words
"""

EXPORTED_BLOCK_RULES = DECODED_TABLES + """
SELECT first_seq AS seq, encode('bu') AS key, unhex(printf('%08X%08X', source_user_id, target_user_id)) AS value
FROM pairs
"""

EXPORTED_WORD_RULES = DECODED_TABLES + """
SELECT (row_number() OVER (ORDER BY first_seq, word))::INTEGER AS position, first_seq AS seq,
  encode('fw') AS key, encode(word) AS value
FROM first_words
"""

PUBLISHED_FILTERED_MESSAGES = DECODED_TABLES + f"""
, kept AS (
  SELECT m.* FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
      AND p.first_seq < m.seq)),
moderated AS (
  SELECT seq, id, sender_id, recipient_id, subject, {_FOLD_ASOF.format(t='k')} AS body FROM kept k)
SELECT seq, NULL::BLOB AS key, {_frame('id', 'sender_id', 'recipient_id', 'subject', 'body')} AS value FROM moderated
"""

MESSAGE_AUDIT = DECODED_TABLES + f"""
, kept AS (
  SELECT m.* FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
      AND p.first_seq < m.seq))
SELECT seq,
  'id: ' || id || ', sender_id: ' || sender_id || ', recipient_id: ' || recipient_id
    || ', subject: ' || subject || ', body: ' || body AS received,
  {_FOLD_ASOF.format(t='k')} AS masked_body
FROM kept k
"""

QUARANTINE_SUMMARY = DECODED_TABLES + """
, q AS (
  SELECT 'messages' AS topic, 'null_value' AS reason FROM message_frames WHERE value IS NULL
  UNION ALL SELECT 'messages', 'invalid_utf8' FROM message_rows WHERE subject IS NULL OR body IS NULL
  UNION ALL SELECT 'black_list', 'null_value' FROM block_frames WHERE value IS NULL
  UNION ALL SELECT 'forbidden_words', CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END
    FROM word_frames WHERE value IS NULL OR try(decode(value)) IS NULL)
SELECT topic, reason, count(*) AS frames FROM q GROUP BY topic, reason
"""

COUNTS_PER_DAY = _MESSAGES_WITH_TS + _ASOF_OUTCOME + f"""
SELECT {_UTC_DAY.format(ts='ts')} AS day, count(*) AS messages,
  count(*) - count(*) FILTER (WHERE delivered) AS dropped, count(*) FILTER (WHERE delivered) AS delivered,
  count(*) FILTER (WHERE delivered AND masked_body <> body) AS masked
FROM outcome GROUP BY 1
"""

USER_ACTIVITY_SUMMARY = DECODED_TABLES + _ASOF_OUTCOME + """
, users AS (
  SELECT sender_id AS user_id FROM messages UNION SELECT recipient_id FROM messages
  UNION SELECT source_user_id FROM pairs UNION SELECT target_user_id FROM pairs)
SELECT u.user_id,
  (SELECT count(*) FROM messages m WHERE m.sender_id = u.user_id) AS sent,
  (SELECT count(*) FROM messages m WHERE m.recipient_id = u.user_id) AS received,
  (SELECT count(*) FROM outcome o WHERE o.recipient_id = u.user_id AND o.delivered) AS delivered_in,
  (SELECT count(*) FROM pairs p WHERE p.source_user_id = u.user_id) AS blocks_made,
  (SELECT count(*) FROM pairs p WHERE p.target_user_id = u.user_id) AS blocked_by
FROM users u
"""

RULE_EVENTS_PER_DAY = f"""
WITH b AS (
  SELECT seq, ts,
    (CASE WHEN substr(hex(value), 1, 8) = '' THEN 0 ELSE ('0x' || substr(hex(value), 1, 8))::UBIGINT END)::BIGINT AS s,
    (CASE WHEN substr(hex(value), 9, 8) = '' THEN 0 ELSE ('0x' || substr(hex(value), 9, 8))::UBIGINT END)::BIGINT AS t
  FROM block_frames WHERE value IS NOT NULL),
w AS (SELECT seq, ts, try(decode(value)) AS word FROM word_frames WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL),
bp AS (SELECT s, t, min(seq) AS first_seq FROM b GROUP BY s, t),
bf AS (SELECT DISTINCT bp.s, bp.t, {_UTC_DAY.format(ts='b.ts')} AS day FROM bp JOIN b ON b.s = bp.s AND b.t = bp.t AND b.seq = bp.first_seq),
wp AS (SELECT word, min(seq) AS first_seq FROM w GROUP BY word),
wf AS (SELECT DISTINCT wp.word, {_UTC_DAY.format(ts='w.ts')} AS day FROM wp JOIN w ON w.word = wp.word AND w.seq = wp.first_seq),
days AS (SELECT {_UTC_DAY.format(ts='ts')} AS day FROM b UNION SELECT {_UTC_DAY.format(ts='ts')} FROM w)
SELECT d.day,
  (SELECT count(*) FROM b WHERE {_UTC_DAY.format(ts='b.ts')} = d.day) AS block_events,
  (SELECT count(*) FROM bf WHERE bf.day = d.day) AS new_pairs,
  (SELECT count(*) FROM w WHERE {_UTC_DAY.format(ts='w.ts')} = d.day) AS word_events,
  (SELECT count(*) FROM wf WHERE wf.day = d.day) AS new_words
FROM days d
"""

FRAME_BYTES_PER_DAY = DECODED_TABLES + f"""
, kept AS (
  SELECT m.* FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
      AND p.first_seq < m.seq)),
published AS (
  SELECT k.seq, {_frame('k.id', 'k.sender_id', 'k.recipient_id', 'k.subject', _FOLD_ASOF.format(t='k'))} AS value
  FROM kept k),
stamps AS (SELECT DISTINCT seq, ts FROM message_frames),
outbound AS (
  SELECT {_UTC_DAY.format(ts='s.ts')} AS day, count(*) AS frames_out, sum(octet_length(p.value)) AS bytes_out
  FROM published p JOIN stamps s USING (seq) GROUP BY 1),
inbound AS (
  SELECT {_UTC_DAY.format(ts='ts')} AS day, count(*) AS frames_in, sum(coalesce(octet_length(value), 0)) AS bytes_in
  FROM message_frames GROUP BY 1)
SELECT i.day, i.frames_in, i.bytes_in, coalesce(o.frames_out, 0) AS frames_out, coalesce(o.bytes_out, 0) AS bytes_out
FROM inbound i LEFT JOIN outbound o USING (day)
"""

QUARANTINED_FRAMES_ALL_TOPICS = DECODED_TABLES + """
SELECT 'messages' AS topic, seq, 'null_value' AS reason, value FROM message_frames WHERE value IS NULL
UNION ALL SELECT 'messages', seq, 'invalid_utf8', value FROM message_rows WHERE subject IS NULL OR body IS NULL
UNION ALL SELECT 'black_list', seq, 'null_value', value FROM block_frames WHERE value IS NULL
UNION ALL SELECT 'forbidden_words', seq, CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END, value
  FROM word_frames WHERE value IS NULL OR try(decode(value)) IS NULL
"""

SENDER_BLOCK_RATIO = DECODED_TABLES + """
, contacts AS (SELECT DISTINCT sender_id, recipient_id FROM messages)
SELECT c.sender_id, count(*) AS recipients,
  count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.source_user_id = c.recipient_id
                                 AND p.target_user_id = c.sender_id)) AS blocking_recipients,
  (count(*) FILTER (WHERE EXISTS (SELECT 1 FROM pairs p WHERE p.source_user_id = c.recipient_id
                                  AND p.target_user_id = c.sender_id)))::DOUBLE / count(*) AS block_ratio
FROM contacts c GROUP BY c.sender_id
"""

DELIVERY_LATENCY_PER_DAY = f"""
WITH sends AS (
  SELECT {_UTC_DAY.format(ts='min(sent_at)')} AS day, epoch_us(min(arrived_at)) - epoch_us(min(sent_at)) AS delay
  FROM delivery_log GROUP BY send_id),
ranked AS (
  SELECT *, count(delay) OVER (PARTITION BY day ORDER BY delay NULLS LAST RANGE UNBOUNDED PRECEDING) AS reached,
    count(delay) OVER (PARTITION BY day) AS total
  FROM sends)
SELECT day, count(*), count(delay), min(delay) FILTER (delay IS NOT NULL AND 100 * reached >= 50 * total),
  min(delay) FILTER (delay IS NOT NULL AND 100 * reached >= 95 * total), max(delay)
FROM ranked GROUP BY day
"""

RECONCILED_DELIVERIES = """
WITH sends AS (
  SELECT send_id, count(*) AS attempts, bool_or(error IS NULL) AS acknowledged FROM delivery_log GROUP BY send_id),
stored AS (
  SELECT send_id, count(DISTINCT seq) AS copies FROM delivery_log JOIN message_frames USING (kafka_partition, kafka_offset)
  GROUP BY send_id),
found AS (SELECT send_id, attempts, acknowledged, coalesce(copies, 0) AS copies FROM sends LEFT JOIN stored USING (send_id))
SELECT send_id,
  CASE WHEN copies > 1 THEN 'duplicated' WHEN copies = 1 THEN 'unreported' WHEN acknowledged THEN 'lost' ELSE 'failed' END,
  attempts, copies
FROM found WHERE copies <> 1 OR NOT acknowledged
"""

MODERATED_ONCE_PER_SEND = f"""
WITH moderated AS (SELECT DISTINCT * FROM ({MODERATED_ASOF})),
positions AS (SELECT DISTINCT seq, kafka_partition, kafka_offset FROM message_frames),
sent AS (
  SELECT seq, min(send_id) AS send_id FROM positions JOIN delivery_log USING (kafka_partition, kafka_offset) GROUP BY seq)
SELECT m.* FROM moderated m LEFT JOIN sent USING (seq)
QUALIFY send_id IS NULL OR row_number() OVER (PARTITION BY send_id ORDER BY seq) = 1
"""
