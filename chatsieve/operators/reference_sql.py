"""Reference SQL for the decoding, rule and moderation operators.

Plain SQL over the raw archive tables (``message_frames``, ``block_frames``,
``word_frames``) that states what each operator returns, written for an
independent engine (DuckDB) so tests can compare the Spark plans with it.
Frames are decoded from their hex text: an integer is 8 hex digits, a
missing integer reads 0, and text slices stop at the end of the frame.
"""

from __future__ import annotations

# Decoded rows of the three archives, as common table expressions.
DECODED_TABLES = """
WITH mf AS (
  SELECT seq, value, hex(value) AS h FROM message_frames WHERE value IS NOT NULL
),
m1 AS (
  SELECT seq, value, h,
    CASE WHEN substr(h, 1, 8) = '' THEN 0 ELSE ('0x' || substr(h, 1, 8))::UBIGINT END AS id,
    CASE WHEN substr(h, 9, 8) = '' THEN 0 ELSE ('0x' || substr(h, 9, 8))::UBIGINT END AS sender_id,
    CASE WHEN substr(h, 17, 8) = '' THEN 0 ELSE ('0x' || substr(h, 17, 8))::UBIGINT END AS recipient_id,
    CASE WHEN substr(h, 25, 8) = '' THEN 0 ELSE ('0x' || substr(h, 25, 8))::UBIGINT END AS s_len
  FROM mf
),
m2 AS (
  SELECT *,
    substr(h, 33, least(2 * s_len, length(h))::BIGINT) AS s_hex,
    least(2 * (16 + s_len) + 1, length(h) + 1)::BIGINT AS b_len_at
  FROM m1
),
m3 AS (
  SELECT *,
    CASE WHEN substr(h, b_len_at, 8) = '' THEN 0 ELSE ('0x' || substr(h, b_len_at, 8))::UBIGINT END AS b_len,
    least(2 * (20 + s_len) + 1, length(h) + 1)::BIGINT AS b_at
  FROM m2
),
m4 AS (
  SELECT *, substr(h, b_at, least(2 * b_len, length(h))::BIGINT) AS b_hex FROM m3
),
message_rows AS (
  SELECT seq, value, id::BIGINT AS id, sender_id::BIGINT AS sender_id, recipient_id::BIGINT AS recipient_id,
    try(decode(unhex(s_hex))) AS subject, try(decode(unhex(b_hex))) AS body
  FROM m4
),
messages AS (
  SELECT seq, id, sender_id, recipient_id, subject, body FROM message_rows
  WHERE subject IS NOT NULL AND body IS NOT NULL
),
blocks AS (
  SELECT seq,
    (CASE WHEN substr(hex(value), 1, 8) = '' THEN 0 ELSE ('0x' || substr(hex(value), 1, 8))::UBIGINT END)::BIGINT AS source_user_id,
    (CASE WHEN substr(hex(value), 9, 8) = '' THEN 0 ELSE ('0x' || substr(hex(value), 9, 8))::UBIGINT END)::BIGINT AS target_user_id
  FROM block_frames WHERE value IS NOT NULL
),
words AS (
  SELECT seq, try(decode(value)) AS word FROM word_frames
  WHERE value IS NOT NULL AND try(decode(value)) IS NOT NULL
),
pairs AS (
  SELECT source_user_id, target_user_id, min(seq) AS first_seq FROM blocks GROUP BY source_user_id, target_user_id
),
first_words AS (
  SELECT word, min(seq) AS first_seq FROM words GROUP BY word
)
"""

DECODED_MESSAGES = DECODED_TABLES + "SELECT * FROM messages"

DECODED_BLOCKS = DECODED_TABLES + "SELECT * FROM blocks"

DECODED_WORDS = DECODED_TABLES + "SELECT * FROM words"

QUARANTINED_MESSAGES = DECODED_TABLES + """
SELECT seq, 'null_value' AS reason, value FROM message_frames WHERE value IS NULL
UNION ALL
SELECT seq, 'invalid_utf8' AS reason, value FROM message_rows WHERE subject IS NULL OR body IS NULL
"""

QUARANTINED_WORDS = """
SELECT seq, CASE WHEN value IS NULL THEN 'null_value' ELSE 'invalid_utf8' END AS reason, value
FROM word_frames WHERE value IS NULL OR try(decode(value)) IS NULL
"""

FIRST_BLOCK_EVENTS = DECODED_TABLES + "SELECT * FROM pairs"

FIRST_WORD_EVENTS = DECODED_TABLES + "SELECT * FROM first_words"

BLOCK_LISTS = DECODED_TABLES + """
SELECT source_user_id, list(target_user_id ORDER BY first_seq, target_user_id) AS blocked
FROM pairs GROUP BY source_user_id
"""

BLOCKED_BY_LISTS = DECODED_TABLES + """
SELECT target_user_id, list(source_user_id ORDER BY first_seq, source_user_id) AS blockers
FROM pairs GROUP BY target_user_id
"""

WORD_LIST = DECODED_TABLES + """
SELECT coalesce((SELECT list(word ORDER BY first_seq, word) FROM first_words), []::VARCHAR[]) AS words
"""

BLOCK_LIST_HISTORY = DECODED_TABLES + """
SELECT b.seq, b.source_user_id,
  coalesce((SELECT list(p.target_user_id ORDER BY p.first_seq, p.target_user_id) FROM pairs p
            WHERE p.source_user_id = b.source_user_id AND p.first_seq <= b.seq), []::BIGINT[]) AS blocked
FROM blocks b
"""

WORD_LIST_HISTORY = DECODED_TABLES + """
SELECT w.seq,
  coalesce((SELECT list(f.word ORDER BY f.first_seq, f.word) FROM first_words f WHERE f.first_seq <= w.seq),
           []::VARCHAR[]) AS words
FROM words w
"""

MUTUAL_BLOCKS = DECODED_TABLES + """
SELECT a.source_user_id AS user_a, a.target_user_id AS user_b, greatest(a.first_seq, b.first_seq) AS since
FROM pairs a JOIN pairs b ON a.source_user_id = b.target_user_id AND a.target_user_id = b.source_user_id
WHERE a.source_user_id < a.target_user_id
"""

TOP_BLOCKED_USERS = DECODED_TABLES + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, target_user_id))::INTEGER AS rank,
  target_user_id, count(*) AS blockers
FROM pairs GROUP BY target_user_id ORDER BY rank LIMIT 10
"""

TOP_BLOCKING_USERS = DECODED_TABLES + """
SELECT (row_number() OVER (ORDER BY count(*) DESC, source_user_id))::INTEGER AS rank,
  source_user_id, count(*) AS list_length
FROM pairs GROUP BY source_user_id ORDER BY rank LIMIT 10
"""

# Messages not stopped by a block that arrived before them.
MESSAGES_NOT_BLOCKED_ASOF = DECODED_TABLES + """
SELECT m.* FROM messages m WHERE NOT EXISTS (
  SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
    AND p.first_seq < m.seq)
"""

MESSAGES_NOT_BLOCKED_FINAL = DECODED_TABLES + """
SELECT m.* FROM messages m WHERE NOT EXISTS (
  SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id)
"""

DROPPED_MESSAGES = DECODED_TABLES + """
SELECT m.seq, m.sender_id, m.recipient_id, p.first_seq AS blocked_since
FROM messages m JOIN pairs p ON p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
WHERE p.first_seq < m.seq
"""

DROPPED_PER_BLOCK_PAIR = DECODED_TABLES + """
SELECT p.source_user_id, p.target_user_id, p.first_seq,
  (SELECT count(*) FROM messages m WHERE m.recipient_id = p.source_user_id AND m.sender_id = p.target_user_id
     AND m.seq > p.first_seq) AS dropped
FROM pairs p
"""

_FOLD_ASOF = """list_reduce(list_prepend(body, coalesce((SELECT list(f.word ORDER BY f.first_seq, f.word)
    FROM first_words f WHERE f.first_seq < {t}.seq), []::VARCHAR[])),
  lambda t, w: replace(t, w, repeat('*', length(w))))"""

_FOLD_FINAL = """list_reduce(list_prepend(body, coalesce((SELECT list(f.word ORDER BY f.first_seq, f.word)
    FROM first_words f), []::VARCHAR[])),
  lambda t, w: replace(t, w, repeat('*', length(w))))"""

MASKED_BODIES_ASOF = DECODED_TABLES + f"""
SELECT seq, id, sender_id, recipient_id, subject, {_FOLD_ASOF.format(t='m')} AS body FROM messages m
"""

MASKED_BODIES_FINAL = DECODED_TABLES + f"""
SELECT seq, id, sender_id, recipient_id, subject, {_FOLD_FINAL} AS body FROM messages m
"""

MODERATED_ASOF = DECODED_TABLES + f"""
, kept AS (
  SELECT m.* FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
      AND p.first_seq < m.seq))
SELECT seq, id, sender_id, recipient_id, subject, {_FOLD_ASOF.format(t='k')} AS body FROM kept k
"""

MODERATED_FINAL = DECODED_TABLES + f"""
, kept AS (
  SELECT m.* FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id))
SELECT seq, id, sender_id, recipient_id, subject, {_FOLD_FINAL} AS body FROM kept k
"""

# Per-message outcome of the as-of replay, for the counting reports.
_OUTCOMES = f"""
, outcome AS (
  SELECT m.*, NOT EXISTS (
      SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
        AND p.first_seq < m.seq) AS delivered,
    {_FOLD_ASOF.format(t='m')} AS masked_body
  FROM messages m)
"""

COUNTS_PER_RECIPIENT = DECODED_TABLES + _OUTCOMES + """
SELECT recipient_id, count(*) AS received, count(*) - count(*) FILTER (WHERE delivered) AS dropped,
  count(*) FILTER (WHERE delivered) AS delivered,
  count(*) FILTER (WHERE delivered AND masked_body <> body) AS masked
FROM outcome GROUP BY recipient_id
"""

COUNTS_PER_SENDER = DECODED_TABLES + _OUTCOMES + """
SELECT sender_id, count(*) AS sent, count(*) - count(*) FILTER (WHERE delivered) AS dropped,
  count(*) FILTER (WHERE delivered) AS delivered,
  count(*) FILTER (WHERE delivered AND masked_body <> body) AS masked
FROM outcome GROUP BY sender_id
"""

REMODERATION_DIFF = DECODED_TABLES + f"""
, both_ AS (
  SELECT m.seq,
    CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id
         AND p.target_user_id = m.sender_id AND p.first_seq < m.seq) THEN 'dropped' ELSE 'delivered' END AS asof_status,
    CASE WHEN EXISTS (SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id
         AND p.target_user_id = m.sender_id) THEN 'dropped' ELSE 'delivered' END AS final_status,
    {_FOLD_ASOF.format(t='m')} AS asof_masked,
    {_FOLD_FINAL} AS final_masked
  FROM messages m)
SELECT seq, asof_status, final_status,
  CASE WHEN asof_status = 'delivered' THEN asof_masked END AS asof_body,
  CASE WHEN final_status = 'delivered' THEN final_masked END AS final_body
FROM both_
WHERE asof_status <> final_status
   OR (asof_status = 'delivered' AND asof_masked IS DISTINCT FROM final_masked)
"""

WORD_HIT_COUNTS = DECODED_TABLES + """
, kept AS (
  SELECT m.* FROM messages m WHERE NOT EXISTS (
    SELECT 1 FROM pairs p WHERE p.source_user_id = m.recipient_id AND p.target_user_id = m.sender_id
      AND p.first_seq < m.seq)),
steps AS (
  SELECT k.seq, k.body,
    coalesce((SELECT list(f.word ORDER BY f.first_seq, f.word) FROM first_words f WHERE f.first_seq < k.seq),
             []::VARCHAR[]) AS ws
  FROM kept k),
prefixes AS (
  SELECT s.seq, s.ws[i] AS word,
    list_reduce(list_prepend(s.body, s.ws[1:i - 1]), lambda t, w: replace(t, w, repeat('*', length(w)))) AS before_text
  FROM steps s, range(1, len(s.ws) + 1) AS r(i)),
hits AS (
  SELECT word, count(*) AS hits FROM prefixes
  WHERE replace(before_text, word, repeat('*', length(word))) <> before_text GROUP BY word)
SELECT f.word, f.first_seq, coalesce(h.hits, 0) AS hits FROM first_words f LEFT JOIN hits h USING (word)
"""

QUARANTINED_BLOCKS = """
SELECT seq, 'null_value' AS reason, value FROM block_frames WHERE value IS NULL
"""
