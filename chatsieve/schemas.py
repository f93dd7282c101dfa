"""Declared schemas of the topic archives and of the decoded records.

Every archive is read with ``ENVELOPE_FILE`` so that a file written with a
different layout fails loudly instead of being silently coerced.  Decoded
records carry ``seq``, the arrival position shared by all three topics; it
is the only order the moderation rules depend on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Topic names as the service publishes them.
MESSAGES_TOPIC = "messages"
BLOCKS_TOPIC = "black_list"
WORDS_TOPIC = "forbidden_words"
FILTERED_TOPIC = "filtered_messages"

# Producer keys per topic.
MESSAGES_KEY = "msg"
BLOCKS_KEY = "bu"
WORDS_KEY = "fw"

# Archive table names inside an archive folder, by topic.
ARCHIVE_TABLES = {
    MESSAGES_TOPIC: "message_frames",
    BLOCKS_TOPIC: "block_frames",
    WORDS_TOPIC: "word_frames",
}

# Largest value of an unsigned 32-bit integer, the range of every id.
UINT32_MAX = 4294967295

ENVELOPE_FILE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

ENVELOPE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

MESSAGE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("id", T.LongType()),
        T.StructField("sender_id", T.LongType()),
        T.StructField("recipient_id", T.LongType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

BLOCK = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("source_user_id", T.LongType()),
        T.StructField("target_user_id", T.LongType()),
    ]
)

WORD = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("word", T.StringType()),
    ]
)

BLOCK_PAIR = T.StructType(
    [
        T.StructField("source_user_id", T.LongType()),
        T.StructField("target_user_id", T.LongType()),
        T.StructField("first_seq", T.LongType()),
    ]
)

FIRST_WORD = T.StructType(
    [
        T.StructField("word", T.StringType()),
        T.StructField("first_seq", T.LongType()),
    ]
)

#: A record as a broker's consumer sees it; it has no arrival number.
BROKER_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

#: A record as a producer hands it to a broker.
OUTPUT_RECORD = T.StructType(
    [
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

FRAME = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

QUARANTINE = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("reason", T.StringType()),
        T.StructField("value", T.BinaryType()),
    ]
)

DELIVERY_ATTEMPT = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("send_id", T.LongType()),
        T.StructField("sent_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType()),
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("error", T.StringType()),
    ]
)



def ordered_by(schema: T.StructType, kind: T.DataType) -> T.StructType:
    """``schema`` with ``kind`` as the type of its arrival order, ``seq`` or ``first_seq``."""
    return T.StructType([T.StructField(f.name, kind) if f.name in ("seq", "first_seq") else f for f in schema.fields])


MESSAGE_COLUMNS = [f.name for f in MESSAGE.fields]

# Quarantine and reject reasons.
NULL_VALUE = "null_value"
INVALID_UTF8 = "invalid_utf8"
NULL_FIELD = "null_field"
ID_OUT_OF_RANGE = "id_out_of_range"
