"""Encoding records back into keyed wire frames, and rejecting the ones
that cannot be framed.

Encoders expect records that :func:`reject_unencodable_messages` and
:func:`reject_unencodable_blocks` accept: no null field and every id within
the unsigned 32-bit range.  Any other record gets a null value, never a wrong
frame.  Use :func:`encodable_messages` /
:func:`encodable_blocks` to keep only those rows before encoding, and write
the rejects aside instead of failing the export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions import frames
from chatsieve.operators.ordering import numbered
from chatsieve.schemas import BLOCKS_KEY, ID_OUT_OF_RANGE, MESSAGES_KEY, NULL_FIELD, WORDS_KEY


def encode_message_frames(messages: DataFrame, key: str | None = MESSAGES_KEY) -> DataFrame:
    """``seq, key, value`` with the message frame of each row.

    ``key=None`` gives a null key, as the moderated output topic expects.
    """
    key_col = frames.key_bytes(key) if key is not None else F.lit(None).cast("binary")
    value = frames.message_frame(
        F.col("id"), F.col("sender_id"), F.col("recipient_id"), F.col("subject"), F.col("body")
    )
    return messages.select("seq", key_col.alias("key"), value.alias("value"))


def publish_filtered_messages(moderated: DataFrame) -> DataFrame:
    """Moderated messages as unkeyed frames with recomputed lengths."""
    return encode_message_frames(moderated, key=None)


def encode_block_frames(blocks: DataFrame) -> DataFrame:
    """``seq, key, value`` with the 8-byte frame of each block row."""
    value = frames.block_frame(F.col("source_user_id"), F.col("target_user_id"))
    return blocks.select("seq", frames.key_bytes(BLOCKS_KEY).alias("key"), value.alias("value"))


def encode_word_frames(words: DataFrame) -> DataFrame:
    """``seq, key, value`` with the UTF-8 bytes of each word."""
    return words.select("seq", frames.key_bytes(WORDS_KEY).alias("key"), frames.utf8_bytes(F.col("word")).alias("value"))


def export_block_rules(pairs: DataFrame) -> DataFrame:
    """One block frame per first-seen pair, with the pair's first seq."""
    return encode_block_frames(pairs.withColumnRenamed("first_seq", "seq"))


def export_word_rules(first_words: DataFrame) -> DataFrame:
    """One word frame per dictionary entry with its 1-based position.

    Positions come from ranges of the dictionary and their sizes, so no task
    holds all of it.
    """
    return numbered(first_words, ["first_seq", "word"], "position").select(
        F.col("position").cast("int"),
        F.col("first_seq").alias("seq"),
        frames.key_bytes(WORDS_KEY).alias("key"),
        frames.utf8_bytes(F.col("word")).alias("value"),
    )


def _reason(null_any: Column, out_of_range: Column) -> Column:
    return F.when(null_any, F.lit(NULL_FIELD)).when(out_of_range, F.lit(ID_OUT_OF_RANGE))


_MESSAGE_FIELDS = ["id", "sender_id", "recipient_id", "subject", "body"]
_BLOCK_FIELDS = ["source_user_id", "target_user_id"]


def message_reason() -> Column:
    """Why a message record cannot be framed, or null."""
    null_any = F.lit(False)
    for c in _MESSAGE_FIELDS:
        null_any = null_any | F.col(c).isNull()
    out_of_range = ~(
        frames.in_uint32_range(F.col("id"))
        & frames.in_uint32_range(F.col("sender_id"))
        & frames.in_uint32_range(F.col("recipient_id"))
    )
    return _reason(null_any, out_of_range)


def block_reason() -> Column:
    """Why a block record cannot be framed, or null."""
    null_any = F.col("source_user_id").isNull() | F.col("target_user_id").isNull()
    out_of_range = ~(
        frames.in_uint32_range(F.col("source_user_id")) & frames.in_uint32_range(F.col("target_user_id"))
    )
    return _reason(null_any, out_of_range)


def word_reason() -> Column:
    """Why a word record cannot be framed, or null."""
    return F.when(F.col("word").isNull(), F.lit(NULL_FIELD))


def reject_unencodable_messages(records: DataFrame) -> DataFrame:
    """``seq, reason`` for message records that cannot be framed."""
    return records.select("seq", message_reason().alias("reason")).where(F.col("reason").isNotNull())


def encodable_messages(records: DataFrame) -> DataFrame:
    return records.where(message_reason().isNull())


def reject_unencodable_blocks(records: DataFrame) -> DataFrame:
    """``seq, reason`` for block records that cannot be framed."""
    return records.select("seq", block_reason().alias("reason")).where(F.col("reason").isNotNull())


def encodable_blocks(records: DataFrame) -> DataFrame:
    return records.where(block_reason().isNull())


def noncanonical_message_frames(envelopes: DataFrame) -> DataFrame:
    """Decodable frames whose bytes differ from their canonical encoding.

    Decoding and re-encoding happen in one projection over the archive; no
    join on ``seq`` is needed, so rows stored twice simply appear twice.
    """
    fields = frames.message_fields(F.col("value"))
    canonical = frames.message_frame(
        fields["id"], fields["sender_id"], fields["recipient_id"], fields["subject"], fields["body"]
    )
    decodable = envelopes.where(F.col("value").isNotNull()).select(
        "seq", "value", canonical.alias("_canonical"), fields["text_ok"].alias("_ok")
    ).where("_ok")
    return decodable.where(F.col("value") != F.col("_canonical")).select(
        "seq",
        F.octet_length("value").cast("bigint").alias("stored_bytes"),
        F.octet_length("_canonical").cast("bigint").alias("canonical_bytes"),
    )
