"""Decoding of the three topic archives, and the quarantine of bad frames.

Each archive row either decodes or is quarantined with a reason, never
both, so a decode and its quarantine together account for every input row.
Rows stored twice in full decode twice: the archive is replayed as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions import frames
from chatsieve.schemas import BLOCKS_TOPIC, INVALID_UTF8, MESSAGES_TOPIC, NULL_VALUE, WORDS_TOPIC


def _message_stage(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    fields = frames.message_fields(F.col("value"))
    return envelopes.select(
        "seq",
        *keep,
        "value",
        *[fields[name].alias(name) for name in ("id", "sender_id", "recipient_id", "subject", "body")],
        fields["text_ok"].alias("_text_ok"),
    )


def decode_message_frames(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Message frames as ``seq, id, sender_id, recipient_id, subject, body``.

    Rows with a null value or with invalid UTF-8 in subject or body are left
    out; :func:`quarantine_message_frames` returns them.  Envelope columns
    named in ``keep`` (such as ``ts``) are carried along at the end.
    """
    staged = _message_stage(envelopes.where(F.col("value").isNotNull()), keep)
    return staged.where("_text_ok").select("seq", "id", "sender_id", "recipient_id", "subject", "body", *keep)


def decode_messages_once(envelopes: DataFrame) -> DataFrame:
    """Envelopes of all topics with the fields of message frames, for callers that keep the result and read it often.

    ``is_message`` marks the rows that :func:`decode_message_frames` would return.
    Their ``value`` is null, so that no text is held twice; all other rows are
    envelopes as before, whose message fields mean nothing.
    """
    staged = _message_stage(envelopes, ("topic",))
    sound = F.coalesce((F.col("topic") == F.lit(MESSAGES_TOPIC)) & F.col("_text_ok"), F.lit(False))
    marked = staged.withColumn("is_message", sound).drop("_text_ok")
    return marked.withColumn("value", F.when(~F.col("is_message"), F.col("value")))


def repair_message_frames(envelopes: DataFrame) -> DataFrame:
    """Messages whose subject or body is not UTF-8, each ill-formed part replaced by U+FFFD.

    Takes archive or quarantine rows; those with a null value or sound text are left out.
    """
    staged = _message_stage(envelopes.where(F.col("value").isNotNull())).where("not _text_ok")
    text = [F.make_valid_utf8(c).alias(c) for c in ("subject", "body")]
    return staged.select("seq", "id", "sender_id", "recipient_id", *text)


def quarantine_message_frames(envelopes: DataFrame) -> DataFrame:
    """Message rows that cannot be decoded, as ``seq, reason, value``."""
    staged = _message_stage(envelopes)
    reason = F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).when(
        ~F.col("_text_ok"), F.lit(INVALID_UTF8)
    )
    return staged.select("seq", reason.alias("reason"), "value").where(F.col("reason").isNotNull())


def decode_block_frames(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Block frames as ``seq, source_user_id, target_user_id``.

    Any non-null value decodes, however short or long it is.
    """
    fields = frames.block_fields(F.col("value"))
    return envelopes.where(F.col("value").isNotNull()).select(
        "seq",
        fields["source_user_id"].alias("source_user_id"),
        fields["target_user_id"].alias("target_user_id"),
        *keep,
    )


def quarantine_block_frames(envelopes: DataFrame) -> DataFrame:
    """Block rows that cannot be decoded: only null values."""
    return envelopes.where(F.col("value").isNull()).select(
        "seq", F.lit(NULL_VALUE).alias("reason"), "value"
    )


def decode_word_frames(envelopes: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Word frames as ``seq, word``, the text exactly as sent."""
    word = frames.utf8_text(F.col("value"))
    return (
        envelopes.where(F.col("value").isNotNull())
        .select("seq", word.alias("word"), *keep)
        .where(frames.is_utf8(F.col("word")))
    )


def quarantine_word_frames(envelopes: DataFrame) -> DataFrame:
    """Word rows that cannot be decoded: null or not UTF-8."""
    ok = frames.is_utf8(frames.utf8_text(F.col("value")))
    reason = F.when(F.col("value").isNull(), F.lit(NULL_VALUE)).when(~ok, F.lit(INVALID_UTF8))
    return envelopes.select("seq", reason.alias("reason"), "value").where(F.col("reason").isNotNull())


def decode_frames(envelopes: DataFrame, topic: str) -> DataFrame:
    """Decode the frames of ``topic`` (messages, black_list or forbidden_words)."""
    return {
        MESSAGES_TOPIC: decode_message_frames,
        BLOCKS_TOPIC: decode_block_frames,
        WORDS_TOPIC: decode_word_frames,
    }[topic](envelopes)


def quarantine_frames(envelopes: DataFrame, topic: str) -> DataFrame:
    """The frames of ``topic`` that cannot be decoded, with their reason."""
    return {
        MESSAGES_TOPIC: quarantine_message_frames,
        BLOCKS_TOPIC: quarantine_block_frames,
        WORDS_TOPIC: quarantine_word_frames,
    }[topic](envelopes)
