"""End-to-end moderation plans over decoded messages, blocks and words.

A message is dropped when its recipient blocked its sender; every other
message is delivered with the forbidden words masked in its body.  In the
**as-of** replay a rule counts only for messages that arrived after it
(smaller ``seq``), which is what the live service delivered.  Under **final**
rules every rule applies to every message, which is what a backfill after
rule changes would deliver.

Each plan is a single DataFrame plan: decode, reduce rules to first-seen
tables (partial aggregation), a keyed join against the pair table, then one
projection that folds the broadcast dictionary over the body.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators import blocking, decode, masking, rules
from chatsieve.schemas import MESSAGE_COLUMNS
from chatsieve.sources import archives


@dataclass(frozen=True)
class Decoded:
    """Decoded rows of the three archives."""

    messages: DataFrame
    blocks: DataFrame
    words: DataFrame


def decode_archives(spark: SparkSession, archive_dir: str) -> Decoded:
    return Decoded(
        messages=decode.decode_message_frames(archives.read_messages(spark, archive_dir)),
        blocks=decode.decode_block_frames(archives.read_blocks(spark, archive_dir)),
        words=decode.decode_word_frames(archives.read_words(spark, archive_dir)),
    )


def moderate(messages: DataFrame, blocks: DataFrame, words: DataFrame, asof: bool = True) -> DataFrame:
    """Delivered messages, masked; blocked ones left out (``MESSAGE`` schema)."""
    return moderate_with_rules(messages, rules.first_block_events(blocks), rules.first_word_events(words), asof)


def moderate_with_rules(
    messages: DataFrame, pairs: DataFrame, first_words: DataFrame, asof: bool = True
) -> DataFrame:
    """:func:`moderate` against first-seen rule tables that are already built."""
    dictionary = masking.checked_dictionary(first_words.select("word", "first_seq"))
    kept = blocking.drop_blocked(messages, pairs, asof)
    return masking.mask_bodies(kept, dictionary, asof)


def outcomes(messages: DataFrame, blocks: DataFrame, words: DataFrame, asof: bool = True) -> DataFrame:
    """Every decoded message row with its moderation outcome.

    Adds ``delivered`` (boolean), ``blocked_since`` (first seq of the block
    that dropped it) and ``delivered_body`` (masked body, null when dropped).
    Counting queries aggregate this one frame instead of joining moderated
    rows back to their input, which has no unique key.
    """
    pairs = rules.first_block_events(blocks)
    dictionary = masking.checked_dictionary(rules.first_word_events(words))
    status = blocking.with_block_status(messages, pairs, asof)
    masked = masking.mask_bodies(
        status, dictionary, asof, only_when=F.col("blocked_since").isNull(), out_col="delivered_body"
    )
    return masked.withColumn("delivered", F.col("blocked_since").isNull())


def outcome_flags(messages: DataFrame, blocks: DataFrame, words: DataFrame, asof: bool = True) -> DataFrame:
    """Every decoded message row with ``delivered`` and ``masked`` flags.

    Like :func:`outcomes` for counting: ``masked`` says whether the
    delivered body differs from the original, found without building it.
    """
    pairs = rules.first_block_events(blocks)
    dictionary = masking.checked_dictionary(rules.first_word_events(words))
    status = blocking.with_block_status(messages, pairs, asof)
    delivered = F.col("blocked_since").isNull()
    flagged = masking.flag_masked(status, dictionary, asof, only_when=delivered)
    return flagged.withColumn("delivered", delivered)


def message_audit(messages: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Each delivered message as received, with its delivered body."""
    received = F.format_string(
        "id: %d, sender_id: %d, recipient_id: %d, subject: %s, body: %s",
        "id",
        "sender_id",
        "recipient_id",
        "subject",
        "body",
    )
    delivered = moderate(messages.withColumn("received", received), blocks, words, asof=True)
    return delivered.select("seq", "received", F.col("body").alias("masked_body"))


def remoderation_diff(messages: DataFrame, blocks: DataFrame, words: DataFrame) -> DataFrame:
    """Messages a final-rules backfill would treat differently.

    Both outcomes come from one pass over the messages: the pair table is
    joined once, so no join on the (non-unique) message rows is needed.  The
    words that apply as of a message are a prefix of the whole dictionary
    (both are in first-seq order), so the final body continues the as-of fold
    with the remaining words only, and each word is applied once.
    """
    pairs = rules.first_block_events(blocks)
    dictionary = masking.checked_dictionary(rules.first_word_events(words))
    status = blocking.with_block_status(messages, pairs, asof=False)
    asof_blocked = F.col("blocked_since").isNotNull() & (F.col("blocked_since") < F.col("seq"))
    final_blocked = F.col("blocked_since").isNotNull()
    both = masking.mask_asof_and_final(status, dictionary, ~asof_blocked, ~final_blocked)
    out = both.select(
        "seq",
        _status(asof_blocked).alias("asof_status"),
        _status(final_blocked).alias("final_status"),
        "asof_body",
        "final_body",
    )
    return out.where(
        (F.col("asof_status") != F.col("final_status")) | ~F.col("asof_body").eqNullSafe(F.col("final_body"))
    )


def _status(blocked):
    return F.when(blocked, F.lit("dropped")).otherwise(F.lit("delivered"))


def recipient_inbox(messages: DataFrame, blocks: DataFrame, words: DataFrame, recipient_id: int) -> DataFrame:
    """One recipient's delivered messages.

    Messages and blocks are filtered to the recipient before anything is
    joined, so only that user's block list is built.  For a very busy recipient the
    remaining work is still spread over all tasks of the message scan.
    """
    mine = messages.where(F.col("recipient_id") == F.lit(recipient_id))
    return moderate(mine, blocks.where(F.col("source_user_id") == F.lit(recipient_id)), words, asof=True)


def mask_preview(
    messages: DataFrame, blocks: DataFrame, words: DataFrame, candidates: list[str]
) -> DataFrame:
    """Final-rule deliveries whose body would change with extra words.

    The candidates follow the whole dictionary, so the extended fold is the
    current fold continued with the candidates only.
    """
    pairs = rules.first_block_events(blocks)
    first_words = rules.first_word_events(words)
    current = masking.checked_dictionary(first_words)
    extra = masking.checked_dictionary(masking.candidate_words(first_words, candidates))
    kept = blocking.drop_blocked(messages, pairs, asof=False)
    before = masking.mask_bodies(kept, current, asof=False, out_col="body_before")
    after = masking.mask_bodies(before, extra, asof=False, body_col="body_before", out_col="body_after")
    return after.where(F.col("body_before") != F.col("body_after")).select("seq", "body_before", "body_after")


def delivered_rows(out: DataFrame) -> DataFrame:
    """The delivered rows of :func:`outcomes` in the ``MESSAGE`` schema."""
    return out.where("delivered").select(
        *[F.col("delivered_body").alias("body") if c == "body" else F.col(c) for c in MESSAGE_COLUMNS]
    )
