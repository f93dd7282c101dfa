"""Runnable jobs over an archive folder.

Every function here takes a ``SparkSession`` and the folder holding the
three topic archives (``message_frames``, ``block_frames`` and
``word_frames`` parquet tables) and returns a DataFrame.  Jobs that also
persist results (quarantine tables, moderated tables, published frames)
write them under a fresh run folder in the session's shared checkpoint
folder and return what they wrote, read back.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve import schemas
from chatsieve.functions import frames
from chatsieve.operators import blocking, decode, encode, masking, rules
from chatsieve.plans import deliveries, erasure, moderation, redrive, reports, verification
from chatsieve.session import run_dir
from chatsieve.sources import archives, tables, topic_folder


def _decoded(spark: SparkSession, archive_dir: str) -> moderation.Decoded:
    return moderation.decode_archives(spark, archive_dir)


# --- archives -----------------------------------------------------------------


def topic_envelopes(spark: SparkSession, archive_dir: str) -> DataFrame:
    """All raw records of the three archives in one envelope table."""
    return archives.topic_envelopes(spark, archive_dir)


def archive_offset_check(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Missing and repeated offsets per topic partition."""
    parts = [archives.read_archive(spark, archive_dir, t) for t in schemas.ARCHIVE_TABLES]
    return archives.archive_offset_check(parts)


def dedupe_archive_rows(spark: SparkSession, archive_dir: str, out_dir: str | None = None) -> DataFrame:
    """Compact the three archives, dropping rows stored twice in full.

    With ``out_dir`` equal to ``archive_dir`` the compacted archives replace the
    originals for all readers, each once it is complete; by default they go to a
    fresh run folder.
    """
    out = out_dir or run_dir(spark, "compacted")
    for topic in schemas.ARCHIVE_TABLES:
        archives.replace_archive(
            archives.dedupe_archive_rows(archives.read_archive(spark, archive_dir, topic)), out, topic
        )
    return _all_rows(spark, out, list(schemas.ARCHIVE_TABLES))


def _all_rows(spark: SparkSession, archive_dir: str, topics: list[str]) -> DataFrame:
    return reduce(DataFrame.unionByName, [archives.read_archive(spark, archive_dir, t) for t in topics])


def erase_users(
    spark: SparkSession, archive_dir: str, users: list[int], out_dir: str | None = None, derived: tuple[str, ...] = ()
) -> DataFrame:
    """Remove every message and block that names one of ``users``; returns what is left.

    ``out_dir`` works as for :func:`dedupe_archive_rows`; ``derived`` names
    tables made from the archives that are cleared too, versioned or in batches.
    """
    out = out_dir or run_dir(spark, "erased")
    erasure.erase_users(spark, archive_dir, users, out, derived)
    return _all_rows(spark, out, [schemas.MESSAGES_TOPIC, schemas.BLOCKS_TOPIC])


# --- decoding and quarantine ---------------------------------------------------


def decode_message_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decoded message rows: seq, id, sender_id, recipient_id, subject, body."""
    return _decoded(spark, archive_dir).messages


def decode_block_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decoded block rows: seq, source_user_id, target_user_id."""
    return _decoded(spark, archive_dir).blocks


def decode_word_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decoded forbidden-word rows: seq, word, exactly as sent."""
    return _decoded(spark, archive_dir).words


def _decode_with_quarantine(spark, archive_dir, topic, decoder, quarantiner) -> DataFrame:
    """Write the decoded table and its quarantine side by side.

    The archive is read once per output; both writes go to one run folder.
    """
    raw = archives.read_archive(spark, archive_dir, topic)
    base = run_dir(spark, f"decoded-{topic}")
    decoder(raw).write.parquet(f"{base}/decoded")
    quarantiner(raw).write.parquet(f"{base}/quarantine")
    return spark.read.schema(schemas.QUARANTINE).parquet(f"{base}/quarantine")


def quarantine_message_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Undecodable message rows with their reason; also writes the decoded table beside them."""
    return _decode_with_quarantine(
        spark, archive_dir, schemas.MESSAGES_TOPIC, decode.decode_message_frames, decode.quarantine_message_frames
    )


def quarantine_block_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Undecodable block rows (null values); also writes the decoded table beside them."""
    return _decode_with_quarantine(
        spark, archive_dir, schemas.BLOCKS_TOPIC, decode.decode_block_frames, decode.quarantine_block_frames
    )


def quarantine_word_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Undecodable word rows with their reason; also writes the decoded table beside them."""
    return _decode_with_quarantine(
        spark, archive_dir, schemas.WORDS_TOPIC, decode.decode_word_frames, decode.quarantine_word_frames
    )


def quarantined(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Undecodable rows of all three archives as ``topic, seq, reason, value``."""
    found = None
    for topic, quarantiner in (
        (schemas.MESSAGES_TOPIC, decode.quarantine_message_frames),
        (schemas.BLOCKS_TOPIC, decode.quarantine_block_frames),
        (schemas.WORDS_TOPIC, decode.quarantine_word_frames),
    ):
        part = quarantiner(archives.read_archive(spark, archive_dir, topic)).select(
            F.lit(topic).alias("topic"), "seq", "reason", "value"
        )
        found = part if found is None else found.unionByName(part)
    return found


def quarantine_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Undecodable frames per topic and reason."""
    return reports.quarantine_summary(quarantined(spark, archive_dir))


def noncanonical_message_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decodable message frames whose bytes differ from their canonical encoding."""
    return encode.noncanonical_message_frames(archives.read_messages(spark, archive_dir))


def retry_duplicate_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Message frame values seen under several seqs (producer retries)."""
    return reports.retry_duplicate_frames(archives.read_messages(spark, archive_dir))


def late_arrivals(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Message rows whose producer time is over an hour older than an earlier arrival."""
    return reports.late_arrivals(archives.read_messages(spark, archive_dir))


# --- encoding and export ------------------------------------------------------


def encode_message_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decoded messages as keyed message frames."""
    return encode.encode_message_frames(_decoded(spark, archive_dir).messages)


def encode_block_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Decoded blocks as keyed 8-byte frames."""
    return encode.encode_block_frames(_decoded(spark, archive_dir).blocks)


def _write_in_order(encoded: DataFrame, target: str, order: str) -> None:
    """Write frames so that files in name order replay ``order`` ascending.

    Range partitioning keeps the sort distributed: each output file covers
    one contiguous range of ``order``, sorted inside.
    """
    parts = max(1, encoded.sparkSession.sparkContext.defaultParallelism)
    encoded.repartitionByRange(parts, order).sortWithinPartitions(order).write.parquet(target)


def encode_word_frames(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Word frames, written in ascending seq order for replay."""
    encoded = encode.encode_word_frames(_decoded(spark, archive_dir).words)
    target = f"{run_dir(spark, 'word-frames')}/{schemas.WORDS_TOPIC}"
    _write_in_order(encoded, target, "seq")
    return spark.read.schema(schemas.FRAME).parquet(target)


def export_block_rules(spark: SparkSession, archive_dir: str) -> DataFrame:
    """One frame per first-seen block pair, written in first-seq order."""
    pairs = rules.first_block_events(_decoded(spark, archive_dir).blocks)
    target = f"{run_dir(spark, 'block-rules')}/{schemas.BLOCKS_TOPIC}"
    _write_in_order(encode.export_block_rules(pairs), target, "seq")
    return spark.read.schema(schemas.FRAME).parquet(target)


def export_word_rules(spark: SparkSession, archive_dir: str) -> DataFrame:
    """One frame per dictionary word, written in dictionary order."""
    first_words = rules.first_word_events(_decoded(spark, archive_dir).words)
    target = f"{run_dir(spark, 'word-rules')}/{schemas.WORDS_TOPIC}"
    _write_in_order(encode.export_word_rules(first_words), target, "position")
    return spark.read.parquet(target)


# --- rules ----------------------------------------------------------------------


def first_block_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """One row per distinct blocking pair with its first seq."""
    return rules.first_block_events(_decoded(spark, archive_dir).blocks)


def first_word_events(spark: SparkSession, archive_dir: str) -> DataFrame:
    """One row per distinct forbidden word with its first seq."""
    return rules.first_word_events(_decoded(spark, archive_dir).words)


def block_lists(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Each user's final block list in first-block order."""
    return rules.block_lists(rules.first_block_events(_decoded(spark, archive_dir).blocks))


def blocked_by_lists(spark: SparkSession, archive_dir: str) -> DataFrame:
    """For each blocked user, the users who blocked them, in first-block order."""
    return rules.blocked_by_lists(rules.first_block_events(_decoded(spark, archive_dir).blocks))


def word_list(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The final forbidden-word dictionary in first-arrival order."""
    return rules.word_list(rules.first_word_events(_decoded(spark, archive_dir).words))


def block_list_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """For every block event, the blocking user's list right after it."""
    return rules.block_list_history(_decoded(spark, archive_dir).blocks)


def word_list_history(spark: SparkSession, archive_dir: str) -> DataFrame:
    """For every word event, the whole dictionary right after it."""
    return rules.word_list_history(_decoded(spark, archive_dir).words)


def mutual_blocks(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Pairs of users who blocked each other, with when it became mutual."""
    return rules.mutual_blocks(rules.first_block_events(_decoded(spark, archive_dir).blocks))


def top_blocked_users(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The ten users blocked by the most distinct users."""
    return rules.top_blocked_users(rules.first_block_events(_decoded(spark, archive_dir).blocks))


def top_blocking_users(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The ten users with the longest block lists."""
    return rules.top_blocking_users(rules.first_block_events(_decoded(spark, archive_dir).blocks))


def approx_distinct_blockers_per_target(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimated distinct blockers per blocked user, within 5%."""
    return reports.approx_distinct_blockers(_decoded(spark, archive_dir).blocks)


def rule_events_per_day(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Daily rule events; decoded rows keep their ``ts`` for dating."""
    blocks_ts = decode.decode_block_frames(archives.read_blocks(spark, archive_dir), keep=("ts",))
    words_ts = decode.decode_word_frames(archives.read_words(spark, archive_dir), keep=("ts",))
    return reports.rule_events_per_day(blocks_ts, words_ts)


# --- blocking and masking ------------------------------------------------------


def drop_blocked_final(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Messages not blocked by any block, whenever it arrived."""
    d = _decoded(spark, archive_dir)
    return blocking.drop_blocked(d.messages, rules.first_block_events(d.blocks), asof=False)


def drop_blocked_asof(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Messages not blocked by a block that arrived before them."""
    d = _decoded(spark, archive_dir)
    return blocking.drop_blocked(d.messages, rules.first_block_events(d.blocks), asof=True)


def dropped_messages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Messages the as-of replay drops, with the first seq of the block."""
    d = _decoded(spark, archive_dir)
    return blocking.dropped_messages(d.messages, rules.first_block_events(d.blocks))


def dropped_per_block_pair(spark: SparkSession, archive_dir: str) -> DataFrame:
    """For every blocking pair, how many messages it stopped."""
    d = _decoded(spark, archive_dir)
    return blocking.dropped_per_block_pair(d.messages, rules.first_block_events(d.blocks))


def mask_bodies_final(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every decoded message with the whole dictionary masked in its body."""
    d = _decoded(spark, archive_dir)
    return masking.mask_bodies(d.messages, masking.checked_dictionary(rules.first_word_events(d.words)), asof=False)


def mask_bodies_asof(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Every decoded message masked with the words that arrived before it."""
    d = _decoded(spark, archive_dir)
    return masking.mask_bodies(d.messages, masking.checked_dictionary(rules.first_word_events(d.words)), asof=True)


# --- moderation ----------------------------------------------------------------


def moderated(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The as-of replay as a plan, without writing anything."""
    d = _decoded(spark, archive_dir)
    return moderation.moderate(d.messages, d.blocks, d.words, asof=True)


def moderate_archive(spark: SparkSession, archive_dir: str, output_dir: str | None = None) -> DataFrame:
    """Replay the archives and publish what each recipient was delivered.

    Writes, under ``output_dir`` (a fresh run folder by default): the
    quarantine table of all three topics, the moderated messages table, and
    the moderated frames with a null key appended to the
    ``filtered_messages`` topic folder.  Returns the moderated table.
    """
    out = output_dir or run_dir(spark, "moderate-archive")
    quarantined(spark, archive_dir).write.parquet(f"{out}/quarantine")
    moderated(spark, archive_dir).write.parquet(f"{out}/moderated")
    result = spark.read.schema(schemas.MESSAGE).parquet(f"{out}/moderated")
    topic_folder.append_frames(encode.publish_filtered_messages(result), f"{out}/{schemas.FILTERED_TOPIC}", 0)
    return result


def moderate_final_rules(spark: SparkSession, archive_dir: str, table_dir: str | None = None) -> DataFrame:
    """Re-moderate the archive under the final rules.

    The result is written as a new version of the table at ``table_dir``,
    replacing the earlier result once complete.
    """
    d = _decoded(spark, archive_dir)
    target = table_dir or f"{run_dir(spark, 'final-rules')}/moderated"
    tables.write_version(moderation.moderate(d.messages, d.blocks, d.words, asof=False), target)
    return tables.read_current(spark, target, schemas.MESSAGE)


def verify_output_topic(spark: SparkSession, archive_dir: str, topic_dir: str) -> DataFrame:
    """Frames that an output topic folder holds more or less often than the archives' replay gives them."""
    expected = encode.publish_filtered_messages(moderated(spark, archive_dir))
    published = tables.read_batches(spark, topic_dir, T.StructType([T.StructField("value", T.BinaryType())]))
    return verification.output_differences(expected, published)


def publish_filtered_messages(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Moderated frames with a null key, appended to a topic folder."""
    encoded = encode.publish_filtered_messages(moderated(spark, archive_dir))
    target = f"{run_dir(spark, 'publish')}/{schemas.FILTERED_TOPIC}"
    topic_folder.append_frames(encoded, target, 0)
    return topic_folder.read_frames(spark, target)


def message_audit(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The audit log, written as a table and returned."""
    d = _decoded(spark, archive_dir)
    target = f"{run_dir(spark, 'audit')}/message_audit"
    moderation.message_audit(d.messages, d.blocks, d.words).write.parquet(target)
    return spark.read.parquet(target)


def remoderation_diff(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Messages a final-rules backfill would treat differently from the as-of replay."""
    d = _decoded(spark, archive_dir)
    return moderation.remoderation_diff(d.messages, d.blocks, d.words)


def moderate_once_per_send(spark: SparkSession, archive_dir: str) -> DataFrame:
    """The as-of replay with every sent message once, whatever copies retries left; written as a table.

    Copies are dropped before masking, so each body is masked once.
    """
    d = _decoded(spark, archive_dir)
    raw = archives.read_messages(spark, archive_dir)
    messages = decode.decode_message_frames(raw, keep=tuple(deliveries.POSITION))
    kept = blocking.drop_blocked(messages, rules.first_block_events(d.blocks), asof=True)
    once = deliveries.first_copy_per_send(kept, archives.read_delivery_log(spark, archive_dir))
    dictionary = masking.checked_dictionary(rules.first_word_events(d.words))
    target = f"{run_dir(spark, 'once-per-send')}/moderated"
    tables.write_version(masking.mask_bodies(once.select(schemas.MESSAGE_COLUMNS), dictionary, asof=True), target)
    return tables.read_current(spark, target, schemas.MESSAGE)


def redrive_quarantined_messages(spark: SparkSession, archive_dir: str, state_dir: str | None = None) -> DataFrame:
    """Repair the text of quarantined messages and deliver them late, under the rules of their arrival.

    ``state_dir`` holds the ``quarantine`` and ``moderated`` tables; a quarantine
    that does not exist yet is filled from the archive.
    """
    state = state_dir or run_dir(spark, "redrive")
    if tables.current_version(spark, f"{state}/quarantine") is None:
        broken = decode.quarantine_message_frames(archives.read_messages(spark, archive_dir))
        tables.write_version(broken, f"{state}/quarantine")
    d = _decoded(spark, archive_dir)
    redrive.redrive(spark, f"{state}/quarantine", f"{state}/moderated", d.blocks, d.words)
    return redrive.redriven(spark, f"{state}/moderated")


def recipient_inbox(spark: SparkSession, archive_dir: str, recipient_id: int) -> DataFrame:
    """One recipient's moderated inbox from the as-of replay."""
    d = _decoded(spark, archive_dir)
    return moderation.recipient_inbox(d.messages, d.blocks, d.words, recipient_id)


def mask_preview_new_words(spark: SparkSession, archive_dir: str, candidates: list[str]) -> DataFrame:
    """Final-rule deliveries that candidate words would change, before and after."""
    d = _decoded(spark, archive_dir)
    return moderation.mask_preview(d.messages, d.blocks, d.words, candidates)


# --- reports ---------------------------------------------------------------------


def _outcomes(spark: SparkSession, archive_dir: str, keep_ts: bool = False) -> DataFrame:
    d = _decoded(spark, archive_dir)
    keep = ("ts",) if keep_ts else ()
    messages = decode.decode_message_frames(archives.read_messages(spark, archive_dir), keep=keep)
    return moderation.outcome_flags(messages, d.blocks, d.words, asof=True)


def moderation_counts_per_recipient(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Per recipient: received, dropped, delivered and masked messages."""
    return reports.counts_per_recipient(_outcomes(spark, archive_dir))


def moderation_counts_per_sender(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Per sender: sent, dropped, delivered and masked messages."""
    return reports.counts_per_sender(_outcomes(spark, archive_dir))


def moderation_counts_per_day(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Per UTC send day: messages, dropped, delivered and masked."""
    return reports.counts_per_day(_outcomes(spark, archive_dir, keep_ts=True))


def user_activity_summary(spark: SparkSession, archive_dir: str) -> DataFrame:
    """One profile row per user: messages sent, received, delivered, blocks made and received."""
    d = _decoded(spark, archive_dir)
    pairs = rules.first_block_events(d.blocks)
    status = blocking.with_block_status(d.messages, pairs, asof=True)
    return reports.user_activity_summary(status.withColumn("delivered", F.col("blocked_since").isNull()), pairs)


def word_hit_counts(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Per forbidden word, the delivered messages its masking step changed."""
    d = _decoded(spark, archive_dir)
    kept = blocking.drop_blocked(d.messages, rules.first_block_events(d.blocks), asof=True)
    return reports.word_hit_counts(kept, rules.first_word_events(d.words))


def approx_distinct_senders_per_recipient(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Estimated distinct delivered senders per recipient, within 5%."""
    d = _decoded(spark, archive_dir)
    kept = blocking.drop_blocked(d.messages, rules.first_block_events(d.blocks), asof=True)
    return reports.approx_distinct_senders(kept)


def frame_bytes_per_day(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Per UTC day: frames and bytes in the archive and after moderation."""
    raw = archives.read_messages(spark, archive_dir)
    d = _decoded(spark, archive_dir)
    with_ts = decode.decode_message_frames(raw, keep=("ts",))
    delivered = moderation.moderate(with_ts, d.blocks, d.words, asof=True)
    value = frames.message_frame(F.col("id"), F.col("sender_id"), F.col("recipient_id"), F.col("subject"), F.col("body"))
    published = delivered.select("ts", value.alias("value"))
    return reports.frame_bytes_per_day(raw, published)


def sender_block_ratio(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Share of each sender's recipients who blocked it, for spam scoring."""
    d = _decoded(spark, archive_dir)
    return reports.sender_block_ratio(d.messages, rules.first_block_events(d.blocks))


def delivery_latency_per_day(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Per UTC day: how long messages took from their first attempt to the broker."""
    return deliveries.delivery_latency_per_day(archives.read_delivery_log(spark, archive_dir))


def reconcile_deliveries(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Sends that were lost, failed, stored twice, or stored without the producer knowing."""
    log = archives.read_delivery_log(spark, archive_dir)
    return deliveries.reconcile_deliveries(log, archives.read_messages(spark, archive_dir))
