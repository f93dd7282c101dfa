"""Monitoring and capacity reports over the archives and moderation outcomes.

Counting reports aggregate :func:`chatsieve.plans.moderation.outcome_flags`,
one row per decoded message with its outcome, so each is a single partial
aggregation (map-side combine) followed by one shuffle on the report key.
A hot recipient or sender is pre-reduced on every task before that shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.time import utc_date
from chatsieve.operators import masking, rules
from chatsieve.operators.ordering import ROWS_PER_RANGE, in_ranges


def _flag(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")


def _moderation_counts(out: DataFrame, key: str, total: str) -> DataFrame:
    """Counts over :func:`~chatsieve.plans.moderation.outcome_flags` rows."""
    masked = F.col("delivered") & F.col("masked")
    counts = out.groupBy(key).agg(
        F.count(F.lit(1)).alias(total),
        _flag(F.col("delivered")).alias("delivered"),
        _flag(masked).alias("masked"),
    )
    return counts.select(
        key, total, (F.col(total) - F.col("delivered")).alias("dropped"), "delivered", "masked"
    )


def counts_per_recipient(out: DataFrame) -> DataFrame:
    return _moderation_counts(out, "recipient_id", "received")


def counts_per_sender(out: DataFrame) -> DataFrame:
    return _moderation_counts(out, "sender_id", "sent")


def counts_per_day(out_with_ts: DataFrame) -> DataFrame:
    """Daily counts by the producer's send date (UTC date of ``ts``)."""
    day = utc_date(F.col("ts"))
    masked = F.col("delivered") & F.col("masked")
    counts = out_with_ts.groupBy(day.alias("day")).agg(
        F.count(F.lit(1)).alias("messages"),
        _flag(F.col("delivered")).alias("delivered"),
        _flag(masked).alias("masked"),
    )
    return counts.select(
        "day", "messages", (F.col("messages") - F.col("delivered")).alias("dropped"), "delivered", "masked"
    )


def word_hit_counts(kept: DataFrame, first_words: DataFrame) -> DataFrame:
    """Per word, the delivered messages whose masking step it changed.

    ``kept`` are the messages that survive blocking.  The fold records the
    words that changed each body; exploding those (at most one row per word
    and message) and counting per word is a partial aggregation on a small,
    bounded key set.
    """
    dictionary = masking.checked_dictionary(first_words)
    hits = masking.mask_with_hits(kept.select("seq", "body"), dictionary, asof=True)
    per_word = hits.select(F.explode("hits").alias("word")).groupBy("word").agg(F.count(F.lit(1)).alias("hits"))
    return first_words.join(per_word, "word", "left").select(
        "word", "first_seq", F.coalesce(F.col("hits"), F.lit(0)).cast("bigint").alias("hits")
    )


def user_activity_summary(out: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per user seen as sender, recipient, blocker or blocked user.

    Every message and every pair gives one narrow row per user it names, with
    a count for that user's role.  These are summed on each task before the
    only shuffle on ``user_id``, and the messages are read once.
    """
    cols = ["sent", "received", "delivered_in", "blocks_made", "blocked_by"]

    def role(user: str, **counts: Column) -> Column:
        fields = [counts.get(c, F.lit(0)).cast("bigint").alias(c) for c in cols]
        return F.struct(F.col(user).alias("user_id"), *fields)

    one = F.lit(1)
    of_messages = F.array(
        role("sender_id", sent=one), role("recipient_id", received=one, delivered_in=F.col("delivered").cast("int"))
    )
    of_pairs = F.array(role("source_user_id", blocks_made=one), role("target_user_id", blocked_by=one))
    stacked = out.select(F.inline(of_messages)).unionByName(pairs.select(F.inline(of_pairs)))
    return stacked.groupBy("user_id").agg(*[F.sum(c).cast("bigint").alias(c) for c in cols])


def rule_events_per_day(blocks_ts: DataFrame, words_ts: DataFrame) -> DataFrame:
    """Daily block and word events, and rules first seen that day.

    A rule's first row is the decoded row whose seq equals the rule's first
    seq; its ``ts`` dates the rule.  Marking first rows with a keyed window
    would put a hot rule in one task, so first rows are found by a join on
    the rule key with the first-seen table (reduced before the shuffle).
    """
    def per_kind(events: DataFrame, keys: list[str], first: DataFrame, n_events: str, n_new: str) -> DataFrame:
        day = utc_date(F.col("ts")).alias("day")
        counts = events.groupBy(day).agg(F.count(F.lit(1)).alias(n_events))
        firsts = (
            events.select(*keys, "seq", "ts")
            .join(first.withColumnRenamed("first_seq", "seq"), [*keys, "seq"], "left_semi")
            .dropDuplicates([*keys])
        )
        new = firsts.groupBy(day).agg(F.count(F.lit(1)).alias(n_new))
        return counts.join(new, "day", "full")

    blocks_part = per_kind(
        blocks_ts, ["source_user_id", "target_user_id"], rules.first_block_events(blocks_ts), "block_events", "new_pairs"
    )
    words_part = per_kind(words_ts, ["word"], rules.first_word_events(words_ts), "word_events", "new_words")
    joined = blocks_part.join(words_part, "day", "full")
    zero = F.lit(0).cast("bigint")
    return joined.select(
        "day",
        *[
            F.coalesce(F.col(c), zero).cast("bigint").alias(c)
            for c in ("block_events", "new_pairs", "word_events", "new_words")
        ],
    )


def frame_bytes_per_day(archive: DataFrame, published: DataFrame) -> DataFrame:
    """Daily frames and bytes in the message archive and after moderation.

    ``published`` carries ``ts, value`` of the output frames, with the ts of
    the input row each frame came from (decoding keeps ``ts`` alongside), so
    no join back to the archive is needed.  A null value counts 0 bytes.
    """
    day = utc_date(F.col("ts")).alias("day")
    size = F.coalesce(F.octet_length("value"), F.lit(0)).cast("bigint")
    inbound = archive.groupBy(day).agg(F.count(F.lit(1)).alias("frames_in"), F.sum(size).alias("bytes_in"))
    outbound = published.groupBy(day).agg(F.count(F.lit(1)).alias("frames_out"), F.sum(size).alias("bytes_out"))
    zero = F.lit(0).cast("bigint")
    return inbound.join(outbound, "day", "left").select(
        "day",
        F.col("frames_in").cast("bigint"),
        F.col("bytes_in").cast("bigint"),
        F.coalesce("frames_out", zero).cast("bigint").alias("frames_out"),
        F.coalesce("bytes_out", zero).cast("bigint").alias("bytes_out"),
    )


def late_arrivals(archive: DataFrame, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Rows whose ts is more than an hour older than an earlier arrival's.

    ``prior_max_ts`` is a running maximum over the global ``seq`` order.  A
    single global window would put the whole archive in one task, so the
    running maximum is computed as a distributed prefix:

    1. cut the rows into ranges of about equal size by quantiles of ``seq``;
    2. take each range's maximum ts, and the maximum over all earlier
       ranges with a window over the few range summaries (broadcast back);
    3. within each range, a window ordered by ``seq`` over strictly smaller
       seqs, combined with the earlier ranges' maximum.
    """
    rows = archive.select("seq", "ts")
    ranged = in_ranges(rows, "seq", rows_per_range)
    summary = ranged.groupBy("_range").agg(F.max("ts").alias("_range_max"))
    # One row per range, and at most one range per ``rows_per_range`` rows:
    # a window without partitioning, and a broadcast, of a bounded size.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = summary.select("_range", F.max("_range_max").over(earlier).alias("_before"))
    within = Window.partitionBy("_range").orderBy("seq").rangeBetween(Window.unboundedPreceding, -1)
    scored = ranged.withColumn("_inside", F.max("ts").over(within)).join(F.broadcast(before), "_range")
    prior = F.greatest(F.col("_inside"), F.col("_before"))
    lag = F.unix_micros(prior) - F.unix_micros(F.col("ts"))
    return scored.select("seq", "ts", lag.alias("lag_us")).where(F.col("lag_us") > F.lit(3_600_000_000))


def retry_duplicate_frames(archive: DataFrame) -> DataFrame:
    """Values seen under two or more distinct seqs (producer retries).

    Frames can be large, so whole values are compared only where needed.  A
    first pass groups ``(xxhash64(value), length, seq)``, a few bytes per
    row, to find the hash groups with at least two seqs; only the rows of
    those candidate groups are then grouped by their exact bytes, so hash
    collisions cannot merge different values.  The join key is derived on both
    sides, so that AQE can split the copies of a common value.  Rows stored
    twice (same seq) count once.
    """
    present = archive.where(F.col("value").isNotNull())
    fingerprint = [F.xxhash64("value").alias("_h"), F.octet_length("value").alias("_n")]
    per_seq = present.select(*fingerprint, "seq").distinct()
    candidates = per_seq.groupBy("_h", "_n").agg(F.count(F.lit(1)).alias("_c")).where(F.col("_c") >= 2)
    key = F.struct("_h", "_n").alias("_key")
    rows = present.select("value", "seq", *fingerprint).select("value", "seq", key)
    rows = rows.join(candidates.select(key), "_key", "left_semi")
    grouped = rows.select("value", "seq").distinct().groupBy("value").agg(
        F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq"), F.count(F.lit(1)).alias("copies")
    )
    return grouped.where(F.col("copies") >= 2).select("first_seq", "last_seq", "copies")


def quarantine_summary(quarantined: DataFrame) -> DataFrame:
    """Undecodable frames per topic and reason."""
    return quarantined.groupBy("topic", "reason").agg(F.count(F.lit(1)).alias("frames"))


def _distinct_estimate(column: str) -> Column:
    """Estimated distinct values from a sketch that is exact for few values and within 2% for many."""
    return F.hll_sketch_estimate(F.hll_sketch_agg(column, F.lit(14))).cast("double")


def approx_distinct_senders(delivered: DataFrame) -> DataFrame:
    """Estimated distinct delivered senders per recipient.

    Each task builds a sketch per recipient and sketches are merged, so a
    recipient with millions of senders costs some 16 KB and one with a few
    senders a few bytes.
    """
    return delivered.groupBy("recipient_id").agg(_distinct_estimate("sender_id").alias("senders_estimate"))


def approx_distinct_blockers(blocks: DataFrame) -> DataFrame:
    """Estimated distinct blockers per blocked user."""
    return blocks.groupBy("target_user_id").agg(_distinct_estimate("source_user_id").alias("blockers_estimate"))


def sender_block_ratio(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per sender, how many of the users it wrote to have blocked it.

    ``recipients`` counts the distinct users the sender wrote to,
    ``blocking_recipients`` those of them with a block on the sender (at any
    time), and ``block_ratio`` the share.  Contacts are reduced to distinct
    ``(sender, recipient)`` pairs first, so a bulk sender spreads over many
    keys; the semi join with the block pairs is keyed by the same pair.
    """
    contacts = messages.select("sender_id", "recipient_id").distinct()
    blocked = pairs.select(F.col("target_user_id").alias("sender_id"), F.col("source_user_id").alias("recipient_id"))
    blocking = contacts.join(blocked, ["sender_id", "recipient_id"], "left_semi")
    per_sender = contacts.groupBy("sender_id").agg(F.count(F.lit(1)).alias("recipients"))
    per_blocking = blocking.groupBy("sender_id").agg(F.count(F.lit(1)).alias("blocking_recipients"))
    joined = per_sender.join(per_blocking, "sender_id", "left")
    count = F.coalesce(F.col("blocking_recipients"), F.lit(0)).cast("bigint")
    return joined.select(
        "sender_id",
        F.col("recipients").cast("bigint").alias("recipients"),
        count.alias("blocking_recipients"),
        (count / F.col("recipients")).cast("double").alias("block_ratio"),
    )
