"""Block and word rules: first-seen tables, lists, histories and lookups.

A rule takes effect at its first arrival; repeating it changes nothing.  So
every rule view is derived from two compact tables keyed by the rule
itself: ``first_block_events`` (one row per ordered pair) and
``first_word_events`` (one row per exact word).  Both are plain ``groupBy``
aggregations with a map-side partial ``min``, so repeated and hot rules are
reduced before the shuffle.

Lists are ordered by first arrival.  A user's list after an event at ``seq``
holds exactly the pairs first seen at or before ``seq``, so it is always a
prefix of the user's final list; histories are therefore a slice of the
final list, computed row by row in parallel instead of through a running
window over a whole user.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve.operators.ordering import in_ranges
from chatsieve.schemas import FIRST_WORD

#: Events that share one copy of a list or the dictionary in a history.
EVENTS_PER_RANGE = 10_000


def first_block_events(blocks: DataFrame) -> DataFrame:
    """One row per ordered ``(source_user_id, target_user_id)`` pair."""
    return blocks.groupBy("source_user_id", "target_user_id").agg(F.min("seq").alias("first_seq"))


def first_word_events(words: DataFrame) -> DataFrame:
    """One row per distinct word (exact code points) with its first seq."""
    return words.groupBy("word").agg(F.min("seq").alias("first_seq"))


def _ordered_list(key: str, order: str, item: str, alias: str, pairs: DataFrame) -> DataFrame:
    entries = F.array_sort(F.collect_list(F.struct(F.col(order).alias("o"), F.col(item).alias("v"))))
    return pairs.groupBy(key).agg(F.transform(entries, lambda e: e["v"]).alias(alias))


def block_lists(pairs: DataFrame) -> DataFrame:
    """Each source user's targets in first-block order (ties by target)."""
    return _ordered_list("source_user_id", "first_seq", "target_user_id", "blocked", pairs)


def blocked_by_lists(pairs: DataFrame) -> DataFrame:
    """Reverse index: each target's blockers in first-block order."""
    return _ordered_list("target_user_id", "first_seq", "source_user_id", "blockers", pairs)


def dictionary_entries(first_words: DataFrame) -> DataFrame:
    """The dictionary as one row holding ``entries``, sorted by first arrival.

    Each entry is ``struct(first_seq, word)``, or ``struct(first_batch,
    first_seq, word)`` when the rows record the micro-batch that first
    carried the word; struct order sorts by those fields in turn, words in
    code-point order last.  An empty input still gives one row with an empty
    array.
    """
    fields = ["first_batch", "first_seq", "word"] if "first_batch" in first_words.columns else ["first_seq", "word"]
    entries = F.array_sort(F.collect_list(F.struct(*fields)))
    entry_type = T.StructType([T.StructField(f, first_words.schema[f].dataType) for f in fields])
    empty = F.array().cast(T.ArrayType(entry_type))
    return first_words.agg(F.coalesce(entries, empty).alias("entries"))


def word_list(first_words: DataFrame) -> DataFrame:
    """The final dictionary as one row ``words``."""
    return dictionary_entries(first_words).select(
        F.transform("entries", lambda e: e["word"]).alias("words")
    )


def block_lists_as_of(blocks: DataFrame, cutoff: int) -> DataFrame:
    """Block lists from the block events with ``seq <= cutoff`` only."""
    return block_lists(first_block_events(blocks.where(F.col("seq") <= F.lit(cutoff))))


def word_list_as_of(words: DataFrame, cutoff: int) -> DataFrame:
    """The dictionary from the word events with ``seq <= cutoff`` only."""
    return word_list(first_word_events(words.where(F.col("seq") <= F.lit(cutoff))))


def block_list_history(
    blocks: DataFrame, pairs: DataFrame | None = None, events_per_range: int = EVENTS_PER_RANGE
) -> DataFrame:
    """For every block event, its source user's list right after it.

    ``pairs`` defaults to the first-seen table of ``blocks``; of a larger one,
    which holds all pairs of ``blocks`` too, only the lists of users in
    ``blocks`` are put together.  Events are dealt over ranges of ``seq``, and a
    user's final list goes once to every range with events of that user, so that
    many events of one user are many tasks.  The list at ``seq`` is the prefix of
    entries first seen at or before ``seq``.

    Both joins keep their left rows, which makes Spark go through those and look
    up the list of each.  The other way round it would hold a long list times all
    events of its user in memory.
    """
    if pairs is None:
        pairs = first_block_events(blocks)
    else:
        pairs = pairs.join(blocks.select("source_user_id").distinct(), "source_user_id", "left_semi")
    entries = F.array_sort(F.collect_list(F.struct("first_seq", "target_user_id")))
    lists = pairs.groupBy(F.struct("source_user_id").alias("_user")).agg(entries.alias("_entries")).select(
        "_user", F.col("_entries.first_seq").alias("_seqs"), F.col("_entries.target_user_id").alias("_targets")
    )
    events = in_ranges(blocks.select("seq", "source_user_id"), "seq", events_per_range)
    events = events.withColumn("_key", F.struct("_range", "source_user_id"))
    places = events.select("_key", F.struct("source_user_id").alias("_user")).distinct()
    per_range = places.join(lists, "_user", "left").select("_key", "_seqs", "_targets")
    seen = F.size(F.filter("_seqs", lambda first: first <= F.col("seq")))
    return events.join(per_range.hint("merge"), "_key", "left").select(
        "seq", "source_user_id", F.slice("_targets", 1, seen).alias("blocked")
    )


def word_list_history(
    words: DataFrame, first_words: DataFrame | None = None, events_per_range: int = EVENTS_PER_RANGE
) -> DataFrame:
    """For every word event, the whole dictionary right after it.

    ``first_words`` defaults to the first-seen table of ``words``.  Events are
    dealt over ranges of ``seq``, and each range meets only the words first seen
    up to its end.  The lists are shuffled to their ranges, never broadcast.
    """
    if first_words is None:
        first_words = first_word_events(words)
    events = in_ranges(words.select("seq"), "seq", events_per_range)
    ends = events.groupBy("_range").agg(F.max("seq").alias("_end"))  # a row per range
    known = first_words.join(F.broadcast(ends), F.col("first_seq") <= F.col("_end"))
    lists = known.groupBy(F.col("_range").alias("_list")).agg(
        F.array_sort(F.collect_list(F.struct("first_seq", "word"))).alias("entries")
    )
    seen = F.size(F.filter("entries", lambda e: e["first_seq"] <= F.col("seq")))
    return events.join(lists.hint("merge"), F.col("_range") == F.col("_list")).select(
        "seq", F.transform(F.slice("entries", 1, seen), lambda e: e["word"]).alias("words")
    )


def merge_block_pairs(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored first-seen pairs plus the pairs of ``batch`` not yet stored.

    Stored rows and their ``first_seq`` are kept as they are, so merging the
    same batch again is a no-op.
    """
    fresh = first_block_events(batch).join(
        stored.select("source_user_id", "target_user_id"), ["source_user_id", "target_user_id"], "left_anti"
    )
    return stored.select("source_user_id", "target_user_id", "first_seq").unionByName(fresh)


def merge_words(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Stored dictionary rows plus the words of ``batch`` not yet stored."""
    fresh = first_word_events(batch).join(stored.select("word"), "word", "left_anti")
    return stored.select([f.name for f in FIRST_WORD.fields]).unionByName(fresh)


def mutual_blocks(pairs: DataFrame) -> DataFrame:
    """Unordered pairs ``user_a < user_b`` that blocked each other.

    A self-join on the pair key: both sides are shuffled by the pair, not by
    a single user, so a user with a huge list does not make a hot task.
    """
    forward = pairs.where(F.col("source_user_id") < F.col("target_user_id")).select(
        F.col("source_user_id").alias("user_a"), F.col("target_user_id").alias("user_b"), F.col("first_seq").alias("_ab")
    )
    backward = pairs.where(F.col("source_user_id") > F.col("target_user_id")).select(
        F.col("target_user_id").alias("user_a"), F.col("source_user_id").alias("user_b"), F.col("first_seq").alias("_ba")
    )
    return forward.join(backward, ["user_a", "user_b"]).select(
        "user_a", "user_b", F.greatest("_ab", "_ba").alias("since")
    )


def top_blocked_users(pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` targets blocked by the most distinct users.

    Pairs are distinct, so counting pairs per target counts distinct
    blockers.  The top-k is a distributed ``TakeOrderedAndProject``.
    """
    counts = pairs.groupBy("target_user_id").agg(F.count(F.lit(1)).alias("blockers"))
    top = counts.orderBy(F.col("blockers").desc(), F.col("target_user_id").asc()).limit(n)
    return _ranked(top, ["blockers", "target_user_id"], ["rank", "target_user_id", "blockers"])


def top_blocking_users(pairs: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` source users with the longest block lists."""
    counts = pairs.groupBy("source_user_id").agg(F.count(F.lit(1)).alias("list_length"))
    top = counts.orderBy(F.col("list_length").desc(), F.col("source_user_id").asc()).limit(n)
    return _ranked(top, ["list_length", "source_user_id"], ["rank", "source_user_id", "list_length"])


def _ranked(top: DataFrame, order: list[str], columns: list[str]) -> DataFrame:
    # ``top`` holds at most n rows, so this window runs over a tiny input.
    w = Window.orderBy(F.col(order[0]).desc(), F.col(order[1]).asc())
    return top.withColumn("rank", F.row_number().over(w).cast("int")).select(columns)
