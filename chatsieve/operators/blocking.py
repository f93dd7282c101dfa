"""Dropping messages whose recipient has blocked the sender.

Blocking is one-way: the pair ``(source, target)`` stops messages from
``target`` to ``source``.  Messages are matched against the first-seen pair
table, which has at most one row per key, so the equi-join on
``(recipient_id, sender_id) = (source_user_id, target_user_id)`` never
multiplies rows.  The join is keyed by the pair rather than by the user, so
a very busy recipient spreads over many tasks; AQE splits any remaining
skewed partition.  No side is forced to broadcast: the pair table grows with
the data, and AQE broadcasts it at run time only when it is measured small.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

def _pair_key(recipient, sender):
    return F.struct(recipient.alias("recipient_id"), sender.alias("sender_id"))


def _keyed_pairs(pairs: DataFrame) -> DataFrame:
    """The pair table keyed by ``struct(recipient, sender)`` for the join.

    Joining on one derived pair key (rather than on the two columns the
    pair table was aggregated by) gives the pair side its own exchange on
    the key, straight under the join.  AQE can split a skewed join partition
    only in that shape, so a pair holding a large share of all messages is
    spread over several tasks.  The pair table is far smaller than the
    messages, so the extra exchange is cheap, and AQE still broadcasts it
    instead when it is small.
    """
    batch = F.col("first_batch") if "first_batch" in pairs.columns else F.lit(None).cast("bigint")
    return pairs.select(
        _pair_key(F.col("source_user_id"), F.col("target_user_id")).alias("_pair"),
        F.col("first_seq").alias("_since"),
        batch.alias("_batch"),
    )


def _keyed_messages(messages: DataFrame) -> DataFrame:
    return messages.withColumn("_key", _pair_key(F.col("recipient_id"), F.col("sender_id")))


def _match(messages: DataFrame, keyed: DataFrame):
    return messages["_key"] == keyed["_pair"]


def drop_blocked(messages: DataFrame, pairs: DataFrame, asof: bool) -> DataFrame:
    """Messages not stopped by a block.

    With ``asof`` only blocks first seen before the message (smaller seq)
    apply; a block with equal seq does not.  Without it, every block applies.
    """
    keyed = _keyed_pairs(pairs)
    mine = _keyed_messages(messages)
    cond = _match(mine, keyed)
    if asof:
        cond = cond & (keyed["_since"] < mine["seq"])
    return mine.join(keyed, cond, "left_anti").drop("_key")


def with_block_status(
    messages: DataFrame,
    pairs: DataFrame,
    asof: bool | Callable[[Column, Column], Column],
) -> DataFrame:
    """Messages with ``blocked_since``: the first seq of the applying block.

    ``blocked_since`` is null when the message is delivered.  A left join on
    the pair key, so every message row is kept exactly once.  ``asof`` may
    also be a function of the pair's ``(first_seq, first_batch)`` columns
    deciding whether a stored block applies to the message.
    """
    keyed = _keyed_pairs(pairs)
    mine = _keyed_messages(messages)
    joined = mine.join(keyed, _match(mine, keyed), "left")
    applies = keyed["_since"].isNotNull()
    if callable(asof):
        applies = applies & asof(keyed["_since"], keyed["_batch"])
    elif asof:
        applies = applies & (keyed["_since"] < mine["seq"])
    return joined.select(*[mine[c] for c in messages.columns], F.when(applies, keyed["_since"]).alias("blocked_since"))


def dropped_messages(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """Messages the as-of replay drops, with the first seq of their block."""
    keyed = _keyed_pairs(pairs)
    mine = _keyed_messages(messages)
    cond = _match(mine, keyed) & (keyed["_since"] < mine["seq"])
    return mine.join(keyed, cond, "inner").select(
        mine["seq"], mine["sender_id"], mine["recipient_id"], keyed["_since"].alias("blocked_since")
    )


def dropped_per_block_pair(messages: DataFrame, pairs: DataFrame) -> DataFrame:
    """For every pair, how many messages it stopped in the as-of replay.

    Whether a message counts depends on its own seq against the pair's first
    seq, so the join runs on message rows; the count is then aggregated
    partially on each task before the shuffle.  Pairs that stopped nothing
    report 0.
    """
    stopped = dropped_messages(messages, pairs).groupBy(
        F.col("recipient_id").alias("source_user_id"), F.col("sender_id").alias("target_user_id")
    ).agg(F.count(F.lit(1)).alias("dropped"))
    return (
        pairs.join(stopped, ["source_user_id", "target_user_id"], "left")
        .select(
            "source_user_id",
            "target_user_id",
            "first_seq",
            F.coalesce(F.col("dropped"), F.lit(0)).cast("bigint").alias("dropped"),
        )
    )
