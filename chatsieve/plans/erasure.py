"""Removing users from the archives and from the tables made from them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions import frames
from chatsieve.schemas import BLOCKS_TOPIC, MESSAGES_TOPIC, WORDS_TOPIC
from chatsieve.sources import archives, tables

USER_COLUMNS = ("sender_id", "recipient_id", "source_user_id", "target_user_id")
_USER_FIELDS = {
    MESSAGES_TOPIC: (frames.message_fields, ("sender_id", "recipient_id")),
    BLOCKS_TOPIC: (frames.block_fields, ("source_user_id", "target_user_id")),
}


def _names(topic: str, users: list[int]) -> Column:
    """Whether a raw record names one of ``users``; text need not be valid, a null value names nobody."""
    decode, fields = _USER_FIELDS[topic]
    decoded = decode(F.col("value"))
    named = F.lit(False)
    for field in fields:
        named = named | decoded[field].isin(users)
    return F.coalesce(F.col("value").isNotNull() & named, F.lit(False))


def _marked(table: DataFrame, users: list[int], seqs: DataFrame) -> DataFrame:
    """``table`` with ``_gone``: whether a row names one of ``users``.

    Its user columns tell, or else its raw records, which are messages unless
    ``topic`` says otherwise, or else its ``seq``, looked up in ``seqs``.
    """
    named = [F.col(c).isin(users) for c in USER_COLUMNS if c in table.columns]
    if named:
        return table.withColumn("_gone", F.coalesce(reduce(Column.__or__, named), F.lit(False)))
    if "value" in table.columns:
        gone = _names(MESSAGES_TOPIC, users)
        if "topic" in table.columns:
            of_blocks = F.col("topic") == BLOCKS_TOPIC
            gone = F.when(of_blocks, _names(BLOCKS_TOPIC, users)).when(F.col("topic") == WORDS_TOPIC, F.lit(False)).otherwise(gone)
        return table.withColumn("_gone", gone)
    if dict(table.dtypes).get("seq") != "bigint":
        raise ValueError(f"no column tells which user a row names: {', '.join(table.columns)}")
    return table.join(seqs.withColumn("_gone", F.lit(True)), "seq", "left").fillna(False, ["_gone"])


def without_users(envelopes: DataFrame, topic: str, users: list[int]) -> DataFrame:
    """The raw records of ``topic`` that name none of ``users``, unchanged."""
    return envelopes.where(~_names(topic, users))


def erase_users(
    spark: SparkSession, archive_dir: str, users: list[int], out_dir: str, derived: tuple[str, ...] = ()
) -> None:
    """Replace the archives, and the ``derived`` tables, by versions without ``users``.

    Derived tables are versioned or appended to in batches: moderated messages,
    audit logs, quarantines, published frames, counts by recipient and block
    rules.  They come first and the archives last, so a run that died half-way
    finds the same records again.  Where nothing names a user, nothing is
    replaced.  Earlier versions stay until the storage's own retention removes
    them.  Stop a worker before its tables are cleared.
    """
    raw = {topic: archives.read_archive(spark, archive_dir, topic) for topic in _USER_FIELDS}
    named = {topic: df.where(_names(topic, users)).select("seq") for topic, df in raw.items()}
    seqs = named[MESSAGES_TOPIC].unionByName(named[BLOCKS_TOPIC]).distinct()
    mark = lambda table: _marked(table, users, seqs)
    for path in derived:
        versioned = tables.current_version(spark, path) is not None
        if not versioned and not tables.committed_batches(spark, path):
            raise FileNotFoundError(f"no table at {path}")
        tables.remove_from_batches(spark, path, mark)
        if versioned:
            table = tables.read_latest(spark, path)
            if not mark(table).where("_gone").isEmpty():
                tables.write_version(mark(table).where("not _gone").select(table.columns), path)
    for topic, df in raw.items():
        if archive_dir != out_dir or not named[topic].isEmpty():
            archives.replace_archive(without_users(df, topic, users), out_dir, topic)
