"""Export of records to their topics; records that cannot be framed are set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve import schemas
from chatsieve.operators import encode
from chatsieve.sources import tables, topic_folder

_KINDS = {
    schemas.MESSAGES_TOPIC: (encode.message_reason, encode.encode_message_frames, schemas.MESSAGE),
    schemas.BLOCKS_TOPIC: (encode.block_reason, encode.encode_block_frames, schemas.BLOCK),
    schemas.WORDS_TOPIC: (encode.word_reason, encode.encode_word_frames, schemas.WORD),
}


def export_records(records: dict[str, DataFrame], out_dir: str, batch_id: int) -> None:
    """Append ``records`` (decoded rows by topic) to the topic folders below ``out_dir``.

    Rows that cannot be framed go to ``rejects/<topic>`` with their fields and
    the reason.  Repeating an export under its ``batch_id`` adds nothing.
    Frames are written in ascending ``seq`` order, file after file.
    """
    for topic, rows in records.items():
        reason, encoder, schema = _KINDS[topic]
        marked = rows.select(*schema.fieldNames(), reason().alias("reason"))
        good = encoder(marked.where(F.col("reason").isNull()))
        topic_folder.append_frames(
            good.repartitionByRange("seq").sortWithinPartitions("seq"), f"{out_dir}/{topic}", batch_id
        )
        tables.append_batch(marked.where(F.col("reason").isNotNull()), f"{out_dir}/rejects/{topic}", batch_id)


def read_export(spark: SparkSession, out_dir: str) -> DataFrame:
    """What became of every exported record: ``topic, seq, reason, key, value``."""
    out = None
    for topic, (_, _, schema) in _KINDS.items():
        sent = topic_folder.read_frames(spark, f"{out_dir}/{topic}").withColumn("reason", F.lit(None).cast("string"))
        rejected_schema = T.StructType([*schema.fields, T.StructField("reason", T.StringType())])
        rejected = tables.read_batches(spark, f"{out_dir}/rejects/{topic}", rejected_schema).select("seq", "reason")
        both = sent.unionByName(rejected, allowMissingColumns=True)
        part = both.select(F.lit(topic).alias("topic"), "seq", "reason", "key", "value")
        out = part if out is None else out.unionByName(part)
    return out
