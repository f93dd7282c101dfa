"""Scheduled incremental moderation of growing archives.

Each run moderates only the archive rows whose seq is above the previous
run's high-water mark, against every rule seen so far, and appends the
result.  State lives under one folder:

* ``ranges``: per run, the seq range of each topic that it handles, written
  before anything else;
* ``marks``: per run, the high-water seq of each topic (the commit point);
* ``rules``: a :class:`~chatsieve.plans.rule_store.RuleStore`;
* ``moderated`` and ``quarantine``: batch-appended output tables.

A run's id is one more than the last committed run.  Every write of a run is
keyed by that id, so a run that died half-way is simply repeated: the same
rows are selected again by the stored ranges, also if the archives have grown
since; finished writes are skipped, and unfinished ones are redone.  Repeating a run that succeeded
finds no new rows and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatsieve import schemas
from chatsieve.operators import decode
from chatsieve.plans import moderation
from chatsieve.plans.rule_store import RuleStore
from chatsieve.sources import tables

MARKS = T.StructType(
    [
        T.StructField("run", T.LongType()),
        T.StructField("topic", T.StringType()),
        T.StructField("hwm", T.LongType()),
    ]
)

RANGES = T.StructType([*MARKS.fields[:2], T.StructField("after", T.LongType()), T.StructField("upto", T.LongType())])

_TOPICS = (schemas.MESSAGES_TOPIC, schemas.BLOCKS_TOPIC, schemas.WORDS_TOPIC)


class IncrementalModeration:
    """Moderation state kept under ``state_dir`` across scheduled runs."""

    def __init__(self, spark: SparkSession, state_dir: str):
        self.spark = spark
        base = state_dir.rstrip("/")
        self.marks_path = f"{base}/marks"
        self.ranges_path = f"{base}/ranges"
        self.output_path = f"{base}/moderated"
        self.quarantine_path = f"{base}/quarantine"
        self.rules = RuleStore(spark, f"{base}/rules")

    def marks(self) -> tuple[int, dict[str, int | None]]:
        """Last committed run id and the high-water seq of each topic."""
        committed = tables.committed_batches(self.spark, self.marks_path)
        if not committed:
            return -1, {t: None for t in _TOPICS}
        last = max(committed)
        rows = self.spark.read.schema(MARKS).parquet(committed[last]).collect()
        found = {r["topic"]: r["hwm"] for r in rows}
        return last, {t: found.get(t) for t in _TOPICS}

    def _range(self, run_id: int, hwm: dict[str, int | None], raw: dict[str, DataFrame]) -> dict[str, tuple[int | None, int | None]]:
        """The seq range of each topic for this run: as stored by an attempt that died, else up to the newest rows."""
        if not tables.is_committed(self.spark, self.ranges_path, run_id):
            # One aggregation over the three archives finds every topic's newest seq.
            stacked = None
            for t in _TOPICS:
                part = raw[t].select(F.lit(t).alias("topic"), "seq")
                part = part if hwm[t] is None else part.where(F.col("seq") > F.lit(hwm[t]))
                stacked = part if stacked is None else stacked.unionByName(part)
            tops = {r["topic"]: r["top"] for r in stacked.groupBy("topic").agg(F.max("seq").alias("top")).collect()}
            if not tops:
                return {}
            rows = [(run_id, t, hwm[t], tops.get(t, hwm[t])) for t in _TOPICS]
            tables.append_batch(self.spark.createDataFrame(rows, RANGES), self.ranges_path, run_id)
        stored = tables.read_batches(self.spark, self.ranges_path, RANGES, upto=run_id, after=run_id - 1)
        return {r["topic"]: (r["after"], r["upto"]) for r in stored.collect()}

    def run(self, messages: DataFrame, blocks: DataFrame, words: DataFrame) -> int | None:
        """Moderate the rows added since the last run; return the run id.

        The three frames are the raw archives as they stand now.  Returns
        None, writing nothing, when no archive has new rows.
        """
        last, hwm = self.marks()
        run_id = last + 1
        raw = {schemas.MESSAGES_TOPIC: messages, schemas.BLOCKS_TOPIC: blocks, schemas.WORDS_TOPIC: words}
        ranges = self._range(run_id, hwm, raw)
        if not ranges:
            return None
        new = {}
        for t, (after, upto) in ranges.items():
            rows = raw[t].where(F.col("seq") <= F.lit(upto))  # no rows while a topic has none
            new[t] = rows if after is None else rows.where(F.col("seq") > F.lit(after))

        quarantined = (
            decode.quarantine_message_frames(new[schemas.MESSAGES_TOPIC]).select(F.lit(schemas.MESSAGES_TOPIC).alias("topic"), "*")
            .unionByName(decode.quarantine_block_frames(new[schemas.BLOCKS_TOPIC]).select(F.lit(schemas.BLOCKS_TOPIC).alias("topic"), "*"))
            .unionByName(decode.quarantine_word_frames(new[schemas.WORDS_TOPIC]).select(F.lit(schemas.WORDS_TOPIC).alias("topic"), "*"))
        )
        tables.append_batch(quarantined, self.quarantine_path, run_id)

        self.rules.merge_blocks(decode.decode_block_frames(new[schemas.BLOCKS_TOPIC]), run_id)
        self.rules.merge_words(decode.decode_word_frames(new[schemas.WORDS_TOPIC]), run_id)

        fresh_messages = decode.decode_message_frames(new[schemas.MESSAGES_TOPIC])
        moderated = moderation.moderate_with_rules(
            fresh_messages, self.rules.pairs(upto=run_id), self.rules.words(upto=run_id), asof=True
        )
        tables.append_batch(moderated, self.output_path, run_id)

        marks = [(run_id, t, ranges[t][1]) for t in _TOPICS]
        tables.append_batch(self.spark.createDataFrame(marks, MARKS), self.marks_path, run_id)
        return run_id

    def output(self) -> DataFrame:
        return tables.read_batches(self.spark, self.output_path, schemas.MESSAGE)

    def quarantined(self) -> DataFrame:
        schema = T.StructType([T.StructField("topic", T.StringType()), *schemas.QUARANTINE.fields])
        return tables.read_batches(self.spark, self.quarantine_path, schema)
