"""Token ids as flat binary files that training jobs map into memory.

A folder holds numbered shards in ascending document order.  A shard is two files:

* ``shard-N.bin`` has the ids end to end, as little-endian unsigned integers of
  2 bytes if the vocabulary allows it, else 4;
* ``shard-N.idx`` has little-endian signed 64-bit integers: the number of
  documents n, n + 1 offsets into the ids, and n document ids.

The table ``manifest`` has a row per shard with its first token's place in the
whole corpus.  The folder must be a file system that all machines mount, since
memory mapping needs one.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from urllib.parse import urlparse

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.llm.tokenizing import shared_tokenizer
from chatsieve.llm.words import slices

NO_ID = np.iinfo(np.int64).min
#: Documents described in one batch when files are read back.
READ_ROWS = 4096


def mounted_path(folder: str) -> str:
    """``folder`` as a path for ``open``; a ValueError for stores that cannot be mapped into memory."""
    url = urlparse(folder)
    if url.scheme not in ("", "file"):
        raise ValueError(f"token files need a mounted file system, not {url.scheme}:")
    return url.path


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = 2) -> None:
    """Encode ``docs`` (``doc_id, text``; other columns are ignored) and write them to ``folder`` in ``doc_id`` order.

    Every document ends with ``end_id``; a null or empty text is that id
    alone.  Null ids come first, and rows of equal id are ordered by a hash of
    their text.  A task that runs again writes the same shard once more and
    puts it in place whole.
    """
    path = mounted_path(folder)
    os.makedirs(path, exist_ok=True)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        kind = np.dtype("<u2" if tokenizer.vocab_size <= 1 << 16 else "<u4")
        end, task = np.uint32(end_id).tobytes(), TaskContext.get()
        name = os.path.join(path, f"shard-{task.partitionId():06d}")
        own = f".{task.taskAttemptId()}.part"
        lengths, doc_ids = [0], []
        with open(f"{name}.bin{own}", "wb") as out:
            for batch in batches:
                for part in slices(batch):
                    encoded = [ids + end for ids in tokenizer.encode_all(part["text"].to_pylist())]
                    out.write(np.frombuffer(b"".join(encoded), "<u4").astype(kind).tobytes())
                    lengths += [len(ids) // 4 for ids in encoded]
                    doc_ids.append(part["doc_id"].fill_null(int(NO_ID)).to_numpy(zero_copy_only=False))
        offsets = np.cumsum(lengths, dtype="<i8")
        with open(f"{name}.idx{own}", "wb") as out:
            out.write(np.concatenate(([len(offsets) - 1], offsets, *doc_ids)).astype("<i8").tobytes())
        for suffix in (".bin", ".idx"):
            os.replace(f"{name}{suffix}{own}", f"{name}{suffix}")
        yield pa.RecordBatch.from_pydict(
            {"shard": [task.partitionId()], "token_bytes": [kind.itemsize], "n_tokens": [int(offsets[-1])]},
            pa.schema([("shard", pa.int32()), ("token_bytes", pa.int32()), ("n_tokens", pa.int64())]),
        )

    rows = docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("tie"))
    written = (
        rows.repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
        .select("doc_id", "text")
        .mapInArrow(write, "shard int, token_bytes int, n_tokens long")
    )
    written.write.parquet(f"{folder}/shards")
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # a row per shard
    shards = docs.sparkSession.read.parquet(f"{folder}/shards")
    shards.withColumn("first_token", F.coalesce(F.sum("n_tokens").over(earlier), F.lit(0))).write.parquet(f"{folder}/manifest")


def map_shard(folder: str, shard: int, token_bytes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One shard mapped into memory: its ids, offsets and document ids."""
    name = os.path.join(mounted_path(folder), f"shard-{shard:06d}")
    index = np.memmap(f"{name}.idx", "<i8", "r")
    n = int(index[0])
    ids = np.memmap(f"{name}.bin", f"<u{token_bytes}", "r") if index[n + 1] else np.zeros(0, f"<u{token_bytes}")
    return ids, index[1 : n + 2], index[n + 2 :]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Describe each document of the files: ``doc_id, start, n_tokens, ids_crc32``, the checksum over 32-bit ids."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids, offsets, doc_ids = map_shard(folder, row["shard"], row["token_bytes"])
                for i in range(0, len(doc_ids), READ_ROWS):
                    cut, own = offsets[i : i + READ_ROWS + 1], doc_ids[i : i + READ_ROWS]
                    sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(cut.tolist(), cut[1:].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(own, mask=own == NO_ID), pa.array(cut[:-1] + row["first_token"]), pa.array(np.diff(cut)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"],
                    )

    manifest = spark.read.parquet(f"{folder}/manifest").select("shard", "token_bytes", "first_token")
    return manifest.repartition(spark.sparkContext.defaultParallelism * 2).mapInArrow(
        read, "doc_id long, start long, n_tokens long, ids_crc32 long"
    )
