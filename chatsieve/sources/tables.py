"""Writing job outputs safely: versioned tables and idempotent batch appends.

Two layouts, both plain parquet folders on any Hadoop file system:

* A **versioned table** (``<path>/version=NNNNNNNNNN/attempt=<id>/``) is replaced by
  writing a new complete version; readers take the highest version whose
  write committed (a ``_COMMITTED`` marker, written last).  A reader therefore never
  sees a half-written replacement, and nothing is deleted.
* A **batch-appended table** (``<path>/batch=NNNNNNNNNN/attempt=<id>/``) gets
  one folder per logical batch.  A batch whose write already committed is
  skipped, so retrying a batch (after a task, job or driver failure) adds no
  duplicates; an attempt that died half-way is never read.  A batch is changed
  only by :func:`remove_from_batches`, whose attempts (``attempt=r...``) take the
  place of earlier ones.

Only metadata (listing, existence checks) runs on the driver.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MARKER = "_COMMITTED"
_REWRITE = re.compile(r"/attempt=r(\d+)-[^/]+$")


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _jvm_path(spark, path)
    return bool(fs.exists(p))


def file_size(spark: SparkSession, path: str) -> int:
    p, fs = _jvm_path(spark, path)
    return int(fs.getFileStatus(p).getLen())


def glob(spark: SparkSession, pattern: str) -> list[str]:
    p, fs = _jvm_path(spark, pattern)
    found = fs.globStatus(p)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a marker or a high-water mark)."""
    p, fs = _jvm_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    p, fs = _jvm_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


# --- committed folders -----------------------------------------------------

def _committed(spark: SparkSession, path: str, kind: str) -> dict[int, str]:
    """Committed attempt folder per ``kind=N``: the last rewrite, or else the first attempt."""
    pattern = re.compile(kind + r"=(\d+)/attempt=([^/]+)$")
    out: dict[int, str] = {}
    for marker in glob(spark, f"{path.rstrip('/')}/{kind}=*/attempt=*/{_MARKER}"):
        folder = marker[: -len(_MARKER) - 1]
        m = pattern.search(folder)
        if m and m.group(2).startswith("r"):  # sorts behind the hexadecimal names of first attempts
            out[int(m.group(1))] = folder
        elif m:
            out.setdefault(int(m.group(1)), folder)
    return out


def _write_attempt(df: DataFrame, path: str, kind: str, n: int) -> None:
    target = f"{path.rstrip('/')}/{kind}={n:010d}/attempt={uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(target)
    write_text(df.sparkSession, f"{target}/{_MARKER}", "")


# --- versioned tables -------------------------------------------------------


def current_version(spark: SparkSession, path: str) -> int | None:
    found = _committed(spark, path, "version")
    return max(found) if found else None


def write_version(df: DataFrame, path: str, version: int | None = None) -> int:
    """Write ``df`` as a new version of the table at ``path``.

    The new version becomes current only once Spark commits the whole write.
    Writing an explicit ``version`` that already committed does nothing.
    """
    spark = df.sparkSession
    found = _committed(spark, path, "version")
    if version is None:
        version = max(found) + 1 if found else 1
    if version not in found:
        _write_attempt(df, path, "version", version)
    return version


def read_current(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The current version of a versioned table (empty if none yet)."""
    found = _committed(spark, path, "version")
    if not found:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(found[max(found)])


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """The current version of an existing versioned table, with its stored schema."""
    found = _committed(spark, path, "version")
    return spark.read.parquet(found[max(found)])


def current_folder(spark: SparkSession, path: str) -> str | None:
    """The folder of the current version, or None where no version exists."""
    found = _committed(spark, path, "version")
    return found[max(found)] if found else None


def read_version(spark: SparkSession, path: str, schema: StructType, version: int) -> DataFrame:
    found = _committed(spark, path, "version")
    return spark.read.schema(schema).parquet(found[version])


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    return sorted(_committed(spark, path, "version"))


# --- batch-appended tables ---------------------------------------------------


def committed_batches(spark: SparkSession, path: str) -> dict[int, str]:
    return _committed(spark, path, "batch")


def is_committed(spark: SparkSession, path: str, batch_id: int) -> bool:
    """Whether a batch is complete; only its own folder is listed."""
    return bool(glob(spark, f"{path.rstrip('/')}/batch={batch_id:010d}/attempt=*/{_MARKER}"))


def append_batch(df: DataFrame, path: str, batch_id: int) -> bool:
    """Append ``df`` as batch ``batch_id`` unless that batch already committed.

    Returns True when this call wrote the batch.
    """
    if is_committed(df.sparkSession, path, batch_id):
        return False
    _write_attempt(df, path, "batch", batch_id)
    return True


def read_batches(
    spark: SparkSession, path: str, schema: StructType, upto: int | None = None, after: int | None = None
) -> DataFrame:
    """Committed batches with ``after < batch <= upto`` (bounds optional)."""
    found = committed_batches(spark, path)
    folders = [found[b] for b in sorted(found) if (upto is None or b <= upto) and (after is None or b > after)]
    if not folders:
        return _empty(spark, schema)
    return spark.read.schema(schema).parquet(*folders)


def remove_from_batches(spark: SparkSession, path: str, mark: Callable[[DataFrame], DataFrame]) -> int:
    """Remove rows from a batch-appended table; returns how many batches changed.

    ``mark`` adds a column ``_gone``, true for the rows to remove.  Only batches
    with such rows are written anew, all in one job, and readers take the new
    form of a batch once its marker is there.  Nothing is deleted.
    """
    found = committed_batches(spark, path)
    if not found:
        return 0
    batch = F.regexp_extract(F.input_file_name(), r"batch=(\d+)/attempt=", 1)

    def rows(batches: list[int]) -> DataFrame:
        return mark(spark.read.parquet(*(found[b] for b in batches)).withColumn("batch", batch))

    changed = sorted(int(r["batch"]) for r in rows(list(found)).where("_gone").select("batch").distinct().collect())
    if not changed:
        return 0
    revision = 1 + max(int(m.group(1)) if (m := _REWRITE.search(f)) else 0 for f in found.values())
    attempt = f"r{revision:010d}-{uuid.uuid4().hex}"
    left = rows(changed).where("not _gone").drop("_gone").withColumn("attempt", F.lit(attempt))
    left.write.mode("append").partitionBy("batch", "attempt").parquet(path)
    empty = _empty(spark, left.drop("batch", "attempt").schema)
    for b in changed:
        folder = f"{path.rstrip('/')}/batch={b:010d}/attempt={attempt}"
        if not exists(spark, folder):  # no row is left
            empty.write.parquet(folder)
        write_text(spark, f"{folder}/{_MARKER}", "")
    return len(changed)
