"""Orders over whole tables without a task that sees all rows.

Rows are cut into ranges of about equal size by quantiles of the first order
column.  A row's range depends on nothing but its value, so recomputed tasks
agree.  Work within a range is a window, and what comes before a range is known
from one summary row per range.
"""

from __future__ import annotations

import sys

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_RANGE = 4_000_000


def in_ranges(rows: DataFrame, column: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``rows`` with ``_range``, a number that rises with the numeric ``column``; its values must not be null."""
    parts = max(1, -(-rows.count() // rows_per_range))
    value = F.col(column).cast("double")
    inner = []
    if parts > 1:
        inner = sorted(set(rows.select(value.alias("v")).approxQuantile("v", [i / parts for i in range(1, parts)], 0.1 / parts)))
    # A single range is cut too, at the largest number: a constant would turn joins by range into cross joins.
    cut = Bucketizer(splits=[float("-inf"), *(inner or [sys.float_info.max]), float("inf")], inputCol="_value", outputCol="_range")
    return cut.transform(rows.withColumn("_value", value)).drop("_value")


def numbered(rows: DataFrame, order: list[str], out: str, rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """``rows`` with their place ``out``, from 1, in the order of the columns ``order``, the first of which is numeric."""
    ranged = in_ranges(rows, order[0], rows_per_range)
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)  # a row per range
    counts = ranged.groupBy("_range").agg(F.count("*").alias("_n"))
    before = counts.select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    within = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.withColumn("_within", within).join(F.broadcast(before), "_range").select(
        *rows.columns, (F.col("_before") + F.col("_within")).alias(out)
    )
