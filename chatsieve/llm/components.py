"""Groups of rows: connected components of links, and large groups dealt out in blocks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def connected_components(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """``node, component`` for every node in ``links`` (``a long, b long``); a component is named by its smallest node.

    Nodes are hung below their smallest neighbour, first the larger
    neighbours of each node, then the smaller ones, until nothing moves and each
    component is a star.  Rounds are written to ``folder``, so that no plan grows
    with their number.
    """
    links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(
        f"{folder}/round-0"
    )
    previous, i = None, 0
    while True:
        edges = spark.read.parquet(f"{folder}/round-{i}")
        state = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == previous:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _hang(both, both.filter("b > a"))
        larger = larger.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        smaller = _hang(larger, larger).unionByName(larger.groupBy("a").agg(F.min("b").alias("b")))
        smaller.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().write.parquet(
            f"{folder}/round-{i + 1}"
        )
        previous, i = state, i + 1
    roots = edges.select(F.col("b").alias("node")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component"))
    )


def _hang(neighbours: DataFrame, moved: DataFrame) -> DataFrame:
    """Link the ``b`` of each row of ``moved`` to the smallest of ``a`` and its ``neighbours``."""
    least = neighbours.groupBy("a").agg(F.min("b").alias("least"))
    # A struct as key gives the small side an exchange of its own, so that Spark can split a node with very many links.
    least = least.select(F.struct("a").alias("at"), F.least("a", "least").alias("least"))
    return moved.select(F.struct("a").alias("from"), "b").join(least, F.col("from") == F.col("at")).select(
        F.col("b").alias("a"), F.col("least").alias("b")
    )


def dealt_in_blocks(rows: DataFrame, group: str, block: int) -> DataFrame:
    """Rows of groups with two members or more, sorted by ``group, one, two``: every two blocks of a group meet there once."""
    sizes = rows.groupBy(group).agg(F.count("*").alias("size")).filter("size > 1")
    sizes = sizes.select(F.struct(group).alias("at"), F.ceil(F.col("size") / block).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    return (
        rows.withColumn("key", F.struct(group))
        .join(sizes, F.col("key") == F.col("at"))
        .select(*rows.columns, own.alias("own"), others.alias("other"))
        .select(*rows.columns, F.least("own", "other").alias("one"), F.greatest("own", "other").alias("two"))
    )
