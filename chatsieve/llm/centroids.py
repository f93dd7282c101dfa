"""K-means on integer vectors with an exact search for the nearest centroid in the Walsh-Hadamard domain.

The Walsh-Hadamard transform of an integer vector is an integer vector, and
squared distances between transforms are ``width`` times those between the
vectors.  The first coefficients, in order of sequency, hold the coarse shape.
The search adds up squared differences of coefficients from coarse to fine.  A
sum can only grow, so a centroid is out as soon as its sum passes the full
distance of another one; whoever is left after the last coefficient has its
exact distance.

Vectors are transformed once and written.  Each round reads them, assigns them
in Arrow batches and adds up the transforms per centroid, in tasks first and
then by Spark.  Only one sum per centroid and coefficient reaches the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.session import run_dir

#: Coefficients that are added up between two eliminations; the first steps are coarse and cheap.
STEPS = (4, 8, 16, 32)
#: Vectors that are compared at once.
ROWS = 4096


def sequency_order(width: int) -> np.ndarray:
    """Rows of the natural Walsh-Hadamard matrix by their number of sign changes."""
    rows = walsh_hadamard(np.eye(width, dtype=np.int64))
    return np.argsort((np.diff(np.sign(rows), axis=0) != 0).sum(axis=0), kind="stable")


def walsh_hadamard(x: np.ndarray) -> np.ndarray:
    """The exact transform of the rows of ``x``, whose width is a power of two; applied twice it gives ``width * x``."""
    x = x.copy()
    half = 1
    while half < x.shape[1]:
        pairs = x.reshape(len(x), -1, 2, half)
        x = np.stack((pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]), axis=2).reshape(x.shape)
        half *= 2
    return x


def nearest(vectors: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of the centroid nearest to each vector, of equally near ones the first.

    Both come as transforms in order of sequency.
    """
    count, width = vectors.shape
    ends = [e for e in STEPS if e < width] + [width]
    sums = np.zeros((count, len(centroids)), np.int64)
    for i in range(ends[0]):
        sums += (vectors[:, i, None] - centroids[None, :, i]) ** 2
    guess = np.argmin(sums, axis=1)
    bound = ((vectors - centroids[guess]) ** 2).sum(axis=1)
    row, centroid = np.nonzero(sums <= bound[:, None])
    sums = sums[row, centroid]
    for start, end in zip(ends, ends[1:]):
        sums = sums + ((vectors[row, start:end] - centroids[centroid, start:end]) ** 2).sum(axis=1)
        left = sums <= bound[row]
        row, centroid, sums = row[left], centroid[left], sums[left]
    order = np.lexsort((centroid, sums, row))
    first = order[np.searchsorted(row[order], np.arange(count))]
    return centroid[first], sums[first] // width


def integer_vectors(vectors: DataFrame, width: int, scale: int) -> DataFrame:
    """``vec_id, embedding`` of the rows with ``width`` finite components, each turned into ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = vectors.filter((F.size("embedding") == width) & finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    return usable.select(F.col("vec_id").cast("long"), whole.alias("embedding"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), width)


def cluster_vectors(
    spark: SparkSession, vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256, seed: int = 2
) -> DataFrame:
    """Cluster ``vectors`` (``vec_id, embedding``; other columns are ignored) by k-means in whole numbers.

    Returns ``vec_id, cluster, distance, cluster_inertia, inertia,
    centroid_sha256``, one row per usable vector: one with exactly ``width``
    (a power of two) components, none null or not finite.  The others are left
    out.  Repeated rows count like any others.  The first centroids are the
    vectors whose ids, with ``seed``, have the smallest SHA-256 digests; of fewer
    vectors than ``clusters`` each is one.  A centroid without vectors stays where it
    is.  Components must stay below 2^24 after scaling, so that all sums fit 64 bits.
    """
    folder = run_dir(spark, "centroids")
    order = sequency_order(width)
    usable = integer_vectors(vectors, width, scale)
    digest = F.sha2(F.concat_ws(":", F.lit(seed), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))).cast("binary"), 256)
    first = usable.select(digest.alias("digest"), "vec_id", "embedding").orderBy("digest", "embedding").limit(clusters).collect()
    if not first:
        return usable.selectExpr(
            "vec_id", "0 AS cluster", "0L AS distance", "0L AS cluster_inertia", "0L AS inertia", "'' AS centroid_sha256"
        )

    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coefficients = walsh_hadamard(_matrix(batch["embedding"], width))[:, order]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(coefficients.ravel()), width).cast(pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch["vec_id"], lists], ["vec_id", "coefficients"])

    usable.mapInArrow(transform, "vec_id long, coefficients array<long>").write.parquet(f"{folder}/vectors")
    transformed = spark.read.parquet(f"{folder}/vectors")
    centroids = np.array([r["embedding"] for r in first], np.int64)

    def assigned(batch: pa.RecordBatch, to: np.ndarray) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
        for at in range(0, batch.num_rows, ROWS):
            part = batch.slice(at, ROWS)
            own = _matrix(part["coefficients"], width)
            yield part, own, *nearest(own, to)

    for _ in range(rounds):
        to = walsh_hadamard(centroids)[:, order]

        def add_up(batches: Iterator[pa.RecordBatch], to: np.ndarray = to) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(to), width + 1), np.int64)
            for batch in batches:
                for _, own, cluster, _ in assigned(batch, to):
                    by_cluster = np.argsort(cluster, kind="stable")
                    found, starts = np.unique(cluster[by_cluster], return_index=True)
                    sums[found, :width] += np.add.reduceat(own[by_cluster], starts)
                    sums[found, width] += np.diff(np.append(starts, len(cluster)))
            used = np.flatnonzero(sums[:, width])
            places = np.tile(np.arange(width + 1), len(used))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(used, width + 1)), pa.array(places), pa.array(sums[used].ravel())], ["cluster", "place", "total"]
            )

        totals = transformed.select("coefficients").mapInArrow(add_up, "cluster long, place long, total long")
        sums = np.zeros((len(centroids), width + 1), np.int64)
        for r in totals.groupBy("cluster", "place").agg(F.sum("total").alias("total")).collect():  # a row per centroid and coefficient
            sums[r["cluster"], r["place"]] = r["total"]
        used = sums[:, width] > 0
        back = np.empty_like(sums[:, :width])
        back[:, order] = sums[:, :width]
        centroids[used] = walsh_hadamard(back)[used] // width // sums[used, width:]

    to = walsh_hadamard(centroids)[:, order]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, _, cluster, distance in assigned(batch, to):
                yield pa.RecordBatch.from_arrays(
                    [part["vec_id"], pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
                )

    transformed.mapInArrow(assign, "vec_id long, cluster int, distance long").write.parquet(f"{folder}/assigned")
    found = spark.read.parquet(f"{folder}/assigned")
    inertia = {r["cluster"]: r["distance"] for r in found.groupBy("cluster").agg(F.sum("distance").alias("distance")).collect()}
    prints = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    about = [(c, total, sum(inertia.values()), prints[c]) for c, total in inertia.items()]
    table = spark.createDataFrame(about, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", *table.columns[1:])  # a row per cluster
