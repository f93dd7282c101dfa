"""Group near-duplicate documents by HyperMinHash sketches and exact comparison.

1. A document becomes the set of its word shingles.  Equal sets are one node.
2. A sketch deals the shingles' hashes to 128 registers and keeps the smallest
   of each in 16 bits: its count of leading zeros and the ten bits after them.
3. Registers are banded.  Nodes that agree in a band are compared by the share
   of equal registers, corrected for those that are equal by chance, and joined
   to rough clusters with a wide margin.  Small sets meet under their smallest
   hashes instead, which misses none: of two sets that differ in d shingles, the
   d + 1 smallest hashes of each have one in common.
4. Within a cluster the full sets decide which documents are linked.

In a bucket or cluster the search spreads from node to node and only looks at
nodes not yet reached, so a group of n copies costs far fewer than n^2 / 2
comparisons and passes on at most n - 1 links.  Larger groups are cut in blocks,
and every two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.components import connected_components, dealt_in_blocks
from chatsieve.llm.words import HASH_BASE, hashed_words, mix, shingles, slices
from chatsieve.session import run_dir

REGISTERS = 128
MANTISSA = 10
#: Chance that registers of different sets are equal: the same leading zeros (1/3) and mantissa.
CHANCE = 1 / 3 / (1 << MANTISSA)
#: Members of a bucket or cluster that one task compares at once.
BLOCK = 6000
#: Registers in a band.  For sets that may differ in ``FEW`` shingles or more, 32 such bands miss almost none.
BAND = 4
FEW = 8
#: Sketches lie this many standard deviations below the wanted similarity at most.
MARGIN = 4.5


def differences(n: np.ndarray, percent: int) -> np.ndarray:
    """In how many shingles a set of ``n`` can differ from another that is similar enough, at most."""
    return n * (100 - percent) // percent


def sketch(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Registers of each set of ascending hashes, a row per set; 0 is an empty register."""
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    place = owner * REGISTERS + (hashes >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.concatenate(([True], place[1:] != place[:-1]))) if len(place) else place
    rest = ((hashes[first] << np.uint64(7)) >> np.uint64(11)).astype(np.int64)
    size = np.frexp(rest.astype(np.float64))[1].astype(np.int64)
    mantissa = ((rest << (53 - size)) >> (52 - MANTISSA)) & ((1 << MANTISSA) - 1)
    registers = np.zeros((len(bounds) - 1) * REGISTERS, np.uint16)
    registers[place[first]] = ((54 - size) << MANTISSA) | mantissa
    return registers.reshape(-1, REGISTERS)


def estimated_similarity(one: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Jaccard similarity of one sketch to each of ``others``, corrected for chance."""
    used = np.count_nonzero((others != 0) | (one != 0), axis=1)
    equal = np.count_nonzero((others == one) & (one != 0), axis=1)
    return (equal / np.maximum(used, 1) - CHANCE) / (1 - CHANCE)


def spread(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Links that join ``count`` items as all true links would; ``linked(i, rest)`` tells which of ``rest`` i is linked to."""
    rest = np.arange(count)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hit = linked(i, rest)
            if hit.any():
                new = rest[hit].tolist()
                yield from ((i, j) for j in new)
                reached += new
                rest = rest[~hit]


def in_groups(keys: list[str], link: Callable[[pa.Table], Iterator[tuple[int, int]]]):
    """A function for ``mapInArrow`` that runs ``link`` on each run of rows with equal ``keys`` and returns ``a, b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        links: list[tuple[int, int]] = []

        def finish() -> None:
            group = pa.Table.from_batches(held)
            if group.num_rows > 1:
                links.extend(link(group))
            held.clear()

        for batch in batches:
            columns = [batch[k].to_numpy(zero_copy_only=False) for k in keys]
            change = np.zeros(max(batch.num_rows - 1, 0), bool)
            for c in columns:
                change |= c[1:] != c[:-1]
            cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
            for start, end in zip(cuts, cuts[1:]):
                if end == start:
                    continue
                if held and any(held[-1][k][-1].as_py() != batch[k][start].as_py() for k in keys):
                    finish()
                held.append(batch.slice(start, end - start))
            if len(links) > 10_000:
                yield _link_rows(links)
                links.clear()
        if held:
            finish()
        yield _link_rows(links)

    return run


def _link_rows(links: list[tuple[int, int]]) -> pa.RecordBatch:
    a, b = zip(*links) if links else ((), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def sketched(docs: DataFrame, words: int) -> DataFrame:
    """``doc_id, n_shingles, low, high, sketch, least``: size, 128-bit fingerprint, sketch and smallest hashes of each set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                hashes, bounds = shingles(hashed_words(part["text"], lower=True), words)
                sums = [np.concatenate((np.zeros(1, np.uint64), np.cumsum(h, dtype=np.uint64))) for h in (hashes, mix(hashes))]
                prints = [(s[bounds[1:]] - s[bounds[:-1]]).view(np.int64) for s in sums]
                registers = pa.array([row.tobytes() for row in sketch(hashes, bounds)], pa.binary())
                least = pa.array([hashes[a : min(a + FEW, b)].tobytes() for a, b in zip(bounds, bounds[1:])], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array(np.diff(bounds)), *map(pa.array, prints), registers, least],
                    ["doc_id", "n_shingles", "low", "high", "sketch", "least"],
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, low long, high long, sketch binary, least binary"
    )


def banded(nodes: DataFrame, percent: int) -> DataFrame:
    """``bucket, node``: the smallest hashes of nodes that can resemble a small set, and a hash of each band of large ones."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, n = batch["node"].to_numpy(), batch["n_shingles"].to_numpy()
            most = differences(n, percent)
            smallest = -(-n * percent // 100)  # the size of the smallest set it can resemble
            small = np.flatnonzero((most > 0) & (differences(smallest, percent) < FEW))
            least = [np.frombuffer(batch["least"][i].as_py(), np.uint64)[: most[i] + 1] for i in small.tolist()]
            large = np.flatnonzero(most >= FEW)
            registers = np.frombuffer(b"".join(batch["sketch"].take(pa.array(large)).to_pylist()), np.uint16)
            cut = registers.reshape(len(large), REGISTERS // BAND, BAND).astype(np.uint64)
            key = np.zeros(cut.shape[:2], np.uint64) + np.arange(REGISTERS // BAND, dtype=np.uint64)
            for i in range(BAND):
                key = mix(key * np.uint64(HASH_BASE) + cut[:, :, i])
            full = cut.any(axis=2)
            buckets = np.concatenate([key[full], *least])
            filed = np.concatenate([np.repeat(node[large], full.sum(axis=1)), np.repeat(node[small], np.fromiter(map(len, least), np.int64))])
            yield pa.RecordBatch.from_arrays([pa.array(buckets.view(np.int64)), pa.array(filed)], ["bucket", "node"])

    return nodes.mapInArrow(run, "bucket long, node long")


def likely_links(percent: int):
    """Links between the nodes of a bucket whose sketches do not rule them out.

    A shingle that only one of two sets has changes one register at most, so
    for small sets the count of unequal registers decides without a margin.
    """
    similarity = percent / 100

    def link(group: pa.Table) -> Iterator[tuple[int, int]]:
        registers = np.frombuffer(b"".join(group["sketch"].to_pylist()), np.uint16).reshape(-1, REGISTERS)
        nodes, n = group["node"].to_pylist(), group["n_shingles"].to_numpy()
        most = differences(n, percent)
        deviation = np.sqrt(similarity * (1 - similarity) / np.minimum(n, REGISTERS))

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            least = similarity - MARGIN * np.maximum(deviation[i], deviation[rest])
            likely = estimated_similarity(registers[i], registers[rest]) >= least
            few = np.minimum(most[i], most[rest])
            if few.min() < FEW:
                unequal = np.count_nonzero(registers[rest] != registers[i], axis=1)
                likely = np.where(few < FEW, unequal <= few, likely)
            return likely

        return ((nodes[i], nodes[j]) for i, j in spread(len(nodes), linked))

    return link


def true_links(words: int, percent: int):
    """Links between the documents of a cluster whose full shingle sets are similar enough."""

    def link(group: pa.Table) -> Iterator[tuple[int, int]]:
        nodes = group["node"].to_pylist()
        parts = [shingles(hashed_words(b["text"], lower=True), words) for x in group.to_batches() for b in slices(x)]
        hashes = np.concatenate([h for h, _ in parts])
        n = np.concatenate([np.diff(bounds) for _, bounds in parts])
        start = np.cumsum(n) - n
        distinct, ids = np.unique(hashes, return_inverse=True)
        marked = np.zeros(len(distinct), bool)
        held = {"rest": np.zeros(0, np.int64)}

        def linked(i: int, rest: np.ndarray) -> np.ndarray:
            if len(held["rest"]) != len(rest):  # the shingles of all sets not yet reached, end to end
                first = np.cumsum(n[rest]) - n[rest]
                held.update(rest=rest, first=first, ids=ids[np.arange(n[rest].sum()) + np.repeat(start[rest] - first, n[rest])])
            own = ids[start[i] : start[i] + n[i]]
            marked[own] = True
            both = np.add.reduceat(marked[held["ids"]], held["first"], dtype=np.int64)
            marked[own] = False
            return 100 * both >= percent * (n[i] + n[rest] - both)

        return ((nodes[i], nodes[j]) for i, j in spread(len(nodes), linked))

    return link


def near_duplicates(
    spark: SparkSession, docs: DataFrame, words: int = 5, percent: int = 80, block: int = BLOCK
) -> DataFrame:
    """Group ``docs`` (``doc_id, text``) linked by a Jaccard similarity of at least ``percent`` over ``words``-word shingles.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row;
    ``component_id`` is the smallest id that links lead to, and its document is
    kept.  A text shorter than a shingle is one shingle.  Texts without words
    are linked with nothing.  Rows that share a ``doc_id`` are one document, and
    rows without one are not linked, and kept.
    """
    folder, link_ddl = run_dir(spark, "near-duplicates"), "a long, b long"
    sketched(docs, words).write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    wordy = sketches.filter("n_shingles > 0 and doc_id is not null")
    wordy.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("node")).write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")
    sizes = sets.groupBy("node").agg(F.max("n_shingles").alias("n"))
    nodes = wordy.join(sizes, (F.col("doc_id") == F.col("node")) & (F.col("n_shingles") == F.col("n"))).select(
        "node", "n_shingles", "sketch", "least"
    )
    nodes.write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")

    buckets = dealt_in_blocks(banded(nodes, percent), "bucket", block)
    meeting = buckets.join(nodes.drop("least"), "node").repartition("bucket", "one", "two").sortWithinPartitions("bucket", "one", "two")
    likely = meeting.mapInArrow(in_groups(["bucket", "one", "two"], likely_links(percent)), link_ddl)
    clusters = connected_components(spark, likely, f"{folder}/clusters")

    members = dealt_in_blocks(clusters.select("component", "node"), "component", block)
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text").join(members, "node")
    together = texts.repartition("component", "one", "two").sortWithinPartitions("component", "one", "two")
    links = together.mapInArrow(in_groups(["component", "one", "two"], true_links(words, percent)), link_ddl)
    components = connected_components(spark, links, f"{folder}/components")

    by_set = sets.join(components, "node", "left").select(
        F.struct("low", "high", "n_shingles").alias("set"), F.coalesce("component", "node").alias("component_id")
    )
    rows = sketches.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.struct("low", "high", "n_shingles")).alias("own"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return rows.join(by_set, F.col("own") == F.col("set"), "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )
