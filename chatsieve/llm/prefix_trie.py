"""The trie of all conversation beginnings, as a burst trie over Spark partitions.

A node is a distinct sequence of first turns.  Most nodes lie in sparse parts of
the trie, so only its top is held as a trie: heads, the nodes that very many
conversations go through.  Below a head, conversations wait in one container per
next turn, as the ids of their remaining turns.  A container that grows too
large bursts: its node becomes a head, and its conversations go to containers by
the turn after.  How many conversations pass a node is known beforehand from one
count over all beginnings, so all bursts are done at once.

The containers are dealt over the partitions and sorted there.  One sweep over a
sorted container makes its nodes: the turns that a conversation shares with
the one before belong to open nodes, and all others are closed.  The heads are
few by construction.  The driver adds their subtrees up from the containers' totals.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.session import run_dir

#: Bytes of a turn's id.
ID = 16
#: Conversations in a container before it bursts, and how many heads there may be; beyond that, containers grow instead.
CONTAINER, HEADS = 2_000, 50_000
#: Members of a head that are written as one piece of text.
PIECE = 50_000
ROOT = b"\0" * ID
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
NAMES = [f.split()[0] for f in NODE.split(", ")]


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """``conv_id, turns``: each conversation's turns in order, as ``id``, a digest of role and text, and ``chars``.

    Turns are ordered by ``turn``, null first, and equal ones by role and text.  A
    null role or text is an empty one.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role).cast("string"), role, text).cast("binary")))
    rank = F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"), digest.alias("id"), F.length(text).alias("chars"))
    turns = F.transform(F.array_sort(F.collect_list(rank)), lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars")))
    return conversations.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(turns.alias("turns"))


def next_node(node: bytes, turn: bytes) -> bytes:
    """The id of the node that ``turn`` leads to from ``node``."""
    return hashlib.blake2b(node + turn, digest_size=ID).digest()


@dataclass
class Open:
    """A node whose subtree is still being swept."""

    conv_id: int
    depth: int
    chars: int
    n_convs: int = 0
    n_leaves: int = 0
    saved: int = 0
    ends: hashlib._Hash | None = None
    n_children: int = 0
    closed: list[Open] = field(default_factory=list)  # children whose rows wait for this node's conv_id

    def end_here(self, conv_id: int) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(b"%d" % conv_id)
        else:
            self.ends.update(b",%d" % conv_id)

    def close(self, parent: Open | None) -> None:
        """Complete the subtree's totals and add them to the parent's."""
        self.n_leaves = self.n_leaves or 1
        self.saved += (self.n_convs - 1) * self.chars
        if parent:
            parent.n_children += 1
            parent.n_leaves += self.n_leaves
            parent.saved += self.saved

    def row(self, parent: int | None) -> tuple:
        ends = (self.ends or hashlib.sha256()).hexdigest()
        return (self.conv_id, self.depth, parent, self.n_convs, self.n_children, self.n_leaves, self.saved, ends)


class Sweep:
    """Makes the nodes of containers from their conversations, sorted by remaining turns and then by id."""

    def __init__(self, heads: dict[int, int]):
        self.heads = heads  # smallest conversation of each head, by number
        self.at: tuple[int, bytes] | None = None
        self.turns = b""
        self.path: list[Open] = []
        self.nodes: list[tuple] = []
        self.tops: list[tuple[int, int, int]] = []

    def add(self, head: int, depth: int, turns: bytes, chars: list[int], conv_id: int) -> None:
        container, shared = (head, turns[:ID]), 0
        if container == self.at:
            shared = min(len(turns), len(self.turns)) // ID
            if turns[: shared * ID] != self.turns[: shared * ID]:
                shared = next(i for i in range(shared) if turns[i * ID : i * ID + ID] != self.turns[i * ID : i * ID + ID])
        self.close_below(shared)
        self.at, self.turns = container, turns
        for i in range(shared, len(chars)):
            self.path.append(Open(conv_id, depth + i + 1, chars[i]))
        for node in self.path:
            node.n_convs += 1
            node.conv_id = min(node.conv_id, conv_id)
        self.path[-1].end_here(conv_id)

    def close_below(self, depth: int) -> None:
        """Close all open nodes but the first ``depth``.

        A node's row needs its parent's smallest conversation, so the parent holds
        the node until it is closed itself.
        """
        while len(self.path) > depth:
            node = self.path.pop()
            node.close(self.path[-1] if self.path else None)
            self.nodes += [child.row(node.conv_id) for child in node.closed]
            node.closed = []
            if self.path:
                self.path[-1].closed.append(node)
            else:
                self.nodes.append(node.row(self.heads[self.at[0]]))
                self.tops.append((self.at[0], node.n_leaves, node.saved))

    def take(self) -> pa.RecordBatch:
        """The rows made since the last call: nodes, and for each closed container its head, leaves and saved tokens."""
        rows = [(*n, None) for n in self.nodes] + [(None, None, None, None, None, leaves, saved, None, h) for h, leaves, saved in self.tops]
        self.nodes, self.tops = [], []
        kinds = [*[pa.int64()] * 7, pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [()] * 9
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*NAMES, "head"])


def prefix_trie(spark: SparkSession, sequences: DataFrame, container: int = CONTAINER, most_heads: int = HEADS) -> DataFrame:
    """All nodes of the trie over ``sequences`` (``conv_id, turns`` as ``turn_sequences`` gives them).

    Returns a row per node: ``conv_id``, its smallest member; ``depth``;
    ``parent_conv_id``, null for the root; ``n_convs``, ``n_children``,
    ``n_leaves``; ``saved_tokens``, the characters that its subtree saves by holding
    each shared turn once; and ``ends_sha256`` over the ids of the conversations
    that end there.  A null or empty ``turns`` ends at the root; no sequences
    give no node.  A conversation must fit in a task's memory, a container needn't.
    """
    folder = run_dir(spark, "prefix-trie")
    flat = sequences.filter("conv_id IS NOT NULL").select(
        "conv_id",
        F.coalesce(F.transform("turns", lambda t: t["id"]), F.array().cast("array<binary>")).alias("ids"),
        F.coalesce(F.transform("turns", lambda t: t["chars"]), F.array().cast("array<int>")).alias("chars"),
    )
    flat.write.parquet(f"{folder}/sequences")
    flat = spark.read.parquet(f"{folder}/sequences")

    def beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[bytes, list] = {}
            for conv_id, ids, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "chars"))):
                node, parent = ROOT, None
                for depth in range(len(ids) + 1):
                    if depth:
                        parent, node = node, next_node(node, ids[depth - 1])
                    seen = found.setdefault(node, [parent, depth, chars[depth - 1] if depth else 0, conv_id, 0])
                    seen[3] = min(seen[3], conv_id)
                    seen[4] += 1
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.int64())
            columns = list(zip(*found.values())) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.keys(), pa.binary()), *(pa.array(c, k) for c, k in zip(columns, kinds))],
                ["node", "parent", "depth", "chars", "conv_id", "n"],
            )

    passed = flat.mapInArrow(beginnings, "node binary, parent binary, depth long, chars long, conv_id long, n long").groupBy("node").agg(
        *(F.first(c).alias(c) for c in ("parent", "depth", "chars")), F.min("conv_id").alias("conv_id"), F.sum("n").alias("n")
    )
    total = flat.agg(F.coalesce(F.sum(F.size("ids") + 1), F.lit(0)).alias("n")).first()["n"]
    # At most total / limit nodes are passed more often than limit, so the heads fit the driver at any size.
    limit = max(container, total // most_heads)
    tops = passed.filter((F.col("n") > limit) | (F.col("depth") == 0)).orderBy("depth", "conv_id").collect()
    if not tops:
        return spark.createDataFrame([], NODE)
    number = {bytes(r["node"]): i for i, r in enumerate(tops)}
    heads = [Open(r["conv_id"], r["depth"], r["chars"], r["n"]) for r in tops]
    smallest = {i: h.conv_id for i, h in enumerate(heads)}
    shared = spark.sparkContext.broadcast((number, smallest))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, _ = shared.value
        for batch in batches:
            rows = []
            for conv_id, ids, chars in zip(*(batch[c].to_pylist() for c in ("conv_id", "ids", "chars"))):
                node, depth = ROOT, 0
                while depth < len(ids) and (below := next_node(node, ids[depth])) in number:
                    node, depth = below, depth + 1
                rows.append((number[node], depth, b"".join(ids[depth:]), chars[depth:], conv_id))
            kinds = (pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int32()), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["head", "depth", "turns", "chars", "conv_id"])

    flat.mapInArrow(place, "head long, depth long, turns binary, chars array<int>, conv_id long").write.parquet(f"{folder}/placed")
    placed = spark.read.parquet(f"{folder}/placed")

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = Sweep(shared.value[1])
        for batch in batches:
            for row in zip(*(batch[c].to_pylist() for c in ("head", "depth", "turns", "chars", "conv_id"))):
                state.add(*row)
            yield state.take()
        state.close_below(0)
        yield state.take()

    by_container = placed.filter(F.length("turns") > 0).withColumn("next", F.substring("turns", 1, ID)).repartition("head", "next")
    by_container.sortWithinPartitions("head", "turns", "conv_id").drop("next").mapInArrow(sweep, f"{NODE}, head long").write.parquet(
        f"{folder}/swept"
    )
    swept = spark.read.parquet(f"{folder}/swept")

    below = swept.filter("head IS NOT NULL").groupBy("head").agg(
        F.count("*").alias("n"), F.sum("n_leaves").alias("leaves"), F.sum("saved_tokens").alias("saved")
    )
    for r in below.collect():  # a row per head
        heads[r["head"]].n_leaves, heads[r["head"]].saved, heads[r["head"]].n_children = r["leaves"], r["saved"], r["n"]
    parents = [number.get(bytes(r["parent"] or b"")) for r in tops]
    for i in reversed(range(len(heads))):  # deeper heads come later
        heads[i].close(None if parents[i] is None else heads[parents[i]])
    ends = digests_of_ends(placed.filter(F.length("turns") == 0).select("head", "conv_id"))
    rows = [(i, *h.row(None if parents[i] is None else smallest[parents[i]])[:-1]) for i, h in enumerate(heads)]
    top = spark.createDataFrame(rows, f"head long, {NODE.rpartition(', ')[0]}").join(ends, "head", "left")
    return swept.filter("head IS NULL").drop("head").unionByName(top.drop("head").fillna({"ends_sha256": hashlib.sha256().hexdigest()}))


def digests_of_ends(members: DataFrame) -> DataFrame:
    """``head, ends_sha256``: the digest of each head's ``conv_id``s, ascending and joined by commas.

    A digest runs over its ids in order.  They are sorted over all partitions and
    joined to pieces of text there, so that one task per head only reads pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, PIECE):
                by_head: dict[int, list[int]] = {}
                for head, conv_id in zip(*(c.to_pylist() for c in batch.slice(at, PIECE).columns)):
                    by_head.setdefault(head, []).append(conv_id)
                text = [",".join(map(str, ids)) for ids in by_head.values()]
                yield pa.RecordBatch.from_pydict({"head": list(by_head), "first": [ids[0] for ids in by_head.values()], "ids": text})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, state = None, None
        for batch in batches:
            heads, sums = [], []
            for head, ids in zip(batch["head"].to_pylist(), batch["ids"].to_pylist()):
                if head == last:
                    state.update(b"," + ids.encode())
                    continue
                if last is not None:
                    heads.append(last)
                    sums.append(state.hexdigest())
                last, state = head, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_arrays([pa.array(heads, pa.int64()), pa.array(sums, pa.string())], ["head", "ends_sha256"])
        if last is not None:
            yield pa.RecordBatch.from_pydict({"head": [last], "ends_sha256": [state.hexdigest()]})

    ordered = members.repartitionByRange("head", "conv_id").sortWithinPartitions("head", "conv_id")
    joined = ordered.mapInArrow(pieces, "head long, first long, ids string")
    return joined.repartition("head").sortWithinPartitions("head", "first").select("head", "ids").mapInArrow(digest, "head long, ends_sha256 string")
