"""Cut out text that also occurs elsewhere in the corpus, by sorting suffixes.

A full suffix array of a large corpus would be many times its size.  Only
suffixes at anchors are sorted here.  The anchor of a string of ``length`` bytes
is the place of its smallest ``GRAM``-byte hash, which depends on nothing else, so
two equal strings have equal anchors in equal places.  Anchors whose grams
occur once in the corpus are dropped; at the others, the text to the right and,
backwards, to the left is sorted within the group of equal grams.

The sort is deep-shallow: multikey quicksort, eight bytes at a time, orders a
group by its first bytes, and blind tries order what is still tied.  Neighbours'
common prefixes then tell which strings around an anchor occur twice.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.components import dealt_in_blocks
from chatsieve.llm.words import BYTE_CODES, HASH_BASE, mix, slices, text_bytes
from chatsieve.session import run_dir

GRAM = 50
#: Eight-byte keys that multikey quicksort compares before the tries take over.
SHALLOW = 3
#: Anchors of one gram that one task compares at once.
BLOCK = 40_000
#: Anchors, of whole groups, that a task sorts together.
CHUNK = 8_000


def _sliding(combine: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """``combine`` over each ``width`` neighbours, from the left one's place."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = combine(values[:-step], values[step:])
        done += step
    return values


def anchors(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, place and gram hash of every anchor of a ``length``-byte string within a text."""
    data, offsets = text_bytes(texts)
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    grams, size = BYTE_CODES[data], 1
    for bit in bin(GRAM)[3:]:  # the hash of a gram from those of its halves
        grams, size = grams[:-size] * np.uint64(pow(HASH_BASE, size, 1 << 64)) + grams[size:], 2 * size
        if bit == "1":
            grams, size = grams[:-1] * np.uint64(HASH_BASE) + BYTE_CODES[data[size:]], size + 1
    grams = mix(grams) | np.uint64(1)
    width = length - GRAM + 1
    least = _sliding(np.minimum, grams, width)
    end_of = np.repeat(offsets[1:], np.diff(offsets))[: len(least)]
    least[np.arange(len(least)) + length > end_of] = 0  # strings that would cross into the next text
    padded = np.concatenate((np.zeros(width - 1, np.uint64), least, np.zeros(width - 1, np.uint64)))
    at = np.flatnonzero(_sliding(np.maximum, padded, width) == grams)
    text = np.searchsorted(offsets, at, side="right") - 1
    return text, at - offsets[text], grams[at].view(np.int64)


def thinned(
    text: np.ndarray, place: np.ndarray, gram: np.ndarray, length: int
) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Which anchors to keep, and text number, start and end of text that repeats itself.

    Text that repeats every few bytes has an anchor in each turn.  All strings
    in a long stretch of it occur one turn later or earlier too, so the stretch is
    repeated text as it stands.  Other texts can only meet it in strings that
    also lie near its ends, where the anchors stay.
    """
    step = np.diff(place)
    turn = (np.diff(text) == 0) & (np.diff(gram) == 0) & (step <= GRAM)
    new = np.ones(len(place), bool)
    new[1:] = ~turn
    new[2:] |= turn[:-1] & (step[1:] != step[:-1])
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], len(place)) - 1
    run = np.cumsum(new) - 1
    first, last = place[starts], place[ends] if len(starts) else place[:0]
    inner = (place - first[run] > length + GRAM) & (last[run] - place > length + GRAM)
    long = np.unique(run[inner])
    return ~inner, (text[starts[long]], first[long], last[long] + GRAM)


def blind_trie(strings: list[bytes]) -> tuple[list[int], list[int]]:
    """Order of equally long ``strings``, and for each the length of its common prefix with the one before.

    An inner node holds only the place where its strings first differ.  A new
    string goes down by these places, without comparing, to some leaf; one
    comparison with that leaf shows where the new branch belongs.
    """
    width = len(strings[0])
    numbers = [int.from_bytes(s) for s in strings]
    root: list = [-1, None, [0]]  # place, branches by byte, strings of a leaf
    for i in range(1, len(strings)):
        s, node = strings[i], root
        while node[1]:
            node = node[1].get(s[node[0]]) or next(iter(node[1].values()))
        common = width - (int.bit_length(numbers[i] ^ numbers[node[2][0]]) + 7) // 8
        if common == width:
            node[2].append(i)
            continue
        other = strings[node[2][0]]
        node = root
        while node[1] and node[0] < common:
            node = node[1][s[node[0]]]
        if node[1] and node[0] == common:
            node[1][s[common]] = [-1, None, [i]]
        else:
            node[:] = [common, {other[common]: node[:], s[common]: [-1, None, [i]]}, None]
    order, shared, stack = [], [], [(root, 0)]
    while stack:
        (place, branches, leaf), before = stack.pop()
        if branches:
            ordered = [branches[b] for b in sorted(branches)]
            stack += [(node, place) for node in ordered[:0:-1]]
            stack.append((ordered[0], before))
        else:
            order += leaf
            shared += [before] + [width] * (len(leaf) - 1)
    return order, shared


def deep_shallow_sort(group: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order byte ``rows`` within their ``group``, and for each sorted row its common prefix with the one before, -1 between groups."""
    count, width = rows.shape
    order = np.argsort(group, kind="stable")
    run = np.concatenate(([0], np.cumsum(np.diff(group[order]) != 0)))
    new_group = np.concatenate(([True], np.diff(run) != 0))
    padded = np.zeros((count, SHALLOW * 8), np.uint8)
    padded[:, : min(width, SHALLOW * 8)] = rows[:, : SHALLOW * 8]
    keys = padded.view(">u8").astype(np.uint64)
    for depth in range(SHALLOW):
        tied = np.zeros(count, bool)
        tied[1:] = run[1:] == run[:-1]
        tied[:-1] |= tied[1:]
        at = np.flatnonzero(tied)
        key = keys[order[at], depth]
        by_key = np.lexsort((key, run[at]))
        order[at] = order[at][by_key]
        changed = np.ones(count, bool)
        changed[1:] = run[1:] != run[:-1]
        changed[at[1:]] |= np.diff(key[by_key]) != 0
        run = np.cumsum(changed) - 1
    shared = np.full(count, -1, np.int64)
    starts = np.flatnonzero(np.concatenate(([True], np.diff(run) != 0)))
    branch = starts[~new_group[starts]]
    shared[branch] = (padded[order[branch]] != padded[order[branch - 1]]).argmax(axis=1)
    for start, end in zip(starts.tolist(), [*starts[1:].tolist(), count]):
        if end - start > 1:
            own = order[start:end]
            within, common = blind_trie([r.tobytes() for r in rows[own]])
            order[start:end] = own[within]
            shared[start + 1 : end] = common[1:]
    return order, shared


def repeated_around(group: np.ndarray, left: np.ndarray, right: np.ndarray, sizes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """How far repeated ``length``-byte strings over each anchor reach to its left and right; (0, 0) where none is repeated.

    ``left`` and ``right`` are the texts from the anchors on, the left ones
    backwards, filled up with zeros; ``sizes`` has their real lengths.
    """
    count = len(group)
    classes = []
    for rows, skip in ((left, 0), (right, GRAM)):
        order, shared = deep_shallow_sort(group, np.ascontiguousarray(rows[:, skip:]))
        classes.append((order, np.where(shared < 0, -1, shared + skip)))
    reach_left, reach_right = np.zeros(count, np.int64), np.zeros(count, np.int64)
    in_left, in_right = np.empty(count, np.int64), np.empty(count, np.int64)
    for back in range(length - GRAM + 1):
        # The strings that start `back` bytes before the anchors: equal if both their sides are.
        ahead = length - back
        fits = np.flatnonzero((sizes[:, 0] >= back) & (sizes[:, 1] >= ahead))
        if len(fits) < 2:
            continue
        in_left[classes[0][0]] = np.cumsum(classes[0][1] < back)
        in_right[classes[1][0]] = np.cumsum(classes[1][1] < ahead)
        both = in_left[fits] * (count + 1) + in_right[fits]
        order = np.argsort(both)
        same = both[order][1:] == both[order][:-1]
        twice = np.zeros(len(fits), bool)
        twice[order[1:]] = same
        twice[order[:-1]] |= same
        found = fits[twice]
        reach_left[found] = back
        reach_right[found] = np.maximum(reach_right[found], ahead)
    return reach_left, reach_right


def _spans(length: int):
    """For ``mapInArrow`` over contexts sorted by gram: ``node, start, end`` of the repeated text over each anchor."""

    def solve(table: pa.Table) -> pa.RecordBatch:
        keys = [table[c].to_numpy() for c in ("gram", "one", "two")]
        group = np.concatenate(([0], np.cumsum(np.any([np.diff(k) != 0 for k in keys], axis=0))))
        sides, sizes = [], []
        for name, width in (("left", length - GRAM), ("right", length)):
            parts = table[name].to_pylist()
            sizes.append([len(p) for p in parts])
            sides.append(np.frombuffer(b"".join(p.ljust(width, b"\0") for p in parts), np.uint8).reshape(len(parts), width))
        back, ahead = repeated_around(group, *sides, np.array(sizes).T, length)
        hit = np.flatnonzero(ahead)
        place, node = table["place"].to_numpy()[hit], table["node"].to_numpy()[hit]
        return pa.RecordBatch.from_arrays([pa.array(node), pa.array(place - back[hit]), pa.array(place + ahead[hit])], ["node", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for start in range(0, batch.num_rows, CHUNK):
                part = batch.slice(start, CHUNK)
                if count >= CHUNK:  # solve whole groups, and keep the last one, which may go on
                    table = pa.Table.from_batches(held)
                    last = tuple(table[k][-1].as_py() for k in ("gram", "one", "two"))
                    same = np.all([table[k].to_numpy() == v for k, v in zip(("gram", "one", "two"), last)], axis=0)
                    cut = int(np.argmax(same))
                    if cut:
                        yield solve(table.slice(0, cut))
                        held, count = table.slice(cut).to_batches(), count - cut
                held.append(part)
                count += part.num_rows
        if held:
            yield solve(pa.Table.from_batches(held))

    return run


def without_repeated_text(spark: SparkSession, docs: DataFrame, length: int = 400) -> DataFrame:
    """``docs`` with ``text`` replaced by ``remaining_text``, and ``n_chars``, if there is one, counted anew.

    All other columns come back as they are, whatever their names.
    """
    others = F.struct(*(F.col(f"`{c}`") for c in docs.columns if c != "text")).alias("others")
    cut = find_repeated_text(spark, docs.select("doc_id", "text", others), length).withColumn("text", remaining_text())
    new = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*(new.get(c, F.col(f"others.`{c}`")).alias(c) for c in docs.columns))


def remaining_text() -> Column:
    """The text that is left of a row of ``find_repeated_text``; bytes of a character that was cut through go with the rest of it."""
    kept = F.regexp_replace(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    return F.when(F.col("n_removed") > 0, kept).otherwise(F.col("text"))


def find_repeated_text(spark: SparkSession, docs: DataFrame, length: int = 400, block: int = BLOCK) -> DataFrame:
    """Remove from ``docs`` every byte in a string of ``length`` bytes that starts at another place too.

    Returns ``docs``' columns with ``n_bytes, n_removed, n_spans`` and
    ``kept``, the UTF-8 bytes that remain, one row per input row.  Other places
    are in the same text, overlapping or not, or in any other row's text; all
    are judged on the input, so every copy goes, the first one too.  A null text
    counts as empty, and shorter texts than ``length`` stay whole.
    """
    folder = run_dir(spark, "repeated-text")
    node = F.xxhash64("doc_id", "text")
    rows = docs.select(node.alias("node"), "text")

    # Whole texts that occur twice are repeated from end to end; one of them stands for all.
    docs.select(node.alias("node"), F.unhex(F.md5("text")).alias("print"), F.octet_length("text").alias("size")).filter(
        F.col("size") >= length
    ).groupBy("print").agg(F.min("node").alias("node"), F.count("*").alias("copies")).write.parquet(f"{folder}/texts")
    texts = spark.read.parquet(f"{folder}/texts")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                text, place, gram = anchors(part["text"], length)
                keep, (own, start, end) = thinned(text, place, gram, length)
                for columns in ((text[keep], place[keep], gram[keep], None), (own, start, None, end)):
                    at, *values = (pa.nulls(len(columns[0]), pa.int64()) if c is None else pa.array(c) for c in columns)
                    yield pa.RecordBatch.from_arrays([part["node"].take(at), *values], ["node", "place", "gram", "end"])

    found = rows.mapInArrow(find_anchors, "node long, place long, gram long, end long").join(texts.select("node"), "node", "left_semi")
    found.write.parquet(f"{folder}/anchors")
    found = spark.read.parquet(f"{folder}/anchors")
    shared = dealt_in_blocks(found.filter("gram is not null").select("node", "place", "gram"), "gram", block)
    by_text = shared.groupBy("node").agg(F.collect_list(F.struct("gram", "one", "two", "place")).alias("anchors"))

    def contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                out = []
                for node, text, places in zip(*(part[c].to_pylist() for c in ("node", "text", "anchors"))):
                    data = text.encode()
                    for a in places:
                        at = a["place"]
                        back = data[max(0, at - length + GRAM) : at][::-1]
                        out.append((a["gram"], a["one"], a["two"], node, at, back, data[at : at + length]))
                kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), kinds)], ["gram", "one", "two", "node", "place", "left", "right"]
                )

    around = rows.join(by_text, "node").mapInArrow(
        contexts, "gram long, one int, two int, node long, place long, left binary, right binary"
    )
    sorted_around = around.repartition("gram", "one", "two").sortWithinPartitions("gram", "one", "two")
    sorted_around.mapInArrow(_spans(length), "node long, start long, end long").write.parquet(f"{folder}/spans")
    turning = found.filter("end is not null").select("node", F.col("place").alias("start"), "end")
    spans = spark.read.parquet(f"{folder}/spans").unionByName(turning).groupBy("node").agg(F.collect_set(F.struct("start", "end")).alias("spans"))

    prints = texts.filter("copies > 1").select(F.struct("print").alias("copied"))
    copied = docs.select(node.alias("node"), F.struct(F.unhex(F.md5("text")).alias("print")).alias("own")).join(
        prints, F.col("own") == F.col("copied"), "left_semi"
    )
    whole = copied.select("node").distinct().withColumn("whole", F.lit(True))
    repeated = spans.join(whole, "node", "full")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                removed, count, kept = [], [], []
                for text, spans, whole in zip(*(part[c].to_pylist() for c in ("text", "spans", "whole"))):
                    data, pieces, at, n = (text or "").encode(), [], 0, 0
                    merged = [(0, len(data))] if whole else sorted((s["start"], s["end"]) for s in spans or ())
                    for start, end in merged:
                        n += start > at or not n
                        pieces.append(data[at:start] if start > at else b"")
                        at = max(at, end)
                    kept.append(b"".join(pieces) + data[at:])
                    removed.append(len(data) - len(kept[-1]))
                    count.append(n)
                sizes = [r + len(k) for r, k in zip(removed, kept)]
                names = [c for c in part.schema.names if c not in ("spans", "whole")]
                yield pa.RecordBatch.from_arrays(
                    [*(part[c] for c in names), pa.array(sizes), pa.array(removed), pa.array(count), pa.array(kept, pa.binary())],
                    [*names, "n_bytes", "n_removed", "n_spans", "kept"],
                )

    more = {"n_bytes", "n_removed", "n_spans", "kept", "spans", "whole", "node"}
    carried = docs.select([c for c in docs.columns if c not in more])
    schema = carried.schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add("kept", "binary")
    return carried.withColumn("node", node).join(repeated, "node", "left").drop("node").mapInArrow(cut, schema)
