"""Find benchmark passages in documents, also where some characters were changed.

With a budget of k edits a passage is cut into k + 1 pieces.  k edits cannot
touch them all, so wherever the passage occurs at least one piece occurs
exactly.  An automaton finds all pieces in one walk over a text, and Myers'
bit-parallel distance decides on the text around each hit.  The same reasoning
saves most of these checks: of pieces taken in threes, some three have at most
two edits, so the short text around a hit's three is looked at first.

Short passages must occur unchanged and as whole words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.words import slices

#: One edit is allowed for so many characters of a passage.
CHARS_PER_EDIT = 12
#: Shorter passages, in normalised characters, resemble other text by chance, so they are allowed no edits.
LEAST_CHARS_TO_EDIT = 40
#: Passages are searched in blocks of this many characters, so that an automaton fits in any task.
BLOCK_CHARS = 2_000_000

#: Pieces that are checked together before the whole passage.
GROUP = 3

_WORD = re.compile(r"\w+")
#: Letters of scripts that put no blanks between words: Thai to Khmer, Tai, Balinese, Javanese, kana and Han.
_UNSPACED = re.compile(
    "[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u1950-\u19df\u1a20-\u1aaf\u1b00-\u1b7f\ua980-\ua9ff\uaa60-\uaadf"
    "\u3005-\u3007\u3040-\u312f\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]"
)
MATCH_DDL = "doc_id long, item_id long, distance int, start long, length long"


def normalised(text: str | None) -> str:
    """Lower-case letters and digits, with one blank between words."""
    return " ".join(_WORD.findall((text or "").lower()))


def is_word_edge(text: str, at: int) -> bool:
    """Whether a word of the normalised ``text`` can end or start at ``at``."""
    around = text[max(0, at - 1) : at + 1]
    return len(around) < 2 or " " in around or bool(_UNSPACED.search(around))


def pieces(passage: str, edits: int) -> list[tuple[int, str]]:
    """``passage`` in ``edits + 1`` parts of nearly equal length, with their offsets."""
    cuts = [len(passage) * i // (edits + 1) for i in range(edits + 2)]
    return [(a, passage[a:b]) for a, b in zip(cuts, cuts[1:])]


def best_match(masks: dict[str, int], length: int, text: str) -> tuple[int, int]:
    """The least edit distance of a pattern to any part of ``text``, and that part's end.

    ``masks`` has, for each character, the bits of the places it has in the
    pattern.  Each step handles a whole column of the distance table as the
    bits of two integers.
    """
    full, top = (1 << length) - 1, 1 << (length - 1)
    rise, fall, distance = full, 0, length
    best, end = length, 0
    for i, char in enumerate(text, 1):
        equal = masks.get(char, 0)
        diagonal = (((equal & rise) + rise) ^ rise) | equal | fall
        up = fall | (full & ~(diagonal | rise))
        down = rise & diagonal
        if up & top:
            distance += 1
        elif down & top:
            distance -= 1
            if distance < best:
                best, end = distance, i
        up <<= 1
        rise = ((down << 1) | (full & ~(diagonal | up))) & full
        fall = up & diagonal & full
    return best, end


def masks_of(pattern: str) -> dict[str, int]:
    masks: dict[str, int] = {}
    for i, char in enumerate(pattern):
        masks[char] = masks.get(char, 0) | 1 << i
    return masks


class PassageFinder:
    """Searches texts for a block of ``(item_id, passage)``, the passages normalised."""

    def __init__(self, items: list[tuple[int, str]]):
        self.items, where = [], {}
        for item_id, passage in items:
            if len(passage) < LEAST_CHARS_TO_EDIT:
                where.setdefault(passage, []).append((len(self.items), 0, None))
                self.items.append((item_id, len(passage), 0, None))
                continue
            edits = len(passage) // CHARS_PER_EDIT
            cut = pieces(passage, edits)
            for i in range(0, len(cut), GROUP):
                group = cut[i : i + GROUP]
                part = "".join(piece for _, piece in group)
                near = (group[0][0], len(part), len(group) - 1, masks_of(part))
                for offset, piece in group:
                    where.setdefault(piece, []).append((len(self.items), offset, near))
            self.items.append((item_id, len(passage), edits, masks_of(passage)))
        self.automaton = ahocorasick.Automaton()
        for piece, uses in where.items():
            self.automaton.add_word(piece, (len(piece), uses))
        self.automaton.make_automaton()

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Item id, distance, start and length of the closest match of each passage found in ``text``."""
        found: dict[int, tuple[int, int, int]] = {}
        seen: dict[int, int] = {}
        for last, (size, uses) in self.automaton.iter(text):
            for item, offset, near in uses:
                _, length, edits, masks = self.items[item]
                start = last + 1 - size - offset
                if near is None:  # a short passage, whole and unchanged
                    if item not in found and is_word_edge(text, start) and is_word_edge(text, last + 1):
                        found[item] = (0, start, length)
                    continue
                if item in seen and start <= seen[item]:
                    continue  # the window of an earlier hit covers this alignment
                at, size_near, edits_near, masks_near = near
                around = text[max(0, start + at - edits_near) : max(0, start + at + size_near + edits_near)]
                if best_match(masks_near, size_near, around)[0] > edits_near:
                    continue
                first = max(0, start - edits)
                distance, end = best_match(masks, length, text[first : max(0, start + length + edits)])
                if distance <= edits:
                    seen[item] = start + edits
                    if item not in found or distance < found[item][0]:
                        found[item] = (distance, max(0, first + end - length), length)
        return ((self.items[i][0], *match) for i, match in found.items())


def passage_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The passages that have words, streamed to the driver block by block."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        passage = normalised(row["text"])
        if passage:
            block.append((row["item_id"], passage))
            size += len(passage)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_passages(spark: SparkSession, docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    Returns ``doc_id, item_id, distance, start, length``, a row for each
    document and passage that meet, ``start`` in characters of the normalised
    text.  All documents are searched for each block of passages.  Passages under
    ``LEAST_CHARS_TO_EDIT`` characters are found where they occur unchanged as
    whole words, so one of a single word is in every document with that word.
    Null and empty texts have no match, and repeated rows match each on their own.
    """

    def search(block) -> DataFrame:
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = PassageFinder(block.value)
            for batch in batches:
                for part in slices(batch):
                    rows = [
                        (doc_id, *match)
                        for doc_id, text in zip(part["doc_id"].to_pylist(), part["text"].to_pylist())
                        for match in finder.find(normalised(text))
                    ]
                    if rows:
                        kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64())
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                            ["doc_id", "item_id", "distance", "start", "length"],
                        )

        return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, MATCH_DDL)

    found = spark.createDataFrame([], MATCH_DDL)
    for block in passage_blocks(benchmark):
        found = found.union(search(spark.sparkContext.broadcast(block)))
    return found
