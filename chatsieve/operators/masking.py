"""Masking forbidden words in message bodies.

The dictionary is applied as a left fold: starting from the body, each word
in dictionary order replaces its left-to-right, non-overlapping literal
occurrences in the previous word's output by one ``*`` per code point.  The
order matters: on ``abc``, ``[bc, ab]`` gives ``a**``.

Few words can change a given body.  Masking only ever adds ``*``, so the parts
of a word between its ``*`` must occur in the body as sent.  Each word is filed
under its longest such part, most words under themselves, and one walk of an
automaton over the body finds all parts that occur.  The fold then takes their
words in dictionary order.  The cost of a message thus follows its length and
its hits, not the size of the dictionary.

The dictionary is not part of the rows.  It is cut by position in its order
into chunks of bounded size, each sent to the executors once, and the chunks
are folded one after the other.

To Spark the functions that fold are nondeterministic.  Otherwise it copies
them into every filter on their results, and each body is masked again there.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import itemgetter

import ahocorasick
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A chunk sent to the executors holds at most this many words and bytes of word text.
MAX_CHUNK_WORDS = 20_000
MAX_CHUNK_BYTES = 16 * 1024 * 1024

#: Whether a word counts for a message, from the word's first seq, its first batch (or None) and the message's seq.
Applies = Callable[[int, int | None, int], bool]
Entry = tuple[str, int, int | None]


@dataclass(frozen=True)
class Dictionary:
    """First-seen words in dictionary order, cut into chunks on the executors."""

    chunks: tuple[Broadcast[list[Entry]], ...]


def checked_dictionary(first_words: DataFrame) -> Dictionary:
    """Sort the first-seen words and send them out in chunks within the budget.

    Words are ordered by arrival batch where the rows carry one, then by first
    seq, then by code points.  They pass the driver a chunk at a time.
    """
    order = ["first_batch", "first_seq", "word"] if "first_batch" in first_words.columns else ["first_seq", "word"]
    sc = first_words.sparkSession.sparkContext
    chunks, held, size = [], [], 0
    for row in first_words.select(*order).orderBy(*order).toLocalIterator():
        if len(held) >= MAX_CHUNK_WORDS or size >= MAX_CHUNK_BYTES:
            chunks.append(sc.broadcast(held))
            held, size = [], 0
        held.append((row["word"], row["first_seq"], row["first_batch"] if len(order) == 3 else None))
        size += len(row["word"].encode())
    if held:
        chunks.append(sc.broadcast(held))
    return Dictionary(tuple(chunks))


class Folder:
    """Folds the words of one chunk into texts."""

    def __init__(self, entries: list[Entry]):
        self.entries = entries
        self.masks = ["*" * len(word) for word, _, _ in entries]
        filed: dict[str, list[int]] = {}
        for i, (word, _, _) in enumerate(entries):
            part = max(word.split("*"), key=len)
            if part:  # a word of nothing but * masks itself
                filed.setdefault(part, []).append(i)
        self.words_of = list(filed.values())
        self.automaton = ahocorasick.Automaton()
        for number, part in enumerate(filed):
            self.automaton.add_word(part, number)
        self.automaton.make_automaton()

    def steps(self, text: str, seq: int, applies: Applies | None) -> list[int]:
        """Numbers of the words that count for the message and may change ``text``, in order."""
        parts = set(map(itemgetter(1), self.automaton.iter(text))) if self.words_of else ()
        found = sorted([i for part in parts for i in self.words_of[part]])
        if applies is None:
            return found
        entries = self.entries
        return [i for i in found if applies(entries[i][1], entries[i][2], seq)]

    def fold(self, text: str, seq: int, applies: Applies | None) -> tuple[str, list[str]]:
        """The masked text, and the words whose own step changed it."""
        hits = []
        for i in self.steps(text, seq, applies):
            word = self.entries[i][0]
            if word in text:
                text = text.replace(word, self.masks[i])
                hits.append(word)
        return text, hits

    def fold_both(self, text: str, seq: int) -> tuple[str, str]:
        """The text masked by the words first seen before ``seq``, and by all words, which start with those."""
        asof = None
        for i in self.steps(text, seq, None):
            word, first_seq, _ = self.entries[i]
            if asof is None and first_seq >= seq:
                asof = text
            text = text.replace(word, self.masks[i])
        return text if asof is None else asof, text

    def changes(self, text: str, seq: int, applies: Applies | None) -> bool:
        """Whether folding would change the text; the first word that occurs decides."""
        return any(self.entries[i][0] in text for i in self.steps(text, seq, applies))


#: Automata of this process, by the number of the broadcast chunk they are for.
_folders: dict[int, Folder] = {}


def _folder(chunk: Broadcast[list[Entry]], number: int) -> Folder:
    if number not in _folders:
        if len(_folders) >= 8:
            _folders.clear()
        _folders[number] = Folder(chunk.value)
    return _folders[number]


def _earlier(first_seq: int, _: int | None, seq: int) -> bool:
    return first_seq < seq


def _rule(asof: bool | Applies) -> Applies | None:
    """``True`` keeps words first seen before the message, ``False`` all words."""
    return _earlier if asof is True else None if asof is False else asof


def _folded(chunk: Broadcast[list[Entry]], asof: bool | Applies) -> Callable[..., Column]:
    """A function of body and seq that gives ``text`` and ``hits``; a null body gives null."""
    applies, number = _rule(asof), chunk._jbroadcast.id()

    @F.pandas_udf("text string, hits array<string>")
    def fold(bodies: pd.Series, seqs: pd.Series) -> pd.DataFrame:
        folder = _folder(chunk, number)
        rows = [(None, None) if b is None else folder.fold(b, s, applies) for b, s in zip(bodies, seqs)]
        return pd.DataFrame(rows, columns=["text", "hits"])

    return fold.asNondeterministic()


def _folded_twice(chunk: Broadcast[list[Entry]]) -> Callable[..., Column]:
    """A function of two bodies and seq that masks the first as of seq and the second by all words; null bodies stay null."""
    number = chunk._jbroadcast.id()

    @F.pandas_udf("asof string, final string")
    def fold(asof: pd.Series, final: pd.Series, seqs: pd.Series) -> pd.DataFrame:
        folder, rows = _folder(chunk, number), []
        for a, f, seq in zip(asof, final, seqs):
            if a is not None and a == f:
                rows.append(folder.fold_both(a, seq))
            else:
                rows.append((a and folder.fold(a, seq, _earlier)[0], f and folder.fold(f, seq, None)[0]))
        return pd.DataFrame(rows, columns=["asof", "final"])

    return fold.asNondeterministic()


def _changing(chunk: Broadcast[list[Entry]], asof: bool | Applies) -> Callable[..., Column]:
    """A function of body and seq that says whether the chunk's words change the body; a null body never changes."""
    applies, number = _rule(asof), chunk._jbroadcast.id()

    @F.pandas_udf("boolean")
    def changing(bodies: pd.Series, seqs: pd.Series) -> pd.Series:
        folder = _folder(chunk, number)
        return pd.Series([b is not None and folder.changes(b, s, applies) for b, s in zip(bodies, seqs)], dtype=bool)

    return changing.asNondeterministic()


def _fold_all(messages: DataFrame, dictionary: Dictionary, asof: bool | Applies, body: Column) -> DataFrame:
    """``messages`` with ``_text``, the masked body, and ``_hits``, the words that changed it."""
    out = messages.withColumn("_text", body).withColumn("_hits", F.array().cast("array<string>"))
    for chunk in dictionary.chunks:
        done = _folded(chunk, asof)(F.col("_text"), F.col("seq"))
        out = out.withColumn("_done", done).withColumn("_text", F.col("_done.text"))
        out = out.withColumn("_hits", F.concat("_hits", "_done.hits")).drop("_done")
    return out


def mask_bodies(
    messages: DataFrame,
    dictionary: Dictionary,
    asof: bool | Applies,
    only_when: Column | None = None,
    body_col: str = "body",
    out_col: str = "body",
) -> DataFrame:
    """Replace ``out_col`` with ``body_col`` masked by the dictionary.

    With ``asof`` a word applies to a message only when its first seq is
    smaller than the message's ``seq``; a function can decide instead.
    ``only_when`` restricts masking to rows where it holds (other rows get a
    null ``out_col``).
    """
    body = F.col(body_col) if only_when is None else F.when(only_when, F.col(body_col))
    out = _fold_all(messages, dictionary, asof, body)
    names = list(messages.columns)
    if out_col not in names:
        names.append(out_col)
    return out.select([F.col("_text").alias(c) if c == out_col else F.col(c) for c in names])


def mask_asof_and_final(messages: DataFrame, dictionary: Dictionary, asof_when: Column, final_when: Column) -> DataFrame:
    """Add ``asof_body`` and ``final_body``: ``body`` masked by the words first seen before the message, and by all.

    Each is null where its condition does not hold.  One pass gives both.
    """
    out = messages.withColumn("asof_body", F.when(asof_when, F.col("body"))).withColumn("final_body", F.when(final_when, F.col("body")))
    for chunk in dictionary.chunks:
        out = out.withColumn("_done", _folded_twice(chunk)("asof_body", "final_body", "seq"))
        out = out.withColumns({"asof_body": F.col("_done.asof"), "final_body": F.col("_done.final")}).drop("_done")
    return out


def mask_with_hits(messages: DataFrame, dictionary: Dictionary, asof: bool | Applies) -> DataFrame:
    """Mask ``body`` and add ``hits``: the words whose step changed it."""
    out = _fold_all(messages, dictionary, asof, F.col("body"))
    return out.withColumn("body", F.col("_text")).withColumn("hits", F.col("_hits")).drop("_text", "_hits")


def candidate_words(first_words: DataFrame, candidates: list[str]) -> DataFrame:
    """The candidates not in the dictionary, each once, as dictionary rows.

    They get first seqs above every stored one, so they sort after the whole
    dictionary and keep their given order.
    """
    spark = first_words.sparkSession
    seen: set[str] = set()
    ordered = [c for c in candidates if not (c in seen or seen.add(c))]
    top = first_words.agg(F.coalesce(F.max("first_seq"), F.lit(0)).alias("top"))
    cands = spark.createDataFrame(
        [(w, i + 1) for i, w in enumerate(ordered)], "word string, rank bigint"
    ).join(first_words.select("word"), "word", "left_anti")
    return cands.crossJoin(top).select("word", (F.col("top") + F.col("rank")).alias("first_seq"))


def flag_masked(
    messages: DataFrame,
    dictionary: Dictionary,
    asof: bool | Applies,
    only_when: Column | None = None,
    out_col: str = "masked",
) -> DataFrame:
    """Add ``out_col``: whether masking would change the body at all."""
    body = F.col("body") if only_when is None else F.when(only_when, F.col("body"))
    changed = F.lit(False)
    for chunk in dictionary.chunks:  # the first word to change a body finds it as sent, whatever its chunk
        changed = changed | _changing(chunk, asof)(body, F.col("seq"))
    return messages.withColumn(out_col, changed)
