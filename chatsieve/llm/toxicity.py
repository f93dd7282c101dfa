"""Toxicity scores from a weighted lexicon, found in disguise too.

Texts and terms are folded first: small letters without accents, look-alike
letters of other alphabets as Latin ones, and digits and signs as the letters
they stand for.  One walk of an Aho-Corasick automaton over a folded text
finds all terms and exception phrases; a term inside an exception phrase, as in
"trash can", doesn't count.  The terms' weights are added up and divided by the
words of the text, and a logistic curve turns that into a probability.

A term is a word or, with a ``*`` behind it, a stem that words start with, since
insults are inflected and compounded.  The lexicon is learned from labelled
texts.  A term must occur in more toxic texts than chance explains, and between
as many different neighbours, so that copies of one text count once.
"""

from __future__ import annotations

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.words import slices
from chatsieve.session import run_dir

#: Cyrillic, Greek and other letters that look like Latin ones.
LOOK_ALIKES = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d", "һ": "h",
    "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p",
    "τ": "t", "υ": "u", "χ": "x", "ı": "i", "ł": "l", "ø": "o", "đ": "d",
}
#: Digits and signs in place of letters.  1 and | stand for i and l alike, so l is folded to i in all words.
DIGITS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "l": "i", "ł": "i"}
SIGNS = {"@": "a", "$": "s", "!": "i", "|": "i", "€": "e"}

_LETTERS = str.maketrans(LOOK_ALIKES | DIGITS)
_ALL = str.maketrans(LOOK_ALIKES | DIGITS | SIGNS)
#: Combining marks and characters without width.
_UNSEEN = re.compile("[\u00ad\u0300-\u036f\u200b-\u200f\u2060\ufeff]+")
_WORD = re.compile(r"[^\W\d_]+")
#: Letters of a stem, at least and at most.
STEM = (3, 8)


def plain(text: str | None) -> tuple[str, int]:
    """``text`` in small letters without accents or unseen characters, single spaces between words, and its number of words."""
    text = (text or "").lower()
    if not text.isascii():
        text = _UNSEEN.sub("", unicodedata.normalize("NFKD", text))
    words = text.split()
    return " ".join(words), len(words)


def folded(term: str) -> str:
    """How a term or phrase of a lexicon is stored."""
    return plain(term)[0].translate(_ALL)


def possible_terms(text: str) -> set[str]:
    """The folded words of a text, and their stems with a ``*``."""
    words = set(_WORD.findall(plain(text)[0].translate(_LETTERS)))
    return words.union(*({f"{w[:n]}*" for w in words if len(w) >= n} for n in range(STEM[0], STEM[1] + 1)))


@dataclass(frozen=True)
class Lexicon:
    """Weights of folded terms, and folded phrases in which terms don't count."""

    terms: dict[str, float]
    exceptions: frozenset[str] = frozenset()


class Matcher:
    """Finds a lexicon's terms in plain texts; of terms that start at one place the longest counts."""

    def __init__(self, lexicon: Lexicon):
        entries: dict[str, list] = defaultdict(list)
        for phrase in lexicon.exceptions:
            entries[phrase].append((phrase, None))
        for term, weight in lexicon.terms.items():
            if term.removesuffix("*"):
                entries[term.removesuffix("*")].append((term, weight))
        self.automaton = ahocorasick.Automaton()
        for found, terms in entries.items():
            self.automaton.add_word(found, (len(found), terms))
        self.automaton.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, str, float]]:
        """Start, end, term and weight of every match that counts, by start."""
        if not len(self.automaton):
            return []
        found, excepted = {}, []
        for last, (length, terms) in self.automaton.iter(text.translate(_ALL)):
            start, end = last + 1 - length, last + 1
            if text[start - 1 : start].isalpha():
                continue
            inside = text[end : end + 1].isalpha()
            for term, weight in terms:
                if inside and not term.endswith("*"):
                    continue
                if weight is None:
                    excepted.append((start, end))
                else:  # longer terms come later
                    found[start] = (start, end, term, weight)
        return [f for _, f in sorted(found.items()) if not any(a <= f[0] and f[1] <= b for a, b in excepted)]


def _ratio(toxic: Column, clean: Column, n_toxic: int, n_clean: int) -> Column:
    """How much likelier something is in toxic texts, as a logarithm."""
    return F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))


def _surprise(toxic: Column, clean: Column, share: float) -> Column:
    """Twice the log-likelihood ratio of these counts against the ``share`` of toxic texts; 0 where they are rarer there."""
    part = toxic / (toxic + clean)
    term = lambda n, p, q: F.when(n > 0, n * F.log(p / q)).otherwise(0.0)
    return F.when(part > share, 2 * (term(toxic, part, F.lit(share)) + term(clean, 1 - part, F.lit(1 - share)))).otherwise(0.0)


def surprise(toxic: float, clean: float, share: float) -> float:
    """What ``_surprise`` gives for two numbers."""
    part = toxic / max(toxic + clean, 1)
    if part <= share:
        return 0.0
    return 2 * (toxic * log(part / share) + (clean * log((1 - part) / (1 - share)) if clean else 0.0))


def telling_terms(counts: dict[str, tuple[int, int]], share: float, least: float) -> list[str]:
    """Terms of ``counts`` (toxic and clean texts; most surprising first) that tell more than those before them.

    A term that starts with a chosen stem must be surprising beside that stem, and
    a stem in the texts that the commonest chosen term starting with it leaves.
    """
    kept, stems = [], {}
    below: dict[str, tuple[int, int]] = {}
    for term, (toxic, clean) in counts.items():
        own = term.removesuffix("*")
        starts = [own[:n] for n in range(1, len(own) + 1)]
        stem = next((stems[s] for s in reversed(starts) if s in stems), None)
        left = [max(n - b, 0) for n, b in zip((toxic, clean), below.get(own, (0, 0)))] if term != own else (toxic, clean)
        if surprise(*left, share) <= least or (stem and surprise(toxic, clean, min(stem[0] / sum(stem), 1 - 1e-9)) <= least):
            continue
        kept.append(term)
        if term != own:
            stems[own] = (toxic, clean)
        for s in starts:
            below[s] = max(below.get(s, (0, 0)), (toxic, clean))
    return kept


def learn_lexicon(
    spark: SparkSession, texts: DataFrame, least_weight: float = 0.8, most_terms: int = 20_000, least_phrase: int = 3
) -> Lexicon:
    """A lexicon from ``texts`` (``text, toxic``, 0 or 1).

    Terms are words and stems that more toxic texts hold than chance gives for the
    best of all that are tried, and ``exp(least_weight)`` times as many as clean
    ones, each as a share of its kind; ``most_terms`` bounds how many are looked at
    closely.  A phrase of a term and the word before or after it is an exception if
    at least ``least_phrase`` clean texts hold it, and toxic ones no more often.
    """
    totals = texts.groupBy("toxic").agg(F.count("*").alias("n")).collect()
    n = Counter({int(r["toxic"]): r["n"] for r in totals})
    if not n[0] or not n[1]:
        return Lexicon({})
    share = n[1] / (n[0] + n[1])

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                counts: tuple[Counter, Counter] = (Counter(), Counter())
                for text, toxic in zip(part["text"].to_pylist(), part["toxic"].to_pylist()):
                    counts[toxic].update(possible_terms(text))
                found = list(counts[0].keys() | counts[1].keys())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found, pa.string()), *(pa.array([c[w] for w in found], pa.int64()) for c in counts)], ["term", "clean", "toxic"]
                )

    path = run_dir(spark, "toxicity")
    sums = [F.sum(c).alias(c) for c in ("clean", "toxic")]
    texts.mapInArrow(words, "term string, clean long, toxic long").groupBy("term").agg(*sums).filter("clean + toxic > 3").write.parquet(
        f"{path}/words"
    )
    counted = spark.read.parquet(f"{path}/words")
    least = 2 * float(np.log(max(counted.count(), 2)))  # by chance, about one of all gets there
    weight = _ratio(F.col("toxic"), F.col("clean"), n[1], n[0])
    likely = counted.withColumn("surprise", _surprise(F.col("toxic"), F.col("clean"), share)).filter(
        (F.col("surprise") > least) & (weight >= least_weight)
    )
    # Of terms that tell about as much, words come before stems and longer stems before shorter ones.
    best = likely.orderBy(F.round(F.log("surprise"), 1).desc(), F.expr("term LIKE '%*'"), F.desc(F.length("term")), "term").limit(most_terms)
    counts = {r["term"]: (r["toxic"], r["clean"]) for r in best.select("term", "toxic", "clean").collect()}
    matcher = Matcher(Lexicon(dict.fromkeys(telling_terms(counts, share, least), 0.0)))

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = set()
                for i, (text, toxic) in enumerate(zip(part["text"].to_pylist(), part["toxic"].to_pylist())):
                    text = plain(text)[0]
                    for start, _, term, _ in matcher.find(text):
                        before = text[max(start - 64, 0) : start].split(" ")[-2:-1]
                        word, after = [*text[start : start + 128].split(" "), ""][:2]
                        rows.add((i, term, *(w.strip(".,;:!?\"'()").translate(_ALL) for w in (*(before or [""]), word, after)), toxic))
                columns = list(zip(*rows))[1:] or [()] * 5
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, (*[pa.string()] * 4, pa.int32()))], ["term", "before", "word", "after", "toxic"]
                )

    by_label = [F.count(F.when(F.col("toxic") == i, 1)).alias(name) for i, name in enumerate(("clean", "toxic"))]
    texts.mapInArrow(neighbours, "term string, before string, word string, after string, toxic int").groupBy("term", "before", "word", "after").agg(
        *by_label
    ).write.parquet(f"{path}/neighbours")
    around = spark.read.parquet(f"{path}/neighbours")
    places = around.groupBy("term").agg(F.count(F.when(F.col("toxic") > 0, 1)).alias("places"))
    seen = F.least("toxic", "places") / F.col("toxic")  # texts that copy each other count as one
    terms = counted.join(F.broadcast(places), "term").filter(_surprise(seen * F.col("toxic"), seen * F.col("clean"), share) > least)
    weights = {r["term"]: r["weight"] for r in terms.select("term", weight.alias("weight")).collect()}

    phrase = lambda *parts: around.filter(F.length(parts[0]) * F.length(parts[1]) > 0).select(
        F.concat_ws(" ", *parts).alias("phrase"), "clean", "toxic", "term"
    )
    phrases = phrase("before", "word").unionByName(phrase("word", "after")).groupBy("phrase", "term").agg(*sums)
    harmless = phrases.filter((F.col("clean") >= least_phrase) & (_ratio(F.col("toxic"), F.col("clean"), n[1], n[0]) <= 0))
    top = harmless.orderBy(F.desc("clean"), "phrase").limit(most_terms).collect()
    return Lexicon(weights, frozenset(r["phrase"] for r in top if r["term"] in weights))


def weigh_texts(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id, n_words, n_terms, density``: words and counted terms of each whole text, and the terms' weight per hundred words."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = Matcher(lexicon)
        for batch in batches:
            for part in slices(batch):
                rows = []
                for text in part["text"].to_pylist():
                    text, n = plain(text)
                    weights = [m[3] for m in matcher.find(text)]
                    rows.append((n, len(weights), 100 * sum(weights) / max(n, 1)))
                columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.float64()))]
                yield pa.RecordBatch.from_arrays([part["doc_id"], *columns], ["doc_id", "n_words", "n_terms", "density"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(weigh, "doc_id long, n_words long, n_terms long, density double")


def fit_curve(x: np.ndarray, toxic: np.ndarray, clean: np.ndarray) -> tuple[float, float]:
    """Slope and constant of the logistic curve that best gives the share of ``toxic`` among texts of density ``x``."""
    design, w = np.column_stack((x, np.ones(len(x)))), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ w, -30, 30)))
        slope = design.T @ (toxic - (toxic + clean) * p) - 0.01 * w
        bend = (design * ((toxic + clean) * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        step = np.linalg.solve(bend, slope)
        w += step * min(1.0, 4 / max(np.abs(step).max(), 1e-12))
    return float(w[0]), float(w[1])


def score_toxicity(
    spark: SparkSession, docs: DataFrame, labels: DataFrame, learn_from: Column, least_score: float = 0.7, fit_rows: int = 200_000
) -> DataFrame:
    """Score ``docs`` (``doc_id, text``): ``doc_id, n_words, n_terms, density, score, predicted``, one row per input row.

    ``labels`` has ``doc_id, toxic``.  Only rows where ``learn_from``, a condition
    on ``doc_id``, holds are learned from, and if there are more than
    ``fit_rows`` of them, about so many, drawn by a hash of the id.  Other columns
    of both tables are ignored.  Null and empty texts get the score of texts
    without terms; without labels of both kinds every text scores 0.5.
    """
    known = labels.filter(learn_from & F.col("toxic").isNotNull()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    share = fit_rows / max(known.count(), fit_rows)
    known = known.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))  # about fit_rows ids, so it may be broadcast
    lexicon = learn_lexicon(spark, docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"))
    path = f"{run_dir(spark, 'toxicity')}/densities"
    weigh_texts(docs, lexicon).write.parquet(path)
    weighed = spark.read.parquet(path)
    x = F.round(F.log1p("density"), 2)
    bars = weighed.join(F.broadcast(known), "doc_id").groupBy(x.alias("x")).agg(F.sum("toxic").alias("toxic"), F.count("*").alias("n"))
    counts = np.array([tuple(r) for r in bars.collect()], float).reshape(-1, 3)
    both = 0 < counts[:, 1].sum() < counts[:, 2].sum()
    slope, constant = fit_curve(counts[:, 0], counts[:, 1], counts[:, 2] - counts[:, 1]) if both else (0.0, 0.0)
    score = 1 / (1 + F.exp(-(slope * F.log1p("density") + constant)))
    return weighed.withColumn("score", score).withColumn("predicted", (F.col("score") >= least_score).cast("int"))
