"""Toxic documents: a learned lexicon, matched with misspellings, weighed by context.

The lexicon holds whole words and word stems that mark toxic documents among labelled ones. All of it
forms one trie, and a word is matched by running Levenshtein automata for every term at once over the
trie; the sets of places and edits that arise are kept as states of one automaton, so most words end
after a few letters. Every match then gets a severity from the words around it: quoted or reported
speech counts less, direct address and other matches nearby count more. A logistic model over a
document's total and relative severity gives the score.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Remembered, slices, texts_of, with_scores

WORD = re.compile(r"[^\W_]+")
SAMPLE = 4000  # labelled documents of either class to learn from, at most
TERMS = 20_000  # candidate terms, at most
SURPRISE = 20.0  # log-likelihood ratio of a term, at least
PRECISION = 0.9  # share of toxic texts among those with a term, at least, if both classes were of one size
WINDOW = 60  # characters on either side of a match
QUOTED = re.compile("[\"“”«»„]")
REPORTED = re.compile(r"\b(?:said|says|called|calls|quoted?|wrote|writes|word|term|dijo|dice|palabra|sagte|sagt|wort|dit|disait|mot)\b")
ADDRESS = re.compile(r"\b(?:you|your|youre|u|du|dich|dein|tu|toi|vous|te|usted|ustedes)\b")
EXACT, MISSPELLED = 1.0, 0.6


class Lexicon:
    """Terms in a trie, matched within one edit. A term that ends in ``*`` is a stem.

    Misspellings keep the first letter and count for terms of five letters or more. ``spared`` words
    are known to be harmless although they resemble a term.
    """

    def __init__(self, terms: list[str], spared: frozenset[str] = frozenset(), edits: int = 1):
        self.children: list[dict[str, int]] = [{}]
        self.depth, self.ends = [0], [""]
        self.spared, self.edits = spared, edits
        for term in terms:
            node = 0
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.depth.append(self.depth[node] + 1)
                    self.ends.append("")
                node = self.children[node][letter]
            self.ends[node] = "stem" if term.endswith("*") or self.ends[node] == "stem" else "word"
        self.numbers: dict[frozenset, int] = {}
        self.places: list[frozenset] = []
        self.step: list[dict[str, int]] = []
        self.found: list[tuple[float, float]] = []  # severity by a stem, and if the word ends here
        self.number(self.closed({(0, 0)}))

    def closed(self, places: set[tuple[int, int]]) -> frozenset:
        """Adds the places reached by leaving out a letter of a term."""
        todo = list(places)
        while todo:
            node, edits = todo.pop()
            if edits < self.edits and node:
                for child in self.children[node].values():
                    if (child, edits + 1) not in places:
                        places.add((child, edits + 1))
                        todo.append((child, edits + 1))
        return frozenset(p for p in places if not any((p[0], e) in places for e in range(p[1])))

    def number(self, places: frozenset) -> int:
        if places not in self.numbers:
            self.numbers[places] = len(self.places)
            self.places.append(places)
            self.step.append({})
            worth = [(self.ends[n], EXACT if e == 0 else MISSPELLED) for n, e in places if self.ends[n] and (e == 0 or self.depth[n] >= 5)]
            self.found.append((max([0.0, *(w for kind, w in worth if kind == "stem")]), max([0.0, *(w for _, w in worth)])))
        return self.numbers[places]

    def after(self, state: int, letter: str) -> int:
        places = set()
        for node, edits in self.places[state]:
            child = self.children[node].get(letter)
            if child:
                places.add((child, edits))
            if edits < self.edits and node:
                places.add((node, edits + 1))
                places.update((c, edits + 1) for c in self.children[node].values())
        self.step[state][letter] = out = self.number(self.closed(places))
        return out

    def match(self, word: str) -> float:
        """1 if the word is a term or starts with a stem, less if it is a misspelling, else 0."""
        state, best = 0, 0.0
        for letter in word:
            nxt = self.step[state].get(letter)
            state = self.after(state, letter) if nxt is None else nxt
            if not self.places[state]:
                break
            best = max(best, self.found[state][0])
            if best == EXACT:
                return best
        best = max(best, self.found[state][1])
        return best if best == EXACT or word not in self.spared else 0.0


@dataclass
class ToxicityModel:
    terms: list[str] = field(default_factory=list)
    spared: frozenset[str] = frozenset()
    weights: tuple[float, float, float] = (-3.0, 4.0, 0.0)


class Scorer:
    def __init__(self, model: ToxicityModel):
        self.model, self.lexicon = model, Lexicon(model.terms, model.spared)
        self.known, self.bad = Remembered(150_000), {}

    def severities(self, text: str) -> tuple[float, int]:
        """Total severity of a text's matches, and its number of words."""
        low = text.lower()
        words = WORD.findall(low)
        unique = set(words)
        known = self.known.ready()
        for w in unique.difference(known):
            if worth := self.lexicon.match(w):
                self.bad[w] = worth
            if len(w) <= self.known.longest:
                known[w] = True
        found = unique & self.bad.keys()
        if not found:
            return 0.0, len(words)
        hits = [(m.start(), m.end(), self.bad[m[0]]) for m in WORD.finditer(low) if m[0] in found]
        total = 0.0
        for i, (start, end, worth) in enumerate(hits):
            before, behind = low[max(0, start - WINDOW):start], low[end:end + WINDOW]
            quoted = bool(QUOTED.search(before.rpartition("\n")[2])) and bool(QUOTED.search(behind.partition("\n")[0]))
            reported = REPORTED.search(before) is not None
            near = (i > 0 and start - hits[i - 1][1] < WINDOW) + (i + 1 < len(hits) and hits[i + 1][0] - end < WINDOW)
            direct = ADDRESS.search(before) is not None or ADDRESS.search(behind) is not None
            total += worth * (0.4 if quoted else 1.0) * (0.7 if reported else 1.0) * (1 + 0.25 * near + 0.25 * direct)
        return total, len(words)

    def features(self, texts: list[str]) -> np.ndarray:
        found = np.array([self.severities(t) for t in texts], float).reshape(-1, 2)
        return np.column_stack([np.ones(len(found)), np.log1p(found[:, 0]), np.log1p(1000 * found[:, 0] / np.maximum(found[:, 1], 20))])

    def __call__(self, texts: list[str]) -> tuple:
        return (1 / (1 + np.exp(-np.clip(self.features(texts) @ np.array(self.model.weights), -30, 30))),)


def prefixes(text: str) -> set[str]:
    """A text's distinct words, marked by a final ``$``, and their beginnings of 4 to 14 letters."""
    out = set()
    for w in set(WORD.findall(text.lower())):
        out.add(w + "$")
        out.update(w[:n] for n in range(4, min(len(w), 14) + 1))
    return out


def document_counts(sample: DataFrame) -> DataFrame:
    """``term, n``: in how many texts of a bounded sample each prefix occurs."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", 1 << 20):
                seen: Counter = Counter()
                for t in texts_of(part, "text"):
                    seen.update(prefixes(t))
                yield pa.RecordBatch.from_pydict({"term": list(seen), "n": list(seen.values())}, pa.schema([("term", pa.string()), ("n", pa.int64())]))

    return sample.select("text").mapInArrow(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def surprise(a: float, b: float, all_a: float, all_b: float) -> float:
    """Log-likelihood ratio of a term that ``a`` of ``all_a`` and ``b`` of ``all_b`` texts hold."""
    rate = (a + b) / (all_a + all_b)
    cells = [(a, all_a * rate), (b, all_b * rate), (all_a - a, all_a * (1 - rate)), (all_b - b, all_b * (1 - rate))]
    return 2 * sum(o * math.log(o / e) for o, e in cells if o > 0 and e > 0)


def candidates(rows: DataFrame, n_toxic: int, n_clean: int) -> DataFrame:
    """``term, n, clean``: every prefix that ``choose_terms`` could take or compare, however few texts hold it.

    Only those go that fail its tests whatever their other count: too rare to be surprising even if no
    harmless text has them, or too common in harmless texts. Both limits leave room for the longer
    prefixes, with seven tenths of the texts, that a stem is compared with.
    """
    enough = next((a for a in range(1, n_toxic + 1) if surprise(a, 0, n_toxic, n_clean) >= SURPRISE), n_toxic + 1)
    toxic = document_counts(rows.where("toxic = 1")).where(F.col("n") >= 0.7 * enough)
    clean = document_counts(rows.where("toxic = 0")).withColumnRenamed("n", "clean")
    both = toxic.join(clean, "term", "left").fillna(0, ["clean"])
    a, b = F.col("n") / n_toxic, (F.col("clean") + 0.5) / (n_clean + 1)
    return both.where(a / (a + b) >= 0.7 * PRECISION)


def choose_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int, least: float = SURPRISE, precision: float = PRECISION) -> list[str]:
    """Words and stems that mark toxic texts, each as specific as the counts allow.

    A prefix is a stem if no longer one holds seven tenths of its texts; else the longer one stands.
    """
    good = {}
    for term, a in toxic.items():
        b = clean.get(term, 0)
        share = (a / n_toxic) / (a / n_toxic + (b + 0.5) / (n_clean + 1))
        if share >= precision and surprise(a, b, n_toxic, n_clean) >= least:
            good[term] = a
    longest: Counter = Counter()
    for term, a in toxic.items():
        longest[term[:-1]] = max(longest[term[:-1]], a)
    terms: list[str] = []
    for term in sorted(good, key=lambda t: (len(t), t)):
        if any(term.startswith(t[:-1]) for t in terms if t.endswith("*")):
            continue
        if term.endswith("$"):
            terms.append(term[:-1])
        elif longest[term] < 0.7 * good[term]:
            terms.append(term + "*")
    return terms


def least_hashes(texts: list[str]) -> tuple[list[int], list[int]]:
    """Two values that a text shares with its near copies: the least hashes of its runs of three words."""
    first, second = [], []
    for t in texts:
        words = t.lower().split()
        runs = {crc32(" ".join(words[i:i + 3]).encode("utf-8", "replace")) for i in range(max(1, len(words) - 2))}
        first.append(min(runs))
        second.append(min((r * 0x9E3779B1 + 0x7F4A7C15) & 0xFFFFFFFF for r in runs))
    return first, second


def learning_rows(documents: DataFrame, labels: DataFrame, sample: int) -> DataFrame:
    """``text, toxic`` of at most ``sample`` labelled documents of either class, picked by hash.

    Of copies and near copies one stays, else the words of a text copied often would seem to matter.
    """
    ids = labels.where("toxic in (0, 1) and doc_id is not null").select("doc_id", "toxic").distinct()
    picked = [ids.where(F.col("toxic") == c).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)]
    rows = documents.select("doc_id", "text").join(F.broadcast(picked[0].union(picked[1])), "doc_id").select("text", "toxic")
    hashed = with_scores(rows, "text", "first long, second long", lambda: least_hashes)
    return hashed.dropDuplicates(["first", "toxic"]).dropDuplicates(["second", "toxic"]).select("text", "toxic")


def fit_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Learn lexicon and weights from a bounded sample of labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; other rows don't count). Without examples of both
    classes the model has no terms and scores every text alike, below one half.
    """
    rows = learning_rows(documents, labels, sample).persist()
    try:
        sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
        if not sizes.get(0) or not sizes.get(1):
            return ToxicityModel()
        found = candidates(rows, sizes[1], sizes[0]).orderBy(F.desc("n"), "term").limit(TERMS).collect()
        toxic, clean = {r.term: r.n for r in found}, {r.term: r.clean for r in found}
        terms = choose_terms(toxic, clean, sizes[1], sizes[0])
        model = ToxicityModel(terms, harmless_words(rows.where("toxic = 0"), terms))

        def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            scorer = Scorer(model)
            for batch in batches:
                for part in slices(batch, "text"):
                    x = scorer.features(texts_of(part, "text"))
                    yield pa.RecordBatch.from_arrays([pa.array(x[:, 1]), pa.array(x[:, 2]), part.column("toxic").cast(pa.int64())], ["total", "relative", "toxic"])

        found = np.array(rows.mapInArrow(measure, "total double, relative double, toxic long").collect(), float)
        model.weights = fit_logistic(np.column_stack([np.ones(len(found)), found[:, :2]]), found[:, 2])
        return model
    finally:
        rows.unpersist()


def harmless_words(clean: DataFrame, terms: list[str], limit: int = 50_000) -> frozenset[str]:
    """Words of harmless texts that resemble a term without being one."""
    def alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = Lexicon(terms)
        for batch in batches:
            for part in slices(batch, "text"):
                words = {w for t in texts_of(part, "text") for w in WORD.findall(t.lower())}
                yield pa.RecordBatch.from_pydict({"word": [w for w in words if 0 < lexicon.match(w) < EXACT]}, pa.schema([("word", pa.string())]))

    found = clean.select("text").mapInArrow(alike, "word string").groupBy("word").count()
    return frozenset(r.word for r in found.orderBy(F.desc("count"), "word").limit(limit).collect())


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.05, rounds: int = 30) -> tuple[float, ...]:
    """Logistic regression by Newton steps; each class weighs the same."""
    each = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1)) * len(y)
    w, keep = np.zeros(x.shape[1]), np.diag([1e-6, *[ridge] * (x.shape[1] - 1)])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (each * p * (1 - p))[:, None]).T @ x + keep + 1e-9 * np.eye(len(w)), x.T @ (each * (y - p)) - keep @ w)
    return tuple(float(v) for v in w)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``df`` with ``toxicity`` from 0 to 1 for each whole text; null counts as empty.

    A column named ``toxicity`` is replaced.
    """
    return with_scores(df, text, "toxicity double", lambda: Scorer(model))
