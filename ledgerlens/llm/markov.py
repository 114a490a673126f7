"""Language-model scores from a hidden Markov model over words.

Words fall into classes: each frequent word is one, and all others are classed by their first and last
byte. Latent states emit classes and follow each other; Baum-Welch training adds up expected counts
across partitions: each of the first rounds reads another slice of the training texts and adds to what the
rounds before it counted, and together they read every text; the last round reads all.
Scaled forward recursion gives the exact likelihood of a text's classes. Within its class a rare word has
its smoothed share of the class's tokens, so the likelihood covers the words themselves.

Counts of frequent words are broadcast as a table of fixed size. Only rare words are joined with their
counts by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices, texts_of
from ledgerlens.llm.frequent import most_frequent
from ledgerlens.llm.hashed_words import hashed_words
from ledgerlens.llm.stored import stored

STATES = 8
SLICE = 1 << 20  # bytes of text whose sequences go through the model side by side
OWN_CLASS = 2000  # most frequent words, each with a class of its own
BROADCAST = 400_000  # most frequent words whose counts every task knows
SEGMENT = 256  # tokens that training takes as one sequence; scoring never cuts
ROUNDS = 12  # that read a slice each
FADING = 0.5  # weight of earlier counts in each of these rounds, since they came from poorer models
END = np.int64(-0x61C8864680B583EB)  # stands for the end of a text
SHAPES = 256


def tokens(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words with an end after each text, the shape of each, and where texts begin."""
    words, first, head, tail = hashed_words(texts)
    ends = first[1:]
    shape = (head.astype(np.int64) * 31 + tail) % SHAPES
    return np.insert(words.view(np.int64), ends, END), np.insert(shape, ends, 0), first + np.arange(len(first))


def word_counts(training: DataFrame) -> DataFrame:
    """``word, shape, n`` over all texts, with the end of a text as a word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []

        def sums():
            word, shape = (np.concatenate(x) for x in zip(*held))
            word, at, n = np.unique(word, return_index=True, return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(word), pa.array(shape[at].astype(np.int32)), pa.array(n)], ["word", "shape", "n"])

        for batch in batches:
            for part in slices(batch, "text", SLICE):
                held.append(tokens(texts_of(part, "text"))[:2])
                if sum(len(w) for w, _ in held) > 3_000_000:
                    yield sums()
                    held = []
        if held:
            yield sums()

    return training.select("text").mapInArrow(count, "word long, shape int, n long").groupBy("word").agg(F.first("shape").alias("shape"), F.sum("n").alias("n"))


@dataclass
class WordClasses:
    """Counts of frequent words, and the size of each class of rare ones."""

    words: np.ndarray  # sorted
    counts: np.ndarray
    classes: np.ndarray  # of these words
    tokens: np.ndarray  # by class
    kinds: np.ndarray
    own: int  # classes of one word

    @property
    def n(self) -> int:
        return self.own + SHAPES

    def of(self, words: np.ndarray, shapes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each token's class, its count if known here, and whether it is."""
        at = np.minimum(np.searchsorted(self.words, words), max(len(self.words) - 1, 0))
        known = self.words[at] == words if len(self.words) else np.zeros(len(words), bool)
        if not len(self.words):
            return self.own + shapes, np.zeros(len(words), np.int64), known
        return np.where(known, self.classes[at], self.own + shapes), np.where(known, self.counts[at], 0), known


def word_classes(counts: DataFrame, single: int, known: int) -> WordClasses:
    """Classes with ``single`` words of their own, and the counts of the most frequent words, at most ``known``."""
    top = most_frequent(counts, known).select("word", "n", "shape").toArrow()
    word, n, shape = (top.column(c).to_numpy() for c in ("word", "n", "shape"))
    rank = np.empty(len(word), np.int64)
    rank[np.lexsort((word, -n))] = np.arange(len(word))
    classes = np.where(rank < single, rank, single + shape)
    tokens_of, kinds_of = np.zeros(single + SHAPES), np.zeros(single + SHAPES)
    for r in counts.groupBy("shape").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).collect():
        tokens_of[single + r["shape"]], kinds_of[single + r["shape"]] = r.n, r.kinds
    own = rank < single
    np.subtract.at(tokens_of, single + shape[own], n[own])
    np.subtract.at(kinds_of, single + shape[own], 1)
    order = np.argsort(word)
    return WordClasses(word[order], n[order], classes[order], tokens_of, kinds_of, single)


@dataclass
class Markov:
    first: np.ndarray
    moves: np.ndarray
    emits: np.ndarray  # class x state

    def expected(self, seen: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and emissions of padded sequences (time x sequence), longest first."""
        steps, k = len(seen), len(self.first)
        forward = np.zeros((steps, seen.shape[1], k))
        live = [int((length > t).sum()) for t in range(steps)]
        scale = np.ones((steps, seen.shape[1]))
        for t in range(steps):
            a = (self.first if t == 0 else forward[t - 1, :live[t]] @ self.moves) * self.emits[seen[t, :live[t]]]
            scale[t, :live[t]] = a.sum(1)
            forward[t, :live[t]] = a / scale[t, :live[t], None]
        back, moves = np.ones((seen.shape[1], k)), np.zeros((k, k))
        emits = np.zeros((len(self.emits), k))
        for t in range(steps - 1, -1, -1):
            n = live[t]
            here = forward[t, :n] * back[:n]
            for s in range(k):
                emits[:, s] += np.bincount(seen[t, :n], here[:, s], len(emits))
            if t:
                ahead = self.emits[seen[t, :n]] * back[:n] / scale[t, :n, None]
                moves += forward[t - 1, :n].T @ ahead * self.moves
                back[:n] = ahead @ self.moves.T
        return (forward[0] * back).sum(0), moves, emits

    def log10(self, classes: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Exact log10 likelihood of each sequence of classes, by scaled forward recursion."""
        length, out = np.diff(first), np.zeros(len(first) - 1)
        order = np.argsort(-length, kind="stable")
        start, length = first[:-1][order], length[order]
        state = np.tile(self.first, (len(order), 1))
        for t in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -t, "left"))
            state = (state[:n] @ self.moves if t else state[:n]) * self.emits[classes[start[:n] + t]]
            total = state.sum(1)
            out[order[:n]] += np.log10(total)
            state /= total[:, None]
        return out


def expected_counts(texts: DataFrame, model: Markov, classes) -> np.ndarray:
    """Expected starts, moves and emissions of all texts, added up across partitions."""
    sent = texts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                word, shape, first = tokens(texts_of(part, "text"))
                seen, _, _ = classes.value.of(word, shape)
                cuts = np.unique(np.concatenate([first[:-1], *[np.arange(a, b, SEGMENT) for a, b in zip(first[:-1], first[1:]) if b - a > SEGMENT]]))
                length = np.diff([*cuts, len(seen)])
                order = np.argsort(-length, kind="stable")
                cuts, length = cuts[order], length[order]
                padded = seen[np.minimum(cuts[None] + np.arange(length[0])[:, None], len(seen) - 1)]
                found = [x.ravel() for x in sent.value.expected(padded, length)]
                total = found if total is None else [a + b for a, b in zip(total, found)]
        if total is not None:
            flat = np.concatenate(total)
            at = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(flat[at])], ["cell", "n"])

    sums = texts.select("text").mapInArrow(expect, "cell long, n double").groupBy("cell").agg(F.sum("n").alias("n")).toArrow()
    flat = np.zeros(STATES * (1 + STATES + classes.value.n))
    flat[sums.column("cell").to_numpy()] = sums.column("n").to_numpy()
    return flat


def estimated(flat: np.ndarray) -> Markov:
    """The model that fits expected counts best, with a little added to each."""
    k = STATES
    first, moves, emits = flat[:k] + 0.1, flat[k:k + k * k].reshape(k, k) + 0.1, flat[k + k * k:].reshape(-1, k) + 0.01
    return Markov(first / first.sum(), moves / moves.sum(1, keepdims=True), emits / emits.sum(0))


def training_slices(training: DataFrame) -> list[DataFrame]:
    """The texts of each of the first rounds: slices by hash, as many for any table, that together hold every text once."""
    slice_of = F.pmod(F.xxhash64("doc_id", "text"), F.lit(ROUNDS))
    return [training.where(slice_of == i) for i in range(ROUNDS)]


def trained(training: DataFrame, table: WordClasses, classes) -> Markov:
    """Baum-Welch training from counts that are dealt among the states by chance and weigh as much as a slice."""
    rng = np.random.default_rng(11)
    share = np.maximum(np.bincount(table.classes, table.counts, table.n), 0.5)[:, None] / ROUNDS / STATES
    emits = share * rng.uniform(0.5, 1.5, (table.n, STATES))
    moves = (np.full((STATES, STATES), 0.2 / STATES) + 0.8 * np.eye(STATES)) * share.sum()
    counts = np.concatenate([np.ones(STATES), moves.ravel(), emits.ravel()])
    model = estimated(counts)
    for texts in training_slices(training):
        counts = FADING * counts + expected_counts(texts, model, classes)
        model = estimated(counts)
    return estimated(expected_counts(training, model, classes))


def score_texts(documents: DataFrame, held_out: Column, single: int = OWN_CLASS, known: int = BROADCAST) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` of every row.

    Words have A-Z lower-cased; each text ends with one more token, so null and empty texts have one.
    Rows that ``held_out`` marks aren't learned from. ``base_score`` is that of single words with one added
    to each count, ``score`` that of the model, both as log10 of the text's probability.
    """
    documents = documents.select("doc_id", "text", held_out.alias("held_out"))
    training = documents.where("not held_out")
    counts = stored(word_counts(training), "word-counts")
    total, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    table = word_classes(counts, single, known)
    classes = documents.sparkSession.sparkContext.broadcast(table)
    sent, base = documents.sparkSession.sparkContext.broadcast(trained(training, table, classes)), np.log10(total + kinds + 1)
    schema = "row long, doc_id long, held_out boolean, word long, times int, n_tokens long, n_known long, base double, score double"

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in schema.split(", ")]
        for batch in batches:
            for part in slices(batch, "text", SLICE):
                word, shape, first = tokens(texts_of(part, "text"))
                cls, count, here = classes.value.of(word, shape)
                length = np.diff(first)
                row = np.repeat(np.arange(len(length)), length)
                own = cls < classes.value.own
                within = np.where(own, 0.0, np.log10(count + 1) - np.log10(classes.value.tokens[cls] + classes.value.kinds[cls] + 1))
                add = lambda x: np.bincount(row, x, len(length))
                rare = np.flatnonzero(~here)
                key, times = np.unique(np.stack([row[rare], word[rare]]), axis=1, return_counts=True) if len(rare) else (np.zeros((2, 0), np.int64), np.zeros(0, np.int64))
                ids = [part.column(c) for c in ("row", "doc_id", "held_out")]
                none = pa.nulls(len(times), pa.int64())
                yield pa.RecordBatch.from_arrays([
                    *ids, pa.array(np.random.default_rng(0).integers(-1 << 62, 1 << 62, len(length))), pa.array(np.zeros(len(length), np.int32)), pa.array(length), pa.array(add(here).astype(np.int64)),
                    pa.array(add(np.log10(count + 1)) - length * base), pa.array(sent.value.log10(cls, first) + add(within))], names)
                yield pa.RecordBatch.from_arrays([ids[0].take(pa.array(key[0])), none, none.cast(pa.bool_()), pa.array(key[1]), pa.array(times.astype(np.int32)), none, none, none.cast(pa.float64()), none.cast(pa.float64())], names)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "held_out", "text").mapInArrow(score, schema)
    met = rows.join(counts.select("word", "n"), "word", "left")
    met = met.select("row", "doc_id", "held_out", "times", "n_tokens", "n_known", "base", "score", F.col("n").isNotNull().alias("known"), F.log10(F.coalesce("n", F.lit(0)) + 1).alias("gain"))
    more = F.coalesce(F.sum(F.col("times") * F.col("gain")), F.lit(0.0))
    sums = met.groupBy("row").agg(F.max("doc_id").alias("doc_id"), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                                  (F.max("n_known") + F.sum(F.when(F.col("known"), F.col("times")).otherwise(0))).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
                                  (F.max("base") + more).alias("base_score"), (F.max("score") + more).alias("score"))
    return sums.drop("row")
