"""Group spelling variants: words that differ by one letter from a much more frequent word.

Think of all words in a trie, and of all reversed words in a second one. A word that skips its letter at some place
is a pair of nodes: the one that the letters before lead to, and in the reversed trie the one that the letters after lead
to. Two words that differ by a replaced letter have such a pair in common, and a word with an inserted letter has one in
common with the other word cut in two at that place. So all neighbours are found by equality of integer pairs, without
comparing words. A node's number is computed from the letters on its path, which lets every task number both tries alike.
Numbers have 64 bits, and both must agree.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices, texts_of
from ledgerlens.llm.stored import stored

SHORTEST, RAREST, RATIO = 6, 5, 5
WORD = re.compile("[a-zÀ-ÿ]+")
COUNTED_WORDS, COUNTED_BYTES = 300_000, 64 << 20  # a task passes its counts on beyond these
LETTERS = 1 << 18  # letters numbered at once
MULTIPLIER = 0x9E3779B97F4A7C15
VALUES = np.random.default_rng(7).integers(1, 1 << 63, (2, 256), dtype=np.uint64) | np.uint64(1)
CUT, SKIP, SKIP_AGAIN = 0, 1, 2  # cut in two; a letter left out; the same where the letter before is equal


def word_counts(texts: DataFrame, text: str = "text", shortest: int = SHORTEST) -> DataFrame:
    """``word, n`` for all runs of letters (Latin up to U+00FF) of ``shortest`` letters or more, with A-Z in lower case."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        read = 0

        def counted() -> pa.RecordBatch:
            words = [w for w in seen if len(w) >= shortest]
            return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array([seen[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for part in slices(batch, text):
                for t in texts_of(part, text):
                    seen.update(WORD.findall(t.encode().lower().decode()))
                    read += len(t)
                    if len(seen) > COUNTED_WORDS or read > COUNTED_BYTES:
                        yield counted()
                        seen.clear()
                        read = 0
        yield counted()

    return texts.select(F.col(f"`{text}`")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def node_pairs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Which word, prefix node, suffix node and kind, for every place at which a word is cut or skips a letter."""
    letters = np.frombuffer("".join(words).encode("latin-1"), np.uint8)
    size = np.array([len(w) for w in words])
    start = np.cumsum(size) - size
    word = np.repeat(np.arange(len(words)), size)
    place = np.arange(len(letters)) - start[word]
    powers = np.full(size.max(), MULTIPLIER, np.uint64)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    before, after = np.zeros(len(letters) + 1, np.uint64), np.zeros(len(letters) + 1, np.uint64)
    np.cumsum(VALUES[0][letters] * powers[place], out=before[1:])
    np.cumsum(VALUES[1][letters] * powers[size[word] - 1 - place], out=after[1:])
    at, end = np.arange(len(letters)), (start + size)[word]
    prefix = before[at] - before[start[word]]
    again = np.concatenate([[False], letters[1:] == letters[:-1]]) & (place > 0)
    last = np.arange(len(words))
    return (
        np.concatenate([word, word, last]),
        np.concatenate([prefix, prefix, before[start + size] - before[start]]).view(np.int64),
        np.concatenate([after[end] - after[at + 1], after[end] - after[at], np.zeros(len(words), np.uint64)]).view(np.int64),
        np.concatenate([np.where(again, SKIP_AGAIN, SKIP), np.full(len(letters), CUT), np.full(len(words), CUT)]).astype(np.int8),
    )


def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in slices(batch, "word", LETTERS):
            word, prefix, suffix, kind = node_pairs(part.column("word").to_pylist())
            own = part.select(["id", "n"]).take(pa.array(word))
            yield pa.RecordBatch.from_arrays([pa.array(prefix), pa.array(suffix), pa.array(kind), *own.columns], ["prefix", "suffix", "kind", "id", "n"])


def near_words(words: DataFrame) -> DataFrame:
    """``id, n_near, near_n, near``: how many words of ``id, word, n`` are one letter away, and the most frequent of them.

    Words that share a pair of nodes differ in one letter at one place, so there are no more of them than letters
    in the alphabet. A letter can be left out of a run of equal ones in several ways; only the first counts.
    """
    pairs = words.mapInArrow(numbered, "prefix long, suffix long, kind byte, id long, n long")
    node = Window.partitionBy("prefix", "suffix")
    shared = pairs.withColumn("together", F.count("*").over(node)).where("together > 1")
    group = shared.groupBy("prefix", "suffix").agg(F.array_sort(F.collect_list(F.struct((-F.col("n")).alias("rank"), "id", "kind"))).alias("members"))
    single = group.select(F.explode("members").alias("own"), "members")
    linked = lambda x: (x.id != F.col("own.id")) & F.when((x.kind != CUT) & (F.col("own.kind") != CUT), True).otherwise(x.kind + F.col("own.kind") == SKIP)
    found = single.select("own.id", F.filter("members", linked).alias("near")).where(F.size("near") > 0)
    best = F.min(F.struct(F.col("near")[0].rank.alias("rank"), F.col("near")[0].id.alias("id")))
    return found.groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), best.alias("best")).select("id", "n_near", (-F.col("best.rank")).alias("near_n"), F.col("best.id").alias("near"))


def followed(forms: DataFrame) -> DataFrame:
    """``id, root`` for links ``id, root`` without circles: each is followed to its last, twice as far in every round."""
    now = stored(forms, "roots")
    while True:
        further = now.join(now.select(F.col("id").alias("root"), F.col("root").alias("next")), "root", "left")
        moved = stored(further.select("id", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        now = moved.select("id", "root")
        if moved.where("moved").isEmpty():
            return now


def spelling_variants(texts: DataFrame, text: str = "text", shortest: int = SHORTEST, rarest: int = RAREST, ratio: int = RATIO) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for every word of ``shortest`` letters that occurs ``rarest`` times.

    ``n_near`` counts the words that differ by one inserted, deleted or replaced letter. The most frequent of them (the
    first in code-point order of equals) is the word's ``form`` if it is ``ratio`` times as frequent, else null. ``root``
    is what forms lead to in the end, the word itself if it has none. Null and empty texts have no words, repeated rows
    count again, and other columns are ignored.
    """
    frequent = word_counts(texts, text, shortest).where(F.col("n") >= rarest)
    # Ids grow with the words' order, so that ties are settled on ids alone.
    words = stored(frequent.orderBy("word").withColumn("id", F.monotonically_increasing_id()), "words")
    near = stored(near_words(words), "near-words")
    own = words.join(near, "id", "left").withColumn("form_id", F.when(F.col("near_n") >= ratio * F.col("n"), F.col("near")))
    own = stored(own.select("id", "word", "n", "n_near", "form_id"), "forms")
    roots = followed(own.where("form_id is not null").select("id", F.col("form_id").alias("root")))
    named = lambda name: words.select(F.col("id").alias(f"{name}_id"), F.col("word").alias(name), F.col("n").alias(f"{name}_n"))
    return (own.join(roots.withColumnRenamed("root", "root_id"), "id", "left").join(named("form"), "form_id", "left").join(named("root"), "root_id", "left")
            .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n"))
