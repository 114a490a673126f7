"""Token counts of whole texts without moving or re-encoding common words.

A byte-level vocabulary splits a text before every space that a word follows, so a text's count is the
sum of its words' counts. A first pass sums up each task's most frequent words, and the lengths of the
overall most frequent ones are broadcast as a hash table of bounded size. Other words are encoded
once per worker, which remembers recent ones. No word travels with its document.
"""

from __future__ import annotations

import json
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Remembered, slices, texts_of, with_scores
from ledgerlens.llm.byte_pairs import LOOSE_SPACE, shipped
from ledgerlens.llm.frequent import most_frequent
from ledgerlens.llm.stored import stored

FREQUENT_WORDS = 50_000  # in the broadcast table, at most
COUNTED_WORDS = 200_000  # counters that a task of the first pass holds, at most
LONGEST_WORD = 48
JOINED_WORDS = 1000  # encoded at once


def frequent_words(texts: DataFrame, text: str, limit: int = FREQUENT_WORDS) -> list[str]:
    """The most frequent words that follow a space, over all texts, at most ``limit``.

    Each task keeps a Misra-Gries summary: when it holds too many words, all counts are lowered by the
    middle count and words at zero go. Which words are chosen affects speed alone.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter = Counter()
        for batch in batches:
            for part in slices(batch, text):
                for t in texts_of(part, text):
                    seen.update(t.split(" ")[1:])
                if len(seen) > COUNTED_WORDS:
                    low = sorted(seen.values())[len(seen) // 2]
                    seen = Counter({w: n - low for w, n in seen.items() if n > low})
        top = [(w, n) for w, n in seen.most_common(limit) if n > 1 and w and len(w) <= LONGEST_WORD]
        yield pa.RecordBatch.from_pydict({"word": [w for w, _ in top], "n": [n for _, n in top]}, pa.schema([("word", pa.string()), ("n", pa.int64())]))

    sums = texts.select(F.col(f"`{text}`")).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return most_frequent(stored(sums, "frequent-words"), limit).select("word").toArrow().column("word").to_pylist()


class WordCounts:
    """Counts tokens of texts with a tokenizer library, asking it once for each word."""

    def __init__(self, path: str, frequent: dict[str, int] | None = None):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["pre_tokenizer"].get("add_prefix_space") or spec["normalizer"]:
            raise ValueError(f"{path} is not a byte-level vocabulary, whose words can be counted one by one")
        self.library = Tokenizer.from_file(path)
        self.library.no_padding()
        self.library.no_truncation()
        self.added = [t["content"] for t in spec["added_tokens"]]
        self.spaced = np.zeros(self.library.get_vocab_size() + 1, bool)  # tokens that begin with a space
        self.spaced[[i for token, i in spec["model"]["vocab"].items() if token[0] == "Ġ"]] = True
        self.frequent, self.recent = frequent or {}, Remembered(longest=LONGEST_WORD)

    def lengths(self, texts: list[str]) -> list[int]:
        return [len(e.ids) for e in self.library.encode_batch_fast(texts, add_special_tokens=False)] if texts else []

    def word_lengths(self, words: list[str]) -> list[int]:
        """Tokens of each word with a space before it. Many are encoded as one text, in which only the first
        token of a word begins with a space."""
        found: list[int] = []
        for at in range(0, len(words), JOINED_WORDS):
            some = words[at:at + JOINED_WORDS]
            ids = np.array(self.library.encode_batch_fast([" " + " ".join(some)], add_special_tokens=False)[0].ids)
            starts = np.flatnonzero(self.spaced[ids])
            # An added token that holds a space could arise between two words.
            found += np.diff(starts, append=len(ids)).tolist() if len(starts) == len(some) else self.lengths([" " + w for w in some])
        return found

    def count(self, texts: list[str]) -> list[int]:
        """Tokens of each text. Texts with an added token or loose spaces are encoded whole."""
        frequent, known, split, whole = self.frequent, self.recent.ready(), {}, []
        new: set[str] = set()
        for i, t in enumerate(texts):
            if LOOSE_SPACE.search(t) or any(a in t for a in self.added):
                whole.append(i)
            else:
                split[i] = words = t.split(" ")
                new.update(set(words[1:]).difference(frequent).difference(known))
        older = self.recent.older
        known |= {w: older[w] for w in new if w in older}
        new = [w for w in new if w not in known]
        here = dict(zip(new, self.word_lengths(new)))
        counts = dict(zip(whole, self.lengths([texts[i] for i in whole])))
        first = self.lengths([words[0] for words in split.values()])
        for (i, words), n in zip(split.items(), first):
            counts[i] = n + sum([frequent[w] if w in frequent else known[w] if w in known else here[w] for w in words[1:]])
        known |= {w: n for w, n in here.items() if len(w) <= LONGEST_WORD}
        return [counts[i] for i in range(len(texts))]


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``df`` with ``n_tokens``: the tokens of each whole text, without added special tokens.

    Null and empty texts have none. A column named ``n_tokens`` is replaced.
    """
    words = frequent_words(df, text)
    table = dict(zip(words, WordCounts(tokenizer).word_lengths(words)))
    sent, name = df.sparkSession.sparkContext.broadcast(table), shipped(df, tokenizer)

    def build():
        counts = WordCounts(SparkFiles.get(name), sent.value)
        return lambda texts: (counts.count(texts),)

    return with_scores(df, text, "n_tokens long", build)


def token_budget(df: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """Per document: its bytes in UTF-8, its tokens, and whether these exceed ``limit``."""
    counted = count_tokens(df.select("doc_id", "text"), tokenizer)
    return counted.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
