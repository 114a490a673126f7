"""Byte-pair encoding and decoding of whole texts with the vocabulary file of a byte-level tokenizer.

Encoding merges the symbols of each pre-token in the order of merge ranks: a priority queue holds the
ranks of adjacent pairs over a doubly linked list of symbols, and entries whose pair has changed
since are skipped. Decoding concatenates the vocabulary's byte strings. Workers remember the ids of
words they have met, up to a fixed number of words, so common words are merged once.
"""

from __future__ import annotations

import json
import re
from functools import cache
from heapq import heapify, heappop, heappush
from struct import pack

import numpy as np
import regex
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.batches import Remembered, with_scores

# The split of byte-level BPE vocabularies: contractions, letters, digits, other signs, white space.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# A space before white space or the end. Without one, every space starts a pre-token.
LOOSE_SPACE = re.compile(r" (?:\s|$)")
GONE = (1 << 20) - 1  # no id is as high


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, to that byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class BytePairs:
    """A byte-level BPE vocabulary read from a tokenizer's JSON file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, pre = spec["model"], spec["pre_tokenizer"] or {}
        if model["type"] != "BPE" or pre.get("type") != "ByteLevel" or pre.get("add_prefix_space") or spec["normalizer"] or model.get("ignore_merges"):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary")
        added = spec["added_tokens"]
        if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in added):
            raise ValueError(f"{path} has added tokens that take in their surroundings")
        letters, vocab = byte_letters(), model["vocab"]
        self.start = [vocab[c] for c, _ in sorted(letters.items(), key=lambda x: x[1])]
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        self.ranks = {vocab[a] << 20 | vocab[b]: rank for rank, (a, b) in enumerate(pairs)}
        self.merged = [vocab[a + b] for a, b in pairs]
        strings = vocab | {t["content"]: t["id"] for t in added}
        self.strings = [b""] * (max(strings.values()) + 1)
        for token, i in strings.items():
            self.strings[i] = bytes(letters[c] for c in token) if all(c in letters for c in token) else token.encode()
        self.added = {t["content"]: pack("<I", t["id"]) for t in added}
        self.split_added = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if added else None
        self.words = Remembered()  # a word that follows a space -> ids of the space and the word
        self.tokens = Remembered(200_000)  # a pre-token -> its ids

    def merge(self, data: bytes) -> list[int]:
        """Ids of one pre-token."""
        rank_of, merged = self.ranks.get, self.merged
        symbols = [self.start[b] for b in data]
        n = len(symbols)
        symbols.append(GONE)  # ends the list on either side, and never pairs
        after, before = list(range(1, n + 2)), [n, *range(n)]
        # Rank and place in one number: the lowest rank first, ties from the left.
        queue = [r << 32 | i for i in range(n) if (r := rank_of(symbols[i] << 20 | symbols[i + 1])) is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            i, rank = entry & 0xFFFFFFFF, entry >> 32
            j = after[i]
            if rank_of(symbols[i] << 20 | symbols[j]) != rank:
                continue  # stale: the pair at this place has changed
            symbols[i] = s = merged[rank]
            symbols[j] = GONE
            after[i] = k = after[j]
            before[k] = i
            if (r := rank_of(s << 20 | symbols[k])) is not None:
                heappush(queue, r << 32 | i)
            if (r := rank_of(symbols[before[i]] << 20 | s)) is not None:
                heappush(queue, r << 32 | before[i])
        return [s for s in symbols if s != GONE]

    def pre_token(self, token: str) -> bytes:
        ids = self.tokens.get(token)
        if ids is None:
            merged = self.merge(token.encode("utf-8", "surrogatepass"))
            ids = pack(f"<{len(merged)}I", *merged)
            self.tokens.put(token, ids)
        return ids

    def plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if LOOSE_SPACE.search(text):
            return b"".join(map(self.pre_token, PRE_TOKEN.findall(text)))
        first, *words = text.split(" ")
        known, long = self.words.ready(), {}
        for w in set(words).difference(known):
            ids = self.words.older.get(w)
            if ids is None:
                # A word of letters is one pre-token; others are split.
                ids = self.pre_token(" " + w) if w.isalpha() else b"".join(map(self.pre_token, PRE_TOKEN.findall(" " + w)))
            (known if len(w) <= self.words.longest else long)[w] = ids
        ids = [known[w] if w in known else long[w] for w in words] if long else map(known.__getitem__, words)
        return b"".join([*map(self.pre_token, PRE_TOKEN.findall(first)), *ids])

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, one after the other."""
        if not text:
            return b""
        if self.split_added and any(t in text for t in self.added):
            return b"".join(self.added.get(x) or self.plain(x) for x in self.split_added.split(text) if x)
        return self.plain(text)

    def decode(self, ids: bytes) -> str:
        strings = self.strings
        return b"".join([strings[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


@cache
def vocabulary(path: str) -> BytePairs:
    return BytePairs(path)


def shipped(df: DataFrame, path: str) -> str:
    """Send the vocabulary file to the executors; returns the name they find it under."""
    df.sparkSession.sparkContext.addFile(path)
    return path.rsplit("/", 1)[-1]


def encode_texts(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``df`` with ``ids`` (binary: little-endian unsigned 32-bit token ids of the whole text).

    Null and empty texts have no ids. Added tokens found in a text get their own ids. Other columns
    pass through; a column named ``ids`` is replaced.
    """
    name = shipped(df, tokenizer)

    def build():
        pairs = vocabulary(SparkFiles.get(name))
        return lambda texts: ([pairs.encode(t) for t in texts],)

    return with_scores(df, text, "ids binary", build)


def round_trip(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """``df`` with ``ids`` as in ``encode_texts`` and ``decoded``, the text read back from those ids.

    Both come from one pass. Texts that decode to something else than they were show a vocabulary
    that can't hold them.
    """
    name = shipped(df, tokenizer)

    def build():
        pairs = vocabulary(SparkFiles.get(name))

        def both(texts):
            ids = [pairs.encode(t) for t in texts]
            return ids, [pairs.decode(i) for i in ids]

        return both

    return with_scores(df, text, "ids binary, decoded string", build)


def n_tokens(ids: Column) -> Column:
    return (F.length(ids) / 4).cast("long")


def token_digests(df: DataFrame, tokenizer: str) -> DataFrame:
    """Per document: token count, and digests of its ids and of the text decoded from them."""
    trip = round_trip(df.select("doc_id", "text"), tokenizer)
    return trip.select("doc_id", n_tokens(trip.ids).alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(trip.decoded.cast("binary"), 256).alias("decoded_sha256"))
