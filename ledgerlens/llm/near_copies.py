"""Near copies: documents whose sets of five-word shingles have a Jaccard similarity of 0.75 or more.

Similar sets must share one of their rarest shingles: at least one of the first quarter of either, in an
order that puts frequent shingles last. Sets that share such a shingle meet by it, in groups that end where
sizes are too far apart.

1. In every such group each set is compared with the smallest set of its size band and with the set next
   in size. That links nearly all near copies at a cost in proportion to the group.
2. Groups whose members are still apart, and that lie in no other such group, are compared in tiles of
   bounded size: bitmap signatures bound the overlap from above, and only pairs that could reach the limit
   go on. First each set gets one partner.
3. In groups in which a set had more, those that have any meet again with their shingles, and only links that
   join sets still apart leave a tile. So no step's rows grow with the square of a group.

All candidates are settled by exact intersection of sorted shingle arrays. Equal sets count once throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.batches import slices, texts_of
from ledgerlens.llm.components import components, merged
from ledgerlens.llm.hashed_words import SLICE, hashed_words, mixed
from ledgerlens.llm.stored import stored

WORDS = 5
BUCKETS = 1 << 17  # of shingle frequencies
WANTED_BITS = 1 << 26  # of the filter for documents whose sets are compared
LEAST_BITS, MOST_BITS = 512, 1 << 16  # of a signature
TILE, TILE_SHINGLES = 2048, 1 << 21  # sets of a group that meet in one tile, and shingles where those are needed
PLACES = np.array([pow(0xD6E8FEB86659FD93, k + 1, 1 << 64) for k in range(WORDS)], np.uint64)


def least_overlap(size: np.ndarray | int) -> np.ndarray | int:
    """Shingles that a set must share to be similar to any set of its size or larger."""
    return (3 * size + 3) // 4


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingles; a text of one to four words is one shingle."""
    words, first, _, _ = hashed_words(texts)
    runs = sum((words[k:len(words) - WORDS + 1 + k] * PLACES[k] for k in range(WORDS)), np.zeros(max(0, len(words) - WORDS + 1), np.uint64)) if len(words) >= WORDS else words[:0]
    runs = mixed(runs)
    for a, b in zip(first[:-1], first[1:]):
        if b - a >= WORDS:
            yield np.unique(runs[a:b - WORDS + 1])
        else:
            yield mixed((words[a:b] * PLACES[:b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a)) if b > a else words[:0]


def set_id(shingles: np.ndarray) -> int:
    """Names a set by its contents."""
    return int(mixed(mixed(shingles ^ np.uint64(0x5851F42D4C957F2D)).sum(keepdims=True, dtype=np.uint64) + np.uint64(len(shingles))).view(np.int64)[0])


def long_of(x: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(x, np.uint64).view(np.int64)


def place_of(doc_id: str) -> Column:
    """A document's bit in a bitmap of documents."""
    return F.pmod(F.xxhash64(doc_id), F.lit(WANTED_BITS))


def by_text(documents: DataFrame, schema: str, rows: Callable[[list, list[str]], dict | None], last: Callable[[], dict] | None = None, marked: Broadcast | None = None) -> DataFrame:
    """Rows made from slices of ``doc_id, text``; ``last`` adds a task's final rows. With a bitmap of ``marked`` places,
    texts of other documents are passed over."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if marked:
                at = batch.column("place").to_numpy()
                batch = batch.filter(pa.array((marked.value[at >> 3] >> (at & 7) & 1).astype(bool)))
            for part in slices(batch, "text", SLICE):
                yield pa.RecordBatch.from_pydict(rows(part.column("doc_id").to_pylist(), texts_of(part, "text")))
        if last:
            yield pa.RecordBatch.from_pydict(last())

    read = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return (read.withColumn("place", place_of("doc_id")) if marked else read).mapInArrow(run, schema)


def describe_sets(documents: DataFrame) -> DataFrame:
    """``doc_id, set, size, signature`` of every document, and rows without ``doc_id`` that count shingles by bucket."""
    seen = np.zeros(BUCKETS, np.int64)

    def rows(ids, texts):
        sets = list(shingle_sets(texts))
        np.add(seen, np.bincount((np.concatenate(sets) >> np.uint64(47)).astype(np.int64), minlength=BUCKETS), out=seen)
        return {"doc_id": pa.array(ids, pa.int64()), "set": [set_id(s) for s in sets], "size": [len(s) for s in sets], "bucket": pa.nulls(len(ids), pa.int64()), "signature": pa.array([signature(s) for s in sets], pa.binary())}

    def last():
        full = np.flatnonzero(seen)
        return {"doc_id": pa.nulls(len(full), pa.int64()), "set": pa.nulls(len(full), pa.int64()), "size": seen[full], "bucket": full, "signature": pa.nulls(len(full), pa.binary())}

    return by_text(documents, "doc_id long, set long, size long, bucket long, signature binary", rows, last)


def rare_shingles(documents: DataFrame, frequency: np.ndarray) -> DataFrame:
    """``shingle, set, size``: the rarest shingles of each set, of which similar sets share one."""
    sent = documents.sparkSession.sparkContext.broadcast(frequency)
    done: set[int] = set()

    def rows(ids, texts):
        shingle, name, size = [], [], []
        for s in shingle_sets(texts):
            key = set_id(s)
            if len(s) and key not in done:
                if len(done) > 200_000:
                    done.clear()
                done.add(key)  # copies read by the same task are posted once
                n = len(s) - least_overlap(len(s)) + 1
                shingle.append(s[np.lexsort((s, sent.value[(s >> np.uint64(47)).astype(np.int64)]))[:n]])
                name.append(np.full(n, key, np.int64))
                size.append(np.full(n, len(s), np.int32))
        return {"shingle": long_of(np.concatenate(shingle)), "set": np.concatenate(name), "size": np.concatenate(size)} if name else {"shingle": pa.array([], pa.int64()), "set": pa.array([], pa.int64()), "size": pa.array([], pa.int32())}

    return by_text(documents, "shingle long, set long, size int", rows)


def runs_of(keys: list[np.ndarray]) -> np.ndarray:
    """Where runs of equal keys start, and one past the last."""
    new = np.ones(len(keys[0]) + 1, bool)
    new[1:-1] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    return np.flatnonzero(new)


def in_whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted batches cut anew, so that no group of ``keys`` is split."""
    rest: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        same = np.logical_and.reduce([(c := batch.column(k).to_numpy()) == c[-1] for k in keys])
        cut = 0 if same.all() else int(np.flatnonzero(~same)[-1]) + 1
        if rest and any(rest[-1].column(k)[-1] != batch.column(k)[0] for k in keys):
            yield pa.Table.from_batches(rest)
            rest = []
        if cut:
            yield pa.Table.from_batches([*rest, batch.slice(0, cut)])
            rest = []
        rest.append(batch.slice(cut))
    if rest:
        yield pa.Table.from_batches(rest)


def with_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sets that share a shingle, sorted by size, each with two partners: the smallest set of its size
    band, and the set before it. A band ends where sets are too large to be similar to its smallest.

    A set that is too large to be similar to the one before it starts another group. ``shingle`` differs between
    groups: it is mixed with the size of the smallest set. A group of two gives one row without ``shingle``, as its
    only pair needs no other group; one of one set gives none. Rows may be split anywhere.
    """
    columns = {"shingle": pa.int64(), "set": pa.int64(), "size": pa.int32(), "hub": pa.int64(), "previous": pa.int64()}
    shingle = group = hub = hub_size = last = last_size = None
    early: list[tuple] = []  # rows of a group, until a third set comes

    def table(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({c: pa.array([r[i] for r in rows], t) for i, (c, t) in enumerate(columns.items())})

    for batch in batches:
        out: list[tuple] = []
        k, s, n = (batch.column(c).to_numpy() for c in ("shingle", "set", "size"))
        # Rows that are a group of their own are passed over at once.
        apart = (k[1:] != k[:-1]) | (n[:-1] < least_overlap(n[1:]))
        alone = np.ones(len(k), bool)
        alone[1:] &= apart
        alone[:-1] &= apart
        alone[:1] = alone[-1:] = False
        at = np.flatnonzero(~alone)
        for row in zip(k[at].tolist(), s[at].tolist(), n[at].tolist()):
            if row[0] != shingle or last_size < least_overlap(row[2]):
                shingle, hub, hub_size = row
                out.extend((None, *r[1:]) for r in early[1:])
                group, last = shingle ^ hub_size, hub
                early = [(group, hub, hub_size, hub, hub)]
            elif row[1] != last:  # else a copy that another task posted
                if hub_size < least_overlap(row[2]):
                    hub, hub_size = row[1:]
                early.append((group, *row[1:], hub, last))
                if len(early) != 2:
                    out.extend(early)
                    early = []
                last = row[1]
            last_size = row[2]
        yield table(out)
    yield table([(None, *r[1:]) for r in early[1:]])


def signature(shingles: np.ndarray) -> bytes:
    """A bit for each bucket with an odd number of shingles, in two to four times as many bits as shingles.

    Two sets differ in as many shingles at least as their signatures in bits.
    """
    width = min(max(2 << (len(shingles) - 1).bit_length(), LEAST_BITS), MOST_BITS) if len(shingles) else LEAST_BITS
    odd = np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1
    return np.packbits(odd.astype(bool)).tobytes()


def folded(bits: np.ndarray) -> np.ndarray:
    """Signatures of half the width, as if they had been made so."""
    half = bits.shape[-1] // 2
    return bits[..., :half] ^ bits[..., half:]


def compared_sets(documents: DataFrame, sets: DataFrame, wanted: DataFrame) -> DataFrame:
    """``set, shingles`` of the sets in ``wanted``, read from the texts once more.

    ``sets`` names one document of each set. A bitmap of fixed size tells tasks which documents may be needed, so
    that only their texts are cut into shingles; a join then settles it.
    """
    place = place_of("doc_id") + 1
    maps = sets.join(wanted, "set", "left_semi").groupBy(F.bitmap_bucket_number(place).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(WANTED_BITS // 8, np.uint8)
    for r in maps.collect():
        bits[(r.part - 1) * 4096:r.part * 4096] = np.frombuffer(r.bits, np.uint8)
    done: set[int] = set()

    def rows(ids, texts):
        found = {}
        for s in shingle_sets(texts):
            key = set_id(s)
            if len(s) and key not in done:
                if len(done) > 200_000:
                    done.clear()
                done.add(key)
                found[key] = s
        return {"set": pa.array(list(found), pa.int64()), "shingles": pa.array([long_of(s) for s in found.values()], pa.list_(pa.int64()))}

    made = by_text(documents, "set long, shingles array<long>", rows, marked=documents.sparkSession.sparkContext.broadcast(bits))
    return made.join(wanted, "set", "left_semi").dropDuplicates(["set"])


def too_different(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Pairs whose signatures rule out that they are similar."""
    most = (size_a + size_b - np.bitwise_count(a ^ b).sum(-1, dtype=np.int64)) // 2
    return 7 * most < 3 * (size_a + size_b)  # 100 * overlap < 75 * (sizes - overlap)


def joined(pairs: DataFrame, sets: DataFrame, columns: list[str]) -> DataFrame:
    """``pairs`` with ``columns`` of both their sets, named with ``_a`` and ``_b``."""
    for side in ("a", "b"):
        pairs = pairs.join(sets.select(F.col("set").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in columns]), side)
    return pairs


def filtered(pairs: DataFrame, columns: list[str], test: Callable[..., bool]) -> DataFrame:
    """The pairs ``a, b`` for which ``test`` holds, given ``columns`` of both sides. Binary ones become arrays."""
    def value(column: pa.Array, i: int):
        return np.frombuffer(column[i].as_buffer(), np.uint64) if pa.types.is_binary(column.type) else column[i].as_py()

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [batch.column(f"{c}_{side}") for c in columns for side in ("a", "b")]
            good = [test(*(value(x, i) for x in sides)) for i in range(batch.num_rows)]
            yield batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))

    return pairs.mapInArrow(keep, "a long, b long")


def may_be_similar(bits_a: np.ndarray, bits_b: np.ndarray, size_a: int, size_b: int) -> bool:
    while len(bits_a) > len(bits_b):
        bits_a = folded(bits_a)
    while len(bits_b) > len(bits_a):
        bits_b = folded(bits_b)
    return min(size_a, size_b) >= least_overlap(max(size_a, size_b)) and not too_different(bits_a, bits_b, size_a, size_b)


def similar_pairs(documents: DataFrame, sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``a, b`` of set names whose sets are similar, by exact intersection."""
    compared = stored(compared_sets(documents, sets, pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct()), "compared-sets")
    both = joined(pairs, compared, ["shingles"])
    sized = both.select("a", "b", F.size(F.array_intersect("shingles_a", "shingles_b")).alias("common"), (F.size("shingles_a") + F.size("shingles_b")).alias("sizes"))
    return sized.where("100 * common >= 75 * (sizes - common)").select("a", "b")


def likely_partners(table: pa.Table) -> Iterator[tuple[int, int, Iterator[tuple[int, np.ndarray]]]]:
    """For every tile in ``table`` its first row, the row after its last, and each row with the later rows that are of
    another component and may be similar by size and signature."""
    keys = [table.column(c).to_numpy() for c in ("shingle", "low", "high")]
    name, size, part, own = (table.column(c).to_numpy() for c in ("set", "size", "component", "block"))
    size, signatures = size.astype(np.int64), table.column("signature").to_pylist()
    width = np.array([len(x) for x in signatures])
    # Signatures of one width in one array, as they are and folded, and each row's place in it.
    bits, place = {}, np.zeros(len(name), np.int64)
    for w in np.unique(width).tolist():
        rows = np.flatnonzero(width == w)
        place[rows] = np.arange(len(rows))
        full = np.frombuffer(b"".join([signatures[i] for i in rows]), np.uint64).reshape(len(rows), -1)
        bits[w] = full, folded(full)

    def partners(a: int, b: int) -> Iterator[tuple[int, np.ndarray]]:
        low, high = keys[1][a], keys[2][a]
        for i in range(a, b - 1):
            if own[i] != low and own[i] != high:
                continue
            # Sorted by size, so the others are as large or larger, and have signatures as wide or wider.
            end = a + np.searchsorted(size[a:b], size[i] * 4 // 3, "right")
            wider = min(end, a + np.searchsorted(width[a:b], width[i], "right"))
            for start, stop, fold in ((i + 1, wider, 0), (max(wider, i + 1), end, 1)):
                if start >= stop:
                    continue
                j = np.arange(start, stop)
                other = bits[int(width[start])][fold][place[start]:place[start] + len(j)]
                mine = bits[int(width[i])][0][place[i]]
                j = j[(part[j] != part[i]) & ((own[j] != own[i]) | (low == high)) & ~too_different(mine, other, size[i], size[j])]
                if len(j):
                    yield i, j

    edges = runs_of(keys).tolist()
    for a, b in zip(edges[:-1], edges[1:]):
        yield a, b, partners(a, b)


def single_partners(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each set of a tile one partner ``b``, or two; a row with the shingle and null follows if there were more."""
    for table in in_whole_groups(batches, ["shingle", "low", "high"]):
        name = table.column("set").to_numpy()
        for first, _, partners in likely_partners(table):
            rows, complete = [], True
            for i, j in partners:
                rows.append((name[i], name[j[0]]))
                complete = complete and len(j) == 1
            if not complete:
                rows.append((table.column("shingle")[first].as_py(), None))
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], ["a", "b"])


def with_any_partner(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The shingle ``a`` of each tile with the sets ``b`` that have a partner there."""
    for table in in_whole_groups(batches, ["shingle", "low", "high"]):
        some = np.zeros(table.num_rows, bool)
        for _, _, partners in likely_partners(table):
            for i, j in partners:
                some[i] = some[j] = True
        yield pa.RecordBatch.from_arrays([pa.array(table.column(c).to_numpy()[some]) for c in ("shingle", "set")], ["a", "b"])


class Forest:
    """Which components a task has joined so far."""

    def __init__(self):
        self.above: dict[int, int] = {}

    def root(self, x: int) -> int:
        while x in self.above:
            x = self.above[x]
        return x


def links_in_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between similar sets, by exact intersection of their ``shingles``.

    Only links that join components still apart for this task leave it, so there are fewer of them than sets.
    """
    forest, refuted = Forest(), set()
    for table in in_whole_groups(batches, ["shingle", "low", "high"]):
        lists = table.column("shingles").combine_chunks()
        values, ends = lists.values.to_numpy(), lists.offsets.to_numpy()
        name, part = table.column("set").to_pylist(), table.column("component").to_pylist()
        links = []
        for _, _, partners in likely_partners(table):
            for i, js in partners:
                mine = values[ends[i]:ends[i + 1]]
                for j in js.tolist():
                    a, b, pair = forest.root(part[i]), forest.root(part[j]), (name[i], name[j])
                    if a == b or pair in refuted:
                        continue
                    other = values[ends[j]:ends[j + 1]]
                    common = len(np.intersect1d(mine, other, assume_unique=True))
                    if 100 * common >= 75 * (len(mine) + len(other) - common):
                        forest.above[max(a, b)] = min(a, b)
                        links.append(pair)
                    else:
                        if len(refuted) > 500_000:
                            refuted.clear()
                        refuted.add(pair)
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])


def outermost(groups: DataFrame) -> DataFrame:
    """``shingle`` of the groups in ``shingle, set, n`` that aren't seen to lie in another.

    Of a set's groups, larger ones come first. If all members of a group have the same group just before
    it, or the same first one, then that one holds all its pairs.
    """
    order = Window.partitionBy("set").orderBy(F.desc("n"), "shingle")
    placed = groups.select("shingle", F.lag("shingle").over(order).alias("before"), F.first("shingle").over(order).alias("top"))
    limits = placed.groupBy("shingle").agg(F.min("before").alias("a"), F.max("before").alias("b"), F.count_if(F.col("before").isNull()).alias("tops"), F.min("top").alias("c"), F.max("top").alias("d"))
    return limits.where("not (tops = 0 and (a = b or c = d))").select("shingle")


def in_tiles(members: DataFrame, contents: DataFrame, load: Column, room: int, run: Callable) -> DataFrame:
    """``a, b`` that ``run`` finds in tiles of the groups by ``shingle`` of ``members``.

    Groups with more than ``room`` in sum of ``load`` are dealt into blocks, and every two blocks meet in a tile.
    ``contents`` has the wide columns of each set, which are added once the tiles are known and so move only once.
    """
    blocks = members.groupBy("shingle").agg(F.ceil(F.sum(load) / room).cast("int").alias("blocks"))
    dealt = members.join(blocks, "shingle").withColumn("block", F.pmod(F.xxhash64("set"), F.col("blocks")).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")).drop("blocks", "other")
    return tiles.join(contents, "set").repartition("shingle", "low", "high").sortWithinPartitions("shingle", "low", "high", "size", "set").mapInArrow(run, "a long, b long")


def open_groups(groups: DataFrame, parts: DataFrame) -> DataFrame:
    """Members of groups by shingle that aren't all connected yet: ``shingle, size, set, component``."""
    known = groups.where("shingle is not null").select("shingle", "set", "size").join(parts.withColumnRenamed("node", "set"), "set", "left").withColumn("component", F.coalesce("component", "set"))
    apart = known.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.count("*").alias("n")).where("low <> high and n > 2")
    inner = known.select("shingle", "set").join(apart.select("shingle", "n"), "shingle")
    return known.join(outermost(inner), "shingle", "left_semi").select("shingle", "size", "set", "component")


def last_links(documents: DataFrame, sets: DataFrame, members: DataFrame) -> DataFrame:
    """All links that are missing between components in the groups of ``members``, and no more than join them."""
    signatures = sets.select("set", "signature")
    marked = in_tiles(members, signatures, F.lit(1), TILE, with_any_partner).distinct().select(F.col("a").alias("shingle"), F.col("b").alias("set"))
    wanted = stored(marked, "sets-with-partners")
    shingles = stored(compared_sets(documents, sets, wanted.select("set").distinct()), "compared-sets")
    left = members.join(wanted, ["shingle", "set"], "left_semi")
    return in_tiles(left, shingles.join(signatures, "set"), F.col("size"), TILE_SHINGLES, links_in_tiles).distinct()


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """One row per document: ``doc_id, n_shingles, component_id``, the least id reachable by links.

    Words have A-Z lower-cased and end at space, tab or line breaks. Texts of one to four words are one
    shingle; null, empty and blank texts have none and are linked with nothing. Rows that repeat a
    ``doc_id`` give one row each.
    """
    facts = stored(describe_sets(documents), "shingle-sets")
    frequency = np.zeros(BUCKETS, np.int64)
    for r in facts.where("bucket is not null").groupBy("bucket").agg(F.sum("size").alias("n")).collect():
        frequency[r.bucket] = r.n
    rare = rare_shingles(documents, frequency).repartition("shingle").sortWithinPartitions("shingle", "size", "set")
    groups = stored(rare.mapInArrow(with_partners, "shingle long, set long, size int, hub long, previous long"), "shared-shingles")
    sets = stored(facts.where("size > 0 and bucket is null").select("set", "size", "signature", "doc_id").dropDuplicates(["set"]), "signatures")
    pairs = groups.select(F.explode(F.array("hub", "previous")).alias("a"), F.col("set").alias("b")).where("a <> b").distinct()
    likely = stored(filtered(joined(pairs, sets, ["signature", "size"]), ["signature", "size"], may_be_similar), "near-pairs")
    parts = stored(components(similar_pairs(documents, sets, likely)), "near-components")
    members = stored(open_groups(groups, parts), "open-groups")
    partners = stored(in_tiles(members, sets.select("set", "signature"), F.lit(1), TILE, single_partners).distinct(), "near-pairs")
    if partners.take(1):
        parts = stored(merged(parts, similar_pairs(documents, sets, partners.where("b is not null"))), "near-components")
        groups = groups.join(partners.where("b is null").select(F.col("a").alias("shingle")), "shingle", "left_semi")
        members = stored(open_groups(groups, parts), "open-groups")
        parts = merged(parts, stored(last_links(documents, sets, members), "near-links"))
    found = facts.where("bucket is null").select("doc_id", "set", "size").join(parts.withColumnRenamed("node", "set"), "set", "left")
    found = found.withColumn("component", F.coalesce("component", "set"))
    least = found.where("size > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    return found.join(least, "component", "left").select("doc_id", F.col("size").alias("n_shingles"), F.when(F.col("size") > 0, F.col("least")).otherwise(F.col("doc_id")).alias("component_id"))


def drop_near_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without near copies: of each group the document with the least id stays."""
    groups = near_copy_groups(documents)
    lost = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return documents.join(lost, "doc_id", "left_anti").select(*[F.col(f"`{c}`") for c in documents.columns])
