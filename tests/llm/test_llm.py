"""The training-data operators against brute force, exact round trips and held-out accuracy.

All texts are made up for these tests; insults stand in for toxic language.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlens.llm import byte_pairs, components, exact_copies, languages, markov, mixing, near_copies, pivot_index, token_counts, toxicity
from ledgerlens.llm.frequent import most_frequent

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
ODD = ["", None, " ", "a", "a  b \n c ", "x <|endoftext|>  y", "it's we'LL 12³ ½", "日本語 🎉", "é" * 5000, "\x1c a\x1d\x85b", "same text here", "same text here"]


def documents(spark, texts, **more):
    rows = [(i, t, more.get("lang", ["en"])[i % len(more.get("lang", ["en"]))], f"s{i % 3}" if i % 5 else None, None) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCUMENTS).withColumn("score", F.lit("clash")).withColumn("ids", F.lit("clash"))


def prose(rng, syllables, n):
    return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(n))


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], DOCUMENTS)


def test_encoding_equals_the_library(spark, empty):
    library = Tokenizer.from_file(VOCABULARY)
    for r in byte_pairs.round_trip(documents(spark, ODD), VOCABULARY).collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        assert np.frombuffer(r.ids, "<u4").tolist() == ids
        assert r.decoded == library.decode(ids, skip_special_tokens=False) == (r.text or "")
    assert byte_pairs.token_digests(empty, VOCABULARY).collect() == []


def test_token_counts_equal_the_library(spark, empty):
    library = Tokenizer.from_file(VOCABULARY)
    counted = {r.doc_id: r for r in token_counts.token_budget(documents(spark, ODD), VOCABULARY).collect()}
    for i, t in enumerate(ODD):
        n = len(library.encode(t or "", add_special_tokens=False).ids)
        assert (counted[i].n_tokens, counted[i].n_bytes, counted[i].over_limit) == (n, len((t or "").encode()), n > 512)
    assert token_counts.token_budget(empty, VOCABULARY).collect() == []


def test_exact_copies(spark, empty):
    texts = ODD + ["hot"] * 50
    groups: dict = {}
    for i, t in enumerate(texts):
        groups.setdefault(t or "", []).append(i)
    table = documents(spark, texts)
    for r in exact_copies.copy_groups(table).collect():
        own = groups[texts[r.doc_id] or ""]
        assert (r.keep_id, r.group_size, r.kept) == (max(own), len(own), r.doc_id == max(own))
        assert r.text_sha256 == hashlib.sha256((texts[r.doc_id] or "").encode()).hexdigest()
    twice = table.union(table)
    assert sorted(r.doc_id for r in exact_copies.drop_copies(twice).collect()) == sorted(max(g) for g in groups.values())
    assert exact_copies.copy_groups(empty).collect() == [] and exact_copies.drop_copies(empty).columns == empty.columns


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    found = dict(components.components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)}


def test_later_links_merge_components(spark):
    links = lambda rows: spark.createDataFrame(rows, "a long, b long")
    parts = components.components(links([(1, 2), (2, 3), (5, 6), (8, 9)]))
    found = components.merged(parts, links([(3, 6), (9, 20), (30, 31), (1, 3)])).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 1), (5, 1), (6, 1), (8, 8), (9, 8), (20, 8), (30, 30), (31, 30)]
    assert sorted(map(tuple, components.merged(parts, links([])).collect())) == sorted(map(tuple, parts.collect()))


def word_sets(texts):
    out = []
    for t in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or ""))
        out.append({tuple(words[i:i + 5]) for i in range(len(words) - 4)} if len(words) >= 5 else {tuple(words)} - {()})
    return out


def test_near_copies_equal_brute_force(spark, empty, monkeypatch):
    monkeypatch.setattr(near_copies, "TILE", 8)
    rng, texts = random.Random(3), list(ODD) + ["Same TEXT\there"]
    for _ in range(12):
        base = prose(rng, "ab ba do ri te lo".split(), rng.randint(6, 150)).split(" ")
        for _ in range(rng.randint(1, 12)):
            copy = list(base)
            for _ in range(rng.randint(0, 1 + len(copy) // 25)):
                copy[rng.randrange(len(copy))] = "zz" + str(rng.random())
            texts.append(" ".join(copy))
    sets, parent = word_sets(texts), list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]):
                a, b = parent[i], parent[j]
                parent = [min(a, b) if p in (a, b) else p for p in parent]
    table = documents(spark, texts)
    found = near_copies.near_copy_groups(table).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == {i: (len(s), parent[i]) for i, s in enumerate(sets)}
    assert {r.doc_id for r in near_copies.drop_near_copies(table).collect()} == set(parent)
    assert near_copies.near_copy_groups(empty).collect() == []


def test_near_copies_with_odd_ids(spark):
    texts = [" ".join(f"w{k}x{i}" for i in range(40)) for k in range(3)]
    rows = [(5, texts[0]), (5, texts[1]), (5, texts[1]), (None, texts[2]), (-8, texts[2] + " z"), (9, texts[1] + " z"), (None, texts[0] + " z"), (None, None)]
    found = near_copies.near_copy_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, found)) == Counter([(5, 36, 5)] * 3 + [(None, 36, -8), (-8, 37, -8), (9, 37, 5), (None, 37, 5), (None, 0, None)])


def test_only_wanted_texts_are_cut_into_shingles(spark):
    texts = ["a b c d e f", "g h i j k l", "a b c d e f"]
    sets = [near_copies.set_id(s) for s in near_copies.shingle_sets(texts)]
    table = documents(spark, texts)
    wanted = spark.createDataFrame([(sets[0],)], "set long")
    for doc_id, n in ((0, 1), (2, 1), (1, 0), (77, 0)):
        named = spark.createDataFrame([(sets[0], doc_id), (sets[1], 1)], "set long, doc_id long")
        assert near_copies.compared_sets(table, named, wanted).count() == n


def test_sets_of_distant_sizes_form_no_group():
    rows = {"shingle": [5] * 8 + [9, 9], "set": list(range(1, 11)), "size": [10, 20, 40, 50, 90, 100, 110, 130, 10, 12]}
    batch = pa.RecordBatch.from_pydict({c: pa.array(v, pa.int32() if c == "size" else pa.int64()) for c, v in rows.items()})
    for cut in range(11):
        groups: dict = {}
        for out in near_copies.with_partners(iter([batch.slice(0, cut), batch.slice(cut)])):
            for r in out.to_pylist():
                groups.setdefault(r["shingle"], []).append((r["set"], r["hub"], r["previous"]))
        assert groups.pop(None) == [(4, 3, 3), (10, 9, 9)]
        assert list(groups.values()) == [[(5, 5, 5), (6, 5, 5), (7, 5, 6), (8, 8, 7)]]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(rng.normal(size=(600, 16)))] + [(600 + i, [1.0] * 16) for i in range(30)]
    odd = [(900, None), (950, [0.0] * 16), (1000, [float("nan")] * 16), (1050, [None] * 16), (1100, []), (1150, [1.0])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    x = np.array([v for _, v in rows], np.float32).astype(float)
    exact = {}
    for q in range(0, 630, 50):
        cosine = (x * x[q]).sum(1) / np.sqrt((x * x).sum(1) * (x[q] * x[q]).sum())
        exact[q] = [i for i in np.lexsort((np.arange(630), -cosine)) if i != q][:5]
    found: dict = {}
    for r in pivot_index.nearest_vectors(table, F.col("vec_id") % 50 == 0, reranked=0.6).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    assert found.keys() == exact.keys()
    assert sum(len(set(found[q]) & set(exact[q])) for q in exact) >= 0.9 * 5 * len(exact)
    assert found[600] == [601, 602, 603, 604, 605]
    often = spark.createDataFrame([(i, [1.0, i / 10]) for i in range(12)] * 6, "vec_id long, embedding array<float>")
    assert [r.vec_id for r in pivot_index.nearest_vectors(often, F.col("vec_id") == 0).orderBy("rank").collect()] == [1, 2, 3, 4, 5]
    assert pivot_index.nearest_vectors(table.limit(0), F.lit(True)).collect() == []


def test_footrule_holds_the_largest_distance():
    n = pivot_index.PIVOTS
    orders = np.array([np.arange(n), np.arange(n)[::-1], np.random.default_rng(1).permutation(n)], np.int16).T.copy()
    far = pivot_index.footrule(orders, orders[:, 0], np.empty_like(orders))
    assert far.dtype == np.uint16
    assert far.tolist() == np.abs(orders.astype(int) - np.arange(n)[:, None]).sum(0).tolist() and far[1] == n * n // 2


def test_recall_over_many_blocks(spark, monkeypatch):
    monkeypatch.setattr(pivot_index, "BLOCK", 256)
    x = np.random.default_rng(3).normal(size=(3000, 32)).astype(np.float32)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    unit = x / np.linalg.norm(x, axis=1)[:, None]
    found = pivot_index.nearest_vectors(table, F.col("vec_id") % 50 == 0).collect()
    exact = {(q, int(i)) for q in range(0, 3000, 50) for i in [j for j in np.argsort(-(unit @ unit[q])) if j != q][:5]}
    assert len(found) == 300 and len({(r.query_id, r.vec_id) for r in found} & exact) >= 0.9 * 300


def test_raking_meets_the_targets(spark, empty):
    rng = random.Random(1)
    table = documents(spark, [prose(rng, ["ba", "du"], 20 + 30 * (i % 4)) + (" | " if i % 3 else "") for i in range(300)] + [None, ""], lang=["en", "en", "de", "fr", None])
    plan = mixing.mixing_plan(table).toPandas()
    assert len(plan) == 302 and plan.mix_probability.between(0, 1).all() and not plan[plan.text.isna() | (plan.text == "")].sampled.any()
    plan["tokens"] = plan.text.fillna("").map(lambda t: len(re.split("[ \n]", t)) if t else 0)
    for margin in ("source", "lang"):
        sums = plan.assign(now=plan.tokens, mixed=plan.tokens * plan.mix_probability).fillna({margin: "unknown"}).groupby(margin)[["now", "mixed"]].sum()
        assert np.allclose(sums.mixed / sums.mixed.sum(), sums.now ** 0.8 / (sums.now ** 0.8).sum(), atol=1e-3)
    assert mixing.mixing_plan(empty).collect() == []


def test_rare_sources_do_not_shrink_the_sample(spark):
    rows = [(i, "word " * 99 + str(i), "en", "rare" if i == 0 else f"s{i % 2}", None) for i in range(3000)]
    plan = mixing.mixing_plan(spark.createDataFrame(rows, DOCUMENTS)).toPandas().set_index("doc_id")
    assert plan.mix_probability[0] == 1 and np.allclose(plan.mix_probability[1:], 1499 / 2999, atol=1e-3)
    assert abs(plan.sampled.mean() - 0.5) < 0.05


@pytest.mark.parametrize("frequent", [5, 400_000])
def test_likelihoods(spark, empty, frequent):
    rng = random.Random(2)
    texts = ODD + [prose(rng, [["ka", "ko", "ki"], ["su", "se", "so"]][i % 2], 30) for i in range(60)]
    words = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")) + [None] for t in texts]
    counts: dict = {}
    for i, own in enumerate(words):
        for w in own if i % 4 else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in markov.score_texts(documents(spark, texts), F.col("doc_id") % 4 == 0, 3, frequent).collect():
        base = sum(math.log10((counts.get(w, 0) + 1) / (total + len(counts) + 1)) for w in words[r.doc_id])
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(words[r.doc_id]), sum(w in counts for w in words[r.doc_id]), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert markov.score_texts(empty, F.lit(False)).collect() == []


def test_first_training_rounds_read_every_text(spark):
    table = documents(spark, [f"text {i}" for i in range(300)])
    read = [{r.doc_id for r in part.select("doc_id").collect()} for part in markov.training_slices(table)]
    assert len(read) == markov.ROUNDS and set().union(*read) == set(range(300)) and sum(map(len, read)) == 300
    larger = documents(spark, [f"text {i}" for i in range(6000)])
    assert read == [{r.doc_id for r in part.where("doc_id < 300").collect()} for part in markov.training_slices(larger)]


def test_forward_recursion_equals_all_paths():
    rng = np.random.default_rng(4)
    model = markov.Markov(*(x / x.sum(-1, keepdims=True) for x in (rng.random(2), rng.random((2, 2)))), rng.random((3, 2)))
    seen = np.array([0, 2, 1, 1])
    paths = sum(model.first[a] * model.moves[a, b] * model.moves[b, c] * model.moves[c, d] * np.prod(model.emits[seen, [a, b, c, d]]) for a, b, c, d in np.ndindex(2, 2, 2, 2))
    assert np.allclose(model.log10(seen, np.array([0, 4])), np.log10(paths))


def test_languages_of_held_out_texts(spark, empty):
    rng = random.Random(6)
    speech = {"aa": ["tha", "ing", "er"], "bb": ["sch", "ung", "ü"], "cc": ["ción", "ez", "ra"]}
    texts = [prose(rng, list(speech.values())[i % 3], 40) for i in range(150)] + ["123 ½ ² !!", "", None]
    table = documents(spark, texts, lang=list(speech))
    model = languages.fit_languages(table.where("doc_id % 5 > 0"))
    found = {r.doc_id: r for r in languages.predict_language(table, model).collect()}
    assert all(found[i].lang_pred == list(speech)[i % 3] and 0.9 < found[i].score <= 1 for i in range(0, 150, 5))
    assert [found[i].lang_pred for i in (150, 151, 152)] == ["und"] * 3
    assert languages.predict_language(table, languages.fit_languages(empty)).select("lang_pred").distinct().collect() == [("und",)]


def plain_code_length(learned, text):
    """Bits of ``text`` after ``learned`` texts, byte by byte with plain dictionaries."""
    padded = [b"   " + t.lower().encode() for t in [*learned, text]]
    followed = defaultdict(Counter)
    for data in padded[:-1]:
        for i in range(3, len(data)):
            for k in range(4):
                followed[data[i - k:i]][data[i]] += 1
    bits, data = 0.0, padded[-1]
    for i in range(3, len(data)):
        for k in (3, 2, 1, 0, None):
            if k is None:
                bits += 8
            elif seen := followed.get(data[i - k:i]):
                if data[i] in seen:
                    bits += np.log2((seen.total() + len(seen)) / seen[data[i]])
                    break
                bits += np.log2((seen.total() + len(seen)) / len(seen))
    return bits


def test_code_lengths_equal_those_of_plain_trees(spark):
    speech = {"el": ["και ", "το ", "θάλασσα "], "ru": ["и ", "море ", "это "], "uk": ["і ", "море ", "це "], "ja": ["海", "は", "です"]}
    rng = random.Random(2)
    texts = ["".join(rng.choices(speech[x], k=30)) for _ in range(20) for x in speech]
    model = languages.fit_languages(documents(spark, texts, lang=list(speech)))
    assert model.languages == sorted(speech)
    for text in [texts[0], texts[2].upper().lower(), "море kai 12", "x", ""]:
        plain = [plain_code_length(texts[list(speech).index(x)::4], text) for x in model.languages]
        assert np.allclose(model.bits(languages.runs_of(text)), plain, atol=0.01 * len(text.encode()) + 1e-9)


def test_most_frequent_rows_of_counts(spark):
    counts = spark.createDataFrame([(i, 1 + 1000 // (i + 1)) for i in range(500)], "word long, n long")
    kept = {r.word for r in most_frequent(counts, 50).collect()}
    assert 40 <= len(kept) <= 50 and kept == set(range(len(kept)))
    assert most_frequent(counts, 500).count() == 500 and most_frequent(counts, 0).count() == 0
    assert most_frequent(counts.limit(0), 5).count() == 0


def test_toxicity_of_held_out_texts(spark, empty):
    rng, texts, labels = random.Random(9), [], []
    for i in range(300):
        words = prose(rng, ["ther", "ing", "an", "of", "re"], 40).split(" ")
        if i % 3 == 0:
            for w in ("blockhead", "scoundrel", "nitwit"):
                words.insert(rng.randrange(40), w)
        texts.append(" ".join(words))
        labels.append((i, int(i % 3 == 0)))
    table = documents(spark, texts + ["you are a blokchead, a scoundrell and a nitwit", None, ""])
    labelled = spark.createDataFrame(labels + [(5, None)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(table, labelled.where("doc_id % 5 > 0"))
    assert {"blockhead", "scoundrel", "nitwit"} <= set(model.terms)
    found = {r.doc_id: r.toxicity for r in toxicity.score_toxicity(table, model).collect()}
    assert all((found[i] >= 0.5) == (i % 3 == 0) for i in range(0, 300, 5))
    assert found[300] >= 0.5 > found[301] == found[302]
    assert toxicity.score_toxicity(table, toxicity.fit_toxicity(empty, labelled)).where("toxicity >= 0.5").count() == 0


def test_rare_languages_have_toxic_terms(spark):
    words = ["blockhead"] * 2980 + ["cornichon"] * 20 + ["day"] * 2900 + ["jour"] * 100
    texts = [f"a{i} {w} b{i}" for i, w in enumerate(words)]
    labels = spark.createDataFrame([(i, int(i < 3000)) for i in range(6000)], "doc_id long, toxic int")
    model = toxicity.fit_toxicity(documents(spark, texts), labels)
    assert any("cornichon".startswith(t.rstrip("*")) for t in model.terms)


def test_misspellings_and_quotation():
    lexicon = toxicity.Lexicon(["idiot", "scoundr*"])
    assert [lexicon.match(w) for w in ("idiot", "idoit", "idio", "iidiot", "idiots", "adiot", "scoundrels", "idle", "")] == [1, 0, 0.6, 0.6, 0.6, 0, 1, 0, 0]
    scorer = toxicity.Scorer(toxicity.ToxicityModel(["idiot"]))
    assert scorer.severities("you are an idiot")[0] > scorer.severities('he said "idiot" to no one')[0] > 0


def test_pipeline(spark, small_dir):
    done = corpus_pipeline.run(spark, small_dir)
    assert done.count() > 0 and done.where("not lossless").count() == 0


def test_pipeline_stages_keep_odd_documents_as_they_were(spark, scratch):
    rng = random.Random(4)
    texts = [prose(rng, ["ka", "lo", "mi", "ne"], 40) for _ in range(60)]
    texts += [texts[0], texts[1] + " ka", None, "", "ka", "lo " * 60_000, "ka-vile scum " * 5]
    clashing = ["toxicity", "sampled", "_digest", "_keep_id", "shingle", "mix_probability", "a.b"]
    rows = [(i, t, "en" if i % 7 else None, f"s{i % 3}" if i % 5 else None, *[f"{c} {i}" for c in clashing]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in clashing)
    spark.createDataFrame([(i, 0, 1) for i in range(60)], "doc_id long, toxic int, quality int").write.parquet(f"{scratch}/labels.parquet")
    docs, given = spark.createDataFrame(rows + rows[:5], schema), set(rows)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, scratch)
        assert kept.columns == docs.columns and {tuple(r) for r in kept.collect()} <= given, name
        assert stage(spark, docs.limit(0), scratch).collect() == [], name
    ids = lambda name: sorted(r.doc_id for r in dict(corpus_pipeline.STAGES)[name](spark, docs, scratch).collect())
    assert ids("exact copies") == sorted(set(range(67)) - {0, 62})
    assert 61 not in ids("near copies") and 1 in ids("near copies")
    encoded = dict(corpus_pipeline.STAGES)["encoding"](spark, docs, scratch)
    assert encoded.count() == 72 and encoded.where("not lossless").count() == 0
