"""The corpus operators against brute force on small rows made up here, odd ones included."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cadence.llm import similar
from cadence.llm.bpe import decode, encode
from cadence.llm.chat import perspectives
from cadence.llm.hamming import nearest_vectors
from cadence.llm.language import identify, learn_languages
from cadence.llm.mixing import level_targets, mix_sources, split_quotas
from cadence.llm.quality import learn_quality, quality
from cadence.llm.repeats import cut_repeats
from cadence.llm.sharding import shard_by_size
from cadence.llm.similar import similar_documents
from cadence.llm.voronoi import largest_products

SCHEMA = "doc_id long, text string, source string, n int"


def made_up_texts(seed: int = 1) -> list[tuple]:
    """Random words with exact and near copies, shared passages, null, empty and short texts."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("aeinrstÄ.", k=rng.randint(1, 7))) for _ in range(3000)]
    some = [rng.choices(words, k=rng.randint(1, 250)) for _ in range(40)]
    shared = rng.choices(words, k=70)
    texts = [" ".join(t) for t in some] + [" ".join(some[i]) for i in (3, 3, 4)]
    texts += [" \n".join([*some[i], "new"]) for i in range(5, 12)]
    texts += [" ".join(some[i][:20] + shared + some[i][20:40]) for i in range(12, 18)]
    texts += [None, "", "  ", "one", "One", "two words", "two words"]
    return [(i, t, [None, "b", "a"][i % 3], 7) for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_texts(), SCHEMA).repartition(3).persist()


def test_tokens_equal_the_library(spark, docs):
    tokenizers = pytest.importorskip("tokenizers")
    reference = tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    odd = ["<|endoftext|> ΑΣ it's", "a" * 300, "é 12 !!?"]
    rows = docs.select("text").union(spark.createDataFrame([(t,) for t in odd], "text string"))
    coded = rows.select("text", encode(spark, F.col("text")).alias("ids"))
    for text, ids, back in coded.select("text", "ids", decode(spark, F.col("ids"))).collect():
        want = reference.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(ids, "<u4").tolist() == want
        assert back == reference.decode(want, skip_special_tokens=False)


def components(texts: list[tuple]) -> dict[int, tuple[int, int]]:
    """By brute force: each document's number of shingles and the smallest id that links reach."""
    sets = {}
    for i, text, *_ in texts:
        w = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    root = {i: i for i in sets}
    for _ in sets:      # spread the smallest id over the links
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    return {i: (len(sets[i]), root[i]) for i in sets}


def test_similar_documents(docs):
    found = similar_documents(docs, "doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == components(made_up_texts())


@pytest.mark.parametrize("ties", [False, True])
def test_similar_documents_with_frequent_shingles(spark, monkeypatch, ties):
    """Many edited versions of one text, some too different for a link; hubs may tie."""
    if ties:
        whole = similar.mixed
        monkeypatch.setattr(similar, "mixed", lambda x: whole(x) & np.uint64(0xFFFFFFFF))
    monkeypatch.setattr(similar, "SAMPLED", 1)
    monkeypatch.setattr(similar, "CENTRAL", 1)
    monkeypatch.setattr(similar, "OTHERS", 0)
    rng = random.Random(4)
    first, texts = [f"w{i}" for i in range(120)], []
    for i in range(90):
        own = first[:rng.choice((70, 95, 120))]
        for at in rng.sample(range(len(own)), rng.randint(1, 4)):
            own[at] = f"x{i}"
        texts.append((i, " ".join(own)))
    want = components(texts)
    assert 1 < len({root for _, root in want.values()}) < 90
    found = similar_documents(spark.createDataFrame(texts, "doc_id long, text string"), "doc_id", "text").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == want


def test_pairs_apart():
    keys, parts = np.array([1, 1, 1, 1, 2, 3, 3, 3]), np.array([5, 5, 7, 9, 5, 1, 1, 1])
    pairs = {(int(i), int(j)) for a, b in similar.pairs_apart(parts, np.array([0, 4, 5])) for i, j in zip(a, b, strict=True)}
    assert pairs == {(i, j) for j in range(8) for i in range(j) if keys[i] == keys[j] and parts[i] != parts[j]}


def test_cut_repeats(docs):
    begins, want = {}, {}
    texts = {i: (t or "").split() for i, t, *_ in made_up_texts()}
    for i, w in texts.items():
        for k in range(len(w) - 49):
            begins.setdefault(tuple(w[k:k + 50]), i)
    for i, w in texts.items():
        gone = {k + j for k in range(len(w) - 49) if begins[tuple(w[k:k + 50])] < i for j in range(50)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    assert any(n for _, n, _ in want.values())
    found = cut_repeats(docs, "doc_id", "text").collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in found} == want


def test_shards_are_even_and_gapless(docs):
    sized = docs.withColumn("size", F.coalesce(F.length("text"), F.lit(0)).cast("long") + 1)
    rows = shard_by_size(sized, "size", F.xxhash64("text"), F.xxhash64("doc_id"), 4).toPandas()
    assert len(rows) == docs.count()
    bytes_of = rows.groupby("shard")["size"].sum()
    assert bytes_of.max() - bytes_of.min() <= 2 * rows["size"].max()
    for _, shard in rows.groupby("shard"):
        assert sorted(shard["slot"]) == list(range(len(shard)))


def test_large_groups_stay_in_one_shard(spark):
    """Groups of a third of a shard stay whole, one of more than a shard is cut; sizes stay equal."""
    groups = [0] * 700 + [g for g in range(1, 6) for _ in range(130)] + list(range(100, 350))
    rows = spark.createDataFrame([(i, g, 1 + i % 2, "own") for i, g in enumerate(groups)], "id long, g long, size long, shard string")
    found = shard_by_size(rows, "size", F.col("g"), F.col("id"), 4).toPandas()
    assert sorted(found["id"]) == list(range(len(groups)))
    bytes_of = found.groupby("shard")["size"].sum()
    assert len(bytes_of) == 4 and np.ptp(bytes_of) <= 0.05 * bytes_of.max()
    parts = found.groupby("g")["shard"].nunique()
    assert parts[0] > 1 and (parts.drop(0) == 1).all()
    for _, own in found.groupby("shard"):
        assert sorted(own["slot"]) == list(range(len(own)))


def test_mix_meets_its_targets(docs):
    sized = docs.select("doc_id", "source", F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size"))
    mix = mix_sources(sized, "doc_id", "source", "size", lambda i: (5, 2, 1)[i % 3], shards=4)
    rows = mix.toPandas()
    assert mix.exceptAll(mix_sources(sized, "doc_id", "source", "size", lambda i: (5, 2, 1)[i % 3], shards=4)).isEmpty()
    rows["taken"] = rows["size"] * rows["shards"].map(len)
    assert len(rows) == docs.count() and (rows["taken"] <= 2 * rows["size"]).all()
    for _, own in rows.groupby("source", dropna=False):
        assert abs(own["taken"].sum() - own["target"].iloc[0]) <= 200


def test_mix_fills_up_beside_a_very_long_document(spark):
    """Sources of ten blocks; one document has a fifth of each source's words."""
    rng = random.Random(6)
    sizes = [[rng.randint(50, 750) for _ in range(640)] for _ in range(12)]
    rows = [(1000 * s + i, f"s{s:02}", n) for s, own in enumerate(sizes) for i, n in enumerate([*own, sum(own) // 4])]
    mix = mix_sources(spark.createDataFrame(rows, "id long, source string, size long"), "id", "source", "size",
                      lambda i: sum(sizes[i]), share=0.8, shards=4).toPandas()
    mix["taken"] = mix["size"] * mix["shards"].map(len)
    assert len(mix) == len(rows) and mix["shards"].map(len).max() == 1
    for _, own in mix.groupby("source"):
        assert abs(own["taken"].sum() / own["target"].iloc[0] - 1) < 0.005
    assert 0 < (mix.loc[mix["size"] > 750, "taken"] > 0).sum()


def test_targets_and_quotas():
    assert level_targets([10, 100, 100], [5, 2, 1], 315, 2).tolist() == [20, 2 * 295 / 3, 295 / 3]
    quotas = np.array([5, 0, 40, 7])
    dealt = split_quotas(quotas, 5, np.random.default_rng(1))
    assert dealt.sum(axis=1).tolist() == quotas.tolist() and np.ptp(dealt.sum(axis=0)) <= 1


def made_up_vectors(n: int) -> np.ndarray:
    x = np.random.default_rng(2).normal(size=(n, 16)).astype(np.float32)
    x[n // 2:] = x[n // 2:] * 0.05 + x[0]      # one crowd
    x[5:30] = x[4]                             # and equal vectors
    return x


def test_largest_products(spark):
    x = np.floor(made_up_vectors(300) * 20)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.astype(int).tolist())], "id long, vector array<long>")
    found = {}
    for r in largest_products(rows, F.col("id") % 10 == 0, 5).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    for q in range(0, 300, 10):
        want = sorted(((-int(x[q] @ x[i]), i) for i in range(300) if i != q))[:5]
        assert found[q] == [(i, -s) for s, i in want]


def test_nearest_vectors(spark):
    x = made_up_vectors(400)
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "id long, vector array<float>")
    found = nearest_vectors(rows, F.col("id") % 10 == 0, 10).toPandas()
    hits = 0
    for q, own in found.groupby("query_id"):
        away = np.sqrt(((x.astype(float) - x[q].astype(float)) ** 2).sum(axis=1))
        want = sorted((d, i) for i, d in enumerate(away) if i != q)[:10]
        assert len(own) == 10
        hits += len({i for _, i in want} & set(own["vec_id"]))
    assert hits >= 0.9 * 400


def test_languages(spark):
    rng = random.Random(4)
    kinds = {"x": ["the", "and", "thing"], "y": ["ñandú", "que", "los"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=9)), k) for i, k in enumerate("xy" * 60)]
    docs = spark.createDataFrame([*rows, (500, None, "x"), (501, "12 !", None), (502, "que", None)], "id long, t string, l string")
    langs, trees = learn_languages(docs.where("id < 80"), "id", "t", "l")
    found = {r.id: r.f for r in docs.select("id", identify(docs, "t", langs, trees).alias("f")).collect()}
    assert all(found[i].lang == k and 0 <= found[i].score <= 1 for i, _, k in rows)
    assert [found[i].lang for i in (500, 501, 502)] == ["und", "und", "y"]


def test_corpus_gets_the_language_of_its_texts(spark):
    rng = random.Random(4)
    kinds = {"x": ["the", "and", "thing"], "y": ["ñandú", "que", "los"]}
    rows = [(i, " ".join(rng.choices(kinds[k], k=9)), k) for i, k in enumerate("xy" * 60)]
    odd = [(500, "the thing and the thing", "y"), (501, "que los que", None), (502, "12 !", "x")]    # a wrong label, none, no text
    docs = spark.createDataFrame([*rows, *odd], "doc_id long, text string, lang string")
    found = {r.doc_id: r.lang for r in corpus_pipeline.with_language(spark, docs, "").collect()}
    assert found == {i: k for i, _, k in rows} | {500: "x", 501: "y"}


def test_corpus_without_a_text_to_learn_from_keeps_its_documents(spark):
    docs = spark.createDataFrame([(1, "", "x"), (2, "some words", None)], "doc_id long, text string, lang string")
    assert corpus_pipeline.with_language(spark, docs, "").count() == 2


def test_texts_that_share_an_id_are_documents_of_their_own(spark):
    text, other = " ".join(f"a{i}" for i in range(60)), " ".join(f"b{i}" for i in range(60))
    rows = [(1, text), (2, text + " more"), (2, other), (2, other), (3, other + " more"), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, text), (2, other), (None, text)], key=str)


def test_quality(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(["calm", "sea", "wind", "boat"], k=12)) if i % 2 else "BUY!! " * (3 + i % 5), i % 2)
            for i in range(120)]
    docs = spark.createDataFrame([*rows, (200, None, None), (201, "", 1)], "id long, t string, good int")
    model = learn_quality(docs.where("id < 80"), "id", "t", "good")
    score = {r.id: r.s for r in docs.select("id", quality(docs, "t", model).alias("s")).collect()}
    assert all((score[i] >= 0.5) == bool(good) for i, _, good in rows) and 0 <= score[200] == score[201] <= 1
    assert learn_quality(docs.where("good = 1"), "id", "t", "good") is None


def test_perspectives(spark):
    # A made-up conversation.
    turns = spark.createDataFrame([(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|end|>"), (1, 2, "bo", None), (1, 2, "bo", None),
                                   (1, 3, "ann", "Bye")], "c long, t long, who string, said string")
    rows = {r.participant: r for r in perspectives(turns, "c", "t", "who", "said").collect()}
    assert rows.keys() == {"ann", "bo"}
    own = [rows["ann"].text[m.first:m.last] for m in rows["ann"].mask]
    assert own == ["Hi |end|><|end|>", "Bye<|end|>"]
    assert "<|turn|>user ann\nBye" in rows["bo"].text and "<|turn|>assistant\n<|end|>" in rows["bo"].text


@pytest.mark.parametrize(("each", "sizes"), [(1000, [7]), (3, [3, 3, 1]), (None, [7])])
def test_long_dialogues_are_cut_by_position(spark, each, sizes):
    """A made-up dialogue with sparse turn numbers on both sides of a thousand, the last one without a number."""
    numbers = [-5, 997, 999, 1000, 1002, 70_000, None]
    turns = spark.createDataFrame([(None, t, "ann", f"line {i}") for i, t in enumerate(numbers)], "c long, t long, who string, said string")
    rows = perspectives(turns.union(turns), "c", "t", "who", "said", turns_each=each).orderBy("part").collect()
    assert [len(r.mask) for r in rows] == sizes and [r.part for r in rows] == list(range(len(sizes)))
    assert [r.text[m.first:m.last] for r in rows for m in r.mask] == [f"line {i}<|end|>" for i in range(7)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    assert similar_documents(none, "doc_id", "text").count() == 0
    assert cut_repeats(none, "doc_id", "text").count() == 0
    assert mix_sources(none.withColumn("size", F.lit(1).cast("long")), "doc_id", "source", "size", lambda i: 1).count() == 0
    assert shard_by_size(none.withColumn("size", F.lit(1).cast("long")), "size", F.col("doc_id"), F.col("doc_id"), 4).count() == 0
    vectors = spark.createDataFrame([], "id long, vector array<float>")
    assert nearest_vectors(vectors, F.lit(True), 3).count() == 0
    assert largest_products(vectors, F.lit(True), 3).count() == 0
