"""Fingerprints and their components against comparing all pairs."""

from __future__ import annotations

import random

import pytest
import xxhash

from cadence.llm import components, simhash
from cadence.llm.simhash import fingerprint, similar_prints


def plain_fingerprint(text: str | None) -> int:
    w = (text or "").encode().lower().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(w[i:i + 3]), seed=42) for i in range(max(1, len(w) - 2))] if w else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts() -> list[tuple]:
    """Long texts with one to three changed words, copies, and odd rows."""
    rng = random.Random(2)
    words = ["".join(rng.choices("aeinrstÄ.", k=rng.randint(1, 7))) for _ in range(900)]
    texts = []
    for _ in range(12):
        text = rng.choices(words, k=rng.randint(200, 400))
        for _ in range(8):
            texts.append(" ".join(text))
            text = [rng.choice(words) if rng.random() < 0.004 else w for w in text]
    texts += [None, "", " \n", "One", "one", "two words", "Two\twords", texts[3], texts[3].upper()]
    rng.shuffle(texts)
    return [(i * 3, t, "x") for i, t in enumerate(texts)]


@pytest.mark.parametrize("crowd", [1000, 2])    # with 2, nearly all shared entries count as crowded
def test_similar_prints(spark, crowd):
    rows = made_up_texts()
    prints = {i: plain_fingerprint(t) for i, t, _ in rows}
    root = {i: i for i in prints}
    for _ in root:
        for a in root:
            for b in root:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    root[a] = root[b] = min(root[a], root[b])
        if all(root[root[i]] == root[i] for i in root):
            break
    docs = spark.createDataFrame(rows, "id long, text string, fingerprint string").repartition(3)
    found = {r.id: (r.fingerprint, r.component_id) for r in similar_prints(docs, "id", "text", crowd=crowd).collect()}
    assert found == {i: (f"{prints[i]:016x}", root[i]) for i in prints}
    assert 20 < len(set(root.values())) < len(rows) - 30


def test_no_table_is_broadcast(spark, monkeypatch):
    plans = []

    def noted(df, path, write=simhash.write_table):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return write(df, path)

    for module in (components, simhash):
        monkeypatch.setattr(module, "write_table", noted)
    docs = spark.createDataFrame(made_up_texts(), "id long, text string, other string")
    last = similar_prints(docs, "id", "text", crowd=2)
    plans.append(last._jdf.queryExecution().executedPlan().toString())
    assert sum("SortMergeJoin" in p for p in plans) > 5
    assert not any("Broadcast" in p for p in plans)


def test_long_texts_are_read_in_parts(monkeypatch):
    text = "Ab cd  ef\ngh " * 40
    whole = fingerprint(text.encode())
    assert whole == plain_fingerprint(text)
    for size in (1, 2, 7, 50):
        monkeypatch.setattr(simhash, "PART", size)
        assert fingerprint(text.encode()) == whole
        assert fingerprint(b"  one two ") == plain_fingerprint("one two")


def test_no_rows(spark):
    assert similar_prints(spark.createDataFrame([], "id long, text string"), "id", "text").count() == 0
