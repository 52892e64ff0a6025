"""Phrase mining against counting every word sequence by brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from cadence.llm import phrases
from cadence.llm.phrases import collocations

SCHEMA = "doc_id long, body string, tongue string, n long, rank string"


def by_brute_force(rows: list[tuple], least: int, most: int) -> list[tuple]:
    counts, total = {}, Counter()
    for _, text, group, *_ in rows:
        group = "und" if group is None else group
        found = counts.setdefault(group, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[group] += len(w)
            found.update(tuple(w[i:i + k]) for k in range(1, 6) for i in range(len(w) - k + 1))
    out = []
    for group, found in counts.items():
        often = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        inside = {q[i:i + k] for q, a in often.items() for k in range(2, len(q)) for i in range(len(q) - k + 1)
                  if a >= often[q[i:i + k]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * total[group] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(group, i + 1, p.decode(), -a, left, right, total[group], -score)
                for i, (score, a, p, left, right) in enumerate(sorted(scored)[:most])]
    return sorted(out)


def made_up_texts() -> list[tuple]:
    """Random words of two tongues with set phrases; odd rows at the end."""
    rng = random.Random(4)
    vocabulary = ["An", "b", "ß", "É", "dd", "e-e", "a", "zz'"]
    rows = []
    for i in range(150):
        words = []
        for _ in range(rng.randint(0, 40)):
            words += rng.choice([["New", "york", "City"], ["to", "be", "or", "not", "to", "be"], ["a", "a", "a"], [rng.choice(vocabulary)]])
        rows.append((i, "".join(w + rng.choice([" ", "  ", "\t", ", ", ".\n", " "]) for w in words), rng.choice(["en", "xx", None]), 1, "r"))
    return rows + [(900, None, "en", 1, None), (901, "", "empty", 1, None), (902, " ,. ", None, 1, None), (903, "one", "one", 1, None)]


@pytest.mark.parametrize(("least", "most"), [(3, 2000), (10, 4)])
def test_collocations(spark, least, most):
    rows = made_up_texts()
    found = collocations(spark.createDataFrame(rows, SCHEMA).repartition(3), "body", "tongue", least, most)
    assert found.columns == ["tongue", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(map(tuple, found.collect())) == by_brute_force(rows, least, most)


def test_no_rows(spark):
    assert collocations(spark.createDataFrame([], SCHEMA), "body", "tongue").count() == 0


def test_a_long_text_is_cut_between_pieces(monkeypatch):
    text = "a b c, d e. f g h i! " * 50
    import pyarrow as pa
    batch = pa.record_batch({"group": ["x", "x"], "text": [text, "a b"]})

    def pairs() -> list:
        return sorted(np.concatenate([phrases.pair_places(p, n)[1] for p, _, n in phrases.pieces_of(batch)]).tolist())

    whole = pairs()
    monkeypatch.setattr(phrases, "SLICE", 64)
    assert len(list(phrases.pieces_of(batch))) > 10
    assert pairs() == whole
