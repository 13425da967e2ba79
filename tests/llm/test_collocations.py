"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarmac.llm import collocations
from tarmac.llm.collocations import collocations as mine


def _plain(rows, size=3, least=10, top=2000, covered=50):
    """The same table from counters over every phrase of every piece."""
    counts, words = defaultdict(Counter), Counter()
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    for text, lang in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            own = re.findall("[^ \t]+", piece)
            words[lang] += len(own)
            for k in range(1, size + 1):
                counts[lang].update(" ".join(own[i:i + k]) for i in range(len(own) - k + 1))
    out = []
    for lang, f in counts.items():
        common = {p: n for p, n in f.items() if n >= least}
        longer = Counter()
        for p, n in common.items():
            own = p.split(" ")
            for k in range(2, len(own)):
                for i in range(len(own) - k + 1):
                    inner = " ".join(own[i:i + k])
                    longer[inner] = max(longer[inner], n)
        scored = []
        for p, a in common.items():
            own = p.split(" ")
            if len(own) < 2 or 100 * longer[p] >= covered * a:
                continue
            cuts = []
            for k in range(1, len(own)):
                left, right = f[" ".join(own[:k])], f[" ".join(own[k:])]
                cuts.append((1_000_000 * a * a // (left * right), k, left, right))
            score, _, left, right = min(cuts)
            scored.append((-score, -a, p.encode(), p, left, right))
        out += [(lang, i + 1, p, -a, left, right, words[lang], -score)
                for i, (score, a, _, p, left, right) in enumerate(sorted(scored)[:top])]
    return sorted(out)


def _random_rows(seed=5):
    rng = random.Random(seed)
    vocabulary = ["the", "The", "of", "a", "é", " x", "ÀB", "12", "new york", "<b>", "z w", "😀"]
    marks = [" ", " ", " ", " ", "  ", "\t", ". ", ",", "\n", "\r\n", " ! ", "\x0b"]
    rows = []
    for i in range(400):
        text = "".join(rng.choice(vocabulary[:2 + i % 11]) + rng.choice(marks) for _ in range(rng.choice([0, 1, 3, 60])))
        rows.append((text, rng.choice(["en", "en", "en", "de", None])))
    return rows + rows[:40] + [(None, "en"), ("", None), (" \t\n..", "fr"), ("w", "it"), ("x y " * 20_000, "it")]


@pytest.mark.parametrize("held", [collocations.HELD, 150])
def test_equals_plain_count(spark, held):
    # The second case has common words and many buckets.
    rows = _random_rows()
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "text string, lang string, phrase string, n int").repartition(3)
    got = sorted(tuple(r) for r in mine(docs, held=held).collect())
    assert got == _plain(rows) and len(got) > 50


def test_longer_phrases_and_limits(spark):
    rows = _random_rows(6)
    docs = spark.createDataFrame(rows, "text string, lang string")
    assert sorted(map(tuple, mine(docs, size=4, least=5, top=7, covered_percent=80, held=300).collect())) == _plain(rows, 4, 5, 7, 80)
    assert mine(docs.limit(0)).count() == 0
    assert mine(docs).dtypes == [("lang", "string"), ("rank", "bigint"), ("phrase", "string"), *[(c, "bigint") for c in "alrn"], ("score", "bigint")]


@pytest.mark.parametrize("small", [1, 50, 5000])
def test_equal_parts(monkeypatch, small):
    monkeypatch.setattr(collocations, "_SMALL", small)
    rng = np.random.default_rng(2)
    pointers, weights = rng.zipf(1.5, (3, 3000)).clip(max=40).astype(np.int32), rng.integers(1, 4, 3000)
    pointers[2, pointers[2] > 30] = 0
    want = Counter()
    for (a, b, c), n in zip(pointers.T.tolist(), weights.tolist()):
        want[a, b] += n
        if c:
            want[a, b, c] += n
    got = Counter()
    for words, n in collocations.equal_parts(pointers, weights, [10, 10, 10]):
        for w, m in zip(words.T.tolist(), n.tolist()):
            got[tuple(w)] += m
    assert got == {k: n for k, n in want.items() if n >= 10}
