"""Language identification: held-out accuracy and code lengths worked out by hand."""

import numpy as np

from tarmac.llm import language_id as li
from tarmac.llm.queries import document_languages


def test_held_out_accuracy(spark, sf01):
    got = document_languages(spark, sf01)
    docs = spark.read.parquet(f"{sf01}/documents.parquet").select("doc_id", "lang")
    rows = got.join(docs, "doc_id").where("held_out and lang is not null and lang_pred <> 'und'").collect()
    assert got.count() == docs.count()
    assert np.mean([r.lang == r.lang_pred for r in rows]) > 0.95


def _plain_bits(counts):
    """Bits of every symbol after every pair of symbols, from a cube of trigram counts, by going down the contexts."""
    size = len(counts)
    p = np.full(size, 1.0 / size)
    for level in (counts.sum(axis=(0, 1)), counts.sum(axis=0), counts):
        total, kinds = level.sum(axis=-1, keepdims=True), (level > 0).sum(axis=-1, keepdims=True)
        mass = np.maximum(total + kinds, 1)
        p = np.where(level > 0, level / mass, np.where(total > 0, kinds / mass, 1.0) * p)
    return -np.log2(p)


def _bits_of(counts):
    size, seen = len(counts), np.flatnonzero(counts)
    escape, shorter, own = li._code_lengths(seen, counts.ravel()[seen], size)
    every = np.arange(size ** 3)
    bits = escape[every // size] + shorter[every % size ** 2]
    bits[seen] = own
    return bits.reshape(counts.shape)


def test_code_lengths():
    counts = np.random.default_rng(1).poisson(0.3, (6, 6, 6)).astype(float)
    assert np.allclose(_bits_of(counts), _plain_bits(counts))
    p = np.exp2(-_bits_of(counts))
    assert (p > 0).all() and (p.sum(axis=2) <= 1 + 1e-9).all()


def test_escape_by_hand():
    # One language that has only seen "b" after "aa", twice: order 2 gives
    # 2/3 to "b"; the escape 1/3 leads to the same shares in each shorter context.
    n = np.zeros((2, 2, 2))
    n[0, 0, 1] = 2
    p = np.exp2(-_bits_of(n))
    assert np.isclose(p[0, 0, 1], 2 / 3)
    assert np.isclose(p[0, 0, 0], 1 / 3 * 1 / 3 * 1 / 3 * 1 / 2)


def test_two_hundred_languages(spark):
    # Made-up languages, each with words of its own from the same 40 letters.
    rng = np.random.default_rng(4)
    letters = np.array([chr(c) for c in [*range(97, 123), *range(0x3b1, 0x3bf)]])
    rows = []
    for k in range(200):
        words = ["".join(rng.choice(letters, rng.integers(2, 8))) for _ in range(60)]
        rows += [(f"l{k:03}", " ".join(rng.choice(words, 300))) for _ in range(2)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    trees = li.train(docs.where("length(text) > 0"))
    size = sum(a.nbytes for a in (trees.escape, trees.shorter, trees.language, trees.gain, trees.starts, trees.trigrams))
    assert size <= 8 * 200 * trees.size ** 2 + 6 * len(trees.gain) + 16 * (len(trees.trigrams) + 1) < 4 * 200 * trees.size ** 3 / 5
    # The score of every language is that of a plain table of its own.
    text = rows[5][1].encode()
    codes = np.concatenate(list(li._trigrams(text, trees.symbol, trees.size, int(trees.symbol[32]))))
    for k in (2, 7, 199):
        counts = np.zeros(trees.size ** 3)
        for lang, own in rows:
            if lang == trees.languages[k]:
                np.add.at(counts, np.concatenate(list(li._trigrams(own.encode(), trees.symbol, trees.size, int(trees.symbol[32])))), 1)
        assert np.isclose(trees.bits(codes)[k], _plain_bits(counts.reshape((trees.size,) * 3)).ravel()[codes].sum(), rtol=1e-5)
    assert li.identify(docs, trees).where("lang = lang_pred").count() == len(rows)


def test_odd_rows(spark):
    # Made-up "languages" of two letters each.
    rows = [(1, "abab abba", "x"), (2, "cdcd dccd", "y"), (3, None, "x"), (4, "aba", None), (5, "", "y"), (6, "12 !?", "x"),
            (7, "CD", None), (7, "CD", None), (8, "ab" * 800_000, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "'clash' as score")
    got = {(r.doc_id, r.lang_pred) for r in li.identify(docs, li.train(docs)).collect()}
    assert got == {(1, "x"), (2, "y"), (3, "und"), (4, "x"), (5, "und"), (6, "und"), (7, "y"), (8, "x")}
    nothing = li.train(docs.limit(0))
    assert {(r.lang_pred, r.score) for r in li.identify(docs, nothing).collect()} == {("und", 0.0)}
