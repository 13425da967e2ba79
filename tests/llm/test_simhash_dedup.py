"""Near-duplicate classes against a comparison of all pairs."""

import random

from pyspark.sql import functions as F

from tarmac.llm import simhash_dedup as sd


def _brute(rows, bits=3):
    """Component of each row over all pairs; rows are (doc_id, text)."""
    fp = {d: sd.simhash((t or "").encode()) for d, t in rows}
    root = {d: d for d in fp}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in fp:
        for b in fp:
            if a < b and (fp[a] ^ fp[b]).bit_count() <= bits:
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {d: (f"{fp[d]:016x}", find(d)) for d in fp}


def _texts():
    """Made-up texts: random ones, copies, copies with edited words and odd cases."""
    rnd = random.Random(5)
    base = [" ".join(rnd.choice("abcdefgh") * rnd.randint(1, 4) for _ in range(rnd.randint(30, 400)))
            for _ in range(25)]
    texts = list(base)
    for t in base[:12]:
        words = t.split(" ")
        for _ in range(6):
            w = list(words)
            w[rnd.randrange(len(w))] = "zz"
            texts.append(" ".join(w))
    texts += [None, "", " \t\n", "one", "ONE", "two words", "two  words", base[0], base[0].upper(), "ÄÖ é x", "x" * 50_000]
    return [(3 * i + 1, t) for i, t in enumerate(texts)]


def test_classes_equal_all_pairs(spark):
    rows = _texts()
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").withColumn("component", F.lit("clash"))
    want = _brute(rows)
    for dense in (sd.DENSE_ANCHOR, 1):  # with every shared anchor divided further, too
        got = {r.doc_id: (r.fingerprint, r.component_id) for r in sd.simhash_classes(docs, dense=dense).collect()}
        assert got == want
    kept = {r.doc_id for r in sd.one_of_each(docs).collect()}
    assert kept == {c for _, c in want.values()}


def test_missing_ids_repeats_and_empty_table(spark):
    docs = spark.createDataFrame([(None, "a b c d"), (7, "a b c d"), (7, "a b c d"), (None, "quite another text")],
                                 "doc_id bigint, text string")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in sd.simhash_classes(docs).collect())
    assert got == [(-1, -1), (-1, 7), (7, 7), (7, 7)]
    assert sorted(r.doc_id or -1 for r in sd.one_of_each(docs).collect()) == [-1, -1, 7]
    assert sd.simhash_classes(docs.limit(0)).count() == 0


def test_two_halves_within_one_bit_share_an_anchor(spark):
    rnd = random.Random(2)
    pairs = []
    for _ in range(300):
        a = rnd.getrandbits(32)
        pairs.append((a, a ^ rnd.choice([0, 1 << rnd.randrange(32)])))
    df = spark.createDataFrame(pairs, "a bigint, b bigint")
    row = df.select(F.min(F.size(F.array_intersect(sd._near_anchors(F.col("a")), sd._near_anchors(F.col("b")))))
                    .alias("shared"), F.max(F.size(sd._near_anchors(F.col("a")))).alias("most")).first()
    assert row.shared >= 1 and row.most == 17


def test_texts_that_share_an_id_are_kept_apart(spark):
    # Made-up texts; one of those with id 7 has a near duplicate with a smaller id.
    rows = [(7, "a b c d"), (7, "quite another text"), (7, "quite another text"), (3, "A B C D"), (9, "one more of its own")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert sorted(map(tuple, sd.one_of_each(docs).collect())) == [
        (3, "A B C D"), (7, "quite another text"), (9, "one more of its own")]
