"""Order MinHash against a plain version of the same selection, and the edited copies."""

import hashlib
import random

from pyspark.sql import functions as F

from tarmac.llm import order_minhash as om


def _texts():
    """Made-up texts, with repeated passages and odd cases."""
    rnd = random.Random(8)
    word = lambda: "".join(rnd.choices("abcdeé", k=rnd.randint(1, 6)))
    texts = [" ".join(word() for _ in range(n)) for n in (1, 2, 3, 40, 300, 900)]
    return texts + [texts[3] * 5, "same " * 500, None, "", "  ", "x" * 30_000, texts[4]]


def test_edited_copies_and_likeness(spark):
    texts = _texts()
    rows = [(10 * i, t, 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows + [(None, "no id at all", 1)], "doc_id bigint, text string, start int").repartition(3)
    got = {r.doc_id: r for r in om.edit_likeness(docs).collect()}
    assert len(got) == len(rows) + 1 and got[None].near_next is None
    for i, text in enumerate(texts):
        text, after = text or "", texts[i - 1] or ""
        third = len(text) // 3
        edited = text[:len(text) - third] + after[:third]
        r = got[10 * i]
        assert (r.n_chars, r.edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        assert 0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1
        assert (r.signature == r.edited_signature) or text != edited
    assert got[40].signature == got[120].signature
    assert got[50].near_edited > 0.1 > got[50].near_next
    assert om.edit_likeness(docs.limit(0)).count() == 0


def test_selection(spark):
    """Every number comes from the smallest numbered k-mers of its two classes, in text order."""
    texts = [t for t in _texts() if t]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    pairs = [(i, p, *(t.split(" ")[p:p + 2] + [None])[:2]) for i, t in enumerate(texts) for p in range(max(1, len(t.split(" ")) - 1))]
    hashed = spark.createDataFrame(pairs, "i int, p int, a string, b string").select(
        "i", "p", F.shiftright(F.xxhash64("a", "b"), 28).alias("h")).collect()
    seen, numbered = {}, []
    for i, p, h in sorted(hashed, key=lambda r: (r.i, r.p)):
        n = seen[i, h] = seen.get((i, h), -1) + 1
        numbered.append((i, p, h, n))
    again = spark.createDataFrame(numbered, "i int, p int, h bigint, n int").select(
        "i", "p", F.when(F.col("n") == 0, F.col("h")).otherwise(F.shiftright(F.xxhash64("h", F.col("n") - 1), 28)).alias("h")).collect()
    least = {}
    for i, p, h in again:
        key = (i, h >> 30)
        least[key] = min(least.get(key, (h, p)), (h, p))
    sizes = {i: len({c >> 1 for j, c in least if j == i}) for i in range(len(texts))}
    tuples = []
    for (i, c), (h, p) in least.items():
        if c % 2 == 0 or (i, c - 1) not in least:
            both = sorted([(p, h)] + ([least[i, c + 1][::-1]] if c % 2 == 0 and (i, c + 1) in least else []))
            tuples.append((i, c >> 1, both[0][1], both[1][1] if len(both) > 1 else None))
    want = {}
    for r in spark.createDataFrame(tuples, "i int, c int, x bigint, y bigint").withColumn(
            "v", F.when(F.col("y").isNull(), F.xxhash64("x")).otherwise(F.xxhash64("x", "y"))).collect():
        want.setdefault(r.i, set()).add((r.c << 59) | ((r.v & (2 ** 64 - 1)) >> 32))
    got = {r.i: r.s for r in df.select("i", om.signature(F.col("text")).alias("s")).collect()}
    for i in want:
        assert len(got[i]) == sizes[i] and set(got[i]) == want[i]


def test_texts_without_blanks_keep_their_likeness_after_an_edit(spark):
    rnd = random.Random(4)
    chars = lambda first, n: "".join(chr(first + rnd.randrange(400)) for _ in range(n))
    rows = []
    for first in (0x4E00, 0x20000):  # made-up runs of Chinese characters
        text = chars(first, 600)
        rows.append((text, text[:300] + "x 1" + text[303:], chars(first, 600)))
    near = spark.createDataFrame(rows, "a string, b string, c string").select(*[
        om.likeness(om.signature(F.col("a")), om.signature(F.col(c))).alias(c) for c in "bc"]).collect()
    assert all(r.b > 0.7 and r.c < 0.2 for r in near)
    words = spark.createDataFrame([("ab \u4e2d\u6587c d\u5b57 ",)], "t string").select(om._words(F.col("t"))).first()[0]
    assert words == ["ab", "\u4e2d", "\u6587", "c", "d", "\u5b57", ""]


def test_likeness_is_the_share_of_equal_numbers(spark):
    texts = [t or "" for t in _texts()]
    pairs = [(a, b) for a in texts[:9] for b in texts[:9]]
    a, b = om.signature(F.col("a")), om.signature(F.col("b"))
    for r in spark.createDataFrame(pairs, "a string, b string").select(a.alias("a"), b.alias("b"), om.likeness(a, b).alias("near")).collect():
        one, other = ({x >> 59: x for x in s} for s in (r.a, r.b))
        every = one.keys() | other.keys()
        assert r.near == sum(one.get(n) == other.get(n) for n in every) / len(every)
