"""Packing as an exact round trip through another tokenizer library."""

import itertools
import os
import random

import numpy as np
from tokenizers import Tokenizer

from tarmac.llm.packing import pack_documents, word_tokenizer
from tarmac.llm.queries import ranks_file


def _tokenizer():
    return Tokenizer.from_file(os.path.join(os.path.dirname(ranks_file()), "byte_bpe_50k.json"))


def test_ids_equal_those_of_the_tokenizer():
    encode, tokenizer = word_tokenizer(ranks_file()), _tokenizer()
    texts = ["".join(t) for n in range(8) for t in itertools.product("a \xa0\n", repeat=n)]
    texts += ["".join(t) for t in itertools.product(["a", " ", "<|endoftext|>", "\r\n", "\u3000", "\x1c", "'s", "."], repeat=4)]
    for text, want in zip(texts, tokenizer.encode_batch(texts, add_special_tokens=False)):
        assert encode(text).tolist() == want.ids, repr(text)
    assert 50256 in encode("a<|endoftext|>b")


def test_every_token_once_and_sequences_full(spark):
    # Made-up texts, some with odd white space.
    rnd = random.Random(3)
    texts = [" ".join("".join(rnd.choices("abcdeé", k=rnd.randint(1, 9))) for _ in range(rnd.choice([3, 80, 900, 4000])))
             for _ in range(60)]
    texts += [None, "", " ", "  two  blanks \n\n x", "tab\tand\r\n line \n next", "don't 12 it's", " lead", "trail ",
              "a b 　c", "y" * 100_000, " \n" * 40, "<|endoftext|>"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "no id", 1)],
                                 "doc_id bigint, text string, length int").repartition(3)
    rows = pack_documents(docs, ranks_file()).collect()

    tokenizer = _tokenizer()
    by_doc, by_sequence = {}, {}
    for r in rows:
        by_doc.setdefault(r.doc_id, []).append(r)
        by_sequence.setdefault(r.sequence_id, []).append(r)
    assert set(by_doc) == {*range(len(texts)), None}
    for doc_id, pieces in by_doc.items():
        want = tokenizer.encode("no id" if doc_id is None else texts[doc_id] or "", add_special_tokens=False).ids + [0]
        pieces.sort(key=lambda r: r.start)
        assert np.frombuffer(b"".join(r.tokens for r in pieces), "<u4").tolist() == want
        assert [r.start for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        assert {r.doc_tokens for r in pieces} == {len(want)}
    for pieces in by_sequence.values():
        pieces.sort(key=lambda r: r.offset)
        assert [r.offset for r in pieces] == np.cumsum([0] + [r.length for r in pieces])[:-1].tolist()
        n = sum(r.length for r in pieces)
        assert n <= 1024 and n & (n - 1) == 0 and {r.window for r in pieces} == {n}
    assert pack_documents(docs.limit(0), ranks_file()).count() == 0


def test_step_groups_have_equal_tokens(spark):
    docs = spark.range(3000).selectExpr("id as doc_id", "repeat('word ', cast(id % 700 as int)) as text").coalesce(1)
    rows = pack_documents(docs, ranks_file(), step_tokens=8192).groupBy("step_group").sum("length").collect()
    sizes = sorted(r[1] for r in rows)
    assert len(sizes) > 20 and sizes[len(sizes) // 10] > 0.7 * sizes[-1]


def test_the_last_step_group_of_a_task_is_full(spark):
    docs = spark.range(2100).selectExpr("id as doc_id", "repeat('word ', cast(id % 700 as int)) as text").coalesce(1)
    sizes = [r[1] for r in pack_documents(docs, ranks_file(), step_tokens=8192).groupBy("step_group").sum("length").collect()]
    assert len(sizes) > 80 and min(sizes) > 0.8 * 8192 and max(sizes) < 1.2 * 8192
