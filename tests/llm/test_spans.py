"""Personal data and secrets against the same rules in another regex engine."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tarmac.llm import credentials, personal_data, queries


def _luhn(d):
    return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0


def _digits(m):
    return re.sub("[^0-9]", "", m[0])


PERSONAL = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(_digits(m)) <= 19 and _luhn(_digits(m))),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(_digits(m)) <= 15),
}
SECRETS = {
    "assign": (r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", lambda m: len(m[2]) >= 12),
    "access": (r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 18),
    "hex": (r"[0-9a-f]+", lambda m: len(m[0]) >= 16),
}

# Made-up personal data, secrets and near misses.
TEXTS = [
    None, "", "plain words only", "é mail: jo.doe+x@mail.example.org, 10.0.0.256 and 010.20.30.40.50.60.70.80!",
    "a@b.c%d@e.f a@b a@b..c x@y.z.", "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 378282246310005",
    "call +1 (499) 555-6503 now, +12 3, +1234567890123456, (499) 555-6503", "+1 234 567 8901. 5 6 7 ..)",
    "write to jo (at) example (dot) org", "1" * 30_000 + " x " + "1." * 5_000, "a." * 20_000 + "@",
    'token = "1eb9c654e721b4f812088970e66a6345cee33dd6" secret: token: abcdefghijklmnop', "PassWord='short' api_key=ABC-def/123.456",
    "AKIAABCDEFGHIJ1234 AKIASHORT AKIAKIA" + "Z" * 20, "user=jane at https://db.example.com/x Zx9" + "aB3" * 8,
    "Zx9" + "aB3" * 8, "https://example.com/only", "f" * 15 + "g" + "0" * 16 + "é" + "deadbeef" * 2,
    "a😀b jo@x.yz \x01 5\n5", "password:" + " " * 5000, "user=jane" + " ." * 400 + "https://far.example.com",
]


@pytest.mark.parametrize("rules, query, added", [
    (PERSONAL, queries.document_personal_data, personal_data), (SECRETS, queries.document_secrets, credentials)])
def test_base_spans(spark, tmp_path, sf01, rules, query, added):
    real = [r.text for r in spark.read.parquet(f"{sf01}/documents.parquet").select("text").limit(300).collect()]
    texts = TEXTS + TEXTS[3:5] + real
    rows = [(i, t) for i, t in enumerate(texts)] + [(None, texts[3])]
    spark.createDataFrame(rows, "doc_id bigint, text string").selectExpr("*", "1 as row", "'x' as kind").repartition(3).write.parquet(
        f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in query(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for doc_id, text in rows:
        want = []
        for k, (kind, (pattern, passes)) in enumerate(rules.items()):
            own = [(m.start(), k, f"{kind}:{m.start()}:{m.end()}") for m in re.finditer(pattern, text or "") if passes(m)]
            assert got[doc_id][f"n_{kind}"] == len(own), (kind, text[:80])
            want += own
        joined = ",".join(s for *_, s in sorted(want))
        assert got[doc_id].base_sha256 == hashlib.sha256(joined.encode()).hexdigest()
        assert {s for *_, s in want} <= set(got[doc_id].spans.split(","))


def test_parts_of_a_credential(spark):
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    kinds = {}
    for r in credentials.secret_spans(docs).where("kind is not null").collect():
        kinds.setdefault(TEXTS[r.doc_id][:12], set()).add(r.kind)
    assert kinds["user=jane at"] == {"identifier", "endpoint", "opaque"}
    assert "Zx9aB3aB3aB3" not in kinds and "https://exam" not in kinds and "user=jane . " not in kinds
    assert credentials.secret_spans(docs.limit(0)).count() == 0


def test_a_find_does_not_confirm_itself(spark):
    # Made-up addresses and names that hold a made-up secret, alone and beside another part.
    sha = "0123456789abcdef" * 2
    texts = [f"see https://example.com/commit/{sha}", f"username: {sha}", f"username: {sha} at https://example.com/x",
             f"https://example.com/{sha} https://example.com/b login: jane"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = sorted((r.doc_id, r.kind) for r in credentials.secret_spans(docs).where("kind is not null").collect())
    assert got == [(0, "hex"), (1, "hex"), (2, "endpoint"), (2, "hex"), (2, "identifier"), (3, "endpoint"), (3, "endpoint"), (3, "hex"), (3, "identifier")]


def test_parts_next_to_long_ones_are_linked(spark):
    # Made-up keys and addresses longer than the scope, each right beside a user name or too far from it.
    key, url = "aB3" * 100, "https://example.com/" + "x" * 900
    docs = spark.createDataFrame(list(enumerate([f"{key} user=jane", f"{url} user=jane", f"user=jane {url}",
                                                 f"{url}{' .' * 101} user=jane"])), "doc_id bigint, text string")
    got = sorted((r.doc_id, r.kind) for r in credentials.secret_spans(docs).where("kind is not null").collect())
    assert got == [(0, "identifier"), (0, "opaque"), (1, "endpoint"), (1, "identifier"), (2, "endpoint"), (2, "identifier")]


def test_redaction(spark):
    # Many sound card numbers teach the trees what one looks like; a mistyped one goes as well.
    good = ["4111 1111 1111 1111", "5500 0000 0000 0004", "6011 0000 0000 0004"]
    rows = [(i, f"my card {good[i % 3]} no {i}", "en") for i in range(300)]
    rows += [(900, "my card 4111 1111 1111 1112 x", "en"), (901, "é jo@x.org, +1 499 555 6503.", None), (902, None, "de"),
             (903, "room 12 of 345", "en"), (903, "room 12 of 345", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    got = personal_data.redact(docs)
    assert got.columns == docs.columns and got.count() == len(rows)
    text = {r.doc_id: r.text for r in got.collect()}
    assert text[0] == "my card [CARD] no 0"
    assert text[900] == "my card [CARD] x" and text[901] == "é [EMAIL], [PHONE]." and text[902] is None
    assert text[903] == "room 12 of 345"
    assert personal_data.redact(docs.limit(0)).count() == 0
    assert docs.where(F.col("doc_id") == 903).count() == 2
