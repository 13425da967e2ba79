"""Quality and toxicity: held-out accuracy on the tables, estimates and odd rows on made-up ones."""

import numpy as np

from tarmac.llm import quality, toxicity
from tarmac.llm.queries import document_quality, document_toxicity


def _held_out(got, folder, spark, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", label)
    rows = got.join(labels, "doc_id").where("held_out").collect()
    y = np.array([r[label] for r in rows])
    return y, np.array([r.predicted for r in rows])


def test_quality_held_out(spark, sf01):
    got = document_quality(spark, sf01)
    y, p = _held_out(got, sf01, spark, "quality")
    assert (p[y == 1] == 1).mean() > 0.95 and (p[y == 0] == 0).mean() > 0.75
    assert got.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()


def test_toxicity_held_out(spark, sf01):
    got = document_toxicity(spark, sf01)
    y, p = _held_out(got, sf01, spark, "toxic")
    assert (p[y == 0] == 0).mean() > 0.95 and (p[y == 1] == 1).mean() > 0.6
    assert got.count() == spark.read.parquet(f"{sf01}/documents.parquet").count()


def test_prior_is_recovered():
    rng = np.random.default_rng(4)
    good, bad = rng.normal(1.5, 1, (4000, 3)), rng.normal(-1.5, 1, (4000, 3))
    for prior in (0.3, 0.7):
        unlabelled = np.concatenate([good[:int(2000 * prior)], bad[:int(2000 * (1 - prior))]])
        model = quality.fit(good[2000:], rng.permutation(unlabelled))
        assert abs(model.prior - prior) < 0.08
        assert (model.score(good) > 0.5).mean() > 0.95 and (model.score(bad) < 0.5).mean() > 0.95


def test_repeating_voters_do_not_count_twice():
    # Voters 0 to 3 are copies of one another and right in 60% of cases; voter 4 is right in 95%.
    rng = np.random.default_rng(1)
    y = rng.random(4000) < 0.5
    weak = np.where(rng.random(4000) < 0.6, y, ~y)
    strong = np.where(rng.random(4000) < 0.95, y, ~y)
    votes = np.column_stack([weak] * 4 + [strong, ~strong, ~weak]).astype(np.float32)
    p = toxicity.label_posteriors(votes, np.where(np.arange(4000) < 400, y, -1))
    assert ((p > 0.5) == y).mean() > 0.9


def test_odd_rows(spark):
    # Made-up texts; "badword" marks the toxic ones.
    rows = [(i, ("fine text here " * 5) + ("badword" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(80)]
    odd = [(100, None, None), (101, "", None), (102, "badword " * 300_000, None), (None, "badword", None), (0, "again badword", None)]
    docs = spark.createDataFrame(rows + odd, "doc_id bigint, text string, toxic int").selectExpr("*", "'clash' as score")
    model = toxicity.train(docs.select("doc_id", "text"), docs.where("toxic is not null").select("doc_id", "toxic"))
    got = toxicity.score_toxicity(docs, model).collect()
    assert len(got) == 85
    assert all((r.score > 0.5) == bool(r.toxic) for r in got if r.toxic is not None)
    assert {r.doc_id: r.score > 0.5 for r in got if r.toxic is None and r.doc_id} == {100: False, 101: False, 102: True}
    none = docs.limit(0)
    assert toxicity.score_toxicity(none, toxicity.train(none.select("doc_id", "text"), none.select("doc_id", "toxic"))).count() == 0
    trusted = docs.where("toxic = 0").select("doc_id")
    scored = quality.score_quality(docs, quality.train(docs, trusted)).collect()
    assert len(scored) == 85 and all(0 <= r.score <= 1 for r in scored)
    assert quality.score_quality(none, quality.train(none, trusted.limit(0))).count() == 0


def test_few_labels_beside_much_unlabelled_text(spark):
    # Made-up texts; "badword" marks the toxic ones, and one in a hundred has a label.
    docs = spark.range(6000).selectExpr("id as doc_id", "concat('fine text here ', if(id % 4 = 0, 'badword', '')) as text")
    labels = docs.where("doc_id < 60").selectExpr("doc_id", "cast(doc_id % 4 = 0 as int) as toxic")
    model = toxicity.train(docs, labels, most=60)
    assert model.score("fine text here badword") > 0.5 > model.score("fine text here")
