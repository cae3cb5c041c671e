import random

import numpy as np
from pyspark.sql import functions as F

from eventprep.llm import quality, toxicity
from tests.llm.rows import ODD, documents, sentence


def test_toxicity_on_held_out_documents(spark):
    # Made-up insults stand in for toxic words.
    texts, toxic = [], []
    for i in range(900):
        words = sentence(i, 60).split()
        toxic.append(int(i % 4 == 0))
        if toxic[-1]:
            pick = random.Random(i)
            words[pick.randrange(60)] = pick.choice(("vilex", "grubzo", "snarft"))
        texts.append(" ".join(words))
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, t) for i, t in enumerate(toxic) if i % 3], "doc_id long, toxic int")
    model = toxicity.fit(docs, labels)
    rows = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    held = range(0, 900, 3)
    assert np.mean([(rows[i].score >= toxicity.CUT) == bool(toxic[i]) for i in held]) > 0.95
    assert toxicity.drop_toxic(docs, model).count() == sum(not r.toxic for r in rows.values())
    odd = toxicity.score(documents(spark, ODD, lang=None), model).collect()
    assert len(odd) == len(ODD) and all(0 <= r.score <= 1 for r in odd)


def test_toxicity_learns_from_every_labelled_document(spark, monkeypatch):
    # The made-up insult stands in one document in 50, so all of them are needed to learn and calibrate.
    monkeypatch.setattr(toxicity, "DOCUMENTS_PER_PART", 400)
    texts = [sentence(i, 12) + " vilex" * (i % 50 == 0) for i in range(3000)]
    seen, train = [], toxicity.train
    monkeypatch.setattr(toxicity, "train", lambda rows: seen.append(rows) or train(rows))
    docs = documents(spark, texts)
    model = toxicity.fit(docs, docs.select("doc_id", (F.col("doc_id") % 50 == 0).cast("int").alias("toxic")))
    held = docs.where(F.pmod(F.xxhash64(F.lit("toxicity"), "doc_id"), F.lit(4)) == 0).count()
    assert seen[0].count() == 3000 - held and seen[0].select("part").distinct().count() == 8
    assert {r.doc_id for r in toxicity.score(docs, model).where(F.col("score") >= toxicity.CUT).collect()} == set(range(0, 3000, 50))


def test_toxicity_joins_few_labels_like_many(spark, monkeypatch):
    plans, written = [], toxicity.written
    monkeypatch.setattr(toxicity, "written", lambda df, label: plans.append(df._jdf.queryExecution().toString()) or written(df, label))
    docs = documents(spark, ODD)
    toxicity.fit(docs, docs.select("doc_id", F.lit(0).alias("toxic")))
    assert "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]


def test_toxicity_without_labels(spark):
    docs = documents(spark, ODD)
    assert toxicity.fit(docs, spark.createDataFrame([], "doc_id long, toxic int")) == 0.0
    assert toxicity.drop_toxic(docs, 0.0).count() == len(ODD)


def test_quality_orders_grades(spark):
    # Grade 2 is plain prose, grade 1 has some shouting, grade 0 is all shouting.
    texts = [" ".join(w.upper() + "!!" if k % 10 < (10, 4, 0)[i % 3] else w for k, w in enumerate(sentence(i, 80).split())) for i in range(300)]
    docs = documents(spark, texts)
    ratings = spark.createDataFrame([(i, i % 3) for i in range(200)], "doc_id long, grade int")
    model = quality.fit(docs, ratings, grades=3)
    assert (np.diff(model.thresholds) > 0).all()
    held = quality.score(docs, model).where("doc_id >= 200").collect()
    assert np.mean([round(r.expected_grade) == r.doc_id % 3 for r in held]) > 0.9
    assert quality.score(documents(spark, ODD), model).where(F.col("expected_grade").between(0, 2)).count() == len(ODD)
    assert quality.score(docs, quality.fit(docs, ratings.limit(0), grades=3)).count() == 300
