"""Held-out accuracy of the learned operators, and their answers for odd rows."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from navette.llm import language, queries, quality_classifier, toxicity
from navette.llm.common import read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    # The larger table has enough labels to learn from.
    folder = sf001.replace("sf0.01", "sf0.1")
    return folder, read_table(spark, folder, "labels")


def rates(scored, labels, label):
    """Share predicted as 1 among held-out rows labelled 1 and labelled 0."""
    rows = scored.where("held_out").join(labels, "doc_id").groupBy(label).agg(F.avg("predicted").alias("rate")).collect()
    found = {r[label]: r["rate"] for r in rows}
    return found[1], found[0]


def test_quality_scores_separate_held_out_labels(spark, tables):
    good, bad = rates(queries.score_quality(spark, tables[0]), tables[1], "quality")
    assert good > 0.95 and bad < 0.25


def test_toxicity_scores_separate_held_out_labels(spark, tables):
    toxic, clean = rates(queries.score_toxicity(spark, tables[0]), tables[1], "toxic")
    assert toxic > 0.85 and clean < 0.03


def test_languages_of_held_out_documents(spark, tables):
    got = queries.identify_languages(spark, tables[0]).where("held_out")
    right = got.join(read_table(spark, tables[0], "documents").select("doc_id", "lang"), "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")))
    assert right.first()[0] > 0.98


def test_odd_rows_get_scores(spark, corpus, no_documents):
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(60)], "doc_id long, quality int, toxic int")
    models = [
        (quality_classifier.score, quality_classifier.learn(corpus, labels, F.lit(True))),
        (toxicity.score, toxicity.learn(corpus, labels, F.lit(True))),
        (language.identify, language.learn(corpus, F.lit(True))),
    ]
    for apply, model in models:
        rows = apply(corpus, model).collect()
        assert len(rows) == corpus.count() and all(0 <= r.score <= 1 for r in rows)
        assert apply(no_documents, model).count() == 0
    assert {r.lang_pred for r in rows if r.doc_id in (0, 1, 2)} == {"und"}


def test_learning_from_nothing(no_documents, spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert quality_classifier.score(docs, quality_classifier.learn(no_documents, labels, F.lit(True))).count() == 1
    assert toxicity.score(docs, toxicity.learn(no_documents, labels, F.lit(True))).count() == 1
    assert language.identify(docs, language.learn(no_documents, F.lit(True))).first().lang_pred == "und"


def test_long_texts_are_learned_from_their_worst_passages(spark):
    # Made-up words; the only telling ones come after 30,000 others.
    filler = " ".join(f"word{i % 97}" for i in range(30_000))
    rows = [(i, filler + (" grobble snarf vexing " if i % 2 else " ") + "calm end", i % 2) for i in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    sample = docs.withColumnRenamed("toxic", "label")
    values = toxicity.word_values(sample)
    for _, text, toxic in rows[:4]:
        chosen = toxicity.telling_stretches(text, values)
        assert len(chosen) < len(text) / 10 and ("grobble snarf vexing" in chosen) == bool(toxic)
    model = toxicity.learn(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"), F.lit(True))
    scores = {r.doc_id % 2: r.score for r in toxicity.score(docs, model).collect()}
    assert scores[1] > 0.5 > scores[0]


def test_training_takes_little_memory_for_a_large_vocabulary():
    # Made-up words, all different.
    texts = [" ".join(f"mot{text:03}inventé{word:04}" for word in range(600)) for text in range(100)]
    tracemalloc.start()
    try:
        toxicity.train(texts, np.arange(100) % 2.0)
        assert tracemalloc.get_traced_memory()[1] < 200e6
    finally:
        tracemalloc.stop()
