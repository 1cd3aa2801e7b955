"""The quality classifier on built documents with few labels, missing ids and repeated ids."""

import numpy as np

from shipment_analytics.llm import document_quality as module
from shipment_analytics.llm.document_quality import CoTraining, fit_quality_model, keep_good

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, quality int, toxic int"


def test_few_labels_among_many_documents(spark):
    # Made-up texts: even documents are good, odd ones bad.
    draw = np.random.default_rng(5)
    words = [["river", "meadow", "harvest", "letter"], ["jackpot", "winner", "casino", "bonus"]]
    texts = [" ".join([*draw.permutation(words[i % 2]), f"w{draw.integers(50)}"]) for i in range(6000)]
    documents = spark.createDataFrame([(i, t, "en", "web", len(t)) for i, t in enumerate(texts)], DOCUMENTS)
    labels = spark.createDataFrame([(i, 1 - i % 2, 0) for i in range(120)], LABELS)
    kept = {r.doc_id for r in keep_good(documents, labels, CoTraining(sample_rows=200)).select("doc_id").collect()}
    assert kept == set(range(0, 6000, 2))


def test_sample_is_bounded_without_distinct_ids(spark, monkeypatch):
    rows = [(None, "no id", "en", "web", 5)] * 2000 + [(7, "same id", "en", "web", 7)] * 2000 + [(i, f"text {i}", "en", "web", 8) for i in range(100, 1100)]
    labels = [(7, 1, 0)] + [(i, i % 2, 0) for i in range(100, 600)]
    drawn = []
    monkeypatch.setattr(module, "co_train", lambda views, known, settings: drawn.append(known))
    fit_quality_model(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, LABELS), CoTraining(sample_rows=400))
    assert 200 < (drawn[0] >= 0).sum() <= 400 and 200 < (drawn[0] < 0).sum() <= 400
