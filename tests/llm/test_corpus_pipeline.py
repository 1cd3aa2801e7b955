"""Every stage of the corpus pipeline on built documents with odd rows."""

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = " ".join(f"question{i}" for i in range(20))
ESSAY = " ".join(f"essay{i}" for i in range(60))
# Made-up texts.
TEXTS = [
    (1, "a line that two documents share\nown words of one"),
    (2, "a line that two documents share\n\v\r\f"),
    (3, "a line that two documents share\nown words of three\n"),
    (4, None), (5, ""), (6, " \t\n"),
    (10, ESSAY), (11, ESSAY + " more"), (12, ESSAY),
    (20, PASSAGE.upper() + " and an answer"), (21, "river " * 40_000),
    (30, "repeated row"), (30, "repeated row"), (None, "no id, one line of text"),
]


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(1, 1, 0), (2, None, 0), (None, 0, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("b", PASSAGE), (None, None)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    spark.createDataFrame([(i, t, "en", None, len(t or "")) for i, t in TEXTS], DOCUMENTS).write.parquet(f"{tmp_path}/documents.parquet")
    return str(tmp_path)


def _after(spark, folder, stage):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    kept = corpus_pipeline.__dict__[stage](spark, docs, folder)
    assert kept.columns == docs.columns
    return {(r.doc_id, r.text) for r in kept.collect()}


def test_stages(spark, folder):
    rows = set(TEXTS)
    assert _after(spark, folder, "good_documents") == rows
    lines = _after(spark, folder, "without_repeated_lines")
    assert {i for i, _ in lines} == {i for i, _ in rows} - {2, 11, 12} | {11}
    assert (3, "own words of three\n") in lines and (1, TEXTS[0][1]) in lines
    assert rows - _after(spark, folder, "one_of_each_group") == {TEXTS[7], TEXTS[8]}
    assert rows - _after(spark, folder, "without_benchmarks") == {TEXTS[9]}


def test_whole_pipeline(spark, folder):
    got = corpus_pipeline.run(spark, folder).collect()
    assert sorted((r.doc_id for r in got if r.doc_id), key=int) == [1, 3, 4, 5, 6, 10, 21, 30, 30]
    assert all(r.decodes_to_text for r in got) and sum(r.doc_id is None for r in got) == 1


def test_no_documents(spark, folder):
    docs = spark.createDataFrame([], DOCUMENTS)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0
