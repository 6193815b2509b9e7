"""The whole preparation of a corpus, and its stages on their own."""

import pytest

import corpus_pipeline

PASSAGE = "Every page of this site ends with the same long notice.\nIt tells readers where the text comes from.\nIt also says who may copy it and how.\n"


@pytest.fixture(scope="module")
def source(spark, sf001):
    return spark.read.parquet(f"{sf001}/documents.parquet"), sf001


def test_run_keeps_clean_documents_once(spark, sf01, tokenizer_dir):
    folder = sf01  # the smallest table has too few toxic documents to learn from
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, folder).collect()}
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert 0.5 * len(texts) < len(found) <= len(texts) and set(found) <= set(texts)
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null").collect()}
    kept = {toxic: sum(i in found for i in labels if labels[i] == toxic) / list(labels.values()).count(toxic) for toxic in (0, 1)}
    assert kept[1] < kept[0] / 2
    filled = [r.decoded for r in found.values() if len(r.decoded) > 200]
    assert len(set(filled)) == len(filled)  # no copies left
    assert all(r.n_tokens == len(r.ids) for r in found.values())
    assert sum(r.decoded == (texts[i] or "") for i, r in found.items()) > 0.5 * len(found)  # others lost a repeated passage


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_return_the_columns_of_documents(spark, source, name, stage):
    documents, folder = source
    odd = spark.createDataFrame([(-1, None, None, None, None), (-2, "", None, None, 0), (-3, " ", "xx", "s", 1)], documents.schema)
    kept = stage(spark, documents.unionByName(odd), folder)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.where("doc_id < 0").collect()} == {-1, -2, -3}
    assert stage(spark, documents.limit(0), folder).count() == 0


def test_a_repeated_notice_goes_and_one_near_copy_stays(spark, source):
    documents, folder = source
    words = " ".join(f"word{n}" for n in range(60))  # made-up texts
    rows = [(1, PASSAGE + "First.", None, None, 1), (2, "Second.\n" + PASSAGE, None, None, 1), (3, words, None, None, 1), (4, words + " more", None, None, 1)]
    made = spark.createDataFrame(rows, documents.schema)
    lines = {r.doc_id: r.text for r in corpus_pipeline.drop_repeated_lines(spark, made.where("doc_id < 3"), folder).collect()}
    assert lines[1] == PASSAGE + "First." and lines[2].strip() == "Second."
    assert [r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, made.where("doc_id > 2"), folder).collect()] == [3]
