"""Every stage of the corpus pipeline on small tables: what goes, and that all else stays."""

import os

import pytest

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture()
def docs(spark, sf_small):
    return spark.read.parquet(f"{sf_small}/documents.parquet").select(pipeline.COLUMNS)


def test_without_labels_no_document_goes(spark, docs, sf_small):
    unlabelled = docs.withColumn("lang", docs.lang.substr(1, 0)).replace("", None, ["lang"])
    kept = pipeline.known_language(spark, unlabelled, sf_small)
    assert kept.columns == pipeline.COLUMNS and kept.count() == docs.count()


def test_documents_of_other_languages_go(spark, docs, sf_small):
    odd = spark.createDataFrame([(-1, "Это короткий русский текст, который никто не размечал.", None, "a", 1), (-2, None, None, None, None), (-3, "123 !!", "en", "a", 6)], SCHEMA)
    kept = {r.doc_id for r in pipeline.known_language(spark, docs.union(odd), sf_small).collect()}
    assert not kept & {-1, -2, -3} and len(kept) >= 0.9 * docs.count()


def test_boilerplate_goes_and_documents_stay(spark, sf_small):
    rows = [(i, f"menu\nwords of page {i}", "en", "a.example", 0) for i in range(12)] + [(20, None, None, None, None), (21, "", "en", "a.example", 0)]
    kept = {r.doc_id: r for r in pipeline.without_boilerplate(spark, spark.createDataFrame(rows, SCHEMA), sf_small).collect()}
    assert len(kept) == len(rows) and kept[3].text == "words of page 3" and kept[3].n_chars == 15 and kept[20].text is None


def test_one_of_each_group_of_copies_stays(spark, sf_small):
    text = " ".join(f"word{i}" for i in range(100))
    rows = [(1, text, "en", "a", 1), (2, text + " more", "en", "b", 1), (3, "something else entirely here now", "en", "a", 1), (4, None, None, None, None), (5, "", "en", "a", 0), (3, "something else entirely here now", "en", "a", 1)]
    kept = pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, SCHEMA), sf_small)
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_documents_with_benchmark_texts_go(spark, docs, sf_small):
    item = spark.read.parquet(f"{sf_small}/benchmark.parquet").first()["text"]
    rows = [(1, f"Before it. {item} After it.", "en", "a", 1), (2, "A clean text about nothing of that kind.", "en", "a", 1), (3, None, None, None, None)]
    kept = pipeline.without_benchmarks(spark, spark.createDataFrame(rows, SCHEMA), sf_small)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 3]


def test_packing_and_the_whole_pipeline(spark, sf_small):
    packed = pipeline.run(spark, sf_small)
    rows = packed.collect()
    assert max(r["offset"] + r["length"] for r in rows) <= 1024
    assert 0.6 * spark.read.parquet(f"{sf_small}/documents.parquet").count() < len({r["doc_id"] for r in rows})
    assert os.environ["TOKENIZER_DIR"]
