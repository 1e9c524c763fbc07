"""Each preparation step over its whole table; every function takes (spark, sf_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.config import work_path
from lodgelake.llm import (
    decontamination, language, ngram_join, packing, periodic_runs, phrases, pivot_search, quality_model, site_lines, span_dedup,
    token_records, warc, word_encoding,
)
from lodgelake.llm.tables import read_table, store

END_ID = 2


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names on every node."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token records and report what the files hold per document."""
    folder = work_path(spark, "token-records")
    token_records.write_token_records(
        read_table(spark, sf_dir, "documents"), folder, tokenizer_file("word_bpe_49k.json"), END_ID)
    return token_records.read_token_records(spark, folder, with_ids=False)


def repeated_passages_removed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the passages that an earlier document already has."""
    return span_dedup.remove_repeated_spans(read_table(spark, sf_dir, "documents"))


def near_duplicate_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Components of documents whose sets of four-word runs have a Jaccard similarity of 0.85 or more."""
    return ngram_join.similar_documents(read_table(spark, sf_dir, "documents"), n=4, percent=85)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~held_out))
    return language.identify_languages(docs, model, ["doc_id"]).withColumn("held_out", held_out).select(
        "doc_id", "held_out", "lang_pred", "score", "rejected")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every document, learned from the labels that aren't held out."""
    measured = store(quality_model.document_statistics(read_table(spark, sf_dir, "documents")), "statistics")
    held_out = language.held_out(F.col("doc_id"))
    labels = read_table(spark, sf_dir, "labels").select("doc_id", F.col("quality").alias("label")).where(~held_out)
    model = quality_model.fit_quality_model(measured.join(labels, "doc_id"))
    return quality_model.score_quality(measured, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth vector with all others."""
    vectors = pivot_search.whole_vectors(read_table(spark, sf_dir, "embeddings"))
    return pivot_search.top_inner_products(vectors, F.col("vec_id") % 50 == 0)


def site_boilerplate_dropped(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines that more than a tenth of their site's pages carry."""
    return site_lines.drop_boilerplate_lines(read_table(spark, sf_dir, "documents"))


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all pages to web archives and report the records that the archives hold."""
    folder = work_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), folder)
    return warc.read_archives(spark, folder)


def leaked_benchmark_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document that holds a benchmark text, with the text's id and the edits between them."""
    return decontamination.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1,024 tokens."""
    return packing.pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_file("byte_bpe_50k.json"), END_ID)


def collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 2,000 phrases of two or three words that keep together best, per language."""
    return phrases.find_collocations(read_table(spark, sf_dir, "documents"))


def periodic_run_report(docs: DataFrame) -> DataFrame:
    """Per document: how many periodic runs it has, the longest one, and digests of all runs and of the text without repeats."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("under"))))
    listed = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    return periodic_runs.collapse_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.before")).alias("start"), F.col("longest.length").alias("length"),
        (-F.col("longest.under")).alias("period"), F.expr("1000 * longest.length div -longest.under").alias("exponent_milli"),
        F.sha2(F.array_join(listed, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))


def words_encoded_and_decoded(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of all documents and the text they stand for, as digests."""
    vocabulary = tokenizer_file("word_bpe_49k.json")
    encoded = word_encoding.encode_words(read_table(spark, sf_dir, "documents"), vocabulary)
    return word_encoding.decode_pieces(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
