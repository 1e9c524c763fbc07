"""From raw documents to packed training sequences, one written table per stage.

Languages are identified, site boilerplate goes, one document of each group of near copies stays,
documents that hold benchmark texts go, and the rest is tokenized and packed.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgelake.llm import decontamination, language, ngram_join, packing, site_lines
from lodgelake.llm.queries import END_ID, tokenizer_file
from lodgelake.llm.tables import broadcast_ids, read_table, store

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that read like one of the labelled languages; the others are rejected.

    Without a labelled document there is nothing to compare with, and every document stays.
    """
    model = language.fit_language_model(docs.where(~language.held_out(F.col("doc_id"))))
    if not model.languages:
        logging.getLogger(__name__).warning("no document has a language label: none is rejected for its language")
        return docs.select(COLUMNS)
    return language.identify_languages(docs, model, COLUMNS).where("not rejected").select(COLUMNS)


def without_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the lines that more than a tenth of their site's pages carry."""
    return site_lines.drop_boilerplate_lines(docs.select(COLUMNS)).withColumn("n_chars", F.length("text").cast("long")).select(COLUMNS)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies: five-word runs, similarity 0.8.

    Rows that repeat that id with other text stay as well; equal rows become one.
    """
    groups = ngram_join.similar_documents(docs).where("doc_id <=> component_id")
    firsts = broadcast_ids(store(groups.select("doc_id").distinct(), "first-copies"))
    kept = docs.alias("d").join(firsts.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left_semi")
    return kept.withColumn("version", F.xxhash64("text")).dropDuplicates(["doc_id", "version"]).select(COLUMNS)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark text."""
    leaks = decontamination.find_passages(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    leaks = broadcast_ids(store(leaks, "leaks"))
    return docs.join(leaks, "doc_id", "left_anti").select(COLUMNS)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of 1,024 tokens."""
    return packing.pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), END_ID)


STAGES = [
    ("language ID", known_language),
    ("line dedup", without_boilerplate),
    ("n-gram Jaccard join", one_of_near_copies),
    ("benchmark decontamination", without_benchmarks),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each starts from the table that the last one wrote."""
    docs = read_table(spark, sf_dir, "documents").select(COLUMNS)
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = store(docs, name.replace(" ", "-"))
    return docs
