"""Results recomputed in a plain way on small inputs, row by row."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelake.llm import language, packing, quality_model, span_dedup

BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def covered_sentences(texts, run, min_words):
    """For each text, a list of sentences, the places covered by a run that occurred earlier."""
    places = defaultdict(set)
    for doc, sentences in enumerate(texts):
        sizes = [len(s.split()) for s in sentences]
        for i in range(len(sentences)):
            long_enough = [j for j in range(i + run, len(sentences) + 1) if sum(sizes[i:j]) >= min_words]
            if long_enough:
                places[tuple(sentences[i : long_enough[0]])].add((doc, i))
            long_enough = [j for j in range(i + 1 - run, -1, -1) if sum(sizes[j : i + 1]) >= min_words]
            if long_enough:
                places[tuple(sentences[long_enough[0] : i + 1])].add((doc, long_enough[0]))
    covered = defaultdict(set)
    for span, found in places.items():
        for doc, at in sorted(found)[1:]:
            covered[doc].update(range(at, at + len(span)))
    return covered


@pytest.mark.parametrize("run, min_words", [(3, 20), (2, 5)])
def test_repeated_spans(spark, run, min_words):
    rng = random.Random(5)
    pool = [" ".join(f"w{rng.randrange(900)}" for _ in range(rng.randint(1, 14))) + "." for _ in range(60)]
    texts = []
    for _ in range(150):
        at = rng.randrange(50)
        texts.append(pool[at : at + rng.randrange(12)] + rng.choices(pool, k=rng.randrange(6)))
    rows = [(i, " ".join(sentences)) for i, sentences in enumerate(texts)]
    found = span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string").repartition(7), run, min_words).collect()
    expected = covered_sentences(texts, run, min_words)
    assert {r["doc_id"]: set(r["removed"] or []) for r in found} == {i: expected[i] for i in range(len(texts))}
    for r in found:
        assert r["text"].split() == " ".join(s for i, s in enumerate(texts[r["doc_id"]]) if i not in expected[r["doc_id"]]).split()
    assert any(expected.values())


def test_pieces_are_the_tokenizer_s_ids(spark, sf_small):
    from tokenizers import Tokenizer

    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "word " * 5000), (-4, "a <|endoftext|> b")], "doc_id long, text string")
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").dropDuplicates(["doc_id"]).union(odd)
    pieces = defaultdict(list)
    for r in packing.pack_documents(docs, BYTES, 2, 1024).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
    tokenizer = Tokenizer.from_file(BYTES)
    for doc_id, text in docs.collect():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        start = 0
        for number, (piece, begins, length, checksum) in enumerate(sorted(pieces[doc_id])):
            assert (piece, begins) == (number, start) and (length == 1024 or number == 0)
            assert checksum == zlib.crc32(ids[start : start + length].tobytes())
            start += length
        assert start == len(ids) and len(pieces[doc_id]) == -(-len(ids) // 1024)


def test_summed_equations_give_the_ridge_solution(spark, sf_mid):
    docs, labels = (spark.read.parquet(f"{sf_mid}/{t}.parquet") for t in ("documents", "labels"))
    measured = quality_model.document_statistics(docs).join(labels.withColumnRenamed("quality", "label"), "doc_id").where(~language.held_out(F.col("doc_id")))
    model = quality_model.fit_quality_model(measured, features=60)
    rows = measured.where("label is not null").select("stats", "label", (F.pmod(F.xxhash64("stats"), F.lit(1_000_000)) % 4 == 0).alias("calibrates")).toPandas()
    fitted = rows[~rows["calibrates"]]
    x = model.features(np.stack(fitted["stats"]))
    direct = np.linalg.solve(x.T @ x + 1e-3 * len(x) * np.eye(x.shape[1]), x.T @ fitted["label"].to_numpy(float))
    assert np.allclose(x @ direct, x @ model.weights, atol=1e-6)


def test_random_features_approximate_the_gaussian_kernel(spark):
    size, rng = len(quality_model.STATISTICS), np.random.default_rng(3)
    nothing = spark.createDataFrame([], "doc_id long, stats array<double>, label int")
    model = quality_model.fit_quality_model(nothing, features=2_000)
    points = rng.normal(0, 0.7, (6, size))
    waves = model.features(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points[None]) ** 2).sum(axis=2) / (2 * size))
    assert np.abs(waves @ waves.T - kernel).max() < 0.12
