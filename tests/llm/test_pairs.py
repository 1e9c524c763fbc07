"""Similarity joins, repeated passages, benchmark passages and nearest vectors against brute force."""

import random
import re
import tracemalloc
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelake.llm import decontamination, ngram_join, pivot_search, span_dedup
from lodgelake.llm.components import components


def word_sets(texts, n):
    out = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        out.append({tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set())
    return out


def brute_components(ids, texts, n, percent):
    sets, root = word_sets(texts, n), list(range(len(ids)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, j in combinations(range(len(ids)), 2):
        common = len(sets[i] & sets[j])
        if common and 100 * common >= percent * len(sets[i] | sets[j]):
            root[find(i)] = find(j)
    groups = {}
    for i, key in enumerate(ids):
        groups.setdefault(find(i), []).append(key)
    return sorted((ids[i], len(sets[i]), min(groups[find(i)])) for i in range(len(ids)))


def near_copies(rng, count):
    """Made-up texts: edited copies of a few originals, sharing one passage."""
    word = lambda: "".join(rng.choice("abcdefg") for _ in range(4))
    shared = [word() for _ in range(12)]
    originals = [[word() for _ in range(rng.choice([9, 40, 120]))] for _ in range(6)]
    texts = []
    for _ in range(count):
        words = list(rng.choice(originals))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = word()
        texts.append(" ".join(words + shared * (rng.random() < 0.5)))
    return texts


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_components_match_all_pairs(spark, n, percent):
    texts = near_copies(random.Random(percent), 220) + ["", "  \n", "One two", "one TWO", "one two three", None]
    rows = list(enumerate(texts))
    found = ngram_join.similar_documents(spark.createDataFrame(rows, "doc_id long, text string"), n, percent)
    assert sorted(map(tuple, found.collect())) == brute_components([r[0] for r in rows], texts, n, percent)


def test_components_of_documents_table(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    rows = docs.select("doc_id", "text").collect()
    found = ngram_join.similar_documents(docs, 4, 85)
    assert sorted(map(tuple, found.collect())) == brute_components([r[0] for r in rows], [r[1] for r in rows], 4, 85)


def test_similar_documents_odd_rows(spark):
    schema = "doc_id long, text string, component_id string"
    assert ngram_join.similar_documents(spark.createDataFrame([], schema)).count() == 0
    text = "a b c d e f g h"
    rows = [(None, text, "x"), (7, text, "x"), (7, text, None), (7, "other words", "x"), (3, None, "x")]
    found = ngram_join.similar_documents(spark.createDataFrame(rows, schema)).collect()
    assert sorted(map(tuple, found), key=str) == sorted([(None, 4, 7), (7, 4, 7), (7, 4, 7), (7, 1, 7), (3, 0, 3)], key=str)


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i + 1, i) for i in range(40)] + [(100, 101)], "a long, b long")
    found = {r["node"]: r["root"] for r in components(links).collect()}
    assert found == {i: 0 for i in range(1, 41)} | {101: 100}


def test_later_copies_of_a_passage_go(spark):
    passage = "The first made up sentence has eight words. A second one follows it right here! Is this the third of them?"
    rows = [
        (1, f"Opening words stand alone. {passage} Closing words of one."),
        (2, f"Another start.\n{passage.upper()}\nAnother end."),
        (2, f"Another start.\n{passage.upper()}\nAnother end."),
        (3, "Nothing here repeats. Not at all. Really not. No."),
        (4, None), (5, ""), (6, passage + " " + passage),
    ]
    found = span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in found}
    assert len(found) == len(rows)
    assert texts == {1: rows[0][1], 2: "Another start.\nAnother end.", 3: rows[3][1], 4: None, 5: "", 6: ""}
    assert [r["removed"] for r in found if r["doc_id"] == 2] == [[1, 2, 3]] * 2
    assert span_dedup.remove_repeated_spans(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_copies_of_texts_without_sentences_go(spark):
    # Made-up junk of few distinct words, and a text in a script without spaces.
    texts = [f"{word} " * 60 for word in ("Heer", "Are", "To", "Wher", "Outi", "Eronan")] + ["one two " * 40]
    texts += ["すべての人間は、生まれながらにして自由であり、かつ、尊厳と権利とについて平等である。人間は、理性と良心とを授けられており、"
              "互いに同胞の精神をもって行動しなければならない。すべて人は、人種、皮膚の色、性、言語、宗教、政治上その他の意見によるいかなる差別をも受けない。"]
    rows = [(i, text) for i, text in enumerate(texts)] + [(100 + i, text) for i, text in enumerate(texts)]
    found = {r["doc_id"]: r["text"] for r in span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[100 + i] for i in range(len(texts))} == {""}
    assert found[len(texts) - 1] == texts[-1] and all(found[i] for i in range(len(texts)))


def test_last_sentences_of_a_copy_go(spark):
    passage = " ".join(" ".join(f"w{i}x{j}" for j in range(size)) + "." for i, size in enumerate((10, 10, 10, 3, 3)))
    rows = [(1, passage), (2, passage), (3, f"{passage} Other words follow.")]
    found = {r["doc_id"]: r["text"] for r in span_dedup.remove_repeated_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {1: passage, 2: "", 3: "Other words follow."}


def edited(rng, text, edits):
    for _ in range(edits):
        at = rng.randrange(len(text))
        text = text[:at] + rng.choice(["", "x", text[at] + "y"]) + text[at + 1 :]
    return text


def test_benchmark_passages_with_edits(spark):
    rng = random.Random(5)
    prose = lambda n: " ".join("".join(rng.choices("abcdeénoprst", k=rng.randint(2, 8))) for _ in range(n))
    items = [(i, prose(30)) for i in range(8)] + [(8, "too short"), (9, None), (1, "repeated id " + prose(20))]
    docs, expected = [], set()
    for doc_id in range(60):
        text = prose(rng.choice([5, 80, 400]))
        if doc_id % 3 == 0:
            item = rng.randrange(8)
            own = edited(rng, items[item][1], rng.choice([0, 3, 8]))
            text += " " + (own.upper() if doc_id % 2 else own.replace(" ", "\n - ")) + " " + prose(10)
            expected.add((doc_id, item))
        docs.append((doc_id, text))
    docs += [(100, None), (101, ""), (102, items[2][1][: len(items[2][1]) // 2])]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"), block_characters=900)
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_short_benchmark_texts_count_without_edits(spark):
    inside, alone = "What is the capital city of Peru?", "Name a colour"
    docs = [(1, f"Well. {inside.upper()} Lima"), (2, inside.replace("Peru", "Pera") + " and so on"), (3, "Name, a colour!"), (4, "Name a colour of rain"), (5, "")]
    found = decontamination.find_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(7, inside), (8, alone), (9, "?!"), (10, None)], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == [(1, 7, 0), (3, 8, 0)]
    empty = spark.createDataFrame([], "item_id long, doc_id long, text string")
    assert decontamination.find_passages(spark.createDataFrame(docs, "doc_id long, text string"), empty).count() == 0
    assert decontamination.find_passages(empty, spark.createDataFrame([(7, inside)], "item_id long, text string")).count() == 0


def test_repetitive_benchmark_text_in_a_long_repetitive_text():
    index = decontamination.PassageIndex([1, 2], ["a" * 300, "ab" * 100], 0.1, 40, 20)
    text = np.frombuffer(b"a" * 1_000_000 + b"b" + b"a" * 290, np.uint8)
    tracemalloc.start()
    assert list(index.search(np.array([0, 1_000_000, len(text)]), text)) == [(0, 0, 0), (1, 0, 10)]
    assert tracemalloc.get_traced_memory()[1] < 1 << 30
    tracemalloc.stop()


def test_edits_match_full_alignment():
    rng = random.Random(3)
    for _ in range(60):
        item = "".join(rng.choices("abcd", k=40))
        most = 6
        text = "".join(rng.choices("abcd", k=rng.randint(0, 2 * most))) + edited(rng, item, rng.randint(0, 7)) + "ab"
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        found = decontamination.edits_in(np.frombuffer(item.encode(), np.uint8), np.frombuffer(text.encode(), np.uint8), most)
        assert found == min(min(row), most + 1)


def brute_top(rows, k):
    rows = [(i, [int(np.floor(256 * float(np.float32(x)))) for x in v]) for i, v in rows]
    ids, matrix = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    for q in np.flatnonzero(ids % 50 == 0):
        scores = matrix @ matrix[q]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[q]][:k]
        yield from ((int(ids[q]), rank, int(ids[i]), int(scores[i])) for rank, i in enumerate(order, 1))


@pytest.mark.parametrize("block", [4096, 2])
def test_nearest_vectors_match_brute_force(spark, sf_small, block):
    table = spark.read.parquet(f"{sf_small}/embeddings.parquet")
    rows = [(r["vec_id"], r["embedding"]) for r in table.collect()]
    found = pivot_search.top_inner_products(pivot_search.whole_vectors(table), F.col("vec_id") % 50 == 0, block=block, sample=64)
    assert sorted(map(tuple, found.collect())) == sorted(brute_top(rows, 5))


def test_scores_beyond_the_exact_floats(spark):
    rows = [(0, [134217721, 3]), (1, [134217729, 7]), (2, [134217729, 5]), (3, [134217729, 6]), (4, [1, 1])]
    found = pivot_search.top_inner_products(spark.createDataFrame(rows, "vec_id long, v array<long>"), F.col("vec_id") == 0, k=3)
    scores = sorted((-sum(a * b for a, b in zip(rows[0][1], v)), i) for i, v in rows[1:])
    assert sorted(map(tuple, found.collect())) == [(0, rank, i, -s) for rank, (s, i) in enumerate(scores[:3], 1)]


def test_each_block_of_queries_is_stored_before_the_next(spark, monkeypatch):
    steps, search, store = [], pivot_search._search, pivot_search.store
    monkeypatch.setattr(pivot_search, "_search", lambda *a: steps.append("search") or search(*a))
    monkeypatch.setattr(pivot_search, "store", lambda *a: steps.append("store") or store(*a))
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(9)], "vec_id long, v array<long>")
    pivot_search.top_inner_products(vectors, F.lit(True), k=2, block=3)
    assert steps[steps.index("search") :] == ["search", "store"] * 3


def test_nearest_vectors_odd_rows(spark):
    schema = "vec_id long, embedding array<float>"
    rows = [(0, [1.0, 0.0]), (3, [1.0, 0.0]), (2, [1.0, 0.0]), (2, [1.0, 0.0]), (4, None), (5, [1.0, None]),
            (6, [float("nan"), 1.0]), (7, [float("inf"), 1.0]), (None, [9.0, 9.0]), (8, [0.5])]
    search = lambda rows: pivot_search.top_inner_products(pivot_search.whole_vectors(spark.createDataFrame(rows, schema)), F.col("vec_id") == 0)
    assert sorted(map(tuple, search(rows).collect())) == [(0, 1, 2, 65536), (0, 2, 3, 65536), (0, 3, 8, 32768)]
    assert search([]).count() == 0
    assert search([(0, [1.0])]).count() == 0
