"""Word tables, phrases and periodic runs against plain versions on small and odd rows."""

import os
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgelake.llm import periodic_runs, phrases, word_blocks, word_encoding

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts that mix white space, marks, scripts and strings of special tokens.
ODD_TEXTS = [
    None, "", " ", " \n\t ", "a  b", "it's  we'll don't 's", "É éà İI ΣΑΣ ς", "x y z \u0085 \x1c q", "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|>",
    "é ́a", "12 34a5 ..,, a.b", "日本 語", "🏠 🏠🏠", "\x00 a\x00b", "long " * 30_000, "x" * 5_000,
]


def test_words_encode_and_decode_like_the_tokenizer(spark, sf_small):
    texts = [*ODD_TEXTS, *(r[0] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect())]
    rows = [(i, t, "x") for i, t in enumerate(texts)] + [(3, "a again", "y"), (None, "no id", None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string")
    encoded = word_encoding.encode_words(docs, WORDS)
    found = sorted((tuple(r) for r in word_encoding.decode_pieces(encoded, WORDS).collect()), key=repr)
    plain, expected = Tokenizer.from_file(WORDS), []
    for doc_id, text, _ in rows:
        ids = plain.encode(text or "", add_special_tokens=False).ids
        expected.append((doc_id, ids, plain.decode(ids, skip_special_tokens=False)))
    assert found == sorted(expected, key=repr)


def test_no_documents_give_no_ids(spark):
    encoded = word_encoding.encode_words(spark.createDataFrame([], "doc_id long, text string"), WORDS)
    assert word_encoding.decode_pieces(encoded, WORDS).collect() == []


def test_packed_numbers_return():
    for numbers in ([], [0], [65534, 65535, 65536, 1, 2**32 - 1, 0, 65535]):
        assert word_blocks.unpack(word_blocks.pack(np.array(numbers, np.int64))).tolist() == numbers


def test_packed_texts_return():
    for numbers in ([], [1], [1, 2, 0, 0, 2, 3, 1, 4], [0, 1, 0], [*range(1, 70_000), 69_999, 0, 5]):
        assert word_blocks.unpack_text(word_blocks.pack_text(np.array(numbers, np.uint32))).tolist() == numbers


def test_blocks_hold_every_word_once(spark):
    docs = spark.createDataFrame([(i, "a b a c" if i % 2 else "b", None) for i in range(50)], "doc_id long, text string, kind string").coalesce(1)
    blocks = word_blocks.number_words(docs, lambda text: text.encode().split(), counted=True, block_bytes=1_000)
    keys = word_blocks.key_rows(blocks, "keys", "counts").collect()
    assert blocks.where("bucket = -1").count() > 2
    assert len(keys) == len({(r.block, k) for r in keys for k in word_blocks.unpack_keys(r["keys"])})
    assert sum(sum(r.counts) for r in keys) == 25 * 5


def test_buckets_follow_the_text_not_the_files(spark):
    docs = spark.range(0, 1_000, 1, 1).select(F.repeat(F.lit("word "), 200_000).alias("text"))
    assert word_blocks.bucket_count(docs) == 10**9 >> 23
    assert word_blocks.bucket_count(docs.limit(0)) == 64


def plain_collocations(rows, least=10, top=2000):
    """Every rule of the phrase search, word by word over all rows."""
    counts, sizes = {}, Counter()
    for text, lang in rows:
        lang = "und" if lang is None else lang
        own = counts.setdefault(lang, Counter())
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            own.update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = []
    for lang, own in counts.items():
        kept = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in kept.items():
            longer = [kept[q] for q in kept if len(q) > len(p) and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1))]
            if any(100 * f >= 50 * a for f in longer):
                continue
            score, _, left, right = min((1_000_000 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, i, p.decode(), -a, left, right, sizes[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


def test_collocations_equal_a_plain_count(spark):
    pick = random.Random(3)
    words = ["the", "The", "a", "b", "of", "é", "No.", "x,", "new", "york", "city\n", "\x00", "🏠", " "]
    rows = [(pick.choice(["  ", " ", "\t"]).join(pick.choices(words, range(14, 0, -1), k=pick.randint(0, 60))), pick.choice(["en", "fr", "p t", None, "und"])) for _ in range(400)]
    rows += [("New York City again", "en")] * 30 + [(None, "en"), ("", None), ("alone", "zz")]
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("n", F.lit("extra")).withColumn("kind", F.lit(1))
    assert sorted(map(tuple, phrases.find_collocations(docs).collect())) == plain_collocations(rows)
    assert phrases.find_collocations(docs.where("false")).collect() == []


def test_pairs_of_dense_and_thin_tiles():
    draw = np.random.default_rng(5)
    left, right = (np.minimum(draw.zipf(1.2, 400_000), 90_000).astype(np.int64) for _ in range(2))
    keys, counts = phrases.count_pairs(left, right)
    expected = np.unique(left << 32 | right, return_counts=True)
    order = np.argsort(keys)
    assert (keys[order] == expected[0]).all() and (counts[order] == expected[1]).all()


def plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def test_runs_equal_a_plain_search(spark):
    pick, rows = random.Random(4), [(1, None), (None, ""), (2, " \n"), (3, "ha " * 3000), (3, "ha " * 3000), (4, "a a a a a"), (5, "x y " * 6 + "x y")]
    for i in range(300):
        words = pick.choices("abcdefgh", k=pick.choice([7, 30, 120])) if i % 3 else pick.choices("ab", k=40)
        begin, period = pick.randrange(len(words)), pick.randint(1, 12)
        for k in range(begin + period, min(len(words), begin + period * pick.randint(3, 9) + pick.randint(0, period))):
            words[k] = words[k - period]
        rows.append((100 + i, pick.choice([" ", "\t\n "]).join(words)))
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, runs string")
    expected = []
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words)
        dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
        expected.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)))
    for size in (1 << 19, 100):
        found = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.collapse_runs(docs, size).collect()]
        assert sorted(found, key=repr) == sorted(expected, key=repr)
    assert periodic_runs.collapse_runs(docs.where("false")).collect() == []
