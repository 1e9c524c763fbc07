"""Token records, packing, archives, line dedup and the fitted models: round trips and held-out accuracy."""

import os
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgelake.config import work_path
from lodgelake.llm import language, packing, quality_model, site_lines, token_records, warc
from lodgelake.llm.tokens import TextEncoder

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
# Made-up strings that mix white space, marks and scripts.
ODD_TEXTS = [
    "", " ", "  ", "a  b", "a   b", "a \n b\n\n  c", " lead", "trail ", "it's  we'll don't 's", "É éà İI ΣΑΣ ς", "a\t b \t c",
    "x y  z", "<|endoftext|> <|endoftext|>", "a<|ENDOFTEXT|> b  <|endoftext|>\n", "é é a ́b", "12 34a5 ..,, a.b, c.\nD. e,\nF_ g'\n\nH", "a.\n\nb", "wörld!?\nÍa&&&", "日本 語", "🏠 🏠🏠",
]


@pytest.mark.parametrize("path", [WORDS, BYTES])
@pytest.mark.parametrize("plain_specials", [False, True])
def test_encoder_equals_tokenizer(spark, sf_small, path, plain_specials):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(path)
    plain.encode_special_tokens = plain_specials
    texts = [r[0] for r in spark.read.parquet(f"{sf_small}/documents.parquet").select("text").collect()]
    for encoder in (TextEncoder(path, plain_specials=plain_specials), TextEncoder(path, 10, plain_specials)):
        for text in ODD_TEXTS + texts:
            assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids, text


def test_token_records_round_trip(spark):
    rows = [(i * 7 % 31, f"text number {i} " * (i % 5)) for i in range(31)] + [(None, "no id"), (5, None), (5, "again"), (40, "x " * 50_000)]
    folder = work_path(spark, "records")
    token_records.write_token_records(spark.createDataFrame(rows, "doc_id long, text string"), folder, WORDS, 2)
    found = sorted(map(tuple, token_records.read_token_records(spark, folder).collect()), key=lambda r: r[1])
    encoder, start = TextEncoder(WORDS), 0
    ordered = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or ""))
    assert len(found) == len(rows)
    for (doc_id, text), row in zip(ordered, found):
        ids = [*encoder.encode(text or "").tolist(), 2]
        assert row == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")), ids)
        start += len(ids)


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"payload"))
    assert bytes(token_records.unframe(memoryview(record))) == b"payload"
    for place in (3, 14, len(record) - 1):
        record[place] ^= 1
        with pytest.raises(ValueError):
            token_records.unframe(memoryview(record))
        record[place] ^= 1


def test_empty_token_records(spark):
    folder = work_path(spark, "records")
    token_records.write_token_records(spark.createDataFrame([], "doc_id long, text string"), folder, WORDS, 2)
    assert token_records.read_token_records(spark, folder).count() == 0


def test_packing_places_every_token_once(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text").union(
        spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (9, None), (9, "word " * 3000)], "doc_id long, text string"))
    rows = packing.pack_documents(docs, BYTES, 2, 1024).collect()
    sequences, documents = {}, Counter()
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        documents[r["doc_id"]] += r["length"]
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    encoder = TextEncoder(BYTES)
    expected = Counter()
    for r in docs.collect():
        expected[r["doc_id"]] += len(encoder.encode(r["text"] or "")) + 1
    assert documents == expected
    assert len(sequences) <= 1.01 * -(-sum(expected.values()) // 1024) + 1
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), BYTES, 2).count() == 0


def test_histogram_packing_uses_every_piece():
    random = np.random.default_rng(1)
    for counts in ({}, {1024: 3}, {1: 5000}, {600: 10, 424: 7, 5: 3}, Counter(random.integers(1, 1025, 5000).tolist())):
        plan = packing.pack_histogram(dict(counts), 1024)
        used = Counter()
        for pattern, times in plan:
            assert sum(pattern) <= 1024 and times > 0
            for length in pattern:
                used[length] += times
        assert used == Counter(counts)


def archive(spark, rows, range_bytes):
    folder = work_path(spark, "archives")
    warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), folder)
    return sorted(map(tuple, warc.read_archives(spark, folder, range_bytes).collect()), key=str)


@pytest.mark.parametrize("range_bytes", [700, 16 << 20])
def test_archives_round_trip(spark, range_bytes):
    # Made-up pages; some hold text that looks like a record.
    fake = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 12\r\n\r\n<p>not a record</p>\r\n\r\n"
    rows = [(i, f"http://host.example/{i}", ("é<p>page</p>" * (i % 40)) + fake * (i % 3)) for i in range(150)]
    rows += [(500, "http://a.example/ x\r\ny", "same " * 40), (200, None, "same " * 40), (None, "u", "same " * 40), (7000, "u", None), (7001, "u", "")]
    found = archive(spark, rows, range_bytes)
    first = {}
    for page_id, _, html in rows:
        if page_id is not None:
            first[html] = min(page_id, first.get(html, page_id))
    import hashlib

    expected = []
    for page_id, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) >= 100 and first[html] != page_id
        expected.append((page_id, len(data), hashlib.sha256(data).hexdigest(), "revisit" if revisit else "response", first[html] if revisit else None))
    assert found == sorted(expected, key=str)


@pytest.mark.parametrize("range_bytes", [50_000, 16 << 20])
def test_archives_with_long_urls(spark, range_bytes):
    rows = [(i, "data:text/plain," + "x" * (70_000 * i), f"page {i}") for i in range(4)]
    assert [(r[0], r[1], r[3]) for r in archive(spark, rows, range_bytes)] == [(i, 6, "response") for i in range(4)]


def test_no_pages_no_records(spark):
    assert archive(spark, [], 1000) == []


def test_site_lines(spark):
    rows = [(i, f"Site menu\nown line {i}\n\nlast {i}", "a.example", i) for i in range(30)]
    rows += [(100 + i, "copied page\nof one text", "a.example", 0) for i in range(50)]
    rows += [(200 + i, f"Site menu\nbody {i}", "small.example", 0) for i in range(2)] + [(300, "Site menu", None, 0), (301, None, "a.example", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, boilerplate int")
    found = {r["doc_id"]: r for r in site_lines.drop_boilerplate_lines(docs).collect()}
    assert len(found) == len(rows)
    assert found[3]["text"] == "own line 3\n\nlast 3" and found[3]["lines_dropped"] == 1 and found[3]["boilerplate"] == 3
    assert all(found[k]["text"] == text for k, text, source, _ in rows if k >= 100)
    assert site_lines.drop_boilerplate_lines(docs.limit(0)).count() == 0


@pytest.mark.parametrize("pages", [3, 5, 9])
def test_lines_of_a_site_of_few_pages(spark, pages):
    rows = [(i, f"own line {i}\nSite footer", "few.example") for i in range(pages)]
    found = site_lines.drop_boilerplate_lines(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r["doc_id"]: r["text"] for r in found} == {i: f"own line {i}" for i in range(pages)}


def test_site_lines_run_in_the_jvm(spark, sf_small, capsys):
    site_lines.drop_boilerplate_lines(spark.read.parquet(f"{sf_small}/documents.parquet")).explain()
    assert "Python" not in capsys.readouterr().out


def test_languages_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    held_out = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~held_out))
    found = language.identify_languages(docs.where(held_out), model, ["lang"]).collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in found]) > 0.98
    assert sum(r["rejected"] for r in found) == 0
    odd = spark.createDataFrame([(1, None, "x"), (2, "", "x"), (3, "123 ...", "x"), (4, "ж" * 200, "x")], "doc_id long, text string, score string")
    rows = {r["doc_id"]: r for r in language.identify_languages(odd, model, ["doc_id"]).collect()}
    assert all(rows[i]["lang_pred"] == "und" and rows[i]["score"] == 0 for i in (1, 2, 3))
    assert all(r["rejected"] for r in rows.values())
    nothing = language.fit_language_model(docs.limit(0))
    assert {r["lang_pred"] for r in language.identify_languages(docs, nothing, ["doc_id"]).collect()} == {"und"}


def test_a_language_of_one_repeated_text_is_learned(spark):
    english, french = "the same short English text, over and over", "un texte français numéro {} parmi beaucoup d'autres"
    rows = [("en", english)] * 3000 + [("fr", french.format(i)) for i in range(300)] + [(None, "x"), ("de", None)]
    model = language.fit_language_model(spark.createDataFrame(rows, "lang string, text string"), texts_per_language=100)
    assert sorted(set(model.languages)) == ["en", "fr"]
    found = language.identify_languages(spark.createDataFrame([(english,), (french.format("neuf"),)], "text string"), model, ["text"])
    assert sorted(r.lang_pred for r in found.collect()) == ["en", "fr"]
    with pytest.raises(ValueError):
        language.identify_languages(found, model, ["score"])


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_texts_of_unlearned_languages_are_rejected(spark, data_root, size):
    docs = spark.read.parquet(f"{data_root}/{size}/documents.parquet")
    held_out = language.held_out(F.col("doc_id"))
    model = language.fit_language_model(docs.where(~held_out))
    unlearned = [
        "To jest krótki tekst po polsku.", "Tämä on lyhyt suomenkielinen teksti.", "Это короткий русский текст.", "これは短い日本語の文章です。",
        "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.",
        "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
        "Все люди рождаются свободными и равными в своем достоинстве и правах.",
        "Bütün insanlar hür, haysiyet ve haklar bakımından eşit doğarlar. Akıl ve vicdana sahiptirler ve birbirlerine karşı "
        "kardeşlik zihniyeti ile hareket etmelidirler.",
        "Tutti gli esseri umani nascono liberi ed eguali in dignità e diritti. Essi sono dotati di ragione e di coscienza e devono "
        "agire gli uni verso gli altri in spirito di fratellanza.",
        "9f86d081884c7d659a2feaa0c55ad015",  # a made-up hex string
    ]
    rows = spark.createDataFrame([(text,) for text in unlearned], "text string")
    assert [r["text"] for r in language.identify_languages(rows, model, ["text"]).where("not rejected").collect()] == []
    known = docs.where(held_out & F.col("text").rlike(r"\p{L}"))
    for some in (known, known.where("length(text) < 64")):
        rejected = [r["rejected"] for r in language.identify_languages(some, model, ["doc_id"]).collect()]
        assert sum(rejected) <= 0.01 * len(rejected)


def test_quality_of_held_out_documents(spark, sf_mid):
    docs = spark.read.parquet(f"{sf_mid}/documents.parquet")
    labels = spark.read.parquet(f"{sf_mid}/labels.parquet").withColumnRenamed("quality", "label")
    measured = quality_model.document_statistics(docs).join(labels, "doc_id")
    held_out = language.held_out(F.col("doc_id"))
    model = quality_model.fit_quality_model(measured.where(~held_out))
    scores = quality_model.score_quality(measured.where(held_out), model).join(labels, "doc_id").collect()
    assert all(0 <= r["score"] <= 1 for r in scores)
    assert np.mean([(r["score"] >= 0.3) == r["label"] for r in scores]) > 0.9
    odd = quality_model.document_statistics(spark.createDataFrame([(1, None), (2, ""), (None, "x")], "doc_id long, text string"))
    assert quality_model.score_quality(odd, model).count() == 3
    nothing = quality_model.fit_quality_model(measured.limit(0))
    assert {r["score"] for r in quality_model.score_quality(odd, nothing).collect()} == {0.5}


def test_isotonic_steps_rise():
    steps, values = quality_model.isotonic(np.array([3.0, 1.0, 2.0, 4.0]), np.array([0.0, 0.0, 1.0, 1.0]))
    assert values.tolist() == [0.0, 0.5, 1.0] and steps.tolist() == [1.0, 2.5, 4.0]
