import base64
import functools
import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from credsift.llm.exact import exact_groups
from credsift.llm.fingerprints import fingerprint_pairs
from credsift.llm.language import document_languages, identify, page_languages
from credsift.llm.ngram_model import ORDER, discounts, histories, score_texts, tokens, train
from credsift.llm.warc import archive_pages


def squeeze(text):
    return re.sub(r"[\x20\x09-\x0D]+", "", text or "")


def test_copies_equal_grouping_in_memory(spark):
    texts = ["a b", "ab", " ab", None, "", "\n", "x" * 40, "x" * 39 + "y", "x" * 9000, "x " * 9000, "x" * 8999 + "y",
             "é" * 600, "é\t" * 600, "ab ", "b"] + ["copy  of a line"] * 30
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    groups = {}
    for i, t in enumerate(texts):
        groups.setdefault(squeeze(t), []).append((-len(t or ""), i))
    for r in exact_groups(df).collect():
        group = groups[squeeze(texts[r.id])]
        assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), min(group)[1] == r.id)
        assert r.text_sha256 == hashlib.sha256(squeeze(texts[r.id]).encode()).hexdigest()


def test_archived_pages_come_back(spark):
    html = ["<p>a</p>", None, "", "<p>a</p>", "é\r\n\r\nWARC/1.1\r\n\x00", "x" * 100_000, "<p>a</p>"]
    rows = [(i, f"http://h.example/{i} ä\r\n", h) for i, h in enumerate(html)] + [(3, None, "<p>a</p>"), (None, "u", "late")]
    df = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    for least in (0, 1, 9):
        found = archive_pages(df, least_bytes=least).collect()
        assert sorted(str(r.page_id) for r in found) == sorted(str(r[0]) for r in rows)
        for r in found:
            payload = next((h or "").encode() for i, _, h in rows if i == r.page_id)
            first = min(i for i, _, h in rows if i is not None and (h or "").encode() == payload) if r.page_id is not None else None
            assert (r.payload_bytes, r.payload_digest) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
            assert r.record_type == ("revisit" if first != r.page_id and len(payload) >= least else "response") or r.page_id == 3
            assert r.refers_to == (first if r.record_type == "revisit" else None)


def test_fingerprints_follow_weighted_similarity(spark):
    a = "w1 w2 w3 w4 " * 3 + " ".join(f"t{i}" for i in range(300))
    texts = [a, a, None, "", "é", a.replace("t1", "u1")]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = {r.doc_id: r for r in fingerprint_pairs(df).collect()}
    assert len(rows) == len(texts)
    assert rows[0].fingerprint == rows[1].fingerprint != rows[5].fingerprint
    assert (rows[1].near_next, rows[3].near_next, rows[2].near_next) == (1, 1, 0)
    for i, text in enumerate(texts):
        text, following = text or "", texts[i - 1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert (rows[i].n_chars, rows[i].edited_sha256) == (len(text), hashlib.sha256(edited.encode()).hexdigest())
        count = lambda t: {w: t.split().count(w) for w in t.split()}
        x, y = count(text), count(edited)
        both, either = (sum(f(x.get(w, 0), y.get(w, 0)) for w in x | y) for f in (min, max))
        assert rows[i].near_edited == pytest.approx(both / either if either else 1, abs=0.16)


def test_fingerprints_give_heavy_words_their_share(spark):
    others = lambda name, n: " " + " ".join(f"{name}{i}" for i in range(n))
    texts = ["heavy " * 300 + others("a", 300), "heavy " * 300 + others("b", 300), "heavy " * 3 + others("c", 3), "heavy " * 3 + others("d", 3),
             "heavy " * 3000 + others("e", 3000), "heavy " * 1500 + others("f", 1500)]
    rows = {r.doc_id: r for r in fingerprint_pairs(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(len(r.fingerprint) == 6 * 128 for r in rows.values())
    assert [rows[i].near_next for i in (1, 3, 5)] == pytest.approx([1 / 3, 1 / 3, 1 / 5], abs=0.16)


def test_model_scores_beat_word_counts_on_held_out_text(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    rows = score_texts(df).filter("held_out").collect()
    assert len(rows) > 100 and sum(r.score for r in rows) > sum(r.base_score for r in rows)
    assert all(r.score < 0 for r in rows)


def test_chances_of_all_next_words_add_up_to_one(spark):
    draw = random.Random(8)
    words = [f"w{i}" for i in range(40)]
    texts = [" ".join(draw.choices(words, range(1, 41), k=draw.randint(0, 30))) for _ in range(300)]
    model = train(spark.createDataFrame([(t,) for t in texts], "text string").repartition(3))
    model.open()
    following, first = tokens(pa.array([" ".join([*words, "unknown"])]))
    assert model.n_words == 41 and first[-1] == 42
    after = histories(following, first, ORDER)
    for history in ([h[i] for h in after] for i in range(42)):
        counts, chances = model.score(following, [np.full(42, h) for h in history])
        assert chances.sum() == pytest.approx(1) and chances.min() > 0
        assert counts.sum() == model.n_tokens == sum(len(t.split()) + 1 for t in texts)


@pytest.mark.parametrize("order", [2, 3, 4])
def test_scores_equal_those_of_plain_dictionaries(spark, order):
    draw = random.Random(order)
    texts = [" ".join(draw.choices("a b c d e f g".split(), range(1, 8), k=draw.randint(0, 25))) for _ in range(200)] + ["new words", None, "É é A"]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    held_out = {i: zlib.crc32(str(i).encode()) % 7 == 2 for i in range(len(texts))}
    lower = lambda t: re.sub("[A-Z]", lambda m: m[0].lower(), t or "").split()
    padded = [["<"] * (order - 1) + lower(t) + [">"] for t in texts]
    grams = [Counter() for _ in range(order)]
    for i, t in enumerate(padded):
        if not held_out[i]:
            grams[-1].update(tuple(t[j - order + 1: j + 1]) for j in range(order - 1, len(t)))
    for n in range(order - 1, 0, -1):
        grams[n - 1].update(g[1:] for g in grams[n])
    taken = [discounts([sum(c == k for c in g.values()) for k in range(1, 5)]) for g in grams]
    seen = Counter(w for i, t in enumerate(padded) if not held_out[i] for w in t[order - 1:])

    def chance(gram):
        if not gram:
            return 1 / (len(seen) + 1)
        counts, d = grams[len(gram) - 1], taken[len(gram) - 1]
        beside = [c for g, c in counts.items() if g[:-1] == gram[:-1]]
        if not beside:
            return chance(gram[1:])
        c = counts[gram]
        return (c - d[min(c, 3)] + sum(d[min(x, 3)] for x in beside) * chance(gram[1:])) / sum(beside)

    chance = functools.cache(chance)
    rows = score_texts(df, order=order).collect()
    assert len(rows) == len(texts)
    total = sum(seen.values())
    for r in rows:
        t = padded[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held_out[r.doc_id], len(t) - order + 1, total)
        assert r.n_known == sum(w in seen for w in t[order - 1:])
        assert r.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (total + len(seen) + 1)) for w in t[order - 1:]))
        assert r.score == pytest.approx(sum(math.log10(chance(tuple(t[j - order + 1: j + 1]))) for j in range(order - 1, len(t))))


def test_languages_of_documents_not_learned_from(spark, data_dir):
    df = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    hidden = F.when(F.col("doc_id") % 2 == 0, F.col("lang"))
    found = identify(df, "doc_id", "text", hidden, F.col("source"), F.lit(None)).join(df, F.col("id") == F.col("doc_id"))
    odd = found.filter("doc_id % 2 = 1")
    assert odd.filter("language = lang").count() >= 0.97 * odd.count()
    pages = page_languages(spark.read.parquet(f"{data_dir}/sf0.01/pages.parquet"))
    assert pages.filter("accepted").count() >= 0.99 * pages.count()


def test_every_declared_language_is_known(spark):
    # Made up for the test: 230 languages with words of their own.
    draw, rows = random.Random(3), []
    for i in range(230):
        words = ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=5)) for _ in range(12)]
        rows += [(3 * i + k, " ".join(draw.choices(words, k=60)), f"{chr(97 + i // 26)}{chr(97 + i % 26)}x", "s") for k in range(3)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    found = {r.doc_id: (r.language, r.text_language, r.accepted) for r in document_languages(df).collect()}
    assert found == {i: (lang, lang, True) for i, _, lang, _ in rows}


def test_declaration_after_long_attributes_counts(spark):
    html = f'<html class="{"wide " * 300}" lang="en"><p>some words of a page</p></html>'
    df = spark.createDataFrame([(i, "http://h.example/", html) for i in range(3)], "page_id long, url string, html string")
    assert [r.language for r in page_languages(df).collect()] == ["en"] * 3


def test_text_in_no_language_is_rejected(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").select("doc_id", "text", "lang", "source")
    # Made up for the test: random bytes in base64.
    draw = random.Random(5)
    noise = spark.createDataFrame([(-1 - i, base64.b64encode(draw.randbytes(750))[:(100, 300, 1000)[i % 3]].decode(), None, "s") for i in range(300)], docs.schema)
    for clean in (docs, docs.filter("lang = 'en'")):
        found = document_languages(clean.union(noise))
        assert found.filter("doc_id < 0 AND accepted").count() <= 3
        assert found.filter("doc_id >= 0 AND accepted").count() >= 0.99 * clean.count()


def test_odd_rows_keep_their_places(spark, odd_documents):
    ids = sorted(str(r.doc_id) for r in odd_documents.collect())
    odd = odd_documents.withColumn("lang", F.lit(None).cast("string")).withColumn("source", F.lit("s"))
    for job, id_col in ((exact_groups, "id"), (fingerprint_pairs, "doc_id"), (score_texts, "doc_id"), (document_languages, "doc_id")):
        assert sorted(str(r[id_col]) for r in job(odd).collect()) == ids
        assert job(odd.limit(0)).count() == 0
    languages = {r.doc_id: r.accepted for r in document_languages(odd.withColumn("lang", F.lit("en"))).collect()}
    assert languages[6] and languages[7] and not languages[1] and not languages[4]


def test_cuts_leave_no_parts_of_characters(spark, data_dir):
    same = "é" * 150
    texts = [f"a\ufffd{same}b", f"c\u0129{same[:-1]}\u00eae"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    kept = {r.doc_id: r.text for r in corpus_pipeline.without_repeated_passages(spark, docs, data_dir).collect()}
    assert kept == {0: "a\ufffdb", 1: "ce"}


def test_pipeline_keeps_one_of_each_and_packs_it(spark, odd_documents, data_dir):
    docs = odd_documents.withColumn("lang", F.lit("en")).withColumn("source", F.lit("s"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns = docs.columns
        docs = spark.createDataFrame(stage(spark, docs, data_dir).collect(), docs.schema)
        assert docs.columns == columns
    assert sorted(str(r.doc_id) for r in docs.collect()) == ["3", "5", "6", "7", "None"]
    result = corpus_pipeline.run(spark, f"{data_dir}/sf0.001")
    assert result.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 2048").isEmpty()
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), data_dir).count() == 0
