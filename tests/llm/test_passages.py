import random
from collections import Counter

import pytest

from credsift.llm.repeated_bytes import merge_runs, read_run, front_coded, remove_repeated_bytes
from credsift.llm.repeated_words import remove_repeated_words


def made_up_texts(seed, n=60):
    """Texts of a small vocabulary with common lines, shared passages, near and exact copies."""
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 5))) for _ in range(400)]
    prose = lambda k: " ".join(rng.choices(words, k=k))
    passages = [prose(rng.randint(8, 60)) for _ in range(6)]
    texts = []
    for _ in range(n):
        parts = [rng.choice([prose(rng.randint(0, 50)), rng.choice(passages)]) for _ in range(rng.randint(0, 5))]
        texts.append(rng.choice(["\n", " ", "\t "]).join(parts))
    texts += [texts[3]] * 5 + [t[: len(t) // 2] + "x" + t[len(t) // 2:] for t in texts[:8]] + ["ab" * 150, "ab" * 90, "z " * 90, None, ""]
    return texts


def covered(sequences, window):
    """By brute force: which places of each sequence a repeated window covers."""
    counts = Counter(tuple(s[i: i + window]) for s in sequences for i in range(len(s) - window + 1))
    out = []
    for s in sequences:
        hit = set()
        for i in range(len(s) - window + 1):
            if counts[tuple(s[i: i + window])] > 1:
                hit.update(range(i, i + window))
        out.append(hit)
    return out


@pytest.mark.parametrize("seed,window", [(1, 12), (2, 35), (3, 5)])
def test_repeated_words_equal_brute_force(spark, seed, window):
    texts = made_up_texts(seed)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    words = [(t or "").split() for t in texts]
    found = {r.id: r for r in remove_repeated_words(df, window=window).collect()}
    assert len(found) == len(texts)
    for i, (ws, hit) in enumerate(zip(words, covered(words, window), strict=True)):
        assert (found[i].n_words, found[i].n_removed) == (len(ws), len(hit)), i
        assert found[i].kept == " ".join(w for k, w in enumerate(ws) if k not in hit)


@pytest.mark.parametrize("seed,window", [(1, 40), (2, 200), (4, 9)])
def test_repeated_bytes_equal_brute_force(spark, seed, window):
    texts = made_up_texts(seed)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    raw = [(t or "").encode() for t in texts]
    found = {r.id: r for r in remove_repeated_bytes(df, window=window).collect()}
    assert len(found) == len(texts)
    for i, (text, hit) in enumerate(zip(raw, covered(raw, window), strict=True)):
        assert bytes(found[i].kept) == bytes(b for k, b in enumerate(text) if k not in hit), i
        assert len(found[i].spans) == sum(k - 1 not in hit for k in hit)


def test_runs_merge_in_order_with_their_common_prefixes():
    rng = random.Random(9)
    for _ in range(100):
        texts = ["".join(rng.choices("ab", k=rng.randint(1, 9))).encode() for _ in range(rng.randint(1, 40))]
        runs = [texts[i::k] for k in [rng.randint(1, 6)] for i in range(k)]
        out = list(merge_runs([read_run(*front_coded([(t, 0, 0, 0, 0) for t in r])) for r in runs if r]))
        assert [o[1] for o in out] == sorted(texts)
        for a, b in zip(out, out[1:]):
            shared = next((i for i, (x, y) in enumerate(zip(a[1], b[1])) if x != y), min(len(a[1]), len(b[1])))
            assert b[0] == shared


def test_odd_rows_keep_their_places(spark, odd_documents):
    for remove in (remove_repeated_words, remove_repeated_bytes):
        rows = remove(odd_documents).collect()
        assert sorted(str(r.id) for r in rows) == sorted(str(r.doc_id) for r in odd_documents.collect())
        assert remove(odd_documents.limit(0)).count() == 0
