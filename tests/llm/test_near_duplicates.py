import random

import pytest

from credsift.llm.near_duplicates import BLOCK, near_duplicates, prefix_depth


def similarity(a, b):
    a, b = (frozenset(tuple(w[i: i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset() for w in (a, b))
    return len(a & b) / len(a | b) if a | b else 1.0


def expected(texts, threshold=0.8):
    """Classes and links by comparing every two different texts."""
    words = [tuple((t or "").split()) for t in texts]
    distinct = list(dict.fromkeys(words))
    links = {w: {v for v in distinct if v != w and v and w and similarity(w, v) >= threshold} for w in distinct}
    label = {w: i for i, w in enumerate(distinct)}
    changed = True
    while changed:
        changed = False
        for w in distinct:
            least = min([label[w], *(label[v] for v in links[w])])
            changed |= least < label[w]
            label[w] = least
    return [(label[w], len(links[w])) for w in words]


@pytest.mark.parametrize("block", [BLOCK, 7])
def test_classes_and_links_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("credsift.llm.near_duplicates.BLOCK", block)
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefgh", k=4)) for _ in range(500)]
    texts = [None, "", " \n", "one two", "one  two", "one two three"]
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(5, 150))
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(rng.choice([" ", "\n"]).join(copy))
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = sorted(near_duplicates(df).collect(), key=lambda r: r.id)
    wanted = expected(texts)
    assert [r.n_links for r in rows] == [n for _, n in wanted]
    groups = lambda labels: sorted(tuple(i for i, x in enumerate(labels) if x == y) for y in set(labels))
    assert groups([r.class_id for r in rows]) == groups([c for c, _ in wanted])
    assert sum(r.kept for r in rows) == len({c for c, _ in wanted})
    assert all(r.class_size == sum(s.class_id == r.class_id for s in rows) for r in rows)


def test_prefixes_are_as_long_as_recall_allows():
    assert prefix_depth(0.8, 0.9999) == 6
    assert prefix_depth(0.8, 0.5) == 8
    assert prefix_depth(0.5, 1.0) == 1


def test_odd_rows_keep_their_places(spark, odd_documents):
    rows = near_duplicates(odd_documents).collect()
    assert sorted(str(r.id) for r in rows) == sorted(str(r.doc_id) for r in odd_documents.collect())
    assert near_duplicates(odd_documents.limit(0)).count() == 0
