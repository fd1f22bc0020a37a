import random
import re

import numpy as np
import pytest
import xxhash

from credsift.llm import simhash


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[i: i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(r.encode(), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, distance=4):
    """Least id of each component, comparing everything with everything."""
    found = {}
    for i in sorted(prints):
        if i not in found:
            reach = [i]
            while reach:
                one = reach.pop()
                if one not in found:
                    found[one] = i
                    reach += [j for j in prints if j not in found and (prints[one] ^ prints[j]).bit_count() <= distance]
    return found


@pytest.mark.parametrize("block", [simhash.BLOCK, 40])
def test_links_equal_comparing_everything(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    draw, prints = random.Random(4), []
    for _ in range(60):
        centre = draw.getrandbits(64)
        for _ in range(draw.choice([1, 2, 5, 60])):
            prints.append(centre)
            for bit in draw.sample(range(64), draw.choice([1, 3, 4, 5, 6])):
                prints[-1] ^= 1 << bit
            centre = prints[-1] if draw.random() < 0.2 else centre
    prints = {p: p for p in prints}
    df = spark.createDataFrame([(p - (p >> 63 << 64),) for p in prints], "bits long").repartition(3)
    edges = [(r.a % 2**64, r.b % 2**64) for r in simhash.near_fingerprints(df, 4).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in edges)
    label = {p: p for p in prints}
    while any(label[a] != label[b] for a, b in edges):
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
    assert label == components(prints)


def test_every_near_pair_meets():
    draw, masks, near = np.random.default_rng(5), simhash.bucket_masks(4), simhash._near(4)
    for _ in range(20_000):
        difference = sum(1 << int(b) for b in draw.choice(64, draw.integers(0, 5), replace=False))
        assert any(not difference & mask and len(near(np.array([difference], np.uint64), start)) for start, mask in masks)


def test_documents_and_odd_rows(spark, odd_documents):
    draw = random.Random(6)
    words = [f"Wörd{i}" for i in range(50)] + ["A", "b", "Ä"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", "\t", "  ", "\r\n"]) for _ in range(n))
    texts = [text(n) for n in (1, 2, 3, 4, 5, 40, 400, 100_000)] + [None, "", " \n", "a b c", "A\tB  c "]
    base = text(900)
    texts += [base] + [base[:i] + " changed " + base[i:] for i in range(0, 5000, 700)] + [base.upper().lower()]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    prints = {i: fingerprint(t) for i, t in enumerate(texts)}
    expected = components(prints)
    found = simhash.linked_documents(df).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {i: (f"{prints[i]:016x}", expected[i]) for i in prints}
    assert sorted(str(r.doc_id) for r in simhash.linked_documents(odd_documents).collect()) == sorted(str(r.doc_id) for r in odd_documents.collect())
    assert simhash.linked_documents(odd_documents.limit(0)).count() == 0
