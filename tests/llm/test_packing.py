import random
import zlib
from collections import defaultdict
from itertools import product

import numpy as np
from tokenizers import Tokenizer

from credsift.llm.packing import bin_patterns, fullest, pack_documents


def test_fullest_combination_equals_trying_all():
    rng = random.Random(3)
    for _ in range(200):
        room = rng.randint(1, 40)
        counts = np.array([0] + [rng.choice([0, 0, 1, 2]) if n < 9 else 0 for n in range(1, 41)])
        lengths = np.flatnonzero(counts).tolist()
        best = max((s for uses in product(*(range(counts[n] + 1) for n in lengths))
                    if (s := sum(u * n for u, n in zip(uses, lengths, strict=True))) <= room), default=0)
        chosen = fullest(counts, room)
        assert sum(chosen) == best
        assert all(chosen.count(n) <= counts[n] for n in chosen)


def test_patterns_use_every_piece_once_and_waste_little():
    rng = np.random.default_rng(1)
    counts = np.bincount(np.minimum(2048, rng.lognormal(6, 1, 50_000).astype(int) + 1), minlength=2049)
    used, bins = np.zeros(2049, int), 0
    for pattern, n in bin_patterns(counts, 2048):
        assert sum(pattern) <= 2048
        np.add.at(used, pattern, n)
        bins += n
    assert (used == counts).all()
    assert bins <= -(-int((counts * np.arange(2049)).sum()) // 2048) + 1


def test_documents_are_packed_whole(spark, odd_documents, vocabulary_file):
    reference, capacity = Tokenizer.from_file(vocabulary_file), 64
    expected = []
    for r in odd_documents.collect():
        ids = [*reference.encode(r.text or "", add_special_tokens=False).ids, 0]
        at = [0, *range((len(ids) - 1) % capacity + 1, len(ids), capacity), len(ids)]
        expected += [(str(r.doc_id), i, a, b - a, zlib.crc32(np.array(ids[a:b], "<u4").tobytes()))
                     for i, (a, b) in enumerate(zip(at, at[1:]))]
    rows = pack_documents(odd_documents, vocabulary_file, capacity).collect()
    assert sorted((str(r.doc_id), *r[1:5]) for r in rows) == sorted(expected)
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:i]) for i in range(len(places))]
        assert sum(n for _, n in places) <= capacity
    assert pack_documents(odd_documents.limit(0), vocabulary_file).count() == 0
