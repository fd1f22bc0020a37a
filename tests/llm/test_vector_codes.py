import hashlib
import math
import random

import numpy as np
from pyspark.sql import functions as F

from credsift.llm.vector_codes import assign, coded_vectors


def learned(vectors):
    """The same codes by comparing everything with everything."""
    kept = {i: [math.floor(4096 * x) for x in v] for i, v, _ in vectors if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    width = max(map(len, kept.values())) // 8
    part = {(i, p): v[p * width: (p + 1) * width] for i, v in kept.items() for p in range(8)}
    books = [[part[i, p] for i in sorted(kept)[:16]] for p in range(8)]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    code = lambda: {(i, p): min(range(len(books[p])), key=lambda e: (far(x, books[p][e]), e)) for (i, p), x in part.items()}
    for _ in range(6):
        found = code()
        for p in range(8):
            for e in range(len(books[p])):
                own = [part[i, p] for i in kept if found[i, p] == e]
                books[p][e] = [sum(c) // len(own) for c in zip(*own)] if own else books[p][e]
    found = code()
    digest = hashlib.sha256(",".join(str(x) for b in books for e in b for x in e).encode()).hexdigest()
    return {i: ("".join(f"{found[i, p]:02x}" for p in range(8)), sum(far(part[i, p], books[p][found[i, p]]) for p in range(8))) for i in kept}, digest


def test_codes_equal_comparing_everything(spark):
    draw = random.Random(1)
    vectors = [(i, [draw.gauss(0, 0.1) for _ in range(24)], i % 4 or None) for i in range(400)]
    vectors += [(i + 400, list(v), 9) for i, v, _ in vectors[:40]] + [(i + 500, [round(x, 1) for x in v], 7) for i, v, _ in vectors[:200]]
    vectors += [(-1, None, 1), (-2, [0.5] * 23 + [None], 1), (-3, [math.nan] * 24, 1), (-4, [math.inf] * 24, None), (800, [0.0] * 24, None)]
    df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int").withColumn("code", F.lit("of the same name as a column of the result")).repartition(5)
    rows, (expected, digest) = coded_vectors(df).collect(), learned(vectors)
    assert {r.vec_id: (r.code, r.error) for r in rows} == expected and len(rows) == len(expected)
    labels = {i: label for i, _, label in vectors}
    for r in rows:
        assert r.label_error == sum(e for i, (_, e) in expected.items() if labels[i] == labels[r.vec_id])
        assert r.codebooks_sha256 == digest




def test_moved_entries_suffice():
    draw = np.random.default_rng(2)
    for _ in range(50):
        x, old = draw.integers(-3, 4, (200, 2)), draw.integers(-3, 4, (6, 2))
        everything = np.ones(6, bool), np.zeros(200, np.uint8), np.zeros(200, np.int64)
        codes, errors = assign(x, old, *everything)
        new = np.where(draw.random((6, 1)) < 0.4, draw.integers(-3, 4, (6, 2)), old)
        some, all_ = assign(x, new, (new != old).any(axis=1), codes, errors), assign(x, new, *everything)
        assert (some[0] == all_[0]).all() and (some[1] == all_[1]).all()


def test_few_uneven_and_extreme_vectors(spark):
    schema = "vec_id long, embedding array<float>, label int"
    assert coded_vectors(spark.createDataFrame([], schema)).count() == 0
    assert coded_vectors(spark.createDataFrame([(1, None, 1), (2, [math.nan], 1)], schema)).count() == 0
    rows = [(None, [1.0, 2.0], None), (3, [], 1), (3, [], 1), (4, [3e38] * 9, 2), (5, [-3e38] * 9, 2)]
    found = coded_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted(str(r.vec_id) for r in found) == ["3", "3", "4", "5", "None"] and all(r.error == 0 for r in found)
