import hashlib
import random
import re

import pytest

from credsift.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth int"


def trie(rows, others=()):
    """The same nodes, each found by looking at all conversations."""
    talks = {c: [] for c in others}
    for c, turn, role, text, _ in rows:
        talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple((r, t) for _, _, r, t in sorted(turns)) for c, turns in talks.items()}
    nodes = {t[:d] for t in talks.values() for d in range(len(t) + 1)}
    members = {n: sorted(c for c, t in talks.items() if t[: len(n)] == n) for n in nodes}
    own = lambda n: (len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) if n else 0
    children = {n: [m for m in nodes if m[:-1] == n and m] for n in nodes}
    for n in nodes:
        below = [m for m in nodes if m[: len(n)] == n]
        ends = ",".join(str(c) for c in members[n] if talks[c] == n)
        yield (members[n][0], len(n), members[n[:-1]][0] if n else None, len(members[n]), len(children[n]),
               sum(not children[m] for m in below), sum(map(own, below)), hashlib.sha256(ends.encode()).hexdigest())


def found(df, *others):
    return sorted((tuple(r) for r in prefix_trie(df, *others).collect()), key=str)


@pytest.mark.parametrize("longest", [1, 2, 5, 30])
def test_totals_equal_looking_at_all_conversations(spark, longest):
    # Turns are made up for the test.
    draw, rows = random.Random(longest), []
    for c in range(120):
        for turn in range(draw.randint(1, longest)):
            rows.append((c * 7919 % 100_003, turn, draw.choice(["user", "user", None]), draw.choice(["yes", "yes", "no no", "", None]), 0))
    silent = spark.createDataFrame([(5,), (6,), (rows[0][0],)], "id long")
    assert found(spark.createDataFrame(rows, SCHEMA).repartition(5), silent) == sorted(trie(rows, [5, 6]), key=str)


def test_odd_conversations(spark):
    # Turns are made up for the test.
    rows = [(1, None, "a", "x", 1), (1, 0, "a", "x", 1), (1, 0, "a", "x", 1), (2, 5, "ax", "", 1), (5, 5, "a", "x", 1), (3, 1, "", "a:x", 1),
            (4, 1, None, "word " * 50_000, None)]
    assert found(spark.createDataFrame(rows, SCHEMA)) == sorted(trie(rows), key=str)
    nothing = spark.createDataFrame([], SCHEMA)
    assert found(nothing) == []
    assert found(nothing, spark.createDataFrame([(7,)], "id long")) == list(trie([], [7]))
    unnamed = found(spark.createDataFrame([(None, 1, "a", "x", 1), (8, 1, "a", "x", 1)], SCHEMA))
    assert [r[:4] for r in unnamed] == [(8, 0, None, 2), (8, 1, 8, 2)]


def test_many_conversations_end_alike(spark):
    df = spark.range(0, 300_000, 1, 7).selectExpr("id * 3 AS conv_id", "0L AS turn", "'a' AS role", "'b c' AS text")
    root, node = found(df)
    ids = hashlib.sha256(",".join(str(3 * i) for i in range(300_000)).encode()).hexdigest()
    assert node == (0, 1, 0, 300_000, 0, 1, 2 * 299_999, ids) and root[:5] == (0, 0, None, 300_000, 1)
