"""Known credentials are found wherever they stand."""

import hashlib

import pytest

from credsift.plans import known
from credsift.rules import CURATED_RULES
from credsift.sources.tables import read_table
from tests import brute_force


def sha(value):
    return hashlib.sha256(value.encode()).hexdigest()


def places(text, value):
    at = text.find(value)
    while at >= 0:
        yield at
        at = text.find(value, at + 1)


def test_occurrences_overlap_and_blocks_add_up(spark):
    # Made-up texts and values, with values inside one another and wide characters before them.
    texts = [(1, "é😀ababab"), (2, None), (3, ""), (4, "ABAB"), (5, "abab abc")]
    values = ["abab", "ab", "b", "abc", ""]
    df = spark.createDataFrame(texts, "id long, text string")
    want = {(i, sha(v), len(t[:at].encode())) for i, t in texts if t for v in values if v for at in places(t, v)}
    for size in (1 << 20, 100):
        got = known.find_values(df, spark.createDataFrame([(v,) for v in values], "value string"), size).collect()
        assert {(r.id, r.secret_hash, r.start_offset) for r in got} == want and len(got) == len(want)
    assert known.find_values(df, spark.createDataFrame([], "value string")).count() == 0


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_search_equals_brute_force(spark, data_dir, name):
    base = f"{data_dir}/{name}"
    values = set()
    for r in read_table(spark, base, "config_entries").filter("value IS NOT NULL").collect():
        line = f"{r.key_name}={r.value}"
        values |= {line[slice(*f["span"])] for f in brute_force.findings(line, CURATED_RULES)}
    want = set()
    for table, (source, key, column) in known.TEXTS.items():
        rows = read_table(spark, base, table).collect()
        if source == "logs":
            rows = {r.line_id: r for r in sorted(rows, key=lambda r: r.ingested_at, reverse=True)}.values()
        for r in rows:
            text = r[column] or ""
            hits = [(v, at) for v in values if v in text for at in places(text, v)]
            spans = [f["span"] for f in brute_force.findings(text, CURATED_RULES)] if hits else []
            want |= {(sha(v), source, r[key], r.edit_seq if source == "chat" else None, len(text[:at].encode()),
                      any(a <= at and at + len(v) <= b for a, b in spans)) for v, at in hits}
    got = known.known_secret_search(spark, base).collect()
    assert want and {tuple(r) for r in got} == want and len(got) == len(want)
