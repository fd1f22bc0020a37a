"""Report jobs against the same counts in plain Python, on the tables with nulls and repeated rows."""

from collections import Counter, defaultdict

import pytest

from credsift.operators.scan import count_secrets
from credsift.plans import chat, logs, repos
from credsift.plans.common import REGISTRY_RULES
from credsift.sources.tables import read_table


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def _counted(spark, base, table, text, *columns):
    """Distinct rows of a table with the number of findings in their text."""
    rows = count_secrets(read_table(spark, base, table), text, rules=REGISTRY_RULES)
    return set(rows.select(*columns, rows[text].isNull().alias("empty"), "n_findings").collect())


@pytest.fixture(scope="module")
def lines(spark, odd):
    first = {}
    for r in _counted(spark, odd, "log_lines", "message", "line_id", "ingested_at", "service", "host", "trace_id"):
        if r.line_id not in first or r.ingested_at < first[r.line_id].ingested_at:
            first[r.line_id] = r
    return list(first.values())


def test_leaking_hosts(spark, odd, lines):
    hosts = defaultdict(Counter)
    for r in lines:
        if r.n_findings:
            hosts[r.service][r.host] += 1
    want = {(service, rank, host, n) for service, counts in hosts.items()
            for rank, (host, n) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0]))[:3], 1)}
    assert want and {tuple(r) for r in logs.leaking_hosts(spark, odd).collect()} == want


def test_leaking_traces(spark, odd, lines):
    traces = defaultdict(list)
    for r in lines:
        if r.trace_id is not None:
            traces[r.trace_id].append(r)
    want = {(t, len(rs), sum(r.n_findings > 0 for r in rs), len({r.service for r in rs}),
             min(r.ingested_at for r in rs), max(r.ingested_at for r in rs))
            for t, rs in traces.items() if any(r.n_findings for r in rs)}
    assert want and {tuple(r) for r in logs.leaking_traces(spark, odd).collect()} == want


def test_leak_rate_by_language(spark, odd):
    files = defaultdict(list)
    for r in _counted(spark, odd, "source_files", "content", "file_id", "language"):
        if not r.empty:
            files[r.language].append(r.n_findings)
    want = {(k, len(n), sum(x > 0 for x in n), sum(x > 0 for x in n) / len(n), sum(n)) for k, n in files.items()}
    assert want and {tuple(r) for r in repos.leak_rate_by_language(spark, odd).collect()} == want


def test_top_leaking_authors(spark, odd):
    messages = defaultdict(set)
    for r in _counted(spark, odd, "chat_messages", "body", "msg_id", "edit_seq", "author_id", "channel"):
        if r.n_findings:
            messages[r.author_id].add((r.msg_id, r.channel))
    ranked = sorted(messages.items(), key=lambda x: (-len({m for m, _ in x[1]}), x[0]))[:10]
    want = [(i, author, len({m for m, _ in found}), len({c for _, c in found})) for i, (author, found) in enumerate(ranked, 1)]
    assert want and sorted(tuple(r) for r in chat.top_leaking_authors(spark, odd).collect()) == want
