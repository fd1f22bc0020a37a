"""Jobs over versions, incidents, reach and whole warehouses, against plain Python."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from credsift.operators.ordered import running_sum
from credsift.plans import changes, config, history, logs, reach, rulesets, warehouse
from credsift.rules import CURATED_RULES
from credsift.sources.sinks import materialize
from credsift.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.tokens import AWS, GCP, GHP, SLACK, STRIPE

T0 = dt.datetime(2026, 3, 1)


def secrets(text):
    return {(f["secret_hash"], f["rule_id"]) for f in brute_force.findings(text, CURATED_RULES)}


def digest(secret):
    return next(iter(secrets(secret)))[0]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request, data_dir):
    return f"{data_dir}/{request.param}"


def environment(name):
    name = name.strip().lower()
    return "prod" if name == "production" else name


def all_versions(spark, base):
    """{(source, place): {order: (time, repo_id, text)}}"""
    out = defaultdict(dict)
    for r in read_table(spark, base, "source_files").collect():
        out["files", str(r.file_id)][(0,)] = (r.committed_at, r.repo_id, r.content)
    for r in read_table(spark, base, "file_changes").collect():
        out["files", str(r.file_id)][(1, r.changed_at, r.change_id)] = (r.changed_at, r.repo_id, r.content)
    for r in read_table(spark, base, "chat_messages").collect():
        out["chat", str(r.msg_id)][(r.edit_seq,)] = (r.edited_at if r.edit_seq else r.sent_at, None, r.body)
    for r in read_table(spark, base, "config_entries").collect():
        text = None if r.value is None else f"{r.key_name}={r.value}"
        place = f"{r.service}/{environment(r.environment)}/{r.key_name}"
        out["config", place][(r.captured_at, r.entry_id)] = (r.captured_at, None, text)
    return out


def test_holding_periods_equal_a_walk_over_all_versions(spark, base):
    want = set()
    for (source, place), found in all_versions(spark, base).items():
        ordered = [found[k] for k in sorted(found)]
        held = [secrets(text) for _, _, text in ordered]
        for s in set().union(*held):
            no = 0
            for i, h in enumerate(held):
                if s in h and (i == 0 or s not in held[i - 1]):
                    no += 1
                    end = next((j for j in range(i, len(held)) if s not in held[j]), None)
                    want.add((source, place, *s, no, ordered[i][0], None if end is None else ordered[end][0], end is None))
    got = [tuple(r) for r in history.secret_holding_periods(spark, base).drop("secret_masked").collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_history_takes_batches_in_any_order_and_twice(spark):
    # Made-up changes of one file: a key comes, goes and comes back.
    texts = [f"k={AWS}", "nothing", f"again {AWS} and {SLACK}", None, f"{SLACK}"]
    rows = [(i, 1, 7, "a", "modify", t, "c", T0 + dt.timedelta(hours=i)) for i, t in enumerate(texts)]
    parts = [history.change_history(spark.createDataFrame(rows[a:b], SCHEMAS["file_changes"])) for a, b in ((0, 2), (2, 3), (3, 5))]
    want = {(digest(AWS), 1, 0, 1), (digest(AWS), 2, 2, 3), (digest(SLACK), 1, 2, 3), (digest(SLACK), 2, 4, None)}
    for order in ((0, 1, 2), (2, 0, 1, 0)):
        stored = None
        for i in order:
            stored = history.merge_history(stored, parts[i])
        periods = history.holding_periods(stored).collect()
        assert {(r.secret_hash, r.period_no, (r.held_from - T0).seconds // 3600,
                 r.held_until and (r.held_until - T0).seconds // 3600) for r in periods} == want
        assert all(AWS not in str(r) and SLACK not in str(r) for r in stored.collect())


def test_publication_check_equals_brute_force(spark, base):
    now, ever = defaultdict(set), defaultdict(set)
    for (source, _), found in all_versions(spark, base).items():
        if source == "files":
            for k, (_, repo, text) in found.items():
                hashes = {h for h, _ in secrets(text)}
                ever[repo] |= hashes
                if k == max(found):
                    now[repo] |= hashes
    want = {(r.repo_id, len(now[r.repo_id]), len(ever[r.repo_id] - now[r.repo_id]), not ever[r.repo_id])
            for r in read_table(spark, base, "repos").collect() if (r.visibility or "").strip().lower() != "public"}
    got = history.repo_publication_check(spark, base).drop("org", "name").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_backlog_equals_each_days_files(spark, base):
    team = {r.repo_id: r.owner_team for r in read_table(spark, base, "repos").collect()}
    files = {p: f for (source, p), f in all_versions(spark, base).items() if source == "files"}
    held = {(p, k): {(team.get(repo), p, h) for h, _ in secrets(text)} for p, f in files.items() for k, (_, repo, text) in f.items()}
    days = [k[1].date() for f in files.values() for k in f if k[0]]
    day, before, rows, teams = min(days) - dt.timedelta(days=1), set(), [], set()
    while day <= max(days):
        latest = [(p, max((k for k in f if not k[0] or k[1].date() <= day), default=None)) for p, f in files.items()]
        now = set().union(*(held[x] for x in latest if x[1]))
        teams |= {t for t, _, _ in now}
        rows.append((day, before, now))
        before, day = now, day + dt.timedelta(days=1)
    def of(leaks, t):
        return sum(x[0] == t for x in leaks)
    want = {(d, t, of(now, t), of(now - old, t), of(old - now, t)) for d, old, now in rows[1:] for t in teams}
    got = history.open_leak_backlog(spark, base).collect()
    assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_rotation_after_leak(spark):
    # Made-up settings: one key replaced after its leak, one before it, one never; null values hold nothing.
    values = [("A", AWS), ("A", AWS), ("A", None), ("B", SLACK), ("B", "x"), ("C", GCP), ("D", STRIPE)]
    rows = [(i, "svc", " Production" if i % 2 else "prod", k, v, "s", T0 + dt.timedelta(hours=i)) for i, (k, v) in enumerate(values)]
    leaks = spark.createDataFrame([(digest(AWS), T0), (digest(SLACK), T0 + dt.timedelta(hours=4)), (digest(GCP), T0)],
                                  "secret_hash string, leaked_at timestamp")
    got = history.rotations(spark.createDataFrame(rows, SCHEMAS["config_entries"]), leaks).collect()
    assert {(r.environment, r.key_name, r.hours_to_rotate) for r in got} == {("prod", "A", 2.0), ("prod", "C", None)}


def test_incidents_end_after_six_quiet_hours(spark):
    hour = dt.timedelta(hours=1)
    # Made-up findings: exactly six hours continue an incident, a microsecond more ends it.
    times = [T0, T0 + 6 * hour, T0 + 12 * hour, T0 + 18 * hour + dt.timedelta(microseconds=1), None]
    rows = [("a", i, f"h{i % 2}", t, "r", f"s{i}") for i, t in enumerate(times)] + [("a", 0, "h0", T0, "q", "s0"), ("b", 9, "h", T0, "r", "s")]
    df = spark.createDataFrame(rows, "service string, line_id long, host string, emitted_at timestamp, rule_id string, secret_hash string")
    got = sorted(tuple(r) for r in logs.leak_incidents(df).collect())
    assert got == [("a", T0, times[2], 3, 2, 3, ["q", "r"]), ("a", times[3], times[3], 1, 1, 1, ["r"]), ("b", T0, T0, 1, 1, 1, ["r"])]


def test_incidents_of_the_log_table(spark, base):
    lines = defaultdict(set)
    for r in logs.scan_log_lines(spark, base).filter("emitted_at IS NOT NULL").collect():
        lines[r.service].add((r.emitted_at, r.line_id))
    want = []
    for service, found in lines.items():
        last = None
        for at, _ in sorted(found):
            if last is None or at - last > dt.timedelta(hours=6):
                want.append([service, at, at, 0])
            want[-1][2:] = [at, want[-1][3] + 1]
            last = at
    got = logs.service_leak_incidents(spark, base).select("service", "started_at", "ended_at", "n_lines").collect()
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_reach_follows_chains_and_cycles(spark):
    schema = "service string, secret_hash string"
    # Made-up services: a opens b, b's log opens c, c leads back to a; d stays shut.
    locks = spark.createDataFrame([("a", "p"), ("a", "x"), ("b", "x"), ("c", "y"), ("c", "p2"), ("c", "x"), ("d", "z")], schema)
    gains = spark.createDataFrame([("b", "y"), ("c", "x"), ("d", "p")], schema)
    public = spark.createDataFrame([("p",), ("p",), ("q",)], "secret_hash string")
    got = {tuple(r) for r in reach.opened_services(public, locks, gains).collect()}
    assert got == {("a", 1, 1), ("b", 2, 1), ("c", 2, 1)}
    chain = spark.createDataFrame([(f"s{i}", h) for i in range(4) for h in (f"k{i}", f"k{i + 1}")], schema)
    got = reach.opened_services(spark.createDataFrame([("k0",)], "secret_hash string"), chain, chain.limit(0)).collect()
    assert {(r.service, r.step) for r in got} == {(f"s{i}", i + 1) for i in range(4)}
    assert reach.opened_services(public.limit(0), locks, gains).count() == 0


def test_takedown_list(spark):
    # Made-up pastes and settings; the second setting has been replaced.
    pastes = [(1, 5, T0, "t", "s", f"{AWS} {AWS} {GHP}"), (2, 5, T0, "t", "s", None), (3, 6, T0, "t", "s", "clean"), (4, 6, T0, "t", "s", SLACK)]
    entries = [(1, "a", "prod", "K", AWS, "s", T0), (2, "a", "prod", "L", SLACK, "s", T0), (3, "a", "prod", "L", "x", "s", T0 + dt.timedelta(hours=1))]
    args = spark.createDataFrame(pastes, SCHEMAS["pastes"]), spark.createDataFrame(entries, SCHEMAS["config_entries"])
    got = {r.paste_id: r for r in rulesets.takedowns(*args, CURATED_RULES).collect()}
    assert {k: (r.n_findings, r.n_secrets, r.n_deployed) for k, r in got.items()} == {1: (3, 2, 1), 4: (1, 1, 0)}
    assert len(got[1].providers) == 2 and got[1].rule_ids == sorted(got[1].rule_ids)


def test_column_audit(spark):
    # Made-up tables with clashing column names, arrays, repeated rows and no rows at all.
    a = spark.createDataFrame([(1, AWS, [AWS, f"{SLACK} {SLACK}", None]), (1, AWS, []), (2, "", None), (3, None, ["", None]), (4, " ", ["x"])],
                              "id int, `a b` string, tags array<string>")
    tables = {"a": a, "b": a.select("a b").limit(0), "c": a.select("id")}
    got = {(r.table_name, r.column_name): tuple(r)[2:] for r in warehouse.audit_columns(tables).collect()}
    rules = sorted(r for s in (AWS, SLACK) for _, r in secrets(s))
    assert got == {("a", "a b"): (5, 3, 2, 2, [next(iter(secrets(AWS)))[1]]), ("a", "tags"): (5, 2, 1, 3, rules), ("b", "a b"): (0, 0, 0, 0, [])}


def test_running_sum_splits_a_hot_group(spark):
    rows = [("hot", i) for i in range(500)] + [("b", 3), ("c", 1), ("c", 2)]
    df = spark.createDataFrame(rows, "k string, v int")
    got = {(r.k, r.v): r.s for r in running_sum(df, ["k"], "v", F.col("v"), "s", partitions=7).collect()}
    assert got == {("hot", i): i * (i + 1) // 2 for i in range(500)} | {("b", 3): 3, ("c", 1): 1, ("c", 2): 3}


def test_current_files_merge_any_batches(spark):
    # Made-up feed: a file is changed, deleted and then hit by a late change; another is added.
    hour = dt.timedelta(hours=1)
    snapshot = spark.createDataFrame([(i, 1, f"p{i}", "py", "c", T0, 1, f"text {i}") for i in (1, 1, 2, 3)], SCHEMAS["source_files"])
    feed = [(10, 1, 1, "q1", "modify", "new", "c", T0 + hour), (12, 1, 1, "q1", "delete", None, "c", T0 + 3 * hour),
            (11, 1, 1, "q1", "modify", "late", "c", T0 + 2 * hour), (13, 4, 2, "p4", "add", "text 4", "c", T0 + hour),
            (14, 2, 2, "p2", "modify", None, "c", T0 + hour), (14, 2, 2, "p2", "modify", None, "c", T0 + hour)]
    want = {(2, 2, "p2", None, 14, T0 + hour), (3, 1, "p3", "text 3", None, T0), (4, 2, "p4", "text 4", 13, T0 + hour)}
    for batches in ([feed], [feed[:2], feed[2:]], [feed[1:2], feed[:1] + feed[2:], feed]):
        table = changes.files_table(snapshot)
        for batch in batches:
            merged = changes.merge_files(table, spark.createDataFrame(batch, SCHEMAS["file_changes"]))
            table = materialize(merged, spark, "files")
        got = changes.current_files(table).collect()
        assert {tuple(r) for r in got} == want and len(got) == len(want)


def test_stored_tables_take_the_same_run_again(spark, base):
    latest = config.latest_config_values(spark, base)
    assert sorted(map(str, config.latest_config_values(spark, base, latest).collect())) == sorted(map(str, latest.collect()))
