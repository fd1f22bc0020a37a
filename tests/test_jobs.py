"""Table jobs: laws that must hold on any input, known counts on the
given tables, and the odd copy of the tables (nulls, repeats, hot keys)."""

import pytest
from pyspark.sql import functions as F

from credsift.plans import changes, chat, config, documents, logs, places, repos, rulesets
from credsift.rules import CURATED_RULES
from credsift.sources.tables import read_table
from tests import brute_force


@pytest.fixture(scope="module")
def sf(data_dir):
    return f"{data_dir}/sf0.01"


@pytest.fixture(scope="module")
def odd(data_dir):
    return f"{data_dir}/odd"


def test_stored_corpora_known_counts(spark, sf):
    docs = documents.scan_documents(spark, sf)
    assert docs.count() == 13 and docs.select("doc_id").distinct().count() == 12
    assert {r.rule_id for r in docs.collect()} == {"generic-api-key"}
    assert documents.scan_pages(spark, sf).count() == 3
    assert documents.scan_conversations(spark, sf).count() == 0


@pytest.mark.parametrize("base", ["sf", "odd"])
def test_log_jobs_laws(spark, request, base):
    base = request.getfixturevalue(base)
    raw = read_table(spark, base, "log_lines")
    n_lines = raw.select("line_id").distinct().count()
    by_level = logs.leak_rate_by_level(spark, base).collect()
    assert sum(r.n_lines for r in by_level) == n_lines
    assert all(r.level is None or r.level == r.level.strip().upper() for r in by_level)
    flags = logs.flag_log_lines(spark, base)
    assert flags.count() == n_lines
    scanned = logs.scan_log_lines(spark, base)
    assert scanned.groupBy("line_id", "start_offset", "rule_id").count().filter("count > 1").count() == 0
    assert {r.line_id for r in flags.filter("has_secret").collect()} == {r.line_id for r in scanned.collect()}
    svc = logs.leaking_lines_by_service(spark, base).collect()
    assert sum(r.n_lines for r in svc) == n_lines
    assert sum(r.n_findings for r in svc) == scanned.count()
    top = logs.top_leaking_services(spark, base).collect()
    assert [r.rank for r in top] == list(range(1, len(top) + 1))
    assert [r.n_leaking_lines for r in top] == sorted((r.n_leaking_lines for r in top), reverse=True)


def test_log_findings_match_brute_force_on_first_copies(spark, odd):
    raw = read_table(spark, odd, "log_lines").collect()
    first = {}
    for r in raw:
        if r.line_id not in first or r.ingested_at < first[r.line_id].ingested_at:
            first[r.line_id] = r
    want = {(lid, f["start_offset"], f["rule_id"]) for lid, r in first.items()
            for f in brute_force.findings(r.message, CURATED_RULES)}
    got = {(r.line_id, r.start_offset, r.rule_id) for r in logs.scan_log_lines(spark, odd).collect()}
    assert got == want


def test_late_lines_and_exposure(spark, sf):
    late = logs.late_line_leaks(spark, sf).collect()
    assert all(r.lag_seconds > 3600 for r in late)
    win = logs.log_secret_exposure_window(spark, sf).collect()
    assert all(r.exposure_seconds >= 0 and (r.n_lines > 1 or r.exposure_seconds == 0) for r in win)


@pytest.mark.parametrize("base", ["sf", "odd"])
def test_repo_jobs(spark, request, base):
    base = request.getfixturevalue(base)
    f = repos.scan_source_files_frame(spark, base)
    assert f.groupBy("file_id", "start_offset", "rule_id").count().filter("count > 1").count() == 0
    team = repos.team_leak_report(spark, base).collect()
    assert all(r.n_high + r.n_medium + r.n_low == r.n_findings for r in team)
    assert sum(r.n_findings for r in team) == f.count()
    roll = repos.leaks_by_org_rollup(spark, base).collect()
    for top in (r for r in roll if r.level == 0):
        assert sum(r.n_findings for r in roll if r.level == 1 and r.org == top.org) == top.n_findings
    keys = repos.truncated_private_keys(spark, base).collect()
    assert all(r.match_bytes > 0 for r in keys)
    red = repos.redact_source_files_frame(spark, base)
    from credsift.operators.scan import scan_secrets
    assert scan_secrets(red, "content_redacted", ["file_id"], CURATED_RULES).count() == 0


def test_chat_jobs(spark, sf):
    by_channel = chat.chat_leaks_by_channel(spark, sf).collect()
    assert all(r.n_still_leaking <= r.n_ever_leaked <= r.n_messages for r in by_channel)
    n_msgs = read_table(spark, sf, "chat_messages").select("msg_id").distinct().count()
    assert sum(r.n_messages for r in by_channel) == n_msgs
    red = chat.redact_chat_messages_frame(spark, sf)
    assert red.count() == n_msgs
    cleaned = chat.chat_leaks_cleaned_by_edit(spark, sf).collect()
    assert all(r.cleaned_seq > r.first_leak_seq for r in cleaned)


def test_config_jobs(spark, sf):
    ent = {r.entry_id: r for r in config.entropy_scores(spark, sf).collect()}
    raw = {r.entry_id: r.value for r in read_table(spark, sf, "config_entries").collect()}
    for eid, v in raw.items():
        if v is None:
            assert ent[eid].n_bytes is None and ent[eid].entropy is None
        else:
            assert ent[eid].n_bytes == len(v.encode()) and ent[eid].entropy == pytest.approx(round(brute_force.entropy(v), 4))
    masks = {r.entry_id: r.value_masked for r in config.mask_config_values(spark, sf).collect()}
    assert all(masks[e] == brute_force.mask(v) for e, v in raw.items())
    latest = config.latest_config_values_frame(spark, sf)
    assert latest.groupBy("service", "environment", "key_name").count().filter("count > 1").count() == 0
    assert set(r.environment for r in latest.collect()) <= {"prod", "staging", "dev", "qa", "test", "production"}
    env = config.config_exposure_by_env(spark, sf).collect()
    assert all(r.n_services_exposed <= r.n_services for r in env)


def test_latest_values_are_order_independent(spark, sf):
    entries = config.masked_entries(read_table(spark, sf, "config_entries"))
    a, b = entries.randomSplit([0.5, 0.5], seed=7)
    once = config.upsert_latest(None, entries)
    twice = config.upsert_latest(config.upsert_latest(config.upsert_latest(None, b), a), a)
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_ruleset_table(spark, sf):
    report = {r.rule_id: r for r in rulesets.validate_scan_rules(spark, sf).collect()}
    assert sum(r.status == "accepted" for r in report.values()) == 15
    assert report["jwt"].version == 2 and report["jwt"].status == "accepted"
    assert report["broken-rule"].reason == "invalid_pattern"
    assert report["empty-match-rule"].reason == "empty_match"
    assert report["legacy-heroku-key"].reason == "disabled"
    impact = rulesets.ruleset_change_impact(spark, sf).collect()
    assert all(r.n_builtin == r.n_both + r.n_only_builtin and r.n_custom == r.n_both + r.n_only_custom for r in impact)


def test_change_feed_jobs(spark, sf):
    cur = changes.current_file_snapshot(spark, sf)
    assert cur.groupBy("file_id").count().filter("count > 1").count() == 0
    delta = changes.findings_delta_per_change(spark, sf)
    n_changes = read_table(spark, sf, "file_changes").select("change_id").distinct().count()
    assert delta.count() == n_changes
    life = changes.file_leak_lifetime(spark, sf).collect()
    assert all(r.removed_at is None or r.removed_at >= r.introduced_at for r in life)
    fix = changes.time_to_fix_by_repo(spark, sf).collect()
    assert sum(r.n_introduced for r in fix) == len(life)


def test_cross_source_laws(spark, sf):
    hits = places.rule_hit_rates(spark, sf).collect()
    assert sum(r.share for r in hits) == pytest.approx(1.0)
    exact = {r.provider: r.n_secrets for r in places.unique_secrets_by_provider(spark, sf).collect()}
    approx = {r.provider: r.n_secrets_approx for r in places.approx_unique_secrets_by_provider(spark, sf).collect()}
    assert exact.keys() == approx.keys()
    for p, n in exact.items():
        assert abs(approx[p] - n) <= max(2, 0.05 * n)
    roll = places.category_provider_rollup(spark, sf).collect()
    total = [r for r in roll if r.level == 0][0]
    assert sum(r.n_findings for r in roll if r.level == 1) == total.n_findings
    hist = places.generic_entropy_histogram(spark, sf).collect()
    assert all(r.bucket_start >= 3.0 for r in hist)
    assert all(r.min_confidence == 0.75 for r in hist if r.bucket_start >= 5.0)
    sample = places.triage_sample(spark, sf, k=3).groupBy("rule_id").count().collect()
    assert all(r["count"] <= 3 for r in sample)
    comps = places.secret_spread_components(spark, sf).collect()
    by_comp = {}
    for r in comps:
        by_comp.setdefault(r.component, []).append(r.owner)
    assert all(min(v) == k and len(v) == next(x.component_size for x in comps if x.component == k)
               for k, v in by_comp.items())


def test_components_on_a_small_graph(spark):
    edges = spark.createDataFrame(
        [("a", "h1"), ("b", "h1"), ("b", "h2"), ("c", "h2"), ("d", "h3"), ("e", "h4"), ("e", "h3")],
        "owner string, secret_hash string",
    )
    labels = {r.owner: r.label for r in places.owner_components(edges).collect()}
    assert labels == {"a": "a", "b": "a", "c": "a", "d": "d", "e": "d"}


def test_quantiles_within_rank_tolerance(spark, sf):
    q = {r.rule_id: r for r in places.entropy_quantiles_by_rule(spark, sf).collect()}
    f = places.place_findings(spark, sf, extras=()).groupBy("rule_id").agg(F.sort_array(F.collect_list("entropy")).alias("v"))
    import math
    for r in f.collect():
        n = len(r.v)
        for p, val in ((0.5, q[r.rule_id].p50), (0.9, q[r.rule_id].p90)):
            rank = math.ceil(p * n)
            tol = max(1, math.ceil(0.01 * n))
            window = r.v[max(0, rank - 1 - tol): rank + tol]
            assert val in window


def test_decode_finds_encoded_credentials(spark):
    import base64
    import urllib.parse

    from credsift.plans.decode import decode_findings
    from tests.tokens import AWS, SLACK
    # Made-up log messages carrying encoded credentials.
    b64 = base64.b64encode(f"aws_key={AWS}".encode()).decode()
    url = urllib.parse.quote(f"token={SLACK}&x=1", safe="")
    rows = [(1, f"payload={b64} end"), (2, f"GET /hook?q={url}"), (3, "plain text " + "QUJD" * 3), (4, None)]
    df = spark.createDataFrame(rows, "id bigint, message string")
    got = {(r.id, r.encoding, r.rule_id) for r in decode_findings(df, "message", ["id"]).collect()}
    assert (1, "base64", "aws-access-token") in got
    assert (2, "url", "slack-bot-token") in got
    assert not any(i in (3, 4) for i, _, _ in got)
    out = decode_findings(df, "message", ["id"]).collect()
    assert all(AWS not in r.match_redacted and SLACK not in r.match_redacted for r in out)
    first = [r for r in out if r.id == 1][0]
    assert first.payload_offset == len("payload=") and first.start_offset == len("aws_key=")


def test_decode_finds_payloads_glued_to_other_text(spark):
    import base64

    from credsift.plans.decode import decode_findings
    from tests.tokens import AWS
    # Made-up messages: what stands before and after a payload shifts its alignment.
    rows, want = [], {}
    for ahead in ("", "/v1/", "/api/v2/", "job_", "a-", "x/y/z-"):
        for behind in ("", "/next", "_1"):
            for padding in range(3):
                clear = "k=" + "é" * (padding % 2) + AWS + " " * padding
                for encode in (base64.b64encode, base64.urlsafe_b64encode):
                    payload = encode(clear.encode()).decode()
                    rows.append((len(rows), f"é GET {ahead}{payload if not behind else payload.rstrip('=')}{behind} done"))
                    want[len(rows) - 1] = len("é GET ".encode()) + len(ahead) + clear.encode().index(AWS.encode()) * 4 / 3
    df = spark.createDataFrame(rows, "id bigint, message string")
    got = decode_findings(df, "message", ["id"]).collect()
    assert sorted(r.id for r in got) == sorted(want)
    for r in got:
        assert r.rule_id == "aws-access-token" and AWS not in r.match_redacted
        assert abs(r.payload_offset + r.start_offset * 4 / 3 - want[r.id]) < 1e-6


def test_many_payloads_in_one_message(spark):
    import base64

    from credsift.plans.decode import decode_findings
    from tests.tokens import AWS
    # A made-up message with 2,000 payloads.
    payload = base64.b64encode(f"aws_key={AWS}".encode()).decode()
    df = spark.createDataFrame([(1, f"/v1/{payload} " * 2000)], "id bigint, message string")
    got = decode_findings(df, "message", ["id"]).collect()
    assert sorted(r.payload_offset for r in got) == [n * (len(payload) + 5) for n in range(2000)]


def test_rotation_queue(spark, sf):
    q = places.secret_rotation_queue(spark, sf).collect()
    assert q and all(r.n_live_places >= 1 and r.n_places_ever >= 1 for r in q)
    assert all(set(r.live_in) <= set(r.seen_in) for r in q)
    assert [r.n_live_places for r in q] == sorted((r.n_live_places for r in q), reverse=True)


def test_ruleset_validation_reasons(spark):
    import datetime as dt

    from credsift.rules import capture_groups
    from credsift.sources.tables import SCHEMAS
    assert capture_groups(r"a(b)(?:c)(?<n>d)(?=e)[(]\(") == 2
    t = dt.datetime(2026, 1, 1)
    rows = [
        ("ok", 1, "P", "C", "d", r"\bok_[a-z]{8}\b", ["ok_"], 0, None, True, t),
        ("ok", 2, "P", "C", "d", r"\bok_([a-z]{8})\b", ["ok_"], 1, None, True, t),
        ("bad-group", 1, "P", "C", "d", r"\bbg_[a-z]{8}", ["bg_"], 1, None, True, t),
        ("broken", 1, "P", "C", "d", r"\bbr_([a-z]{8}", ["br_"], 1, None, True, t),
        ("empty", 1, "P", "C", "d", r"x*", ["x"], 0, None, True, t),
        ("off", 1, "P", "C", "d", r"\boff_[a-z]{8}", ["off_"], 0, None, False, t),
    ]
    loaded = rulesets.load_ruleset(spark, spark.createDataFrame(rows, SCHEMAS["scan_rules"]))
    report = {r.rule_id: (r.version, r.status, r.reason) for r in loaded.report.collect()}
    assert report == {
        "ok": (2, "accepted", None), "bad-group": (1, "rejected", "bad_group"),
        "broken": (1, "rejected", "invalid_pattern"), "empty": (1, "rejected", "empty_match"),
        "off": (1, "rejected", "disabled"),
    }
    assert [r.secret_group for r in loaded.rules] == [1]


def test_registry_and_coverage_with_findings(spark, sf):
    reg = places.detector_registry(spark, sf).collect()
    assert len(reg) == 11
    assert [(-r.confidence, r.rule_id) for r in reg] == sorted((-r.confidence, r.rule_id) for r in reg)
    cov = {r.category: r for r in places.detector_coverage(spark, sf).collect()}
    assert cov[None].n_detectors == 11 and cov[None].n_findings == sum(r.n_findings for r in reg)
    assert cov["Entropy"].has_high_confidence is False


def test_version_neighbours_split_a_hot_file(spark):
    import datetime as dt

    from pyspark.sql.window import Window

    from credsift.plans.changes import _with_neighbours
    t = dt.datetime(2026, 3, 1)
    # Made-up versions: one file with 500 versions, a few small files.
    rows = [(1, (1, t + dt.timedelta(minutes=i), 100 + i)) for i in range(500)]
    rows += [(f, (0, t, -1)) for f in range(2, 12)] + [(5, (1, t, 7))]
    v = spark.createDataFrame(rows, "file_id long, vkey struct<k:int,t:timestamp,c:long>")
    got = sorted(tuple(r) for r in _with_neighbours(v, partitions=7).collect())
    w = Window.partitionBy("file_id").orderBy("vkey")
    want = sorted(tuple(r) for r in v.select(
        "*", F.lag("vkey").over(w).alias("p"), F.lead("vkey").over(w).alias("n")).collect())
    assert got == want


def test_exact_median_matches_and_splits_hot_groups(spark):
    import random

    from credsift.plans.common import exact_median
    rnd = random.Random(5)
    # Made-up values: one group with 2,001 values, others small, ties included.
    rows = [(1, float(rnd.randint(0, 50))) for _ in range(2001)]
    rows += [(k, float(rnd.randint(0, 9))) for k in range(2, 30) for _ in range(rnd.randint(1, 6))]
    rows += [(99, None)]
    df = spark.createDataFrame(rows, "k long, v double")
    got = {r.k: r.median for r in exact_median(df, "k", "v", partitions=5).collect()}
    want = {r.k: r.m for r in df.groupBy("k").agg(F.median("v").alias("m")).collect() if r.m is not None}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-12 for k in want)
