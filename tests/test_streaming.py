"""Streams equal batch, also across stops and restarts from a checkpoint."""

import datetime as dt

from pyspark.sql import functions as F

from credsift.plans.changes import merge_findings, upsert_findings
from credsift.plans.logs import log_findings
from credsift.plans.repos import file_findings
from credsift.sources.tables import SCHEMAS
from credsift.streaming.files import FileFindingsMerge
from credsift.streaming.logs import (
    FirstSeenAlerts, HourlyLeakCounts, LogFindingsSink, QuarantineSink, counted_lines, masked_lines, run_foreach_batch,
)
from credsift.streaming.scan import findings_stream, last_batch, read_batches, start_append, write_batch
from tests.tokens import AWS, GENERIC_VALUE, SLACK

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def _line(line_id, minutes, message, service="svc-a", emitted_minutes=None, host="h1"):
    """A made-up log line ingested ``minutes`` after T0, emitted a minute
    earlier unless ``emitted_minutes`` says otherwise."""
    ing = T0 + dt.timedelta(minutes=minutes)
    emitted = ing - dt.timedelta(minutes=1) if emitted_minutes is None else T0 + dt.timedelta(minutes=emitted_minutes)
    return (line_id, emitted, ing, service, host, "INFO", "t1", message)


ARRIVALS = [
    [
        _line(1, 0, f"key rotated {AWS}"),
        _line(1, 60, f"key rotated {AWS}", emitted_minutes=-1),  # redelivered within the arrival
        _line(2, 1, "all good"),
        _line(3, 2, f"SLACK_TOKEN={SLACK}", "svc-b"),
        _line(5, 3, None),
        _line(6, 4, f"late {AWS}", emitted_minutes=-300),  # five hours late
    ],
    [
        _line(3, 200, f"SLACK_TOKEN={SLACK}", "svc-b", emitted_minutes=1),  # redelivered later
        _line(4, 201, f'api_key = "{GENERIC_VALUE}"'),
        _line(4, 201, f'api_key = "{GENERIC_VALUE}"'),  # identical copy
        _line(7, 202, f"again {AWS}", "svc-c"),          # same credential, new place
    ],
]


def _replay(spark, tmp_dir, arrivals, schema, run):
    landing = f"{tmp_dir}/landing"
    for i, rows in enumerate(arrivals):
        spark.createDataFrame(rows, schema).write.parquet(f"{landing}/arrival={i}")
        run(spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(landing))


def _all(spark, arrivals, schema):
    return spark.createDataFrame([r for a in arrivals for r in a], schema)


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_log_findings_stream_equals_batch(spark, tmp_dir):
    schema = SCHEMAS["log_lines"]
    sink = LogFindingsSink(f"{tmp_dir}/sink")
    _replay(spark, tmp_dir, ARRIVALS, schema, lambda s: run_foreach_batch(s, sink, f"{tmp_dir}/ckpt"))
    cols = ["line_id", "ingested_at", "rule_id", "start_offset", "match_redacted"]
    streamed = _rows(sink.result(spark), cols)
    batch = _rows(log_findings(_all(spark, ARRIVALS, schema)), cols)
    assert streamed == batch
    assert [r[0] for r in streamed].count(3) == 1
    assert {r[1] for r in streamed if r[0] == 1} == {T0}


def test_quarantine_stream(spark, tmp_dir):
    schema = SCHEMAS["log_lines"]
    sink = QuarantineSink(f"{tmp_dir}/sink")
    _replay(spark, tmp_dir, ARRIVALS, schema, lambda s: run_foreach_batch(masked_lines(s), sink, f"{tmp_dir}/ckpt"))
    rows = {r.line_id: r for r in sink.result(spark).collect()}
    assert sorted(rows) == [1, 2, 3, 4, 5, 6, 7]
    assert {k for k, r in rows.items() if r.quarantined} == {1, 3, 4, 6, 7}
    assert rows[5].message_redacted is None and rows[5].n_findings == 0
    assert AWS not in rows[1].message_redacted and rows[1].message_redacted.startswith("key rotated AKIA")
    assert rows[3].ingested_at == T0 + dt.timedelta(minutes=2)


def test_first_seen_alerts_once(spark, tmp_dir):
    schema = SCHEMAS["log_lines"]
    sink = FirstSeenAlerts(f"{tmp_dir}/sink")
    _replay(spark, tmp_dir, ARRIVALS, schema, lambda s: run_foreach_batch(s, sink, f"{tmp_dir}/ckpt"))
    alerts = sink.result(spark).collect()
    aws = [a for a in alerts if a.rule_id == "aws-access-token"]
    assert len(aws) == 1 and aws[0].line_id == 1 and aws[0].ingested_at == T0
    assert sorted(a.rule_id for a in alerts) == ["aws-access-token", "generic-api-key", "slack-bot-token"]
    assert all(AWS not in (a.match_redacted or "") for a in alerts)


def test_hourly_counts_divert_late_lines_and_emit_final_hours(spark, tmp_dir):
    """One clock runs a day fast, one hours slow; both belong to single hosts."""
    day = 24 * 60
    arrivals = [
        ARRIVALS[0] + [_line(20, 5, f"fast {AWS}", "svc-f", emitted_minutes=day)],
        ARRIVALS[1] + [_line(21, 195, "on time", "svc-b", emitted_minutes=115), _line(6, 203, f"late {AWS}", emitted_minutes=-300),
                       _line(22, 204, "slow", "svc-s", emitted_minutes=10), (23, None, T0, "svc-a", "h1", None, None, "x")],
        [_line(24, 400, "next", "svc-b"), _line(1, 401, f"key rotated {AWS}", emitted_minutes=-1), _line(25, 100, "out of order", "svc-o"),
         _line(26, 50, "after its hour", "svc-o")],
    ]
    sink, seen = HourlyLeakCounts(f"{tmp_dir}/sink"), []

    def run(stream):
        run_foreach_batch(counted_lines(stream), sink, f"{tmp_dir}/ckpt")
        seen.append({(r.service, r.window_start.hour) for r in sink.result(spark).collect()})

    _replay(spark, tmp_dir, arrivals, SCHEMAS["log_lines"], run)
    early = {("svc-a", 9), ("svc-a", 10), ("svc-b", 10)}
    assert seen == [set(), early, early | {("svc-b", 11), ("svc-o", 11), ("svc-a", 13), ("svc-c", 13)}]
    counts = {(r.service, r.window_start): (r.n_lines, r.n_leaking_lines, r.n_findings) for r in sink.result(spark, ended=True).collect()}
    at = lambda hour, days=0: dt.datetime(2026, 3, 1 + days, hour)
    assert counts == {
        ("svc-a", at(9)): (1, 1, 1), ("svc-a", at(10)): (2, 0, 0), ("svc-b", at(10)): (1, 1, 1), ("svc-b", at(11)): (1, 0, 0),
        ("svc-a", at(13)): (1, 1, 1), ("svc-c", at(13)): (1, 1, 1), ("svc-b", at(16)): (1, 0, 0), ("svc-f", at(10, 1)): (1, 1, 1),
        ("svc-o", at(11)): (1, 0, 0)}
    assert sorted(r.line_id for r in sink.too_late(spark).collect()) == [6, 22, 23, 26]


def test_file_merge_stream_equals_batch_upsert(spark, tmp_dir):
    files_schema, ch_schema = SCHEMAS["source_files"], SCHEMAS["file_changes"]
    t = dt.datetime(2026, 3, 1)
    # Made-up file snapshot and change feed.
    files = spark.createDataFrame([
        (1, 10, "a.env", "dotenv", "s" * 40, t, 10, f"AWS_KEY={AWS}"),
        (1, 10, "a.env", "dotenv", "s" * 40, t, 10, f"AWS_KEY={AWS}"),
        (2, 10, "b.env", "dotenv", "s" * 40, t, 10, f"TOKEN={SLACK}"),
        (3, 11, "c.txt", "text", "s" * 40, t, 10, "nothing"),
    ], files_schema)

    def d(hours):
        return t + dt.timedelta(hours=hours)

    arrivals = [
        [(100, 1, 10, "a.env", "modify", "AWS_KEY=removed", "c" * 40, d(5)),
         (101, 3, 11, "c.txt", "modify", f"now {AWS}", "c" * 40, d(6))],
        [(102, 1, 10, "a.env", "modify", f"AWS_KEY={AWS} back", "c" * 40, d(2)),   # late: older than 100
         (100, 1, 10, "a.env", "modify", "AWS_KEY=removed", "c" * 40, d(5)),         # repeated
         (103, 2, 10, "b.env", "delete", None, "c" * 40, d(7)),
         (104, 9, 12, "new.yml", "add", f"slack: {SLACK}", "c" * 40, d(8))],
    ]
    merge = FileFindingsMerge(f"{tmp_dir}/table")
    merge.initialise(file_findings(files))
    _replay(spark, tmp_dir, arrivals, ch_schema, lambda s: run_foreach_batch(s, merge, f"{tmp_dir}/ckpt"))
    cols = ["file_id", "change_id", "rule_id", "start_offset"]
    streamed = _rows(merge.result(spark), cols)
    changes = spark.createDataFrame([r for a in arrivals for r in a], ch_schema).dropDuplicates(["change_id"])
    batch = _rows(upsert_findings(file_findings(files), changes), cols)
    assert streamed == batch
    assert {r[0] for r in streamed} == {3, 9}


def test_stateless_stream_scan_restarts(spark, tmp_dir):
    schema = SCHEMAS["documents"]
    arrivals = [[(1, f"x {AWS}", "en", "s", 1)], [(2, f"y {SLACK}", "en", "s", 1), (3, None, "en", "s", 1)]]
    _replay(spark, tmp_dir, arrivals, schema, lambda s: start_append(
        findings_stream(s, "text", ["doc_id"]), f"{tmp_dir}/sink", f"{tmp_dir}/ckpt").awaitTermination())
    out = spark.read.parquet(f"{tmp_dir}/sink")
    assert sorted((r.doc_id, r.rule_id) for r in out.collect()) == [(1, "aws-access-token"), (2, "slack-bot-token")]
    assert out.filter(F.col("match_redacted").contains(AWS)).count() == 0


def test_replayed_batch_changes_nothing(spark, tmp_dir):
    schema = SCHEMAS["log_lines"]
    first, second = (spark.createDataFrame(rows, schema) for rows in ARRIVALS)
    once = LogFindingsSink(f"{tmp_dir}/once")
    once(first, 0)
    once(second, 1)
    twice = LogFindingsSink(f"{tmp_dir}/twice")
    twice(first, 0)
    twice(first, 0)      # the same batch replayed after a failure
    twice(second, 1)
    twice(second, 1)
    cols = ["line_id", "ingested_at", "rule_id", "start_offset"]
    assert _rows(twice.result(spark), cols) == _rows(once.result(spark), cols)
    merge = FileFindingsMerge(f"{tmp_dir}/merge")
    merge(spark.createDataFrame([(1, 1, 1, "a", "add", f"k={AWS}", "c" * 40, T0)], SCHEMAS["file_changes"]), 0)
    merge(spark.createDataFrame([(1, 1, 1, "a", "add", f"k={AWS}", "c" * 40, T0)], SCHEMAS["file_changes"]), 0)
    assert merge.result(spark).count() == 1


def test_rows_of_one_batch_are_read_by_many_tasks(spark, tmp_dir):
    rows = spark.range(400, numPartitions=4)
    write_batch(rows, f"{tmp_dir}/sink", 0)
    write_batch(rows, f"{tmp_dir}/sink", 0)  # the same batch replayed after a failure
    # Each file is a task of its own, and no table counts as small enough to be broadcast unasked.
    settings = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        for read in (read_batches, last_batch):
            found = read(spark, f"{tmp_dir}/sink", rows.schema).groupBy(F.spark_partition_id()).count().collect()
            assert sum(r["count"] for r in found) == 400
            assert max(r["count"] for r in found) <= 100
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_line_redelivered_months_later_adds_nothing(spark, tmp_dir):
    schema = SCHEMAS["log_lines"]
    late = [_line(1, 60 * 24 * 60, f"key rotated {AWS}"), _line(2, 60 * 24 * 60, "all good")]
    for name, sink, prepare in (("findings", LogFindingsSink, lambda s: s), ("lines", QuarantineSink, masked_lines)):
        sink, found = sink(f"{tmp_dir}/{name}"), []

        def run(stream):
            run_foreach_batch(prepare(stream), sink, f"{tmp_dir}/ckpt-{name}")
            found.append(_rows(sink.result(spark), ["line_id", "ingested_at"]))

        _replay(spark, f"{tmp_dir}/{name}-landing", [ARRIVALS[0], late], schema, run)
        assert found[0] == found[1] != []


def test_findings_merge_in_any_batches(spark):
    t = dt.datetime(2026, 3, 1)
    # Made-up files and changes: a late change, a delete and a later batch older than it.
    files = spark.createDataFrame([(i, 10, f"{i}.env", "dotenv", "s" * 40, t, 10, f"K={AWS}") for i in (1, 2, 3)],
                                  SCHEMAS["source_files"])
    feed = [(100, 1, 10, "1.env", "modify", f"new {SLACK}", "c" * 40, t + dt.timedelta(hours=5)),
            (101, 2, 10, "2.env", "delete", None, "c" * 40, t + dt.timedelta(hours=6)),
            (102, 1, 10, "1.env", "modify", f"old {AWS}", "c" * 40, t + dt.timedelta(hours=2)),
            (103, 2, 10, "2.env", "modify", f"old {AWS}", "c" * 40, t + dt.timedelta(hours=3))]
    batch = lambda rows: spark.createDataFrame(rows, SCHEMAS["file_changes"])
    cols = ["file_id", "rule_id", "start_offset"]
    want = [(1, "slack-bot-token", 4), (3, "aws-access-token", 2)]
    assert _rows(upsert_findings(file_findings(files), batch(feed)), cols) == want
    table, decided = file_findings(files).withColumn("change_id", F.lit(None).cast("long")), None
    for rows in (feed[:2], feed[2:], feed[:2]):
        table, decided = merge_findings(table, decided, batch(rows))
    assert _rows(table, cols) == want
