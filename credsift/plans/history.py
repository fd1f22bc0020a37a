"""Who held which credential when: jobs over all versions of texts.

The history table has one row for every version of a file, chat message or
configuration setting (without a secret), and one more for every credential
that the version holds, masked and as a digest.  Versions keep their own place
in the order, so late ones can be merged in at any time, and merging a batch
again changes nothing.  Texts are scanned where they are stored; everything
after that works on these small rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credsift.operators.ordered import running_sum, with_neighbours
from credsift.operators.scan import scan_secrets
from credsift.plans.changes import holdings, versions
from credsift.plans.common import REGISTRY_RULES, normalise_environment, normalise_visibility
from credsift.plans.config import config_findings, entry_line
from credsift.plans.places import place_findings
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

PLACE = ["source", "place"]
VERSION = [*PLACE, "vkey", "vtime"]
SECRET = [*PLACE, "secret_hash", "rule_id"]
SETTING = ["service", "environment", "key_name"]


def _recorded(rows: DataFrame, text: Column, source: str, place: Column, vkey: tuple, vtime: Column) -> DataFrame:
    """History rows of texts; ``vkey`` (rank, time, number) orders a place's versions."""
    rank, time, number = vkey
    v = rows.select(
        F.lit(source).alias("source"), place.cast("string").alias("place"),
        F.struct(F.lit(rank).alias("k"), time.cast("timestamp").alias("t"), number.cast("long").alias("c")).alias("vkey"),
        vtime.alias("vtime"), text.alias("_text"))
    found = scan_secrets(v, "_text", VERSION, REGISTRY_RULES, extras=("secret_hash", "secret_masked"))
    columns = ["secret_hash", "rule_id", "secret_masked"]
    marks = v.select(*VERSION, *(F.lit(None).cast("string").alias(c) for c in columns))
    return marks.unionByName(found.select(*VERSION, *columns))


def snapshot_history(files: DataFrame) -> DataFrame:
    """History rows of a file snapshot, each file's first version."""
    return _recorded(files, F.col("content"), "files", F.col("file_id"), (0, F.col("committed_at"), F.lit(-1)),
                     F.col("committed_at"))


def change_history(changes: DataFrame) -> DataFrame:
    """History rows of a change feed; a deleted file holds nothing."""
    return _recorded(changes, F.col("content"), "files", F.col("file_id"), (1, F.col("changed_at"), F.col("change_id")),
                     F.col("changed_at"))


def chat_history(chat: DataFrame) -> DataFrame:
    """History rows of chat messages, whose versions are numbered by their edits."""
    at = F.when(F.col("edit_seq") == 0, F.col("sent_at")).otherwise(F.col("edited_at"))
    return _recorded(chat, F.col("body"), "chat", F.col("msg_id"), (0, F.timestamp_seconds(F.lit(0)), F.col("edit_seq")), at)


def config_history(config: DataFrame) -> DataFrame:
    """History rows of configuration entries; a place is a service's setting in an environment."""
    place = F.concat_ws("/", "service", normalise_environment(F.col("environment")), "key_name")
    return _recorded(config, entry_line(), "config", place, (0, F.col("captured_at"), F.col("entry_id")),
                     F.col("captured_at"))


def merge_history(stored: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The history table with a batch merged in, written and read back.

    Rows are identified by place, version and credential, so batches may come
    in any order, overlap or be repeated."""
    both = batch if stored is None else stored.unionByName(batch)
    return materialize(both.dropDuplicates([*SECRET, "vkey"]), batch.sparkSession, "holding_history")


def holding_periods(history: DataFrame) -> DataFrame:
    """Longest runs of a place's successive versions that hold the same credential.

    ``held_until`` is the time of the version that ended the run, NULL while
    the last version still holds the credential (``still_held``)."""
    v = running_sum(history.filter("secret_hash IS NULL").select(*VERSION), PLACE, "vkey", F.lit(1), "n")
    held = history.filter("secret_hash IS NOT NULL").drop("vtime").join(v.drop("vtime"), [*PLACE, "vkey"])
    # Version number minus rank among the holding versions is constant within a run.
    ranked = running_sum(held.drop("vkey"), SECRET, "n", F.lit(1), "rank")
    runs = ranked.groupBy(*SECRET, (F.col("n") - F.col("rank")).alias("run")).agg(
        F.first("secret_masked").alias("secret_masked"), F.min("n").alias("first"), F.max("n").alias("last"))
    runs = running_sum(runs, SECRET, "first", F.lit(1), "period_no").withColumn("end", F.col("last") + 1)
    begin = v.select(*PLACE, F.col("n").alias("first"), F.col("vtime").alias("held_from"))
    end = v.select(*PLACE, F.col("n").alias("end"), F.col("vtime").alias("held_until"), F.lit(False).alias("_held"))
    out = runs.join(begin, [*PLACE, "first"]).join(end, [*PLACE, "end"], "left")
    return out.select(*SECRET, F.col("period_no").cast("int").alias("period_no"), "secret_masked", "held_from",
                      "held_until", F.coalesce("_held", F.lit(True)).alias("still_held"))


def secret_holding_periods(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each file, chat message and setting held each credential.

    The file snapshot starts the history table; the change feed, chat and
    configuration are merged into it."""
    history = merge_history(None, snapshot_history(read_table(spark, base_dir, "source_files")))
    later = change_history(read_table(spark, base_dir, "file_changes")).unionByName(
        chat_history(read_table(spark, base_dir, "chat_messages"))).unionByName(
        config_history(read_table(spark, base_dir, "config_entries")))
    return materialize(holding_periods(merge_history(history, later)), spark, "holding_periods")


def rotations(config: DataFrame, leaks: DataFrame) -> DataFrame:
    """For each setting and leaked credential (``secret_hash``, ``leaked_at``) that
    it held at or after the leak: when the credential was replaced, if it was."""
    config = config.withColumn("environment", normalise_environment(F.col("environment")))
    at = F.struct("captured_at", "entry_id").alias("at")
    entries = with_neighbours(config.select(*SETTING, at).distinct(), SETTING, "at")
    last = config_findings(config, extras=("secret_hash",)).select(*SETTING, "secret_hash", at).groupBy(
        *SETTING, "secret_hash").agg(F.max("at").alias("at"))
    out = last.join(leaks, "secret_hash").join(entries, [*SETTING, "at"]).withColumn(
        "replaced_at", F.col("next_at.captured_at")).filter("replaced_at IS NULL OR replaced_at > leaked_at")
    hours = (F.unix_micros("replaced_at") - F.unix_micros("leaked_at")) / F.lit(3_600_000_000.0)
    return out.select(*SETTING, "secret_hash", "leaked_at", "replaced_at", hours.alias("hours_to_rotate"))


def config_rotation_after_leak(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether and how fast configuration replaced credentials that had leaked
    in logs, files or chat."""
    leaks = place_findings(spark, base_dir).filter("source != 'config' AND place_time IS NOT NULL").groupBy(
        "secret_hash").agg(F.min("place_time").alias("leaked_at"))
    return rotations(read_table(spark, base_dir, "config_entries"), leaks)


def publication_check(repos: DataFrame, files: DataFrame, changes: DataFrame) -> DataFrame:
    """Per repository that isn't public: credentials in its current files, those
    only in its history, and whether it is free of both."""
    last = versions(files, changes).groupBy("file_id").agg(F.max("vkey").alias("last"))
    secrets = holdings(files, changes).join(last, "file_id").groupBy("repo_id", "secret_hash").agg(
        F.bool_or(F.col("vkey") == F.col("last")).alias("current"))
    counts = secrets.groupBy("repo_id").agg(
        F.count_if("current").alias("n_current_secrets"), F.count_if(~F.col("current")).alias("n_history_secrets"))
    hidden = repos.filter(~normalise_visibility(F.col("visibility")).eqNullSafe("public"))
    out = hidden.select("repo_id", "org", "name").join(counts, "repo_id", "left").fillna(
        0, ["n_current_secrets", "n_history_secrets"])
    return out.withColumn("ready", (F.col("n_current_secrets") == 0) & (F.col("n_history_secrets") == 0))


def repo_publication_check(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which private repositories could be opened to the public without
    giving a credential away, by their current files and by their history."""
    return publication_check(*(read_table(spark, base_dir, t) for t in ("repos", "source_files", "file_changes")))


def leak_backlog(repos: DataFrame, files: DataFrame, changes: DataFrame) -> DataFrame:
    """Per day (UTC) of the change feed and team: credentials open at the day's
    end, and those opened and closed since the day before.

    Each file counts with its last version of a day.  What it holds adds one on
    that day and takes one away on the day of the file's next version; where
    both meet, the credential has stayed."""
    def utc_day(t: str) -> Column:
        return F.expr(f"date_from_unix_date(CAST(floor(unix_seconds({t}) / 86400) AS INT))")

    first, last = changes.agg(F.date_sub(F.min(utc_day("changed_at")), 1), F.max(utc_day("changed_at"))).first()
    start, end = F.lit(first).cast("date"), F.lit(last).cast("date")
    v = versions(files, changes).withColumn("day", F.when(F.col("change_id").isNull(), start).otherwise(utc_day("vtime")))
    days = with_neighbours(v.groupBy("file_id", "day").agg(F.max("vkey").alias("vkey")), ["file_id"], "day")
    held = holdings(files, changes).drop("rule_id").distinct().join(days, ["file_id", "vkey"]).join(
        repos.select("repo_id", "owner_team"), "repo_id", "left")
    moves = held.select("owner_team", "file_id", "secret_hash", F.inline(F.array(
        F.struct(F.col("day"), F.lit(1).alias("move")), F.struct(F.col("next_day").alias("day"), F.lit(-1).alias("move")))))
    moves = moves.filter("day IS NOT NULL").groupBy("owner_team", "file_id", "secret_hash", "day").agg(
        F.sum("move").alias("move"))
    counts = moves.groupBy("owner_team", "day").agg(
        F.count_if(F.col("move") > 0).alias("n_opened"), F.count_if(F.col("move") < 0).alias("n_closed"))
    counts = materialize(counts, files.sparkSession, "leak_moves")
    quiet = counts.select("owner_team").distinct().select(
        "owner_team", F.explode(F.sequence(start, end)).alias("day"), F.lit(0).alias("n_opened"), F.lit(0).alias("n_closed"))
    daily = counts.unionByName(quiet).groupBy("day", "owner_team").agg(
        F.sum("n_opened").alias("n_opened"), F.sum("n_closed").alias("n_closed"))
    total = F.sum(F.col("n_opened") - F.col("n_closed")).over(Window.partitionBy("owner_team").orderBy("day"))
    return daily.withColumn("n_open", total).filter(F.col("day") > start).select(
        "day", "owner_team", "n_open", "n_opened", "n_closed")


def open_leak_backlog(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily burn-down of the credentials open in each team's repositories."""
    return leak_backlog(*(read_table(spark, base_dir, t) for t in ("repos", "source_files", "file_changes")))
