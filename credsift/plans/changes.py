"""Jobs over the file change feed.

A file's versions are its snapshot row (from source_files) followed by its
changes in (changed_at, change_id) order; a delete version holds nothing.
Contents are scanned where they are stored, in the snapshot and in the
feed, and never shuffled: every job below works on findings (keyed by
file, version and credential digest) and on small per-version rows.

Merging the feed is order-independent: per file the change with the
greatest (changed_at, change_id) decides.  ``merge_findings`` keeps that
change beside the findings, deletes included, so applying the feed in
batches, late changes included, or a batch twice gives the same result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credsift.operators.ordered import with_neighbours
from credsift.operators.scan import scan_secrets
from credsift.plans.common import REGISTRY_RULES, exact_median
from credsift.plans.repos import file_findings
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

FINDING_COLS = ["rule_id", "match_redacted", "start_offset", "entropy", "confidence"]


DECIDED = ["file_id", "change_id", "op", "changed_at"]


def deciders(changes: DataFrame) -> DataFrame:
    """Per file_id, its change with the greatest (changed_at, change_id)."""
    pick = F.max_by(F.struct(*DECIDED[1:]), F.struct("changed_at", "change_id"))
    return changes.groupBy("file_id").agg(pick.alias("_d")).select("file_id", "_d.*")


def change_findings(changes: DataFrame, rules=REGISTRY_RULES, extras: tuple[str, ...] = ()) -> DataFrame:
    """Findings of each change's content (deletes have none), one per
    (change_id, start_offset, rule_id)."""
    raw = scan_secrets(changes, "content", ["change_id", "file_id", "repo_id", "path", "changed_at"], rules,
                       extras=extras)
    return raw.dropDuplicates(["change_id", "start_offset", "rule_id"])


def merge_findings(findings: DataFrame, decided: DataFrame | None, changes: DataFrame, rules=REGISTRY_RULES,
                   extras: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Merge a batch of changes into a file findings table.

    ``findings`` has file_id, repo_id, path, change_id (NULL for the snapshot)
    and the finding columns; ``decided`` is the deciding change of each file
    changed so far (None at first).  Returns both as they are after the batch.
    Files whose deciding change is a delete have no findings; others have those
    of the deciding change's content, and unchanged files keep theirs."""
    news = changes.select(*DECIDED)
    decided = deciders(news if decided is None else decided.unionByName(news))
    columns = ["file_id", "repo_id", "path", "change_id", *FINDING_COLS, *extras]
    by = decided.select("file_id", F.col("change_id").alias("_by"))
    kept = findings.join(by, "file_id", "left").filter("_by IS NULL OR _by = change_id")
    live = decided.filter(F.col("op") != "delete").select("file_id", "change_id")
    fresh = change_findings(changes, rules, extras).join(live, ["file_id", "change_id"], "left_semi")
    merged = kept.select(*columns).unionByName(fresh.select(*columns))
    return merged.dropDuplicates(["file_id", "start_offset", "rule_id"]), decided


def upsert_findings(snapshot_findings: DataFrame, changes: DataFrame, rules=REGISTRY_RULES,
                    extras: tuple[str, ...] = ()) -> DataFrame:
    """The findings of a snapshot's files after a whole change feed."""
    start = snapshot_findings.withColumn("change_id", F.lit(None).cast("long"))
    return merge_findings(start, None, changes, rules, extras)[0]


def _inputs(spark, base_dir):
    return read_table(spark, base_dir, "source_files"), read_table(spark, base_dir, "file_changes")


def upsert_file_findings_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    files, changes = _inputs(spark, base_dir)
    return upsert_findings(file_findings(files), changes)


def upsert_file_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The file findings table after the whole feed, written and read back."""
    return materialize(upsert_file_findings_frame(spark, base_dir), spark, "file_findings_current")


CURRENT = ["file_id", "repo_id", "path", "content", "last_change_id", "updated_at"]


def files_table(snapshot: DataFrame) -> DataFrame:
    """A current-files table that starts from a snapshot, to merge changes into.

    Rows of a file are copies.  Only files with several rows are reduced to
    one, so that other contents need no shuffle."""
    rows = snapshot.select("file_id", "repo_id", "path", "content", F.lit(None).cast("long").alias("last_change_id"),
                           F.col("committed_at").alias("updated_at"), F.lit(False).alias("deleted"))
    repeated = snapshot.groupBy("file_id").count().filter("count > 1").select("file_id")
    once = rows.join(repeated, "file_id", "left_anti")
    return once.unionByName(rows.join(repeated, "file_id", "left_semi").dropDuplicates(["file_id"]))


def merge_files(table: DataFrame, changes: DataFrame) -> DataFrame:
    """A current-files table after a batch of changes.

    The table keeps deleted files as markers without content, so a change that
    arrives after a later delete does not bring the file back.  Per file the
    greatest (changed_at, change_id) decides, whatever batch it comes in.  Rows
    are chosen without their contents."""
    known = table.filter("last_change_id IS NOT NULL").select(
        "file_id", F.col("last_change_id").alias("change_id"), F.lit("known").alias("op"), F.col("updated_at").alias("changed_at"))
    latest = deciders(changes.select(*DECIDED).unionByName(known)).select("file_id", "change_id")
    stays = table.join(latest, "file_id", "left").filter("change_id IS NULL OR change_id <=> last_change_id").drop("change_id")
    have = known.select("file_id", "change_id")
    fresh = changes.join(latest.join(have, ["file_id", "change_id"], "left_anti"), ["file_id", "change_id"], "left_semi")
    gone = F.col("op") == "delete"
    fresh = fresh.dropDuplicates(["change_id"]).select(
        "file_id", "repo_id", "path", F.when(~gone, F.col("content")).alias("content"),
        F.col("change_id").alias("last_change_id"), F.col("changed_at").alias("updated_at"), gone.alias("deleted"))
    return stays.unionByName(fresh)


def current_files(table: DataFrame) -> DataFrame:
    """The files of a current-files table that have not been deleted."""
    return table.filter("NOT deleted").select(*CURRENT)


def current_file_snapshot(spark: SparkSession, base_dir: str, table: DataFrame | None = None) -> DataFrame:
    """Each file's current path and content: the change feed merged into a
    current-files table, which is written and read back.

    ``table`` is the table of an earlier run; without one, it starts from the
    file snapshot."""
    files, changes = _inputs(spark, base_dir)
    merged = merge_files(files_table(files) if table is None else table, changes)
    return current_files(materialize(merged, spark, "current_files"))


# ------------------------------------------------------- version history


def versions(files: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per version: file_id, vkey (orders versions within a file:
    the snapshot first, then changes by changed_at, change_id), vtime,
    change_id (NULL for the snapshot), op, repo_id."""
    snap = files.select("file_id", "repo_id", "committed_at").dropDuplicates(["file_id"]).select(
        "file_id", F.struct(F.lit(0).alias("k"), F.col("committed_at").alias("t"),
                            F.lit(-1).cast("long").alias("c")).alias("vkey"),
        F.col("committed_at").alias("vtime"), F.lit(None).cast("long").alias("change_id"),
        F.lit("snapshot").alias("op"), "repo_id",
    )
    ch = changes.select(
        "file_id", F.struct(F.lit(1).alias("k"), F.col("changed_at").alias("t"), F.col("change_id").alias("c")).alias("vkey"),
        F.col("changed_at").alias("vtime"), "change_id", "op", "repo_id",
    ).dropDuplicates(["change_id"])
    return snap.unionByName(ch)


def holdings(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct (file_id, vkey, repo_id, secret_hash, rule_id) held by each
    version, written once: the texts are scanned once however often it is read."""
    snap = file_findings(files, extras=("secret_hash",)).select(
        "file_id", F.struct(F.lit(0).alias("k"), F.col("committed_at").alias("t"),
                            F.lit(-1).cast("long").alias("c")).alias("vkey"),
        "repo_id", "secret_hash", "rule_id",
    )
    ch = change_findings(changes, extras=("secret_hash",)).select(
        "file_id", F.struct(F.lit(1).alias("k"), F.col("changed_at").alias("t"), F.col("change_id").alias("c")).alias("vkey"),
        "repo_id", "secret_hash", "rule_id",
    )
    return materialize(snap.unionByName(ch).dropDuplicates(), files.sparkSession, "file_holdings")


def _with_neighbours(v: DataFrame, partitions: int | None = None) -> DataFrame:
    """Each version with the keys of the previous and next version of its file."""
    return with_neighbours(v, ["file_id"], "vkey", partitions)


def code_leak_worklist(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every credential still in the current files, with its line and column
    and the repository and team that have to remove it."""
    files, changes = _inputs(spark, base_dir)
    place = ("line", "column_no")
    current = upsert_findings(file_findings(files, extras=place), changes, extras=place)
    repos = read_table(spark, base_dir, "repos").select("repo_id", "org", "name", "owner_team")
    return current.join(repos, "repo_id", "left").select(
        "file_id", "path", "repo_id", "org", "name", "owner_team", "rule_id", "start_offset", *place,
        "match_redacted", "confidence")


def leak_lifetimes(files: DataFrame, changes: DataFrame) -> DataFrame:
    """Per (file_id, secret_hash, rule_id) ever held: introduced_at,
    removed_at (first later version not holding it), still_present, and the
    repo_id of the introducing version."""
    v = _with_neighbours(versions(files, changes))
    h = holdings(files, changes)
    intro = h.join(v.select("file_id", "vkey", "vtime"), ["file_id", "vkey"]).groupBy(
        "file_id", "secret_hash", "rule_id"
    ).agg(F.min_by(F.struct("vkey", "vtime", "repo_id"), F.col("vkey")).alias("_i"))
    # A gap: a holding version whose next version does not hold the credential.
    nxt = h.join(v.select("file_id", "vkey", "next_vkey"), ["file_id", "vkey"]).filter(F.col("next_vkey").isNotNull())
    held_next = h.select("file_id", F.col("vkey").alias("next_vkey"), "secret_hash", "rule_id")
    gaps = nxt.join(held_next, ["file_id", "next_vkey", "secret_hash", "rule_id"], "left_anti")
    gaps = gaps.join(v.select("file_id", F.col("vkey").alias("next_vkey"), F.col("vtime").alias("gap_time")),
                     ["file_id", "next_vkey"])
    first_gap = gaps.groupBy("file_id", "secret_hash", "rule_id").agg(
        F.min_by("gap_time", F.col("next_vkey")).alias("removed_at")
    )
    last = v.groupBy("file_id").agg(F.max("vkey").alias("vkey"))
    present = h.join(last, ["file_id", "vkey"], "left_semi").select(
        "file_id", "secret_hash", "rule_id").withColumn("still_present", F.lit(True))
    out = intro.join(first_gap, ["file_id", "secret_hash", "rule_id"], "left").join(
        present, ["file_id", "secret_hash", "rule_id"], "left")
    return out.select(
        "file_id", "secret_hash", "rule_id", F.col("_i.vtime").alias("introduced_at"), "removed_at",
        F.coalesce(F.col("still_present"), F.lit(False)).alias("still_present"),
        F.col("_i.repo_id").alias("repo_id"),
    )


def file_leak_lifetime(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each committed credential was introduced and removed."""
    files, changes = _inputs(spark, base_dir)
    return leak_lifetimes(files, changes).drop("repo_id")


def findings_delta_per_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per change: credentials added, removed and present after it."""
    files, changes = _inputs(spark, base_dir)
    v = _with_neighbours(versions(files, changes))
    h = holdings(files, changes)
    ch = v.filter(F.col("change_id").isNotNull())
    cur = h.join(ch.select("file_id", "vkey", "prev_vkey"), ["file_id", "vkey"])
    prev_held = h.select("file_id", F.col("vkey").alias("prev_vkey"), "secret_hash", "rule_id")
    added = cur.join(prev_held, ["file_id", "prev_vkey", "secret_hash", "rule_id"], "left_anti").groupBy(
        "file_id", "vkey").agg(F.count(F.lit(1)).alias("n_added"))
    present = cur.groupBy("file_id", "vkey").agg(F.count(F.lit(1)).alias("n_present"))
    before = h.join(v.select("file_id", "vkey", "next_vkey").filter(F.col("next_vkey").isNotNull()), ["file_id", "vkey"])
    now_held = h.select("file_id", F.col("vkey").alias("next_vkey"), "secret_hash", "rule_id")
    removed = before.join(now_held, ["file_id", "next_vkey", "secret_hash", "rule_id"], "left_anti").groupBy(
        "file_id", "next_vkey").agg(F.count(F.lit(1)).alias("n_removed")).withColumnRenamed("next_vkey", "vkey")
    out = ch.join(added, ["file_id", "vkey"], "left").join(removed, ["file_id", "vkey"], "left").join(
        present, ["file_id", "vkey"], "left")
    z = F.lit(0)
    return out.select(
        "change_id", "file_id", "op",
        F.coalesce("n_added", z).cast("int").alias("n_added"),
        F.coalesce("n_removed", z).cast("int").alias("n_removed"),
        F.coalesce("n_present", z).cast("int").alias("n_present"),
    )


def time_to_fix_by_repo(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per repository: credentials introduced, removed, still open and the
    median hours to removal."""
    files, changes = _inputs(spark, base_dir)
    life = leak_lifetimes(files, changes)
    hours = (F.unix_micros("removed_at") - F.unix_micros("introduced_at")) / F.lit(3_600_000_000.0)
    counts = life.groupBy("repo_id").agg(
        F.count(F.lit(1)).alias("n_introduced"),
        F.count("removed_at").alias("n_removed"),
        F.count(F.when(F.col("still_present"), 1)).alias("n_open"),
    )
    medians = exact_median(life.withColumn("_hours", hours), "repo_id", "_hours", "median_hours_to_fix")
    return counts.join(medians, "repo_id", "left")
