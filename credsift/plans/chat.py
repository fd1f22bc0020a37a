"""Jobs over the team chat export.

Each (msg_id, edit_seq) is a version; the highest edit_seq is current and
a NULL body there means the message was deleted.  Bodies are scanned in
place and only findings are deduplicated.  ``#ops-alerts`` is dominated by
two bot authors: all aggregates are keyed on msg_id first, so the hot
channel's rows spread over tasks before the per-channel roll-up, which
then sees one row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from credsift.operators.redact import redact_text
from credsift.operators.scan import scan_secrets
from credsift.plans.common import REGISTRY_RULES
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table

VERSION_ATTRS = ["msg_id", "edit_seq", "channel", "author_id", "sent_at"]


def chat_findings(chat: DataFrame, rules=REGISTRY_RULES, extras: tuple[str, ...] = ()) -> DataFrame:
    raw = scan_secrets(chat, "body", VERSION_ATTRS, rules, extras=extras)
    return raw.dropDuplicates(["msg_id", "edit_seq", "start_offset", "rule_id"])


def _chat(spark, base_dir):
    return read_table(spark, base_dir, "chat_messages")


def version_flags(chat: DataFrame) -> DataFrame:
    """One row per version: msg_id, edit_seq, channel, author_id, edited_at,
    body_is_null, leaking (the version has a finding)."""
    versions = chat.select(
        "msg_id", "edit_seq", "channel", "author_id", "edited_at",
        F.col("body").isNull().alias("body_is_null"),
    ).dropDuplicates(["msg_id", "edit_seq"])
    hits = chat_findings(chat).select("msg_id", "edit_seq").distinct().withColumn("leaking", F.lit(True))
    return versions.join(hits, ["msg_id", "edit_seq"], "left").withColumn(
        "leaking", F.coalesce(F.col("leaking"), F.lit(False))
    )


def message_summary(chat: DataFrame) -> DataFrame:
    """One row per message: channel, author, ever_leaked, still_leaking,
    current edit_seq, whether deleted, first leaking version, and the
    first clean version after it with its edit time."""
    v = version_flags(chat)
    per = v.groupBy("msg_id").agg(
        F.max_by(F.struct("channel", "author_id", "leaking", "body_is_null", "edit_seq"), F.col("edit_seq")).alias("cur"),
        F.bool_or("leaking").alias("ever_leaked"),
        F.min(F.when(F.col("leaking"), F.col("edit_seq"))).alias("first_leak_seq"),
    )
    return per.select(
        "msg_id", F.col("cur.channel").alias("channel"), F.col("cur.author_id").alias("author_id"),
        "ever_leaked", F.col("cur.leaking").alias("still_leaking"),
        F.col("cur.body_is_null").alias("deleted"), F.col("cur.edit_seq").alias("current_seq"),
        "first_leak_seq",
    )


def scan_chat_messages_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    f = chat_findings(_chat(spark, base_dir))
    return f.select("msg_id", "edit_seq", "channel", "author_id", "sent_at", "rule_id",
                    "match_redacted", "start_offset", "entropy", "confidence")


def scan_chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Findings of every version of every message, written and read back."""
    return materialize(scan_chat_messages_frame(spark, base_dir), spark, "chat_findings")


def chat_leaks_cleaned_by_edit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages that once held a credential but whose current version does
    not: when it was cleaned and whether by deletion."""
    chat = _chat(spark, base_dir)
    v = version_flags(chat)
    msgs = message_summary(chat).filter(F.col("ever_leaked") & ~F.col("still_leaking"))
    later_clean = v.filter(~F.col("leaking")).select("msg_id", "edit_seq", "edited_at")
    cand = msgs.join(later_clean, "msg_id").filter(F.col("edit_seq") > F.col("first_leak_seq"))
    first_clean = cand.groupBy("msg_id").agg(
        F.min_by(F.struct("edit_seq", "edited_at"), F.col("edit_seq")).alias("c")
    )
    out = msgs.join(first_clean, "msg_id")
    return out.select(
        "msg_id", "channel", "author_id", F.col("first_leak_seq").cast("int").alias("first_leak_seq"),
        F.col("c.edit_seq").cast("int").alias("cleaned_seq"), F.col("c.edited_at").alias("cleaned_at"), "deleted",
    )


def chat_leaks_by_channel(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per channel: messages, ever-leaked, still-leaking, posting authors."""
    msgs = message_summary(_chat(spark, base_dir))
    return msgs.groupBy("channel").agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.count(F.when(F.col("ever_leaked"), 1)).alias("n_ever_leaked"),
        F.count(F.when(F.col("still_leaking"), 1)).alias("n_still_leaking"),
        F.countDistinct(F.when(F.col("ever_leaked"), F.col("author_id"))).alias("n_authors"),
    )


def top_leaking_authors(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The k authors with the most messages that ever carried a credential."""
    msgs = message_summary(_chat(spark, base_dir)).filter("ever_leaked")
    per = msgs.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("n_leaking_messages"),
        F.countDistinct("channel").alias("n_channels"),
    )
    order = [F.col("n_leaking_messages").desc(), F.col("author_id").asc()]
    # Top-k per partition then merged; ranks are numbered on the k survivors.
    top = per.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "author_id", "n_leaking_messages", "n_channels")


def redact_chat_messages_frame(spark: SparkSession, base_dir: str) -> DataFrame:
    chat = _chat(spark, base_dir)
    # The current version is picked with the body carried along; the body
    # is redacted first so only masked text is shuffled.
    red = redact_text(chat, "body", out="body_redacted", rules=REGISTRY_RULES)
    cur = red.groupBy("msg_id").agg(
        F.max_by(F.struct("channel", "author_id", "sent_at", "edit_seq", "body_redacted", "n_redactions"),
                 F.col("edit_seq")).alias("c")
    )
    return cur.select("msg_id", "c.channel", "c.author_id", "c.sent_at", F.col("c.edit_seq").cast("int").alias("edit_seq"),
                      "c.body_redacted", F.col("c.n_redactions").cast("int").alias("n_redactions"))


def redact_chat_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current version of every message with credentials masked, written
    and read back."""
    return materialize(redact_chat_messages_frame(spark, base_dir), spark, "chat_redacted")
