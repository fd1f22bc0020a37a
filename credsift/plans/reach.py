"""How far an intruder gets with the credentials that anyone can read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from credsift.plans.changes import change_findings
from credsift.plans.common import normalise_visibility
from credsift.plans.config import config_findings
from credsift.plans.logs import log_findings
from credsift.plans.places import latest_entry_ids
from credsift.plans.repos import file_findings
from credsift.sources.sinks import materialize
from credsift.sources.tables import read_table


def opened_services(public: DataFrame, locks: DataFrame, gains: DataFrame) -> DataFrame:
    """Services that open to whoever knows the ``public`` secrets (``secret_hash``).

    A service opens when a secret of its own in ``locks`` is known, and then
    gives away those in ``gains`` (both ``service, secret_hash``).  Every step
    opens all services that it can and is written, so lineage stays short; the
    last step opens none."""
    spark = public.sparkSession
    locks = materialize(locks.distinct(), spark, "service_locks")
    gains = materialize(gains.unionByName(locks).distinct(), spark, "service_secrets")
    known = materialize(public.select("secret_hash").distinct(), spark, "known_secrets")
    opened = spark.createDataFrame([], "service string, step int, n_opening_secrets bigint")
    step = 1
    while True:
        new = locks.join(opened, "service", "left_anti").join(known, "secret_hash", "left_semi").groupBy("service").agg(
            F.lit(step).alias("step"), F.count("*").alias("n_opening_secrets"))
        new = materialize(new, spark, "opened_now")
        if new.isEmpty():
            return opened
        opened = materialize(opened.unionByName(new), spark, "opened_services")
        won = gains.join(new, "service", "left_semi").select("secret_hash")
        known = materialize(known.unionByName(won).distinct(), spark, "known_secrets")
        step += 1


def public_leak_reach(spark: SparkSession, base_dir: str) -> DataFrame:
    """Services that open, directly or through others, to readers of the public
    repositories, history included."""
    extras = ("secret_hash",)
    files = file_findings(read_table(spark, base_dir, "source_files"), extras=extras).select("repo_id", "secret_hash")
    changed = change_findings(read_table(spark, base_dir, "file_changes"), extras=extras).select("repo_id", "secret_hash")
    repos = read_table(spark, base_dir, "repos").filter(normalise_visibility(F.col("visibility")) == "public")
    config = read_table(spark, base_dir, "config_entries")
    locks = config_findings(config, extras=extras).join(latest_entry_ids(config), "entry_id", "left_semi")
    logged = log_findings(read_table(spark, base_dir, "log_lines"), extras=extras)
    return opened_services(files.unionByName(changed).join(repos, "repo_id", "left_semi"),
                           locks.select("service", "secret_hash"), logged.select("service", "secret_hash"))
