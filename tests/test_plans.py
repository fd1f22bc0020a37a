"""Physical plans: scanning stays narrow, JVM-side and evaluated once."""

from pyspark.sql import functions as F

from credsift.functions.expressions import lit
from credsift.operators.redact import redact_text
from credsift.operators.scan import filter_secrets, flag_secrets, scan_secrets
from credsift.plans.config import entry_line
from credsift.rules import BUILTIN_RULES
from credsift.sources.tables import read_table


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _docs(spark, data_dir):
    return read_table(spark, f"{data_dir}/sf0.001", "documents")


def test_scan_is_narrow_and_jvm_side(spark, data_dir):
    docs = _docs(spark, data_dir)
    for df in (scan_secrets(docs, "text", ["doc_id"]), flag_secrets(docs, "text"),
               filter_secrets(docs, "text"), redact_text(docs, "text")):
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_generator_holds_the_only_copy_of_each_pattern(spark, data_dir):
    docs = _docs(spark, data_dir)
    plan = _plan(scan_secrets(docs, "text", ["doc_id"]).filter(F.col("confidence") > 0.5))
    gitlab = [r for r in BUILTIN_RULES if r.rule_id == "gitlab-pat"][0].java_pattern()
    # In the per-rule hit test (RLIKE), the gaps (split) and the matches.
    assert plan.count(gitlab) == 3


def test_derived_text_is_not_substituted_into_filters(spark, data_dir):
    config = read_table(spark, f"{data_dir}/sf0.001", "config_entries")
    plan = _plan(filter_secrets(config, entry_line()))
    assert plan.count("concat(key_name") <= 2


def test_scan_reads_only_needed_columns(spark, data_dir):
    docs = _docs(spark, data_dir)
    plan = _plan(scan_secrets(docs, "text", ["doc_id"]).select("doc_id", "rule_id"))
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in plan


def test_all_builtin_patterns_compile_in_spark(spark):
    df = spark.createDataFrame([("x",)], "t string")
    for r in BUILTIN_RULES:
        df.select(F.expr(f"t RLIKE {lit(r.java_pattern())}")).collect()
