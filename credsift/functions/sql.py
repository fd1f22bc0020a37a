"""Scan tables from SQL.

``register_sql`` creates, for the current session:

* ``secret_contains(text) -> BOOLEAN``: a SQL scalar function;
* ``secret_scan(text) -> TABLE(...)``: a SQL table function, one row per
  finding, usable laterally: ``FROM t, LATERAL secret_scan(t.text)``;
* ``secret_detectors``: a temporary view of the detector registry.

Both functions are SQL functions whose body is the compiled rule
expression, so Catalyst inlines them: a lateral call plans as a plain
``Generate`` over the scan, with no Python and no shuffle.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from credsift.functions.expressions import any_hit_sql, findings_sql, flag_sql, hits_sql
from credsift.operators.report import registry_sql
from credsift.rules import as_rules

SCAN_COLUMNS = (
    "rule_id STRING, description STRING, match_redacted STRING, "
    "start_offset INT, entropy DOUBLE, confidence DOUBLE"
)


def register_sql(spark: SparkSession, rules=None, contains_name: str = "secret_contains",
                 scan_name: str = "secret_scan", view_name: str = "secret_detectors") -> None:
    rules = as_rules(rules)
    t = f"{contains_name}.text"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {contains_name}(text STRING) RETURNS BOOLEAN "
        f"RETURN {flag_sql(t, rules)}"
    )
    # Bind the argument once (it may be an expression, which would otherwise
    # be substituted into every reference), then the per-rule hits once;
    # only the rules that hit are expanded.
    t, h = "scan_text", "scan_hits"
    inner = (
        f"element_at(transform(array({hits_sql(t, rules)}), {h} -> "
        f"CASE WHEN {any_hit_sql(h)} THEN {findings_sql(t, rules, hits=h)} END), 1)"
    )
    body = f"element_at(transform(array({scan_name}.text), {t} -> {inner}), 1)"
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {scan_name}(text STRING) RETURNS TABLE ({SCAN_COLUMNS}) "
        f"RETURN SELECT inline({body})"
    )
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {registry_sql(rules)}")
