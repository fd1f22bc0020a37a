"""Flag, filter and scan text columns for credentials.

All three are narrow transformations: no shuffle, one pass over the input,
evaluated by built-in expressions inside whole-stage code generation where
Spark supports it.  Raw secrets never leave the projection that finds them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from credsift.functions.expressions import any_hit_sql, findings_sql, flag_sql, hits_sql
from credsift.rules import as_rules

TEXT_ALIAS = "__scan_text"
HITS_ALIAS = "__rule_hits"


def _text(df: DataFrame, col) -> tuple[DataFrame, str]:
    """Bind the scanned text to a column produced by a one-row ``explode``.

    The compiled expressions refer to the text dozens of times.  Were the
    text a derived column (a concatenation, an unescape), Catalyst would
    push a filter on the result below the projection that derives it and
    substitute the derivation into every reference.  A generator output is
    not substituted, so each row's text is computed exactly once."""
    expr = F.col(col) if isinstance(col, str) else col
    return df.select("*", F.explode(F.array(expr)).alias(TEXT_ALIAS)), f"`{TEXT_ALIAS}`"


def _text_and_hits(df: DataFrame, col, rules) -> tuple[DataFrame, str, str]:
    """The bound text plus, per rule, whether it matches (one regex pass
    per gated rule, in generated code)."""
    df2, t = _text(df, col)
    return df2.withColumn(HITS_ALIAS, F.expr(hits_sql(t, rules))), t, f"`{HITS_ALIAS}`"


def secret_flag(col: str | Column, rules=None) -> Column:
    """Column expression: does ``col`` hold at least one finding?

    ``col`` must be a column name (or a SQL expression text)."""
    text = col if isinstance(col, str) else None
    if text is None:
        raise TypeError("secret_flag takes a column name")
    return F.expr(flag_sql(f"`{text}`", as_rules(rules)))


def flag_secrets(df: DataFrame, col, out: str = "has_secret", rules=None) -> DataFrame:
    """Add a boolean column: true when the text holds a finding, false for
    clean or empty text, NULL for NULL text."""
    rules = as_rules(rules)
    df2, t = _text(df, col)
    return df2.withColumn(out, F.expr(flag_sql(t, rules))).drop(TEXT_ALIAS)


def filter_secrets(df: DataFrame, col, keep: str = "leaking", rules=None) -> DataFrame:
    """Keep the leaking rows, or the clean ones (NULL text counts as clean),
    so the two sides partition the input."""
    if keep not in ("leaking", "clean"):
        raise ValueError("keep must be 'leaking' or 'clean'")
    rules = as_rules(rules)
    df2, t = _text(df, col)
    flagged = df2.withColumn("__has_secret", F.coalesce(F.expr(flag_sql(t, rules)), F.lit(False)))
    cond = F.col("__has_secret") if keep == "leaking" else ~F.col("__has_secret")
    return flagged.filter(cond).drop("__has_secret", TEXT_ALIAS)


def scan_secrets(
    df: DataFrame,
    col,
    id_cols: list[str] | tuple[str, ...] = (),
    rules=None,
    *,
    extras: tuple[str, ...] = (),
    offsets: str = "true",
    ordinal: bool = False,
) -> DataFrame:
    """Expand every text row into one row per finding.

    Output: ``id_cols`` then rule_id, description, match_redacted,
    start_offset, entropy, confidence and any ``extras``.  With
    ``ordinal=True`` a ``finding_no`` numbers each row's findings from 1 in
    order of (start_offset, rule_id).  NULL, empty and clean text give no
    rows.  Rows are first filtered with one cheap pass (gates and ``RLIKE``)
    so the costlier extraction only runs on text that matches something.
    """
    rules = as_rules(rules)
    gated, t, h = _text_and_hits(df, col, rules)
    ids = [F.col(c) for c in id_cols]
    # Clean rows stop at the per-rule hits: the extraction is only evaluated
    # for rules that match, and a NULL array generates no rows.
    arr = (
        f"CASE WHEN {any_hit_sql(h)} THEN "
        f"{findings_sql(t, rules, extras=extras, offsets=offsets, hits=h)} END"
    )
    if not ordinal:
        return gated.select(*ids, F.inline(F.expr(arr)))
    a, b = "l", "r"
    sorted_arr = (
        f"array_sort({arr}, ({a}, {b}) -> CASE "
        f"WHEN {a}.start_offset < {b}.start_offset THEN -1 WHEN {a}.start_offset > {b}.start_offset THEN 1 "
        f"WHEN {a}.rule_id < {b}.rule_id THEN -1 WHEN {a}.rule_id > {b}.rule_id THEN 1 ELSE 0 END)"
    )
    out = gated.select(*ids, F.posexplode(F.expr(sorted_arr)).alias("_pos", "_f"))
    return out.select(
        *id_cols,
        (F.col("_pos") + 1).cast("int").alias("finding_no"),
        "_f.*",
    )


def filter_findings(findings: DataFrame, min_confidence: float | None = None,
                    rule_ids=None) -> DataFrame:
    """Triage findings by a confidence floor and, optionally, rule ids.

    Applied after the scan, so generic findings suppressed by a named rule
    stay suppressed even when that named rule is filtered out here."""
    out = findings
    if min_confidence is not None:
        out = out.filter(F.col("confidence") >= F.lit(float(min_confidence)))
    if rule_ids is not None:
        out = out.filter(F.col("rule_id").isin(list(rule_ids)))
    return out


def count_secrets(df: DataFrame, col, out: str = "n_findings", rules=None) -> DataFrame:
    """Add the number of findings in the text (0 for NULL, empty or clean
    text), without expanding rows."""
    rules = as_rules(rules)
    df2, t, h = _text_and_hits(df, col, rules)
    n = f"CASE WHEN {any_hit_sql(h)} THEN size({findings_sql(t, rules, hits=h)}) ELSE 0 END"
    return df2.withColumn(out, F.expr(n).cast("int")).drop(TEXT_ALIAS, HITS_ALIAS)
