"""Redact detected secrets in place.

Each maximal run of overlapping secret spans is replaced by the mask of the
text it covers, so secrets disappear while the surrounding text, line
endings and byte-order marks stay exactly as they were.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.functions.expressions import redact_sql
from credsift.operators.scan import HITS_ALIAS, TEXT_ALIAS, _text_and_hits
from credsift.rules import as_rules


def redact_text(df: DataFrame, col, out: str | None = None, count_col: str = "n_redactions",
                rules=None) -> DataFrame:
    """Add the redacted text and the number of masked runs.

    NULL text gives NULL and 0; text without findings is returned unchanged
    with 0.  Narrow: no shuffle."""
    rules = as_rules(rules)
    name = col if isinstance(col, str) else "text"
    out = out or f"{name}_redacted"
    df2, t, h = _text_and_hits(df, col, rules)
    res = df2.withColumn("__redacted", F.expr(redact_sql(t, rules, hits=h)))
    res = res.withColumn(out, F.col("__redacted.text")).withColumn(
        count_col, F.col("__redacted.n").cast("int")
    ).drop("__redacted")
    return res.drop(TEXT_ALIAS, HITS_ALIAS)
