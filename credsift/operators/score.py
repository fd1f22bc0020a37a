"""Scoring and masking jobs over tables: entropy, confidence and masks.

These are the same expressions the scanner uses for its findings, exposed
as column transformations so that any table of values can be scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.functions.expressions import confidence_sql, entropy_sql, mask_sql


def _bind(df: DataFrame, col: str, alias: str) -> tuple[DataFrame, str, bool]:
    if col in df.columns:
        return df, f"`{col}`", False
    return df.withColumn(alias, F.expr(col)), f"`{alias}`", True


def score_entropy(df: DataFrame, col: str, out: str = "entropy", digits: int | None = 4) -> DataFrame:
    """Shannon entropy of each value's UTF-8 bytes; '' gives 0, NULL NULL."""
    df2, x, tmp = _bind(df, col, "__entropy_in")
    h = F.expr(entropy_sql(x))
    if digits is not None:
        h = F.round(h, digits)
    res = df2.withColumn(out, h)
    return res.drop("__entropy_in") if tmp else res


def score_confidence(df: DataFrame, rule_col: str = "rule_id", entropy_col: str = "entropy",
                     out: str = "confidence") -> DataFrame:
    """Confidence tier from rule id and entropy (first matching tier wins):
    generic or entropy rules ramp from 0.3 to 0.75 between 3 and 5 bits;
    well-known providers score 0.95; other named rules 0.85."""
    return df.withColumn(out, F.expr(confidence_sql(f"`{rule_col}`", f"`{entropy_col}`")))


def mask_values(df: DataFrame, col: str, out: str | None = None) -> DataFrame:
    """Mask known credentials: up to 8 characters become '*' each; longer
    values keep 4 characters at each end around eight '*'."""
    return df.withColumn(out or f"{col}_masked", F.expr(mask_sql(f"`{col}`")))
