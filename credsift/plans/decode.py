"""Find credentials hidden inside encoded payloads of log messages.

Candidate payloads are long base64 runs and runs holding percent-escapes.
Each becomes a row of its own, is decoded and scanned with the same rules, all
in one narrow pass: decoded text and raw secrets never cross a shuffle.

A base64 payload may be glued to a path or a name (``/v1/<payload>``), as ``/``,
``-`` and ``_`` are letters of its alphabets too.  What stands before it only
shifts the groups of four characters that are decoded together, so a run with
such separators is read in all four alignments, one of which is the payload's.
What surrounds the payload decodes to noise around the clear text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from credsift.functions.expressions import _packed, _unpacked, _v, lit
from credsift.operators.scan import scan_secrets
from credsift.plans.common import REGISTRY_RULES
from credsift.plans.logs import at_first_copies

# Payload shapes: base64 (standard or URL-safe alphabet) of at least 24
# characters, and a run of URL characters carrying a percent-escape.  The
# URL run may only start where a run starts and its prefix never gives back
# characters, so a long run without '%' is rejected in linear time.
BASE64_RUN = r"[A-Za-z0-9+/_-]{24,}={0,2}"
URL_RUN = r"(?<![A-Za-z0-9._~+%-])[A-Za-z0-9._~+-]*+%[0-9A-Fa-f]{2}[A-Za-z0-9._~+%-]*"


def _runs_sql(t: str, pattern: str) -> str:
    """ARRAY<STRUCT<run_offset: INT, run: STRING>>: every match of ``pattern``
    in ``t`` with its byte offset."""
    p = lit(pattern)
    g, m, a, x, i, ps, w = (_v(n) for n in ("g", "m", "a", "x", "i", "ps", "w"))
    pairs = f"zip_with(split({t}, {p}, -1), regexp_extract_all({t}, {p}, 0), ({g}, {m}) -> named_struct('g', {g}, 'm', {m}))"
    starts = (
        f"aggregate({ps}, named_struct('b', 0, 'out', X''), ({a}, {x}) -> named_struct("
        f"'b', {a}.b + octet_length({x}.g) + coalesce(octet_length({x}.m), 0), "
        f"'out', concat({a}.out, {_packed(f'{a}.b + octet_length({x}.g)')})), {a} -> {a}.out)"
    )
    # The last gap has no match after it.
    return (
        f"element_at(transform(array({pairs}), {ps} -> element_at(transform(array({starts}), {w} -> "
        f"transform(slice({ps}, 1, size({ps}) - 1), ({x}, {i}) -> "
        f"named_struct('run_offset', {_unpacked(w, i)}, 'run', {x}.m))), 1)), 1)"
    )


def _base64_payloads(runs: DataFrame) -> DataFrame:
    """Each run's bytes in every alignment that a payload in it may have.

    Bytes that are not UTF-8 text as a whole are read as ASCII, with a space
    for every other byte, so that offsets still count decoded bytes."""
    shifts = F.expr("sequence(0, CASE WHEN run RLIKE '[/_-]' THEN 3 ELSE 0 END)")
    shifted = runs.withColumn("shift", F.explode(shifts)).withColumn(
        "letters", F.expr("translate(substring(rtrim('=', run), shift + 1), '-_', '+/')"))
    # A single letter left over at the end holds no whole byte.
    whole = "left(letters, char_length(letters) - CASE WHEN char_length(letters) % 4 = 1 THEN 1 ELSE 0 END)"
    decoded = shifted.withColumn("data", F.explode(F.array(F.expr(f"unbase64({whole})"))))
    text = (
        "CASE WHEN is_valid_utf8(CAST(data AS STRING)) THEN CAST(data AS STRING) "
        r"ELSE regexp_replace(decode(data, 'ISO-8859-1'), '[^\\x00-\\x7F]', ' ') END"
    )
    return decoded.withColumn("payload_offset", F.expr("run_offset + shift")).withColumn("decoded", F.expr(text))


def _url_payloads(runs: DataFrame) -> DataFrame:
    text = F.expr("try_url_decode(run)")
    return runs.withColumn("payload_offset", F.col("run_offset")).withColumn(
        "decoded", F.when(F.is_valid_utf8(text), text))


def decode_findings(df: DataFrame, col: str, id_cols, rules=REGISTRY_RULES) -> DataFrame:
    """Findings inside encoded payloads of ``col``: id columns, encoding,
    payload_offset, rule_id, match_redacted, start_offset, entropy, confidence.

    ``payload_offset`` is the byte of ``col`` from which the run is decoded,
    up to three after its start, and ``start_offset`` the match's byte in what
    that gives.  NULL and text without payloads give no rows."""
    found = []
    for encoding, pattern, payloads in (("base64", BASE64_RUN, _base64_payloads), ("url", URL_RUN, _url_payloads)):
        holding = df.filter(F.col(col).rlike(pattern))
        if encoding == "url":
            holding = holding.filter(F.col(col).contains("%"))
        runs = holding.select(*id_cols, F.inline(F.expr(_runs_sql(f"`{col}`", pattern))))
        found.append(scan_secrets(payloads(runs), "decoded", [*id_cols, "payload_offset"], rules).select(
            *id_cols, F.lit(encoding).alias("encoding"), "payload_offset", "rule_id", "match_redacted",
            "start_offset", "entropy", "confidence"))
    return found[0].unionByName(found[1])


def encoded_log_findings(logs: DataFrame) -> DataFrame:
    """Credentials inside base64 or URL-encoded payloads of log messages,
    one line per line_id (its first copy)."""
    found = at_first_copies(decode_findings(logs, "message", ["line_id", "ingested_at"]), logs)
    found = found.dropDuplicates(["line_id", "encoding", "payload_offset", "start_offset", "rule_id"])
    return found.select("line_id", "service", "ingested_at", "encoding", "payload_offset", "rule_id",
                        "match_redacted", "start_offset", "entropy", "confidence")
