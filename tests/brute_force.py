"""A slow, obviously-correct scanner in plain Python, used as a test oracle.

It walks each rule's matches with Python's ``re`` (ASCII word classes),
computes offsets by encoding prefixes, and applies the same floors,
suppression, masking and scoring rules as the Spark expressions.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter

from credsift.rules import Rule


def py_pattern(rule: Rule) -> re.Pattern:
    return re.compile(rule.pattern.replace(r"\z", r"\Z"), re.ASCII)


def mask(v: str | None) -> str | None:
    if v is None:
        return None
    if len(v) <= 8:
        return "*" * len(v)
    return v[:4] + "********" + v[-4:]


def entropy(v: str) -> float:
    data = v.encode("utf-8")
    if not data:
        return 0.0
    n = len(data)
    return -sum(c / n * math.log2(c / n) for c in Counter(data).values())


def confidence(rule_id: str, h: float | None) -> float | None:
    rid = rule_id.lower()
    if "generic" in rid or "entropy" in rid:
        return None if h is None else min(max(0.3 + (h - 3.0) * 0.225, 0.3), 0.75)
    if any(m in rid for m in ("private-key", "aws", "gcp", "azure", "github", "gitlab", "slack", "stripe", "jwt")):
        return 0.95
    return 0.85


def raw_matches(text: str, rules) -> list[dict]:
    out = []
    for r in rules:
        for m in py_pattern(r).finditer(text):
            if r.secret_group and m.group(r.secret_group):
                s, ss = m.group(r.secret_group), m.start(r.secret_group)
            else:
                s, ss = m.group(0), m.start()
            h = entropy(s)
            if r.min_entropy is not None and h < r.min_entropy:
                continue
            if r.needs_letter_and_digit and not (re.search("[A-Za-z]", s) and re.search("[0-9]", s)):
                continue
            out.append(dict(rule=r, m=m.group(0), s=s, c=m.start(), sc=ss, h=h,
                            b=len(text[: m.start()].encode("utf-8"))))
    return out


def findings(text: str | None, rules) -> list[dict]:
    if not text:
        return []
    raw = raw_matches(text, rules)
    named = [x for x in raw if not x["rule"].is_generic]
    kept = [
        x for x in raw
        if not x["rule"].is_generic
        or not any(o["sc"] < x["sc"] + len(x["s"]) and x["sc"] < o["sc"] + len(o["s"]) for o in named)
    ]
    res = []
    for x in kept:
        res.append(dict(
            rule_id=x["rule"].rule_id,
            start_offset=x["b"],
            match_redacted=x["m"].replace(x["s"], mask(x["s"])),
            entropy=round(x["h"], 4),
            confidence=confidence(x["rule"].rule_id, x["h"]),
            match_bytes=len(x["m"].encode("utf-8")),
            secret_hash=hashlib.sha256(x["s"].encode("utf-8")).hexdigest(),
            span=(x["sc"], x["sc"] + len(x["s"])),
        ))
    return res


def redact(text: str | None, rules) -> tuple[str | None, int]:
    """Mask the findings' secrets, and again on the result while it has any."""
    total = 0
    while findings(text, rules):
        text, n = redact_once(text, rules)
        total += n
    return text, total


def redact_once(text: str, rules) -> tuple[str, int]:
    spans = sorted(f["span"] for f in findings(text, rules))
    runs: list[list[int]] = []
    for s, e in spans:
        if runs and s < runs[-1][1]:
            runs[-1][1] = max(runs[-1][1], e)
        else:
            runs.append([s, e])
    out, pos = [], 0
    for s, e in runs:
        out.append(text[pos:s])
        out.append(mask(text[s:e]))
        pos = e
    out.append(text[pos:])
    return "".join(out), len(runs)
