"""Compile rules into Spark SQL expression text.

Everything the scanner computes is a built-in Spark SQL expression, so it
runs inside the JVM next to the Parquet reader, with no Python evaluation.
The same text feeds ``F.expr`` (DataFrame API), ``CREATE TEMPORARY FUNCTION``
(SQL API) and streaming queries, so the three surfaces cannot drift apart.

How one rule is evaluated on a text ``T``:

* a cheap gate (``contains`` on case-sensitive literals, or on ``lower(T)``
  for keywords) decides whether the regular expression runs at all;
* ``T RLIKE P`` confirms there is a match before the costlier extraction;
* ``split(T, P, -1)`` yields the gaps between matches and
  ``regexp_extract_all(T, P, 0)`` the matches, from the same left-to-right,
  non-overlapping walk of ``java.util.regex``; running sums of their lengths
  give every match's start, in characters and in UTF-8 bytes.

The matches of all rules are then scored once: Shannon entropy over the
secret's bytes, the rule's floors, suppression of generic findings whose
secret overlaps a named rule's secret, masking and confidence.  Raw matches
and secrets exist only inside one projection; what leaves it is masked (or a
SHA-256 digest when a caller asks for one).
"""

from __future__ import annotations

import itertools

from credsift.rules import Rule

_ids = itertools.count()

HIGH_CONFIDENCE_MARKERS = (
    "private-key", "aws", "gcp", "azure", "github", "gitlab", "slack", "stripe", "jwt",
)
GENERIC_MARKERS = ("generic", "entropy")


def _v(prefix: str) -> str:
    """A fresh lambda variable name, so nested lambdas never shadow."""
    return f"{prefix}{next(_ids)}"


def lit(s: str) -> str:
    """Render a Python string as a Spark SQL string literal."""
    out = s.replace("\\", "\\\\").replace("'", "\\'")
    out = out.replace("\n", "\\n").replace("\r", "\\r").replace("\t", "\\t")
    return "'" + out + "'"


def dbl(x: float) -> str:
    return f"{float(x)!r}D"


# ---------------------------------------------------------------- scalars


def mask_sql(x: str) -> str:
    """Mask a value: up to 8 characters become '*' each; longer values keep
    their first and last 4 characters around eight '*'.  Counts characters."""
    return (
        f"CASE WHEN {x} IS NULL THEN NULL "
        f"WHEN char_length({x}) <= 8 THEN repeat('*', char_length({x})) "
        f"ELSE concat(left({x}, 4), '********', right({x}, 4)) END"
    )


def entropy_sql(x: str) -> str:
    """Shannon entropy in bits over the UTF-8 bytes of ``x``; '' scores 0.

    Sorting the bytes turns counting into finding run ends, so the cost is
    O(n log n) in the value's length: H = log2(n) - sum(c log2 c) / n."""
    bb, i, a, e = _v("bb"), _v("i"), _v("a"), _v("e")
    runs = (
        f"filter(sequence(1, size({bb})), {i} -> CASE WHEN {i} = size({bb}) THEN true "
        f"ELSE {bb}[{i} - 1] != {bb}[{i}] END)"
    )
    sum_clogc = (
        f"aggregate({runs}, named_struct('p', 0, 's', 0D), "
        f"({a}, {e}) -> named_struct('p', {e}, 's', {a}.s + ({e} - {a}.p) * log2({e} - {a}.p)), "
        f"{a} -> {a}.s)"
    )
    # ASCII values split into their bytes directly; others go through hex.
    units = (
        f"CASE WHEN octet_length({x}) = char_length({x}) THEN split({x}, '') "
        f"ELSE regexp_extract_all(hex({x}), '..', 0) END"
    )
    return (
        f"CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' THEN 0D ELSE "
        f"element_at(transform(array(array_sort({units})), "
        f"{bb} -> log2(size({bb})) - {sum_clogc} / size({bb})), 1) END"
    )


def confidence_tier(rule_id: str) -> float | None:
    """The constant confidence of a named rule, or None for the entropy ramp."""
    rid = rule_id.lower()
    if any(m in rid for m in GENERIC_MARKERS):
        return None
    if any(m in rid for m in HIGH_CONFIDENCE_MARKERS):
        return 0.95
    return 0.85


def ramp_sql(h: str) -> str:
    """Entropy ramp for generic rules: 0.3 at 3 bits up to 0.75 at 5 bits."""
    return (
        f"CASE WHEN {h} IS NULL THEN NULL "
        f"ELSE least(greatest(0.3D + ({h} - 3.0D) * 0.225D, 0.3D), 0.75D) END"
    )


def confidence_sql(rule_id: str, h: str) -> str:
    """Confidence from a rule id and entropy: the first matching tier wins."""
    low = f"lower({rule_id})"
    generic = " OR ".join(f"contains({low}, {lit(m)})" for m in GENERIC_MARKERS)
    high = " OR ".join(f"contains({low}, {lit(m)})" for m in HIGH_CONFIDENCE_MARKERS)
    return (
        f"CASE WHEN {rule_id} IS NULL THEN NULL "
        f"WHEN {generic} THEN {ramp_sql(h)} "
        f"WHEN {high} THEN 0.95D ELSE 0.85D END"
    )


# ---------------------------------------------------------------- gates


def gate_sql(rule: Rule, t: str, lt: str) -> str:
    parts = []
    if rule.literals:
        parts.append("(" + " OR ".join(f"contains({t}, {lit(x)})" for x in rule.literals) + ")")
    if rule.keywords:
        parts.append("(" + " OR ".join(f"contains({lt}, {lit(x)})" for x in rule.keywords) + ")")
    if rule.separators:
        parts.append("(" + " OR ".join(f"contains({t}, {lit(x)})" for x in rule.separators) + ")")
    return " AND ".join(parts) if parts else "true"


def _lower(t: str) -> str:
    return f"lower({t})"


def _floor_sql(rule: Rule, s: str) -> str | None:
    conds = []
    if rule.min_entropy is not None:
        conds.append(f"{entropy_sql(s)} >= {dbl(rule.min_entropy)}")
    if rule.needs_letter_and_digit:
        conds.append(f"{s} RLIKE '[A-Za-z]' AND {s} RLIKE '[0-9]'")
    return " AND ".join(conds) if conds else None


def prefilter_sql(t: str, rules: tuple[Rule, ...]) -> str:
    """True when some rule's expression matches ``t`` (floors not applied).

    Short-circuits rule by rule; used to drop clean rows before the
    extraction, which is much costlier than one ``RLIKE``."""
    lt = _lower(t)
    parts = [f"({gate_sql(r, t, lt)} AND {t} RLIKE {lit(r.java_hit_pattern())})" for r in rules]
    return "(" + " OR ".join(parts) + ")"


def flag_sql(t: str, rules: tuple[Rule, ...]) -> str:
    """Whether ``t`` holds at least one finding; NULL for NULL text.

    A generic finding is only ever suppressed by a named finding in the same
    text, so suppression never changes this answer and is not evaluated."""
    lt = _lower(t)
    plain, floored = [], []
    for r in rules:
        p = lit(r.java_pattern())
        g = gate_sql(r, t, lt)
        s = _v("s")
        floor = _floor_sql(r, s)
        if floor is None:
            plain.append(f"({g} AND {t} RLIKE {p})")
        else:
            m = _v("m")
            secrets = (
                f"zip_with(regexp_extract_all({t}, {p}, 0), regexp_extract_all({t}, {p}, {r.secret_group}), "
                f"({m}, {s}) -> CASE WHEN {s} IS NULL OR {s} = '' THEN {m} ELSE {s} END)"
                if r.secret_group
                else f"regexp_extract_all({t}, {p}, 0)"
            )
            hp = lit(r.java_hit_pattern())
            floored.append(f"({g} AND {t} RLIKE {hp} AND exists({secrets}, {s} -> {floor}))")
    body = " OR ".join(plain + floored)
    return f"CASE WHEN {t} IS NULL THEN NULL ELSE ({body}) END"


# ---------------------------------------------------------------- matches


def hits_sql(t: str, rules: tuple[Rule, ...]) -> str:
    """ARRAY<BOOLEAN>: per rule, does its gate pass and its pattern match?

    Computed once per row in a code-generated projection, so each rule's
    regular expression runs once over the text; only the rules that hit
    are then expanded into matches."""
    lt = _lower(t)
    return "array(" + ", ".join(
        f"({gate_sql(r, t, lt)} AND {t} RLIKE {lit(r.java_hit_pattern())})" for r in rules
    ) + ")"


def any_hit_sql(hits: str) -> str:
    return f"coalesce(array_contains({hits}, true), false)"


def _packed(x: str) -> str:
    """A whole number as four bytes.

    ``aggregate`` copies arrays in its state at every step, but not bytes, so
    running values are gathered in a BINARY and read with ``_unpacked``."""
    return f"unhex(lpad(hex({x}), 8, '0'))"


def _unpacked(values: str, i: str) -> str:
    return f"CAST(conv(hex(substring({values}, 4 * ({i}) + 1, 4)), 16, 10) AS INT)"


def _line_steps_sql(a: str, x: str) -> tuple[str, str, str, str]:
    """For a walk at ``a`` over gap and match ``x``: the line feeds before the
    match and where its line begins (characters), then both after the match."""
    feeds = lambda part: f"char_length({part}) - char_length(replace({part}, '\\n', ''))"
    tail = lambda part: f"char_length(substring_index({part}, '\\n', -1))"
    at = f"{a}.c + char_length({x}.g)"
    line = f"{a}.l + {feeds(x + '.g')}"
    begins = f"CASE WHEN contains({x}.g, '\\n') THEN {at} - {tail(x + '.g')} ELSE {a}.f END"
    return (line, begins, f"{line} + coalesce({feeds(x + '.m')}, 0)",
            f"CASE WHEN contains({x}.m, '\\n') THEN {at} + char_length({x}.m) - {tail(x + '.m')} ELSE {begins} END")


def _matches_sql(rules: tuple[Rule, ...], t: str, hits: str, lines: bool = False) -> str:
    """The matches of every rule that hits: rule, match, secret, and where they start (characters and bytes).

    With ``lines``, also how many line feeds come before (``l``) and where the
    match's line begins (``f``), both counted along the walk.

    The walk is written once for all rules; only the calls that take a rule's
    pattern are written for each, so the expression stays small and patterns
    are compiled once."""
    r, k, g, m, x, s, a = (_v(n) for n in "rkgmxsa")
    ps, w, i = _v("ps"), _v("w"), _v("i")
    patterns = [lit(rule.java_pattern()) for rule in rules]

    def extracted(of: list[int], groups: list[int]) -> str:
        return f"CASE {r} " + " ".join(f"WHEN {n} THEN regexp_extract_all({t}, {patterns[n]}, {group})" for n, group in zip(of, groups)) + " END"

    matches = extracted(list(range(len(rules))), [0] * len(rules))
    grouped = [n for n, rule in enumerate(rules) if rule.secret_group]
    # Groups are taken from the whole text, as a pattern may look at what
    # follows the match.
    secrets = "CAST(array() AS ARRAY<STRING>)"
    if grouped:
        secrets = f"coalesce({extracted(grouped, [rules[n].secret_group for n in grouped])}, {secrets})"
    # Without a group the secrets are missing, and the whole match is the secret.
    found = f"zip_with({matches}, {secrets}, ({m}, {s}) -> named_struct('m', {m}, 's', coalesce(nullif({s}, ''), {m})))"
    pairs = f"zip_with(split({t}, {_by_rule(patterns, r)}, -1), {found}, ({g}, {s}) -> named_struct('g', {g}, 'm', {s}.m, 's', {s}.s))"
    start_c = f"{a}.c + char_length({x}.g)"
    kept = [start_c, f"{a}.b + octet_length({x}.g)"]
    more_state = more_start = more_item = ""
    if lines:
        line, begins, next_line, next_begins = _line_steps_sql(a, x)
        kept += [line, begins]
        more_start, more_state = "'l', 0, 'f', 0, ", f"'l', {next_line}, 'f', {next_begins}, "
        more_item = f", 'l', {_unpacked(w, f'4 * {i} + 2')}, 'f', {_unpacked(w, f'4 * {i} + 3')}"
    at_c, at_b = _unpacked(w, f"{len(kept)} * {i}"), _unpacked(w, f"{len(kept)} * {i} + 1")
    # The secret's start: it ends where the match ends for every shipped
    # rule; other rules fall back to its first occurrence in the match.
    inside = (
        f"CASE WHEN endswith({x}.m, {x}.s) THEN char_length({x}.m) - char_length({x}.s) "
        f"ELSE greatest(locate({x}.s, {x}.m) - 1, 0) END"
    )
    item = (
        f"named_struct('r', {r}, 'm', {x}.m, 's', {x}.s, 'c', {at_c}, "
        f"'b', {at_b}, 'sc', {at_c} + {inside}{more_item})"
    )
    walk = (
        f"aggregate({ps}, named_struct('c', 0, 'b', 0, {more_start}'out', X''), "
        f"({a}, {x}) -> named_struct("
        f"'c', {a}.c + char_length({x}.g) + coalesce(char_length({x}.m), 0), "
        f"'b', {a}.b + octet_length({x}.g) + coalesce(octet_length({x}.m), 0), "
        f"{more_state}'out', concat({a}.out, {', '.join(map(_packed, kept))})), "
        f"{a} -> {a}.out)"
    )
    # The last gap has no match after it.
    walk = (
        f"element_at(transform(array({pairs}), {ps} -> element_at(transform(array({walk}), {w} -> "
        f"transform(slice({ps}, 1, size({ps}) - 1), ({x}, {i}) -> {item})), 1)), 1)"
    )
    return (
        f"flatten(transform(filter(sequence(0, {len(rules) - 1}), {k} -> coalesce({hits}[{k}], false)), {r} -> {walk}))"
    )


def _by_rule(values: list[str], r: str) -> str:
    """Pick a per-rule constant by rule index (constant-folded array)."""
    return f"element_at(array({', '.join(values)}), {r} + 1)"


def _in(idx: list[int], r: str) -> str:
    if not idx:
        return "false"
    return f"{r} IN ({', '.join(str(i) for i in idx)})"


def _ends_before_sql(v: str, end: str) -> str:
    """Packed: for each element of ``v``, the greatest ``end`` of those before it."""
    a, x = _v("a"), _v("x")
    return (
        f"aggregate({v}, named_struct('top', 0, 'out', X''), ({a}, {x}) -> named_struct("
        f"'top', greatest({a}.top, {end.format(x=x)}), 'out', concat({a}.out, {_packed(a + '.top')})), {a} -> {a}.out)"
    )


def _starts_after_sql(v: str, counts: str) -> str:
    """Packed, last element first: where the next secret that ``counts`` starts."""
    a, x = _v("a"), _v("x")
    start = f"CASE WHEN {counts.format(x=x)} THEN {x}.sc ELSE {a}.next END"
    return (
        f"aggregate(reverse({v}), named_struct('next', {2**31 - 1}, 'out', X''), ({a}, {x}) -> "
        f"named_struct('next', {start}, 'out', concat({a}.out, {_packed(a + '.next')})), {a} -> {a}.out)"
    )


def redact_runs_sql(text: str, spans: str) -> str:
    """Replace each maximal run of overlapping [s, e) character spans of
    ``text`` by the mask of the text it covers.

    Returns STRUCT<text: STRING, n: INT>, n being the number of runs."""
    x, rr, i, q, sp, ends, heads = (_v(n) for n in ("x", "rr", "i", "q", "sp", "ends", "heads"))
    # A run starts at a span that none before it reaches into, and ends where
    # the spans before the next run's start end.
    starts = f"filter(transform({sp}, ({x}, {i}) -> named_struct('s', {x}.s, 'e', {_unpacked(ends, i)})), {x} -> {x}.e <= {x}.s)"
    last = f"array_max(transform({sp}, {x} -> {x}.e))"
    runs = (
        f"element_at(transform(array(array_sort({spans})), {sp} -> "
        f"element_at(transform(array({_ends_before_sql(sp, '{x}.e')}), {ends} -> "
        f"element_at(transform(array({starts}), {heads} -> transform({heads}, ({x}, {i}) -> named_struct('s', {x}.s, "
        f"'e', CASE WHEN {i} + 1 < size({heads}) THEN {heads}[{i} + 1].e ELSE {last} END))), 1)), 1)), 1)"
    )
    piece = f"substring({text}, {q}.s + 1, {q}.e - {q}.s)"
    after = f"CASE WHEN {i} = 0 THEN 0 ELSE {rr}[{i} - 1].e END"
    build = (
        f"concat(array_join(transform({rr}, ({q}, {i}) -> "
        f"concat(substring({text}, {after} + 1, {q}.s - {after}), {mask_sql(piece)})), ''), "
        f"substring({text}, element_at({rr}, -1).e + 1))"
    )
    return (
        f"element_at(transform(array({runs}), {rr} -> "
        f"named_struct('text', CASE WHEN size({rr}) = 0 THEN {text} ELSE {build} END, 'n', size({rr}))), 1)"
    )


def _valid_matches_sql(t: str, rules: tuple[Rule, ...], suppress: bool = True, hits: str | None = None, lines: bool = False) -> str:
    """Matches of every rule that pass their floors and are not suppressed,
    in the order of their secrets.

    Once sorted, a secret overlaps another one exactly if an earlier one
    reaches into it or the next one starts inside it, so matches are never
    compared pair by pair.

    ARRAY<STRUCT<r, m, s, c, b, sc, sl, h>>: rule index, match, secret,
    match start (chars, bytes), secret start and length (chars), entropy;
    with ``lines`` also l and f, as in ``_matches_sql``."""
    if hits:
        raw = _matches_sql(rules, t, hits, lines)
    else:
        h = _v("h")
        raw = f"element_at(transform(array({hits_sql(t, rules)}), {h} -> {_matches_sql(rules, t, h, lines)}), 1)"
    f = _v("f")
    line_fields = f", 'l', {f}.l, 'f', {f}.f" if lines else ""
    scored = (
        f"transform({raw}, {f} -> named_struct('r', {f}.r, 'm', {f}.m, 's', {f}.s, 'c', {f}.c, "
        f"'b', {f}.b, 'sc', {f}.sc, 'sl', char_length({f}.s), 'h', {entropy_sql(f + '.s')}{line_fields}))"
    )
    floors = []
    if any(r.min_entropy is not None for r in rules):
        floors.append(f"{f}.h >= {_by_rule([dbl(r.min_entropy or 0) for r in rules], f + '.r')}")
    both = [i for i, r in enumerate(rules) if r.needs_letter_and_digit]
    if both:
        floors.append(f"(NOT {_in(both, f + '.r')} OR ({f}.s RLIKE '[A-Za-z]' AND {f}.s RLIKE '[0-9]'))")
    if floors:
        scored = f"filter({scored}, {f} -> {' AND '.join(floors)})"
    left, right = _v("l"), _v("r")
    scored = f"array_sort({scored}, ({left}, {right}) -> {left}.sc - {right}.sc)"
    generic = [i for i, r in enumerate(rules) if r.is_generic]
    if not generic or not suppress:
        return scored
    v, k, i, near = _v("v"), _v("k"), _v("i"), _v("n")
    named = "NOT " + _in(generic, "{x}.r")
    reach = f"CASE WHEN {named} THEN {{x}}.sc + {{x}}.sl ELSE 0 END"
    overlaps = (
        f"({_unpacked(near + '.ends', i)} > {k}.sc "
        f"OR {_unpacked(near + '.starts', f'size({v}) - 1 - {i}')} < {k}.sc + {k}.sl)"
    )
    neighbours = f"named_struct('ends', {_ends_before_sql(v, reach)}, 'starts', {_starts_after_sql(v, named)})"
    return (
        f"element_at(transform(array({scored}), {v} -> CASE WHEN size({v}) < 2 THEN {v} ELSE "
        f"element_at(transform(array({neighbours}), {near} -> "
        f"filter({v}, ({k}, {i}) -> NOT {_in(generic, k + '.r')} OR NOT {overlaps})), 1) END), 1)"
    )


FINDING_FIELDS = ("rule_id", "description", "match_redacted", "start_offset", "entropy", "confidence")
EXTRA_FIELDS = ("match_bytes", "secret_hash", "secret_masked", "secret_start", "secret_end", "match_char_start",
                "match_char_end", "has_end_line", "secret_bytes", "entropy_raw",
                "secret_has_letter", "secret_has_digit", "line", "column_no")


def findings_sql(t: str, rules: tuple[Rule, ...], *, extras: tuple[str, ...] = (),
                 offsets: str = "true", hits: str | None = None) -> str:
    """ARRAY of findings of text ``t``, one struct per finding.

    Fields: rule_id, description, match_redacted, start_offset (0-based UTF-8
    byte offset of the match), entropy (of the secret, 4 places) and
    confidence, then any requested ``extras``.  ``offsets='first'`` reports
    the first occurrence of the match text instead of each occurrence's own.
    """
    unknown = set(extras) - set(EXTRA_FIELDS)
    if unknown:
        raise ValueError(f"unknown extra fields: {sorted(unknown)}")
    if offsets not in ("true", "first"):
        raise ValueError("offsets must be 'true' or 'first'")
    valid = _valid_matches_sql(t, rules, hits=hits, lines=bool({"line", "column_no"} & set(extras)))
    vs, f, o, i, ends = _v("vs"), _v("f"), _v("o"), _v("i"), _v("ends")
    rid = _by_rule([lit(r.rule_id) for r in rules], f + ".r")
    desc = _by_rule([lit(r.description) for r in rules], f + ".r")
    tiers = [confidence_tier(r.rule_id) for r in rules]
    if all(x is None for x in tiers):
        conf = ramp_sql(f + ".h")
    elif all(x is not None for x in tiers):
        conf = _by_rule([dbl(x) for x in tiers], f + ".r")
    else:
        ramp_idx = [i for i, x in enumerate(tiers) if x is None]
        conf = (
            f"CASE WHEN {_in(ramp_idx, f + '.r')} THEN {ramp_sql(f + '.h')} "
            f"ELSE {_by_rule([dbl(x if x is not None else 0.0) for x in tiers], f + '.r')} END"
        )
    # Mask the secret wherever it recurs in the match; when other findings'
    # secrets reach into this match, mask those spans as well.
    mlen = f"char_length({f}.m)"
    touching = (
        f"filter({vs}, {o} -> {o}.sc < {f}.c + {mlen} AND {f}.c < {o}.sc + {o}.sl)"
    )
    rel = _v("z")
    spans = (
        f"transform({touching}, {rel} -> named_struct("
        f"'s', greatest({rel}.sc, {f}.c) - {f}.c, "
        f"'e', least({rel}.sc + {rel}.sl, {f}.c + {mlen}) - {f}.c))"
    )
    own = f"replace({f}.m, {f}.s, {mask_sql(f + '.s')})"
    crowded = f"replace(({redact_runs_sql(f + '.m', spans)}).text, {f}.s, {mask_sql(f + '.s')})"
    match_redacted = (
        f"CASE WHEN {_unpacked(ends, i)} > {f}.c OR (CASE WHEN {i} + 1 < size({vs}) THEN {vs}[{i} + 1].sc < {f}.c + {mlen} "
        f"ELSE false END) THEN {crowded} ELSE {own} END"
    )
    if offsets == "true":
        start = f"{f}.b"
    else:
        start = f"octet_length(substring_index({t}, {f}.m, 1))"
    fields = [
        f"'rule_id', {rid}",
        f"'description', {desc}",
        f"'match_redacted', {match_redacted}",
        f"'start_offset', {start}",
        f"'entropy', round({f}.h, 4)",
        f"'confidence', {conf}",
    ]
    extra_sql = {
        "match_bytes": f"octet_length({f}.m)",
        "secret_hash": f"sha2({f}.s, 256)",
        "secret_masked": mask_sql(f + ".s"),
        "secret_start": f"{f}.sc",
        "secret_end": f"{f}.sc + {f}.sl",
        "match_char_start": f"{f}.c",
        "match_char_end": f"{f}.c + {mlen}",
        "has_end_line": f"contains({f}.m, '-----END ')",
        "secret_bytes": f"octet_length({f}.s)",
        "entropy_raw": f"{f}.h",
        "secret_has_letter": f"{f}.s RLIKE '[A-Za-z]'",
        "secret_has_digit": f"{f}.s RLIKE '[0-9]'",
        "line": f"{f}.l + 1",
        "column_no": f"{f}.c - {f}.f + 1",
    }
    fields += [f"'{e}', {extra_sql[e]}" for e in extras]
    return (
        f"element_at(transform(array({valid}), {vs} -> element_at(transform(array({_ends_before_sql(vs, '{x}.sc + {x}.sl')}), {ends} -> "
        f"transform({vs}, ({f}, {i}) -> named_struct({', '.join(fields)}))), 1)), 1)"
    )


def _redact_once_sql(t: str, rules: tuple[Rule, ...], hits: str | None = None) -> str:
    """One redaction pass as STRUCT<text, n>, for text known to be non-NULL."""
    valid = _valid_matches_sql(t, rules, suppress=True, hits=hits)
    y = _v("y")
    spans = f"transform({valid}, {y} -> named_struct('s', {y}.sc, 'e', {y}.sc + {y}.sl))"
    return redact_runs_sql(t, spans)


def redact_sql(t: str, rules: tuple[Rule, ...], hits: str | None = None) -> str:
    """STRUCT<text, n>: ``t`` with each maximal run of overlapping secret
    spans masked, and the number of runs.  NULL text gives NULL and 0.

    The first pass masks exactly the spans of the text's findings.  Masking can
    bring out others: a token glued to the end of a secret
    (``...xyzxoxb-...``) only starts at a word boundary once the secret before
    it is masked.  So masked text is scanned and masked again until a scan finds
    nothing, which for nearly every text is the second one.  Every pass masks at
    least one secret, so the text's length bounds their number; rules that match
    masks themselves never end and raise an error, as text that still holds
    findings is not returned.

    The passes are one ``aggregate`` whose body appears once, so the expression
    does not grow with them.  Its state holds the text as BINARY, which is not
    copied at the steps that are left over; clean rows leave at the
    code-generated hit test and never enter it."""
    a, i, h, q, x = _v("a"), _v("i"), _v("h"), _v("q"), _v("x")
    step = (
        f"CASE WHEN {a}.last = 0 THEN {a} ELSE element_at(transform(array(CAST({a}.text AS STRING)), {x} -> "
        f"element_at(transform(array({hits_sql(x, rules)}), {h} -> "
        f"CASE WHEN NOT {any_hit_sql(h)} THEN named_struct('text', {a}.text, 'n', {a}.n, 'last', 0) "
        f"ELSE element_at(transform(array({_redact_once_sql(x, rules, hits=h)}), {q} -> "
        f"named_struct('text', CAST({q}.text AS BINARY), 'n', {a}.n + {q}.n, 'last', {q}.n)), 1) END), 1)), 1) END"
    )
    passes = (
        f"aggregate(sequence(0, char_length({t}) + 1), "
        f"named_struct('text', CAST({t} AS BINARY), 'n', 0, 'last', 1), ({a}, {i}) -> {step}, "
        f"{a} -> CASE WHEN {a}.last = 0 THEN named_struct('text', CAST({a}.text AS STRING), 'n', {a}.n) "
        f"ELSE raise_error('a rule matches the masks of redacted secrets') END)"
    )
    clean = f"NOT {any_hit_sql(hits)}" if hits else f"NOT {prefilter_sql(t, rules)}"
    return (
        f"CASE WHEN {t} IS NULL THEN named_struct('text', CAST(NULL AS STRING), 'n', 0) "
        f"WHEN {clean} THEN named_struct('text', {t}, 'n', 0) "
        f"ELSE {passes} END"
    )
