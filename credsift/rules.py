"""Detection rules as plain data.

A rule is a record: an id, the provider and category it belongs to, a
regular expression in portable (RE2-style) syntax, the capture group that
holds the secret, gate literals and optional floors on the secret.  Rules are
compiled into Spark SQL expression text by :mod:`credsift.functions.expressions`;
nothing here touches Spark.

Portable patterns are rendered for Java's regex engine by :func:`to_java`:
``\\b`` becomes an ASCII word-boundary built from look-arounds (Java's own
``\\b`` treats accented letters as word characters, while ``\\w`` does not),
and ``\\s`` outside a character class is spelled out so that a vertical tab is
not whitespace.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

ASCII_BOUNDARY = r"(?:(?<=\w)(?!\w)|(?<!\w)(?=\w))"
ASCII_SPACE = r"[\t\n\f\r ]"


@dataclass(frozen=True)
class Rule:
    """One detector.

    ``literals`` are case-sensitive strings, one of which every match
    contains; ``keywords`` are lower-case strings, one of which every match
    contains once lower-cased.  Both only gate the regular expression and
    never change results.  ``separators`` is an extra gate: when set, a row
    must also contain one of them.
    """

    rule_id: str
    provider: str
    category: str
    description: str
    pattern: str
    secret_group: int = 0
    keywords: tuple[str, ...] = ()
    literals: tuple[str, ...] = ()
    separators: tuple[str, ...] = ()
    min_entropy: float | None = None
    needs_letter_and_digit: bool = False
    curated: bool = False
    # A cheaper pattern that matches a text whenever ``pattern`` does (it may
    # match more).  It only decides whether the exact pattern runs.
    hit_pattern: str | None = None

    @property
    def is_generic(self) -> bool:
        """Generic rules yield to named rules whose secret overlaps theirs."""
        rid = self.rule_id.lower()
        return "generic" in rid

    def java_pattern(self) -> str:
        return to_java(self.pattern)

    def java_hit_pattern(self) -> str:
        return to_java(self.hit_pattern or self.pattern)


WORD = set("abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789_")
QUANTIFIERS = set("*+?{")


def _class_end(p: str, i: int) -> int:
    """Index just past the character class starting at p[i] == '['."""
    j = i + 1
    if j < len(p) and p[j] == "^":
        j += 1
    if j < len(p) and p[j] == "]":
        j += 1
    while j < len(p) and p[j] != "]":
        j += 2 if p[j] == "\\" else 1
    return j + 1


def _word_only_class(body: str) -> bool:
    """A class body (between brackets) that can only match ASCII word chars."""
    if body.startswith("^"):
        return False
    i = 0
    while i < len(body):
        if body[i] == "\\":
            if body[i + 1:i + 2] not in ("w", "d"):
                return False
            i += 2
        elif body[i] in WORD:
            i += 1
        elif body[i] == "-" and 0 < i < len(body) - 1 and body[i - 1] in WORD and body[i + 1] in WORD:
            i += 1
        else:
            return False
    return True


def _leading_boundary(p: str, i: int) -> str:
    """Render a \\b at p[i-2:i] that starts the pattern."""
    if i < len(p) and p[i] in WORD:
        j = i
        while j < len(p) and (p[j] in WORD or p[j] == "-"):
            j += 1
        if j < len(p) and p[j] in QUANTIFIERS:
            j -= 1
        lit = p[i:j]
        if lit and lit[0] in WORD:
            # Starting with the literal lets the engine skip ahead to it.
            return lit + f"(?<!\\w{lit})", j
    if p.startswith("(?:", i):
        depth, j, alts, start = 0, i, [], i + 3
        while j < len(p):
            if p[j] == "\\":
                j += 2
                continue
            if p[j] == "(":
                depth += 1
            elif p[j] == ")":
                depth -= 1
                if depth == 0:
                    alts.append(p[start:j])
                    break
            elif p[j] == "|" and depth == 1:
                alts.append(p[start:j])
                start = j + 1
            j += 1
        if alts and all(a[:1] in WORD for a in alts):
            return "(?<!\\w)", i
    if i < len(p) and p[i] == "[" and _word_only_class(p[i + 1:_class_end(p, i) - 1]):
        return "(?<!\\w)", i
    return ASCII_BOUNDARY, i


def _trailing_boundary_ok(prev: str) -> bool:
    """Does the pattern text before a final \\b always end in a word char?"""
    q = prev
    if q.endswith("}"):
        k = q.rfind("{")
        lo = q[k + 1:-1].split(",")[0]
        if not lo.isdigit() or int(lo) < 1:
            return False
        q = q[:k]
    elif q.endswith("+"):
        q = q[:-1]
    if q.endswith("]"):
        k = q.rfind("[")
        return k >= 0 and _word_only_class(q[k + 1:-1])
    return bool(q) and q[-1] in WORD and not q.endswith("\\" + q[-1])


def capture_groups(pattern: str) -> int:
    """Number of capturing groups: '(' not escaped, outside a class and
    not opening a non-capturing or look-around group (named groups count)."""
    n, i = 0, 0
    while i < len(pattern):
        ch = pattern[i]
        if ch == "\\":
            i += 2
            continue
        if ch == "[":
            i = _class_end(pattern, i)
            continue
        if ch == "(" and (not pattern.startswith("(?", i) or pattern.startswith("(?<", i)
                          and pattern[i + 3:i + 4] not in ("=", "!")):
            n += 1
        i += 1
    return n


def to_java(pattern: str) -> str:
    """Render a portable pattern for ``java.util.regex``.

    Word boundaries become ASCII look-arounds.  Where the neighbouring
    element can only be a word character, the cheaper one-sided form is
    used, and a leading literal is moved in front of its look-behind, which
    lets the engine search for the literal instead of testing a look-around
    at every position."""
    out: list[str] = []
    i = 0
    n = len(pattern)
    flags = ""
    if pattern.startswith("(?") and pattern.find(")") > 0 and pattern[2:pattern.find(")")].isalpha():
        flags = pattern[:pattern.find(")") + 1]
        i = len(flags)
    out.append(flags)
    while i < n:
        ch = pattern[i]
        if ch == "\\" and i + 1 < n:
            nxt = pattern[i + 1]
            if nxt == "b":
                at_start = i == len(flags)
                at_end = i + 2 == n
                if at_start:
                    rendered, i = _leading_boundary(pattern, i + 2)
                    out.append(rendered)
                    continue
                if at_end and _trailing_boundary_ok(pattern[len(flags):i]):
                    out.append("(?!\\w)")
                else:
                    out.append(ASCII_BOUNDARY)
            elif nxt == "s":
                out.append(ASCII_SPACE)
            else:
                out.append(ch + nxt)
            i += 2
            continue
        if ch == "[":
            j = _class_end(pattern, i)
            out.append(pattern[i:j])
            i = j
            continue
        out.append(ch)
        i += 1
    return "".join(out)


# Shared piece of the assignment-style rules: optional quote, up to three
# blanks, ':' or '=', up to three blanks, optional quote.
ASSIGN = "[\"']?[ \\t]{0,3}[:=][ \\t]{0,3}[\"']?"

# The curated detectors listed by the registry, followed by further named
# providers.  Ids, providers and categories are the registry's values; the
# patterns and descriptions are this library's own.
BUILTIN_RULES: tuple[Rule, ...] = (
    Rule(
        "aws-access-token", "AWS", "Cloud Keys",
        "Signs requests to an AWS account; deactivate it under IAM security credentials",
        r"\b(?:AKIA|ASIA)[A-Z0-9]{16}\b",
        literals=("AKIA", "ASIA"), curated=True,
    ),
    Rule(
        "gcp-api-key", "GCP", "Cloud Keys",
        "Bills calls to Google APIs to its project; delete it on the project's credentials page",
        r"\bAIza[\w-]{35}",
        literals=("AIza",), curated=True,
    ),
    Rule(
        "azure-ad-client-secret", "Azure", "Cloud Keys",
        "Lets an application sign in to its directory tenant; remove it from the app registration",
        r"(?i)azure[\w.-]{0,20}secret" + ASSIGN + r"([\w~.-]{32,})",
        secret_group=1, keywords=("azure",), separators=("=", ":"), curated=True,
    ),
    Rule(
        "private-key", "PEM", "Private Keys",
        "Proves the identity of a server or person; replace the pair and revoke its certificates",
        r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY[A-Z ]{0,8}-----[\s\S]*?(?:-----END [A-Z ]{1,60}-----|\z)",
        literals=("-----BEGIN",), curated=True,
    ),
    Rule(
        "github-pat", "GitHub", "VCS Tokens",
        "Acts as its owner in every repository they can reach; delete it in the developer settings",
        r"\bghp_[A-Za-z0-9]{30,}",
        literals=("ghp_",), curated=True,
    ),
    Rule(
        "github-fine-grained-pat", "GitHub", "VCS Tokens",
        "Reaches the repositories chosen when it was made; its owner or the organisation can revoke it",
        r"\bgithub_pat_\w{30,}",
        literals=("github_pat_",), curated=True,
    ),
    Rule(
        "gitlab-pat", "GitLab", "VCS Tokens",
        "Opens a user's projects and API; revoke it in the user's preferences",
        r"\bglpat-[\w-]{20,}",
        literals=("glpat-",), curated=True,
    ),
    Rule(
        "slack-bot-token", "Slack", "Chat Tokens",
        "Reads and posts as an installed app; reinstall the app or revoke the token",
        r"\bxoxb-[0-9]{8,}-[0-9]{8,}-[A-Za-z0-9]{20,}",
        literals=("xoxb-",), curated=True,
    ),
    Rule(
        "stripe-access-token", "Stripe", "Payment Keys",
        "Creates charges and refunds for a merchant; roll the key in the dashboard",
        r"\bsk_(?:live|test)_[A-Za-z0-9]{20,}",
        literals=("sk_live_", "sk_test_"), curated=True,
    ),
    Rule(
        "jwt", "JWT", "Tokens",
        "Carries a signed session until it expires; end the session or change the signing key",
        r"\beyJ[\w-]{8,}\.[\w-]{8,}\.[\w-]{8,}",
        literals=("eyJ",), curated=True,
    ),
    Rule(
        "generic-api-key", "Generic", "Entropy",
        "Looks random and is stored under a name that suggests a password; ask the owner what it opens",
        r"(?i)(?:key|secret|token|passw(?:or)?d|credential|auth|api)[\w.-]{0,20}" + ASSIGN + r"([\w+/=.-]{10,})",
        secret_group=1,
        keywords=("key", "secret", "token", "passw", "credential", "auth", "api"),
        separators=("=", ":"), min_entropy=3.0, needs_letter_and_digit=True,
        curated=True,
        # The same assignment anchored at its ':' or '=': the value that must
        # follow is checked first, then the key name behind it, so most
        # separators (times, URLs, short values) fail after a few characters.
        hit_pattern=(
            r"(?i)[:=][ \t]{0,3}[\"']?[\w+/=.-]{10}"
            r"(?<=(?:key|secret|token|passw(?:or)?d|credential|auth|api)[\w.-]{0,20}[\"']?[ \t]{0,3}[:=]"
            r"[ \t]{0,3}[\"']?[\w+/=.-]{10})"
        ),
    ),
    Rule(
        "twilio-api-key", "Twilio", "Telephony Keys",
        "Sends messages and calls at the account's cost; delete it in the console",
        r"\bSK[0-9a-fA-F]{32}\b",
        literals=("SK",),
    ),
    Rule(
        "mailgun-private-api-token", "Mailgun", "Email Keys",
        "Sends mail from the account's domains; reset it under API security",
        r"\bkey-[0-9a-zA-Z]{32}\b",
        literals=("key-",),
    ),
    Rule(
        "square-access-token", "Square", "Payment Keys",
        "Takes payments for a seller; replace it in the developer dashboard",
        r"\bsq0atp-[\w-]{22}\b",
        literals=("sq0atp-",),
    ),
    Rule(
        "square-oauth-secret", "Square", "Payment Keys",
        "Identifies an application to sellers who connect it; replace it on the application's page",
        r"\bsq0csp-[\w-]{43}\b",
        literals=("sq0csp-",),
    ),
    Rule(
        "mailchimp-api-key", "Mailchimp", "Email Keys",
        "Opens an account's audiences and campaigns; disable it under the account's extras",
        r"\b[0-9a-f]{32}-us[0-9]{1,2}\b",
        literals=("-us",),
    ),
)

CURATED_RULES: tuple[Rule, ...] = tuple(r for r in BUILTIN_RULES if r.curated)


def rules_by_id(rules: tuple[Rule, ...] = BUILTIN_RULES) -> dict[str, Rule]:
    return {r.rule_id: r for r in rules}


def select_rules(rule_ids, rules: tuple[Rule, ...] = BUILTIN_RULES) -> tuple[Rule, ...]:
    """Restrict a ruleset to the given ids, keeping the ruleset's order."""
    wanted = set(rule_ids)
    unknown = wanted - {r.rule_id for r in rules}
    if unknown:
        raise ValueError(f"unknown rule ids: {sorted(unknown)}")
    return tuple(r for r in rules if r.rule_id in wanted)


@dataclass(frozen=True)
class Ruleset:
    """An ordered, validated set of rules, ready to compile."""

    rules: tuple[Rule, ...] = field(default_factory=lambda: BUILTIN_RULES)

    def __post_init__(self):
        ids = [r.rule_id for r in self.rules]
        if len(ids) != len(set(ids)):
            raise ValueError("rule ids must be unique within a ruleset")
        if not self.rules:
            raise ValueError("a ruleset needs at least one rule")


def as_rules(rules) -> tuple[Rule, ...]:
    """Accept a Ruleset, a sequence of Rule, or None (the built-in rules)."""
    if rules is None:
        return BUILTIN_RULES
    if isinstance(rules, Ruleset):
        return rules.rules
    rules = tuple(rules)
    Ruleset(rules)
    return rules


def with_description(rule: Rule, description: str) -> Rule:
    return replace(rule, description=description)
