"""Randomised texts: the Spark scanner agrees with the brute-force scanner.

Texts are assembled from made-up fragments (prose, multi-byte characters,
credential-shaped tokens, near misses, assignments, PEM blocks with and
without their closing line), so tokens touch each other and accented
letters in every combination.
"""

import random

from credsift.operators.redact import redact_text
from credsift.operators.scan import flag_secrets, scan_secrets
from credsift.rules import BUILTIN_RULES, CURATED_RULES
from tests import brute_force
from tests.tokens import AWS, GCP, GENERIC_VALUE, GH_FINE, GHP, GLPAT, JWT, PEM, PEM_BEGIN, SLACK, STRIPE, TWILIO

FRAGMENTS = [
    "the", "deploy", "config", "é", "😀", "中文", "\t", "\n", "\r\n", " ", "=", ": ", '"', "'",
    "api_key", "token", "password", "Secret", "azure_client_secret", "AUTH",
    AWS, AWS.replace("AKIA", "ASIA"), AWS[:-1], GCP, GHP, GH_FINE, GLPAT, SLACK, STRIPE, JWT, TWILIO,
    GENERIC_VALUE, "aaaaaaaaaaa1", "YOUR_API_KEY_HERE", "0123456789abcdef0123", PEM, PEM_BEGIN + "\nMIIB",
    "-----END RSA PRIVATE KEY-----", "x", "_", "-", ".",
]


def _texts(n: int, seed: int) -> list[str]:
    rnd = random.Random(seed)
    return ["".join(rnd.choice(FRAGMENTS) for _ in range(rnd.randint(0, 14))) for _ in range(n)]


def test_random_texts_match_brute_force(spark):
    texts = _texts(600, seed=11)
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    for rules in (BUILTIN_RULES, CURATED_RULES):
        got = {(r.id, r.start_offset, r.rule_id): r for r in scan_secrets(df, "text", ["id"], rules).collect()}
        want = {}
        for i, t in enumerate(texts):
            for f in brute_force.findings(t, rules):
                want[(i, f["start_offset"], f["rule_id"])] = f
        assert got.keys() == want.keys()
        for k, f in want.items():
            assert abs(got[k].entropy - f["entropy"]) < 1e-9
            assert abs(got[k].confidence - f["confidence"]) < 1e-9
        flags = {r.id for r in flag_secrets(df, "text", rules=rules).filter("has_secret").collect()}
        assert flags == {k[0] for k in want}


def test_random_texts_redact_like_brute_force_and_rescan_clean(spark):
    texts = _texts(400, seed=23)
    df = spark.createDataFrame(list(enumerate(texts)), "id bigint, text string")
    red = redact_text(df, "text", out="red", rules=BUILTIN_RULES)
    got = {r.id: (r.red, r.n_redactions) for r in red.collect()}
    for i, t in enumerate(texts):
        assert got[i] == brute_force.redact(t, BUILTIN_RULES)
    assert scan_secrets(red, "red", ["id"], BUILTIN_RULES).count() == 0
