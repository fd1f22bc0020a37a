"""Redaction leaves no secret and touches nothing else.  All tokens here are made up for the tests."""

from pyspark.sql import functions as F

from credsift.operators.redact import redact_text
from credsift.operators.scan import scan_secrets
from credsift.plans.config import redacted_values, scan_config_entries_frame


def token(i):
    return f"xoxb-1234567{i % 10}901-123456789{i % 10}12-AbCdEfGhIjKlMnOpQrSt{chr(97 + i % 26)}"


def test_tokens_written_back_to_back_all_go(spark):
    text = "".join(token(i) for i in range(50)) + " end"
    df = redact_text(spark.createDataFrame([(1, text)], "id long, text string"), "text")
    assert scan_secrets(df.select("id", F.col("text_redacted").alias("text")), "text", ["id"]).isEmpty()
    redacted = df.first().text_redacted
    assert redacted.endswith(" end") and not any(token(i)[8:-8] in redacted for i in range(50))


def test_work_does_not_grow_with_the_square_of_the_length(spark):
    words = "some words. " * 250_000
    redacted = redact_text(spark.createDataFrame([(words + token(1) + " " + words,)], "text string"), "text").first()
    assert redacted.text_redacted == f"{words}xoxb********{token(1)[-4:]} {words}" and redacted.n_redactions == 1


def test_only_the_findings_secrets_are_masked(spark):
    text = "API_KEY=AWS_ACCESS_KEY_ID=AKIA" + "Q7RT" * 4
    redacted = redact_text(spark.createDataFrame([(text,)], "text string"), "text").first().text_redacted
    assert redacted == "API_KEY=AWS_ACCESS_KEY_ID=AKIA********Q7RT"


def test_a_token_in_a_key_name_leaves_the_value_whole(spark):
    rows = [(token(1), "hello world value"), ("plain", "x"), ("slack", token(2)), ("none", None), (token(3), f"a {token(4)} b")]
    df = spark.createDataFrame([(i, "s", "e", k, v) for i, (k, v) in enumerate(rows)],
                               "entry_id long, service string, environment string, key_name string, value string")
    found = {r.entry_id: (r.value_redacted, r.n_redactions) for r in redacted_values(df).collect()}
    assert found == {0: ("hello world value", 0), 1: ("x", 0), 2: (f"xoxb********{token(2)[-4:]}", 1), 3: (None, 0),
                     4: (f"a xoxb********{token(4)[-4:]} b", 1)}


def test_configuration_scan_names_twilio_keys(spark, data_dir):
    found = scan_config_entries_frame(spark, f"{data_dir}/sf0.01")
    assert found.filter("rule_id = 'twilio-api-key'").count() == 7
