from credsift.functions.sql import register_sql
from credsift.operators.report import detector_coverage, detectors, enrich_findings, summarize_findings
from credsift.operators.scan import flag_secrets, scan_secrets
from tests.tokens import AWS, SLACK, TWILIO


def _texts(spark):
    rows = [(1, f"deploy {AWS} now"), (2, f"SLACK_TOKEN={SLACK}"), (3, None), (4, ""), (5, "clean text"),
            (6, f"twilio {TWILIO} and {AWS}")]
    return spark.createDataFrame(rows, "doc_id bigint, text string")


def test_sql_surface_equals_dataframe_api(spark):
    docs = _texts(spark)
    register_sql(spark)
    docs.createOrReplaceTempView("sql_test_docs")
    sql_flags = {r.doc_id: r.f for r in spark.sql("SELECT doc_id, secret_contains(text) AS f FROM sql_test_docs").collect()}
    api_flags = {r.doc_id: r.has_secret for r in flag_secrets(docs, "text").collect()}
    assert sql_flags == api_flags == {1: True, 2: True, 3: None, 4: False, 5: False, 6: True}
    lateral = spark.sql("SELECT d.doc_id, s.* FROM sql_test_docs d, LATERAL secret_scan(d.text) s")
    assert sorted(map(tuple, lateral.collect())) == sorted(map(tuple, scan_secrets(docs, "text", ["doc_id"]).collect()))
    view = spark.sql("SELECT * FROM secret_detectors")
    assert view.count() == 11
    assert "Generate" in lateral._jdf.queryExecution().executedPlan().toString()


def test_registry_rows(spark):
    reg = detectors(spark)
    assert reg.count() == 11
    assert reg.filter("confidence >= 0.9").count() == 10
    by_cat = {r.category: r.n for r in reg.groupBy("category").count().withColumnRenamed("count", "n").collect()}
    assert by_cat == {"Cloud Keys": 3, "VCS Tokens": 3, "Private Keys": 1, "Chat Tokens": 1,
                      "Payment Keys": 1, "Tokens": 1, "Entropy": 1}
    generic = reg.filter("rule_id = 'generic-api-key'").first()
    assert generic.confidence == 0.64
    assert detectors(spark, curated=False).count() > 11
    cov = {r.category: (r.n_detectors, r.has_high_confidence) for r in detector_coverage(spark).collect()}
    assert cov[None] == (11, True) and cov["Entropy"] == (1, False)


def test_enrich_keeps_unlisted_rules_and_summary(spark):
    f = scan_secrets(_texts(spark), "text", ["doc_id"])
    enriched = enrich_findings(f)
    assert enriched.count() == f.count()
    twilio = enriched.filter("rule_id = 'twilio-api-key'").first()
    assert twilio.provider is None and twilio.confidence == 0.85
    s = summarize_findings(f).first()
    assert s.n_findings == 4 and s.has_slack is True and s.high_after_start is True
