"""Column functions on small rows built here, including odd ones."""

import pytest
from pyspark.sql import functions as F

from soclake.functions import coerce, ip, payload, risk


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr).collect()]


IP_CASES = [
    ("203.0.113.7", "Valid"),
    ("  203.0.113.7\t", "Valid"),
    ("172.15.0.1", "Valid"),
    ("172.32.0.1", "Valid"),
    ("010.0.0.1", "Valid"),
    ("224.0.0.1", "Valid"),
    ("100.64.0.1", "Valid"),
    ("192.168.1.1", "Private/reserved IP address: 192.168.1.1"),
    ("10.0.0.1", "Private/reserved IP address: 10.0.0.1"),
    ("127.0.0.1", "Private/reserved IP address: 127.0.0.1"),
    ("172.16.0.1", "Private/reserved IP address: 172.16.0.1"),
    ("172.31.0.1", "Private/reserved IP address: 172.31.0.1"),
    ("169.254.0.1", "Private/reserved IP address: 169.254.0.1"),
    ("0.0.0.0", "Private/reserved IP address: 0.0.0.0"),
    ("255.0.0.1", "Private/reserved IP address: 255.0.0.1"),
    ("999.999.999.999", "Invalid octet value in IP: 999.999.999.999"),
    ("10.0.0.256", "Invalid octet value in IP: 10.0.0.256"),
    ("1.2.3", "'1.2.3' is not a valid IPv4 format"),
    ("1.2.3.4/24", "'1.2.3.4/24' is not a valid IPv4 format"),
    ("::1", "'::1' is not a valid IPv4 format"),
    ("host-7", "'host-7' is not a valid IPv4 format"),
    (" 203.0.113.9 ", "Valid"),
    ("١.٢.٣.٤", "'١.٢.٣.٤' is not a valid IPv4 format"),
    (None, "IP address must be a non-empty string"),
    ("", "IP address must be a non-empty string"),
    ("   ", "IP address cannot be empty or whitespace"),
    ("\t\n", "IP address cannot be empty or whitespace"),
]


def test_ip_screening(spark):
    got = _one(spark, [(a,) for a, _ in IP_CASES], "a string", ip.screen_reason(F.col("a")))
    assert got == [r for _, r in IP_CASES]


# (abuse, reports, engine score, malicious, severity, whitelisted) -> (score, level, action)
SCORE_CASES = [
    ((100, 42, 19, 12, "high", False), (78, "HIGH", "notify_soc")),
    ((100, 0, 100, 0, "medium", False), (90, "CRITICAL", "block_ip")),
    ((0, 0, 0, 0, "medium", False), (10, "SAFE", "log_event")),
    ((0, 0, 0, 0, "critical", False), (20, "LOW", "log_event")),
    ((80, 0, 0, 0, "medium", False), (42, "LOW", "create_incident")),
    ((90, 10, 12, 10, "medium", False), (66, "MEDIUM", "create_incident")),
    ((100, 50, 100, 10, "critical", False), (100, "CRITICAL", "block_ip")),
    ((100, 50, 100, 10, "critical", True), (0, "SAFE", "log_event")),
]


def test_scores_levels_and_playbooks(spark):
    rows = [a for a, _ in SCORE_CASES]
    df = spark.createDataFrame(rows, "abuse int, reports int, vt int, mal int, sev string, wl boolean")
    pts = risk.severity_points(risk.canonical_severity(F.col("sev")))
    score = risk.risk_score(F.col("abuse"), F.col("vt"), pts, F.col("reports"), F.col("mal"), F.col("wl"))
    out = df.select(score.alias("s")).select(
        "s", risk.risk_level(F.col("s"), F.lit(False)).alias("lvl"), risk.playbook(F.col("s"), F.lit("203.0.113.1")).alias("act"))
    got = [tuple(r) for r in out.collect()]
    exp = [(s, lvl if not a[5] else "SAFE", act) for a, (s, lvl, act) in SCORE_CASES]
    # Whitelisted scores are 0, whose level by score alone is SAFE as well.
    assert got == exp


def test_score_equals_weighted_rounding_over_domain(spark):
    df = spark.range(0, 101).toDF("a").crossJoin(spark.range(0, 101).toDF("v")).crossJoin(
        spark.createDataFrame([(p,) for p in (10, 25, 50, 75, 100)], "s int"))
    integer = risk.risk_score(F.col("a"), F.col("v"), F.col("s"), F.lit(0), F.lit(0), F.lit(False))
    weighted = F.least(F.bround(F.col("a") * 0.4 + F.col("v") * 0.4 + F.col("s") * 0.2, 0), F.lit(100.0)).cast("int")
    assert df.filter(integer != weighted).count() == 0


def test_engine_score_rounding(spark):
    cases = [(15, 0, 80, 19), (1, 0, 8, 12), (3, 0, 8, 38), (23, 0, 40, 57), (0, 0, 0, 0), (60, 40, 100, 100)]
    df = spark.createDataFrame([c[:3] for c in cases], "m int, s int, t int")
    got = [r[0] for r in df.select(risk.engine_score(F.col("m"), F.col("s"), F.col("t"))).collect()]
    assert got == [c[3] for c in cases]


def test_risk_factors_order_and_default(spark):
    df = spark.createDataFrame([(85, 60, 55, 7, False), (0, 0, 0, 0, False), (55, 0, 12, 0, False), (99, 99, 99, 99, True)],
                               "a int, v int, r int, m int, w boolean")
    got = [r[0] for r in df.select(risk.risk_factors(F.col("a"), F.col("v"), F.col("r"), F.col("m"), F.col("w"))).collect()]
    assert got[0] == ["High report count (55 reports)", "Flagged by 7 malicious engines", "Very high abuse score (85)",
                      "High VirusTotal score (60)"]
    assert got[1] == ["No significant threat indicators found"]
    assert got[2] == ["Multiple reports (12 reports)", "High abuse score (55)"]
    assert got[3] == ["IP is whitelisted"]


def test_severity_canonical_forms(spark):
    rows = [("High",), (" CRITICAL ",), ("urgent",), ("",), (None,), ("Informational",), ("info",), ("low\t",)]
    got = _one(spark, rows, "s string", risk.canonical_severity(F.col("s")))
    assert got == ["high", "critical", "medium", "medium", "medium", "medium", "info", "low"]
    assert _one(spark, [(None,), (" high",)], "s string", risk.normalized_severity(F.col("s"))) == ["NONE", " HIGH"]


@pytest.mark.parametrize("body,exp", [
    ('{"v": 84}', 84), ('{"v": "90"}', 90), ('{"v": " -7 "}', 0), ('{"v": "12.7"}', 0), ('{"v": 12.7}', 12),
    ('{"v": true}', 1), ('{"v": false}', 0), ('{"v": null}', 0), ('{}', 0), ('{"v": 1e30}', 100), ('{"v": -3.9}', 0),
    ('{"v": "n/a"}', 0), ('{"v": "+42"}', 42), ('{"v": 250}', 100),
])
def test_integer_coercion(spark, body, exp):
    v = coerce.vfield(F.try_parse_json(F.col("b")), "$.v")
    assert _one(spark, [(body,)], "b string", coerce.coerce_int(v, 0, 100)) == [exp]


@pytest.mark.parametrize("body,s,b", [
    ('{"v": " US "}', "US", False), ('{"v": "   "}', "Unknown", False), ('{"v": null}', "Unknown", False),
    ('{}', "Unknown", False), ('{"v": 7}', "7", False), ('{"v": true}', "true", True), ('{"v": "true"}', "true", False),
    ('{"v": 1}', "1", False),
])
def test_string_and_boolean_coercion(spark, body, s, b):
    v = coerce.vfield(F.try_parse_json(F.col("b")), "$.v")
    df = spark.createDataFrame([(body,)], "b string")
    assert tuple(df.select(coerce.coerce_str(v), coerce.coerce_bool(v)).first()) == (s, b)


def test_payload_parsing_of_odd_bodies(spark):
    # Made-up alert bodies covering the malformed shapes and value kinds.
    bodies = ['{"alert_id": "A-1", "attacker_ip": 1232, "severity": true, "source_ip": {"k": [1, 2]}}',
              'null', '[{"alert_id": "x"}]', '', 'ALERT host down', '{"alert_id": "A-2"', '{"alert_id": "A-3"} tail',
              '{"alert_id": "A-4", "alert_id": "A-5"}', ' {"alert_id": "A-6", "alert_type": null}\n']
    df = spark.createDataFrame([(b,) for b in bodies], "payload string").withColumn("p", payload.parse_payload(F.col("payload")))
    names = ("alert_id", "attacker_ip", "severity", "source_ip", "alert_type")
    malformed = payload.is_malformed(F.col("payload"), F.col("p"))
    rows = df.select(malformed.alias("m"), *[payload.field(F.col("p"), malformed, n).alias(n) for n in names]).collect()
    assert [r.m for r in rows] == [False, True, True, True, True, True, True, False, False]
    assert (rows[0].alert_id, rows[0].attacker_ip, rows[0].severity, rows[0].source_ip) == ("A-1", "1232", "true", '{"k":[1,2]}')
    assert rows[7].alert_id == "A-5"
    assert rows[8].alert_id == "A-6" and rows[8].alert_type is None


def test_iso_timestamps(spark):
    rows = [("2026-03-02T08:18:51Z",), ("2026-03-02T08:18:51.5+02:00",), ("2026-03-02 08:18:51",), ("03/02/2026 08:18",),
            ("1772439531",), (None,)]
    got = _one(spark, rows, "t string", F.date_format(payload.iso_timestamp(F.col("t")), "yyyy-MM-dd HH:mm:ss.S"))
    assert got == ["2026-03-02 08:18:51.0", "2026-03-02 06:18:51.5", "2026-03-02 08:18:51.0", None, None, None]
