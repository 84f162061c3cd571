"""Attack sessions and new scores of stored alerts against plain Python."""

import random
from datetime import datetime, timedelta

from soclake.operators.sessions import attack_sessions
from soclake.plans import queries
from soclake.sources.tables import Tables
from tests import bruteforce
from tests.conftest import data_dir

GAP = timedelta(minutes=30)


def _sessions(rows):
    out, last = [], {}
    for ip, at, kind, source, score in sorted(rows):
        if ip not in last or at - last[ip][-1][1] > GAP:
            last[ip] = []
            out.append(last[ip])
        last[ip].append((ip, at, kind, source, score))
    return sorted((s[0][0], s[0][1], s[-1][1], len(s), sorted({r[2] for r in s}), len({r[3] for r in s}), max(r[4] for r in s)) for s in out)


def test_sessions_of_random_alerts(spark):
    r, begin = random.Random(3), datetime(2026, 3, 1, 23, 10)
    rows = []
    for ip in ("198.51.100.1", "198.51.100.2", "198.51.100.3"):
        at = begin
        for _ in range(150):
            # Exactly the gap, a microsecond more, the same time, or any other pause.
            at += r.choice([GAP, GAP + timedelta(microseconds=1), timedelta(0), timedelta(seconds=r.randrange(4000))])
            rows.append((ip, at, r.choice(["Scan", "scan", "Malware "]), f"10.0.0.{r.randrange(5)}", r.randrange(101)))
    r.shuffle(rows)
    df = spark.createDataFrame(rows, "ip string, created_at timestamp, alert_type string, source_ip string, risk_score int")
    assert sorted(map(tuple, attack_sessions(df).collect())) == _sessions(rows)
    assert attack_sessions(df.limit(0)).count() == 0


def test_new_scores_keep_what_was_stored(spark):
    stored = {a.alert_id: a for a in Tables(spark, data_dir("odd")).alert_store.collect()}
    found = queries.rescore_alerts(spark, data_dir("odd")).collect()
    assert sorted(r.alert_id for r in found) == sorted(i for i, a in stored.items() if bruteforce.screen(a.attacker_ip))
    for r in found:
        a = stored[r.alert_id]
        assert (r.score_before, r.level_before, r.action_before) == (a.risk_score, a.risk_level, a.action_taken)
        assert r.level_changed == (a.risk_level != r.risk_level)
