"""Row-at-a-time Python versions of triage and the incident fold, used only as test references."""

import json
import math
import re

import pyarrow.parquet as pq

PRIVATE = ("0.", "10.", "127.", "169.254.", *[f"172.{i}." for i in range(16, 32)], "192.168.", "255.")
POINTS = {"critical": 100, "high": 75, "medium": 50, "low": 25, "info": 10}


def load(tables_dir, name):
    return pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def parse(payload):
    try:
        obj = json.loads(payload) if payload else None
    except ValueError:
        return None
    return obj if isinstance(obj, dict) else None


def screen(raw):
    if raw is None or raw == "":
        return None
    ip = raw.strip()
    if ip == "" or not re.fullmatch(r"[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}", ip):
        return None
    if any(int(g) > 255 for g in ip.split(".")) or ip.startswith(PRIVATE):
        return None
    return ip


def _no_dups(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("repeated key")
    return dict(pairs)


def _int(v, lo, hi):
    if isinstance(v, bool):
        n = int(v)
    elif isinstance(v, (int, float)):
        n = math.trunc(v) if math.isfinite(v) else 0
    elif isinstance(v, str) and re.fullmatch(r"\s*[+-]?[0-9]+\s*", v):
        n = int(v.strip())
    else:
        n = 0
    return max(lo, min(hi, n))


def _str(v):
    if v is None:
        return "Unknown"
    s = v.strip() if isinstance(v, str) else _text(v)
    return s if s else "Unknown"


def newest(rows):
    return max(rows, key=lambda r: (r["fetched_at"], r["body"] is not None, r["body"] or "",
                                    r["http_status"] is not None, r["http_status"] or 0))


def decode(provider, row):
    body = None
    if row is not None and row["http_status"] == 200 and row["body"] is not None:
        try:
            body = json.loads(row["body"], object_pairs_hook=_no_dups)
        except ValueError:
            body = None
    if not isinstance(body, dict):
        body = None
    if provider == "abuse":
        d = body.get("data") if body else None
        if isinstance(d, dict) and d:
            return True, dict(abuse=_int(d.get("abuseConfidenceScore"), 0, 100), reports=_int(d.get("totalReports"), 0, 999999),
                              wl=d.get("isWhitelisted") is True)
        return False, dict(abuse=0, reports=0, wl=False)
    if provider == "engines":
        st = body.get("data", {}).get("attributes", {}).get("last_analysis_stats") if body and isinstance(body.get("data"), dict) and isinstance(body["data"].get("attributes"), dict) else None
        if isinstance(st, dict) and st:
            c = {k: _int(st.get(k), 0, 999) for k in ("malicious", "suspicious", "harmless", "undetected")}
            total = sum(c.values())
            vt = 0 if total == 0 else min(100, round((c["malicious"] + c["suspicious"]) / total * 100))
            return True, dict(mal=c["malicious"], vt=vt)
        return False, dict(mal=0, vt=0)
    ok = body is not None and "error" not in body
    return ok, {}


def current_intel(intel_rows):
    by = {}
    for r in intel_rows:
        if r["provider"] in ("abuse", "engines", "geo"):
            by.setdefault((r["ip"], r["provider"]), []).append(r)
    return {k: newest(v) for k, v in by.items()}


def triage(tables_dir):
    inbox = sorted(load(tables_dir, "alert_inbox"), key=lambda r: r["seq"])
    stored = {r["alert_id"] for r in load(tables_dir, "alert_store")}
    latest = current_intel(load(tables_dir, "intel_responses"))
    seen, out = set(), {}
    for row in inbox:
        obj = parse(row["payload"])
        if obj is None:
            continue
        f = {k: _text(obj.get(k)) for k in ("alert_id", "alert_type", "severity", "source_ip", "attacker_ip")}
        if f["alert_id"] is None or f["alert_type"] is None or f["source_ip"] is None:
            continue
        if f["alert_id"] in stored or f["alert_id"] in seen:
            continue
        seen.add(f["alert_id"])
        ip = screen(f["attacker_ip"])
        norm = (f["severity"] if f["severity"] is not None else "None").upper()
        if ip is None:
            action = "Pending" if f["attacker_ip"] in (None, "") else "log_event"
            out[f["alert_id"]] = (norm, 0, "LOW", action, False)
            continue
        sev = norm.strip().lower()
        sev = sev if sev in POINTS else "medium"
        a_ok, a = decode("abuse", latest.get((ip, "abuse")))
        e_ok, e = decode("engines", latest.get((ip, "engines")))
        if a["wl"]:
            score, level = 0, "SAFE"
        else:
            base = 0.4 * a["abuse"] + 0.4 * e["vt"] + 0.2 * POINTS[sev]
            bonus = (10 if a["reports"] >= 50 else 5 if a["reports"] >= 10 else 0) + (10 if e["mal"] >= 10 else 5 if e["mal"] >= 5 else 0)
            score = max(0, min(100, round(base + bonus)))
            level = "CRITICAL" if score >= 90 else "HIGH" if score >= 70 else "MEDIUM" if score >= 45 else "LOW" if score >= 20 else "SAFE"
        action = "block_ip" if score >= 90 else "notify_soc" if score >= 70 else "create_incident" if score >= 40 else "log_event"
        out[f["alert_id"]] = (sev, score, level, action, True)
    return out


def fold_incidents(tables_dir):
    incidents = {r["incident_id"]: dict(r) for r in load(tables_dir, "incident_store")}
    cmds = {r["seq"]: r for r in load(tables_dir, "incident_commands")}
    for seq in sorted(cmds):
        c = cmds[seq]
        op, v, iid = c["op"], c["value"], c["incident_id"]
        if op not in ("STATUS", "ASSIGN", "NOTE", "DELETE") or (v is None and op != "DELETE"):
            continue
        if c["channel"] == "api" and op == "STATUS" and v not in ("NEW", "INVESTIGATING", "CONTAINED", "RESOLVED", "CLOSED"):
            continue
        inc = incidents.get(iid)
        if inc is None:
            continue
        if op == "DELETE":
            incidents[iid] = None
            continue
        if inc is None:
            continue
        inc["updated_at"] = c["ts"]
        if op == "STATUS":
            inc["incident_status"] = v
            if v.upper() == "RESOLVED":
                inc["incident_status"] = "RESOLVED"
                inc["resolved_at"] = c["ts"]
        elif op == "ASSIGN":
            inc["assigned_to"] = v
        else:
            inc["analyst_notes"] = (inc["analyst_notes"] or "") + "\n\n" + v
    return {k: v for k, v in incidents.items() if v is not None}
