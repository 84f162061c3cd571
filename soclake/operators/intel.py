"""Reputation feeds: decode stored provider responses and attach them to alerts.

Stored responses hold several fetches per address. The current one per
(provider, ip) is the row with the greatest (fetched_at, body, http_status);
it is chosen with a ``max`` over a struct, a partial aggregate, so an address
fetched millions of times is reduced map-side. All providers are reduced in
one ``groupBy(ip)``: one shuffle for the whole current-intel table.

Bodies are parsed once into a VARIANT. A body that fails to parse counts as a
failed fetch; so does one with a repeated key, except for noise and exposure.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from soclake import config
from soclake.functions.coerce import coerce_bool, coerce_int, coerce_str, is_object, vfield, vtype
from soclake.functions.payload import object_fields, single_object
from soclake.functions.risk import engine_score
from soclake.functions.text import strip_ws

FEEDS = ("abuse", "engines", "geo")
ALL_PROVIDERS = ("abuse", "engines", "geo", "noise", "exposure")


def latest_responses(intel: DataFrame, providers=FEEDS) -> DataFrame:
    """One row per ip with, per provider, its newest (fetched_at, body, http_status) or null."""
    r = F.struct("fetched_at", "body", "http_status")
    aggs = [F.max(F.when(F.col("provider") == F.lit(p), r)).alias(p) for p in providers]
    return intel.filter(F.col("provider").isin(*providers)).groupBy("ip").agg(*aggs)


def _parsed(resp: Column) -> Column:
    return single_object(resp["body"])


def _succeeded(resp: Column, fields: Column) -> Column:
    """Status 200 and a body that is one object, whose ``fields`` are thus not null."""
    return F.coalesce((resp["http_status"] == 200) & fields.isNotNull(), F.lit(False))


_ENGINE_KEYS = ("malicious", "suspicious", "harmless", "undetected")
_GEO_KEYS = ("country", "city", "region", "org", "timezone")
_STATS = "$.data.attributes.last_analysis_stats"

# Per provider: the object that must be non-empty for success (None: no such
# test), and its fields as (output, JSON path, rule, range or default).
FEED_SPECS = {
    "abuse": ("$.data", (
        ("abuse_score", "$.data.abuseConfidenceScore", "int", config.ABUSE_SCORE_RANGE),
        ("total_reports", "$.data.totalReports", "int", config.TOTAL_REPORTS_RANGE),
        ("abuse_country", "$.data.countryCode", "str", None),
        ("isp", "$.data.isp", "str", None),
        ("whitelisted", "$.data.isWhitelisted", "bool", None),
    )),
    "engines": (_STATS, tuple((f"{k}_engines", f"{_STATS}.{k}", "int", config.ENGINE_COUNT_RANGE) for k in _ENGINE_KEYS)),
    "geo": (None, tuple((k, f"$.{k}", "str", None) for k in _GEO_KEYS)),
}
_FAILED = {"int": 0, "str": config.UNKNOWN, "bool": False}


def _decode(latest: DataFrame, providers) -> DataFrame:
    """Decode each provider's chosen response into typed columns.

    Staged so that every body is parsed once and every field is extracted
    once: (1) parse bodies, (2) extract the gate object and field values as
    variants, (3) take their type names, (4) apply the coercion rules. Each
    stage's expressions stay small, which keeps generated code compact.
    """
    s1 = latest.select("ip", *providers, *[_parsed(F.col(p)).alias(f"{p}__v") for p in providers])
    s2_cols = [F.col("ip")] + [F.col(p) for p in providers]
    for p in providers:
        gate, fields = FEED_SPECS[p]
        v = F.col(f"{p}__v")
        s2_cols.append(vtype(v).alias(f"{p}__t"))
        if gate is not None:
            s2_cols.append(vtype(vfield(v, gate)).alias(f"{p}__gate"))
        if p == "geo":
            s2_cols.append(vfield(v, "$.error").isNotNull().alias(f"{p}__error"))
        s2_cols += [vfield(v, path).alias(f"{p}__{name}") for name, path, _, _ in fields]
    s2 = s1.select(*s2_cols)
    s3_cols = list(s2.columns) + [vtype(F.col(f"{p}__{name}")).alias(f"{p}__{name}__t")
                                  for p in providers for name, _, _, _ in FEED_SPECS[p][1]]
    s3 = s2.select(*s3_cols)
    out = [F.col("ip")]
    for p in providers:
        gate, fields = FEED_SPECS[p]
        r, t = F.col(p), F.col(f"{p}__t")
        ok = r.isNotNull() & (r["http_status"] == 200) & t.startswith("OBJECT<")
        if gate is not None:
            g = F.col(f"{p}__gate")
            ok = ok & g.startswith("OBJECT<") & (g != F.lit("OBJECT<>"))
        if p == "geo":
            ok = ok & ~F.col(f"{p}__error")
        ok = F.coalesce(ok, F.lit(False))
        out.append(ok.alias(f"{p}_ok"))
        for name, _, rule, rng in fields:
            fv, ft = F.col(f"{p}__{name}"), F.col(f"{p}__{name}__t")
            if rule == "int":
                val = coerce_int(fv, *rng, t=ft)
            elif rule == "str":
                val = coerce_str(fv, t=ft)
            else:
                val = coerce_bool(fv, t=ft)
            out.append(F.when(ok, val).otherwise(F.lit(_FAILED[rule])).alias(name))
        out.append(r["fetched_at"].alias(f"{p}_fetched_at"))
    s4 = s3.select(*out)
    if "engines" in providers:
        total = sum((F.col(f"{k}_engines") for k in _ENGINE_KEYS[1:]), F.col("malicious_engines"))
        s4 = s4.withColumn("total_engines", total).withColumn(
            "virustotal_score", engine_score(F.col("malicious_engines"), F.col("suspicious_engines"), F.col("total_engines")))
    return s4


INTEL_COLUMNS = (
    "ip", "abuse_ok", "abuse_score", "total_reports", "abuse_country", "isp", "whitelisted",
    "engines_ok", "malicious_engines", "suspicious_engines", "total_engines", "virustotal_score",
    "geo_ok", "country", "city", "region", "org", "timezone",
)


def refresh_intel(intel: DataFrame) -> DataFrame:
    """Current reputation per ip, merging abuse, engines and geo (defaults when absent)."""
    return _decode(latest_responses(intel, FEEDS), FEEDS).select(*INTEL_COLUMNS)


def feed_abuse(intel: DataFrame) -> DataFrame:
    d = _decode(latest_responses(intel, ("abuse",)), ("abuse",))
    return d.select("ip", F.col("abuse_fetched_at").alias("fetched_at"), F.col("abuse_ok").alias("ok"),
                    "abuse_score", "total_reports", F.col("abuse_country").alias("country"), "isp", "whitelisted")


def feed_engines(intel: DataFrame) -> DataFrame:
    d = _decode(latest_responses(intel, ("engines",)), ("engines",))
    return d.select("ip", F.col("engines_fetched_at").alias("fetched_at"), F.col("engines_ok").alias("ok"),
                    "malicious_engines", "suspicious_engines", "harmless_engines", "undetected_engines",
                    "total_engines", "virustotal_score")


def feed_geo(intel: DataFrame) -> DataFrame:
    d = _decode(latest_responses(intel, ("geo",)), ("geo",))
    return d.select("ip", F.col("geo_fetched_at").alias("fetched_at"), F.col("geo_ok").alias("ok"), *_GEO_KEYS)


def engine_score_table(intel: DataFrame) -> DataFrame:
    return feed_engines(intel).select("ip", "malicious_engines", "suspicious_engines", "total_engines", "virustotal_score")


def feed_sanitize(intel: DataFrame) -> DataFrame:
    """Every distinct successful abuse response with its fields coerced."""
    rows = intel.filter((F.col("provider") == "abuse") & (F.col("http_status") == 200)).select(
        "ip", "fetched_at", "body"
    ).distinct()
    v = single_object(F.col("body"))
    staged = rows.select("ip", "fetched_at", v.alias("v")).select("ip", "fetched_at", "v", vfield(F.col("v"), "$.data").alias("data"))
    staged = staged.filter(is_object(F.col("v")) & is_object(F.col("data")))
    d = F.col("data")
    return staged.select(
        "ip", "fetched_at",
        coerce_int(vfield(d, "$.abuseConfidenceScore"), *config.ABUSE_SCORE_RANGE).alias("abuse_score"),
        coerce_int(vfield(d, "$.totalReports"), *config.TOTAL_REPORTS_RANGE).alias("total_reports"),
        coerce_str(vfield(d, "$.countryCode")).alias("country"),
        coerce_str(vfield(d, "$.isp")).alias("isp"),
        coerce_bool(vfield(d, "$.isWhitelisted")).alias("whitelisted"),
    )


ENRICH_COLUMNS = (
    "abuse_score", "total_reports", "whitelisted", "isp", "abuse_country", "virustotal_score",
    "malicious_engines", "suspicious_engines", "total_engines", "country", "city", "region", "org",
    "timezone",
)

_DEFAULTS = {
    "abuse_score": 0, "total_reports": 0, "whitelisted": False,
    "isp": config.UNKNOWN, "abuse_country": config.UNKNOWN, "virustotal_score": 0,
    "malicious_engines": 0, "suspicious_engines": 0, "total_engines": 0,
    **{k: config.UNKNOWN for k in _GEO_KEYS},
}


def enrichment_columns(with_intel: DataFrame) -> list:
    """Enrichment values after a left join to the current-intel table.

    An ip missing from the table gets every default and counts as partial; a
    null ip (no lookup) gets nulls.
    """
    has_ip = F.col("ip").isNotNull()
    cols = [F.when(has_ip, F.coalesce(F.col(k), F.lit(_DEFAULTS[k]))).alias(k) for k in ENRICH_COLUMNS]
    all_ok = F.coalesce(F.col("abuse_ok") & F.col("engines_ok") & F.col("geo_ok"), F.lit(False))
    cols.append(F.when(has_ip, ~all_ok).alias("partial_enrichment"))
    return cols


def latest_status(intel: DataFrame, provider: str) -> DataFrame:
    """Per ip, the newest response of one provider and whether it succeeded."""
    latest = latest_responses(intel, (provider,))
    r = F.col(provider)
    if provider in FEED_SPECS:
        d = _decode(latest, (provider,))
        return d.select("ip", F.col(f"{provider}_ok").alias("ok"))
    return latest.select("ip", _succeeded(r, object_fields(r["body"])).alias("ok"))


def noise_columns(resp: Column, v: Column) -> dict:
    seen = _succeeded(resp, v)
    cls = F.lower(strip_ws(F.try_variant_get(v["classification"], "$", "string")))
    classification = F.when(seen & cls.isNotNull() & (cls != ""), cls).otherwise(F.lit("unknown"))
    noise = seen & coerce_bool(v["noise"])
    riot = seen & coerce_bool(v["riot"])
    prio = F.when(noise, F.lit("LOW")).when(~noise & (classification == "malicious"), F.lit("HIGH"))
    return {"seen": seen, "noise": noise, "riot": riot, "classification": classification, "noise_priority": prio}


def _elements(v: Column, kind: str, target: str) -> Column:
    """The elements of a JSON array that have one type; null where there is no array."""
    own = F.filter(F.try_variant_get(v, "$", "array<variant>"), lambda x: F.schema_of_variant(x) == kind)
    return F.transform(own, lambda x: F.try_variant_get(x, "$", target))


def exposure_columns(resp: Column, v: Column) -> dict:
    ok = _succeeded(resp, v)
    empty_i = F.array().cast("array<int>")
    empty_s = F.array().cast("array<string>")
    ports = _elements(v["ports"], "BIGINT", "int")
    vulns_list = _elements(v["vulns"], "STRING", "string")
    vulns_map = F.try_variant_get(v["vulns"], "$", "map<string,variant>")
    hostnames = _elements(v["hostnames"], "STRING", "string")
    return {
        "ports": F.when(ok & ports.isNotNull(), ports).otherwise(empty_i),
        "vulns": F.when(ok & vulns_list.isNotNull(), vulns_list)
        .when(ok & vulns_map.isNotNull(), F.array_sort(F.map_keys(vulns_map)))
        .otherwise(empty_s),
        "hostnames": F.when(ok & hostnames.isNotNull(), hostnames).otherwise(empty_s),
    }


def provider_context(intel: DataFrame, provider: str) -> DataFrame:
    """Newest noise or exposure response per ip, decoded."""
    latest = latest_responses(intel, (provider,))
    fn, fields = (noise_columns, ("noise", "riot", "classification")) if provider == "noise" else (exposure_columns, ("ports", "vulns", "hostnames"))
    staged = latest.select("ip", provider, object_fields(F.col(provider)["body"], fields).alias("v"))
    return staged.select("ip", *[c.alias(k) for k, c in fn(F.col(provider), F.col("v")).items()])


def provider_states(intel: DataFrame) -> DataFrame:
    """Per ip and provider, the state of its newest response: 'ok', 'failed' or null (none)."""
    latest = latest_responses(intel, ALL_PROVIDERS)
    decoded = _decode(latest, FEEDS)
    others = latest.select("ip", *[F.col(p).alias(f"{p}__r") for p in ALL_PROVIDERS],
                           *[object_fields(F.col(p)["body"]).alias(f"{p}__v") for p in ("noise", "exposure")])
    j = others.join(decoded.select("ip", *[f"{p}_ok" for p in FEEDS]), "ip")
    cols = [F.col("ip")]
    for p in ALL_PROVIDERS:
        r = F.col(f"{p}__r")
        ok = F.col(f"{p}_ok") if p in FEEDS else _succeeded(r, F.col(f"{p}__v"))
        cols.append(F.when(r.isNotNull(), F.when(ok, F.lit("ok")).otherwise(F.lit("failed"))).alias(p))
    return j.select(*cols)


def intel_coverage(ips: DataFrame, intel: DataFrame) -> DataFrame:
    """For each provider: how many of ``ips`` had a usable, failed or missing newest response."""
    j = ips.select("ip").distinct().join(provider_states(intel), "ip", "left")
    aggs = [F.count(F.lit(1)).alias("ips")]
    for p in ALL_PROVIDERS:
        aggs += [F.count_if(F.col(p) == "ok").alias(f"{p}_ok"), F.count_if(F.col(p) == "failed").alias(f"{p}_failed"),
                 F.count_if(F.col(p).isNull()).alias(f"{p}_missing")]
    wide = j.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(p).alias("provider"), F.col(f"{p}_ok").alias("ok"), F.col(f"{p}_failed").alias("failed"),
                              F.col(f"{p}_missing").alias("missing")) for p in ALL_PROVIDERS])
    return wide.select("ips", F.explode(rows).alias("r")).select(
        "r.provider", F.col("ips").cast("bigint").alias("ips"), F.col("r.ok").cast("bigint").alias("ok"),
        F.col("r.failed").cast("bigint").alias("failed"), F.col("r.missing").cast("bigint").alias("missing"))


def intel_freshness(intel: DataFrame, as_of: str = "2026-03-29T00:00:00Z") -> DataFrame:
    """Age in hours of each provider's newest response per ip, and whether it succeeded.

    A failed newest response is still the current one. Providers without a feed of their own succeed with
    status 200 and a body that is one JSON object.
    """
    newest = intel.groupBy("provider", "ip").agg(F.max(F.struct("fetched_at", "body", "http_status")).alias("r"))
    rows = newest.select("provider", "ip", F.col("r.fetched_at").alias("fetched_at"), F.col("r.http_status").alias("http_status"), F.col("r.body").alias("body"))
    feeds = None
    for p in FEEDS:
        mine = _decode(rows.filter(F.col("provider") == p).select("provider", "ip", "fetched_at", F.struct("fetched_at", "body", "http_status").alias(p)), (p,))
        mine = mine.select(F.lit(p).alias("provider"), "ip", F.col(f"{p}_ok").alias("ok"))
        feeds = mine if feeds is None else feeds.unionByName(mine)
    plain = (F.col("http_status") == 200) & object_fields(F.col("body")).isNotNull()
    others = rows.filter(~F.col("provider").isin(*FEEDS)).select("provider", "ip", F.coalesce(plain, F.lit(False)).alias("ok"))
    age = (F.unix_micros(F.to_timestamp(F.lit(as_of))) - F.unix_micros("fetched_at")) / F.lit(3_600_000_000.0)
    return rows.join(feeds.unionByName(others), ["provider", "ip"]).select("provider", "ip", "fetched_at", age.alias("age_hours"), "ok")
