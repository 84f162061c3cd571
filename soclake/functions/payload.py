"""Decoding raw alert bodies.

An alert body is a JSON text. Every known field is read as a string with an
explicit schema: a JSON string is kept unchanged, any other value becomes its
compact JSON text, and null or a missing key gives null. A body that is not a
single JSON object is *malformed*: it is parsed as the first of two elements of
an array. The second holds the body's own hash, which no body can contain, so
none can end the array itself and hide what follows.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORE_FIELDS = ("alert_id", "alert_type", "severity", "source_ip", "attacker_ip")

SUPERSET_FIELDS = (
    "alert_id", "timestamp", "alert_type", "severity", "status", "description",
    "source_ip", "attacker_ip", "destination_ip", "target_system", "target_network",
    "user_account", "geolocation", "sender_email", "malicious_url",
    "expected_enrichment_result", "source", "event_type", "src_ip", "target_user",
    "failed_attempts", "hostname", "file_hash", "malware_family",
)

# Every field is read as text; typed fields are derived afterwards so that a
# badly typed value never makes the whole record look corrupt.
PAYLOAD_SCHEMA = T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in SUPERSET_FIELDS]))
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_JSON_WS = " \t\n\r"


def _closed_by(body: Column, key: str) -> Column:
    """The body in an array, before an object whose ``key`` is the body's hash."""
    return F.concat(F.lit("["), body, F.lit(f',{{"{key}":"'), F.md5(body), F.lit('"}]'))


def _is_single(body: Column, parsed: Column, key: str) -> Column:
    begins = F.substring(F.ltrim(body, F.lit(_JSON_WS)), 1, 1) == F.lit("{")
    return F.coalesce(begins & (F.size(parsed) == 2) & (parsed[1][key] == F.md5(body)), F.lit(False))


def parse_payload(payload: Column) -> Column:
    """An alert body as a struct of all known fields (as text) and its end mark; null for broken JSON."""
    return F.from_json(_closed_by(payload, "alert_id"), PAYLOAD_SCHEMA, STRICT_JSON)


def is_malformed(payload: Column, parsed: Column) -> Column:
    """True unless the body is a single JSON object."""
    return ~_is_single(payload, parsed, "alert_id")


def object_fields(body: Column, names: tuple[str, ...] = ()) -> Column:
    """These fields of a text that is one JSON object, as variants; null for any other text.

    Of a repeated key, the last value counts.
    """
    schema = "array<struct<" + "".join(f"{n} variant, " for n in names) + "_end string>>"
    parsed = F.from_json(_closed_by(body, "_end"), schema, STRICT_JSON)
    return F.when(_is_single(body, parsed, "_end"), parsed[0])


def field(parsed: Column, malformed: Column, name: str) -> Column:
    """One field of a parsed body; null for malformed bodies."""
    return F.when(~malformed, parsed[0][name])


def single_object(body: Column) -> Column:
    """A text that is one JSON object without repeated keys, as a variant; null for any other text."""
    listed = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), F.md5(body), F.lit('"]')))
    closed = F.try_variant_get(listed, "$[1]", "string") == F.md5(body)
    return F.when(closed, F.try_variant_get(listed, "$[0]", "variant"))


def has_key(payload: Column, malformed: Column, key: str) -> Column:
    """True when the body's top level has ``key`` (even with a null value)."""
    keys = F.json_object_keys(payload)
    return F.when(malformed, F.lit(False)).otherwise(F.coalesce(F.array_contains(keys, F.lit(key)), F.lit(False)))


def int_text(c: Column) -> Column:
    """A JSON integer or a string holding only a base-10 integer, else null."""
    return F.when(c.rlike(r"^[+-]?[0-9]+$"), c.try_cast("int"))


_ISO_TS = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"


def iso_timestamp(c: Column) -> Column:
    """Parse an ISO 8601 text to a UTC timestamp; other texts give null.

    No offset means UTC (the session time zone is pinned to UTC).
    """
    normalized = F.regexp_replace(c, r"([+-][0-9]{2})([0-9]{2})$", "$1:$2")
    return F.when(c.rlike(_ISO_TS), normalized.try_cast("timestamp"))
