"""IPv4 screening of attacker addresses.

The screen is textual, as the triage rules define it: four dot-separated groups
of one to three ASCII digits, no group above 255, and none of the private or
reserved prefixes. The first failing test gives the reason.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from soclake import config
from soclake.functions.text import first_match, strip_ws

_IPV4_SHAPE = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def _fmt(template: str, ip: Column) -> Column:
    before, after = template.split("{ip}")
    return F.concat(F.lit(before), ip, F.lit(after))


def is_private(ip: Column) -> Column:
    cond = F.lit(False)
    for prefix in config.PRIVATE_PREFIXES:
        cond = cond | ip.startswith(prefix)
    return cond


def screen_reason(raw: Column) -> Column:
    """The screening reason for a raw address; 'Valid' is the only pass."""
    ip = strip_ws(raw)
    octet_too_big = F.exists(F.split(ip, r"\."), lambda g: g.cast("int") > F.lit(255))
    return first_match(
        [
            (raw.isNull() | (raw == F.lit("")), F.lit(config.REASON_NOT_STRING)),
            (ip == F.lit(""), F.lit(config.REASON_BLANK)),
            (~ip.rlike(_IPV4_SHAPE), _fmt(config.REASON_FORMAT, ip)),
            (octet_too_big, _fmt(config.REASON_OCTET, ip)),
            (is_private(ip), _fmt(config.REASON_PRIVATE, ip)),
        ],
        F.lit(config.REASON_VALID),
    )


def lookup_ip(raw: Column) -> Column:
    """The stripped address when it passes the screen, else null (no lookup)."""
    return F.when(screen_reason(raw) == F.lit(config.REASON_VALID), strip_ws(raw))
