"""Text helpers with the semantics the engine needs.

Spark's ``trim`` removes only the space character; alerts and feeds carry tabs,
line breaks and Unicode spaces, so stripping is done with a Unicode-aware
regular expression instead.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII file/group/record/unit separators, which
# Python-style stripping also removes.
_WS = r"[\s\x{1c}-\x{1f}]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space of any kind."""
    return F.regexp_replace(c, _STRIP_RE, "")


def is_blank(c: Column) -> Column:
    """True when the value is null or only white space."""
    return c.isNull() | (strip_ws(c) == F.lit(""))


def first_match(pairs, default) -> Column:
    """Chain ``(condition, value)`` pairs into one CASE WHEN expression."""
    out = None
    for cond, value in pairs:
        out = F.when(cond, value) if out is None else out.when(cond, value)
    return default if out is None else out.otherwise(default)


def ladder(score: Column, steps, floor) -> Column:
    """Band a score by ``(lowest, label)`` steps, highest first."""
    return first_match([(score >= F.lit(lo), F.lit(label)) for lo, label in steps], F.lit(floor))


def map_lookup(c: Column, mapping: dict, default=None) -> Column:
    """Look a value up in a literal map, falling back to ``default``."""
    pairs = [(c == F.lit(k), F.lit(v)) for k, v in mapping.items()]
    return first_match(pairs, F.lit(default) if not isinstance(default, Column) else default)


def format_utc_seconds(ts: Column) -> Column:
    """Render a timestamp as 'YYYY-MM-DD HH:MM:SS' in the session time zone (UTC)."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
