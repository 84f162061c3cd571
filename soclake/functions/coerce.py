"""Coercion of loosely typed provider fields held in a VARIANT.

Integer rule: a JSON number truncated toward zero; true is 1 and false 0; a
string holding only an optionally signed base-10 integer (surrounding white
space allowed) gives that integer; anything else gives 0; then the value is
clamped into its range. String rule: a JSON string stripped, another scalar as
its JSON text; null, missing or blank gives 'Unknown'. Boolean rule: only a
real JSON true is true.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from soclake import config
from soclake.functions.text import strip_ws

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def vtype(v: Column) -> Column:
    """Type name of a variant value, e.g. 'BIGINT', 'STRING', 'OBJECT<...>'."""
    return F.schema_of_variant(v)


def vfield(v: Column, path: str) -> Column:
    """A sub-value of a variant as a variant (null when absent or mistyped)."""
    return F.try_variant_get(v, path, "variant")


def coerce_int(v: Column, lo: int, hi: int, t: Column | None = None) -> Column:
    """Integer rule; ``t`` is the value's type name when already computed."""
    t = vtype(v) if t is None else t
    is_number = t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")
    text = F.try_variant_get(v, "$", "string")
    as_double = (
        F.when(is_number, F.try_variant_get(v, "$", "double"))
        .when(t == F.lit("BOOLEAN"), F.when(F.try_variant_get(v, "$", "boolean"), F.lit(1.0)).otherwise(F.lit(0.0)))
        .when((t == F.lit("STRING")) & text.rlike(r"(?U)^\s*[+-]?[0-9]+\s*$"), strip_ws(text).try_cast("double"))
    )
    clamped = F.least(F.greatest(F.coalesce(as_double, F.lit(0.0)), F.lit(float(lo))), F.lit(float(hi)))
    return clamped.cast("int")


def coerce_str(v: Column, default: str = config.UNKNOWN, t: Column | None = None) -> Column:
    t = vtype(v) if t is None else t
    text = F.when(t == F.lit("STRING"), strip_ws(F.try_variant_get(v, "$", "string"))).when(
        t.isNotNull() & (t != F.lit("VOID")), F.to_json(v)
    )
    return F.when(text.isNull() | (text == F.lit("")), F.lit(default)).otherwise(text)


def coerce_bool(v: Column, t: Column | None = None) -> Column:
    t = vtype(v) if t is None else t
    return F.coalesce((t == F.lit("BOOLEAN")) & F.try_variant_get(v, "$", "boolean"), F.lit(False))


def is_object(v: Column) -> Column:
    """True when the variant is a JSON object."""
    return F.coalesce(vtype(v).startswith("OBJECT<"), F.lit(False))


def is_nonempty_object(v: Column) -> Column:
    t = vtype(v)
    return F.coalesce(t.startswith("OBJECT<") & (t != F.lit("OBJECT<>")), F.lit(False))
