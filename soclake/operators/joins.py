"""Joining a table that holds one row per key to a large, skewed one.

Both sides may have any size: adaptive execution measures them at run time and broadcasts the lookup side
where it is small. Where it is not, rows of busy keys are spread over several tasks, each with its own copy of
the key's lookup row; all other keys are joined as they are.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_KEY, _PIECE, _PIECES = "_lookup_key", "_piece", "_pieces"


def busy_keys(df: DataFrame, key: str) -> dict[str, int]:
    """Into how many pieces to split the rows of each key that has more than half of an even share per task.

    A sketch of the most frequent keys finds them in one pass; there are at most two for each shuffle partition.
    """
    tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = df.select(F.col(key).cast("string").alias(_KEY)).where(F.col(_KEY).isNotNull())
    rows, top = keys.select(F.count("*"), F.expr(f"approx_top_k({_KEY}, {2 * tasks}, {16 * tasks})")).first()
    return {k["item"]: ceil(2 * tasks * k["count"] / rows) for k in top or () if 2 * tasks * k["count"] > rows}


def lookup_join(big: DataFrame, small: DataFrame, big_key: str, small_key: str, spread_col: str, busy: dict[str, int] | None = None) -> DataFrame:
    """Left join ``big`` to ``small`` (unique on ``small_key``), with the ``busy`` keys of ``big`` spread over tasks.

    Rows without a key never look anything up. ``spread_col``, a unique column of ``big``, gives them
    distinct keys that match nothing, so that they don't pile up in one partition.
    """
    # Keys in the lookup side never start with a NUL character.
    left = big.withColumn(_KEY, F.coalesce(F.col(big_key), F.concat(F.lit("\u0000"), F.col(spread_col).cast("string"))))
    right = small.withColumnRenamed(small_key, _KEY)
    if not busy:
        return left.join(right, _KEY, "left").drop(_KEY)
    pieces = F.broadcast(big.sparkSession.createDataFrame(list(busy.items()), f"{_KEY} string, {_PIECES} int"))
    many = F.coalesce(_PIECES, F.lit(1))
    left = left.join(pieces, _KEY, "left").withColumn(_PIECE, F.pmod(F.xxhash64(spread_col), many).cast("int")).drop(_PIECES)
    right = right.join(pieces, _KEY, "left").withColumn(_PIECE, F.explode(F.sequence(F.lit(0), many - 1))).drop(_PIECES)
    return left.join(right, [_KEY, _PIECE], "left").drop(_KEY, _PIECE)
