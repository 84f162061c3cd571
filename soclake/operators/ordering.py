"""Positions in a total order without funnelling rows into one task.

A ``row_number()`` over an unpartitioned window moves every row into a single
partition. Here the rows are range-partitioned and sorted instead (Spark
samples the sort keys, so partitions are balanced even when one key is hot),
each row is tagged with its partition and its index inside it, and the
per-partition counts (one row per partition, a proven bound) are turned into
offsets. The tagged rows are checkpointed to the shared folder first, so the
counts and the final rows come from the same materialized partitions.

``position_within`` ranks inside groups the same way: it sorts by
(group, order), takes global positions, and subtracts each group's first
position (a partial aggregate), so a group holding a third of all rows is
still spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from soclake.session import work_dir

_PID, _MID, _OFF = "_pos_pid", "_pos_mid", "_pos_off"


def global_position(df: DataFrame, order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` following the total order ``order``."""
    work_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias(_PID), F.monotonically_increasing_id().alias(_MID)
    ).checkpoint(eager=True)
    counts = tagged.groupBy(_PID).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PID, F.coalesce(F.sum("_n").over(Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias(_OFF)
    )
    local = F.col(_MID) - F.shiftleft(F.col(_PID).cast("long"), 33)
    return (tagged.join(F.broadcast(offsets), _PID)
            .withColumn(name, (F.col(_OFF) + local + F.lit(1)).cast("bigint"))
            .drop(_PID, _MID, _OFF))


def position_within(df: DataFrame, keys: list[str], order: list[Column], name: str = "position") -> DataFrame:
    """``df`` plus a 1-based ``name`` within each group of ``keys``."""
    g = global_position(df, [F.col(k).asc_nulls_first() for k in keys] + list(order), "_gpos")
    return _rank_from_first(g, keys, name)


def _first_positions(g: DataFrame, keys: list[str]) -> DataFrame:
    """Each group's first global position; key columns renamed to avoid self-join ambiguity."""
    return g.groupBy(*keys).agg(F.min("_gpos").alias("_first")).select(
        *[F.col(k).alias(f"_fk_{k}") for k in keys], "_first")


def _rank_from_first(g: DataFrame, keys: list[str], name: str) -> DataFrame:
    first = _first_positions(g, keys)
    cond = [F.col(k).eqNullSafe(F.col(f"_fk_{k}")) for k in keys]
    return (g.join(first, cond)
            .withColumn(name, (F.col("_gpos") - F.col("_first") + F.lit(1)).cast("bigint"))
            .drop("_gpos", "_first", *[f"_fk_{k}" for k in keys]))


def with_previous(df: DataFrame, keys: list[str], order: list[Column], carry: list[str],
                  name: str = "position") -> DataFrame:
    """Rank within groups and attach the previous row's ``carry`` columns (``prev_*``).

    The previous row is found by a join on global position minus one, a unique
    integer key whose hash spreads evenly.
    """
    g = global_position(df, [F.col(k).asc_nulls_first() for k in keys] + list(order), "_gpos")
    prev = g.select(*[F.col(k).alias(f"_pk_{k}") for k in keys], *[F.col(c).alias(f"prev_{c}") for c in carry],
                    (F.col("_gpos") + F.lit(1)).alias("_gpos"))
    j = g.join(prev, "_gpos", "left")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_pk_{k}"))
    out = j.select("*", *[F.when(same, F.col(f"prev_{c}")).alias(f"_p_{c}") for c in carry])
    out = out.drop(*[f"prev_{c}" for c in carry], *[f"_pk_{k}" for k in keys])
    for c in carry:
        out = out.withColumnRenamed(f"_p_{c}", f"prev_{c}")
    return _rank_from_first(out, keys, name)


def newest_first(created: str = "created_at", tie: str = "seq") -> list[Column]:
    return [F.col(created).desc_nulls_last(), F.col(tie).desc_nulls_last()]
