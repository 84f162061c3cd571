"""Idempotent table writers.

Tables are Parquet datasets partitioned by UTC day and by the id of the batch
that wrote them. Writes use dynamic partition overwrite, so rerunning a batch
replaces exactly that batch's files: a retried or replayed batch never writes
a row twice, and a partial write is repaired by the retry.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

BATCH_COL = "batch"
DAY_COL = "day"
#: Readers skip folders whose names start with an underscore.
SCHEMA_DIR = "_rows_schema"


def batch_of(df: DataFrame, key: str = "seq") -> str:
    """A batch id that depends only on the keys of ``df``: the same input gives the same id."""
    n, mix = df.agg(F.count(key), F.sum(F.xxhash64(key).cast("decimal(20,0)"))).first()
    return f"{n}-{int(mix or 0) % 2**64:016x}"


def write_batch(df: DataFrame, path: str, batch_id: str, day_of: str | None = None) -> None:
    """Write one batch's rows, replacing that batch's earlier output only.

    A batch may be empty. The table's schema is kept beside its rows, so it can be read before any row came.
    """
    spark = df.sparkSession
    if not path_exists(spark, f"{path}/{SCHEMA_DIR}"):
        spark.createDataFrame([(df.schema.json(),)], "value string").write.mode("overwrite").text(f"{path}/{SCHEMA_DIR}")
    out = df.withColumn(BATCH_COL, F.lit(str(batch_id)))
    parts = [BATCH_COL]
    if day_of is not None:
        out = out.withColumn(DAY_COL, F.date_format(F.col(day_of), "yyyy-MM-dd"))
        parts = [DAY_COL, BATCH_COL]
        # One task writes a small day's rows, and several share a large day: few files, and no task with too much.
        out = out.hint("rebalance", DAY_COL)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts).parquet(path))


def read_written(spark: SparkSession, path: str, exclude_batch: str | None = None, only_batch: str | None = None,
                 finished_in: str | None = None) -> DataFrame | None:
    """Read a written table back without its partition columns (None if no batch was ever written).

    ``finished_in`` is the table that a job writes last. With it, only batches that got so far are read, so tables
    of one job always fit together, even after it failed between two of them.
    """
    if not path_exists(spark, f"{path}/{SCHEMA_DIR}"):
        return None
    rows = StructType.fromJson(json.loads(spark.read.text(f"{path}/{SCHEMA_DIR}").first()[0]))
    df = spark.read.schema(StructType([*rows, StructField(BATCH_COL, StringType())])).parquet(path)
    if exclude_batch is not None:
        df = df.filter(F.col(BATCH_COL) != F.lit(str(exclude_batch)))
    if only_batch is not None:
        df = df.filter(F.col(BATCH_COL) == F.lit(str(only_batch)))
    if finished_in is not None:
        if not path_exists(spark, f"{finished_in}/{SCHEMA_DIR}"):
            return df.limit(0).select(*rows.names)
        last = spark.read.schema(f"`{BATCH_COL}` string").parquet(finished_in)
        df = df.join(last.distinct(), BATCH_COL, "left_semi")
    return df.select(*rows.names)


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)
