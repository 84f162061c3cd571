"""Spark session and shared working folder.

``get_session`` applies the settings the engine relies on (UTC session time,
adaptive execution with skew-join splitting). ``work_dir`` returns the shared
folder named by ``spark.checkpoint.dir``; lineage is cut and intermediate
tables are written there, never in a machine-local temporary folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

ENGINE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Streams' state lies on disk, with a Bloom filter for each of its files, instead of in memory.
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def get_session(app: str = "soclake", master: str | None = None, conf: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for k, v in {**ENGINE_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    apply_engine_conf(spark)
    return spark


def apply_engine_conf(spark: SparkSession) -> None:
    """Set the session settings the operators assume (safe to call repeatedly)."""
    for k, v in ENGINE_CONF.items():
        if k == "spark.sql.parquet.outputTimestampType":
            continue
        spark.conf.set(k, v)


def work_dir(spark: SparkSession) -> str:
    """The shared working folder: ``spark.checkpoint.dir``.

    A local session that names none gets one under its warehouse folder. On a
    cluster that folder may not be shared, so the setting is required there.
    """
    d = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not d:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("Set spark.checkpoint.dir to a folder that the driver and all executors share.")
        base = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        if base.startswith("file:"):
            base = base[len("file:"):]
        d = os.path.join(base, "_soclake_work")
        spark.sparkContext.setCheckpointDir(d)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(d)
    return d.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's outputs under the shared working folder."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"
