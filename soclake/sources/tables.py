"""Reading the engine's stored tables from a folder of Parquet datasets.

Each table is ``<folder>/<name>.parquet``. Reads are lazy, so Catalyst pushes
filters and column pruning into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "alert_inbox", "intel_responses", "alert_store", "incident_store", "incident_log",
    "incident_commands", "alert_commands", "audit_trail", "indicator_list",
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessors for the stored tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_NAMES:
            return read_table(self.spark, self.dir, name)
        raise AttributeError(name)
