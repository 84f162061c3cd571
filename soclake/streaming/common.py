"""Shared streaming helpers: file-stream sources and run-to-completion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def stream_source(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over Parquet files at ``path`` (a folder, or a single file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if not path.endswith("/") and _is_file(spark, path):
        # A single file is streamed through a glob that matches only itself.
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def run_available(stream: DataFrame, fn, checkpoint: str, output_mode: str = "append") -> None:
    """Process everything available now through ``fn(batch_df, batch_id)``, then stop."""
    q = (stream.writeStream.outputMode(output_mode).foreachBatch(fn).option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def schema_of(spark: SparkSession, path: str):
    return spark.read.parquet(path).schema

