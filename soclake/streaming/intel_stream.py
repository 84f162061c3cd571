"""Current reputation kept up to date while provider responses arrive.

Choosing the newest response per (ip, provider) is a ``max`` over a struct:
associative, commutative and idempotent. Each micro-batch therefore writes
only its own partial maxima (replacing its partition on replay), and the
current table is the max over all partials, decoded. A response older than
the one held never wins, however late it arrives, and a repeated row changes
nothing. After every batch the decoded rows of the touched ips are upserted
as a new version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from soclake.operators.intel import FEEDS, INTEL_COLUMNS, _decode, latest_responses
from soclake.sources import writers
from soclake.streaming.common import run_available, schema_of, stream_source


def reduce_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("ip").agg(*[F.max(p).alias(p) for p in FEEDS])


def stream_intel_refresh(spark: SparkSession, intel_path: str, root: str,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    partial_path, current_path = f"{root}/intel_partials", f"{root}/intel_current"

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        bid = str(batch_id)
        writers.write_batch(latest_responses(batch), partial_path, bid)
        mine = writers.read_written(spark, partial_path, only_batch=bid).select("ip")
        allp = writers.read_written(spark, partial_path).join(mine, "ip", "left_semi")
        writers.write_batch(_decode(reduce_partials(allp), FEEDS).select(*INTEL_COLUMNS), current_path, bid)

    src = stream_source(spark, intel_path, schema_of(spark, intel_path), max_files_per_trigger)
    run_available(src, per_batch, f"{root}/_checkpoints/intel")
    return current_intel(spark, current_path)


def current_intel(spark: SparkSession, current_path: str) -> DataFrame:
    """The newest upserted version of every ip."""
    rows = writers.read_written(spark, current_path).schema
    raw = spark.read.schema(rows.add(writers.BATCH_COL, "string")).parquet(current_path).withColumn("_b", F.col(writers.BATCH_COL).cast("long"))
    newest = raw.groupBy("ip").agg(F.max_by(F.struct(*INTEL_COLUMNS[1:]), "_b").alias("v"))
    return newest.select("ip", *[F.col(f"v.{c}").alias(c) for c in INTEL_COLUMNS[1:]])
