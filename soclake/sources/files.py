"""Text files at the edges of the engine: raw alerts as JSON files in, incident reports as CSV out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from soclake.session import new_run_dir

CSV_HEADER = ("Incident ID", "Alert ID", "Title", "Priority", "Status", "Assigned To", "Created At")
CSV_COLUMNS = ("incident_id", "alert_id", "title", "priority", "status", "assigned_to", "created_at")


def read_alert_files(spark: SparkSession, path: str, whole_files: bool = False) -> DataFrame:
    """Raw alerts from JSON files as an inbox table: seq, received_at and payload.

    A file holds one alert a line, or a single alert if ``whole_files`` is set. Bodies stay text, so malformed
    ones reach the quarantine unchanged; blank lines are left out. ``received_at`` is the file's modification
    time. The rows are written once to the shared working folder, so that their numbers don't change.
    """
    lines = spark.read.schema("value string").text(path, wholetext=whole_files)
    rows = lines.select(F.col("_metadata.file_modification_time").alias("received_at"), F.col("value").alias("payload"))
    kept = rows.filter(F.col("payload").rlike(r"\S"))
    inbox = new_run_dir(spark, "alert-files")
    kept.select(F.monotonically_increasing_id().alias("seq"), "received_at", "payload").write.parquet(inbox)
    return spark.read.parquet(inbox)


def _csv_field(value: Column) -> Column:
    """A value as a CSV field, quoted where it holds a comma, quote or line break; null is an empty field."""
    quoted = F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(value.rlike('[,"\r\n]'), quoted).otherwise(value), F.lit(""))


def write_incident_csv(incidents: DataFrame, path: str) -> None:
    """Write all incidents as CSV, newest first, as text files that form one report when joined in name order.

    The first file begins with the header. Records end in CRLF, and no record spans two files.
    """
    created = F.date_format("created_at", "yyyy-MM-dd HH:mm:ss")
    values = [F.col(c) for c in ("incident_id", "alert_id", "title", "priority", "incident_status", "assigned_to")]
    records = incidents.select(F.lit(1).alias("part"), "created_at", "seq", F.concat_ws(",", *[_csv_field(v) for v in (*values, created)]).alias("record"))
    header = incidents.sparkSession.range(1).select(
        F.lit(0), F.lit(None).cast("timestamp"), F.lit(None).cast("long"), F.lit(",".join(CSV_HEADER)))
    records.union(header).orderBy("part", F.desc("created_at"), F.desc("seq")).select("record").write.text(path, lineSep="\r\n")


def read_incident_csv(spark: SparkSession, path: str) -> DataFrame:
    """The records of a written report with their 1-based ``position``; empty fields are empty texts.

    Files are numbered each on its own and then shifted by the sizes of the files before them.
    """
    rows = spark.read.csv(path, schema=", ".join(f"{c} string" for c in CSV_COLUMNS), multiLine=True, lineSep="\r\n", escape='"')
    numbered = rows.select(*[F.coalesce(c, F.lit("")).alias(c) for c in CSV_COLUMNS],
                           F.col("_metadata.file_name").alias("file"), F.monotonically_increasing_id().alias("row"))
    sizes = numbered.groupBy("file").agg(F.count("*").alias("records"), F.min("row").alias("first"))
    before = F.coalesce(F.sum("records").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shifts = sizes.select("file", (before - F.col("first")).alias("shift"))
    placed = numbered.join(shifts, "file").withColumn("position", F.col("row") + F.col("shift"))
    return placed.filter("position > 0").select(*CSV_COLUMNS, "position")
