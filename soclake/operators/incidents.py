"""Incident lifecycle: validate analysts' commands and fold them onto incidents.

Commands are rows. After dropping repeated deliveries (identical rows under
one seq), every incident's commands are folded by one ``groupBy(incident_id)``
of partial aggregates: ``max_by(..., seq)`` picks the last status, assignee,
resolve time and touch time; ``collect_list`` gathers notes, which are ordered
by seq. The fold equals replaying the commands one by one in seq order, for
any arrival order. The per-incident result (one row per incident) is joined
back to the stored incidents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from soclake import config

INCIDENT_COLUMNS = ("incident_id", "seq", "alert_id", "title", "priority", "incident_status", "assigned_to",
                    "analyst_notes", "created_at", "updated_at", "resolved_at")


def distinct_commands(cmds: DataFrame) -> DataFrame:
    """Drop repeated deliveries (identical rows under one seq): a keys-only hash aggregate."""
    return cmds.select("seq", "incident_id", "op", "value", "channel", "ts").distinct()


def validate_commands(cmds: DataFrame, incidents: DataFrame) -> DataFrame:
    """Commands with their rejection reasons, ``accepted`` and whether the incident exists."""
    # Stored ids are unique; without an aggregate above the shuffle, a hot incident's partition can be split.
    ids = incidents.select("incident_id").withColumn("_known", F.lit(True))
    c = distinct_commands(cmds).join(ids, "incident_id", "left")
    known = F.coalesce(F.col("_known"), F.lit(False))
    api = F.col("channel") == F.lit("api")
    reasons = F.array_compact(F.array(
        F.when(~F.col("op").isin(*config.INCIDENT_OPS), F.lit("unknown_op")),
        F.when(F.col("value").isNull() & (F.col("op") != F.lit("DELETE")), F.lit("null_value")),
        F.when(api & (F.col("op") == F.lit("STATUS")) & ~F.coalesce(F.col("value").isin(*config.INCIDENT_STATUSES), F.lit(False)),
               F.lit("bad_status")),
        F.when(api & ~known, F.lit("unknown_incident")),
    ))
    return c.select("seq", "incident_id", "op", "value", "channel", "ts", reasons.alias("reasons"),
                    (F.size(reasons) == 0).alias("accepted"), known.alias("known"))


def counted_commands(validated: DataFrame) -> DataFrame:
    """Commands that change state: accepted and naming a stored incident."""
    return validated.filter(F.col("accepted") & F.col("known"))


def _is_resolve():
    return (F.col("op") == F.lit("STATUS")) & (F.upper(F.col("value")) == F.lit("RESOLVED"))


def fold_commands(counted: DataFrame, ops=("STATUS", "ASSIGN", "NOTE")) -> DataFrame:
    """Per incident: last status, assignee, resolve time, touch time, notes, deleted."""
    op = F.col("op")

    def seq_if(cond):
        return F.when(cond, F.col("seq"))

    return counted.groupBy("incident_id").agg(
        F.max_by(F.struct("value", "ts"), seq_if(op == F.lit("STATUS"))).alias("last_status"),
        F.max_by(F.struct("value", "ts"), seq_if(op == F.lit("ASSIGN"))).alias("last_assign"),
        F.max_by(F.col("ts"), seq_if(_is_resolve())).alias("resolved_ts"),
        F.max_by(F.col("ts"), seq_if(op.isin(*ops))).alias("last_ts"),
        F.max_by(F.col("ts"), seq_if(op == F.lit("NOTE"))).alias("last_note_ts"),
        F.collect_list(F.when(op == F.lit("NOTE"), F.struct("seq", "value"))).alias("notes"),
        F.max(op == F.lit("DELETE")).alias("deleted"),
    )


def _status_value(last_status):
    v = last_status["value"]
    return F.when(F.upper(v) == F.lit("RESOLVED"), F.lit("RESOLVED")).otherwise(v)


def _appended_notes(stored, notes):
    ordered = F.transform(F.sort_array(notes), lambda n: F.concat(F.lit(config.NOTE_SEPARATOR), n["value"]))
    return F.when(F.size(notes) > 0, F.concat(F.coalesce(stored, F.lit("")), F.array_join(ordered, ""))).otherwise(stored)


def apply_incident_commands(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    """Current incident state after folding every accepted command in seq order."""
    return apply_validated_commands(incidents, validate_commands(cmds, incidents))


def apply_validated_commands(incidents: DataFrame, validated: DataFrame) -> DataFrame:
    """As ``apply_incident_commands``, for commands that ``validate_commands`` has already judged."""
    folded = fold_commands(counted_commands(validated))
    j = incidents.join(folded, "incident_id", "left").filter(~F.coalesce(F.col("deleted"), F.lit(False)))
    return j.select(
        "incident_id", "seq", "alert_id", "title", "priority",
        F.coalesce(_status_value(F.col("last_status")), F.col("incident_status")).alias("incident_status"),
        F.coalesce(F.col("last_assign")["value"], F.col("assigned_to")).alias("assigned_to"),
        _appended_notes(F.col("analyst_notes"), F.col("notes")).alias("analyst_notes"),
        "created_at",
        F.coalesce(F.col("last_ts"), F.col("updated_at")).alias("updated_at"),
        F.coalesce(F.col("resolved_ts"), F.col("resolved_at")).alias("resolved_at"),
    )


def _fold_one(incidents: DataFrame, cmds: DataFrame, op: str) -> DataFrame:
    folded = fold_commands(counted_commands(validate_commands(cmds, incidents)), ops=(op,))
    return incidents.join(folded, "incident_id", "left")


def incident_set_status(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    j = _fold_one(incidents, cmds, "STATUS")
    return j.select("incident_id",
                    F.coalesce(_status_value(F.col("last_status")), F.col("incident_status")).alias("incident_status"),
                    F.when(F.col("last_status").isNotNull(), F.col("last_status")["ts"]).otherwise(F.col("updated_at")).alias("updated_at"))


def incident_assign(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    j = _fold_one(incidents, cmds, "ASSIGN")
    return j.select("incident_id",
                    F.when(F.col("last_assign").isNotNull(), F.col("last_assign")["value"]).otherwise(F.col("assigned_to")).alias("assigned_to"),
                    F.when(F.col("last_assign").isNotNull(), F.col("last_assign")["ts"]).otherwise(F.col("updated_at")).alias("updated_at"))


def incident_add_note(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    j = _fold_one(incidents, cmds, "NOTE")
    notes = F.coalesce(F.col("notes"), F.array().cast("array<struct<seq:bigint,value:string>>"))
    return j.select("incident_id", _appended_notes(F.col("analyst_notes"), notes).alias("analyst_notes"),
                    F.coalesce(F.col("last_note_ts"), F.col("updated_at")).alias("updated_at"))


def incident_resolve(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    j = _fold_one(incidents, cmds, "STATUS").filter(F.col("resolved_ts").isNotNull())
    return j.select("incident_id", F.lit("RESOLVED").alias("incident_status"),
                    F.col("resolved_ts").alias("resolved_at"), F.col("resolved_ts").alias("updated_at"))


def incident_delete(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    v = validate_commands(cmds, incidents)
    dels = v.filter(F.col("accepted") & (F.col("op") == F.lit("DELETE"))).select("incident_id").distinct()
    return incidents.join(dels, "incident_id", "left_anti").select(*INCIDENT_COLUMNS)


def activity_derive(validated: DataFrame) -> DataFrame:
    """Activity rows logged by accepted UI commands (one or two per command)."""
    ui = validated.filter(F.col("accepted") & (F.col("channel") == F.lit("ui")) & F.col("op").isin("STATUS", "ASSIGN", "NOTE"))
    op, value = F.col("op"), F.col("value")

    def row(step, kind, text, actor):
        return F.struct(F.lit(step).alias("step"), F.lit(kind).alias("activity_type"), text.alias("activity"),
                        actor.alias("performed_by"))

    analyst = F.lit(config.ANALYST_ACTOR)
    first = (
        F.when(op == "STATUS", row(0, "STATUS", F.concat(F.lit("Status changed to "), value), analyst))
        .when(op == "ASSIGN", row(0, "ASSIGNED", F.concat(F.lit("Assigned to "), value), value))
        .otherwise(row(0, "NOTE", value, analyst))
    )
    second = F.when(_is_resolve(), row(1, "RESOLVED", F.lit(config.RESOLVED_ACTIVITY), analyst))
    rows = F.array_compact(F.array(first, second))
    return ui.select("seq", "incident_id", F.col("ts").alias("created_at"), F.explode(rows).alias("a")).select(
        "seq", F.col("a.step").alias("step"), "incident_id", "a.activity_type", "a.activity", "a.performed_by",
        "created_at",
    )


def incident_exists(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    req = cmds.select("incident_id").distinct()
    ids = incidents.select("incident_id").distinct().withColumn("_e", F.lit(True))
    return req.join(ids, "incident_id", "left").select("incident_id", F.coalesce("_e", F.lit(False)).alias("exists"))


def incidents_lookup(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    req = cmds.select("incident_id").distinct()
    return incidents.join(req, "incident_id", "left_semi").select(*INCIDENT_COLUMNS)


# Reference SQL (DuckDB dialect) for command validation and lookups.
COMMAND_CHECKS_SQL = """
WITH c AS (SELECT DISTINCT seq, incident_id, op, value, channel, ts FROM incident_commands),
r AS (
  SELECT c.seq, c.incident_id, c.op, c.channel, list_filter([
      CASE WHEN c.op NOT IN ('STATUS', 'ASSIGN', 'NOTE', 'DELETE') THEN 'unknown_op' END,
      CASE WHEN c.value IS NULL AND c.op <> 'DELETE' THEN 'null_value' END,
      CASE WHEN c.channel = 'api' AND c.op = 'STATUS' AND coalesce(c.value NOT IN
           ('NEW', 'INVESTIGATING', 'CONTAINED', 'RESOLVED', 'CLOSED'), true) THEN 'bad_status' END,
      CASE WHEN c.channel = 'api' AND c.incident_id NOT IN (SELECT incident_id FROM incident_store)
           THEN 'unknown_incident' END], lambda x: x IS NOT NULL) AS reasons
  FROM c)
SELECT seq, incident_id, op, channel, reasons, len(reasons) = 0 AS accepted FROM r
"""
REQUESTED_INCIDENTS_SQL = ("SELECT * FROM incident_store WHERE incident_id IN "
                           "(SELECT incident_id FROM incident_commands)")
INCIDENT_ID_EXISTS_SQL = ("SELECT incident_id, incident_id IN (SELECT incident_id FROM incident_store) AS \"exists\" "
                          "FROM (SELECT DISTINCT incident_id FROM incident_commands)")


def incident_sla(incidents: DataFrame, cmds: DataFrame) -> DataFrame:
    """Per priority: incidents, those that an analyst's accepted command answered, and minutes until the first.

    The earliest time counts, not the lowest sequence number, and may lie before the incident's creation.
    Repeated deliveries of a command change nothing.
    """
    first = validate_commands(cmds, incidents).filter("accepted").groupBy("incident_id").agg(F.min("ts").alias("first_ts"))
    minutes = (F.unix_micros("first_ts") - F.unix_micros("created_at")) / F.lit(60_000_000.0)
    return incidents.select("incident_id", "priority", "created_at").join(first, "incident_id", "left").select("priority", minutes.alias("minutes")).groupBy("priority").agg(
        F.count(F.lit(1)).alias("incidents"), F.count("minutes").alias("responded"), F.avg("minutes").alias("mean_minutes"), F.median("minutes").alias("median_minutes"))
