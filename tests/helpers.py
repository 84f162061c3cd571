"""Comparison helpers shared by the tests."""

import duckdb
import pandas as pd

TABLES = ("alert_inbox", "intel_responses", "alert_store", "incident_store", "incident_log", "incident_commands",
          "alert_commands", "audit_trail", "indicator_list")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or (isinstance(v, float) and pd.isna(v)):
        return None
    if isinstance(v, pd.Timestamp) or hasattr(v, "tzinfo") and hasattr(v, "isoformat"):
        ts = pd.Timestamp(v)
        if ts.tzinfo is not None:
            ts = ts.tz_convert("UTC").tz_localize(None)
        return ts.isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "tolist"):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> list:
    res = con.execute(sql)
    return sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)


def assert_same_rows(spark_df, con, sql: str):
    got, exp = rows_of_spark(spark_df), rows_of_duck(con, sql)
    assert len(got) == len(exp), (len(got), len(exp))
    assert got == exp
