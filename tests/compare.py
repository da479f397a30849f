"""Order-insensitive comparison of a Spark result with DuckDB rows."""

import datetime
import math

import duckdb

TABLES = ("customer_snapshot", "export_lines", "score_events", "score_requests", "model_scores", "score_weights")


def duck(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits):
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(values, digits=6):
    return sorted(repr(tuple(_norm(x, digits) for x in r)) for r in values)


def assert_same(spark_df, con, sql, digits=6):
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = rows_of(res.fetchall(), digits)
    got = rows_of([tuple(r) for r in spark_df.collect()], digits)
    assert spark_df.columns == names, (spark_df.columns, names)
    if got != expected:
        missing = sorted(set(expected) - set(got))[:5]
        extra = sorted(set(got) - set(expected))[:5]
        raise AssertionError(f"{len(got)} vs {len(expected)} rows; only in SQL: {missing}; only in Spark: {extra}")
