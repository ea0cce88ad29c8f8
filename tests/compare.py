"""Helpers to compare a Spark result with oracle SQL run in DuckDB."""

import datetime as dt
import decimal
import math

TABLES = [
    "country_feed", "economics", "region_dict", "borders", "country_codes", "country_lists",
    "topic_terms", "snapshots", "case_records", "tweet_log", "tweets", "broker_records",
]


def duckdb_rows(folder, sql):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    return names, rel.fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6g}"))
        else:
            out.append((1, repr(v)))
    return out


def close(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y) for x, y in zip(a, b))
    return a == b


def mismatch(spark_df, folder, sql):
    """None when the multisets agree, else a short description of the first difference."""
    names, expected = duckdb_rows(folder, sql)
    if [n.lower() for n in names] != [c.lower() for c in spark_df.columns]:
        return f"columns differ: spark {spark_df.columns} vs sql {names}"
    got = sorted((tuple(norm(v) for v in r) for r in spark_df.collect()), key=sort_key)
    exp = sorted((tuple(norm(v) for v in r) for r in expected), key=sort_key)
    if len(got) != len(exp):
        return f"row counts differ: spark {len(got)} vs sql {len(exp)}"
    for g, e in zip(got, exp):
        if not close(g, e):
            return f"first differing row: spark {g} vs sql {e}"
    return None
