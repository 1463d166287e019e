"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

import datetime as dt
import decimal
import math

import duckdb

from repairlens.sources.tables import MODEL_TABLES


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in MODEL_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, str(v) if not isinstance(v, (int, float, decimal.Decimal)) else f"{v:020.4f}")
                 for v in row)


def _far(a, b):
    """0 if two values are equal, 1 if they are doubles one cent apart, else 2.

    Decimals compare exactly.  Spark rounds decimals half up and DuckDB rounds doubles by their binary value, so a rounded
    double may differ by a cent at an exact tie.
    """
    if a is None or b is None or isinstance(a, (str, dt.datetime, bool)) or isinstance(b, (str, dt.datetime, bool)):
        return 0 if a == b else 2
    if isinstance(a, decimal.Decimal) and isinstance(b, decimal.Decimal):
        return 0 if a == b else 2
    difference = abs(float(a) - float(b))
    if difference <= 1e-9 * max(1.0, abs(float(a))):
        return 0
    return 1 if isinstance(a, float) and difference <= 0.0100001 else 2


def same_rows(spark_df, con, sql, ignore=("ingested_at", "source_file")):
    """Compare the rows of both results in any order; returns a list of problems.

    One value, or one for every 20 rows, may be a double that is a cent off: means of few orders are often exact ties.
    """
    cols = [c for c in spark_df.columns if c not in ignore]
    got = [tuple(_norm(v) for v in r) for r in spark_df.select(*cols).collect()]
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    missing = [c for c in cols if c not in names]
    if missing:
        return [f"missing columns in SQL result: {missing}"]
    idx = [names.index(c) for c in cols]
    exp = [tuple(_norm(r[i]) for i in idx) for r in res.fetchall()]
    if len(got) != len(exp):
        return [f"row count {len(got)} != {len(exp)}"]
    near, problems = [], []
    for g, e in zip(sorted(got, key=_key), sorted(exp, key=_key), strict=True):
        for c, a, b in zip(cols, g, e, strict=True):
            far = _far(a, b)
            if far:
                (near if far == 1 else problems).append(f"{c}: {a!r} != {b!r}")
    return problems[:6] + (near[:6] if len(near) > max(1, len(got) // 20) else [])
