"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "ledger_cells", "shift_plans", "labour_entries", "rate_card", "snapshot_docs",
          "feed_files", "delivered_files", "sites", "holidays"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(root, t + '.parquet')}')")
    return con


def _normal(frame: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = pd.to_datetime(out[c]).dt.tz_localize(None).astype("datetime64[us]")
        elif out[c].dtype == object:
            sample = out[c].dropna()
            if len(sample) and isinstance(sample.iloc[0], datetime.date):
                out[c] = pd.to_datetime(out[c]).astype("datetime64[us]")
    return out.sort_values(keys).reset_index(drop=True)


def _same(a, b, rel: float, abs_tol: float) -> bool:
    if a is None or (isinstance(a, float) and math.isnan(a)):
        return b is None or (isinstance(b, float) and math.isnan(b)) or (b is pd.NaT)
    if isinstance(a, (list, np.ndarray)):
        return len(a) == len(b) and all(_same(x, y, rel, abs_tol) for x, y in zip(a, b))
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        if b is None:
            return False
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    if a is pd.NaT:
        return b is pd.NaT or b is None
    return a == b


def mismatches(spark_df, sql: str, root: str, keys: list[str], rel: float = 1e-9, abs_tol: float = 1e-6) -> list[str]:
    """Differences between the Spark result and the SQL result; empty when they agree."""
    got = spark_df.toPandas()
    want = duck(root).sql(sql).df()
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    got_n, want_n = _normal(got, keys), _normal(want, keys)
    merged = got_n.merge(want_n, on=keys, how="outer", suffixes=("_spark", "_sql"), indicator=True)
    only = merged[merged["_merge"] != "both"]
    if len(only):
        problems.append(f"{len(only)} keys on one side only, e.g. {only[keys + ['_merge']].head(3).to_dict('records')}")
    both = merged[merged["_merge"] == "both"]
    for c in got.columns:
        if c in keys:
            continue
        bad = [
            (row[keys].to_dict(), row[f"{c}_spark"], row[f"{c}_sql"])
            for _, row in both.iterrows()
            if not _same(_py(row[f"{c}_spark"]), _py(row[f"{c}_sql"]), rel, abs_tol)
        ]
        if bad:
            problems.append(f"{c}: {len(bad)} rows differ, e.g. {bad[:3]}")
    return problems


def _py(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v) is True:
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, np.generic):
        return v.item()
    return v
