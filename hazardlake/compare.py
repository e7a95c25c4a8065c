"""Compare a Spark result with a DuckDB statement over the same tables.

Rows are compared as multisets after rounding doubles to a number of
significant digits, so summation order does not matter.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

from pyspark.sql import DataFrame

TABLES = (
    "notifications",
    "hazards",
    "countries",
    "stg_notifications",
    "stg_hazards",
    "stg_countries",
    "xml_documents",
    "listing_pages",
    "gdp",
    "tobacco_indicators",
)


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if v == 0 or math.isinf(v):
            return v
        return float(f"{v:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def duckdb_rows(sql: str, folder: str) -> tuple[list[str], list[tuple]]:
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def multiset(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def compare(df: DataFrame, sql: str, folder: str, digits: int = 9) -> tuple[bool, str]:
    """(same, description of the first differences)."""
    cols, expected = duckdb_rows(sql, folder)
    got_cols = df.columns
    if [c.lower() for c in cols] != [c.lower() for c in got_cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = multiset([tuple(r) for r in df.collect()], digits)
    exp = multiset(expected, digits)
    if got == exp:
        return True, f"{sum(got.values())} rows match"
    extra = list((got - exp).items())[:5]
    missing = list((exp - got).items())[:5]
    return False, (
        f"spark {sum(got.values())} rows, duckdb {sum(exp.values())} rows; "
        f"only in spark {extra}; only in duckdb {missing}"
    )
