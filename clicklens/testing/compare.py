"""Comparing a Spark result with rows from another engine as multisets."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime, timezone


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, datetime):
        # Spark hands back naive datetimes in the process's local time; other
        # engines may return aware ones. Both are compared as UTC instants.
        return v.astimezone(timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item(), digits)
    return v


def normalise_rows(rows, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in rows)


def duckdb_rows(folder: str, sql: str, names=("click_edges", "article_lines", "word_vectors", "topic_labels")):
    """Run ``sql`` in DuckDB with each table of ``folder`` as a view."""
    import os

    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in names:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def diff_multisets(spark_rows, other_rows, digits: int = 9, show: int = 5) -> str:
    """Empty string when equal, else a short description of the difference."""
    a, b = normalise_rows(spark_rows, digits), normalise_rows(other_rows, digits)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:show]
    only_b = list((b - a).elements())[:show]
    return (f"rows {sum(a.values())} vs {sum(b.values())}; only in spark: {only_a}; "
            f"only in other: {only_b}")
