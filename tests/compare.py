"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime
import decimal
import math

import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits)
    if isinstance(v, decimal.Decimal):
        return round(float(v), digits)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, datetime.date):
        return datetime.datetime(v.year, v.month, v.day)
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits):
    out = []
    for rec in records:
        out.append(tuple(_norm(rec[c], digits) for c in columns))
    return out


def sort_key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(spark_df, duck_rel, digits: int = 6, columns: list[str] | None = None):
    """Equal multisets of rows, floats compared after rounding to ``digits``."""
    cols = columns or spark_df.columns
    spark_rows = rows_of([r.asDict() for r in spark_df.collect()], cols, digits)
    dd = duck_rel.fetchdf()
    assert list(dd.columns)[: len(cols)] == cols or set(cols) <= set(dd.columns), (list(dd.columns), cols)
    duck_rows = rows_of(dd.astype(object).where(dd.notna(), None).to_dict("records"), cols, digits)
    assert len(spark_rows) == len(duck_rows), (len(spark_rows), len(duck_rows))
    a = sorted(spark_rows, key=sort_key)
    b = sorted(duck_rows, key=sort_key)
    bad = [(x, y) for x, y in zip(a, b) if x != y]
    assert not bad, bad[:5]
