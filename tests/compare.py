"""Row-set comparison of a Spark result with a pandas frame, floats within a tolerance."""

import datetime as dt
import math

import pandas as pd


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day).isoformat(sep=" ")
    if hasattr(v, "item") and not isinstance(v, str):
        return _norm(v.item())
    if isinstance(v, bool):
        return int(v)
    return v


def rows_of(pdf: pd.DataFrame, columns):
    return [tuple(_norm(x) for x in rec) for rec in pdf[columns].astype(object).itertuples(index=False)]


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, round(float(v), 6) if isinstance(v, float) else v, ""))
        else:
            out.append((2, 0, str(v)))
    return tuple(out)


def assert_same_rows(spark_pdf: pd.DataFrame, ref_pdf: pd.DataFrame, columns, rel=1e-9, abs_tol=1e-9):
    a = sorted(rows_of(spark_pdf, columns), key=_key)
    b = sorted(rows_of(ref_pdf, columns), key=_key)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for ra, rb in zip(a, b):
        for col, x, y in zip(columns, ra, rb):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (col, ra, rb)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, ra, rb)
            else:
                assert str(x) == str(y), (col, ra, rb)
