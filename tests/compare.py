"""Results as multisets of plain rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import pandas as pd

def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime.combine(v, dt.time())
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    if v is pd.NaT:
        return None
    return v


def rows(pdf: pd.DataFrame, columns: list[str]) -> Counter:
    pdf = pdf[columns].astype(object).where(pdf[columns].notna(), None)
    return Counter(tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False, name=None))


def spark_rows(df, columns=None) -> Counter:
    columns = columns or df.columns
    return rows(df.select(*columns).toPandas(), columns)
