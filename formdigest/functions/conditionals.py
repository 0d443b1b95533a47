"""IFF / CASE / COALESCE helpers with SQL's NULL rule: a NULL condition takes the else branch."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _value(x) -> Column:
    return x if isinstance(x, Column) else F.lit(x)


def iff(condition: Column, then, otherwise) -> Column:
    """``then`` where the condition is true; ``otherwise`` where it is false or NULL."""
    return F.when(F.coalesce(condition, F.lit(False)), _value(then)).otherwise(_value(otherwise))


def case(*branches: tuple[Column, object], default=None) -> Column:
    """Searched CASE: the first true condition wins; NULL conditions never match."""
    expr = _value(default)
    for condition, value in reversed(branches):
        expr = F.when(F.coalesce(condition, F.lit(False)), _value(value)).otherwise(expr)
    return expr


def first_non_null(*values) -> Column:
    """COALESCE over columns or literals."""
    return F.coalesce(*[_value(v) for v in values])
