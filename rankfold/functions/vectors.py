"""Vector expressions on ``array<double>`` columns, evaluated in the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def dot(p, q, rank: int | None = None) -> Column:
    """Dot product ``sum_k p[k] * q[k]``, summed in position order.

    With ``rank`` known the sum is one expression per position, compiled into
    the generated code; vectors of another length give null. Without it, a
    higher-order function handles any length, and vectors of unequal length
    give null (``zip_with`` pads with nulls). A rank mismatch never passes
    silently as a number.
    """
    p, q = _col(p), _col(q)
    if rank is None:
        return F.aggregate(F.zip_with(p, q, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)
    total = F.lit(0.0)
    for k in range(rank):
        total = total + F.get(p, k) * F.get(q, k)
    return F.when((F.size(p) == rank) & (F.size(q) == rank), total)


def squared_norm(p, rank: int | None = None) -> Column:
    """``sum_k p[k]^2``."""
    return dot(p, p, rank)


def all_finite(p) -> Column:
    """True when every entry is non-null and finite (no NaN, no infinity)."""
    return F.forall(_col(p), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))


def scale(p, c) -> Column:
    """``c * p`` entry by entry."""
    c = c if isinstance(c, Column) else F.lit(c)
    return F.transform(_col(p), lambda x: x * c)


def to_double_array(p) -> Column:
    return _col(p).cast("array<double>")
