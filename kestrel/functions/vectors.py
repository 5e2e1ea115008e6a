"""Dense-vector arithmetic on ``array<double>`` columns.

Vectors are stored as plain arrays so they pass through Parquet, Arrow and
DuckDB unchanged.  Everything here is a higher-order SQL expression, so it
runs in the JVM without a Python round trip.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_finite(x: Column) -> Column:
    """True for a non-null, non-NaN, non-infinite double."""
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(INF))


def all_finite(v) -> Column:
    """True when the array is non-null and every element is a finite double."""
    v = _col(v)
    return v.isNotNull() & F.forall(v, is_finite)


def dot(a, b) -> Column:
    """Inner product of two arrays of equal length."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x * y),
                       F.lit(0.0), lambda acc, x: acc + x)


def sq_norm(a) -> Column:
    """Squared Euclidean norm."""
    return F.aggregate(_col(a), F.lit(0.0), lambda acc, x: acc + x * x)


def scale(a, s) -> Column:
    """Every element multiplied by scalar column ``s``."""
    s = _col(s) if not isinstance(s, (int, float)) else F.lit(float(s))
    return F.transform(_col(a), lambda x: x * s)


def add(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x + y)


def sub(a, b) -> Column:
    return F.zip_with(_col(a), _col(b), lambda x, y: x - y)


def literal_vector(values) -> Column:
    """A constant ``array<double>`` column, used to pass small models by value."""
    return F.array(*[F.lit(float(v)) for v in values]).cast("array<double>")
