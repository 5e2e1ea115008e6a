"""Deterministic pseudo-random numbers derived from hashes.

``rand(seed)`` depends on how rows are partitioned, so repeatable
initialization and block assignment instead hash the seed together with the
identifying fields.  ``xxhash64`` is evaluated in the JVM and gives the same
value for the same input on every run and cluster layout.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MANTISSA = (1 << 53) - 1
_TWO53 = float(1 << 53)


def uniform(*parts) -> Column:
    """A value in [0, 1) that is a pure function of ``parts``."""
    h = F.xxhash64(*parts)
    return (h.bitwiseAND(F.lit(_MANTISSA)).cast("double") / F.lit(_TWO53))


def bucket(n_buckets, *parts) -> Column:
    """An integer in ``[0, n_buckets)`` that is a pure function of ``parts``."""
    return F.pmod(F.xxhash64(*parts), F.lit(int(n_buckets))).cast("int")
