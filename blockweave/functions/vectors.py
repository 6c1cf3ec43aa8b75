"""Expressions over fixed-width vectors stored as ``array<double>`` columns.

Validity checks, element access that never fails, permutation of elements
and truncation to int.  Distances to prototypes run on Arrow batches instead
(``blockweave.operators.vectorized``): written as expressions they would make
generated methods too large for the JVM to compile.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

INF = float("inf")
INT_MIN = -2147483648.0
INT_MAX = 2147483647.0

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def element(features: Column | str, j: int) -> Column:
    """0-based element ``j``; null (never an error) when the list is shorter."""
    return F.get(_col(features), j)


def all_finite(features: Column | str, width: int) -> Column:
    """True when the list holds exactly ``width`` elements, all non-null and finite.

    NaN compares greater than infinity in Spark, so ``abs(x) < inf`` rejects
    NaN too.  One ``forall`` over the list is several times faster than the
    same test written out element by element, whose generated method grows
    too large for the JVM to compile.
    """
    f = _col(features)
    each = F.forall(f, lambda x: x.isNotNull() & (F.abs(x) < F.lit(INF)))
    return F.coalesce(f.isNotNull() & (F.size(f) == F.lit(width)) & each, F.lit(False))


def permute(features: Column | str, order: Sequence[int]) -> Column:
    """The elements of ``features`` taken in ``order`` (a list of 0-based positions)."""
    f = _col(features)
    return F.array(*[element(f, int(j)) for j in order])


def truncate_to_int(x: Column) -> Column:
    """Truncate a double toward zero to an int; a value outside the int range is an error.

    The explicit range test makes the failure independent of the session's
    ANSI setting: the value is never wrapped or clamped.
    """
    in_range = (x > F.lit(INT_MIN - 1.0)) & (x < F.lit(INT_MAX + 1.0))
    return F.when(in_range, x.cast("int")).otherwise(
        F.raise_error(F.concat(F.lit("value outside the int range: "),
                               x.cast("string"))).cast("int"))


def truncate_array_to_int(features: Column | str) -> Column:
    return F.transform(_col(features), truncate_to_int)
