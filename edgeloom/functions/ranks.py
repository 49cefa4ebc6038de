"""Column expressions for ranks and damping factors."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, floor, lit, log2, when

DAMPING_TYPE = "decimal(3,2)"
# Ranks equal to this many decimal places are tied; later digits depend on summation order.
TIE_DECIMALS = 9


def damping_value(damping: float) -> Decimal:
    """Convert ``damping`` to the two-place decimal that identifies it in tables and file names."""
    value = Decimal(f"{damping:.2f}")
    if abs(float(value) - float(damping)) > 1e-9:
        raise ValueError(f"a damping factor has at most two decimals, got {damping}")
    return value


def damping_literal(damping: float) -> Column:
    """Return ``damping`` as a decimal literal column named ``damping``."""
    return lit(str(damping_value(damping))).cast(DAMPING_TYPE).alias("damping")


def round_score(score: Column | str) -> Column:
    """Round ``score`` to remove floating-point noise."""
    return F.round(score, TIE_DECIMALS)


def rank_sort_order(
    score: Column | str = "pagerank", tie_break: str = "id"
) -> list[Column]:
    """Return the sort keys for a ranking: rounded score descending, ``tie_break`` ascending."""
    return [round_score(score).desc(), asc(tie_break)]


def log2_bucket(value: Column) -> Column:
    """Return the integer b such that 2^b <= ``value`` < 2^(b+1), exact even near powers of two."""
    estimate = floor(log2(value)).cast("int")
    return (
        when(F.pow(2.0, estimate) > value, estimate - 1)
        .when(F.pow(2.0, estimate + 1) <= value, estimate + 1)
        .otherwise(estimate)
    )
