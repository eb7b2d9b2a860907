"""Safe ratio expressions, in the corrected form and as the original reports wrote them.

The original SQL divided integer sums, so the quotient was truncated before being
scaled by 100. ``as_written=True`` reproduces that; the default is an unrounded double.
Both give null, never an error or infinity, when the divisor is 0 or null. Inputs are
column names, so the integer form can use Spark's exact ``div`` operator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def integral_divide(numerator: str, denominator: str) -> Column:
    """numerator div denominator as bigint, truncated toward zero; null on a zero divisor."""
    n, d = _quoted(numerator), _quoted(denominator)
    return F.expr(f"CAST({n} AS BIGINT) div nullif(CAST({d} AS BIGINT), 0)")


def safe_ratio(numerator: str, denominator: str, as_written: bool = False) -> Column:
    """numerator / denominator; null when the denominator is 0 or null.

    Corrected: an unrounded double. As written: the integer quotient, truncated toward
    zero (7 over 2 is 3, -7 over 2 is -3).
    """
    if as_written:
        return integral_divide(numerator, denominator)
    n, d = F.col(numerator), F.col(denominator)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def safe_percentage(numerator: str, denominator: str, as_written: bool = False) -> Column:
    """100 x numerator / denominator; null when the denominator is 0 or null.

    Corrected: (100 * numerator) / denominator as a double. As written: the integer
    quotient first, then times 100, so any share below the whole is 0.
    """
    if as_written:
        return integral_divide(numerator, denominator) * F.lit(100).cast("bigint")
    n, d = F.col(numerator), F.col(denominator)
    return F.when(d != 0, F.lit(100.0) * n.cast("double") / d.cast("double"))
