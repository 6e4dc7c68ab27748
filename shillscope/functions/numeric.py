"""Numeric column helpers shared by every job.

All of them are plain Spark SQL expressions, so they stay inside whole-stage
code generation and never leave the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_POW_32 = float(2**32)


def round_half_even(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, the way NumPy's ``round`` does.

    Spark's ``round`` rounds half up on the decimal value and ``bround`` works on
    the decimal expansion; scaling and ``rint`` reproduces the binary behaviour.
    """
    scale = float(10**places)
    return F.rint(F.col(col) * scale if isinstance(col, str) else col * scale) / scale


def key_hash(text: Column) -> Column:
    """First 8 hex digits of the MD5 of ``text`` read as an unsigned integer (0 .. 2^32-1)."""
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def unit_hash(prefix: str, key: Column | str) -> Column:
    """A reproducible value in [0, 1) from ``prefix`` and a key: key_hash(prefix + key) / 2^32."""
    key_col = F.col(key) if isinstance(key, str) else key
    return key_hash(F.concat(F.lit(prefix), key_col.cast("string"))) / F.lit(TWO_POW_32)


def safe_ratio(num: Column, den: Column, default: float | None = 0.0) -> Column:
    """num / den, or ``default`` when the denominator is zero or NULL."""
    ratio = F.try_divide(num.cast("double"), den.cast("double"))
    return ratio if default is None else F.coalesce(ratio, F.lit(default))


def exact_std(total: Column, total_sq: Column, n: Column, ddof: int = 0) -> Column:
    """Standard deviation of integer values from their exact sums.

    ``total`` and ``total_sq`` are sums of integers and their squares; the variance
    numerator ``n * sum(x^2) - sum(x)^2`` is formed in 38-digit decimals, so it is
    exact however large the counts get. NULL when ``n - ddof`` is not positive.
    """
    dec = "decimal(38,0)"
    numer = n.cast(dec) * total_sq.cast(dec) - total.cast(dec) * total.cast(dec)
    denom = n.cast(dec) * (n - F.lit(ddof)).cast(dec)
    var = F.when(n - F.lit(ddof) > 0, numer.cast("double") / denom.cast("double"))
    return F.sqrt(F.greatest(var, F.lit(0.0)))


def clip(col: Column, lo: float, hi: float) -> Column:
    """Clip to [lo, hi], keeping NULL as NULL (``least``/``greatest`` skip NULLs)."""
    return F.when(col.isNull(), F.lit(None)).otherwise(F.least(F.greatest(col, F.lit(lo)), F.lit(hi)))


def sigmoid(z: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))
