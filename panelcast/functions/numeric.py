"""Column helpers that keep results defined under ANSI mode.

Every operator emits NULL, never NaN or infinity, for an undefined value.
Divisions by data-dependent values go through ``try_divide`` so a zero divisor
gives NULL instead of an error, and distribution functions are evaluated in
the JVM through commons-math3 (shipped with Spark) via ``try_reflect``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

EPS = 1e-10
INF = float("inf")

# A plain decimal number as vendors write it: optional sign, digits with an
# optional decimal point, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lit(v) -> Column:
    return v if isinstance(v, Column) else F.lit(v)


def is_finite(c) -> Column:
    c = col(c)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(INF))


def finite_or_null(c) -> Column:
    """NaN and infinities become NULL."""
    c = col(c)
    return F.when(F.abs(c) < F.lit(INF), c)  # NaN counts as larger than infinity


def div(a, b) -> Column:
    """a / b, NULL when b is zero or either side is NULL."""
    return finite_or_null(F.try_divide(lit(a), lit(b)))


def strip(c) -> Column:
    """Text without leading and trailing white space: blanks, tabs and line ends."""
    return F.btrim(col(c), F.lit(" \t\n\r\f\v"))


def parse_decimals(columns) -> Column:
    """Array of the columns' texts as doubles: trimmed plain decimals, else NULL (NaN, inf and other text are invalid).

    Each step names its input once, so a text is matched and converted once, however often the result is used.
    """
    texts = F.array(*[strip(c) for c in columns])
    values = F.transform(texts, lambda t: F.when(t.rlike(DECIMAL_PATTERN), t.try_cast("double")))
    return F.transform(values, lambda v: F.when(F.abs(v) < INF, v))


def parse_decimal(c) -> Column:
    """Text to double: trimmed plain decimal, else NULL (NaN, inf and other text are invalid)."""
    return parse_decimals([c])[0]


def clip(x, lo, hi) -> Column:
    """Null-safe clip: a NULL input stays NULL (``least``/``greatest`` would skip it)."""
    x = col(x)
    return F.when(x.isNotNull(), F.least(F.greatest(x, lit(lo)), lit(hi)))


def sign(c) -> Column:
    return F.signum(col(c))


def safe_sqrt(c) -> Column:
    c = col(c)
    return F.when(c >= 0, F.sqrt(c))


def safe_log(c) -> Column:
    c = col(c)
    return F.when(c > 0, F.log(c))


def _reflect(cls: str, method: str, *args: Column) -> Column:
    return F.call_function("try_reflect", F.lit(cls), F.lit(method), *args).cast("double")


def erfc(x) -> Column:
    return _reflect("org.apache.commons.math3.special.Erf", "erfc", col(x).cast("double"))


def erf_inv(x) -> Column:
    return _reflect("org.apache.commons.math3.special.Erf", "erfInv", col(x).cast("double"))


def normal_cdf(x) -> Column:
    """Standard normal distribution function Phi(x)."""
    return F.lit(0.5) * erfc(-col(x) / F.lit(math.sqrt(2.0)))


def normal_two_sided_p(z) -> Column:
    return erfc(F.abs(col(z)) / F.lit(math.sqrt(2.0)))


def normal_ppf(p) -> Column:
    """Standard normal quantile."""
    return F.lit(math.sqrt(2.0)) * erf_inv(F.lit(2.0) * col(p) - 1)


def regularized_beta(x, a, b) -> Column:
    return _reflect(
        "org.apache.commons.math3.special.Beta",
        "regularizedBeta",
        col(x).cast("double"),
        lit(a).cast("double"),
        lit(b).cast("double"),
    )


def student_t_cdf(t, df) -> Column:
    """P(T <= t) for Student's t with df degrees of freedom."""
    t = col(t)
    df = lit(df).cast("double")
    tail = F.lit(0.5) * regularized_beta(df / (df + t * t), df / 2, F.lit(0.5))
    return F.when(t >= 0, F.lit(1.0) - tail).otherwise(tail)


def round_out(c, places: int = 10) -> Column:
    return F.round(col(c), places)


def digamma(x) -> Column:
    """Derivative of the log-gamma function, for numbers of 1 or more."""
    x = col(x).cast("double")
    y = x + 6.0
    series = F.log(y) - 1 / (2 * y) - 1 / (12 * y**2) + 1 / (120 * y**4) - 1 / (252 * y**6)
    return series - sum(1 / (x + float(i)) for i in range(6))
