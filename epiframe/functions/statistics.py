"""Statistical functions that Spark lacks, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pearson(x: str, y: str) -> Column:
    """Pearson's correlation as an aggregate; null with fewer than two pairs or a constant side."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    x, y = (F.when(both, F.col(c)) for c in (x, y))
    # Rounding can leave a constant side with a little spread, so its ends are compared.
    varied = (F.min(x) < F.max(x)) & (F.min(y) < F.max(y))
    return F.when(varied, F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y)))


def _gamma_ratio(df: Column) -> Column:
    """Gamma((df + 1) / 2) / Gamma(df / 2) for a whole ``df`` from 1 on: up by ratios from df 1 or 2."""
    odd = df % 2 == 1
    first = F.when(odd, F.lit(0.5641895835477563)).otherwise(F.lit(0.8862269254527580))
    steps = F.when(df > 2, F.sequence(F.when(odd, F.lit(1)).otherwise(F.lit(2)), (df - 2).cast("int"), F.lit(2)))
    product = F.aggregate(F.coalesce(steps, F.array().cast("array<int>")), F.lit(1.0), lambda p, k: p * (k + 1) / k)
    return first * product


def _beta_fraction(a: Column, b: Column, x: Column, steps: int = 400) -> Column:
    """The continued fraction of the incomplete beta function, from its far end inwards."""

    def term(i: Column) -> Column:
        m = F.floor(i / 2)
        even = m * (b - m) * x / ((a + 2 * m - 1) * (a + 2 * m))
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        return F.when(i % 2 == 0, even).otherwise(odd)

    return F.lit(1.0) / F.aggregate(F.sequence(F.lit(steps), F.lit(1), F.lit(-1)), F.lit(1.0), lambda f, i: 1 + term(i) / f)


def student_p_value(t: Column, df: Column) -> Column:
    """Two-sided probability of ``t`` under Student's distribution with a whole number ``df`` of degrees of freedom.

    It is the regularised incomplete beta function of df / (df + t * t) with parameters
    df / 2 and 1 / 2. Null for a null ``t`` or fewer than one degree of freedom.
    """
    n = df.cast("double")
    x, rest = n / (n + t * t), t * t / (n + t * t)
    # B(df / 2, 1 / 2) = Gamma(df / 2) * Gamma(1 / 2) / Gamma((df + 1) / 2)
    front = F.pow(x, n / 2) * F.sqrt(rest) * _gamma_ratio(df) / F.lit(1.7724538509055159)
    near = front * _beta_fraction(n / 2, F.lit(0.5), x) / (n / 2)
    far = 1 - front * _beta_fraction(F.lit(0.5), n / 2, rest) / F.lit(0.5)
    return F.when(df >= 1, F.when(x < (n / 2 + 1) / (n / 2 + 2.5), near).otherwise(far))

