"""Chi-square upper-tail probabilities as Spark column expressions.

Spark has no gamma or error function, so the regularised incomplete gamma function is
evaluated inside the expression: a power series below a + 1 and Lentz's continued fraction
above it (Press et al., Numerical Recipes, section 6.2). lnΓ(a) is a constant per degree of
freedom and is computed once when the expression is built.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TERMS = 400
_TINY = 1e-300


def _series_lower(a: float, x: Column) -> Column:
    """P(a, x) = x^a e^-x / Γ(a) · Σ x^n / (a (a+1) … (a+n))."""
    init = F.struct(F.lit(1.0 / a).alias("term"), F.lit(1.0 / a).alias("total"))
    acc = F.aggregate(
        F.sequence(F.lit(1), F.lit(_TERMS)),
        init,
        lambda s, n: F.struct(
            (s["term"] * x / (F.lit(a) + n)).alias("term"),
            (s["total"] + s["term"] * x / (F.lit(a) + n)).alias("total"),
        ),
        lambda s: s["total"],
    )
    return acc * F.exp(-x + F.lit(a) * F.log(x) - F.lit(math.lgamma(a)))


def _fraction_upper(a: float, x: Column) -> Column:
    """Q(a, x) by the modified Lentz continued fraction."""
    b0 = x + F.lit(1.0 - a)
    init = F.struct(
        b0.alias("b"),
        F.lit(1.0 / _TINY).alias("c"),
        (F.lit(1.0) / b0).alias("d"),
        (F.lit(1.0) / b0).alias("h"),
    )

    def step(s, i):
        an = -i * (i - F.lit(a))
        b = s["b"] + 2.0
        d_raw = an * s["d"] + b
        d_safe = F.when(F.abs(d_raw) < _TINY, F.lit(_TINY)).otherwise(d_raw)
        c_raw = b + an / s["c"]
        c_safe = F.when(F.abs(c_raw) < _TINY, F.lit(_TINY)).otherwise(c_raw)
        d = F.lit(1.0) / d_safe
        return F.struct(b.alias("b"), c_safe.alias("c"), d.alias("d"), (s["h"] * d * c_safe).alias("h"))

    acc = F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), init, step, lambda s: s["h"])
    return acc * F.exp(-x + F.lit(a) * F.log(x) - F.lit(math.lgamma(a)))


def chi2_sf(stat: Column | str, df: int) -> Column:
    """Upper tail P(X > stat) of the chi-square distribution with df degrees of freedom.

    Null for null, negative or non-finite statistics; 1 at 0; clamped to [0, 1].
    """
    if df < 1:
        raise ValueError("degrees of freedom must be positive")
    s = F.col(stat) if isinstance(stat, str) else stat
    s = s.cast("double")
    a = df / 2.0
    x = s / 2.0
    upper = F.when(x < F.lit(a + 1.0), F.lit(1.0) - _series_lower(a, x)).otherwise(_fraction_upper(a, x))
    p = F.least(F.greatest(upper, F.lit(0.0)), F.lit(1.0))
    return (
        F.when(s.isNull() | F.isnan(s) | (s < 0) | (s == float("inf")), F.lit(None).cast("double"))
        .when(s == 0, F.lit(1.0))
        .when(x > 1000 + 10 * a, F.lit(0.0))
        .otherwise(p)
    )


def log_gamma(x: Column) -> Column:
    """lnΓ(x) for x of 1 or more, by Stirling's series from x + 8 on (error below 1e-12)."""
    y = x + F.lit(8.0)
    steps = x
    for k in range(1, 8):
        steps = steps * (x + F.lit(float(k)))
    square = F.lit(1.0) / (y * y)
    series = (F.lit(1 / 12) - square * (F.lit(1 / 360) - square * (F.lit(1 / 1260) - square * (F.lit(1 / 1680) - square * F.lit(1 / 1188))))) / y
    return (y - 0.5) * F.log(y) - y + F.lit(0.5 * math.log(2 * math.pi)) + series - F.log(steps)


def binomial_upper_tail(hits: Column, trials: Column, chance: Column) -> Column:
    """P(X >= hits) for X binomial: 1 without hits, null for a null argument.

    The probabilities are summed from hits away from the mean, each from the one before, until they no longer
    count: about ten standard deviations, so large counts take little more than small ones. Below the mean it
    is the other tail that is summed, and taken from 1.
    """
    k, n, p = (c.cast("double") for c in (hits, trials, chance))
    q = 1 - p
    above = k > n * p
    start = F.when(above, k).otherwise(k - 1)  # the first term of the tail that is summed
    log_term = log_gamma(n + 1) - log_gamma(start + 1) - log_gamma(n - start + 1) + start * F.log(p) + (n - start) * F.log(q)
    left = F.when(above, n - start).otherwise(start)
    terms = F.least(left, F.ceil(12 * F.sqrt(n * p * q)) + 60).cast("int")

    def add(state: Column, i: Column) -> Column:
        up = (n - start - i + 1) / (start + i) * (p / q)
        down = (start - i + 1) / (n - start + i) * (q / p)
        term = state["term"] * F.when(above, up).otherwise(down)
        return F.struct(term.alias("term"), (state["total"] + term).alias("total"))

    steps = F.when(terms > 0, F.sequence(F.lit(1), terms)).otherwise(F.array().cast("array<int>"))
    one = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("total"))
    tail = F.exp(log_term) * F.aggregate(steps, one, add, lambda s: s["total"])
    found = F.least(F.lit(1.0), F.when(above, tail).otherwise(F.greatest(F.lit(0.0), 1 - tail)))
    return (
        F.when(k.isNull() | n.isNull() | p.isNull(), F.lit(None).cast("double"))
        .when((k <= 0) | (p >= 1) & (k <= n), F.lit(1.0))
        .when((k > n) | (p <= 0), F.lit(0.0))
        .otherwise(found)
    )
