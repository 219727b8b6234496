"""Sequential Mann-Kendall trend statistics for many yearly series at once.

A series is one value per year, so each series holds at most as many points as there are
calendar years in the data. Every series is gathered into one array (grouped by its key, so
the series are spread over tasks) and the forward and backward statistics are computed with
array expressions on the JVM; no pair of points is ever emitted as a row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TREND_COLUMNS = ["stratum", "ano_nasc", "incidencia", "u_forward", "u_backward", "is_crossing"]


def _forward_u(values: Column) -> Column:
    """u_i = (t_i − i(i−1)/4) / sqrt(i(i−1)(2i+5)/72), t_i the running count of earlier lower values."""
    below = F.transform(values, lambda v, i: F.size(F.filter(F.slice(values, 1, i), lambda w: w < v)))
    running = F.transform(below, lambda _, i: F.aggregate(F.slice(below, 1, i + 1), F.lit(0).cast("long"),
                                                          lambda acc, x: acc + x))

    def u(t: Column, i: Column) -> Column:
        k = (i + 1).cast("double")
        var = k * (k - 1) * (2 * k + 5) / 72.0
        return F.when(k <= 1, F.lit(0.0)).otherwise((t - k * (k - 1) / 4.0) / F.sqrt(var))

    return F.transform(running, u)


def sequential_mann_kendall(series: DataFrame, key: str = "stratum", time: str = "ano_nasc",
                            value: str = "incidencia") -> DataFrame:
    """Forward and backward sequential statistics of every series, with change-point flags.

    Points with a null time or value are dropped. u_backward is the statistic of the reversed
    series, negated and aligned to its own year; is_crossing marks a year where the difference
    u_forward − u_backward is 0 or changes sign from the year before.
    """
    points = series.where(F.col(time).isNotNull() & F.col(value).isNotNull())
    grouped = points.groupBy(F.col(key).alias("_key")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(time).alias("t"), F.col(value).cast("double").alias("v")))).alias("_pts")
    )
    vals = F.transform(F.col("_pts"), lambda p: p["v"])
    fwd = _forward_u(vals)
    bwd = F.reverse(F.transform(_forward_u(F.reverse(vals)), lambda u: -u))
    with_u = grouped.select("_key", "_pts", fwd.alias("_uf"), bwd.alias("_ub"))
    diffs = F.transform(F.col("_uf"), lambda uf, i: uf - F.col("_ub")[i])
    crossing = F.transform(
        diffs,
        lambda d, i: (d == 0) | F.when(i > 0, d * F.element_at(diffs, i) < 0).otherwise(F.lit(False)),
    )
    rows = F.arrays_zip(
        F.col("_pts").alias("p"), F.col("_uf").alias("uf"), F.col("_ub").alias("ub"), crossing.alias("x")
    )
    out = with_u.select("_key", F.inline(rows))
    return out.select(
        F.col("_key").alias("stratum"),
        F.col("p")["t"].cast("int").alias("ano_nasc"),
        F.col("p")["v"].alias("incidencia"),
        F.col("uf").alias("u_forward"),
        F.col("ub").alias("u_backward"),
        F.col("x").alias("is_crossing"),
    )
