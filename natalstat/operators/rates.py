"""Case counts and incidence per 100,000 births, grid completion and pivots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natalstat import rules

PER = 100000.0


def outcome_counts(outcome: str = "idanomal") -> list[Column]:
    """Conditional counts of cases and non-cases (0 when none), as one aggregate pass."""
    o = F.col(outcome)
    return [
        F.count_if(o == rules.CASE).cast("long").alias("cases"),
        F.count_if(o == rules.NON_CASE).cast("long").alias("non_cases"),
    ]


def incidence(cases: Column | str, others: Column | str, absent: str = "null") -> Column:
    """cases / (cases + others) × 100000.

    absent='null' gives null when either count is 0 (a stratum with no cases, or only cases);
    absent='zero' gives null only when both are 0; absent='fill' gives 0 wherever the rate
    is undefined.
    """
    c = (F.col(cases) if isinstance(cases, str) else cases).cast("double")
    o = (F.col(others) if isinstance(others, str) else others).cast("double")
    rate = c / (c + o) * F.lit(PER)
    if absent == "null":
        return F.when((c > 0) & (o > 0), rate)
    if absent == "zero":
        return F.when((c + o) > 0, rate)
    if absent == "fill":
        return F.when((c + o) > 0, rate).otherwise(F.lit(0.0))
    raise ValueError(f"unknown absent rule {absent!r}")


def rate_table(births: DataFrame, keys: list[Column | str], outcome: str = "idanomal", absent: str = "null") -> DataFrame:
    """One row per key combination present: cases, non_cases and incidencia.

    Nulls in the keys form their own groups. Partial aggregation runs before the shuffle,
    so only one row per key and task crosses the network, whatever the skew of the keys.
    """
    return births.groupBy(*keys).agg(*outcome_counts(outcome)).withColumn(
        "incidencia", incidence("cases", "non_cases", absent)
    )


def factor_counts(births: DataFrame, factors: dict[str, Column]) -> DataFrame:
    """(factor, ano_nasc, mun_res_uf, stratum, cases, non_cases) for every factor, from one pass over the births.

    factors names the strata to count by. Nulls are strata, states and years of their own. Partial aggregation
    leaves one row per combination and task before anything is moved.
    """
    each = F.array(*[F.struct(F.lit(name).alias("factor"), expr.alias("stratum")) for name, expr in factors.items()])
    rows = births.select("ano_nasc", "mun_res_uf", "idanomal", F.explode(each).alias("_factor")).select("*", "_factor.*")
    return rows.groupBy("factor", "ano_nasc", "mun_res_uf", "stratum").agg(*outcome_counts())


def distinct_values_grid(df: DataFrame, cols: list[str], extra: tuple[str, list] | None = None) -> DataFrame:
    """Every combination of the distinct values seen in each column (nulls included).

    The distinct values of each column are gathered by one aggregate with map-side partial
    sets and then exploded, so the grid's size is the product of the columns' cardinalities
    — the size of the completed output itself. Use it on low-cardinality report keys only.
    extra adds a column of fixed values (name, values).
    """
    sets = df.agg(*[F.collect_set(F.struct(F.col(c).alias("v"))).alias(f"_set_{c}") for c in cols])
    grid = sets
    for c in cols:
        grid = grid.withColumn(f"_set_{c}", F.explode(f"_set_{c}")).withColumn(c, F.col(f"_set_{c}.v")).drop(f"_set_{c}")
    if extra is not None:
        name, values = extra
        grid = grid.withColumn(name, F.explode(F.array(*[F.lit(v) for v in values])))
    return grid.select(*cols, *([extra[0]] if extra else []))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join on keys where null matches null, keeping one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def pivot_years(rates: DataFrame, row_key: str, year_col: str, value_col: str, years: list[int] | None = None) -> DataFrame:
    """One column per year (named by the year, ascending) holding value_col; absent cells are null.

    Without years, the pivot values are the distinct years of the (aggregated) input.
    """
    grouped = rates.groupBy(row_key)
    wide = (grouped.pivot(year_col, years) if years is not None else grouped.pivot(year_col)).agg(F.first(value_col))
    year_cols = [c for c in wide.columns if c != row_key]
    return wide.select(row_key, *[F.col(c).cast("double").alias(c) for c in year_cols])
